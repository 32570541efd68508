"""Comparing tables and series, number texts, and flows in local time."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcast.functions.text import fixed5
from flowcast.operators import quality, series

DAY = dt.datetime(2025, 1, 1)
FLOW = "rivid long, time timestamp_ntz, qout double"


def csv(spark, folder, name, *lines):
    (folder / name).write_text("\n".join(lines) + "\n")
    return spark.read.option("header", True).csv(str(folder / name))


def test_csv_tables_with_other_headers_or_texts_differ(spark, tmp_path):
    a = csv(spark, tmp_path, "a.csv", "rivid,time,qout,note", "1,2025-01-01,1.001,x", "2,2025-01-01,,y")
    renamed = csv(spark, tmp_path, "b.csv", "comid,when,flow,note", "1,2025-01-01,1.004,x", "2,2025-01-01,,y")
    text = csv(spark, tmp_path, "c.csv", "rivid,time,qout,note", "1,2025-01-01,1.001,z", "2,2025-01-01,0,y")
    wider = csv(spark, tmp_path, "d.csv", "rivid,time,qout,note,more", "1,2025-01-01,1.001,x,1", "2,2025-01-01,,y,1")
    compare = lambda b: quality.compare_tables(a, b, key=["rivid", "time"]).first()
    r = compare(renamed)
    assert (r.same_header, r.same_shape, r.same_key, r.value_mismatches, r.same) == (False, True, True, 0, False)
    r = compare(text)
    assert (r.same_header, r.value_mismatches, r.same) == (True, 2, False)
    r = compare(wider)
    assert (r.same_header, r.same_shape, r.value_mismatches, r.same) == (False, False, 0, False)
    assert compare(a).same


def test_flow_comparison_sees_every_kind_of_difference(spark):
    nan = float("nan")
    base = [(r, DAY + dt.timedelta(days=k), float(k)) for r in (1, 2, 3, 4) for k in range(3)] + [(5, DAY, nan), (6, DAY, None)]
    a = spark.createDataFrame(base, FLOW)
    compare = lambda b: tuple(quality.compare_flows(a, spark.createDataFrame(b, FLOW)).first())
    assert compare(base[::-1] + base[:3]) == (6, 0, 7, True)  # another order and repeated rows
    changed = [(r, t, q + 0.0004 if r == 2 else q) for r, t, q in base]
    assert compare(changed) == (6, 1, 3, False)
    assert compare([x for x in base if x[:2] != (3, DAY)]) == (6, 1, 0, False)
    assert compare([(r, t, 0.0 if r == 5 else q) for r, t, q in base]) == (6, 1, 0, False)
    with pytest.raises(ValueError, match="different reach sets"):
        compare([x for x in base if x[0] != 4])


def test_five_decimals_come_from_the_exact_value(spark):
    rng = np.random.default_rng(5)
    near_ties = [float(f"{n}.{k:05d}5") for n, k in zip(rng.integers(0, 99999, 4000), rng.integers(0, 99999, 4000))]
    values = near_ties + rng.uniform(-1e6, 1e6, 2000).tolist() + [0.0, 5.309165, 0.015625, 1e-9, -2.000005, 12345.0]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", fixed5("x", single=False).alias("text")).collect()
    exact = lambda v: Decimal(v).quantize(Decimal("0.00001"), ROUND_HALF_EVEN)
    assert [r for r in rows if Decimal(r.text) != exact(r.x)] == []


def test_local_days_have_23_and_25_hours_when_clocks_change(spark):
    hours = F.explode(F.sequence(F.lit(dt.datetime(2025, 1, 1, 7)), F.lit(dt.datetime(2026, 1, 1, 6)), F.expr("INTERVAL 1 HOUR")))
    flow = spark.range(1).select(F.lit(1).cast("long").alias("rivid"), hours.alias("time")).withColumn("qout", F.hour("time").cast("double"))
    flow = flow.union(spark.createDataFrame([(2, dt.datetime(2025, 3, 9, 9), 4.0), (2, dt.datetime(2025, 3, 9, 12), float("nan"))], FLOW))
    rows = series.local_periods(flow, "America/Denver").collect()
    found = {(r.rivid, r.period, r.local_start): (r.n_values, r.flow_mean, r.flow_max) for r in rows}
    assert len(found) == len(rows) == 2 * (365 + 12)
    days = {k[2]: v[0] for k, v in found.items() if k[:2] == (1, "day")}
    assert {d: n for d, n in days.items() if n != 24} == {dt.date(2025, 3, 9): 23, dt.date(2025, 11, 2): 25}
    assert found[1, "month", dt.date(2025, 3, 1)][0] == 31 * 24 - 1
    assert found[2, "day", dt.date(2025, 3, 9)] == (1, 4.0, 4.0) == found[2, "month", dt.date(2025, 3, 1)]
    assert found[2, "day", dt.date(2025, 3, 10)] == (0, None, None)
    assert sum(days.values()) == sum(v[0] for k, v in found.items() if k[:2] == (1, "month"))
