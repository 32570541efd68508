"""Scores, thresholds, catchments and input files against direct computations on small made-up tables."""

import datetime as dt
import math
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F
from flowcast.operators import catchments, skill, thresholds
from flowcast.plans import network

DAY = dt.datetime(2026, 6, 1)
RP = "rivid long, time timestamp_ntz, qout float"


def test_thresholds_grow_with_the_return_period_and_ignore_repeats(spark):
    peaks = {2020: 10.0, 2021: 14.0, 2022: 30.0}
    rows = [(1, dt.datetime(y, 5, 1), q) for y, q in peaks.items()] + [(1, dt.datetime(y, 6, 1), 1.0) for y in peaks]
    rows += [(1, dt.datetime(2023, 1, 1), float("nan")), (1, dt.datetime(2024, 1, 1), None), (2, DAY, 5.0)] + rows[:2]
    (r,) = thresholds.fit_return_periods(spark.createDataFrame(rows, RP)).collect()
    m, s = statistics.mean(peaks.values()), statistics.stdev(peaks.values())
    fitted = [m - s * math.sqrt(6) / math.pi * (0.5772156649 + math.log(math.log(t / (t - 1)))) for t in (2, 5, 10, 25, 50, 100)]
    assert r.rivid == 1 and r.n_years == 3
    assert list(r[2:]) == pytest.approx(fitted) and list(r[2:]) == sorted(r[2:])


def test_simulation_scores(spark):
    simulated, observed = [10.0, 20.0, 40.0, None, 7.0], [12.0, 18.0, 33.0, 5.0, None]
    days = [DAY + dt.timedelta(days=k) for k in range(5)]
    flow = [(1, d, s) for d, s in zip(days, simulated)] * 2 + [(2, d, 3.0) for d in days]
    value = lambda o: "" if o is None else repr(o * 35.3146667)
    values = [("USGS:01234567:00060:00003", d.strftime("%Y-%m-%dT00:00:00.000-05:00"), value(o)) for d, o in zip(days, observed)]
    values += [("USGS:22222222:00060:00003", d.strftime("%Y-%m-%dT00:00:00.000-05:00"), value(2.0)) for d in days]
    r, constant = skill.simulation_skill(
        spark.createDataFrame(flow, RP),
        spark.createDataFrame(values, "series_name string, date_time string, value string"),
        spark.createDataFrame([(1, "1234567"), (2, "22222222"), (3, "33333333")], "comid long, gage_id string"),
    ).orderBy("comid").collect()
    s, o = simulated[:3], observed[:3]
    bias, corr, spread = statistics.mean(s) / statistics.mean(o), statistics.correlation(s, o), statistics.stdev(s) / statistics.stdev(o)
    nse = 1 - sum((a - b) ** 2 for a, b in zip(s, o)) / sum((b - statistics.mean(o)) ** 2 for b in o)
    kge = 1 - math.sqrt((corr - 1) ** 2 + (spread - 1) ** 2 + (bias - 1) ** 2)
    assert (r.n_days, r.bias, r.r, r.nse, r.kge) == pytest.approx((3, bias, corr, nse, kge))
    assert constant.bias == pytest.approx(1.5) and (constant.r, constant.nse, constant.kge) == (None, None, None)


def test_forecasts_are_scored_from_the_second_day(spark):
    """The cycle of 1 June forecast 1, 2 and 6 for noon of 2 June, where the cycle of 2 June then gave 3 and 5."""
    second, noon = DAY + dt.timedelta(days=1), DAY + dt.timedelta(hours=36)
    flows = [(DAY, 1, DAY + dt.timedelta(hours=3), 9.0)] + [(DAY, m, noon, q) for m, q in [(1, 1.0), (2, 2.0), (3, 6.0), (4, None), (52, 99.0)]]
    flows += [(second, m, noon, q) for m, q in [(1, 3.0), (2, 5.0)]]
    clean = spark.createDataFrame([(c, 7, m, 1, t, q) for c, m, t, q in flows], "cycle timestamp_ntz, vpu int, ensemble int, rivid long, time timestamp_ntz, qout double")
    from flowcast.operators.ensemble import ensemble_mean

    (r,) = skill.forecast_verification(clean, ensemble_mean(clean)).collect()
    x, y = [1.0, 2.0, 6.0], 4.0
    crps = statistics.mean(abs(a - y) for a in x) - statistics.mean(abs(a - b) for a in x for b in x) / 2
    assert (r.vpu, r.lead_day, r.n_cases, r.bias, r.rmse, r.crps) == pytest.approx((7, 2, 1, -1.0, 1.0, crps))


def test_record_needs_only_the_first_days_of_the_members(spark):
    """Folders that begin at, after and without their own times; member 52 begins earlier and has no part in the mean."""
    at = lambda day, h: DAY + dt.timedelta(days=day, hours=h)
    flows = [(at(0, 0), 1, m, at(0, h), float(h + m)) for m in (1, 2, 52) for h in range(0, 240, 3)]
    flows += [(at(1, 0), 1, 1, at(1, h), None if h == 9 else 1.0) for h in range(6, 240, 3)] + [(at(1, 0), 1, 52, at(1, 0), 5.0)]
    flows += [(at(1, 0), 1, 2, None, 3.0), (at(2, 0), 2, 52, at(2, 0), 5.0)]
    clean = spark.createDataFrame([(c, v, m, 1, t, q) for c, v, m, t, q in flows], "cycle timestamp_ntz, vpu int, ensemble int, rivid long, time timestamp_ntz, qout double")
    from flowcast.operators import record
    from flowcast.operators.ensemble import ensemble_mean

    found = record.first_day_members(clean, clean.groupBy("cycle", "vpu", "ensemble").agg(F.min("time").alias("time")))
    values = [sorted(map(tuple, record.record_contributions(ensemble_mean(rows)).where("time IS NOT NULL").collect())) for rows in (clean, found)]
    assert values[0] == values[1] and len(values[0]) == 8 + 7
    assert found.count() < clean.count() / 4
    nothing = clean.where("ensemble = 52")
    assert ensemble_mean(record.first_day_members(nothing, nothing)).count() == 0


def test_forecasts_meet_the_record_where_they_are(spark, sf_small, monkeypatch):
    from flowcast.plans import forecast
    from flowcast.sources import members

    monkeypatch.setattr(members, "TASK_ROWS", 5000)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        forecasts = forecast.forecast_verification_job(spark, sf_small)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        plan = forecasts.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert re.search(r"SortMergeJoin \[vpu", plan)
    assert not re.search(r"Exchange .*\n.*ObjectHashAggregate", plan)


def upstream_by_search(down):
    """For each reach the set of itself and all reaches upstream, its outlet and the steps to it."""
    above = {r: {r} for r in down}
    ends = {}
    for start in down:
        seen, at = [start], start
        while down.get(at) in down and down[at] not in seen:
            at = down[at]
            seen.append(at)
        for r in seen:
            above[r].add(start)
        ends[start] = (None, None) if down.get(at) in down else (at, len(seen) - 1)
    return above, ends


@pytest.mark.parametrize("loops", [False, True])
def test_catchments_match_a_search_along_every_path(spark, loops):
    rng = random.Random(5)
    down = {r: r - rng.randint(1, 3) for r in range(1, 60)}
    down = {r: d if d > 0 else (0 if r % 2 else 999) for r, d in down.items()}
    if loops:
        down |= {100 + r: 100 + (r + 1) % 5 for r in range(5)} | {200: 200, 201: 200, 202: 201, 203: 102, 204: 203}
        down |= {300 + r: 299 + r for r in range(1, 9)} | {300: 103}
    length, area = {r: float(r) for r in down if r % 7}, {r: 2.0 * r for r in down if r % 5}
    got = catchments.catchment_summary(
        spark.createDataFrame([(1, r, d) for r, d in down.items()], "vpu int, rivid long, down_id long"),
        spark.createDataFrame(list(length.items()), "linkno long, length_m double"),
        spark.createDataFrame([(r, a / 2) for r, a in area.items()] * 2, "rivid long, area_sqm double"),
    ).collect()
    above, ends = upstream_by_search(down)
    expected = {r: (len(up) - 1, sum(length.get(u, 0) for u in up), sum(area.get(u, 0) for u in up), *ends[r]) for r, up in above.items()}
    assert {r.rivid: tuple(r[2:]) for r in got} == expected


def test_input_files_of_a_network_are_compared_within_the_vpu(spark, tmp_path):
    text = {
        "connect": {101: "1,0,2,2,3\n2,1,0\n3,1,1,9\n4,8,0\n", 102: "8,0,1,4,4\n"},
        "basin": {101: "1\n2\n3\n4\n5\n", 102: "8\n"},
        "location": {101: "linkno,lat,lon,elevation\n1.0,1,1,1\n2,1,1,\n3,1,1,1\n", 102: "linkno,lat,lon,elevation\n8,1,1,1\n"},
        "weights": {101: "rivid,area,x,y,n\n1.0,5,1,1,1\n3,5,1,1,1\n4,5,1,1,1\n6,5,1,1,1\n", 102: "rivid,area,x,y,n\n8,5,1,1,1\n"},
    }
    for name, files in text.items():
        for vpu, lines in files.items():
            (tmp_path / name / str(vpu)).mkdir(parents=True)
            (tmp_path / name / str(vpu) / f"{name}.csv").write_text(lines)
    found = network.network_input_audit(spark, *[str(tmp_path / name) for name in text]).collect()
    assert {tuple(r) for r in found} == {
        (101, 2, "no_weights"), (101, 4, "no_location"), (101, 5, "not_in_network"), (101, 6, "not_in_network"),
        (101, 4, "unknown_downstream"), (101, 3, "wrong_upstream"), (102, 8, "wrong_upstream"),
    }


WARNINGS = "cycle timestamp_ntz, vpu int, LINKNO long"
