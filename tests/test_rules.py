"""Boundary rules of the products and checks, on small tables built in the test."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from flowcast.operators import  ensemble, gauges, quality, record, state
from flowcast.sources import members
from flowcast.sources.members import clean_member_rows

T0 = dt.datetime(2026, 6, 1, 3)
NCES = "cycle timestamp_ntz, vpu int, rivid bigint, time timestamp_ntz, qout double"
RP = "rivid bigint, rp2 double, rp5 double, rp10 double, rp25 double, rp50 double, rp100 double"
CYCLE = dt.datetime(2026, 6, 1)


def nces(spark, rows):
    return spark.createDataFrame(rows, NCES)


def by_comid(df):
    return {r.comid: r for r in df.collect()}


def test_record_keeps_first_day_strictly_and_latest_cycle_wins(spark):
    c1, c2 = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)
    t1, t2 = c1 + dt.timedelta(hours=3), c2 + dt.timedelta(hours=3)
    rows = [
        (c1, 1, 1, t1, 1.0),
        (c1, 1, 1, t1 + dt.timedelta(hours=21), 2.0),
        (c1, 1, 1, t1 + dt.timedelta(hours=24), 3.0),  # t0 + 24 h is outside the first day
        (c2, 1, 1, t2, 9.0),  # the later cycle overwrites the same time
    ]
    rec = {r.time: r.qout for r in record.record_upsert(nces(spark, rows)).collect()}
    assert len(rec) == 2920
    assert rec[t1] == 1.0
    assert rec[t1 + dt.timedelta(hours=21)] == 2.0
    assert rec[t2] == 9.0  # t1 + 24 h: only the second cycle covers it
    assert rec[t1 - dt.timedelta(hours=3)] is None


def test_record_fails_off_grid(spark):
    rows = [(CYCLE, 1, 1, dt.datetime(2026, 6, 1, 2), 1.0)]
    with pytest.raises(Exception, match="3-hour record grid"):
        record.record_upsert(nces(spark, rows)).collect()


def test_init_state_needs_eight_steps_in_every_reach(spark):
    full = [(CYCLE, 1, 1, T0 + dt.timedelta(hours=3 * i), float(i)) for i in range(8)]
    short = [(CYCLE, 2, 2, T0 + dt.timedelta(hours=3 * i), float(i)) for i in range(7)]
    other = [(CYCLE, 2, 3, T0 + dt.timedelta(hours=3 * i), float(i)) for i in range(9)]
    out = state.init_flows(nces(spark, full + short + other)).collect()
    assert [(r.vpu, r.rivid, r.qinit) for r in out] == [(1, 1, 7.0)]
    assert [(r.cycle, r.vpu) for r in state.short_series(nces(spark, full + short + other)).collect()] == [(CYCLE, 2)]


HIST = "rivid bigint, time timestamp_ntz, qout float"
CONNECT = "vpu int, pos bigint, rivid bigint, down_id bigint, n_up int, up_ids array<bigint>"


def test_seasonal_state_leap_day_rule_and_no_wrap(spark):
    connect = spark.createDataFrame([(1, 0, 1, 0, 0, []), (1, 1, 2, 0, 0, []), (1, 2, 9, 0, 0, [])], CONNECT)
    rows = [
        (1, dt.datetime(2024, 2, 29), 10.0),  # leap day: day 60
        (1, dt.datetime(2024, 3, 1), 20.0),  # lowered to 60 in a leap year
        (1, dt.datetime(2023, 3, 5), 99.0),  # day 64: outside [57, 63) for 1 March
        (2, dt.datetime(2023, 12, 31), 5.0),  # day 365 never wraps to the start of the year
        (2, dt.datetime(2023, 1, 2), 7.0),
    ]
    hist = spark.createDataFrame(rows, HIST)
    out = {r.rivid: r.qinit for r in state.seasonal_state(hist, connect, dt.date(2023, 3, 1)).collect()}
    assert out[1] == 15.0 and out[2] == 0.0 and out[9] == 0.0
    jan = {r.rivid: r.qinit for r in state.seasonal_state(hist, connect, dt.date(2023, 1, 2)).collect()}
    assert jan[2] == 7.0


def test_state_at_last_time_and_exact_time(spark):
    connect = spark.createDataFrame([(1, 0, 1, 0, 0, []), (1, 1, 2, 0, 0, [])], CONNECT)
    hist = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), 1.0), (1, dt.datetime(2025, 1, 2), 2.0),
                                  (1, dt.datetime(2025, 1, 2), 2.0), (3, dt.datetime(2025, 1, 2), 8.0)], HIST)
    last = {r.rivid: r.qinit for r in state.state_at(hist, connect).collect()}
    assert last == {1: 2.0, 2: 0.0}
    at = {r.rivid: r.qinit for r in state.state_at(hist, connect, at=dt.datetime(2025, 1, 1)).collect()}
    assert at == {1: 1.0, 2: 0.0}


LISTING = "path string, is_dir boolean, size_bytes bigint, modified timestamp_ntz"


def listing(spark, paths):
    """Entries ending in ``.nc`` are files, all others folders."""
    now = dt.datetime(2026, 6, 6)
    return spark.createDataFrame([(p, not p.endswith(".nc"), 0, now) for p in paths], LISTING)


def test_gauge_ids_repair_and_complete_window(spark):
    g = spark.createDataFrame([(11, "1234567"), (22, "07654321"), (33, "123456789012345")], "comid bigint, gage_id string")
    start, end = dt.date(2025, 10, 1), dt.date(2025, 10, 3)

    def series(site, days, value="35.3146667"):
        return [(f"USGS:{site}:00060:00003", f"2025-10-0{d}T00:00:00.000-05:00", value) for d in days]

    vals = spark.createDataFrame(
        series("01234567", [1, 2, 3]) + series("07654321", [1, 2]) + series("123456789012345", [1, 2, 3], "")
        + series("99999999", [1, 2, 3]),
        "series_name string, date_time string, value string",
    )
    matched = {r.site: (r.comid, r.station_id) for r in gauges.gauge_to_reach(vals, g).collect()}
    assert matched["01234567"] == (11, "01234567")
    assert matched["99999999"] == (None, None)
    daily = gauges.gauge_daily(vals, g, start, end).collect()
    assert {r.comid for r in daily} == {11}
    assert all(math.isclose(r.flow_cms, 1.0) for r in daily)


def brute_force_calendar(start, stop, months, monthdays, weekdays, times):
    out = []
    d = start.date()
    while d <= stop.date():
        last = (dt.date(d.year + d.month // 12, d.month % 12 + 1, 1) - dt.timedelta(days=1)).day
        md = any((m > 0 and d.day == m) or (m < 0 and d.day == last + m + 1) for m in monthdays)
        wd = d.isoweekday() in weekdays
        ok = d.month in months and (md or wd or (not monthdays and not weekdays))
        if ok:
            for t in times:
                at = dt.datetime.combine(d, t)
                if start <= at < stop:
                    out.append(at)
        d += dt.timedelta(days=1)
    return out


def test_compare_flows_same_table_is_same(spark):
    hist = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), 1.0), (1, dt.datetime(2025, 1, 2), float("nan"))], HIST)
    r = quality.compare_flows(hist, hist).collect()[0]
    assert r.same and r.n_diff_series == 0 and r.decimals == 7


def test_ingest_ignores_repeated_rows_and_prefers_latest_delivery(spark):
    schema = "source_file string, rivid bigint, time timestamp_ntz, qout float, landed_at timestamp_ntz"
    f = "outputs/20260601.00/Qout_101_7.nc"
    early, late = dt.datetime(2026, 6, 1, 8), dt.datetime(2026, 6, 2, 8)
    rows = [
        (f, 1, T0, 1.0, early),
        (f, 1, T0, 2.0, late),  # a rerun landed later wins
        (f, 2, T0, None, late),
        (f, 2, T0, 3.0, late),  # the larger of two values landed together
        (f, 3, T0, float("nan"), early),  # NaN becomes NULL
        ("outputs/bad/Qout_x.nc", 4, T0, 1.0, early),  # a name that does not parse
    ]
    df = spark.createDataFrame(rows, schema)
    once = {r.rivid: r.qout for r in clean_member_rows(df).collect()}
    twice = {r.rivid: r.qout for r in clean_member_rows(df.unionByName(df)).collect()}
    assert once == twice == {1: 2.0, 2: 3.0, 3: None}


def test_ensemble_mean_ignores_member_52_and_missing_members(spark):
    clean = spark.createDataFrame(
        [(CYCLE, 1, 1, 1, T0, 2.0, T0), (CYCLE, 1, 2, 1, T0, None, T0), (CYCLE, 1, 3, 1, T0, 4.0, T0),
         (CYCLE, 1, 52, 1, T0, 100.0, T0), (CYCLE, 1, 52, 2, T0, 5.0, T0)],
        "cycle timestamp_ntz, vpu int, ensemble int, rivid bigint, time timestamp_ntz, qout double, landed_at timestamp_ntz",
    )
    out = {r.rivid: r.qout for r in ensemble.ensemble_mean(clean).collect()}
    assert out == {1: 3.0}


def test_connectivity_csv_keeps_line_order_and_upstream_list(spark, tmp_path):
    from flowcast.sources import dimensions

    path = tmp_path / "rapid_connect.csv"
    path.write_text("30,0,2,10,20\n10,30,0,0,0\n20,30,0,0,0\n")
    df = dimensions.read_connect_csv(spark, str(path), 101).orderBy("pos").collect()
    assert [r.rivid for r in df] == [30, 10, 20]
    assert df[0].up_ids == [10, 20] and df[1].up_ids == []


def test_member_files_scan_names_rows_by_file(spark, tmp_path):
    from flowcast.sources.members import clean_member_rows, scan_member_files

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tmp_path / "outputs" / "20260601.00"
    folder.mkdir(parents=True)
    table = pa.table({"rivid": pa.array([1], pa.int64()), "time": pa.array([T0], pa.timestamp("us")),
                      "qout": pa.array([2.5], pa.float32()), "landed_at": pa.array([T0], pa.timestamp("us"))})
    pq.write_table(table, str(folder / "Qout_101_7.parquet"))
    df = scan_member_files(spark, str(tmp_path / "outputs" / "*" / "*.parquet"))
    out = clean_member_rows(df).collect()
    assert [(r.cycle, r.vpu, r.ensemble, r.qout) for r in out] == [(CYCLE, 101, 7, 2.5)]


def test_rows_with_counted_files_are_not_read_before_they_are_needed(spark):
    names = [f"outputs/20260601.00/Qout_101_{m}.nc" for m in (1, 1, 2)] + ["outputs/notes.txt"]
    rows = spark.createDataFrame([(n, k, T0, 1.5, T0) for k, n in enumerate(names)], "source_file string, rivid bigint, time timestamp_ntz, qout float, landed_at timestamp_ntz")
    files = members.counted_files(rows)
    assert {r.source_file: r.n_rows for r in files.collect()} == {names[0]: 2, names[2]: 1, names[3]: 1}
    assert sorted(r.rivid for r in clean_member_rows(rows, files).collect()) == [0, 1, 2]
    clean_member_rows(rows.where(F.raise_error(F.lit("the rows were read")).isNull()), files)


def test_a_tree_of_files_is_read_once_before_the_rows(spark, tmp_path, monkeypatch):
    """A repeated row, missing flows and a file without rows, beside files that aren't member output."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from flowcast.plans import forecast

    later = T0 + dt.timedelta(hours=1)
    delivered = {"Qout_101_1.nc": [(1, T0, 1.0, T0), (1, T0, 1.0, T0), (1, T0, 2.0, later)], "Qout_101_2.nc": [(1, T0, math.nan, T0), (2, T0, None, T0)],
                 "Qout_101_3.nc": [], "Qout_101.nc": [(1, T0, 9.0, T0)], "nces_avg_101.nc": [(1, T0, 9.0, T0)]}
    schema = pa.schema({"rivid": pa.int64(), "time": pa.timestamp("us"), "qout": pa.float32(), "landed_at": pa.timestamp("us")})
    folder = tmp_path / "20260601.00"
    folder.mkdir()
    for name, rows in delivered.items():
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), str(folder / name))
    monkeypatch.setattr(type(spark.range(1)), "count", lambda rows: pytest.fail("the files were opened only to count their rows"))
    found = forecast.members_from_files(spark, str(tmp_path), ".nc").collect()
    assert sorted((r.cycle, r.vpu, r.ensemble, r.rivid, r.time, r.qout) for r in found) == [
        (CYCLE, 101, 1, 1, T0, 2.0), (CYCLE, 101, 2, 1, T0, None), (CYCLE, 101, 2, 2, T0, None),
    ]


def test_time_range_inclusive_with_zone_and_index_precedence(spark):
    from flowcast.operators import series

    hist = spark.createDataFrame([(1, dt.datetime(2025, 1, d), float(d)) for d in range(1, 6)], HIST)
    plain = series.time_range(hist, dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 4))
    assert sorted(r.time.day for r in plain.collect()) == [2, 3, 4]
    # 2 January 18:00 in Chicago is 3 January 00:00 UTC
    zoned = series.time_range(hist, dt.datetime(2025, 1, 2, 18), None, zone="America/Chicago")
    assert sorted(r.time.day for r in zoned.collect()) == [3, 4, 5]
    picked = series.time_index_select(hist, start=0, end=2, index=4, indices=[1, 3])
    assert sorted(r.time_index for r in picked.collect()) == [1, 3]
    ranged = series.time_index_select(hist, start=3, index=0)
    assert sorted(r.time_index for r in ranged.collect()) == [3, 4]
    single = series.time_index_select(hist, index=0)
    assert [r.time.day for r in single.collect()] == [1]


def test_member_steps_and_chronometry(spark):
    from flowcast.operators import inflow

    members = spark.createDataFrame([(1,), (52,)], "ensemble int")
    steps = inflow.expected_forcing_steps(members).groupBy("ensemble").count().collect()
    assert {r.ensemble: r["count"] for r in steps} == {1: 85, 52: 125}
    chrono = {r.ensemble: (r.step_seconds, r.horizon_hours) for r in quality.chronometry(members).collect()}
    assert chrono == {1: (10800, 360), 52: (3600, 240)}


@pytest.mark.parametrize("n,groups", [(1, 1), (5, 7), (7, 7), (10, 4), (13, 6), (22, 4), (100, 7), (3, 2)])
def test_partition_ranges_cover_every_item_once_in_order(spark, n, groups):
    from flowcast.operators.ordering import partition_ranges

    items = spark.createDataFrame([(i * 3 % 97, i) for i in range(n)], "rivid bigint, pos bigint")
    got = sorted((r.item_index, r.grp) for r in partition_ranges(items, ["pos"], groups).collect())
    d = n / groups
    expect = [(i, next(g for g in range(groups) if round(d * g) <= i < round(d * (g + 1)))) for i in range(n)]
    assert got == expect  # Python's round halves to even, as the rule asks


def test_partitions_of_member_rows_grow_with_the_table_and_split_a_long_history(spark, monkeypatch):
    monkeypatch.setattr(members, "TASK_ROWS", 2, raising=False)
    rows = [(f"outputs/202606{d:02d}.00/Qout_101_1.nc", 7, T0 + dt.timedelta(days=d), 1.0, T0) for d in range(1, 31)]
    clean = clean_member_rows(spark.createDataFrame(rows, "source_file string, rivid long, time timestamp_ntz, qout double, landed_at timestamp_ntz"))
    found = clean.select(F.spark_partition_id().alias("p"), "cycle").collect()
    assert len(found) == 30
    assert len({r.p for r in found}) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_partitions_of_member_rows_are_not_merged_into_large_ones(spark, monkeypatch):
    monkeypatch.setattr(members, "TASK_ROWS", 2)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    rows = [(f"outputs/202606{d:02d}.00/Qout_101_1.nc", 7, T0 + dt.timedelta(days=d), 1.0, T0) for d in range(1, 31)]
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        clean = clean_member_rows(spark.createDataFrame(rows, "source_file string, rivid long, time timestamp_ntz, qout double, landed_at timestamp_ntz"))
        found = clean.select(F.spark_partition_id().alias("p"), "cycle").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len(found) == 30
    assert len({r.p for r in found}) > 8


def test_a_large_member_table_is_dealt_over_few_partitions_before_many(spark, monkeypatch):
    monkeypatch.setattr(members, "TASK_ROWS", 2)
    monkeypatch.setattr(members, "DIRECT_PARTITIONS", 4, raising=False)
    rows = [(f"outputs/202606{d:02d}.00/Qout_101_1.nc", 7, T0 + dt.timedelta(days=d), float(d), T0) for d in range(1, 31)]
    clean = clean_member_rows(spark.createDataFrame(rows, "source_file string, rivid long, time timestamp_ntz, qout double, landed_at timestamp_ntz"))
    assert sorted(r.qout for r in clean.collect()) == [float(d) for d in range(1, 31)]
    plan = clean._jdf.queryExecution().executedPlan().toString()
    first, then = (re.search(rf"hashpartitioning\(cycle#\d+, vpu#\d+, rivid#\d+L, {n}\), REPARTITION_BY_NUM", plan) for n in (4, 16))
    assert first and then
