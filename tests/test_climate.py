"""Floods, months and corrected flows of small histories, and lines of long connection lists."""

import datetime as dt

from flowcast.operators import balance, climate, exports

START = dt.datetime(2024, 1, 1)
HIST = "rivid long, time timestamp_ntz, qout double"
LIMITS = "rivid long, rp2 double, rp5 double, rp10 double, rp25 double, rp50 double, rp100 double"


def daily(spark, flows, reach=1, start=START):
    return spark.createDataFrame([(reach, start + dt.timedelta(days=k), q) for k, q in enumerate(flows) if q != "gap"], HIST)


def test_missing_days_neither_end_nor_lengthen_a_flood(spark):
    nan = float("nan")
    hist = daily(spark, [5.0, 7.0, None, "gap", nan, 9.0, 9.0, 1.0, 5.0, 4.9, 20.0])
    hist = hist.union(hist).union(daily(spark, [99.0], reach=2))
    limits = spark.createDataFrame([(1, 5.0, nan, 9.0, 8.0, None, 21.0), (2, nan, 1.0, 1.0, 1.0, 1.0, 1.0)], LIMITS)
    day = lambda k: START + dt.timedelta(days=k)
    found = sorted(tuple(r)[1:] for r in climate.flood_events(hist, limits).collect())
    assert found == [
        (day(0), day(6), 4, 9.0, day(5), 30.0 * 86400, 25), (day(8), day(8), 1, 5.0, day(8), 5.0 * 86400, 2), (day(10), day(10), 1, 20.0, day(10), 20.0 * 86400, 25),
    ]


def test_a_single_year_is_normal(spark):
    r = climate.monthly_flow_rank(daily(spark, [1.0, 3.0, None])).collect()
    assert [tuple(x) for x in r] == [(1, dt.date(2024, 1, 1), 2.0, 1, 2.0, 0.5)]


def test_corrected_flows_take_the_place_of_the_observed_ones(spark):
    gauges = spark.createDataFrame([(1, "01234567")], "comid long, gage_id string")
    feet = 35.3146667
    observed = [("USGS:01234567:00060:00003", f"2023-01-{k:02d}T00:00:00.000-05:00", str(q * feet)) for k, q in enumerate((10.0, 20.0, 40.0), 1)]
    values = spark.createDataFrame(observed, "series_name string, date_time string, value string")
    flows = [4.0, 1.0, 2.0, 2.0, 8.0]
    for factor in (1, 2):
        rows = climate.bias_corrected_simulation(daily(spark, [q * factor for q in flows] + [None] * 26 + [5.0]), values, gauges).collect()
        corrected = {r.date.day: round(r.corrected, 3) for r in rows}
        assert corrected == {1: 30.0, 2: 10.0, 3: 15.0, 4: 15.0, 5: 40.0}


def test_reaches_that_leave_their_region_are_outlets(spark):
    rows = [(1, 10, 11), (1, 11, 0), (1, 12, 20), (2, 20, 21), (2, 21, 99)]
    found = balance.outlets(spark.createDataFrame(rows, "vpu int, rivid long, down_id long"))
    assert sorted(map(tuple, found.collect())) == [(1, 11), (1, 12), (2, 21)]


def test_hydrograph_lines_keep_the_order_of_long_connection_lists(spark, monkeypatch):
    monkeypatch.setattr(exports, "IHG_SEGMENT", 4)
    reaches = [17 * k % 101 for k in range(1, 24)]
    connections = spark.createDataFrame([(1, k, 0, 0.0, r) for k, r in enumerate(reaches)], "vpu int, link_id int, node_id int, baseflow double, rivid long")
    flow = spark.createDataFrame([(r, START, float(r)) for r in reaches], HIST)
    lines = {r.line_no: r.line for r in exports.export_ihg(flow, connections, flow.select("time")).collect()}
    assert lines[len(reaches) + 3] == "INPUT 2024 01 01 00 00 " + " ".join(f"{r}.00000" for r in reaches)
