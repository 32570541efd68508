"""Rules at the ends of years, calendars, files and ranges."""

import datetime as dt

from pyspark.sql import functions as F
from flowcast.operators import quality, record
from flowcast.sources import dimensions


def test_last_cycle_of_a_year_adds_no_row_beyond_the_grid(spark):
    cycle = dt.datetime(2026, 12, 31)
    rows = [(cycle, 101, 1, cycle + dt.timedelta(hours=3 * k), 1.0) for k in range(1, 17)]
    means = spark.createDataFrame(rows, "cycle timestamp_ntz, vpu int, rivid long, time timestamp_ntz, qout double")
    rows = record.record_upsert(means).groupBy("year").count().collect()
    assert {r["year"]: r["count"] for r in rows} == {2026: 2920}


def test_connectivity_keeps_upstream_ids_of_longer_lines(spark, tmp_path):
    (tmp_path / "rapid_connect.csv").write_text("5,0,0\n7,5,2,10,20\n")
    rows = dimensions.read_connect_csv(spark, str(tmp_path / "rapid_connect.csv"), 101).orderBy("pos").collect()
    assert [(r.rivid, r.down_id, r.up_ids) for r in rows] == [(5, 0, []), (7, 5, [10, 20])]


def test_all_reaches_without_location_are_listed(spark):
    clean = spark.range(60).select(F.lit(101).alias("vpu"), F.col("id").alias("rivid"))
    reaches = spark.createDataFrame([(0, 1.0, 2.0, 3.0)], "linkno long, lat double, lon double, elevation double")
    try:
        quality.add_lat_lon_z(clean, reaches).collect()
        raise AssertionError("59 reaches have no location")
    except ValueError as error:
        assert spark.read.parquet(str(error).rsplit(" ", 1)[1]).count() == 59


def test_repeated_rows_do_not_multiply_in_a_comparison(spark):
    table = spark.createDataFrame([(1, 1.0), (1, 1.0), (1, 2.0), (2, 5.0)], "rivid long, qout double")
    r = quality.compare_tables(table, table, key=["rivid"]).first()
    assert (r.rows_a, r.rows_b, r.value_mismatches, r.same) == (4, 4, 0, True)


def test_outlook_of_a_small_ensemble(spark):
    from flowcast.operators import outlook

    at = dt.datetime(2026, 6, 1, 3)
    rows = [(dt.datetime(2026, 6, 1), 101, 1, m, at, q) for m, q in [(1, 1.0), (2, 2.0), (3, 4.0), (4, None), (52, 9.0)]]
    clean = spark.createDataFrame(rows, "cycle timestamp_ntz, vpu int, rivid long, ensemble int, time timestamp_ntz, qout float")
    r = outlook.forecast_stats(clean).first()
    assert (r.n_members, r.flow_min, r.flow_25p, r.flow_median, r.flow_75p, r.flow_max, r.high_res) == (3, 1.0, 1.5, 2.0, 3.0, 4.0, 9.0)
    limits = spark.createDataFrame([(1, 2.0, 4.0, 5.0, float("nan"), None, 1.0)], "rivid long, rp2 double, rp5 double, rp10 double, rp25 double, rp50 double, rp100 double")
    p = outlook.flood_probability(clean, limits).first()
    assert (p.n_members, round(p.p2, 3), round(p.p5, 3), p.p10, p.p25, p.p50, p.p100) == (3, 0.667, 0.333, 0.0, None, None, 1.0)


def test_warning_changes_between_cycles(spark):
    from flowcast.operators import outlook

    days = [dt.datetime(2026, 6, d) for d in (1, 2, 3)]
    exceeded = lambda level: [days[0] if k <= level else None for k in outlook.RETURN_PERIODS]
    rows = [(days[0], 101, 1, 5.0, *exceeded(2)), (days[0], 101, 2, 6.0, *exceeded(5)), (days[1], 101, 1, 7.0, *exceeded(10)), (days[1], 101, 3, 8.0, *exceeded(2))]
    dates = ", ".join(f"date_exceeds_return_period_{k} timestamp_ntz" for k in outlook.RETURN_PERIODS)
    warnings = spark.createDataFrame(rows, f"cycle timestamp_ntz, vpu int, LINKNO long, max_forecasted_flow double, {dates}")
    means = spark.createDataFrame([(d, 101) for d in days], "cycle timestamp_ntz, vpu int")
    found = {(r.cycle.day, r.LINKNO): (r.status, r.level_before, r.level_now) for r in outlook.warning_changes(warnings, means).collect()}
    assert found == {(2, 1): ("raised", 2, 10), (2, 2): ("withdrawn", 5, 0), (2, 3): ("new", 0, 2), (3, 1): ("withdrawn", 10, 0), (3, 3): ("withdrawn", 2, 0)}
