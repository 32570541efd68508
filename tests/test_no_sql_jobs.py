"""Jobs without a SQL statement, checked against a direct computation on small tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from flowcast.operators import quality, runs
from flowcast.plans import forecast

DAY = dt.timedelta(days=1)


def brute_force_concat(run_rows, start, step, qinit):
    """Run after run, each starting where the previous one ended."""
    out = {}
    offset = 0
    for run_id in sorted(run_rows):
        rows = run_rows[run_id]
        n = max(i for _, i, _ in rows) + 1
        for rivid, i, q in rows:
            out[(rivid, start + step * (offset + i + 1))] = q
        offset += n
    for rivid in {r for rows in run_rows.values() for r, _, _ in rows}:
        out[(rivid, start)] = qinit.get(rivid, 0.0)
    return out


def test_concat_runs_matches_a_loop(spark):
    run_rows = {
        0: [(1, 0, 1.0), (1, 1, 2.0), (2, 0, 5.0), (2, 1, 6.0)],
        1: [(1, 0, 3.0), (1, 1, 4.0), (1, 2, 4.5), (2, 0, 7.0), (2, 1, 8.0), (2, 2, 8.5)],
        2: [(1, 0, 9.0), (2, 0, 10.0)],
    }
    df = spark.createDataFrame([(k, r, i, q) for k, rows in run_rows.items() for r, i, q in rows],
                               "run_id int, rivid bigint, step_index int, qout double")
    qinit = spark.createDataFrame([(1, 0.5)], "rivid bigint, qinit double")
    start = dt.datetime(2020, 1, 1)
    got = {(r.rivid, r.time): r.qout for r in runs.concat_runs(df, start, 86400, qinit).collect()}
    assert got == brute_force_concat(run_rows, start, DAY, {1: 0.5})


def test_concat_runs_fails_when_reach_sets_differ(spark):
    df = spark.createDataFrame([(0, 1, 0, 1.0), (1, 2, 0, 2.0)], "run_id int, rivid bigint, step_index int, qout double")
    try:
        runs.concat_runs(df, dt.datetime(2020, 1, 1), 86400).collect()
    except Exception as e:
        assert "same reaches" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_compare_tables_counts_key_and_value_mismatches(spark):
    schema = "rivid bigint, time timestamp_ntz, qout double"
    t = dt.datetime(2025, 1, 1)
    a = spark.createDataFrame([(1, t, 1.001), (2, t, 2.0), (3, t, 3.0)], schema)
    b = spark.createDataFrame([(1, t, 1.004), (2, t, 2.02), (4, t, 3.0)], schema)
    r = quality.compare_tables(a, b, key=["rivid", "time"], decimals=2).collect()[0]
    assert (r.rows_a, r.rows_b, r.key_mismatches, r.value_mismatches) == (3, 3, 2, 1)
    assert r.same_header and r.same_shape and not r.same_key and not r.same
    same = quality.compare_tables(a, a, key=["rivid", "time"]).collect()[0]
    assert same.same


LISTING = "path string, is_dir boolean, size_bytes bigint, modified timestamp_ntz"


def test_daily_cycle_counts_agree_with_the_single_jobs(spark, sf_small):
    summary = forecast.daily_forecast_cycle(spark, sf_small)
    totals = summary.agg(*[F.sum(c).alias(c) for c in ("n_mean_rows", "n_map_rows", "n_warnings", "n_states")]).collect()[0]
    assert totals.n_mean_rows == forecast.ensemble_mean_job(spark, sf_small).count()
    assert totals.n_map_rows == forecast.map_style_table_job(spark, sf_small).count()
    assert totals.n_warnings == forecast.forecast_warnings_job(spark, sf_small).count()
    assert totals.n_states == forecast.init_flows_job(spark, sf_small).count()


def test_daily_cycle_for_one_cycle_keeps_only_that_cycle(spark, sf_small):
    one = dt.datetime(2026, 6, 3)
    summary = forecast.daily_forecast_cycle(spark, sf_small, cycle=one).collect()
    assert summary and {r.cycle for r in summary} == {one}
    full = {(r.cycle, r.vpu): r.n_map_rows for r in forecast.daily_forecast_cycle(spark, sf_small).collect()}
    assert all(full[(r.cycle, r.vpu)] == r.n_map_rows for r in summary)
