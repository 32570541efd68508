"""Consecutive routing runs joined end to end into one series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from ..functions.times import wall_clock


def run_offsets(runs: DataFrame) -> DataFrame:
    """Steps of each run and the number of steps before it, in ``run_id`` order.

    One row per run: the table is as long as the list of runs, so the
    ordering window over it is a single small task.
    """
    lengths = runs.groupBy("run_id").agg((F.max("step_index") + 1).alias("n_steps"))
    before = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    return lengths.withColumn("offset", F.coalesce(F.sum("n_steps").over(before), F.lit(0)))


def reach_set_mismatch(runs: DataFrame) -> DataFrame:
    """Reaches missing from some run (all runs must hold the same reaches)."""
    n_runs = runs.select("run_id").distinct().agg(F.count("*")).scalar()
    per_reach = runs.select("run_id", "rivid").distinct().groupBy("rivid").agg(F.count("*").alias("n_runs"))
    return per_reach.filter(F.col("n_runs") != n_runs)


def concat_runs(
    runs: DataFrame, start: dt.datetime, step_seconds: int, qinit: DataFrame | None = None
) -> DataFrame:
    """One series per reach: the initial flow at ``start``, then run after run.

    ``runs`` holds ``run_id, rivid, step_index, qout`` (``step_index`` from 0
    within a run). Step ``i`` of run ``k`` lands at ``start + step * (offset_k
    + i + 1)`` where ``offset_k`` is the number of steps of the runs before
    ``k``, so each run starts where the previous one ended. The first row of
    every reach is its ``qinit`` (``rivid, qinit``), 0 where none is given.
    The job fails when the runs do not hold the same reaches.
    """
    offsets = run_offsets(runs)
    t0 = wall_clock(start)

    def at(steps):
        return t0 + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (steps * step_seconds).cast("decimal(18,6)"))

    body = runs.join(F.broadcast(offsets.select("run_id", "offset")), "run_id").select(
        "rivid", at(F.col("offset") + F.col("step_index") + 1).alias("time"), F.col("qout").cast("double").alias("qout")
    )
    reaches = runs.select("rivid").distinct()
    if qinit is not None:
        first = reaches.join(qinit.select("rivid", "qinit"), "rivid", "left").select(
            "rivid", t0.alias("time"), F.coalesce(F.col("qinit").cast("double"), F.lit(0.0)).alias("qout")
        )
    else:
        first = reaches.select("rivid", t0.alias("time"), F.lit(0.0).alias("qout"))
    n_bad = reach_set_mismatch(runs).agg(F.count("*")).scalar()
    check = F.assert_true(n_bad == 0, F.lit("the runs do not hold the same reaches"))
    return first.unionByName(body).filter(F.coalesce(check.cast("boolean"), F.lit(True)))
