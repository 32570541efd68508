"""The yearly 3-hourly forecast record holding the first-day mean of every cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import attach_group_values
from .products import first_time

RECORD_STEP_H = 3


def first_day_means(nces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Means tagged with ``t0`` and the record ``year`` of ``t0``, and the subset of the first day.

    The first day is the non-null means with ``t0 <= time < t0 + 1 day``.
    Fails when a cycle's first time is not on the 3-hour grid of the record.
    """
    t0 = first_time(nces)
    on_grid = (F.hour("t0") % RECORD_STEP_H == 0) & (F.minute("t0") == 0) & (F.second("t0") == 0)
    t0 = t0.withColumn(
        "year",
        F.when(on_grid, F.year("t0")).otherwise(F.raise_error(F.lit("cycle start is not on the 3-hour record grid")).cast("int")),
    )
    rows = attach_group_values(nces, t0, ["cycle", "vpu"])
    return rows, rows.filter(
        F.col("qout").isNotNull() & (F.col("time") >= F.col("t0")) & (F.col("time") < F.col("t0") + F.expr("INTERVAL 1 DAY"))
    )


def first_day_members(clean: DataFrame, starts: DataFrame) -> DataFrame:
    """The member rows whose means can lie in the first day of their cycle and VPU, for ``record_contributions``.

    ``starts`` has the earliest ``time`` of each member file. One limit on the
    hours since the cycle serves all folders, so some later rows can remain;
    it needs no join, and so Spark applies it before it shuffles the rows.
    """
    t0 = first_time(starts.where(F.col("ensemble").between(1, 51)))
    latest = t0.agg(F.max(F.col("t0") - F.col("cycle"))).first()[0]
    end = F.col("cycle") + F.lit(latest).cast("interval day to second") + F.expr("INTERVAL 1 DAY")
    return clean.where(F.coalesce(F.col("time") < end, F.lit(True)))


RECORD_KEYS = ("vpu", "year", "rivid")


def assemble_record(values: DataFrame, reaches: DataFrame) -> DataFrame:
    """Full record rows from the grid values ``(vpu, year, rivid, time, qout)`` and the reach-years.

    The grid itself is never shuffled: each reach-year lists the grid times
    it has values for (at most the 2928 steps of a year), and only the other
    grid times are generated, as NULL rows, next to the value rows.
    """
    keys = list(RECORD_KEYS)
    covered = values.groupBy(*keys).agg(F.collect_list("time").alias("_have"))
    jan1 = F.make_timestamp_ntz(F.col("year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    dec31 = F.make_timestamp_ntz(F.col("year"), F.lit(12), F.lit(31), F.lit(21), F.lit(0), F.lit(0))
    grid = F.sequence(jan1, dec31, F.expr("INTERVAL 3 HOURS"))
    have = F.coalesce(F.col("_have"), F.array().cast("array<timestamp_ntz>"))
    empty = reaches.select(*keys).distinct().join(covered, keys, "left").select(
        *keys, F.explode(F.array_except(grid, have)).alias("time"), F.lit(None).cast("double").alias("qout")
    )
    return values.select(*keys, "time", "qout").unionByName(empty)


def record_contributions(nces: DataFrame) -> DataFrame:
    """What each cycle adds to the record: ``vpu, year, cycle, rivid, time, qout``.

    Only values on the grid of the cycle's year count, so the last time of a
    cycle of 31 December adds nothing. Every reach of a cycle also has a row
    without a time, which keeps reaches without values in the record.
    """
    all_rows, day_one = first_day_means(nces)
    keys = ["vpu", "year", "cycle", "rivid"]
    on_grid = (F.hour("time") % RECORD_STEP_H == 0) & (F.minute("time") == 0) & (F.second("time") == 0)
    values = day_one.filter(on_grid & (F.year("time") == F.col("year"))).select(*keys, "time", F.col("qout").cast("double").alias("qout"))
    reaches = all_rows.select(*keys).distinct()
    return values.unionByName(reaches.withColumns({"time": F.lit(None).cast("timestamp_ntz"), "qout": F.lit(None).cast("double")}))


def record_from_contributions(contrib: DataFrame) -> DataFrame:
    """The yearly record of every (vpu, year, reach): latest contributing cycle per grid time, NULL if none."""
    values = contrib.filter(F.col("time").isNotNull()).groupBy(*RECORD_KEYS, "time").agg(F.max_by("qout", "cycle").alias("qout"))
    return assemble_record(values, contrib)


def record_upsert(nces: DataFrame) -> DataFrame:
    """Record rows ``(vpu, year, rivid, time, qout)`` from the means of all cycles.

    A grid time takes the value of the latest cycle whose first day covers
    it, NULL if none; the result does not depend on the order cycles arrive.
    Reaches of a (vpu, year) are those in that VPU's mean of any cycle of the
    year.
    """
    return record_from_contributions(record_contributions(nces))
