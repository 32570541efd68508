"""Gauge observations: matching service series to reaches and daily matrices in m3/s."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CFS_PER_CMS = 35.3146667  # cubic feet per second in one cubic metre per second


def repaired_gauges(gauges: DataFrame) -> DataFrame:
    """Gauge list with ids of exactly 7 characters given back their leading zero; ``gauge_num`` is the id as an integer."""
    gid = F.col("gage_id")
    station = F.when(F.length(gid) == 7, F.concat(F.lit("0"), gid)).otherwise(gid)
    return gauges.select("comid", station.alias("station_id"), station.try_cast("decimal(38,0)").alias("gauge_num"))


def series_rows(values: DataFrame) -> DataFrame:
    """Service rows with ``site`` (second ``:`` part of the name), ``date`` and the flow in m3/s (NULL if missing)."""
    site = F.split(F.col("series_name"), ":").getItem(1)
    v = F.trim(F.col("value"))
    flow = F.when(v == "", F.lit(None).cast("double")).otherwise(v.try_cast("double") / F.lit(CFS_PER_CMS))
    return values.select(
        site.alias("site"),
        F.to_date(F.substring("date_time", 1, 10)).alias("date"),
        flow.alias("flow_cms"),
    )


def gauge_to_reach(values: DataFrame, gauges: DataFrame) -> DataFrame:
    """One row per service series: its reach and repaired gauge id when the ids are equal as integers."""
    sites = series_rows(values).select("site").distinct().withColumn("gauge_num", F.col("site").try_cast("decimal(38,0)"))
    g = repaired_gauges(gauges)
    matched = sites.join(g, "gauge_num", "left")
    return matched.groupBy("site").agg(
        F.min_by(F.struct("comid", "station_id"), "comid").alias("g")
    ).select("site", F.col("g.comid").alias("comid"), F.col("g.station_id").alias("station_id"))


def unmatched_series(values: DataFrame, gauges: DataFrame) -> DataFrame:
    """Service series that belong to no gauge of the list."""
    return gauge_to_reach(values, gauges).filter(F.col("comid").isNull()).select("site")


def gauge_daily(values: DataFrame, gauges: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily flows in m3/s of reaches whose gauge has a value on every day of [start, end]."""
    days = (end - start).days + 1
    rows = series_rows(values).filter(
        F.col("date").between(F.lit(start), F.lit(end)) & F.col("flow_cms").isNotNull()
    )
    rows = rows.withColumn("gauge_num", F.col("site").try_cast("decimal(38,0)"))
    rows = rows.join(repaired_gauges(gauges).select("comid", "gauge_num"), "gauge_num", "inner")
    complete = rows.groupBy("comid", "site").agg(F.count("*").alias("n")).filter(F.col("n") == days)
    return rows.join(complete.select("comid", "site"), ["comid", "site"], "left_semi").select("date", "comid", "flow_cms")
