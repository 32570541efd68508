"""Canonical flow schema: alias resolution and dense array layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accepted column names per role, in order of preference.
ID_ALIASES = ("rivid", "COMID", "station", "DrainLnID", "FEATUREID")
FLOW_ALIASES = ("Qout", "streamflow", "m3_riv")
TIME_ALIASES = ("time", "Time")


def _resolve(columns: list[str], aliases: tuple[str, ...], override: str | None, role: str) -> str:
    if override is not None:
        if override not in columns:
            raise ValueError(f"{role} column {override!r} not found")
        return override
    for a in aliases:
        if a in columns:
            return a
    raise ValueError(f"no {role} column among {aliases}")


def normalise_schema(df: DataFrame, id: str | None = None, flow: str | None = None, time: str | None = None) -> DataFrame:
    """Rows unchanged with the id, flow and time columns renamed ``rivid``, ``qout``, ``time``."""
    cols = df.columns
    c_id = _resolve(cols, ID_ALIASES, id, "id")
    c_flow = _resolve(cols, FLOW_ALIASES, flow, "flow")
    c_time = _resolve(cols, TIME_ALIASES, time, "time")
    return df.select(F.col(c_id).alias("rivid"), F.col(c_time).alias("time"), F.col(c_flow).alias("qout"))


def dense_to_long(df: DataFrame, axis_order: str) -> DataFrame:
    """Long rows ``(rivid, time, qout)`` from dense arrays.

    ``axis_order="rivid_time"``: rows ``(rivid, times array, qout array)``, one
    array element per time. ``axis_order="time_rivid"``: rows ``(time,
    rivids array, qout array)``, one element per reach.
    """
    if axis_order == "rivid_time":
        z = df.select("rivid", F.explode(F.arrays_zip(F.col("times").alias("t"), F.col("qout").alias("q"))).alias("z"))
        return z.select("rivid", F.col("z.t").alias("time"), F.col("z.q").cast("double").alias("qout"))
    if axis_order == "time_rivid":
        z = df.select("time", F.explode(F.arrays_zip(F.col("rivids").alias("r"), F.col("qout").alias("q"))).alias("z"))
        return z.select(F.col("z.r").alias("rivid"), "time", F.col("z.q").cast("double").alias("qout"))
    raise ValueError("axis_order must be 'rivid_time' or 'time_rivid'")
