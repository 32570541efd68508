"""Water that enters a region as runoff against water that leaves it, to find forecasts with lost or doubled water."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.members import latest_delivery
from .inflow import inflow
from .quality import step_seconds


def outlets(connect: DataFrame) -> DataFrame:
    """``(vpu, rivid)`` of reaches that flow into no other reach of their VPU."""
    inside = connect.select("vpu", F.col("rivid").alias("down_id")).distinct()
    return connect.where("down_id != 0").join(inside, ["vpu", "down_id"], "left_anti").select("vpu", "rivid").union(
        connect.where("down_id = 0").select("vpu", "rivid")
    ).distinct()


def water_balance(runoff: DataFrame, weights: DataFrame, connect: DataFrame, parsed: DataFrame) -> DataFrame:
    """``runoff_m3``, ``outflow_m3`` and their ``ratio`` for each cycle, VPU and member that has both.

    ``parsed`` are delivered member rows with their file names parsed; only
    those at outlets are shuffled and cleaned.
    """
    keys = ["cycle", "vpu", "ensemble"]
    entered = inflow(runoff, weights).where("inflow_m3 IS NOT NULL").groupBy("cycle", "ensemble", "rivid").agg(F.sum("inflow_m3").alias("m3"))
    entered = entered.join(weights.select("vpu", "rivid").distinct(), "rivid").groupBy(*keys).agg(F.sum("m3").alias("runoff_m3"))
    flow = latest_delivery(parsed.join(outlets(connect), ["vpu", "rivid"], "left_semi")).where("qout IS NOT NULL")
    left = flow.groupBy(*keys).agg(F.sum(F.col("qout") * step_seconds("ensemble")).alias("outflow_m3"))
    return entered.join(left, keys).select(*keys, "runoff_m3", "outflow_m3", (F.col("outflow_m3") / F.nullif("runoff_m3", F.lit(0.0))).alias("ratio"))
