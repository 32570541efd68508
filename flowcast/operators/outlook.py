"""What the whole ensemble says: spread of the flows, chance of a flood, and changes of warnings between cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HIGH_RES_MEMBER = 52
RETURN_PERIODS = (2, 5, 10, 25, 50, 100)


def forecast_stats(clean: DataFrame) -> DataFrame:
    """Lowest, quartile, median and highest flow of the ensemble per reach and time, beside the high-resolution flow.

    Times that only the high-resolution member has give no row.
    """
    in_ensemble = F.col("ensemble") < HIGH_RES_MEMBER
    flow = F.when(in_ensemble, F.col("qout").cast("double"))
    stats = clean.groupBy("cycle", "vpu", "rivid", "time").agg(
        F.count_if(in_ensemble).alias("n_rows"),
        F.count(flow).cast("int").alias("n_members"),
        F.min(flow).alias("flow_min"),
        F.percentile(flow, [0.25, 0.5, 0.75]).alias("q"),
        F.max(flow).alias("flow_max"),
        F.max(F.when(~in_ensemble, F.col("qout").cast("double"))).alias("high_res"),
    )
    quantile = lambda k, name: F.get("q", F.lit(k)).alias(name)
    return stats.where("n_rows > 0").select(
        "cycle", "vpu", "rivid", "time", "n_members", "flow_min",
        quantile(0, "flow_25p"), quantile(1, "flow_median"), quantile(2, "flow_75p"), "flow_max", "high_res",
    )


def flood_probability(clean: DataFrame, return_periods: DataFrame) -> DataFrame:
    """Per reach and day the share of ensemble members whose largest flow reaches each flood threshold.

    Reaches without thresholds give no row; a null or NaN threshold gives a null share.
    """
    rows = clean.where((F.col("ensemble") < HIGH_RES_MEMBER) & F.col("qout").isNotNull())
    peaks = rows.groupBy("cycle", "vpu", "rivid", F.to_date("time").alias("day"), "ensemble").agg(F.max("qout").cast("double").alias("peak"))

    def share(k: int) -> Column:
        limit = F.nanvl(F.col(f"rp{k}").cast("double"), F.lit(None).cast("double"))
        return F.avg((F.col("peak") >= limit).cast("double")).alias(f"p{k}")

    keys = ["cycle", "vpu", "rivid", "day"]
    return peaks.join(return_periods, "rivid").groupBy(*keys).agg(F.count("*").cast("int").alias("n_members"), *map(share, RETURN_PERIODS))


def warning_changes(warnings: DataFrame, nces: DataFrame) -> DataFrame:
    """Warnings of each cycle against those of the cycle before it in the same VPU.

    Cycles are those of the ensemble means ``nces``, with or without warnings.
    The level is the largest return period that the forecast exceeds.
    """
    level = F.coalesce(*[F.when(F.col(f"date_exceeds_return_period_{k}").isNotNull(), k) for k in reversed(RETURN_PERIODS)], F.lit(0))
    levels = warnings.select("cycle", "vpu", "LINKNO", level.alias("level"), F.col("max_forecasted_flow").cast("double").alias("peak"))
    cycles = nces.select("cycle", "vpu").distinct()
    cycles = cycles.withColumn("earlier", F.lag("cycle").over(Window.partitionBy("vpu").orderBy("cycle"))).where("earlier IS NOT NULL")
    now = levels.join(cycles, ["cycle", "vpu"]).select("cycle", "vpu", "LINKNO", F.col("level").alias("level_now"), F.col("peak").alias("peak_now"))
    before = levels.withColumnRenamed("cycle", "earlier").join(cycles, ["earlier", "vpu"]).select(
        "cycle", "vpu", "LINKNO", F.col("level").alias("level_before"), F.col("peak").alias("peak_before")
    )
    both = now.join(before, ["cycle", "vpu", "LINKNO"], "full")
    status = (
        F.when(F.col("level_before").isNull(), "new").when(F.col("level_now").isNull(), "withdrawn")
        .when(F.col("level_now") > F.col("level_before"), "raised").when(F.col("level_now") < F.col("level_before"), "lowered").otherwise("same")
    )
    levels = [F.coalesce(f"level_{x}", F.lit(0)).cast("int").alias(f"level_{x}") for x in ("before", "now")]
    return both.select("cycle", "vpu", "LINKNO", status.alias("status"), *levels, "peak_before", "peak_now")
