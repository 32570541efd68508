"""How good simulations and forecasts were, measured against what was observed or recorded later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from .gauges import repaired_gauges, series_rows
from .record import record_contributions


def observed_daily(values: DataFrame, gauges: DataFrame) -> DataFrame:
    """Gauge observations in m3/s by reach and date; several values of one date are averaged."""
    rows = series_rows(values).withColumns(
        {"gauge_num": F.col("site").try_cast("decimal(38,0)"), "observed": nan_to_null("flow_cms")}
    )
    rows = rows.where("observed IS NOT NULL").join(repaired_gauges(gauges).select("comid", "gauge_num"), "gauge_num")
    return rows.groupBy("comid", "date").agg(F.avg("observed").alias("observed"))


def simulation_skill(flow: DataFrame, values: DataFrame, gauges: DataFrame) -> DataFrame:
    """Bias, correlation, Nash-Sutcliffe and Kling-Gupta efficiency of every gauged reach.

    Only dates with both an observation and a simulated flow count, and only
    reaches with two of them. A score whose divisor is zero is NULL. The
    history is joined to the observed dates before anything else, so only the
    gauged part of it is grouped.
    """
    observed = observed_daily(values, gauges).withColumn("time", F.col("date").cast("timestamp_ntz"))
    simulated = flow.select(F.col("rivid").alias("comid"), "time", nan_to_null("qout").alias("simulated"))
    pairs = simulated.where("simulated IS NOT NULL").join(observed, ["comid", "time"])
    pairs = pairs.groupBy("comid", "time").agg(F.max("simulated").alias("s"), F.max("observed").alias("o"))
    stats = pairs.groupBy("comid").agg(
        F.count("*").cast("int").alias("n_days"),
        F.avg("s").alias("mean_s"), F.avg("o").alias("mean_o"),
        F.stddev_pop("s").alias("sd_s"), F.stddev_pop("o").alias("sd_o"),
        F.covar_pop("s", "o").alias("covariance"), F.avg(F.pow(F.col("s") - F.col("o"), 2)).alias("squared_error"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return a / F.nullif(b, F.lit(0.0))

    scores = stats.where("n_days >= 2").select(
        "comid", "n_days",
        ratio(F.col("mean_s"), F.col("mean_o")).alias("bias"),
        ratio(F.col("covariance"), F.col("sd_s") * F.col("sd_o")).alias("r"),
        (1 - ratio(F.col("squared_error"), F.col("sd_o") * F.col("sd_o"))).alias("nse"),
        ratio(F.col("sd_s"), F.col("sd_o")).alias("spread"),
    )
    distance = F.sqrt(F.pow(F.col("r") - 1, 2) + F.pow(F.col("spread") - 1, 2) + F.pow(F.col("bias") - 1, 2))
    return scores.select("comid", "n_days", "bias", "r", "nse", (1 - distance).alias("kge"))


def ranked_probability_score(flows: Column, truth: Column) -> Column:
    """Continuous ranked probability score of an ensemble, an array of flows, for one true value.

    The mean difference between all pairs of members follows from the sorted
    flows: the k-th of m (from 0) counts 2k + 1 - m times.
    """
    m = F.size(flows).cast("double")
    error = F.aggregate(flows, F.lit(0.0), lambda total, x: total + F.abs(x - truth)) / m
    weighted = F.transform(F.array_sort(flows), lambda x, k: x * (2 * k + 1 - m))
    return error - F.aggregate(weighted, F.lit(0.0), lambda total, x: total + x) / (m * m)


def forecast_verification(clean: DataFrame, nces: DataFrame) -> DataFrame:
    """Bias, root mean square error and probability score of past forecasts by VPU and days ahead.

    The truth is the yearly record, made of the first day of every cycle, so
    only forecasts from the second day on count. ``clean`` holds member rows
    and ``nces`` their ensemble means. Members of one reach and time are
    gathered first (at most 51), which leaves one row for the join.
    """
    record = record_contributions(nces).where("time IS NOT NULL").groupBy("vpu", "rivid", "time").agg(F.max_by("qout", "cycle").alias("truth"))
    lead_day = F.ceil(F.timestamp_diff("SECOND", F.col("cycle"), F.col("time")) / 86400).cast("int")
    members = clean.where(F.col("ensemble").between(1, 51) & F.col("qout").isNotNull() & (lead_day >= 2))
    forecasts = members.groupBy("cycle", "vpu", "rivid", "time").agg(F.collect_list(F.col("qout").cast("double")).alias("flows"))
    mean = F.aggregate("flows", F.lit(0.0), lambda total, x: total + x) / F.size("flows")
    cases = forecasts.join(record, ["vpu", "rivid", "time"]).select(
        "vpu", lead_day.alias("lead_day"), (mean - F.col("truth")).alias("error"),
        ranked_probability_score(F.col("flows"), F.col("truth")).alias("score"),
    )
    return cases.groupBy("vpu", "lead_day").agg(
        F.count("*").alias("n_cases"), F.avg("error").alias("bias"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg("score").alias("crps"),
    )
