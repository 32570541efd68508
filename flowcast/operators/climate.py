"""What the simulated history tells of each reach: its floods, its wet and dry months, and its flows corrected by observations.

History tables hold ``rivid, time, qout``. Null and NaN flows count as missing
and repeated rows once. Windows run within one reach, whose length is bounded by the years of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .outlook import RETURN_PERIODS
from .products import clean_thresholds
from .skill import observed_daily
from .state import unique_flow

DAY_SECONDS = 86400


def flood_events(hist: DataFrame, return_periods: DataFrame) -> DataFrame:
    """Every unbroken run of daily flows that reach the 2-year threshold of their reach.

    Missing days neither end nor lengthen an event. ``return_period`` is the
    largest whose threshold the peak reaches; thresholds need not increase.
    """
    limits = clean_thresholds(return_periods).where("rp2 IS NOT NULL")
    rows = unique_flow(hist.join(limits.select("rivid"), "rivid", "left_semi")).where("qout IS NOT NULL").join(limits, "rivid")
    # Days below the threshold, counted in time order, tell the floods between them apart.
    below = F.sum((F.col("qout") < F.col("rp2")).cast("int")).over(Window.partitionBy("rivid").orderBy("time"))
    days = rows.withColumn("event", below).where("qout >= rp2")
    events = days.groupBy("rivid", "event", *[f"rp{k}" for k in RETURN_PERIODS]).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").cast("int").alias("n_days"), F.max("qout").alias("peak"),
        F.min_by("time", F.struct(-F.col("qout"), "time")).alias("peak_time"), (F.sum("qout") * DAY_SECONDS).alias("volume_m3"),
    )
    reached = F.greatest(*[F.when(F.col(f"rp{k}") <= F.col("peak"), k) for k in RETURN_PERIODS])
    return events.select("rivid", "start_time", "end_time", "n_days", "peak", "peak_time", "volume_m3", reached.cast("int").alias("return_period"))


def monthly_flow_rank(hist: DataFrame) -> DataFrame:
    """Mean flow of every month beside the same month of all years: their median, and the month's rank among them as a share of n + 1."""
    rows = unique_flow(hist).where("qout IS NOT NULL")
    months = rows.groupBy("rivid", F.trunc("time", "month").alias("month_start")).agg(F.avg("qout").alias("flow_mean"))
    same_month = Window.partitionBy("rivid", F.month("month_start"))
    n = F.count("*").over(same_month)
    return months.select(
        "rivid", "month_start", "flow_mean", n.cast("int").alias("n_years"), F.median("flow_mean").over(same_month).alias("normal"),
        (F.rank().over(same_month.orderBy("flow_mean")) / (n + 1)).alias("percentile"),
    )


def bias_corrected_simulation(hist: DataFrame, values: DataFrame, gauges: DataFrame) -> DataFrame:
    """Simulated flows of gauged reaches, moved to the same place in the observed flows of their calendar month.

    The place of a flow is the share of the other simulated flows of its reach
    and month that are smaller; the corrected flow is that quantile of the
    observations, linear between neighbours. Months without observations are left out.
    """
    month = lambda date: F.month(date).alias("month")
    observed = observed_daily(values, gauges).groupBy("comid", month("date")).agg(F.array_sort(F.collect_list("observed")).alias("observed"))
    gauged = unique_flow(hist.join(observed.select(F.col("comid").alias("rivid")).distinct(), "rivid", "left_semi"))
    at_midnight = F.date_trunc("DAY", "time").cast("timestamp_ntz") == F.col("time")
    rows = gauged.where(F.col("qout").isNotNull() & at_midnight).select(
        F.col("rivid").alias("comid"), F.to_date("time").alias("date"), month("time"), F.col("qout").alias("simulated")
    )
    group = Window.partitionBy("comid", "month")
    smaller, others = F.rank().over(group.orderBy("simulated")) - 1, F.count("*").over(group) - 1
    rows = rows.withColumn("share", F.coalesce(smaller / F.nullif(others, F.lit(0)), F.lit(0.0))).join(observed, ["comid", "month"])
    place = F.col("share") * (F.size("observed") - 1)
    low = F.floor(place).cast("int")
    at = lambda k: F.get("observed", F.least(k, F.size("observed") - 1))
    return rows.select("comid", "date", "simulated", (at(low) + (place - low) * (at(low + 1) - at(low))).alias("corrected"))
