"""Flood thresholds of each reach, derived from its simulated history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null

RETURN_PERIODS = (2, 5, 10, 25, 50, 100)
EULER_GAMMA = 0.5772156649


def annual_maxima(flow: DataFrame) -> DataFrame:
    """Largest usable flow of each reach and calendar year."""
    rows = flow.select("rivid", F.year("time").alias("year"), nan_to_null("qout").alias("qout"))
    return rows.where("qout IS NOT NULL").groupBy("rivid", "year").agg(F.max("qout").alias("peak"))


def fit_return_periods(flow: DataFrame) -> DataFrame:
    """Flows that are reached once in 2 to 100 years, for reaches with at least two yearly maxima.

    The Gumbel distribution is fitted by moments: a threshold lies a fixed
    number of standard deviations from the mean of the yearly maxima. The
    history is reduced to one row per reach and year before it is shuffled.
    """
    stats = annual_maxima(flow).groupBy("rivid").agg(
        F.count("*").cast("int").alias("n_years"), F.avg("peak").alias("m"), F.stddev_samp("peak").alias("s")
    )
    deviations = {t: math.sqrt(6) / math.pi * (EULER_GAMMA + math.log(math.log(t / (t - 1)))) for t in RETURN_PERIODS}
    limits = [(F.col("m") - F.col("s") * F.lit(d)).alias(f"rp{t}") for t, d in deviations.items()]
    return stats.where("n_years >= 2").select("rivid", "n_years", *limits)
