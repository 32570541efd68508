"""Numeric helpers: NaN handling and half-to-even rounding of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Flow as double with NaN turned into SQL NULL (Spark orders NaN above every number)."""
    x = col_of(c).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def round_half_even(c: Column | str, decimals: int) -> Column:
    """Round like NumPy: scale by 10**decimals, round to the nearest integer (ties to even), scale back.

    ``F.round`` rounds half away from zero and ``F.bround`` rounds the decimal
    text of the double, so neither gives NumPy's result on values like 2.675.
    """
    scale = float(10**decimals)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)
