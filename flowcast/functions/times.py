"""Literal times without zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(t: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal of ``t``, the same whatever the session or process time zone.

    The value travels as text, so no zone conversion can shift it.
    """
    if not isinstance(t, dt.datetime):
        t = dt.datetime.combine(t, dt.time())
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
