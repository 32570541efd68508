"""Series access on flow tables: reach selection, time windows, index slices, resampling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import ordered_index
from .state import unique_flow
from ..functions.numeric import nan_to_null
from ..functions.times import wall_clock

FREQ_UNITS = {"h": 3600, "D": 86400}


def select_reaches_window(
    flow: DataFrame, ids: DataFrame, zone: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Series of the reaches in ``ids`` whose local time in ``zone`` lies in [start, end] (both local, inclusive).

    Flow times are UTC wall clock. A UTC pre-filter one day wider than the
    window reaches the Parquet scan; the exact test is on the local time.
    """
    lo = wall_clock(start - dt.timedelta(days=1))
    hi = wall_clock(end + dt.timedelta(days=1))
    rows = flow.filter(F.col("time").between(lo, hi))
    rows = unique_flow(rows).join(ids.select("rivid").distinct(), "rivid", "left_semi")
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("time"))
    rows = rows.withColumn("local_time", local)
    rows = rows.filter(
        F.col("local_time").between(wall_clock(start), wall_clock(end))
    )
    return rows.select("rivid", "local_time", "qout")


def select_rivers(flow: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of the reaches listed in ``ids`` (column ``rivid``); unknown ids are simply absent (see ``missing_reach_ids``)."""
    return flow.join(ids.select("rivid").distinct(), "rivid", "left_semi")


def local_time(flow: DataFrame, zone: str, column: str = "time") -> DataFrame:
    """``column`` (UTC wall clock) shown as wall clock of ``zone``."""
    return flow.withColumn(column, F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col(column)))


def time_range(
    flow: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None, zone: str | None = None
) -> DataFrame:
    """Rows with ``start <= time <= end``, both inclusive and each optional.

    With ``zone`` the bounds are wall clock of that zone and are turned into
    UTC, so the comparison stays on the stored column and reaches the scan.
    """
    cond = F.lit(True)
    for bound, op in ((start, "ge"), (end, "le")):
        if bound is None:
            continue
        b = wall_clock(bound)
        if zone is not None:
            b = F.convert_timezone(F.lit(zone), F.lit("UTC"), b)
        cond = cond & (F.col("time") >= b if op == "ge" else F.col("time") <= b)
    return flow.filter(cond)


def time_index_select(
    flow: DataFrame,
    start: int | None = None,
    end: int | None = None,
    index: int | None = None,
    indices: list[int] | None = None,
) -> DataFrame:
    """Rows by position on the sorted distinct time axis.

    An explicit ``indices`` list wins, then a range ``[start, end)`` (either
    bound may be omitted), then a single ``index``; with none of them every
    row is kept.
    """
    axis = time_axis(flow)
    k = F.col("time_index")
    if indices is not None:
        axis = axis.filter(k.isin(list(indices)))
    elif start is not None or end is not None:
        axis = axis.filter((k >= (start or 0)) & (k < end) if end is not None else k >= (start or 0))
    elif index is not None:
        axis = axis.filter(k == index)
    rows = unique_flow(flow).join(F.broadcast(axis), "time", "inner")
    return rows.select("rivid", "time", k.cast("int").alias("time_index"), "qout")


def missing_reach_ids(flow: DataFrame, ids: DataFrame) -> DataFrame:
    """Requested ids that never occur in ``flow``."""
    return ids.select("rivid").distinct().join(flow.select("rivid"), "rivid", "left_anti")


def time_axis(flow: DataFrame) -> DataFrame:
    """The sorted distinct times of ``flow`` with their zero-based index ``time_index``."""
    return ordered_index(flow.select("time").distinct(), ["time"], "time_index")


def time_index_slice(flow: DataFrame, i: int | None = None, j: int | None = None) -> DataFrame:
    """Rows whose time has index ``i <= k < j`` on the table's sorted distinct time axis.

    The axis has one row per distinct time (bounded by the length of the
    record, not by the number of reaches) and is broadcast onto the rows.
    """
    axis = time_axis(flow)
    if i is not None:
        axis = axis.filter(F.col("time_index") >= i)
    if j is not None:
        axis = axis.filter(F.col("time_index") < j)
    rows = unique_flow(flow).join(F.broadcast(axis), "time", "inner")
    return rows.select("rivid", "time", F.col("time_index").cast("int").alias("time_index"), "qout")


def parse_frequency(freq: str) -> tuple[str, int]:
    """``nh`` / ``nD`` -> (unit, seconds); ``MS`` -> ("MS", 1). Other values are rejected."""
    if freq == "MS":
        return "MS", 1
    unit = freq[-1:]
    count = freq[:-1] or "1"
    if unit not in FREQ_UNITS or not count.isdigit() or int(count) <= 0:
        raise ValueError(f"unsupported frequency {freq!r}; use nh, nD or MS")
    return unit, int(count) * FREQ_UNITS[unit]


def _bin_start(t: Column, origin: Column, freq: str) -> Column:
    unit, seconds = parse_frequency(freq)
    if unit == "MS":
        return F.date_trunc("month", t).cast("timestamp_ntz")
    offset = F.timestamp_diff("SECOND", origin, t)
    k = F.floor(offset / F.lit(seconds))
    return origin + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (k * seconds).cast("decimal(18,6)"))


def resample(flow: DataFrame, freq: str, mode: str) -> DataFrame:
    """Regular bins shared by all reaches, from the first to the last bin of the whole input.

    Bins start at midnight of the earliest day (calendar months for ``MS``);
    ``qout`` is the mean or max of the reach's non-null values in the bin,
    NULL for an empty bin. The full grid of bins per reach is merged with the
    binned values by a union and an aggregation on the reach partitioning.
    """
    if mode not in ("mean", "max"):
        raise ValueError(f"unsupported mode {mode!r}; use mean or max")
    unit, seconds = parse_frequency(freq)
    rows = unique_flow(flow)
    # The span comes from the raw rows: repeats do not move it, and the scalar
    # aggregates then need no shuffle of their own.
    span = flow.agg(F.min("time").alias("lo"), F.max("time").alias("hi"))
    origin = F.date_trunc("day", span.select("lo").scalar()).cast("timestamp_ntz")
    last = span.select("hi").scalar()
    first_bin = origin if unit != "MS" else F.date_trunc("month", origin).cast("timestamp_ntz")
    last_bin = _bin_start(last, origin, freq)
    step = F.expr("INTERVAL 1 MONTH") if unit == "MS" else F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    binned = rows.withColumn("bin_start", _bin_start(F.col("time"), origin, freq))
    agg = F.avg("qout") if mode == "mean" else F.max("qout")
    values = binned.groupBy("rivid", "bin_start").agg(agg.alias("qout"))
    grid = (
        rows.select("rivid")
        .distinct()
        .select("rivid", F.explode(F.sequence(first_bin, last_bin, step)).alias("bin_start"))
        .withColumn("qout", F.lit(None).cast("double"))
    )
    return values.unionByName(grid).groupBy("rivid", "bin_start").agg(F.max("qout").alias("qout"))


def local_periods(flow: DataFrame, zone: str) -> DataFrame:
    """Daily and monthly flow of every reach in the local time of ``zone``.

    Rows: ``rivid``, ``period`` (``day`` or ``month``), ``local_start``,
    ``n_values``, ``flow_mean``, ``flow_max``, for every period from the first to
    the last of the whole table, also where a reach has no value. A day is the
    local calendar day, so it has 23 or 25 hours when clocks change. Months
    are summed up from the sums of their days.
    """
    day = lambda t: F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), t))
    rows = flow.select("rivid", day(F.col("time")).alias("local_start"), nan_to_null("qout").alias("qout"))
    sums = {"n_values": F.count("qout"), "total": F.sum("qout"), "flow_max": F.max("qout")}
    days = rows.groupBy("rivid", "local_start").agg(*[x.alias(n) for n, x in sums.items()])
    first, last = (day(flow.agg(f("time")).scalar()) for f in (F.min, F.max))
    have = days.groupBy("rivid").agg(F.collect_list("local_start").alias("have"))
    gaps = have.select("rivid", F.explode(F.array_except(F.sequence(first, last), "have")).alias("local_start"))
    nothing = {"n_values": F.lit(0).cast("long"), "total": F.lit(None).cast("double"), "flow_max": F.lit(None).cast("double")}
    days = days.unionByName(gaps.withColumns(nothing))
    months = days.groupBy("rivid", F.trunc("local_start", "month").alias("local_start")).agg(
        F.sum("n_values").alias("n_values"), F.sum("total").alias("total"), F.max("flow_max").alias("flow_max")
    )
    out = days.withColumn("period", F.lit("day")).unionByName(months.withColumn("period", F.lit("month")))
    return out.select(
        "rivid", "period", "local_start", F.col("n_values").cast("int").alias("n_values"), (F.col("total") / F.nullif("n_values", F.lit(0))).alias("flow_mean"), "flow_max"
    )


def legacy_time_axis(indexed: DataFrame, start: dt.datetime, step_seconds: int) -> DataFrame:
    """Times for rows that only carry a step index: ``start + step * (idx + 1)``."""
    t = wall_clock(start) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), ((F.col("idx") + 1) * step_seconds).cast("decimal(18,6)")
    )
    return indexed.select(
        "rivid", F.col("idx").cast("int").alias("idx"), t.alias("time"), F.nanvl(F.col("qout").cast("double"), F.lit(None)).alias("qout")
    )
