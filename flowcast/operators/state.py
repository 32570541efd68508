"""Initial states of the routing model: from the ensemble mean, from history, in network order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from .joins import attach_group_values
from .ordering import rank_within
from ..functions.times import wall_clock

INIT_INDEX = 7  # zero-based time step of the ensemble mean that starts the next cycle


def _with_positions(nces: DataFrame) -> DataFrame:
    reach = Window.partitionBy("cycle", "vpu", "rivid").orderBy("time")
    whole = reach.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return nces.withColumns({"_rn": F.row_number().over(reach), "_n": F.count("*").over(whole)})


def short_series(nces: DataFrame, index: int = INIT_INDEX) -> DataFrame:
    """(cycle, vpu) groups in which some reach has too few time steps for the initial state."""
    per_reach = nces.groupBy("cycle", "vpu", "rivid").agg(F.count("*").alias("n"))
    return (
        per_reach.groupBy("cycle", "vpu")
        .agg(F.min("n").alias("min_steps"), F.count(F.when(F.col("n") <= index, 1)).alias("short_reaches"))
        .filter(F.col("min_steps") <= index)
    )


def init_flows(nces: DataFrame, index: int = INIT_INDEX) -> DataFrame:
    """State of every reach at zero-based time step ``index`` of its ensemble mean.

    A (cycle, vpu) in which any reach has fewer than ``index + 1`` steps fails
    as a whole and gives no rows (``short_series`` reports it).
    """
    rows = _with_positions(nces)
    groups = rows.groupBy("cycle", "vpu").agg(F.min("_n").alias("_min_n"))
    rows = attach_group_values(rows, groups, ["cycle", "vpu"])
    rows = rows.filter((F.col("_rn") == index + 1) & (F.col("_min_n") > index))
    return rows.select("cycle", "vpu", "rivid", F.col("time").alias("state_time"), F.col("qout").alias("qinit"))


def expected_states(states: DataFrame) -> DataFrame:
    """``(cycle, vpu)``: in every cycle with a state, each VPU that has a state in any cycle. As long as the list of output folders."""
    vpus = states.agg(F.array_sort(F.collect_set("vpu"))).scalar()
    return states.select("cycle").distinct().select("cycle", F.explode(vpus).alias("vpu"))


def unique_flow(flow: DataFrame) -> DataFrame:
    """Flow rows ``(rivid, time, qout)`` with NaN as NULL and repeated identical rows once."""
    # Partitioning on the reach first makes the de-duplication, per-reach
    # windows and aggregations, and joins on ``rivid`` share one shuffle.
    return flow.select("rivid", "time", nan_to_null("qout").alias("qout")).repartition("rivid").distinct()


def reorder_to_network(connect: DataFrame, state: DataFrame) -> DataFrame:
    """States in network order: one row per connectivity row, 0 where the reach has no state.

    Reaches with a state but no connectivity row are dropped.
    """
    conn = connect.select("vpu", "pos", "rivid")
    out = conn.join(state.select("rivid", F.col("qinit").alias("_q"), F.lit(True).alias("_has")), "rivid", "left")
    q = F.when(F.col("_has").isNull(), F.lit(0.0)).otherwise(F.col("_q"))
    return out.select("vpu", "pos", "rivid", q.alias("qinit"))


def state_at(flow: DataFrame, connect: DataFrame, index: int | None = -1, at: dt.datetime | None = None) -> DataFrame:
    """Network-ordered state taken at a time index of each reach (negative counts from the end) or at ``at``."""
    rows = unique_flow(flow)
    if at is not None:
        picked = rows.filter(F.col("time") == wall_clock(at))
    else:
        if index is None:
            raise ValueError("give an index or a datetime")
        order = F.col("time").asc() if index >= 0 else F.col("time").desc()
        pos = index + 1 if index >= 0 else -index
        w = Window.partitionBy("rivid").orderBy(order)
        picked = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == pos)
    return reorder_to_network(connect, picked.select("rivid", F.col("qout").alias("qinit")))


def seasonal_state(hist: DataFrame, connect: DataFrame, date: dt.date, half_window: int = 3) -> DataFrame:
    """Mean historical flow per reach around the day of year of ``date``, in network order.

    ``d`` is the day of year of ``date``; a history row's day ``y`` is lowered
    by one in leap years after 29 February; rows with ``d - 3 <= y < d + 3``
    (no wrap at year ends) count. The job fails when no row matches.
    """
    d = date.timetuple().tm_yday
    t = F.col("time")
    leap = F.dayofmonth(F.last_day(F.make_date(F.year(t), F.lit(2), F.lit(1)))) == 29
    doy = F.dayofyear(t)
    y = F.when(leap & (doy > 60), doy - 1).otherwise(doy)
    in_season = F.col("qout").isNotNull() & (y >= d - half_window) & (y < d + half_window)
    rows = unique_flow(hist).filter(in_season)
    means = rows.groupBy("rivid").agg(F.avg("qout").alias("qinit"))
    # Whether any row matches does not depend on repeats, so the check counts
    # the raw rows: a filtered scan with a map-side count, no shuffle of rows.
    raw = hist.select("time", nan_to_null("qout").alias("qout"))
    matched = raw.filter(in_season).agg(F.count("*")).scalar()
    out = reorder_to_network(connect, means)
    check = F.assert_true(matched > 0, F.lit(f"no historical flow within the season of {date.isoformat()}"))
    return out.filter(F.coalesce(check.cast("boolean"), F.lit(True)))


def positional_zip(connect: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair line ``k`` of each VPU's positional flow list with the VPU's k-th connectivity row in ``pos`` order.

    ``lines`` has ``vpu, line_no`` (0-based) and ``qinit``. A VPU whose list
    length differs from its connectivity row count gives no rows (see
    ``positional_mismatch``).
    """
    conn = rank_within(connect.select("vpu", "pos", "rivid"), "vpu", "pos", "line_no")
    ok = positional_counts(connect, lines).filter(F.col("n_lines") == F.col("n_rows")).select("vpu")
    paired = conn.join(lines.select("vpu", "line_no", "qinit"), ["vpu", "line_no"], "inner")
    return paired.join(F.broadcast(ok), "vpu", "left_semi").select("vpu", "pos", "rivid", "qinit")


def positional_counts(connect: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows per VPU in the connectivity and in the positional list (one row per VPU)."""
    a = connect.groupBy("vpu").agg(F.count("*").alias("n_rows"))
    b = lines.groupBy("vpu").agg(F.count("*").alias("n_lines"))
    return a.join(b, "vpu", "full").fillna(0, ["n_rows", "n_lines"])


def positional_mismatch(connect: DataFrame, lines: DataFrame) -> DataFrame:
    """VPUs whose positional list is longer or shorter than their connectivity."""
    return positional_counts(connect, lines).filter(F.col("n_lines") != F.col("n_rows"))
