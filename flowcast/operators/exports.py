"""Rendering flow series into the text formats of downstream models.

Each export returns its lines as rows ``(key, line_no, line)`` for many
series at once; a sink writes one file per series from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fixed5, float32_text
from .ordering import rank_within
from .state import unique_flow
from ..session import cut_lineage


def _unique_raw(flow: DataFrame) -> DataFrame:
    """Rows once (NaN kept as NaN for rendering), partitioned by reach."""
    return flow.select("rivid", "time", "qout").repartition("rivid").distinct()


def export_series_csv(flow: DataFrame) -> DataFrame:
    """Headerless ``time,flow`` lines of every reach, in time order.

    Times are ``yyyy-MM-dd`` when every time of the reach is at midnight,
    else ``yyyy-MM-dd HH:mm:ss``; the flow is the shortest text of its
    single-precision value, empty for NaN or NULL.
    """
    rows = _unique_raw(flow)
    reach = Window.partitionBy("rivid")
    ordered = reach.orderBy("time")
    midnight = F.date_format("time", "HH:mm:ss") == "00:00:00"
    rows = rows.withColumns(
        {
            "line_no": F.row_number().over(ordered),
            "_daily": F.min(midnight.cast("int")).over(reach) == 1,
        }
    )
    t = F.when(F.col("_daily"), F.date_format("time", "yyyy-MM-dd")).otherwise(
        F.date_format("time", "yyyy-MM-dd HH:mm:ss")
    )
    return rows.select(
        "rivid", F.col("line_no").cast("int").alias("line_no"), F.concat(t, F.lit(","), float32_text("qout")).alias("line")
    )


def xys_lines(rows: DataFrame, keys: list[str], flow: Column) -> DataFrame:
    """XYS text of the series told apart by ``keys``; ``rows`` carry ``time, series_id, series_name``."""
    series = Window.partitionBy(*keys)
    rows = rows.withColumns({"_k": F.row_number().over(series.orderBy("time")), "_n": F.count("*").over(series)})
    stamp = F.date_format("time", "MM/dd/yyyy hh:mm:ss a")
    value = F.struct((F.col("_k") + 1).alias("line_no"), F.concat(F.lit('"'), stamp, F.lit('" '), flow).alias("line"))
    name = F.concat(F.lit('"'), F.col("series_name"), F.lit('"'))
    header = F.concat_ws(" ", F.lit("XYS"), F.col("series_id").cast("string"), F.col("_n").cast("string"), name)
    lines = F.when(F.col("_k") == 1, F.array(F.struct(F.lit(1).alias("line_no"), header.alias("line")), value)).otherwise(F.array(value))
    return rows.select(*keys, F.inline(lines))


def export_xys(flow: DataFrame, series: DataFrame) -> DataFrame:
    """XYS text of each series: ``XYS id n "name"``, then ``"MM/dd/yyyy hh:mm:ss AM" flow`` lines.

    ``series`` maps ``rivid`` to ``series_id`` and ``series_name``.
    """
    rows = _unique_raw(flow).join(series.select("rivid", "series_id", "series_name"), "rivid", "inner")
    return xys_lines(rows, ["rivid"], fixed5("qout"))


def series_name(rivid: Column) -> Column:
    """Name of a reach's series as the hydraulic models expect it."""
    return F.concat(F.lit("RAPID_TO_GSSHA_"), rivid.cast("string"))


def warning_hydrographs(nces: DataFrame, warnings: DataFrame) -> DataFrame:
    """XYS text of the forecast mean of every reach under flood warning, one series per cycle and reach."""
    warned = warnings.select("cycle", "vpu", F.col("LINKNO").alias("rivid"))
    rows = nces.join(warned, ["cycle", "vpu", "rivid"], "left_semi").withColumns(
        {"series_id": F.col("rivid"), "series_name": series_name(F.col("rivid"))}
    )
    return xys_lines(rows, ["cycle", "vpu", "rivid"], fixed5("qout", single=False))


IHG_SEGMENT = 1024  # connections whose flows are sorted together


def export_ihg(flow: DataFrame, connections: DataFrame, times: DataFrame) -> DataFrame:
    """Hydrograph input lines per VPU: ``NUMPT n``, ``POINT node link baseflow`` lines, ``NRPDS t``, ``INPUT`` lines.

    ``connections`` holds ``vpu, link_id, node_id, baseflow, rivid`` in
    ``link_id`` order; ``times`` the time steps to write. Each ``INPUT`` line
    lists the flows of all connections of the VPU at one time in list order,
    so its text is as long as the connection list. A VPU where a listed
    reach lacks a row at some time is skipped (see ``ihg_missing``).
    """
    conns = rank_within(connections, "vpu", "link_id", "k")
    tsel = times.select("time").distinct()
    n_t = tsel.agg(F.count("*")).scalar()
    # One row per listed connection and selected time that has a value; the
    # selected times are one row per time step and broadcast.
    cells = cut_lineage(conns.join(unique_flow(flow).join(F.broadcast(tsel), "time", "inner"), "rivid", "inner"))
    per_conn = conns.select("vpu", "rivid").join(
        cells.groupBy("rivid").agg(F.countDistinct("time").alias("nt")), "rivid", "left"
    )
    per_vpu = per_conn.groupBy("vpu").agg(
        F.count("*").alias("n"), F.min(F.coalesce(F.col("nt"), F.lit(0))).alias("min_nt")
    )
    # One row per VPU, materialised once: every part of the file reads it.
    good = cut_lineage(per_vpu.filter(F.col("min_nt") >= n_t).select("vpu", "n", F.lit(n_t).alias("n_t")))
    # A line is put together in two steps: connections within a segment, then the few segments.
    flows = lambda part: F.array_join(F.transform(F.array_sort(F.collect_list(part)), lambda x: x["text"]), " ").alias("text")
    segments = (
        cells.join(F.broadcast(good.select("vpu")), "vpu", "left_semi")
        .groupBy("vpu", "time", F.floor(F.col("k") / IHG_SEGMENT).alias("segment"))
        .agg(flows(F.struct("k", fixed5("qout").alias("text"))))
    )
    per_time = segments.groupBy("vpu", "time").agg(flows(F.struct("segment", "text")))
    t_rank = F.dense_rank().over(Window.partitionBy("vpu").orderBy("time"))
    inputs = per_time.select(
        "vpu", t_rank.alias("_tr"), F.concat_ws(" ", F.lit("INPUT"), F.date_format("time", "yyyy MM dd HH mm"), "text").alias("line")
    )
    numpt = good.select("vpu", F.lit(1).cast("long").alias("line_no"), F.concat(F.lit("NUMPT "), F.col("n").cast("string")).alias("line"))
    points = conns.join(F.broadcast(good.select("vpu")), "vpu", "left_semi").select(
        "vpu",
        (F.col("k") + 2).alias("line_no"),
        F.concat_ws(" ", F.lit("POINT"), F.col("node_id").cast("string"), F.col("link_id").cast("string"),
                    F.format_string("%.1f", F.col("baseflow").cast("double"))).alias("line"),
    )
    nrpds = good.select("vpu", (F.col("n") + 2).alias("line_no"), F.concat(F.lit("NRPDS "), F.col("n_t").cast("string")).alias("line"))
    body = inputs.join(F.broadcast(good.select("vpu", "n")), "vpu").select("vpu", (F.col("n") + 2 + F.col("_tr")).alias("line_no"), "line")
    out = numpt.unionByName(points).unionByName(nrpds).unionByName(body)
    return out.select("vpu", F.col("line_no").cast("int").alias("line_no"), "line")


def ihg_missing(connections: DataFrame, flow: DataFrame, times: DataFrame) -> DataFrame:
    """VPUs with a listed reach lacking a row at some selected time, with the count of missing cells."""
    tsel = times.select("time").distinct()
    n_t = tsel.agg(F.count("*")).scalar()
    vals = unique_flow(flow).join(F.broadcast(tsel), "time", "inner")
    have = vals.groupBy("rivid").agg(F.countDistinct("time").alias("nt"))
    c = connections.select("vpu", "rivid").join(have, "rivid", "left")
    short = c.filter(F.coalesce(F.col("nt"), F.lit(0)) < n_t)
    return short.groupBy("vpu").agg(F.count("*").alias("short_reaches"))
