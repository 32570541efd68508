"""Ensemble reductions of clean member rows: mean, stack and the combined cube."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

ENSEMBLE_MEMBERS = tuple(range(1, 52))  # members 1..51; 52 is the high-resolution run
HIGH_RES_MEMBER = 52


def ensemble_mean(clean: DataFrame) -> DataFrame:
    """Mean of the non-null flows of members 1..51 per (cycle, vpu, rivid, time).

    Member 52 never contributes and never creates a row; missing members are
    ignored. The aggregation runs on the reach partitioning of ``clean`` with
    no further shuffle.
    """
    return (
        clean.filter(F.col("ensemble").between(1, 51))
        .groupBy("cycle", "vpu", "rivid", "time")
        .agg(F.avg("qout").alias("qout"))
    )


def ensemble_stack(clean: DataFrame) -> DataFrame:
    """Members 1..51 of each (cycle, vpu, rivid, time) as one array ordered by member.

    A pivot on the known member numbers keeps the per-key state a fixed set
    of 51 slots; element i (1-based) is member i's flow, NULL when absent.
    """
    wide = (
        clean.filter(F.col("ensemble").between(1, 51))
        .groupBy("cycle", "vpu", "rivid", "time")
        .pivot("ensemble", list(ENSEMBLE_MEMBERS))
        .agg(F.first("qout"))
    )
    members = F.array(*[F.col(str(m)).cast("double") for m in ENSEMBLE_MEMBERS])
    return wide.select("cycle", "vpu", "rivid", "time", members.alias("members"))


def folder_axes(member_rows: DataFrame) -> DataFrame:
    """Members and sorted times of each (cycle, vpu): one row per member-output folder.

    Works on parsed member rows as well as on clean ones (de-duplication does
    not change which members and times occur); on parsed rows it needs only
    narrow columns of the scan and a map-side reduction, not the shuffle of
    the clean rows.
    """
    return member_rows.groupBy("cycle", "vpu").agg(
        F.array_sort(F.collect_set("ensemble")).alias("members"),
        F.array_sort(F.collect_set("time")).alias("times"),
    )


def forecast_cube(clean: DataFrame, axes: DataFrame | None = None) -> DataFrame:
    """All members of each (cycle, vpu) on the union of their time axes, gaps NULL.

    Rows: every reach with a row in the (cycle, vpu) x every member present
    there x every time present there. The gaps are filled in the arrays of
    each reach, so the clean rows are shuffled once and the grid never is.
    """
    axes = cut_lineage(folder_axes(clean) if axes is None else axes)
    return cube_rows(cube_arrays(clean, axes), axes)


def cube_arrays(clean: DataFrame, axes: DataFrame) -> DataFrame:
    """The cube with one row for each reach, ``(cycle, vpu, rivid, flows)``: ``flows[m][t]`` of the m-th member at the t-th time.

    ``axes`` (``folder_axes``) holds the members and times behind these places,
    once for each cycle and VPU; it is read more than once, so it should be stored. Clean rows are partitioned by reach already,
    so the arrays are built where the rows are.
    """
    keys = ["cycle", "vpu", "rivid"]
    cell = F.struct("time", "qout")
    series = clean.groupBy(*keys, "ensemble").agg(F.collect_list(cell).alias("cells"))
    series = series.join(axes.select("cycle", "vpu", "times"), ["cycle", "vpu"])
    no_flow = F.lit(None).cast(clean.schema["qout"].dataType)
    gaps = F.transform(F.array_except("times", F.col("cells.time")), lambda t: F.struct(t.alias("time"), no_flow.alias("qout")))
    flows = F.transform(F.array_sort(F.concat("cells", gaps)), lambda c: c["qout"])
    reaches = series.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("ensemble", flows.alias("flows")))).alias("_have"))
    reaches = reaches.join(axes.select("cycle", "vpu", "members", F.size("times").alias("_n")), ["cycle", "vpu"])
    member = lambda m: F.coalesce(F.try_element_at("_have", m), F.array_repeat(no_flow, F.col("_n")))
    return reaches.select(*keys, F.transform("members", member).alias("flows"))


def cube_rows(arrays: DataFrame, axes: DataFrame, members: list[int] | None = None, steps: tuple[int, int] | None = None) -> DataFrame:
    """Rows of ``cube_arrays`` as ``(cycle, vpu, rivid, ensemble, time, qout)``: all, or some ``members`` and the places ``steps`` of the time axis, end excluded."""
    rows = arrays.join(axes.select("cycle", "vpu", "members", "times"), ["cycle", "vpu"])
    rows = rows.select("cycle", "vpu", "rivid", "times", F.inline(F.arrays_zip(F.col("members").alias("ensemble"), "flows")))
    if members is not None:
        rows = rows.where(F.col("ensemble").isin(members))
    if steps is not None:
        lo, n = steps[0] + 1, steps[1] - steps[0]
        rows = rows.withColumns({"times": F.slice("times", lo, n), "flows": F.slice("flows", lo, n)})
    cells = F.arrays_zip(F.col("times").alias("time"), F.col("flows").cast("array<double>").alias("qout"))
    return rows.select("cycle", "vpu", "rivid", "ensemble", F.inline(cells))
