"""Member flow as delivered: name parsing, quarantine and the clean member table.

Each member output file ``{root}/YYYYMMDD.HH/Qout_{vpu}_{member}.nc`` lands as
rows ``(source_file, rivid, time, qout, landed_at)``. Files can land twice
(exact repeats, or a rerun with a later ``landed_at``), so the clean table keeps
the latest delivery of every (cycle, vpu, member, reach, time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import MEMBER_OUTPUT, tag_to_timestamp
from ..functions.numeric import nan_to_null
from ..session import cut_lineage

KEY = ("cycle", "vpu", "ensemble", "rivid", "time")
BY_REACH = ("cycle", "vpu", "rivid")
TASK_ROWS = 1 << 19
DIRECT_PARTITIONS = 200  # up to this number, a shuffle writes rows straight to files (spark.shuffle.sort.bypassMergeThreshold)
CLEAN_COLUMNS = ("cycle", "vpu", "ensemble", "rivid", "time", "qout", "landed_at")


def scan_member_files(spark, path: str, extension: str = ".parquet") -> DataFrame:
    """Member output files under ``path`` (``YYYYMMDD.HH/Qout_{vpu}_{member}{extension}``, Parquet inside) as delivered rows.

    Other files of the tree, such as means and combined outputs, are not
    opened. ``source_file`` is the file's path with the extension written as
    ``.nc``, the name the member tables carry, so the same parser applies.
    The files need the columns ``rivid, time, qout, landed_at``.
    """
    rows = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", f"Qout_*_*{extension}").parquet(path)
    name = F.regexp_replace(F.col("_metadata.file_path"), F.lit(extension.replace(".", r"\.") + "$"), F.lit(".nc"))
    return rows.select(name.alias("source_file"), "rivid", "time", "qout", "landed_at")


def with_member_parts(member_flow: DataFrame, once: bool = False) -> DataFrame:
    """Add ``cycle``, ``vpu`` and ``ensemble`` parsed from ``source_file`` (NULL when it does not parse).

    One ``rlike`` validates the name and one ``split`` yields its parts; the
    parse runs before the shuffle so only the compact parsed columns move.
    With ``once`` later filters on the parts can't repeat the parse; this is for
    many rows whose names can't be collected first, such as those of a stream.
    """
    f = F.col("source_file")
    parts = F.when(f.rlike(MEMBER_OUTPUT), F.split(f, "[/_.]"))
    if once:
        member_flow = member_flow.select("*", F.explode(F.array(parts)).alias("_parts"))
        parts = F.col("_parts")
    values = {
        "cycle": tag_to_timestamp(F.element_at(parts, -6), F.element_at(parts, -5)),
        "vpu": F.element_at(parts, -3).try_cast("int"),
        "ensemble": F.element_at(parts, -2).try_cast("int"),
    }
    if once:
        return member_flow.select("*", F.inline(F.array(F.struct(*[v.alias(c) for c, v in values.items()])))).drop("_parts")
    return member_flow.withColumns(values)


def _parsed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("cycle").isNotNull() & F.col("vpu").isNotNull() & F.col("ensemble").isNotNull())


def member_files(member_flow: DataFrame, *per_file: Column) -> DataFrame:
    """The distinct member file names with their parsed ``cycle, vpu, ensemble`` (NULL when a name does not parse).

    A file holds thousands of rows, so the names are parsed once each rather
    than once per row: the distinct names (one column of the scan, reduced
    map-side) are parsed and materialised in the checkpoint folder.
    Materialising the parsed table also keeps the optimizer from inferring
    the parse as a filter on the row scan through the join. The
    result is as long as the list of delivered files. ``per_file`` are
    aggregates of each file's rows, found in the same scan.
    """
    names = member_flow.groupBy("source_file").agg(*per_file) if per_file else member_flow.select("source_file").distinct()
    return cut_lineage(with_member_parts(names))


def counted_files(member_flow: DataFrame, *per_file: Column) -> DataFrame:
    """``member_files`` with the number of rows of each file as ``n_rows``."""
    return member_files(member_flow, F.count("*").alias("n_rows"), *per_file)


def with_parsed_files(member_flow: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Member rows joined to their parsed file name; rows of names that do not parse are left out.

    The file table is small and its size is known after materialisation, so
    adaptive execution broadcasts it when it is under the broadcast limit and
    falls back to a shuffle join when a very long file list exceeds it.
    ``files`` are the ``member_files`` of the rows where they are known.
    """
    files = _parsed(member_files(member_flow) if files is None else files)
    return member_flow.join(files.select("source_file", "cycle", "vpu", "ensemble"), "source_file", "inner")


def quarantined_rows(member_flow: DataFrame) -> DataFrame:
    """Delivered rows whose file name does not parse into cycle, VPU and member."""
    files = _parsed(member_files(member_flow)).select("source_file")
    return member_flow.join(files, "source_file", "left_anti")


def latest_delivery(rows: DataFrame) -> DataFrame:
    """One row per (cycle, vpu, ensemble, rivid, time) of parsed member rows: the latest delivery wins.

    The first aggregation collapses each delivery (repeated rows, and the
    largest flow among rows landed together, NULL lowest); the second keeps
    the latest delivery. Both keep fixed-width buffers, so they run as hash
    aggregations, and both are clustered by any partitioning on a subset of
    the key (the reach), so together they need at most one shuffle.
    """
    per_delivery = rows.groupBy(*KEY, "landed_at").agg(F.max("qout").alias("qout"))
    return per_delivery.groupBy(*KEY).agg(
        F.max_by("qout", "landed_at").alias("qout"),
        F.max("landed_at").alias("landed_at"),
    ).select(*CLEAN_COLUMNS)


def gathered_by_reach(parsed: DataFrame, member_flow: DataFrame, files: DataFrame | None = None, keys: Sequence[str] = BY_REACH) -> DataFrame:
    """Parsed rows of ``member_flow`` with those of a cycle and reach, or of other ``keys``, in one partition of about ``TASK_ROWS`` rows at most.

    The aggregations that follow hold the rows of a partition in memory, so
    a larger table gets more partitions. Counting reads only file footers,
    and nothing of the table where its ``counted_files`` are given.
    A shuffle to more than ``DIRECT_PARTITIONS`` partitions holds all rows of
    a task that scans files in memory, and these can be tens of millions. A
    large table is therefore dealt over fewer partitions first, which needs
    no such memory, and from there over the final ones.
    """
    n_rows = member_flow.count() if files is None else files.agg(F.sum("n_rows")).first()[0] or 0
    needed = n_rows // TASK_ROWS + 1
    if needed == 1:
        return parsed.repartition(*keys)
    if needed > DIRECT_PARTITIONS:
        # The projection stands between the two shuffles because Spark would merge them into one.
        parsed = parsed.repartition(DIRECT_PARTITIONS, *keys).withColumn("qout", nan_to_null("qout"))
    least = parsed.sparkSession.sparkContext.defaultParallelism
    if keys != BY_REACH:
        # A join shuffles rows again that have fewer partitions than Spark's own shuffles.
        least = max(least, min(int(parsed.sparkSession.conf.get("spark.sql.shuffle.partitions")), DIRECT_PARTITIONS))
    # A given number of partitions: adaptive execution would merge others into one large one for each core.
    return parsed.repartition(max(needed, least), *keys)


def clean_member_rows(member_flow: DataFrame, files: DataFrame | None = None, keys: Sequence[str] = BY_REACH) -> DataFrame:
    """One row per (cycle, vpu, ensemble, rivid, time): the latest delivery wins.

    Among rows with the latest ``landed_at`` identical rows count once and the
    largest ``qout`` wins (NULL lowest); NaN flows become NULL.

    Plan shape: the file names are parsed once per file and joined back;
    the rows are then hash-partitioned once on cycle, VPU and reach. The
    de-duplicating aggregation and the ensemble reductions downstream are
    clustered by that partitioning, so the member table is not shuffled
    again. A reach holds at most 6,360 rows of a cycle, while a VPU can hold a
    large share of all rows, so no region or long history ends in one task.
    With the ``counted_files`` of the rows, nothing else reads them before.
    Other ``keys``, some of ``KEY``, suit rows that are joined on these next.
    """
    return latest_delivery(gathered_by_reach(parsed_member_rows(member_flow, files), member_flow, files, keys))


def parsed_member_rows(member_flow: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Delivered member rows with ``cycle, vpu, ensemble`` from the file name and NaN flows as NULL, not yet de-duplicated."""
    return with_parsed_files(member_flow, files).select(
        "cycle", "vpu", "ensemble", "rivid", "time", nan_to_null("qout").alias("qout"), "landed_at"
    )
