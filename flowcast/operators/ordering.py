"""Dense positions of rows in a global sort order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def ordered_index(df: DataFrame, order_cols: list[str], index_col: str = "index") -> DataFrame:
    """Add the zero-based position of every row in the order ``order_cols`` (keys must be unique).

    The rows are range-partitioned and sorted within partitions; a row's
    position is the count of rows in earlier partitions (a prefix sum over one
    small row per partition, broadcast back) plus its offset inside its own
    partition. The tagged rows are checkpointed so that the partition layout
    used for the counts is the one the positions refer to.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: the number of partitions bounds this table.
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    out = tagged.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    return out.withColumn(index_col, F.col("_off") + F.col("_mid") - F.col("_first")).drop(
        "_pid", "_mid", "_off", "_first"
    )


def rank_within(df: DataFrame, group_col: str, order_col: str, rank_col: str = "rank") -> DataFrame:
    """Zero-based rank of each row inside its ``group_col`` in ``order_col`` order.

    Built on ``ordered_index`` so that a large group is spread over many
    tasks; the per-group start offsets are one row per group.
    """
    idx = ordered_index(df, [group_col, order_col], "_gidx")
    starts = idx.groupBy(group_col).agg(F.min("_gidx").alias("_start"))
    return idx.join(F.broadcast(starts), group_col).withColumn(
        rank_col, F.col("_gidx") - F.col("_start")
    ).drop("_gidx", "_start")


def partition_ranges(items: DataFrame, order_cols: list[str], groups: int) -> DataFrame:
    """Contiguous, nearly equal groups of the rows in ``order_cols`` order.

    With ``n`` rows and ``d = n / groups``, row ``i`` (zero-based) is in group
    ``g`` when ``R(d*g) <= i < R(d*(g+1))``, ``R`` rounding halves to even.
    The group is found arithmetically from ``i`` (an estimate corrected by
    one step either way against the exact bounds), so no range join is needed.
    """
    if groups < 1:
        raise ValueError("groups must be at least 1")
    idx = ordered_index(items, order_cols, "item_index")
    n = idx.agg(F.count("*")).scalar()
    # The group width is one scalar; held in a column it is computed once.
    idx = idx.withColumn("_d", n.cast("double") / F.lit(float(groups)))
    d = F.col("_d")
    i = F.col("item_index")

    def bound(g):
        return F.rint(d * g)

    g0 = F.least(F.lit(groups - 1), F.floor((i + F.lit(0.5)) / d).cast("int"))
    g1 = F.when(bound(g0) > i, g0 - 1).otherwise(g0)
    g2 = F.when(bound(g1) > i, g1 - 1).otherwise(g1)
    g3 = F.when((g2 < groups - 1) & (bound(g2 + 1) <= i), g2 + 1).otherwise(g2)
    return idx.withColumns({"item_index": i.cast("long"), "grp": g3.cast("int")}).drop("_d")
