"""Join helpers with explicit size reasoning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import cut_lineage


def attach_group_values(big: DataFrame, per_group: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a per-(cycle, vpu) aggregate back onto detail rows.

    ``per_group`` holds one row per member-output folder (cycle x region),
    which is short, but grows with the cycles of the input. It is stored
    first, so Spark knows its size: under the broadcast limit the detail side
    stays where it is, and beyond it the join is a shuffle whose large
    partitions adaptive execution splits.
    """
    return big.join(cut_lineage(per_group), keys, how)
