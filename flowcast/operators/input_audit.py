"""Contradictions between the input files of a region's river network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["vpu", "rivid"]
PROBLEMS = {
    "no_weights": "connect AND NOT weights",
    "no_location": "connect AND NOT location",
    "not_in_network": "(basin OR weights) AND NOT connect",
}


def missing_entries(files: dict[str, DataFrame]) -> DataFrame:
    """Reaches that one file of the VPU has and another lacks; ``files`` are keyed connect, basin, location, weights."""
    marked = None
    for name in files:
        rows = files[name].select(*KEY, *[F.lit(other == name).alias(other) for other in files])
        marked = rows if marked is None else marked.unionByName(rows)
    present = marked.groupBy(*KEY).agg(*[F.bool_or(name).alias(name) for name in files])
    found = F.filter(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in PROBLEMS.items()]), lambda x: x.isNotNull())
    return present.select(*KEY, F.explode(found).alias("problem"))


def unknown_downstream(connect: DataFrame) -> DataFrame:
    """Reaches that flow to an id which the VPU's network lacks."""
    known = connect.select("vpu", F.col("rivid").alias("down_id"))
    return connect.where("down_id != 0").join(known, ["vpu", "down_id"], "left_anti").select(*KEY, F.lit("unknown_downstream").alias("problem"))


def wrong_upstream(connect: DataFrame) -> DataFrame:
    """Reaches whose upstream list differs from the reaches that flow to them, or from its own stated length.

    Listed and actual neighbours are compared pair by pair, so a reach with
    very many of them is never gathered in one place.
    """
    listed = connect.select(*KEY, F.explode("up_ids").alias("up"), F.lit(True).alias("listed"), F.lit(False).alias("actual"))
    actual = connect.where("down_id != 0").select("vpu", F.col("down_id").alias("rivid"), F.col("rivid").alias("up"), F.lit(False).alias("listed"), F.lit(True).alias("actual"))
    pairs = listed.unionByName(actual).groupBy(*KEY, "up").agg(F.bool_or("listed").alias("listed"), F.bool_or("actual").alias("actual"))
    differing = pairs.where("listed != actual").select(*KEY).join(connect.select(*KEY), KEY, "left_semi")
    miscounted = connect.where(F.size("up_ids") != F.col("n_up")).select(*KEY)
    return differing.unionByName(miscounted).select(*KEY, F.lit("wrong_upstream").alias("problem"))


def network_input_audit(connect: DataFrame, basin: DataFrame, location: DataFrame, weights: DataFrame) -> DataFrame:
    """Every reach whose input files contradict each other within its VPU, one row per problem.

    ``no_weights`` and ``no_location``: a network reach that the file lacks.
    ``not_in_network``: a basin or weights reach outside the network.
    ``unknown_downstream`` and ``wrong_upstream``: connections that do not fit together.
    """
    files = {"connect": connect, "basin": basin, "location": location, "weights": weights}
    return missing_entries(files).unionByName(unknown_downstream(connect)).unionByName(wrong_upstream(connect)).distinct()
