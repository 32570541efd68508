"""Following the river network downstream: outlets and whole catchments.

Each step doubles the distance that every reach has looked ahead, so a path
of a million reaches takes twenty steps. A step is one join and one
aggregation over the reaches whose path has not ended yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

SUMS = ("n", "length_m", "area_sqm")


def follow_paths(reaches: DataFrame) -> tuple[DataFrame, int]:
    """Outlet, steps to it and sums over the catchment of each reach, and how many paths never end.

    ``reaches`` holds ``rivid``, the next reach ``ahead`` (NULL at an outlet)
    and the columns to sum. After k steps ``ahead`` is the reach 2**k further
    on, ``last`` the furthest reach looked at, and the sums cover the reaches
    less than 2**k upstream. Once no path ends within a step, those left run
    into loops; ``ahead`` stays set for them and their sums mean nothing.
    """
    steps = F.col("ahead").isNotNull().cast("long").alias("n_down")
    state = cut_lineage(reaches.select("rivid", "ahead", F.coalesce("ahead", "rivid").alias("last"), steps, *SUMS))
    open_paths, before = state.where("ahead IS NOT NULL").count(), None
    while open_paths and open_paths != before:
        going = state.where("ahead IS NOT NULL")
        beyond = state.select(
            F.col("rivid").alias("ahead"), F.col("ahead").alias("next"), F.col("last").alias("next_last"), F.col("n_down").alias("more")
        )
        moved = going.join(beyond, "ahead").select(
            "rivid", F.col("next").alias("ahead"), F.col("next_last").alias("last"), (F.col("n_down") + F.col("more")).alias("n_down"), *SUMS
        )
        arriving = going.groupBy(F.col("ahead").alias("rivid")).agg(*[F.sum(c).alias(f"more_{c}") for c in SUMS])
        sums = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in SUMS]
        ended = state.where("ahead IS NULL")
        state = cut_lineage(moved.unionByName(ended).join(arriving, "rivid", "left").select("rivid", "ahead", "last", "n_down", *sums))
        before, open_paths = open_paths, state.where("ahead IS NOT NULL").count()
    return state, open_paths


def reaches_on_loops(looping: DataFrame) -> DataFrame:
    """Reaches that lie on a loop themselves, with the smallest id of their loop.

    ``looping`` holds ``rivid`` and the next reach ``ahead`` of all reaches
    that lead into loops. Jumps of doubling length first leave only the reaches on loops as targets,
    then spread the smallest id around each loop.
    """
    jumps = looping
    size, before = jumps.select("ahead").distinct().count(), None
    while size != before:
        jumps = cut_lineage(jumps.join(jumps.select(F.col("rivid").alias("ahead"), F.col("ahead").alias("next")), "ahead").select("rivid", F.col("next").alias("ahead")))
        before, size = size, jumps.select("ahead").distinct().count()
    on_loop = jumps.select(F.col("ahead").alias("rivid")).distinct()
    labels = cut_lineage(looping.join(on_loop, "rivid").withColumn("loop_id", F.least("rivid", "ahead")))
    changed = True
    while changed:
        beyond = labels.select(F.col("rivid").alias("ahead"), F.col("ahead").alias("next"), F.col("loop_id").alias("other"))
        wider = labels.join(beyond, "ahead").select(
            "rivid", F.col("next").alias("ahead"), F.least("loop_id", "other").alias("loop_id"), (F.col("other") < F.col("loop_id")).alias("changed")
        )
        labels = cut_lineage(wider)
        changed = not labels.where("changed").isEmpty()
    return labels.select("rivid", "loop_id")


def catchment_summary(connect: DataFrame, reaches: DataFrame, weights: DataFrame) -> DataFrame:
    """Outlet, distance to it, and number, length and area of all reaches upstream, per connectivity row.

    A downstream id that is 0 or has no row of its own ends the path. A reach
    whose path runs into a loop has no outlet; all reaches of a loop are
    upstream of each other and share one catchment.
    """
    length = reaches.groupBy(F.col("linkno").alias("rivid")).agg(F.sum(F.col("length_m").cast("double")).alias("length_m"))
    area = weights.groupBy("rivid").agg(F.sum(F.col("area_sqm").cast("double")).alias("area_sqm"))
    known = connect.where("down_id != 0").select("rivid", "down_id").join(connect.select(F.col("rivid").alias("down_id")), "down_id")
    network = connect.select("vpu", "rivid").join(known.select("rivid", F.col("down_id").alias("ahead")), "rivid", "left")
    network = cut_lineage(
        network.join(length, "rivid", "left").join(area, "rivid", "left").fillna(0.0, ["length_m", "area_sqm"]).withColumn("n", F.lit(1).cast("long"))
    )
    paths, n_looping = follow_paths(network.drop("vpu"))
    found = paths.where("ahead IS NULL").select("rivid", *SUMS, F.col("last").alias("outlet_id"), "n_down")
    if n_looping:
        found = found.unionByName(_looping_catchments(network.join(paths.where("ahead IS NOT NULL"), "rivid", "left_semi")), allowMissingColumns=True)
    return network.select("vpu", "rivid").join(found, "rivid").select(
        "vpu", "rivid", (F.col("n") - 1).alias("n_upstream"), F.col("length_m").alias("upstream_length_m"), "area_sqm", "outlet_id", "n_down"
    )


def _looping_catchments(network: DataFrame) -> DataFrame:
    """Sums over the catchments of reaches that lead into loops: with the loops cut open, all paths end."""
    loops = reaches_on_loops(network.select("rivid", "ahead"))
    cut = network.join(loops, "rivid", "left").withColumn("ahead", F.when(F.col("loop_id").isNull(), F.col("ahead")))
    sums = follow_paths(cut)[0].select("rivid", *SUMS).join(loops, "rivid", "left")
    whole = sums.where("loop_id IS NOT NULL").groupBy("loop_id").agg(*[F.sum(c).alias(f"loop_{c}") for c in SUMS])
    return sums.join(whole, "loop_id", "left").select("rivid", *[F.coalesce(f"loop_{c}", c).alias(c) for c in SUMS])
