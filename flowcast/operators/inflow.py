"""Runoff to reach inflow: de-accumulation of cumulative runoff and area weighting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import base_name, cycle_of_tag, cycle_tag, runoff_member
from ..functions.numeric import nan_to_null
from ..session import cut_lineage

FORCING_STEPS_ENS = (list(range(0, 145, 3)), list(range(150, 361, 6)))  # 85 steps of members 1..51
FORCING_STEPS_HRES = (list(range(0, 91, 1)), list(range(93, 145, 3)), list(range(150, 241, 6)))  # 125 steps of member 52


def runoff_files(runoff: DataFrame) -> DataFrame:
    """Distinct forcing file names with their ``cycle`` and ``ensemble`` (NULL when a name does not parse).

    Parsed once per file, not once per row, and materialised in the
    checkpoint folder so the parse is not inferred back onto the row scan.
    """
    f = F.col("source_file")
    names = runoff.select("source_file").distinct()
    return cut_lineage(
        names.select("source_file", cycle_of_tag(cycle_tag(f)).alias("cycle"), runoff_member(base_name(f)).alias("ensemble"))
    )


def runoff_rows(runoff: DataFrame) -> DataFrame:
    """Runoff with ``cycle`` and ``ensemble`` from the file name and NaN as NULL."""
    files = runoff_files(runoff).filter(F.col("cycle").isNotNull() & F.col("ensemble").isNotNull())
    return runoff.join(files, "source_file", "inner").select(
        "cycle",
        "ensemble",
        "cell_id",
        F.col("step_h").cast("int").alias("step_h"),
        nan_to_null("ro").alias("ro"),
    )


def deaccumulate(runoff: DataFrame) -> DataFrame:
    """Per-step increments of cumulative runoff per (cycle, ensemble, cell_id).

    The first step of a series has no row; an increment is NULL if either
    value is NULL; negative increments are kept. The rows are partitioned on
    ``cell_id`` so the window and a later join with the weights share it.
    """
    rows = runoff_rows(runoff).repartition("cell_id")
    w = Window.partitionBy("cycle", "ensemble", "cell_id").orderBy("step_h")
    rows = rows.withColumns({"prev_step_h": F.lag("step_h").over(w), "_prev_ro": F.lag("ro").over(w)})
    return rows.filter(F.col("prev_step_h").isNotNull()).select(
        "cycle",
        "ensemble",
        "cell_id",
        "step_h",
        F.col("prev_step_h").cast("int").alias("prev_step_h"),
        (F.col("ro") - F.col("_prev_ro")).alias("increment"),
    )


def inflow(runoff: DataFrame, weights: DataFrame) -> DataFrame:
    """Inflow volume per (cycle, ensemble, rivid, step_h): sum of increment x area over the reach's cells.

    NULL increments are ignored; the sum is NULL when all are NULL. A cell
    that feeds many reaches is a hot join key; adaptive skew handling splits it.
    """
    inc = deaccumulate(runoff)
    w = weights.select("rivid", "cell_id", "area_sqm").distinct()
    rows = inc.join(w, "cell_id", "inner")
    return rows.groupBy("cycle", "ensemble", "rivid", "step_h").agg(
        F.sum(F.col("increment") * F.col("area_sqm")).alias("inflow_m3")
    )




def expected_forcing_steps(members: DataFrame) -> DataFrame:
    """The forcing steps each member (column ``ensemble``) should have, one row per step ``step_h``."""
    ens_steps = F.array(*[F.lit(s) for part in FORCING_STEPS_ENS for s in part])
    hres_steps = F.array(*[F.lit(s) for part in FORCING_STEPS_HRES for s in part])
    steps = F.when(F.col("ensemble") < 52, ens_steps).otherwise(hres_steps)
    return members.select("*", F.explode(steps).alias("step_h"))


def missing_member_steps(runoff: DataFrame, members: int = 52) -> DataFrame:
    """Absent forcing steps per (cycle, ensemble); ``member_missing`` when the member has no row at all."""
    rows = runoff_rows(runoff)
    present = rows.select("cycle", "ensemble", "step_h").distinct()
    have_member = present.select("cycle", "ensemble").distinct().withColumn("_has", F.lit(True))
    ens_steps = F.array(*[F.lit(s) for part in FORCING_STEPS_ENS for s in part])
    hres_steps = F.array(*[F.lit(s) for part in FORCING_STEPS_HRES for s in part])
    expected = (
        rows.select("cycle")
        .distinct()
        .select("cycle", F.explode(F.sequence(F.lit(1), F.lit(members))).alias("ensemble"))
        .select(
            "cycle",
            "ensemble",
            F.explode(F.when(F.col("ensemble") < 52, ens_steps).otherwise(hres_steps)).alias("step_h"),
        )
    )
    missing = expected.join(present, ["cycle", "ensemble", "step_h"], "left_anti")
    out = missing.join(have_member, ["cycle", "ensemble"], "left")
    return out.select("cycle", F.col("ensemble").cast("int").alias("ensemble"), F.col("step_h").cast("int").alias("step_h"), F.col("_has").isNull().alias("member_missing"))
