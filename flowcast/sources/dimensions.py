"""Typed reads of the per-VPU input files kept as CSV next to the routing model.

A path may be one file, a folder or a pattern. Without ``vpu`` each row takes
it from the folder of its file, named ``101`` or ``vpu=101``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WEIGHT_COLUMNS = "rivid string, area_sqm string, lon_index string, lat_index string, npoints string"


def _ids(c: Column) -> Column:
    """Reach ids written as numbers, possibly with a decimal part (``123.0``), as integers."""
    return F.trim(c).try_cast("double").cast("bigint")


def _vpu(vpu: int | None) -> Column:
    folder = F.regexp_extract("_metadata.file_path", r"/(?:vpu(?:=|%3D))?(\d+)/[^/]+$", 1)
    return (folder.try_cast("int") if vpu is None else F.lit(vpu)).alias("vpu")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).text(path)


def _headed(spark: SparkSession, path: str, columns: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).option("header", True).schema(columns).csv(path)


def read_connect_csv(spark: SparkSession, path: str, vpu: int | None = None) -> DataFrame:
    """Headerless connectivity files: ``rivid, down_id, n_up, up_1 .. up_n`` per line, in network order.

    ``up_ids`` holds all upstream ids of the line, however long, but not the
    zeros that fill up shorter lines. ``pos`` keeps the line order of a file
    (increasing, not dense).
    """
    # Lines differ in length, so they are read as text and split here.
    cells = F.transform(F.split("value", ","), _ids)
    raw = _lines(spark, path).select(_vpu(vpu), "value").filter(F.trim("value") != "").select("vpu", cells.alias("cells"))
    return raw.select(
        "vpu",
        F.monotonically_increasing_id().alias("pos"),
        F.get("cells", F.lit(0)).alias("rivid"),
        F.get("cells", F.lit(1)).alias("down_id"),
        F.coalesce(F.get("cells", F.lit(2)).cast("int"), F.lit(0)).alias("n_up"),
        F.filter(F.slice("cells", 4, F.greatest(F.size("cells"), F.lit(1))), lambda x: x != 0).alias("up_ids"),
    )


def read_id_list_csv(spark: SparkSession, path: str, vpu: int | None = None) -> DataFrame:
    """Headerless lists of reach ids, one per line (basin or forcing id lists), with line order kept."""
    raw = _lines(spark, path).select(_vpu(vpu), "value").filter(F.trim("value") != "")
    return raw.select("vpu", F.monotonically_increasing_id().alias("pos"), _ids(F.split("value", ",")[0]).alias("rivid"))


def read_lat_lon_z_csv(spark: SparkSession, path: str, vpu: int | None = None) -> DataFrame:
    """Headed lookups whose first four columns are reach id, latitude, longitude and elevation."""
    raw = _headed(spark, path, "rivid string, lat double, lon double, z double")
    return raw.select(_vpu(vpu), _ids(F.col("rivid")).alias("rivid"), "lat", "lon", "z")


def read_weight_csv(spark: SparkSession, path: str, vpu: int | None = None) -> DataFrame:
    """Headed weight tables: reach id, cell area, grid indexes, cell count per reach."""
    raw = _headed(spark, path, WEIGHT_COLUMNS)
    whole = [_ids(F.col(c)).cast("int").alias(c) for c in ("lon_index", "lat_index", "npoints")]
    return raw.select(_vpu(vpu), _ids(F.col("rivid")).alias("rivid"), F.col("area_sqm").try_cast("double").alias("area_sqm"), *whole)
