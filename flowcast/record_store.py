"""The stored yearly record: imported values, and apart from them what each cycle gave.

Under one path lie three tables. ``baseline`` holds the imported record by VPU
and year. ``cycles`` holds the first-day values of each cycle by VPU, year and
cycle; applying a cycle writes its own folders and nothing else. And
``cycles_folders`` tells which of these folders count, so that a rerun also
withdraws what its cycle no longer has. The record is put together when it is
read: the latest cycle that has a value wins, else the baseline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.times import wall_clock
from .operators.record import record_from_contributions
from .session import cut_lineage
from .sinks import path_exists, write_folder_list, write_partitioned

FOLDER_KEYS = ["vpu", "year"]


def import_record(record: DataFrame, path: str) -> None:
    """Stores a record made elsewhere, ``vpu, year, rivid, time, qout``; an earlier import of the same VPU and year is replaced."""
    write_partitioned(record.select("vpu", "year", "rivid", "time", "qout"), f"{path}/baseline", FOLDER_KEYS, sort=["rivid", "time"])


def apply_cycles(contributions: DataFrame, path: str, run: DataFrame, whole: bool = True) -> None:
    """Brings cycles into the stored record, or brings them in again.

    ``contributions`` come from ``record_contributions``; ``run`` holds the
    ``cycle`` values of the run. Everything an earlier run of these cycles gave
    is replaced; other cycles and the baseline are not touched. Cycles may
    come in any order, and applying one twice changes nothing. Unless the
    cycles are ``whole``, VPUs that the contributions lack stay as they are.
    """
    contributions = cut_lineage(contributions)
    write_partitioned(contributions, f"{path}/cycles", [*FOLDER_KEYS, "cycle"], sort=["rivid", "time"])
    present = contributions.select(*FOLDER_KEYS, "cycle").distinct()
    if not whole and path_exists(contributions.sparkSession, f"{path}/cycles_folders"):
        listed = contributions.sparkSession.read.parquet(f"{path}/cycles_folders").where("vpu IS NOT NULL")
        present = cut_lineage(present.unionByName(listed.join(present, ["cycle", "vpu"], "left_anti")))
    write_folder_list(present, f"{path}/cycles", run, FOLDER_KEYS)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """All values that count, with their cycle; those of the baseline come before every cycle."""
    parts = []
    if path_exists(spark, f"{path}/cycles"):
        folders = spark.read.parquet(f"{path}/cycles_folders").where("vpu IS NOT NULL")
        parts.append(spark.read.parquet(f"{path}/cycles").join(folders, [*FOLDER_KEYS, "cycle"], "left_semi"))
    if path_exists(spark, f"{path}/baseline"):
        parts.append(spark.read.parquet(f"{path}/baseline").withColumn("cycle", wall_clock(dt.datetime(1900, 1, 1))))
    if not parts:
        raise FileNotFoundError(f"no record is stored at {path}")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_record(spark: SparkSession, path: str) -> DataFrame:
    """The whole record, ``vpu, year, rivid, time, qout``; a filter on VPU and year reads only their folders."""
    return record_from_contributions(_stored(spark, path)).select("vpu", "year", "rivid", "time", "qout")


def compact(spark: SparkSession, path: str, before: dt.datetime) -> None:
    """Takes the cycles before a date over into the baseline, so that reading has fewer folders to merge.

    The record stays the same, also if the job ends half way: the baseline is
    written first, and values that both hold are equal. Do this only for
    cycles that won't be run again, as a rerun can no longer withdraw their values.
    """
    folders = cut_lineage(spark.read.parquet(f"{path}/cycles_folders"))
    old = folders.where((F.col("cycle") < wall_clock(before)) & F.col("vpu").isNotNull())
    years = old.select(*FOLDER_KEYS).distinct()
    rows = _stored(spark, path).where(F.col("cycle") < wall_clock(before)).join(years, FOLDER_KEYS, "left_semi")
    import_record(cut_lineage(record_from_contributions(rows)), path)
    write_folder_list(old.limit(0), f"{path}/cycles", old, FOLDER_KEYS)
