"""Typed reads of the tables a forecast deployment keeps as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "member_flow",
    "reaches",
    "connectivity",
    "return_periods",
    "weights",
    "runoff",
    "hist_flow",
    "gauges",
    "gauge_values",
    "file_listing",
    "forcing_ids",
    "task_log",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a headed CSV export (one folder or file); types from ``schema`` (DDL) or inferred."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)
