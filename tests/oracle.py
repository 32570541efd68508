"""Comparison of a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            return v
    if v is pd.NaT:
        return None
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), _rows(rel.fetchall())


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows and column names, else a short description."""
    cols, expected = duck_rows(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = spark_rows(spark_df)
    if got == expected:
        return None
    gs, es = set(got), set(expected)
    only_g = [r for r in got if r not in es][:limit]
    only_e = [r for r in expected if r not in gs][:limit]
    return f"rows differ: spark {len(got)} vs sql {len(expected)}; spark only {only_g}; sql only {only_e}"
