"""Runnable jobs: each reads the tables of a folder and returns the result of one product or check.

Every job takes ``(spark, folder)``; ``folder`` holds one Parquet file per
table (``member_flow.parquet``, ``reaches.parquet``, ...).
"""
