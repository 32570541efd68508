"""flowcast: ensemble river-flow forecast analytics on Apache Spark.

Every operator is a function from DataFrames to DataFrames built on Spark's
own column functions, so Catalyst can prune columns, push filters into the
Parquet scans and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
