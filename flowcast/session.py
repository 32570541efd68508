"""Session helpers: a local session for tests and tools, and a checkpoint folder."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "flowcast") -> SparkSession:
    """A local session with the settings the library assumes: UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    On a cluster this must be configured to a shared file system. Only a local
    session without a setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowcast-ckpt-"))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and read it back.

    One job writes the rows; the read-back plan starts from files on the
    shared file system, so a lost executor never forces a recomputation of
    what came before, and the optimizer sees the table's real size (for
    broadcast decisions) and can prune its columns.
    """
    spark = df.sparkSession
    path = work_folder(spark, "stage")
    if stages := getattr(_OPEN, "stages", None):
        stages[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


_OPEN = threading.local()


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``cut_lineage`` wrote inside the block, at its end.

    For work whose results are stored when the block ends, such as one batch
    of a stream; DataFrames made inside must not be used after it.
    """
    _OPEN.stages = [*getattr(_OPEN, "stages", []), []]
    try:
        yield
    finally:
        for path in _OPEN.stages.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder ``{checkpoint dir}/{name}-{uuid}`` for intermediate tables of one run."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
