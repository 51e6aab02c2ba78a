"""Session helpers: checkpoint folder, persistence scopes and size guards."""

from __future__ import annotations

import contextlib
import hashlib
import tempfile
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a computed side table may have before it is
# broadcast to every task; beyond it the join is left to the planner.
BROADCAST_ROW_LIMIT = 100_000

# How ``by_key`` cuts a table.
MIN_PARTITIONS = 1
PARTITION_ROWS = 50_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``; that setting wins. Only
    when nothing is configured and Spark runs in local mode is a fresh local
    folder taken, as in tests. On a cluster without the setting this raises,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder on the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wideml-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def state_path(spark: SparkSession, name: str) -> str:
    """A path for progress that a later session must find again.

    Spark gives each session its own folder below ``spark.checkpoint.dir``;
    this one lies beside them. Without the setting it lasts for the session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}"


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Identify input files by their names, sizes and modification times."""
    parts = []
    for name in paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.listStatus(path)  # a file lists itself
        parts += [f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}" for f in found]
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def by_key(df: DataFrame, key: str) -> DataFrame:
    """Spread ``df`` over partitions in an order that depends on its rows alone.

    Random forests draw their samples by partition and row order, so neither
    may follow the number of cores.
    """
    return df.repartition(MIN_PARTITIONS + df.count() // PARTITION_ROWS, key).sortWithinPartitions(key)


@contextlib.contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Persist ``df`` for the duration of a block and release it afterwards.

    Persisted blocks keep their lineage, so a lost executor only costs a
    recomputation of its partitions.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def literal_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A small table built from driver-side rows of known size, for broadcast."""
    rows = list(rows)
    if len(rows) > BROADCAST_ROW_LIMIT:
        raise ValueError(f"driver-side table of {len(rows)} rows is too large to broadcast")
    return F.broadcast(spark.createDataFrame(rows, schema))
