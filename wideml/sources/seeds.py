"""The split plan of the studies: run numbers and their seeds.

``study_seeds`` is a fixed configuration table (a handful of rows), so it is
read to the driver; the seeds are then expanded into rows with ``explode`` of
a literal array, which keeps the per-run work inside one Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HOLDOUT = "holdout"
SWEEP = "sweep"

MAX_RUNS = 10_000


def study_runs(spark: SparkSession, path: str, study: str) -> list[tuple[int, int]]:
    """``[(run, seed), ...]`` of one study, by run number."""
    rows = (
        spark.read.parquet(path)
        .filter(F.col("study") == study)
        .select(F.col("run").cast("int"), F.col("seed").cast("bigint"))
        .orderBy("run")
        .collect()
    )
    if len(rows) > MAX_RUNS:
        raise ValueError(f"study {study!r} has {len(rows)} runs; more than {MAX_RUNS}")
    return [(int(r[0]), int(r[1])) for r in rows]


def sweep_seeds(spark: SparkSession, path: str) -> list[int]:
    return [seed for _, seed in study_runs(spark, path, SWEEP)]


def runs_column(runs: list[tuple[int, int]]) -> Column:
    """A literal ``array<struct<run:int, seed:bigint>>`` to explode rows over."""
    return F.array(
        *[F.struct(F.lit(r).cast("int").alias("run"), F.lit(s).cast("bigint").alias("seed"))
          for r, s in runs]
    )
