"""Joins, tables and connected components that stay balanced when one key is hot."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideml.session import scratch_path

# Bits in the table of likely members (8 MB), and how many of them Spark's bitmap functions put in a row.
MARKS = 1 << 26
MARKS_IN_ROW = 1 << 15


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and keeps a table that is
    read several times from being computed several times.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_hot(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join many ``rows`` a key to ``groups``, which has one row a key.

    A side that was just aggregated by the key would be joined where it lies,
    and the other side's hot key would land in one task. Joining on a hash of
    the key as well gives both sides a shuffle of their own, whose large
    partitions adaptive execution splits.
    """
    spread = F.xxhash64(F.col(key))
    left = rows.withColumn("_spread", spread)
    right = groups.withColumn("_spread", spread)
    return left.join(right, [key, "_spread"], how).drop("_spread")


def likely_members(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Drop ``rows`` whose ``key`` isn't among ``members``, before a join that shuffles what is left.

    The keys are marked in a bit table of ``MARKS`` bits, which every task gets,
    so a few other rows stay, and more of them the fuller the table is. No row
    with a key in ``members`` is ever lost. Rows without a key go.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARKS))
    marks = members.select(F.floor(place / MARKS_IN_ROW).cast("int").alias("part"), (place % MARKS_IN_ROW).alias("bit"))
    table = np.zeros((MARKS // MARKS_IN_ROW, MARKS_IN_ROW // 8), np.uint8)
    for part, bits in marks.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
        table[part] = np.frombuffer(bits, np.uint8)
    shared, columns = rows.sparkSession.sparkContext.broadcast(table), rows.columns

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("_place").to_numpy(zero_copy_only=False)
            found = shared.value.ravel()[at >> 3] >> (at & 7).astype(np.uint8) & 1
            yield batch.filter(pa.array(found.astype(bool))).select(columns)

    return rows.where(F.col(key).isNotNull()).withColumn("_place", place).mapInArrow(marked, rows.schema)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``; any order, repeats allowed).

    Returns ``id`` and ``component``, the smallest id reachable, for every id
    that has a link to another id. Each pass lets every id point its larger
    neighbours, then its smaller ones, to the smallest neighbour; it ends when
    all links lead straight to a smallest id. Passes grow with the logarithm
    of the longest chain.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = join_hot(both.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = join_hot(larger, least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        inner = links.join(links.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        if inner.isEmpty():
            break
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("b", "b"))
