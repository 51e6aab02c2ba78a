"""Removal of boilerplate lines that many sites share.

Each line's distinct sites are counted with HyperLogLog sketches, which merge
by aggregation, so a line on every page costs one small sketch a task. Lines
whose estimate lies too near the threshold to be sure get an exact distinct
count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideml.llm.joins import join_hot, stored

# Sketches have 2 ** SKETCH_BITS registers; their error is 1.04 / sqrt(registers).
SKETCH_BITS = 12


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _whole(text: Column) -> Column:
    """Key of a whole text, which differs from that of a line with the same characters."""
    return F.xxhash64(F.lit("whole"), text)


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the ``lines`` (``line``, ``site``) found on ``min_sites`` sites or more."""
    error = max(1, math.ceil(5 * 1.04 / math.sqrt(2**SKETCH_BITS) * min_sites))
    spread = stored(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites - error), "spread")
    near = spread.where(F.col("sites") < min_sites + error)
    exact = (
        join_hot(lines, near.select("line"), "line").distinct()
        .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites)
    )
    return spread.where(F.col("sites") >= min_sites + error).select("line").union(exact.select("line"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10, max_share: float = 0.5) -> DataFrame:
    """Drop lines that occur on ``min_sites`` or more distinct values of ``site``.

    Lines are compared without surrounding spaces; blank lines always stay.
    Returns all columns of ``docs`` with the cleaned ``text``, and
    ``n_lines_removed``. Copies of documents on other sites stay whole, for
    document deduplication to judge. A document is one if nothing but blank
    lines would remain of it, or if it would lose more than ``max_share`` of its
    characters and another site has the same whole text.

    A null text stays null, and rows without a ``doc_id`` stay as they are.
    Lines of rows without a site count for no site. Rows that repeat a
    ``doc_id`` lose the same lines.
    """
    source = docs.select(F.col("doc_id").alias("_doc"), F.col(site).cast("string").alias("site"), F.col("text").alias("_text"))
    every = source.select("_doc", "site", F.explode(F.filter(_lines(F.col("_text")), lambda x: F.trim(x) != "")).alias("line"))
    every = every.select("_doc", "site", _key(F.col("line")).alias("line"))
    texts = source.select("_doc", "site", _whole(F.col("_text")).alias("line"))
    copied = texts.groupBy("line").agg(F.min("site").alias("first"), F.max("site").alias("last")).where("first < last").select("line")
    shared = stored(widespread_lines(every.select("line", "site"), min_sites).union(copied), "shared")
    found = (
        join_hot(every.select("_doc", "line").union(texts.select("_doc", "line")).where("_doc IS NOT NULL"), shared, "line")
        .groupBy("_doc").agg(F.collect_set("line").alias("_shared"))
    )
    joined = docs.join(found, docs["doc_id"] == found["_doc"], "left").drop("_doc")
    kept = F.filter(_lines(F.col("text")), lambda x: (F.trim(x) == "") | ~F.array_contains("_shared", _key(x)))
    cleaned = joined.withColumn("_kept", F.when(F.col("_shared").isNotNull(), kept))
    mostly_shared = F.length(F.array_join("_kept", "\n")) < (1 - max_share) * F.length("text")
    copy = ~F.exists("_kept", lambda x: F.trim(x) != "") | (mostly_shared & F.array_contains("_shared", _whole(F.col("text"))))
    removed = F.when(~copy, F.size(_lines(F.col("text"))) - F.size("_kept")).otherwise(0)
    return (
        cleaned.withColumn("n_lines_removed", removed.cast("long"))
        .withColumn("text", F.when(~copy, F.array_join("_kept", "\n")).otherwise(F.col("text")))
        .drop("_shared", "_kept")
    )
