"""Prepare the ``documents`` table for language-model training, stage by stage.

Each stage takes a session, the documents its predecessor kept, and the folder
of tables; its result is written as Parquet and read again for the next stage.
The last stage adds each text's SentencePiece numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideml.llm import decontaminate, line_dedup, near_dedup, pieces, quality_rules
from wideml.llm.joins import join_hot, stored
from wideml.plans.tables import read_table
from wideml.session import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose text passes every quality rule, also those with a null or repeated ``doc_id``."""
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    return quality_rules.apply_policy(quality_rules.measure(rows)).where("kept").select("doc_id.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sites share from the texts, also from those with a null or repeated ``doc_id``."""
    # Which lines are shared doesn't depend on the row, so rows that go by the same number don't disturb each other.
    rows = docs.withColumn("_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))
    cleaned = line_dedup.remove_boilerplate(rows).withColumn("doc_id", F.col("_id"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` of each near-duplicate group.

    Rows that repeat a ``doc_id`` are documents of their own, and one of them
    stays if they are alike. A row without ``doc_id`` stays only if no row of
    its group has one.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    found = near_dedup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("NOT kept")
    later = stored(found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group")), "later")
    members = later.union(later.select(F.col("group").alias("_row"), "group").distinct())
    members = members.join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = members.groupBy("group").agg(first).select("first._row")
    dropped = members.select("_row").join(kept, "_row", "left_anti")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item; a null or repeated ``doc_id`` changes nothing."""
    rows = docs.withColumn("_text", F.xxhash64("text"))
    leaks = decontaminate.find_leaks(rows.select(F.col("_text").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return join_hot(rows, leaks.select(F.col("doc_id").alias("_text")).distinct(), "_text", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece numbers of each row's text, whatever its ``doc_id``."""
    return pieces.encode(docs, pieces.default_model(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
