"""The corpus operators applied to whole tables with production settings.

Each function takes a session and the folder that holds one Parquet dataset
for each table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideml.llm import decontaminate, license_scan, line_dedup, near_dedup, quality_model, quality_rules, secret_scan, substring_dedup, toxicity, warc
from wideml.plans.tables import read_table
from wideml.session import scratch_path


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their 3-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"), words=3, percent=85)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    return decontaminate.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the current policy."""
    return quality_rules.apply_policy(quality_rules.measure(read_table(spark, tables, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def license_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as a digest."""
    cleaned = substring_dedup.remove_repeated_passages(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def archived_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Pages written as WARC archives and read back, one row for each capture."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, tables, "pages"), path)
    return warc.capture_fields(warc.read_records(spark, path)).select(
        "page_id", F.col("read_bytes").alias("payload_bytes"), F.col("read_digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    return quality_model.score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def cleaned_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without lines that ten or more sites share."""
    return line_dedup.remove_boilerplate(read_table(spark, tables, "documents")).select("doc_id", "source", "text", "n_lines_removed")


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """How many secrets of each kind every document has, and where they are."""
    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secret_scan.scan_secrets(read_table(spark, tables, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *map(count, secret_scan.PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
