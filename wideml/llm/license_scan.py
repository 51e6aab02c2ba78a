"""Find licence notices in texts by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined to the places
of the same pair in a small table of notices. A match at text place ``p`` and
notice place ``q`` votes for the diagonal ``p - q``: a verbatim notice puts all
its votes on one diagonal, and an inserted or missing word moves the rest to a
neighbouring one. Neighbouring diagonals are merged, and a span counts if it
covers enough of its notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wideml.llm.native import let, words_of

# Phrases that must stand word for word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Public licence notices, which may differ by a few words, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}
COVERAGE = 0.75
SLACK = 2

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def notice_table(spark: SparkSession) -> DataFrame:
    """One row for each word pair of each phrase and notice."""
    rows = []
    for exact, notices in ((True, PHRASES), (False, NOTICES)):
        for notice, label in notices.items():
            words = notice.split()
            rows += [(notice, label, exact, len(words) - 1, q, 1 << q, a, b) for q, (a, b) in enumerate(zip(words, words[1:], strict=False))]
    table = spark.createDataFrame(rows, "notice string, label string, exact boolean, pairs int, q int, bit long, a string, b string")
    return table.select("notice", "label", "exact", "pairs", "q", "bit", F.xxhash64("a", "b").alias("pair"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in each row of ``docs``.

    Letters A to Z count as lower case; words are runs of letters, digits and
    characters outside ASCII. Returns ``doc_id``, ``n_words``, ``n_base`` (places
    of the phrases), ``first_word`` and ``last_word`` (their smallest and largest
    start, null without any), ``base_labels``, ``labels`` (those of notices too;
    distinct, sorted, comma-joined, empty without any) and ``score``, the best
    covered share of a notice. A null text has no words. Rows that repeat a
    ``doc_id`` share their findings; rows without one get none.
    """
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = words_of(text, _SEPARATORS)
    pairs = let(words, lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b)))
    placed = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(pairs).alias("p", "pair"))
    votes = placed.join(F.broadcast(notice_table(docs.sparkSession)), "pair")
    diagonals = votes.groupBy("doc_id", "notice", "label", "exact", "pairs", (F.col("p") - F.col("q")).alias("start")).agg(
        F.bit_or("bit").alias("covered"))
    diagonals = diagonals.where("NOT exact OR bit_count(covered) = pairs")
    in_order = Window.partitionBy("doc_id", "notice").orderBy("start")
    apart = F.when(F.col("exact") | (F.col("start") - F.lag("start", 1, -1000).over(in_order) > SLACK), 1).otherwise(0)
    merged = diagonals.withColumn("apart", apart).withColumn("span", F.sum("apart").over(in_order))
    spans = merged.groupBy("doc_id", "notice", "label", "exact", "pairs", "span").agg(
        F.min("start").cast("long").alias("start"), (F.bit_count(F.bit_or("covered")) / F.first("pairs")).alias("share"))
    spans = spans.where(F.col("share") >= COVERAGE)
    base = F.col("exact")
    found = spans.groupBy("doc_id").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    return docs.select("doc_id", F.size(words).cast("long").alias("n_words")).join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
