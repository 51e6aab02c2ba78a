"""Rule-based quality filtering with a ledger of failure bits.

:func:`measure` evaluates every rule once and stores its verdict as one bit of
``failed_rules``, next to the measurements. :func:`apply_policy` then decides
with a named policy, which is only a bit mask, so policies can change without
reading the texts again. :func:`ablation` counts, in one aggregation over the
bits, what each rule of a policy contributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideml.llm.native import let, words_of

WINDOW = 8

# Rule name and the condition under which a document fails it. A rule's bit is its place in this list.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capital_runs > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
BASE_RULES = ("too_few_words", "repeated_passages")
# Policies by version: the rules that count.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "v1": (*BASE_RULES, "symbols", "capitals"),
    "v2": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(1 << k for k, rule in enumerate(RULES) if rule in POLICIES[policy])


def _covered(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    repeated = let(placed, lambda s: F.filter(
        s, lambda e, i: (F.when(i > 0, F.get(s, i - 1)["h"]) == e["h"]) | (F.get(s, i + 1)["h"] == e["h"])))
    starts = F.sort_array(F.transform(repeated, lambda e: e["at"]))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, at: F.struct((a["n"] + F.least(F.lit(WINDOW), at + WINDOW - a["end"])).alias("n"), (at + WINDOW).alias("end")),
        lambda a: a["n"])


def _doubled(hashes: Column, width: int) -> Column:
    """Hashes of windows twice as wide, from those of ``width`` words; the last ones run over the end."""
    return let(hashes, lambda h: F.zip_with(h, F.slice(h, width + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))


def _repeated_words(words: Column) -> Column:
    hashes, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW:
        hashes, width = _doubled(hashes, width), 2 * width
    windows = F.slice(hashes, 1, F.size(words) - WINDOW + 1)
    count = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)))
    return F.when(F.size(words) > WINDOW, count).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """The ledger: ``doc_id``, measurements and ``failed_rules`` for each row of ``docs``.

    Words are runs of characters other than ASCII white space; a null text has
    none and fails the first rule only. Each row is judged on its own, so
    repeated rows and null ids change nothing. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(
        "doc_id", words_of(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]{2,}")).cast("long").alias("n_capital_runs"),
    )
    measured = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        "n_capital_runs", F.size("lines").cast("long").alias("n_lines"),
    )
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """Add ``base_failed`` and ``kept`` under ``policy`` to a ledger."""
    failed = F.col("failed_rules")
    return ledger.withColumn("base_failed", failed.bitwiseAND(F.lit(policy_mask("base"))) != 0).withColumn(
        "kept", failed.bitwiseAND(F.lit(policy_mask("base") | policy_mask(policy))) == 0)


def ablation(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """What each rule of a policy does: ``rule``, ``n_failed``, ``n_failed_alone``.

    ``n_failed_alone`` is how many more documents would stay without the rule.
    Rows are first counted by their bits, of which there are few patterns.
    """
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                      for k, r in enumerate(RULES) if r in POLICIES[policy]))
    each = patterns.select("bits", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"))
