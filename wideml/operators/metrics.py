"""Evaluation: accuracy, ROC AUC (exact and binned), confusion and per-class scores.

All metrics are grouped aggregations, so many models, splits or runs are
scored in one job.

ROC AUC is the probability that a random positive scores above a random
negative, ties counting half (the rank-sum form). Scores are first counted per
distinct value; a running total over them, which never gathers a group into
one task, then says how many negatives each one beats.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideml.operators.ranking import with_running_totals
from wideml.session import written


def correct(prediction: Column | str, label: Column | str) -> Column:
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    y = F.col(label) if isinstance(label, str) else label
    return F.when(p == y, 1).otherwise(0)


def accuracy_by(df: DataFrame, by: Sequence[str], prediction: str, label: str,
                name: str = "accuracy") -> DataFrame:
    """``by`` columns, ``records``, ``correct`` and ``accuracy`` per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(correct(prediction, label)).alias("correct"),
    ).withColumn(name, F.col("correct") / F.col("records"))


def _score_counts(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    y = F.col(label).cast("double")
    return df.groupBy(*by, score).agg(
        F.sum(F.when(y == 1.0, 1).otherwise(0)).cast("double").alias("_pos"),
        F.sum(F.when(y == 0.0, 1).otherwise(0)).cast("double").alias("_neg"),
    )


def _bins(counts: DataFrame, by: list[str], score: str, bins: int) -> DataFrame:
    """Merge the counts of neighbouring scores into at most ``bins`` bins, cut at approximate quantiles."""
    probs = [i / bins for i in range(1, bins)]
    cuts = counts.groupBy(*by).agg(F.percentile_approx(score, probs, 10 * bins).alias("_cuts"))
    place = F.size(F.filter("_cuts", lambda c: c < F.col(score))).cast("double")
    return counts.join(cuts, by).select(*by, place.alias(score), "_pos", "_neg").groupBy(*by, score).agg(
        F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))


def auc_by(df: DataFrame, by: Sequence[str], score: str, label: str,
           name: str = "auc", bins: int | None = None) -> DataFrame:
    """ROC AUC of ``score`` against a 0/1 ``label`` per group of ``by``.

    Null when a group lacks positives or negatives. With ``bins``, scores are
    merged into that many bins first, each of which counts as one tied score.
    """
    by = list(by)
    if not by:
        return auc_by(df.withColumn("_all", F.lit(0)), ["_all"], score, label, name, bins).drop("_all")
    counts = _score_counts(df, by, score, label)
    if bins:
        counts = _bins(written(counts, "scores"), by, score, bins)
    placed = with_running_totals(counts, by, [F.col(score)], {"_below": F.col("_neg")})
    agg = placed.groupBy(*by).agg(
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"),
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_U"))
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_U") / (F.col("_P") * F.col("_N")))
    return agg.select(*by, auc.alias(name))


def auc_of_counts(scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray) -> float | None:
    """The same from how many positives and negatives have each of a few scores; a score may stand more than once."""
    distinct, place = np.unique(scores, return_inverse=True)
    pos, neg = (np.bincount(place, n, len(distinct)) for n in (positives, negatives))
    if not pos.sum() or not neg.sum():
        return None
    return float((pos * (np.cumsum(neg) - neg / 2)).sum() / (pos.sum() * neg.sum()))


def confusion_counts(df: DataFrame, by: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Rows per (group, label, prediction) that occur, with ``records``."""
    return df.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("records"))


def class_scores(confusion: DataFrame, grid: DataFrame, by: Sequence[str],
                 label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall and F1 per group and class from confusion counts.

    ``grid`` holds every (group, class) pair to report, with the class in a
    column named ``label`` -- built by the caller from the known groups and
    classes -- so classes never seen in a group still get a row.
    ``confusion`` has one row per group/label/prediction with ``records``.
    """
    by = list(by)
    support = confusion.groupBy(*by, F.col(label).alias("_c")).agg(F.sum("records").alias("support"))
    predicted = confusion.groupBy(*by, F.col(prediction).alias("_c")).agg(
        F.sum("records").alias("predicted"))
    hits = confusion.filter(F.col(label) == F.col(prediction)).groupBy(
        *by, F.col(label).alias("_c")).agg(F.sum("records").alias("true_positives"))
    out = (
        grid.withColumnRenamed("label", "_c").join(support, on=[*by, "_c"], how="left")
        .join(predicted, on=[*by, "_c"], how="left")
        .join(hits, on=[*by, "_c"], how="left")
        .fillna(0, subset=["support", "predicted", "true_positives"])
    )
    precision = F.when(F.col("predicted") > 0, F.col("true_positives") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("true_positives") / F.col("support"))
    f1 = F.when(precision.isNull() | recall.isNull(), F.lit(None).cast("double")).when(
        (precision + recall) == 0, F.lit(0.0)
    ).otherwise(2 * precision * recall / (precision + recall))
    return out.select(
        *by,
        F.col("_c").alias("label"),
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("true_positives").cast("bigint").alias("true_positives"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )
