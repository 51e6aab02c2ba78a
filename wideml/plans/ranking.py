"""Feature rankings: correlation matrices, Pearson scores, chi-square tests.

One moment pass over all columns yields the whole correlation matrix, which
serves every target at once (the score of a feature against a
frequency-indexed target is +r or -r). Chi-square tests count contingency
cells with one partial aggregation over rows exploded into
``(feature, value)`` pairs. Ranks come from a window over each target's
features, never over rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wideml.operators.chi_square import chi_square_tests, value_counts
from wideml.operators.moments import correlation_long, moments_by_group
from wideml.plans.conn_holdout import typed_records
from wideml.plans.survey_models import typed_rows
from wideml.session import persisted, written
from wideml.sources import connections as conn
from wideml.sources import survey as sv

TOP_K = 10
MAX_CATEGORIES = 10_000


def survey_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """r for every ordered pair of the 49 survey columns."""
    mom = moments_by_group(typed_rows(spark, tables), sv.COLUMNS)[""]
    return correlation_long(spark, mom, "column_a", "column_b")


def conn_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """r for every ordered pair of the 41 connection features."""
    mom = moments_by_group(typed_records(spark, tables), conn.FEATURES)[""]
    return correlation_long(spark, mom, "feature_a", "feature_b")


def pearson_scores(df: DataFrame, targets: Sequence[str], features_of: Callable[[str], Sequence[str]]) -> DataFrame:
    """``target, feature, score``: r with each 0/1 target, whose commoner value counts as 0; null if undefined."""
    columns = list(dict.fromkeys([*targets, *(f for t in targets for f in features_of(t))]))
    mom = moments_by_group(df, columns)[""]
    r = mom.correlation()
    idx = {c: i for i, c in enumerate(columns)}
    rows = []
    for t in targets:
        # With a tie, 0 keeps index 0.
        flip = mom.mean[idx[t]] > 0.5
        for f in features_of(t):
            v = r[idx[f], idx[t]]
            rows.append((t, f, None if v != v else float(-v if flip else v)))
    return df.sparkSession.createDataFrame(rows, "target string, feature string, score double")


def _survey_scores(spark: SparkSession, typed: DataFrame) -> DataFrame:
    return pearson_scores(typed, sv.TARGETS, sv.full_features)


def survey_pearson_scores(spark: SparkSession, tables: str) -> DataFrame:
    return _survey_scores(spark, typed_rows(spark, tables)).select("target", "feature", "score")


def _ranked(scores: DataFrame, by: list[str], k: int = TOP_K, absolute: bool = False) -> DataFrame:
    """Top ``k`` by score or by its absolute value (equal to 12 decimals: by name), nulls dropped."""
    score = F.abs("score") if absolute else F.col("score")
    order = Window.partitionBy(*by).orderBy(F.desc(F.round(score, 12)), F.asc("feature"))
    return scores.filter(F.col("score").isNotNull()).withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def survey_pearson_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return rank_features(typed_rows(spark, tables), sv.TARGETS, sv.full_features)


def survey_pearson_ranking_wide(spark: SparkSession, tables: str) -> DataFrame:
    long = survey_pearson_ranking(spark, tables)
    wide = long.groupBy("target").pivot("rank", list(range(1, TOP_K + 1))).agg(F.first("feature"))
    targets = spark.createDataFrame([(t, i) for i, t in enumerate(sv.TARGETS)],
                                    "target string, _pos int")
    out = F.broadcast(targets).join(wide, on="target", how="left").orderBy("_pos")
    return out.select("target", *[F.col(str(i)).alias(f"feature_{i}")
                                  for i in range(1, TOP_K + 1)])


def survey_pearson_top(typed: DataFrame, k: int = TOP_K) -> dict[str, list[str]]:
    """Each target's ``k`` best-correlated features, in rank order."""
    ranked = _ranked(_survey_scores(typed.sparkSession, typed), ["target"], k).collect()
    out: dict[str, list[tuple[int, str]]] = {}
    for r in ranked:
        out.setdefault(r["target"], []).append((r["rank"], r["feature"]))
    return {t: [f for _, f in sorted(v)] for t, v in out.items()}


def conn_pearson_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten connection features by signed r with the attack indicator."""
    typed = typed_records(spark, tables).withColumn(
        "_attack", F.when(F.col("label") == "normal", 0.0).otherwise(1.0))
    mom = moments_by_group(typed, [*conn.FEATURES, "_attack"])[""]
    r = mom.correlation()
    a = len(conn.FEATURES)
    rows = [(f, None if r[j, a] != r[j, a] else float(r[j, a]))
            for j, f in enumerate(conn.FEATURES)]
    scores = spark.createDataFrame(rows, "feature string, score double").withColumn("_g", F.lit(0))
    return _ranked(scores, ["_g"]).select(F.col("rank").cast("int"), "feature", "score")


# --------------------------------------------------------------------------
# Chi-square


def chi_square_scores(df: DataFrame, targets: Sequence[str], features_of: Callable[[str], Sequence[str]]) -> DataFrame:
    """Tests of every feature against every 0/1 target that uses it: one count pass."""
    used = {t: set(features_of(t)) for t in targets}
    columns = list(dict.fromkeys(f for t in targets for f in features_of(t)))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("_p")
    counts = df.select(pairs, *targets).groupBy("_p.feature", "_p.value").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(t).alias(t) for t in targets])
    cells = counts.select("feature", "value", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.lit(cls).alias("cls"), (F.col(t) if cls else F.col("_n") - F.col(t)).alias("observed"))
        for t in targets for cls in (1, 0)])).alias("_c")).select("feature", "value", "_c.*")
    wanted = F.create_map(*[x for t in targets for x in (F.lit(t), F.array(*map(F.lit, sorted(used[t]))))])
    return chi_square_tests(cells.where(F.array_contains(wanted[F.col("target")], F.col("feature"))), ["target", "feature"])


def _survey_chi_square(spark: SparkSession, typed: DataFrame) -> DataFrame:
    return chi_square_scores(typed, sv.TARGETS, sv.full_features)


def _with_positions(spark, tests: DataFrame) -> DataFrame:
    order = [(t, f, i, j) for i, t in enumerate(sv.TARGETS)
             for j, f in enumerate(sv.full_features(t))]
    pos = spark.createDataFrame(order, "target string, feature string, _ti int, _fi int")
    return F.broadcast(pos).join(tests, on=["target", "feature"], how="left")


def survey_chi_square_tests(spark: SparkSession, tables: str) -> DataFrame:
    tests = _survey_chi_square(spark, typed_rows(spark, tables))
    out = _with_positions(spark, tests).orderBy("_ti", "_fi")
    return out.select("target", "feature", "statistic",
                      F.coalesce(F.col("dof"), F.lit(0)).cast("int").alias("dof"), "p_value")


def _chi_ranked(tests: DataFrame, by: list[str], k: int = TOP_K) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(
        F.asc_nulls_last("p_value"), F.desc_nulls_last("statistic"), F.asc("feature"))
    return tests.filter(F.col("p_value").isNotNull()).withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def survey_chi_square_ranking(spark: SparkSession, tables: str) -> DataFrame:
    tests = _survey_chi_square(spark, typed_rows(spark, tables))
    return _chi_ranked(tests, ["target"]).select(
        "target", F.col("rank").cast("int"), "feature", "statistic", "dof", "p_value")


def conn_chi_square_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten connection features by chi-square test against the traffic class."""
    typed = typed_records(spark, tables)
    # Written, because the test reads the counts several times.
    cells = written(value_counts(typed, conn.FEATURES, conn.LABEL), "cells")
    tests = chi_square_tests(cells, ["feature"]).filter(F.col("_values") <= MAX_CATEGORIES)
    ranked = _chi_ranked(tests.withColumn("_g", F.lit(0)), ["_g"])
    return ranked.select(F.col("rank").cast("int"), "feature", "statistic", "dof", "p_value")


# --------------------------------------------------------------------------
# Rankings of any table


def rank_features(df: DataFrame, targets: Sequence[str], features: Sequence[str] | Callable[[str], Sequence[str]],
                  method: str = "pearson", k: int = TOP_K, absolute: bool = False) -> DataFrame:
    """The ``k`` best features of each 0/1 target: ``target, rank, feature, score``.

    ``method`` is ``pearson`` (highest r first, or with ``absolute`` the
    strongest of either sign) or ``chi-square`` (smallest p-value first; the
    score is the statistic). A target is never its own feature.
    """
    features_of = features if callable(features) else lambda target: [f for f in features if f != target]
    if method == "pearson":
        ranked = _ranked(pearson_scores(df, targets, features_of), ["target"], k, absolute)
    elif method == "chi-square":
        ranked = _chi_ranked(chi_square_scores(df, targets, features_of), ["target"], k).withColumnRenamed("statistic", "score")
    else:
        raise ValueError(f"unknown ranking method {method!r}; use 'pearson' or 'chi-square'")
    return ranked.select("target", F.col("rank").cast("int"), "feature", "score")


def feature_report(df: DataFrame, targets: Sequence[str], features_of: Callable[[str], Sequence[str]], k: int = TOP_K) -> DataFrame:
    """Features that are among the ``k`` best of a target by signed r, absolute r or chi-square, with all three ranks."""
    scores = pearson_scores(df, targets, features_of).where("score IS NOT NULL")
    rankings = {
        "pearson_rank": _ranked(scores, ["target"], k),
        "absolute_rank": _ranked(scores, ["target"], k, absolute=True),
        "chi_square_rank": _chi_ranked(chi_square_scores(df, targets, features_of), ["target"], k),
    }
    for name, ranking in rankings.items():
        scores = scores.join(ranking.select("target", "feature", F.col("rank").cast("int").alias(name)), ["target", "feature"], "left")
    return scores.where(F.coalesce(*rankings).isNotNull())


def survey_feature_report(spark: SparkSession, tables: str) -> DataFrame:
    with persisted(typed_rows(spark, tables)) as typed:
        return feature_report(typed, sv.TARGETS, sv.full_features)
