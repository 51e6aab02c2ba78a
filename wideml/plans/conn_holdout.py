"""Repeated keyed holdout on connection records.

Every run of the ``holdout`` study splits the valid records 70/30 by a hash of
``'<seed>:<conn_id>'`` (see :mod:`wideml.functions.split`), fits a classifier
on the training part and scores both parts. Classes are indexed by falling
frequency over all valid records.

Naive Bayes runs fit together: rows that train the same runs are added up in a
single partial aggregation, which yields every run's sufficient statistics, so
ten runs cost one pass over the data, not ten, and so does scoring. The trees and
forests of all runs grow together (see :mod:`wideml.operators.trees`), and so do
their logistic regressions (see :mod:`wideml.operators.softmax`).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideml.functions.split import is_train
from wideml.operators import metrics
from wideml.operators.classifiers import CLASS, FEATURES, assemble, forest, logistic, require_converged, tree
from wideml.operators.label_index import class_names, label_index, with_class_index
from wideml.operators.naive_bayes import fit_naive_bayes, predict_with_all
from wideml.operators.scaler import scale_factors, scaled
from wideml.operators.softmax import accuracies, fit_softmax
from wideml.operators.trees import BinnedTable, Tree, TreeSpec, binned, fit_trees, leaf_counts, right_counts
from wideml.plans.tables import ATTACK_TYPES, CONN_RECORDS, STUDY_SEEDS, table_path
from wideml.session import by_key, checkpoint_dir, literal_table, persisted, written
from wideml.sources import connections as conn
from wideml.sources.seeds import HOLDOUT, runs_column, study_runs

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)

SPLIT_NAMES = {True: "Train", False: "Test"}


def typed_records(spark: SparkSession, tables: str, materialize: bool = False) -> DataFrame:
    """Valid connection records; ``materialize`` writes them once to the
    checkpoint folder (cutting lineage) for plans that read them repeatedly."""
    typed = conn.typed_connections(conn.read_conn_records(spark, table_path(tables, CONN_RECORDS)))
    if materialize:
        checkpoint_dir(spark)
        typed = typed.checkpoint(eager=True)
    return typed


def holdout_runs(spark: SparkSession, tables: str) -> list[tuple[int, int]]:
    return study_runs(spark, table_path(tables, STUDY_SEEDS), HOLDOUT)


def label_index_table(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of the valid records by falling count (``conn_label_index``)."""
    return label_index(typed_records(spark, tables))


def label_index_with_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of all records whose features parse; those without a label share the last index."""
    checked = conn.validated(conn.kept_deliveries(conn.read_conn_records(spark, table_path(tables, CONN_RECORDS))))
    parsed = " AND ".join(f"`{f}` IS NOT NULL" for f in conn.FEATURES)
    # The first term is always true; it keeps the parse from running twice.
    rows = checked.where(f"is_valid IS NOT NULL AND {parsed}").select(F.col("clean_label").alias("label"))
    return label_index(rows, keep_missing=True).select("label", "records", "label_index")


def split_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """``run, seed, conn_id, part`` for every holdout run and valid record."""
    runs = holdout_runs(spark, tables)
    rows = typed_records(spark, tables).select(conn.KEY, F.explode(runs_column(runs)).alias("r"))
    return rows.select(
        F.col("r.run").alias("run"),
        F.col("r.seed").alias("seed"),
        conn.KEY,
        F.when(is_train(F.col("r.seed"), F.col(conn.KEY)), F.lit("train"))
        .otherwise(F.lit("test"))
        .alias("part"),
    )


# --------------------------------------------------------------------------
# Naive Bayes: exact, all runs in one pass


def _naive_bayes_scored(typed: DataFrame, runs, classes, class_col="label"):
    """Every record scored by every run's model, with ``is_train``."""
    indexed = with_class_index(typed, classes, label_col=class_col)
    members = F.array_compact(F.array(*[
        F.when(is_train(F.lit(seed), F.col(conn.KEY)), F.struct(F.lit(run).cast("int").alias("run"), F.lit(seed).cast("bigint").alias("seed")))
        for run, seed in runs]))
    models = fit_naive_bayes(indexed, ["run", "seed"], "class_index", conn.FEATURES, len(classes), members=members)
    names = F.array(*[F.lit(c) for c in classes])
    scored = predict_with_all(indexed, models, [conn.KEY, class_col, "service", "class_index"])
    return scored.withColumns({
        "is_train": is_train(F.col("seed"), F.col(conn.KEY)),
        "prediction": F.element_at(names, F.col("nb_prediction") + 1)})


def naive_bayes_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """``run, seed, conn_id, label, prediction`` for each run's test records."""
    typed = typed_records(spark, tables, materialize=True)
    classes = class_names(label_index(typed))
    scored = _naive_bayes_scored(typed, holdout_runs(spark, tables), classes)
    return scored.filter(~F.col("is_train")).select("run", "seed", conn.KEY, "label", "prediction")


def _run_log_from_accuracy(acc_rows, runs, seconds_per_run: dict[int, float]) -> list[tuple]:
    by_key = {(r["run"], bool(r["is_train"])): r["accuracy"] for r in acc_rows}
    log = []
    for run, seed in runs:
        for train in (True, False):
            log.append((run, seed, SPLIT_NAMES[train], by_key.get((run, train)),
                        seconds_per_run.get(run)))
    return log


def naive_bayes_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Run log of the naive Bayes holdout: train and test accuracy per run.

    All runs are fitted and scored together; ``seconds`` is each run's
    equal share of that batch's wall time.
    """
    runs = holdout_runs(spark, tables)
    typed = typed_records(spark, tables)
    with persisted(typed):
        classes = class_names(label_index(typed))
        start = time.time()
        scored = _naive_bayes_scored(typed, runs, classes)
        acc = metrics.accuracy_by(scored, ["run", "is_train"], "nb_prediction", "class_index").collect()
        share = (time.time() - start) / max(len(runs), 1)
    log = _run_log_from_accuracy(acc, runs, {r: share for r, _ in runs})
    return spark.createDataFrame(log, RUN_LOG_SCHEMA)


def confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``run, seed, label, prediction, records`` over each run's test records."""
    preds = naive_bayes_predictions(spark, tables)
    return metrics.confusion_counts(preds, ["run", "seed"], "label", "prediction")


def class_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and class: support, predicted, true positives, precision, recall, F1."""
    typed = typed_records(spark, tables, materialize=True)
    runs = holdout_runs(spark, tables)
    classes = class_names(label_index(typed))
    scored = _naive_bayes_scored(typed, runs, classes).filter(~F.col("is_train"))
    confusion = metrics.confusion_counts(scored, ["run", "seed"], "label", "prediction")
    grid = literal_table(
        spark,
        [(run, seed, c) for run, seed in runs for c in classes],
        "run int, seed bigint, label string",
    )
    return metrics.class_scores(confusion, grid, ["run", "seed"])


def accuracy_by_service(spark: SparkSession, tables: str) -> DataFrame:
    """Test accuracy per run and parsed service code."""
    typed = typed_records(spark, tables, materialize=True)
    runs = holdout_runs(spark, tables)
    classes = class_names(label_index(typed))
    scored = _naive_bayes_scored(typed, runs, classes).filter(~F.col("is_train"))
    return metrics.accuracy_by(scored, ["run", "seed", "service"], "prediction", "label").select(
        "run", "seed", "service", F.col("records").cast("bigint"),
        F.col("correct").cast("bigint"), "accuracy")


def category_naive_bayes(spark: SparkSession, tables: str) -> DataFrame:
    """Naive Bayes holdout on attack categories from the label lookup table.

    Records whose label is not in the lookup are dropped; categories are
    indexed by falling record count. One row per run and split with the
    number of records in the part and the accuracy.
    """
    lookup = spark.read.parquet(table_path(tables, ATTACK_TYPES)).select("label", "category")
    typed = typed_records(spark, tables).join(F.broadcast(lookup), on="label", how="inner")
    runs = holdout_runs(spark, tables)
    with persisted(typed):
        categories = class_names(label_index(typed, "category"))
        scored = _naive_bayes_scored(typed, runs, categories, class_col="category")
        acc = metrics.accuracy_by(scored, ["run", "is_train"], "nb_prediction", "class_index").collect()
    by_key = {(r["run"], bool(r["is_train"])): r for r in acc}
    rows = []
    for run, seed in runs:
        for train in (True, False):
            r = by_key.get((run, train))
            rows.append((run, seed, SPLIT_NAMES[train], None if r is None else int(r["records"]),
                         None if r is None else r["accuracy"]))
    return spark.createDataFrame(
        rows, "run int, seed bigint, split string, records bigint, accuracy double")


# --------------------------------------------------------------------------
# Trees, forests and logistic regressions: the models of all runs together


def prepared(df: DataFrame, key: str, label: str, features: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Rows ready for Spark ML (``key``, ``label``, ``class_index``, ``features``) and the classes by index."""
    classes = class_names(label_index(df, label))
    indexed = with_class_index(df, classes, label_col=label).withColumn(CLASS, F.col(CLASS).cast("double"))
    return by_key(assemble(indexed, features).select(key, label, CLASS, FEATURES), key), classes


def repeated_holdout(
    data: DataFrame, key: str, runs: Sequence[tuple[int, int]], make_estimator: Callable[[int], Estimator],
    parallel: int = 8,
) -> list[tuple]:
    """Fit any Spark ML classifier, ``make_estimator(seed)``, on the training part of each run and score both parts.

    ``data`` comes from :func:`prepared` and should be persisted. Returns a
    Train and a Test row for each run: run, seed, part, accuracy and seconds.
    """
    def one_run(run_seed):
        run, seed = run_seed
        in_train = is_train(F.lit(seed), F.col(key))
        start = time.time()
        model = make_estimator(seed).fit(data.filter(in_train))
        require_converged(model)
        scored = model.transform(data).withColumn("is_train", in_train)
        right = F.avg(metrics.correct("prediction", CLASS).cast("double")).alias("accuracy")
        acc = {bool(r["is_train"]): r["accuracy"] for r in scored.groupBy("is_train").agg(right).collect()}
        return [(run, seed, SPLIT_NAMES[part], acc.get(part), time.time() - start) for part in (True, False)]

    # Runs are independent Spark jobs; a few at a time keep the cluster busy
    # while each optimiser waits on its own jobs.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return [row for part in pool.map(one_run, runs) for row in part]


def _with_marks(df: DataFrame, key: str, label: str, features: Sequence[str], runs: Sequence[tuple[int, int]]) -> tuple[DataFrame, list[str], dict[int, str]]:
    """Rows with a class number and a column for each seed that marks its training rows; the classes; those columns."""
    classes = class_names(label_index(df, label))
    marks = {seed: f"_in_{k}" for k, seed in enumerate(dict.fromkeys(seed for _, seed in runs))}
    rows = with_class_index(df, classes, label, CLASS).select(
        key, CLASS, *features, *(is_train(F.lit(seed), F.col(key)).alias(mark) for seed, mark in marks.items()))
    return rows, classes, marks


def repeated_logistic_holdout(df: DataFrame, key: str, label: str, features: Sequence[str], runs: Sequence[tuple[int, int]]) -> list[tuple]:
    """Like :func:`repeated_holdout` for unpenalised logistic regression, from plain columns.

    All runs are fitted together; ``seconds`` is each run's equal share. Runs
    with equal seeds have equal splits and share one model.
    """
    rows, classes, marks = _with_marks(df, key, label, features, runs)
    rows = written(rows, "holdout")  # each step of the fits reads them again
    start = time.time()
    fits = fit_softmax(rows, key, features, CLASS, len(classes), list(marks.values()))
    found = dict(zip(marks, accuracies(rows, features, CLASS, list(marks.values()), fits)))
    share = (time.time() - start) / max(len(runs), 1)
    return [(run, seed, SPLIT_NAMES[part], found[seed][part], share) for run, seed in runs for part in (True, False)]


@dataclass
class TreeRuns:
    """One tree or forest for each seed of a holdout, and the table that they were fitted to."""

    table: BinnedTable
    classes: list[str]
    specs: dict[int, TreeSpec]
    models: dict[int, list[Tree]]


def fit_tree_runs(df: DataFrame, key: str, label: str, features: Sequence[str], runs: Sequence[tuple[int, int]], forest: bool = False) -> TreeRuns:
    rows, classes, marks = _with_marks(df, key, label, features, runs)
    table = binned(rows, key, features, list(marks.values()))
    specs = {seed: TreeSpec(CLASS, mark, tuple(features), len(classes), seed) for seed, mark in marks.items()}
    return TreeRuns(table, classes, specs, dict(zip(specs, fit_trees(table, list(specs.values()), forest))))


def repeated_tree_holdout(
    df: DataFrame, key: str, label: str, features: Sequence[str], runs: Sequence[tuple[int, int]], forest: bool = False,
) -> list[tuple]:
    """Like :func:`repeated_logistic_holdout` for decision trees or random forests."""
    start = time.time()
    fitted = fit_tree_runs(df, key, label, features, runs, forest)
    found = dict(zip(fitted.specs, right_counts(fitted.table, list(fitted.specs.values()), list(fitted.models.values()))))
    share = (time.time() - start) / max(len(runs), 1)
    return [(run, seed, SPLIT_NAMES[part], float(right / n) if n else None, share)
            for run, seed in runs for part in (True, False) for n, right in [found[seed][int(part)]]]


def holdout_of(make: Callable[[int], Estimator], df: DataFrame, key: str, label: str, features: Sequence[str], runs: Sequence[tuple[int, int]]) -> list[tuple]:
    """The repeated holdout of any classifier, from plain columns. ``df`` is read several times."""
    if make is logistic:
        return repeated_logistic_holdout(df, key, label, features, runs)
    if make in (tree, forest):
        return repeated_tree_holdout(df, key, label, features, runs, make is forest)
    data, _ = prepared(df, key, label, features)
    with persisted(data):
        return repeated_holdout(data, key, runs, make)


def _logistic_log(spark: SparkSession, tables: str, scale: bool) -> DataFrame:
    typed = written(typed_records(spark, tables), "records")
    rows = scaled(typed, conn.FEATURES, scale_factors(typed, conn.FEATURES)) if scale else typed
    return _log_frame(spark, repeated_logistic_holdout(rows, conn.KEY, conn.LABEL, conn.FEATURES, holdout_runs(spark, tables)))


def _log_frame(spark, rows):
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def tree_holdout(spark: SparkSession, tables: str) -> DataFrame:
    typed = written(typed_records(spark, tables), "records")
    return _log_frame(spark, repeated_tree_holdout(typed, conn.KEY, conn.LABEL, conn.FEATURES, holdout_runs(spark, tables)))


def logistic_holdout(spark: SparkSession, tables: str) -> DataFrame:
    return _logistic_log(spark, tables, scale=False)


def scaled_logistic_holdout(spark: SparkSession, tables: str) -> DataFrame:
    return _logistic_log(spark, tables, scale=True)


def forest_holdout(spark: SparkSession, tables: str) -> DataFrame:
    typed = written(typed_records(spark, tables), "records")
    return _log_frame(spark, repeated_tree_holdout(typed, conn.KEY, conn.LABEL, conn.FEATURES, holdout_runs(spark, tables), forest=True))


def anomaly_tree_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Tree that tells normal traffic from attacks, with accuracy and test AUC."""
    start, runs = time.time(), holdout_runs(spark, tables)
    kind = F.when(F.col("label") == "normal", "normal").otherwise("attack")
    typed = written(typed_records(spark, tables).withColumn("label", kind), "records")
    fitted = fit_tree_runs(typed, conn.KEY, conn.LABEL, conn.FEATURES, runs)
    attack = fitted.classes.index("attack") if "attack" in fitted.classes else None
    found = {}
    for seed, counts in zip(fitted.specs, leaf_counts(fitted.table, list(fitted.specs.values()), list(fitted.models.values()))):
        chances = fitted.models[seed][0].chances()
        guess = chances.argmax(axis=1)
        for part in (True, False):
            n = counts[int(part)]
            accuracy = float(n[np.arange(len(n)), guess].sum() / n.sum()) if n.sum() else None
            found[seed, part] = accuracy, None if attack is None else metrics.auc_of_counts(
                chances[:, attack], n[:, attack], n.sum(axis=1) - n[:, attack])
    share = (time.time() - start) / max(len(runs), 1)
    return spark.createDataFrame(
        [(run, seed, SPLIT_NAMES[part], found[seed, part][0], share, found[seed, part][1]) for run, seed in runs for part in (True, False)],
        "run int, seed bigint, split string, accuracy double, seconds double, auc double")


def _describe_tree(tree: Tree, thresholds: Sequence[np.ndarray], classes: Sequence[str], features: Sequence[str], node: int = 0) -> list[tuple]:
    """Pre-order rows of a fitted tree."""
    depth, feature = (node + 1).bit_length() - 1, tree.feature[node]
    common = classes[tree.counts[node].argmax()], int(tree.counts[node].sum())
    if feature < 0:
        return [(node, depth, "leaf", None, None, *common)]
    below = [_describe_tree(tree, thresholds, classes, features, child) for child in (2 * node + 1, 2 * node + 2)]
    return [(node, depth, "split", features[feature], float(thresholds[feature][tree.bin[node]]), *common), *below[0], *below[1]]


def tree_structure(spark: SparkSession, tables: str) -> DataFrame:
    """Nodes of each run's fitted tree.

    One row per run and node: ``node`` numbers nodes as a binary heap (root
    0, children ``2i+1`` left and ``2i+2`` right); a split sends records with
    ``feature <= threshold`` left. ``prediction`` is the node's majority class
    and ``records`` the training records reaching it.
    """
    runs = holdout_runs(spark, tables)
    fitted = fit_tree_runs(written(typed_records(spark, tables), "records"), conn.KEY, conn.LABEL, conn.FEATURES, runs)
    rows = [(run, seed, *node) for run, seed in runs for node in _describe_tree(
        fitted.models[seed][0], fitted.table.thresholds[fitted.specs[seed].member], fitted.classes, conn.FEATURES)]
    return spark.createDataFrame(
        rows, "run int, seed bigint, node int, depth int, kind string, feature string, "
              "threshold double, prediction string, records bigint")


def multinomial_logistic_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Unpenalised multinomial weights per class and term, fitted on all valid records."""
    typed = written(typed_records(spark, tables), "records")
    classes = class_names(label_index(typed))
    data = with_class_index(typed, classes).select(conn.KEY, CLASS, *conn.FEATURES, F.lit(True).alias("_all"))
    fit = fit_softmax(data, conn.KEY, conn.FEATURES, CLASS, len(classes), ["_all"])[0]
    rows = []
    for c, label in enumerate(classes):
        rows.append((label, c, "intercept", float(fit.intercepts[c])))
        for j, f in enumerate(conn.FEATURES):
            rows.append((label, c, f, float(fit.coefficients[c, j])))
    return spark.createDataFrame(
        rows, "label string, class_index int, term string, coefficient double")


# --------------------------------------------------------------------------
# Summaries of run logs

SUMMARY_SCHEMA = "split string, max_accuracy double, min_accuracy double, " \
                 "mean_accuracy double, stddev_accuracy double, total_seconds double"


def summarize_run_log(log: DataFrame, total_seconds: float) -> DataFrame:
    """Max, min, mean and population deviation of accuracy per split."""
    return log.groupBy("split").agg(
        F.max("accuracy").alias("max_accuracy"),
        F.min("accuracy").alias("min_accuracy"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_pop("accuracy").alias("stddev_accuracy"),
    ).withColumn("total_seconds", F.lit(float(total_seconds)))


def _summary(spark, tables, log_fn) -> DataFrame:
    start = time.time()
    log = log_fn(spark, tables)
    rows = summarize_run_log(log, 0.0).collect()
    total = time.time() - start
    return spark.createDataFrame(
        [(r["split"], r["max_accuracy"], r["min_accuracy"], r["mean_accuracy"],
          r["stddev_accuracy"], total) for r in rows], SUMMARY_SCHEMA)


def tree_holdout_summary(spark: SparkSession, tables: str) -> DataFrame:
    return _summary(spark, tables, tree_holdout)


def logistic_holdout_summary(spark: SparkSession, tables: str) -> DataFrame:
    return _summary(spark, tables, logistic_holdout)


def scaled_logistic_holdout_summary(spark: SparkSession, tables: str) -> DataFrame:
    return _summary(spark, tables, scaled_logistic_holdout)


def naive_bayes_holdout_summary(spark: SparkSession, tables: str) -> DataFrame:
    return _summary(spark, tables, naive_bayes_holdout)
