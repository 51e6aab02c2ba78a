"""Backtests over time: train on everything before a period, test on the period."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideml.operators.classifiers import classify, fit_named, forest, logistic, tree
from wideml.operators.passes import matrix, sums_of
from wideml.operators.softmax import SoftmaxFit, fit_softmax
from wideml.operators.trees import TreeSpec, binned, bins_of, chances_of, fit_trees
from wideml.plans.conn_holdout import prepared, typed_records
from wideml.plans.unlabelled import CANDIDATES
from wideml.session import literal_table, persisted, written
from wideml.sources import connections as conn

# The number of a row's period, from 0.
_PERIOD = "_period"

BACKTEST_SCHEMA = (
    "period date, model string, train_records bigint, test_records bigint, new_label_records bigint, accuracy double, baseline_accuracy double"
)


def week_start(moment: Column) -> Column:
    """The Sunday that begins a timestamp's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(moment) / 86400)
    return F.date_add(F.to_date(F.lit("1970-01-01")), (day - F.pmod(day - 3, F.lit(7))).cast("int"))  # day 3 was a Sunday


@dataclass(frozen=True)
class _Case:
    """A tested period: the rows before it are marked by ``past``; ``own`` numbers their classes by falling frequency."""

    period: object
    past: str
    own: str
    classes: tuple[str, ...]


def _right(rows: DataFrame, guess: Callable[[int, pa.RecordBatch], np.ndarray], labels: Sequence[str]) -> dict[int, int]:
    """How many rows of each tested period its model predicts right; ``guess(k, batch)`` gives classes as column ``labels[k]`` numbers them."""
    def measure(batch):
        period, out = batch.column(_PERIOD).to_numpy(), {}
        for k in np.unique(period[period > 0]) - 1:
            own = batch.filter(pa.array(period == k + 1))
            out[int(k)] = np.array([(guess(k, own) == own.column(labels[k]).to_numpy(zero_copy_only=False)).sum()])
        return out

    return {k: int(n[0]) for k, n in sums_of(rows, measure).items()}


def _trees_right(rows: DataFrame, key: str, features: Sequence[str], cases: Sequence[_Case], many: bool) -> dict[int, int]:
    table = binned(rows, key, features, [c.past for c in cases])
    # Classes that a period's past lacks share one more number, which is never predicted.
    specs = [TreeSpec(c.own, c.past, tuple(features), len(c.classes) + 1) for c in cases]
    models, places = fit_trees(table, specs, many), [table.bins[c.past] for c in cases]
    return _right(table.rows, lambda k, batch: chances_of(models[k], bins_of(batch, places[k])).argmax(axis=1), [c.own for c in cases])


def _logistic_right(rows: DataFrame, key: str, features: Sequence[str], cases: Sequence[_Case]) -> dict[int, int]:
    def fit(case: _Case) -> SoftmaxFit:
        # Alone on its past: fits that share a table also share its scale, which later rows would influence.
        return fit_softmax(rows.where(case.past), key, features, case.own, len(case.classes), [case.past])[0]

    with ThreadPoolExecutor(4) as pool:
        fits = list(pool.map(fit, cases))
    return _right(rows, lambda k, batch: fits[k].margins(matrix(batch, features).T).argmax(axis=1), [c.own for c in cases])


def _estimator_right(df: DataFrame, period: str, key: str, label: str, features: Sequence[str], cases: Sequence[_Case], make: Callable) -> dict[int, int]:
    """The same for any Spark ML classifier, which is fitted one period after the other."""
    out = {}
    for k, case in enumerate(cases):
        past, test = df.where((F.col(period) < F.lit(case.period)) & F.col(label).isNotNull()), df.where(F.col(period) == F.lit(case.period))
        if len(case.classes) < 2:  # nothing to learn
            out[k] = test.where(F.col(label) == case.classes[0]).count()
            continue
        data, _ = prepared(past, key, label, features)
        with persisted(data):
            out[k] = classify(fit_named(data, features, case.classes, make), test, [label]).where(F.col("prediction") == F.col(label)).count()
    return out


def backtest(df: DataFrame, period: str, key: str, label: str, features: Sequence[str], candidates: dict = CANDIDATES) -> DataFrame:
    """Test each candidate on every period but the first, trained on all earlier periods.

    Models know only the labels of their training rows. ``new_label_records``
    counts the test rows with another one; they can't be predicted and count as
    wrong. ``baseline_accuracy`` is that of always saying the commonest training
    label. The trees of all periods grow together. Persist ``df`` if it is costly.
    """
    counts: dict = {}
    for r in df.groupBy(F.col(period).alias("period"), F.col(label).alias("label")).count().collect():
        counts.setdefault(r["period"], Counter())[r["label"]] = r["count"]
    names = sorted({name for found in counts.values() for name in found if name is not None})
    periods, cases, seen = sorted(counts), [], Counter()
    for k, start in enumerate(periods):
        if k:
            cases.append(_Case(start, f"_past_{k}", f"_own_{k}", tuple(sorted((n for n in seen if n is not None), key=lambda n: (-seen[n], n)))))
        seen.update(counts[start])
    if not cases:
        return df.sparkSession.createDataFrame([], BACKTEST_SCHEMA)
    numbers = [(name, *(c.classes.index(name) if name in c.classes else len(c.classes) for c in cases)) for name in names]
    lookup = literal_table(df.sparkSession, numbers, ", ".join([f"`{label}` string", *(f"{c.own} int" for c in cases)]))
    place = sum(((F.col(period) >= F.lit(c.period)).cast("int") for c in cases), F.lit(0))
    rows = written(df.join(lookup, label).select(
        key, *features, place.alias(_PERIOD), *(c.own for c in cases), *((F.col(period) < F.lit(c.period)).alias(c.past) for c in cases)), "periods")

    out = []
    for name, make in candidates.items():
        if make is logistic:
            right = _logistic_right(rows, key, features, cases)
        elif make in (tree, forest):
            right = _trees_right(rows, key, features, cases, make is forest)
        else:
            right = _estimator_right(df, period, key, label, features, cases, make)
        for k, case in enumerate(cases):
            tested = counts[case.period]
            known = sum(n for label_, n in tested.items() if label_ is not None)
            out.append((
                case.period, name, sum(n for p in periods[: k + 1] for label_, n in counts[p].items() if label_ is not None), sum(tested.values()),
                sum(n for label_, n in tested.items() if label_ is not None and label_ not in case.classes),
                right.get(k, 0) / known if known else None, tested[case.classes[0]] / known if known else None))
    return df.sparkSession.createDataFrame(out, BACKTEST_SCHEMA)


def weekly_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """How connection classifiers do on the week after the traffic that they learned from."""
    # Written, so that the plans of the many fits don't hold that of the validation.
    typed = written(typed_records(spark, tables).withColumn("week", week_start(F.col("event_ts"))), "backtest")
    return backtest(typed, "week", conn.KEY, conn.LABEL, conn.FEATURES).withColumnRenamed("period", "week_start")
