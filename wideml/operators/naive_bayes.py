"""Multinomial naive Bayes, fitted for many models in one pass.

For class ``c`` with ``n_c`` of ``n`` training rows among ``K`` classes the log
prior is ``ln((n_c + a) / (n + K a))``; with ``S_cj`` the sum of feature ``j``
over class ``c`` and ``S_c`` its total over the ``d`` features, the weight is
``ln((S_cj + a) / (S_c + d a))`` with smoothing ``a``. A row is predicted as the
class with the largest ``prior + sum_j x_j w_cj``; ties go to the lower index.
Every indexed class counts in ``K``, present in the training rows or not.

Design: rows carry a *model key* (for example a holdout run, or a target
and seed). One ``groupBy(model key, class)`` aggregation computes the counts
and feature sums of every model at once; partial aggregation makes its shuffle
as small as the models themselves. The sums (models x classes x features)
come to the driver, which turns them into log weights -- the same division of
work as Spark ML's own naive Bayes -- and scoring is a broadcast join of the
parameters followed by a projection, with no Python in the row path.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideml.operators.passes import matrix
from wideml.session import literal_table


@dataclass
class NaiveBayesModels:
    """Fitted parameters of one naive Bayes model per key."""

    key_cols: list[str]
    features: list[str]
    num_classes: int
    params: DataFrame  # key cols, _lp<c> log priors, _lw<c>_<j> log weights
    table: dict  # key tuple -> (log_prior ndarray[K], log_weight ndarray[K, d])


def fit_naive_bayes(
    train: DataFrame,
    key_cols: Sequence[str],
    class_col: str,
    features: Sequence[str],
    num_classes: int,
    feature_mask: Callable[[tuple], Sequence[bool]] | None = None,
    smoothing: float = 1.0,
    members: Column | None = None,
) -> NaiveBayesModels:
    """Fit one model per distinct key over the training rows given.

    ``feature_mask(key)`` may switch features off for a model (their weight
    becomes 0 and they count neither in ``d`` nor in ``S_c``). The fit fails
    if any training feature that a model uses is negative. With ``members``, an
    array of structs of the keys, each row trains all models listed there; rows
    with equal lists are added up first, so none is copied for its models.
    """
    key_cols = list(key_cols)
    features = list(features)
    d_all = len(features)
    grouping = key_cols if members is None else [members.alias("_members")]
    sums = train.groupBy(*grouping, class_col).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.col(f).cast("double")).alias(f"_s{j}") for j, f in enumerate(features)],
        *[F.min(F.col(f).cast("double")).alias(f"_m{j}") for j, f in enumerate(features)],
    )
    if members is not None:
        sums = sums.select(F.inline("_members").alias(*key_cols), *sums.columns[1:]).groupBy(*key_cols, class_col).agg(
            F.sum("_n").alias("_n"), *[F.sum(f"_s{j}").alias(f"_s{j}") for j in range(d_all)],
            *[F.min(f"_m{j}").alias(f"_m{j}") for j in range(d_all)])
    rows = sums.collect()  # models x classes rows
    grouped: dict[tuple, dict[int, tuple[int, np.ndarray, np.ndarray]]] = {}
    for r in rows:
        key = tuple(r[c] for c in key_cols)
        cls = int(r[class_col])
        if not 0 <= cls < num_classes:
            raise ValueError(f"class index {cls} outside 0..{num_classes - 1}")
        s = np.array([r[f"_s{j}"] for j in range(d_all)], dtype=float)
        m = np.array([r[f"_m{j}"] for j in range(d_all)], dtype=float)
        grouped.setdefault(key, {})[cls] = (int(r["_n"]), s, m)

    table = {}
    for key, by_class in grouped.items():
        mask = np.ones(d_all, dtype=bool) if feature_mask is None else np.asarray(
            feature_mask(key), dtype=bool)
        d = int(mask.sum())
        counts = np.zeros(num_classes)
        s = np.zeros((num_classes, d_all))
        for cls, (n_c, s_c, m_c) in by_class.items():
            if np.any(m_c[mask] < 0):
                bad = [features[j] for j in np.flatnonzero((m_c < 0) & mask)]
                raise ValueError(f"naive Bayes needs non-negative features; negative: {bad}")
            counts[cls] = n_c
            s[cls] = s_c
        n = counts.sum()
        log_prior = np.log(counts + smoothing) - math.log(n + num_classes * smoothing)
        totals = (s * mask).sum(axis=1)
        log_weight = np.log(s + smoothing) - np.log(totals + d * smoothing)[:, None]
        log_weight[:, ~mask] = 0.0
        table[key] = (log_prior, log_weight)

    # The broadcast parameter table is wide: one column per log prior and per
    # (class, feature) weight, so that scoring is plain multiply-adds of
    # columns that whole-stage code generation compiles compactly.
    schema = T.StructType(
        [sums.schema[c] for c in key_cols]
        + [T.StructField(f"_lp{c}", T.DoubleType()) for c in range(num_classes)]
        + [T.StructField(f"_lw{c}_{j}", T.DoubleType())
           for c in range(num_classes) for j in range(d_all)]
    )
    data = [
        (*key, *[float(v) for v in lp], *[float(v) for row in lw for v in row])
        for key, (lp, lw) in table.items()
    ]
    params = literal_table(train.sparkSession, data, schema)
    return NaiveBayesModels(key_cols, features, num_classes, params, table)


def class_totals(models: NaiveBayesModels) -> list[Column]:
    """Per class: ``prior + x_1 w_1 + ... + x_d w_d``, summed left to right."""
    exprs = []
    for c in range(models.num_classes):
        total = F.col(f"_lp{c}")
        for j, f in enumerate(models.features):
            total = total + F.col(f).cast("double") * F.col(f"_lw{c}_{j}")
        exprs.append(total)
    return exprs


def predict_naive_bayes(df: DataFrame, models: NaiveBayesModels,
                        raw_col: str = "nb_raw", prediction_col: str = "nb_prediction") -> DataFrame:
    """Score rows with the model of their key.

    Adds ``raw_col`` (one total per class) and ``prediction_col`` (int class
    index; first maximum wins, so ties go to the lower index).
    """
    joined = df.join(models.params, on=models.key_cols, how="inner")
    param_cols = [c for c in models.params.columns if c not in models.key_cols]
    totals = {f"_t{c}": e for c, e in enumerate(class_totals(models))}
    scored = joined.withColumns(totals).drop(*param_cols)
    scored = scored.withColumn(raw_col, F.array(*[F.col(c) for c in totals])).drop(*totals)
    return scored.withColumn(
        prediction_col,
        (F.array_position(F.col(raw_col), F.array_max(F.col(raw_col))) - 1).cast("int"),
    )


def predict_with_all(df: DataFrame, models: NaiveBayesModels, keep: Sequence[str]) -> DataFrame:
    """Every row scored by every model: the model's key, the columns ``keep`` and ``nb_prediction``.

    Totals add up in the order of :func:`class_totals`, so predictions are the
    same. Rows are read once for all models.
    """
    keep, features, table = list(keep), models.features, models.table
    keys = [models.params.schema[c] for c in models.key_cols]
    out = T.StructType([*keys, *[df.schema[c] for c in keep], T.StructField("nb_prediction", T.IntegerType())])
    kinds = [pa.int32() if isinstance(k.dataType, T.IntegerType) else None for k in keys]

    def score(batches):
        for batch in batches:
            x, others = matrix(batch, features), [batch.column(c) for c in keep]
            for key, (prior, weight) in table.items():
                totals = np.repeat(prior[:, None], batch.num_rows, axis=1)
                for values, w in zip(x, weight.T):
                    totals += w[:, None] * values
                own = [pa.repeat(pa.scalar(k, kind), batch.num_rows) for k, kind in zip(key, kinds)]
                yield pa.RecordBatch.from_arrays([*own, *others, pa.array(totals.argmax(axis=0).astype(np.int32))], out.names)

    return df.select(*dict.fromkeys([*keep, *features])).mapInArrow(score, out)
