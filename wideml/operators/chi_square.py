"""Pearson's chi-square test of independence from contingency counts.

Counts are produced by Spark aggregations (one row per test, feature value and
class with the observed count); this module turns them into the statistic,
degrees of freedom and p-value per test with further aggregations. Every
distinct feature value is a category. The statistic is the sum over all cells
of ``(O - E)^2 / E`` with ``E = row total x column total / n``; cells never
observed contribute ``E``, which is accounted for without materialising them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _upper_regularized_gamma(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a): series below a + 1, continued fraction above."""
    if x <= 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(log_front) * h


def chi2_survival(statistic: float | None, dof: int | None) -> float | None:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom."""
    if statistic is None or dof is None or dof <= 0 or np.isnan(statistic):
        return None
    return _upper_regularized_gamma(dof / 2.0, statistic / 2.0)


def _p_values(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_survival(None if pd.isna(s) else float(s),
                                    None if pd.isna(k) else int(k))
                      for s, k in zip(statistic, dof)], dtype="float64")


def chi2_p_value(statistic, dof):
    """Column of p-values (an Arrow-batched pandas UDF over one row per test)."""
    return F.pandas_udf(_p_values, "double")(statistic, dof)


def value_counts(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """How often each value of each feature stands with each label: ``feature, value, cls, observed``.

    Tasks count within their batches first, so that rows aren't copied for features.
    """
    def count(batches):
        for batch in batches:
            for f in features:
                found = pa.table({"value": batch.column(f), "cls": batch.column(label)}).group_by(["value", "cls"], use_threads=False).aggregate([([], "count_all")])
                yield from found.select(["value", "cls", "count_all"]).add_column(0, "feature", pa.repeat(f, len(found))).rename_columns(
                    ["feature", "value", "cls", "observed"]).to_batches()

    counts = rows.select(*features, label).mapInArrow(count, "feature string, value double, cls string, observed long")
    return counts.groupBy("feature", "value", "cls").agg(F.sum("observed").alias("observed"))


def chi_square_tests(counts: DataFrame, keys: Sequence[str], value: str = "value",
                     cls: str = "cls", observed: str = "observed") -> DataFrame:
    """Statistic, dof and p-value per test key.

    ``counts`` holds the observed cells: test ``keys``, a feature ``value``, a
    class ``cls`` and the count ``observed`` (cells with zero count may be
    absent). A test with a single feature value or class has dof 0 and null
    statistic and p-value.
    """
    keys = list(keys)
    cells = counts.filter(F.col(observed) > 0)
    rows = cells.groupBy(*keys, value).agg(F.sum(observed).alias("_row"))
    cols = cells.groupBy(*keys, cls).agg(F.sum(observed).alias("_col"))
    totals = cells.groupBy(*keys).agg(F.sum(observed).alias("_n"))
    joined = cells.join(rows, on=[*keys, value]).join(cols, on=[*keys, cls]).join(totals, on=keys)
    expected = F.col("_row") * F.col("_col") / F.col("_n")
    diff = F.col(observed) - expected
    per_test = joined.groupBy(*keys).agg(
        F.sum(diff * diff / expected).alias("_obs_part"),
        F.sum(expected).alias("_obs_expected"),
        F.first("_n").alias("_n"),
    )
    shape = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_values")).join(
        cols.groupBy(*keys).agg(F.count(F.lit(1)).alias("_classes")), on=keys)
    out = per_test.join(shape, on=keys)
    dof = ((F.col("_values") - 1) * (F.col("_classes") - 1)).cast("int")
    statistic = F.when(dof > 0, F.col("_obs_part") + (F.col("_n") - F.col("_obs_expected")))
    return out.select(*keys, statistic.alias("statistic"), dof.alias("dof"),
                      "_values").withColumn(
        "p_value", chi2_p_value(F.col("statistic"), F.col("dof")))

