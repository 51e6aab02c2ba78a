"""Covariance and correlation matrices from one distributed pass.

Each task accumulates, per group, the row count, the column sums and the
cross-product matrix of its rows with numpy (``mapInPandas``). The partial
results are added in two steps, first those of ``FAN_IN`` neighbouring tasks
and then their sums, so no task receives one from every partition, and only
``groups x d x d`` numbers ever reach the driver. Columns are shifted by a
per-group reference value before accumulating (the first row seen), which
keeps the centred cross products accurate when means are large compared with
deviations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks whose partial results are added together first.
FAN_IN = 64

_SCHEMA = T.StructType(
    [
        T.StructField("grp", T.StringType()),
        T.StructField("n", T.DoubleType()),
        T.StructField("shift", T.ArrayType(T.DoubleType())),
        T.StructField("sums", T.ArrayType(T.DoubleType())),
        T.StructField("cross", T.ArrayType(T.DoubleType())),
    ]
)


@dataclass
class Moments:
    """Count, mean and centred cross products (``sum (x - mean)(x - mean)'``)."""

    columns: list[str]
    n: float
    mean: np.ndarray
    scatter: np.ndarray

    def covariance(self) -> np.ndarray:
        return self.scatter / (self.n - 1) if self.n > 1 else np.full_like(self.scatter, np.nan)

    def correlation(self) -> np.ndarray:
        """Pearson r; NaN wherever either column is constant."""
        sd = np.sqrt(np.diag(self.scatter))
        with np.errstate(divide="ignore", invalid="ignore"):
            r = self.scatter / np.outer(sd, sd)
        constant = sd <= 1e-12 * np.maximum(1.0, np.abs(self.mean)) * np.sqrt(max(self.n, 1.0))
        r[constant, :] = np.nan
        r[:, constant] = np.nan
        return np.clip(r, -1.0, 1.0)


def moments_by_group(df: DataFrame, columns: Sequence[str], group_col: str | None = None
                     ) -> dict[str, Moments]:
    """Moments of ``columns`` per value of ``group_col`` (or one group '')."""
    columns = list(columns)
    d = len(columns)
    group = F.col(group_col).cast("string") if group_col else F.lit("")
    base = df.select(group.alias("_grp"), *[F.col(c).cast("double").alias(c) for c in columns])

    def run(batches):
        acc = {}
        for pdf in batches:
            for g, part in pdf.groupby("_grp", sort=False):
                x = part[columns].to_numpy(dtype=float)
                if g not in acc:
                    acc[g] = [0.0, x[0].copy(), np.zeros(d), np.zeros((d, d))]
                a = acc[g]
                xs = x - a[1]
                a[0] += len(x)
                a[2] += xs.sum(axis=0)
                a[3] += xs.T @ xs
        rows = [{"grp": g, "n": a[0], "shift": a[1].tolist(), "sums": a[2].tolist(),
                 "cross": a[3].ravel().tolist()} for g, a in acc.items()]
        yield pd.DataFrame(rows, columns=_SCHEMA.names)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        # Move every partial result to the first one's shift, then add.
        ref = np.array(pdf["shift"].iloc[0])
        n_tot, s_tot, c_tot = 0.0, np.zeros(d), np.zeros((d, d))
        for n, shift, sums, cross in zip(pdf["n"], pdf["shift"], pdf["sums"], pdf["cross"]):
            delta = np.array(shift) - ref
            s = np.array(sums)
            c = np.array(cross).reshape(d, d)
            # sum (x - ref)(x - ref)' = C + delta s' + s delta' + n delta delta'
            c_tot += c + np.outer(delta, s) + np.outer(s, delta) + n * np.outer(delta, delta)
            s_tot += s + n * delta
            n_tot += n
        return pd.DataFrame({"grp": [pdf["grp"].iloc[0]], "n": [n_tot], "shift": [ref.tolist()],
                             "sums": [s_tot.tolist()], "cross": [c_tot.ravel().tolist()]})

    partials = base.mapInPandas(run, _SCHEMA)
    near = partials.withColumn("_near", F.floor(F.spark_partition_id() / FAN_IN))
    merged = near.groupBy("grp", "_near").applyInPandas(merge, _SCHEMA)
    out = {}
    for r in merged.groupBy("grp").applyInPandas(merge, _SCHEMA).collect():
        n = r["n"]
        shift = np.array(r["shift"])
        s = np.array(r["sums"])
        c = np.array(r["cross"]).reshape(d, d)
        mean_shifted = s / n
        scatter = c - n * np.outer(mean_shifted, mean_shifted)
        out[r["grp"]] = Moments(columns, n, shift + mean_shifted, scatter)
    return out


def correlation_long(spark, moments: Moments, name_a: str, name_b: str) -> DataFrame:
    """Every ordered column pair with its Pearson r (null for constant columns)."""
    r = moments.correlation()
    cols = moments.columns
    rows = [(a, b, None if np.isnan(r[i, j]) else float(r[i, j]))
            for i, a in enumerate(cols) for j, b in enumerate(cols)]
    for k, (a, b, v) in enumerate(rows):
        if a == b and v is not None:
            rows[k] = (a, b, 1.0)
    schema = T.StructType([T.StructField(name_a, T.StringType()),
                           T.StructField(name_b, T.StringType()),
                           T.StructField("r", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def principal_components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors as columns, sign-fixed.

    Each component is signed so that its largest-magnitude loading is
    positive (ties: the earlier feature).
    """
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    for i in range(vectors.shape[1]):
        v = vectors[:, i]
        big = np.max(np.abs(v))
        j = int(np.flatnonzero(np.abs(v) >= big - 1e-12 * max(big, 1.0))[0])
        if v[j] < 0:
            vectors[:, i] = -v
    return values, vectors
