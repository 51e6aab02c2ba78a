"""Labelled training samples and small training helpers for the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents a classifier is fitted on, at most.
SAMPLE_ROWS = 4000


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its id alone, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``SAMPLE_ROWS`` documents that aren't held out.

    The sample is chosen by a hash of the ids, so it is the same under any
    partitioning. Rows with a null id or label are left out.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~is_held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", F.col(label).alias("_label")).orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(SAMPLE_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["_label"], r["text"] or ""))
    return [r["text"] or "" for r in rows], np.array([r["_label"] for r in rows], np.float64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Adam:
    """Adam steps on a dictionary of parameter arrays, in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.999**self.steps)
            self.parameters[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
