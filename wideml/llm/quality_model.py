"""Document quality from random-indexing word vectors and a small network.

Every word has a sparse random index vector. A word's own vector is the sum of
the index vectors of the words around it, over the whole corpus, which Spark
adds up from one partial sum a task. Words are hashed to a fixed number of
rows, so the vectors keep their size as the vocabulary grows. Word shapes (the
pattern of letters, digits and signs) get vectors the same way, so that words
never seen in training still tell something. A document is the mean of its
words' vectors, and a two-layer network with a calibrated temperature turns it
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideml.llm.hashing import Words, chunks, hash_words
from wideml.llm.labelled import Adam, is_held_out, sigmoid, training_sample

ROWS = 1 << 13
WIDTH = 32
REACH = 2
HIDDEN = 24
EPOCHS = 60


def _kinds(texts: pa.Array) -> list[Words]:
    return [hash_words(texts), hash_words(texts, shape=True)]


def _rows(words: Words) -> np.ndarray:
    return (words.hashes & np.uint64(ROWS - 1)).astype(np.int64)


def context_sums(texts: pa.Array) -> np.ndarray:
    """For words, then shapes: the summed index vectors of each row's neighbours."""
    out = []
    for words in _kinds(texts):
        row, owner, places, signs = _rows(words), np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets)), [], []
        for reach in range(1, REACH + 1):
            near = np.flatnonzero(owner[reach:] == owner[:-reach])
            for word, other in ((near, near + reach), (near + reach, near)):
                for shift in (20, 40):  # an index vector has two entries of +1 or -1
                    bits = words.hashes[other] >> np.uint64(shift)
                    places.append(row[word] * WIDTH + (bits & np.uint64(WIDTH - 1)).astype(np.int64))
                    signs.append(((bits >> np.uint64(10)) & np.uint64(1)).astype(np.float64) * 2 - 1)
        out.append(np.bincount(np.concatenate(places), np.concatenate(signs), ROWS * WIDTH).reshape(ROWS, WIDTH))
    return np.concatenate(out)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word and shape rows, from every text of ``docs``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * ROWS, WIDTH))
        for batch in chunks(batches):
            total += context_sums(batch.column("text"))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["row", *names])

    names = [f"v{k}" for k in range(WIDTH)]
    parts = docs.select(F.col("text").cast("string")).mapInArrow(add, ", ".join(["row long", *(f"{n} double" for n in names)]))
    out = np.zeros((2 * ROWS, WIDTH), np.float32)
    for row in parts.groupBy("row").agg(*(F.sum(n) for n in names)).collect():
        out[row[0]] = row[1:]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean shape vector of each text; zeros without words."""
    out = np.zeros((len(texts), 2 * WIDTH), np.float32)
    for k, words in enumerate(_kinds(texts)):
        size = np.diff(words.offsets)
        full = np.flatnonzero(size)
        if len(full):
            sums = np.add.reduceat(vectors[_rows(words) + k * ROWS], words.offsets[full], axis=0)
            out[full, k * WIDTH : (k + 1) * WIDTH] = sums / size[full, None]
    return out


class Network:
    """Two layers with a temperature that makes the probabilities honest."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        rng = np.random.default_rng(3)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.p = {"a": rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), "b": np.zeros(HIDDEN),
                  "c": rng.normal(0, HIDDEN**-0.5, HIDDEN), "d": np.zeros(1)}
        self.temperature = 1.0
        order = rng.permutation(len(x))
        check, fit = order[: len(x) // 5], order[len(x) // 5 :]
        adam = Adam(self.p, 0.005)
        for _ in range(EPOCHS):
            for batch in np.array_split(rng.permutation(fit), max(1, len(fit) // 64)):
                z = (x[batch] - self.mean) / self.scale
                h = np.tanh(z @ self.p["a"] + self.p["b"])
                e = (sigmoid(h @ self.p["c"] + self.p["d"]) - y[batch]) / len(batch)
                back = e[:, None] * self.p["c"] * (1 - h * h)
                adam.step({"a": z.T @ back + 1e-3 * self.p["a"], "b": back.sum(axis=0), "c": h.T @ e + 1e-3 * self.p["c"], "d": e.sum(keepdims=True)})
        if len(check):
            logits, options = self.logits(x[check]), np.geomspace(0.3, 10, 60)
            self.temperature = min(options, key=lambda t: np.logaddexp(0, np.where(y[check] == 1, -1, 1) * logits / t).mean())

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.p["a"] + self.p["b"]) @ self.p["c"] + self.p["d"]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(x) / self.temperature)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Probability that a document is of good quality, learned from ``labels.quality``.

    Returns ``doc_id``, ``held_out`` (never learned from), ``score`` and
    ``predicted`` (1 from ``threshold`` on) for each row. Only the text counts.
    A null text is scored like an empty one. Repeated rows get equal scores. If
    no labelled document may be learned from, every score is 0.5.
    """
    texts, y = training_sample(docs, labels, "quality")
    shared = None
    if len(texts):
        vectors = word_vectors(docs)
        network = Network(np.concatenate([pooled(pa.array([t]), vectors) for t in texts]), y)
        shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            scores = np.full(batch.num_rows, 0.5)
            if shared:
                vectors, network = shared.value
                scores = network.scores(pooled(batch.column("text"), vectors)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
