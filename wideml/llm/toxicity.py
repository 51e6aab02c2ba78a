"""Toxicity from a bidirectional gated recurrent network over words and characters.

Each word enters with two kinds of input: how strongly the word itself, and how
strongly its character 4-grams, go with toxic documents in the training sample.
The network reads overlapping windows in both directions, pools its states by
attention, and scores each window; a document is as toxic as its worst window.
Training picks each document's worst window anew as the network learns,
because the labels mark whole documents. Everything is numpy; Spark spreads
the scoring.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideml.llm.hashing import chunks
from wideml.llm.labelled import Adam, is_held_out, sigmoid, training_sample

WINDOW = 24
STEP = 16
HIDDEN = 8
INPUTS = 3
# Deviations below this many are chance.
CLEAR = 2.0
ROUNDS = 5
ROUND_STEPS = 100
# Windows of a training document that may be its worst, by their words' inputs.
SUSPECTS = 6
# Words whose inputs a worker keeps at once.
KEPT_WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _grams(word: str) -> list[str]:
    word = f"^{word}$"
    return [word[k : k + 4] for k in range(max(1, len(word) - 3))]


class Lexicon:
    """Network inputs of words, from how often they occur in toxic and other documents."""

    def __init__(self, texts: list[list[str]], y: np.ndarray):
        seen: list[Counter] = [Counter(), Counter()]
        for words, label in zip(texts, y, strict=True):
            seen[int(label)].update(set(words))
        grams: list[Counter] = [Counter(), Counter()]
        for counts, by_word in zip(grams, seen, strict=True):
            for word, n in by_word.items():
                for gram in _grams(word):
                    counts[gram] += n
        share = y.mean() if len(y) else 0.0
        self.words, self.grams = self._leaning(seen, share), self._leaning(grams, share)

    @staticmethod
    def _leaning(counts: list[Counter], share: float) -> dict[str, float]:
        """Deviations from the expected number of toxic documents; small ones count as none."""
        out = {}
        for key in counts[1]:
            total = counts[0][key] + counts[1][key]
            lean = (counts[1][key] - share * total) / (share * total + 2) ** 0.5
            if abs(lean) > CLEAR:
                out[key] = float(np.sign(lean) * np.log(abs(lean) / CLEAR))
        return out

    def inputs(self, word: str) -> tuple[float, ...]:
        grams = [self.grams.get(g, 0.0) for g in _grams(word)]
        return self.words.get(word, 0.0), sum(grams) / len(grams), max(grams)


class Inputs:
    """Rows of inputs for words, computed once a word while they fit."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.rows, self.values = lexicon, {}, np.zeros((KEPT_WORDS, INPUTS), np.float32)

    def windows(self, words: list[str]) -> np.ndarray:
        """Inputs of all windows of a text, padded with zeros; at least one window."""
        if len(self.rows) + len(words) > KEPT_WORDS:
            self.rows = {}
        if len(words) > KEPT_WORDS:  # a very long text, in parts of whole steps
            part = KEPT_WORDS // 2 // STEP * STEP
            return np.concatenate([self.windows(words[k : k + part + WINDOW - STEP]) for k in range(0, len(words), part)])
        rows = self.rows
        for word in set(words).difference(rows):
            self.values[len(rows)] = self.lexicon.inputs(word)
            rows[word] = len(rows)
        count = max(1, -(-(len(words) - WINDOW + STEP) // STEP))
        flat = np.zeros(((count - 1) * STEP + WINDOW, INPUTS), np.float32)
        flat[: len(words)] = self.values[[rows[w] for w in words]] if words else 0
        return np.lib.stride_tricks.sliding_window_view(flat, WINDOW, axis=0)[::STEP].transpose(0, 2, 1)


class Network:
    """Gated recurrent units in both directions, attention over their states, and a linear score."""

    def __init__(self) -> None:
        rng, h = np.random.default_rng(5), HIDDEN
        self.p = {"q": rng.normal(0, 0.3, 2 * h), "o": rng.normal(0, 0.3, 2 * h), "c": np.zeros(1)}
        for d in "fb":
            self.p |= {f"w{d}": rng.normal(0, 0.5, (INPUTS, 3 * h)), f"u{d}": rng.normal(0, h**-0.5, (h, 3 * h)), f"b{d}": np.zeros(3 * h)}
        self.slope, self.shift = 1.0, 0.0

    def _read(self, x: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        h, state = HIDDEN, np.zeros((len(x), HIDDEN), x.dtype)
        out = np.empty((len(x), WINDOW, h), x.dtype)
        w, u, b = (self.p[k + d].astype(x.dtype, copy=False) for k in "wub")
        for t in range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1):
            a = x[:, t] @ w + b
            gates = sigmoid(a[:, : 2 * h] + state @ u[:, : 2 * h])
            reset, update = gates[:, :h], gates[:, h:]
            inner = state @ u[:, 2 * h :]
            new = np.tanh(a[:, 2 * h :] + reset * inner)
            if keep is not None:
                keep.append((t, state, reset, update, inner, new))
            state = out[:, t] = update * state + (1 - update) * new
        return out

    def logits(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        steps: dict[str, list | None] = {d: None if keep is None else [] for d in "fb"}
        states = np.concatenate([self._read(x, d, steps[d]) for d in "fb"], axis=2)
        weights = np.exp(states @ self.p["q"].astype(x.dtype, copy=False))
        weights /= weights.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,nth->nh", weights, states)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "weights": weights, "pooled": pooled}
        return pooled @ self.p["o"].astype(x.dtype, copy=False) + self.p["c"].astype(x.dtype, copy=False)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        kept: dict = {}
        error = (sigmoid(self.logits(x, kept)) - y) / len(y)
        states, weights, h = kept["states"], kept["weights"], HIDDEN
        g = {"o": kept["pooled"].T @ error, "c": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["o"]
        to_weight = np.einsum("nth,nh->nt", states, to_pooled)
        to_weight = weights * (to_weight - (weights * to_weight).sum(axis=1, keepdims=True))
        g["q"] = np.einsum("nt,nth->h", to_weight, states)
        to_states = weights[:, :, None] * to_pooled[:, None] + to_weight[:, :, None] * self.p["q"]
        for d, part in (("f", to_states[:, :, :h]), ("b", to_states[:, :, h:])):
            u = self.p["u" + d]
            gw, gu, gb, back = np.zeros_like(self.p["w" + d]), np.zeros_like(u), np.zeros(3 * h), np.zeros((len(x), h))
            for t, state, reset, update, inner, new in reversed(kept["steps"][d]):
                back = back + part[:, t]
                to_new = back * (1 - update) * (1 - new * new)
                to_gates = np.concatenate([to_new * inner * reset * (1 - reset), back * (state - new) * update * (1 - update)], axis=1)
                both = np.concatenate([to_gates, to_new], axis=1)
                gw, gb = gw + x[:, t].T @ both, gb + both.sum(axis=0)
                gu[:, : 2 * h] += state.T @ to_gates
                gu[:, 2 * h :] += state.T @ (to_new * reset)
                back = back * update + to_gates @ u[:, : 2 * h].T + (to_new * reset) @ u[:, 2 * h :].T
            g |= {"w" + d: gw, "u" + d: gu, "b" + d: gb}
        return g


def fit(texts: list[str], y: np.ndarray) -> tuple[Lexicon, Network]:
    """Train on whole documents; inputs of each half come from the other half's words."""
    words, half = [words_of(t) for t in texts], np.arange(len(texts)) % 2
    sides = [Inputs(Lexicon([w for w, k in zip(words, half, strict=True) if k != side], y[half != side])) for side in (0, 1)]
    windows = [sides[k].windows(w) for w, k in zip(words, half, strict=True)]
    suspects = [w[np.argsort(-w[:, :, 0].max(axis=1), kind="stable")[:SUSPECTS]] for w in windows]
    first = np.cumsum([0, *(len(w) for w in suspects)])
    every = np.concatenate(suspects)
    owner = np.repeat(np.arange(len(suspects)), np.diff(first))
    network, rng, chosen = Network(), np.random.default_rng(9), first[:-1]
    adam, clean = Adam(network.p, 0.01), np.flatnonzero(y == 0)
    for _ in range(ROUNDS):
        for _ in range(ROUND_STEPS):
            # Random windows of clean documents keep ordinary text at a low score.
            pick, ordinary = rng.integers(len(y), size=128), rng.choice(clean, 32 if len(clean) else 0)
            x = np.stack([*every[chosen[pick]], *(windows[k][rng.integers(len(windows[k]))] for k in ordinary)]).astype(np.float64)
            adam.step(network.gradients(x, np.append(y[pick], np.zeros(len(ordinary)))))
        scores = network.logits(every)
        chosen = np.lexsort((scores, owner))[first[1:] - 1]
    top = scores[chosen].astype(np.float64)
    line = {"slope": np.ones(1), "shift": np.zeros(1)}
    adam = Adam(line, 0.05)
    for _ in range(400):
        error = (sigmoid(line["slope"] * top + line["shift"]) - y) / len(y)
        adam.step({"slope": (error @ top)[None], "shift": error.sum(keepdims=True)})
    network.slope, network.shift = max(0.0, float(line["slope"][0])), float(line["shift"][0])
    return Lexicon(words, y), network


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability that a document is toxic, learned from ``labels.toxic``.

    Returns ``doc_id``, ``held_out`` (never learned from), ``score`` and
    ``predicted`` (1 from ``threshold`` on) for each row. Only the text counts.
    A text without words, or null, is one empty window. Repeated rows get equal
    scores. If no labelled document may be learned from, every score is 0.
    """
    texts, y = training_sample(docs, labels, "toxic")
    shared = None
    if len(texts):
        lexicon, trained = fit(texts, y)
        # A worker keeps the inputs of words it has seen from one task to the next.
        shared = docs.sparkSession.sparkContext.broadcast((Inputs(lexicon), trained))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs, network = shared.value if shared else (None, None)
        for batch in chunks(batches):
            scores = np.zeros(batch.num_rows)
            if inputs:
                windows = [inputs.windows(words_of(text)) for text in batch.column("text").to_pylist()]
                starts = np.cumsum([0, *(len(w) for w in windows[:-1])])
                worst = np.maximum.reduceat(network.logits(np.concatenate(windows)), starts)
                scores = sigmoid(network.slope * worst.astype(np.float64) + network.shift)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
