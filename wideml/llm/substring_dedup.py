"""Removal of passages that an earlier document already has.

A passage counts when ``WINDOW`` consecutive words of a document also start in
a document with a smaller id. Hashing every window of every document would
move more data than the texts themselves, so a first pass hashes short anchors
only where a word's place, modulo ``PERIOD``, lies in a difference cover: any
two places have a common shift, below the period, that takes both into the
cover. Two equal windows therefore share an anchor that both documents hash,
wherever the windows stand. Only windows around anchors found in several
documents are then hashed whole, and the smallest id of each decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideml.llm.hashing import Words, chunks, hash_words, mix
from wideml.llm.joins import join_hot, stored

WINDOW = 50
PERIOD = 31
# Every difference modulo 31 is a difference of two of these.
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1

_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _documents(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers where anchors start, and the anchors' hashes."""
    hashes, whole = words.windows(ANCHOR)
    place = np.arange(len(hashes)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
    at = np.flatnonzero(whole & _IN_COVER[place % PERIOD])
    return at, hashes[at]


def _hashes_of(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The flattened lists of hashes of ``column`` and the row each belongs to."""
    lists = batch.column(column)
    rows = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).view(np.uint64), rows


def _marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def _pairs(hashes: np.ndarray, rows: np.ndarray, ids: pa.Array, name: str) -> pa.RecordBatch:
    seen = np.unique(mix(hashes ^ mix(rows.astype(np.uint64))), return_index=True)[1]
    return pa.RecordBatch.from_arrays([pa.array(hashes[seen].view(np.int64)), ids.take(pa.array(rows[seen]))], [name, "doc_id"])


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = hash_words(batch.column("text"))
        at, hashes = _anchors(words)
        yield _pairs(hashes, _documents(words)[at], batch.column("doc_id"), "anchor")


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that contain an anchor shared with another document."""
    for batch in chunks(batches):
        words = hash_words(batch.column("text"))
        document = _documents(words)
        at, hashes = _anchors(words)
        at = at[np.isin(hashes, _hashes_of(batch, "shared")[0])]
        around = _marked(len(document), np.maximum(at - WINDOW + ANCHOR, words.offsets[document[at]]), at + 1)
        hashes, whole = words.windows(WINDOW)
        chosen = np.flatnonzero(around & whole)
        yield _pairs(hashes[chosen], document[chosen], batch.column("doc_id"), "window")


def _cleaned_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = hash_words(batch.column("text"))
        document = _documents(words).astype(np.uint64)
        hashes, whole = words.windows(WINDOW)
        known, rows = _hashes_of(batch, "known")
        starts = np.flatnonzero(whole & np.isin(mix(hashes ^ mix(document)), mix(known ^ mix(rows.astype(np.uint64)))))
        removed = _marked(len(document), starts, starts + WINDOW)
        counts = np.diff(np.append(0, np.cumsum(removed))[words.offsets]) if len(removed) else np.zeros(batch.num_rows, int)
        texts = []
        for k, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            parts = (text or b"").split()
            if counts[k]:
                parts = compress(parts, ~removed[words.offsets[k] : words.offsets[k + 1]])
            texts.append(b" ".join(parts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(words.offsets)), pa.array(counts.astype(np.int64)),
             pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word in a window of 50 words that starts in a document with a smaller id.

    Windows are judged on the texts as given, not on what is left of them.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words kept,
    joined by one space. A null or blank text gives an empty one. Rows that
    repeat a ``doc_id`` are one source, whose texts don't count against each
    other. Rows without ``doc_id`` keep all words and remove none elsewhere.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = texts.where("doc_id IS NOT NULL")
    anchors = named.mapInArrow(_anchor_rows, "anchor long, doc_id long")
    # A document gives each of its anchors once, so a count tells whether others have it.
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = join_hot(anchors, repeated, "anchor")
    shared = shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    windows = stored(named.join(shared, "doc_id").mapInArrow(_window_rows, "window long, doc_id long"), "windows")
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    known = join_hot(windows, firsts.select("window", "first"), "window").where("doc_id > first")
    known = known.groupBy("doc_id").agg(F.collect_set("window").alias("known"))
    return texts.join(known, "doc_id", "left").mapInArrow(_cleaned_rows, "doc_id long, n_words long, n_removed long, text string")
