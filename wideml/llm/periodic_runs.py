"""Find and collapse periodic runs: the same words over and over.

A run is a stretch of words that repeats with a smallest period ``q``, at least
``MIN_REPEATS`` times, and can't be extended. Every word of such a run occurs
in it that often, so a word that is rarer within its segment can't belong to
one and splits the segment. Splitting makes other words rare in turn; it goes
on until nothing changes, for all texts of a batch together. Ordinary prose is
gone by then, and only what is left is scanned for periods.

The scan compares neighbouring blocks of ``q`` words for each lag ``q``. A run
holds two such blocks at a multiple of ``q``, so a segment of ``m`` words takes
about ``m log m`` steps, however long it is.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideml.llm.hashing import Words, chunks, hash_words, mix, powers

MIN_REPEATS = 4
MIN_WORDS = 6

_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "array<struct<start: long, length: long, period: long>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def segments(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches in which every word occurs ``MIN_REPEATS`` times or more.

    Returns their first words, their ends (exclusive), both counted over all
    texts, and a number for each word that equal words share.
    """
    number = np.unique(words.hashes, return_inverse=True)[1].astype(np.int64)
    kinds = int(number.max(initial=0)) + 1
    at = np.arange(len(number))
    segment = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    while len(at):
        _, group, size = np.unique(segment * kinds + number[at], return_inverse=True, return_counts=True)
        often = size[group] >= MIN_REPEATS
        settled = often.all()
        at, segment = at[often], segment[often]
        begins = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(segment) != 0))[: len(at)])
        length = np.diff(np.append(begins, len(at)))
        if settled:
            return at[begins], at[begins] + length, number
        long = np.repeat(length >= MIN_WORDS, length)
        at, segment = at[long], np.repeat(np.arange(len(begins)), length)[long]
    return at, at, number


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of ``b`` equal those of ``a``, read in ever longer pieces."""
    at, size = 0, 64
    while at < len(b):
        size = min(size, len(b) - at)
        differ = a[at : at + size] != b[at : at + size]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size
    return len(b)


def scan(word: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of one segment of word numbers."""
    power = powers(_BASE, len(word))
    sums = np.append(np.uint64(0), np.cumsum(mix(word.astype(np.uint64)) * power))
    runs, stretches = [(0, 0, 1)], set()
    inside = np.zeros(len(word), np.int64)  # the first run found around each word
    for lag in range(1, len(word) // MIN_REPEATS + 1):
        blocks = np.diff(sums[::lag])
        same = (np.flatnonzero(blocks[1:] == blocks[:-1] * power[lag]) * lag).tolist()
        k = 0
        while k < len(same):
            at = same[k]
            start, length, period = runs[inside[at + lag]]
            if lag % period or at < start or at + 2 * lag > start + length:
                start = at - _agreement(word[at + lag - 1 :: -1], word[:at][::-1])
                length = at + lag + _agreement(word[at:], word[at + lag :]) - start
                # A stretch that also has a shorter period was found with that one.
                if length >= max(MIN_WORDS, MIN_REPEATS * lag) and (start, length) not in stretches:
                    stretches.add((start, length))
                    around = inside[start : start + length]
                    around[around == 0] = len(runs)
                    runs.append((start, length, lag))
            k = bisect_right(same, max(at, start + length - 2 * lag), k)
    return sorted(runs[1:], key=lambda run: (run[0], run[2]))


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = hash_words(batch.column("text"))
        first, last, number = segments(words)
        document = np.searchsorted(words.offsets, first, side="right") - 1
        runs: dict[int, list[tuple[int, int, int]]] = {}
        repeated = np.zeros(len(number), bool)
        for k, a, b in zip(document.tolist(), first.tolist(), last.tolist(), strict=True):
            for start, length, period in scan(number[a:b]):
                runs.setdefault(k, []).append((a + start - int(words.offsets[k]), length, period))
                repeated[a + start + period : a + start + length] = True
        texts = []
        for k, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            parts = (text or b"").split()
            if k in runs:
                parts = compress(parts, ~repeated[words.offsets[k] : words.offsets[k + 1]])
            texts.append(b" ".join(parts))
        found = [[{"start": s, "length": n, "period": q} for s, n, q in runs.get(k, ())] for k in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(words.offsets)), pa.array(found, _ARROW_RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every periodic run of each text and keep only its first period.

    Words are runs of characters other than ASCII white space, compared as they
    are. Returns ``doc_id``, ``n_words``, ``runs`` (structs of ``start``,
    ``length`` and ``period`` in words, by start, then period) and ``text``:
    the words kept, joined by one space. Of words that several runs cover, each
    stays only if no run repeats it. A null or blank text has no runs and gives
    an empty one. Each row is judged on its own, so null and repeated ids change
    nothing. Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _collapsed, f"doc_id long, n_words long, runs {_RUNS}, text string")


def longest_run(runs: str = "runs") -> Column:
    """The longest of an array of runs (the first, then that of smallest period, of equal ones); null without any."""
    keyed = F.transform(runs, lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period"), r.alias("run")))
    return F.get(F.array_sort(keyed), 0)["run"]
