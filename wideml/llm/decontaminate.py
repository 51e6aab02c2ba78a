"""Find benchmark items inside documents, also slightly changed ones.

1. Every window of a document that is as long as an item is a candidate if
   enough of its shingles occur in items of that length. Fixed-size tables of
   shingle hashes tell; they can let too much through but never too little.
2. Candidate windows get a SimHash fingerprint over their weighted shingles.
   Equal windows of different documents are looked up once. The fingerprint is
   cut into one block more than the Hamming radius, so that two fingerprints
   within the radius agree in some block; windows and items of equal length are
   joined on their blocks and kept if they lie within the radius.
3. The weighted similarity of the shingles themselves decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideml.llm.hashing import Words, chunks, hash_words, mix
from wideml.llm.joins import join_hot, stored

SHINGLE = 5
PERCENT = 80
# Each table of benchmark shingles has 2 ** TABLE_BITS places.
TABLE_BITS = 20

# Equal-sized sets at the threshold overlap by this cosine; the radius lies four deviations above the mean distance.
_OVERLAP = 2 * PERCENT / (100 + PERCENT)
_APART = math.acos(_OVERLAP) / math.pi
RADIUS = math.ceil(64 * _APART + 4 * math.sqrt(64 * _APART * (1 - _APART)))
_CUTS = np.linspace(0, 64, RADIUS + 2).astype(int)

_WINDOW_SCHEMA = "content long, n_words long, print long, blocks array<long>, shingles array<long>"


def _weighted(hashes: np.ndarray) -> np.ndarray:
    """Distinct names for repeated shingles, so that set overlap equals weighted overlap."""
    hashes = np.sort(hashes)
    first = np.searchsorted(hashes, hashes)
    return mix(hashes + (np.arange(len(hashes)) - first).astype(np.uint64))


def fingerprint(shingles: np.ndarray) -> int:
    """64-bit SimHash of a window's shingles."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)).view(np.uint64)[0])


def _described(content: np.uint64, size: int, hashes: np.ndarray) -> tuple:
    shingles = _weighted(hashes)
    mark = fingerprint(shingles)
    blocks = [(k << 32) | ((mark >> int(a)) & ((1 << int(b - a)) - 1)) for k, (a, b) in enumerate(zip(_CUTS, _CUTS[1:], strict=False))]
    return int(content.view(np.int64)), size, int(np.uint64(mark).view(np.int64)), blocks, shingles.view(np.int64)


def _table(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)


_NAMES = ["content", "n_words", "print", "blocks", "shingles"]
_KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words, rows = hash_words(batch.column("text"), lower=True), []
        for item, a, b in zip(batch.column("item_id").to_pylist(), words.offsets[:-1], words.offsets[1:], strict=True):
            if b > a:
                own = Words(words.hashes[a:b], np.array([0, b - a]))
                size = min(SHINGLE, int(b - a))
                hashes = own.windows(size)[0][: b - a - size + 1]
                rows.append((item, *_described(own.windows(int(b - a))[0][0], int(b - a), hashes), hashes.view(np.int64)))
        yield _table(rows, ["item_id", *_NAMES, "plain"], [pa.int64(), *_KINDS, pa.list_(pa.int64())])


def _entries(shingles: np.ndarray, size: int) -> np.ndarray:
    """Table places of shingles of items with ``size`` words."""
    return mix(shingles ^ np.uint64(size)) & np.uint64((1 << TABLE_BITS) - 1)


def _tables(items: DataFrame) -> tuple[dict[int, list[int]], np.ndarray, np.ndarray]:
    """Item lengths by their shingles' width, and which table places the items' shingles take, without and with length."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, plain in zip(batch.column("n_words").to_pylist(), batch.column("plain"), strict=True):
                hashes = plain.values.to_numpy(zero_copy_only=False).view(np.uint64)
                both = np.concatenate([_entries(hashes, 0), _entries(hashes, size) + np.uint64(1 << TABLE_BITS)])
                yield pa.RecordBatch.from_arrays([pa.array(both.astype(np.int64))], ["place"])

    known = np.zeros(2 << TABLE_BITS, bool)
    known[[r[0] for r in items.select("n_words", "plain").mapInArrow(places, "place long").distinct().collect()]] = True
    sizes: dict[int, list[int]] = {}
    for (size,) in items.select("n_words").distinct().collect():
        sizes.setdefault(min(size, SHINGLE), []).append(size)
    return sizes, known[: 1 << TABLE_BITS], known[1 << TABLE_BITS :]


def _windows(docs: DataFrame, sizes: dict[int, list[int]], known: np.ndarray, known_sized: np.ndarray) -> DataFrame:
    """Windows of documents whose shingles may reach the similarity with some item of their size."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, rows = hash_words(batch.column("text"), lower=True), []
            ids = batch.column("doc_id").to_pylist()
            for width, lengths in sizes.items():
                hashes, whole = words.windows(width)
                seen = np.flatnonzero(known[_entries(hashes, 0)] & whole)
                for size in lengths:
                    n = size - width + 1
                    hits = seen[known_sized[_entries(hashes[seen], size)]]
                    if 100 * len(hits) < PERCENT * n:
                        continue
                    count = np.cumsum(np.bincount(hits + 1, minlength=len(hashes) + 1))
                    starts = np.flatnonzero(100 * (count[n:] - count[:-n]) >= PERCENT * n)
                    owners = np.searchsorted(words.offsets, starts, side="right") - 1
                    for start, owner in zip(starts, owners, strict=True):
                        if start + size <= words.offsets[owner + 1]:
                            inside = hashes[start : start + n]
                            content = mix(np.bitwise_xor.reduce(mix(inside + np.arange(n, dtype=np.uint64)), keepdims=True))[0]
                            rows.append((ids[owner], int(start - words.offsets[owner]), *_described(content, size, inside)))
            yield _table(rows, ["doc_id", "start", *_NAMES], [pa.int64(), pa.int64(), *_KINDS])

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(find, f"doc_id long, start long, {_WINDOW_SCHEMA}")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items contained in documents.

    ``benchmark`` has ``item_id`` and ``text``. An item is contained where a
    window of its length has a weighted Jaccard similarity of 0.8 or more over
    5-word shingles; letters A to Z count as lower case. An item with fewer
    words is one shingle. Returns one row for each document and item:
    ``doc_id``, ``item_id``, ``similarity``, ``start`` (first word of the best
    window, from 0) and ``n_words``.

    Null, empty or blank texts contain nothing and are contained in nothing.
    Rows that repeat a ``doc_id`` or ``item_id`` are one; rows without give no
    result.
    """
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    items = stored(items.mapInArrow(_item_rows, f"item_id long, {_WINDOW_SCHEMA}, plain array<long>"), "items")
    windows = stored(_windows(docs, *_tables(items)), "windows")
    contents = stored(windows.groupBy("content").agg(*(F.first(c).alias(c) for c in _NAMES[1:])), "contents")
    block = F.explode("blocks").alias("block")
    near = contents.select("content", "n_words", "print", block).join(
        items.select("item_id", "n_words", F.col("print").alias("item_print"), block), ["n_words", "block"])
    near = near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("content", "item_id").distinct()
    compared = near.join(contents.select("content", "n_words", "shingles"), "content").join(
        items.select("item_id", "n_words", F.col("shingles").alias("item_shingles")), ["item_id", "n_words"])
    both = F.size(F.array_intersect("shingles", "item_shingles"))
    either = F.size("shingles") + F.size("item_shingles") - both
    same = compared.where(100 * both >= PERCENT * either).select("content", "item_id", (both / either).alias("similarity"))
    places = join_hot(windows.select("content", "doc_id", "start", "n_words"), same, "content")
    best = F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("best")
    return places.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("start"), "best.n_words")
