"""Hard negatives: rows of another label that score close to an anchor's positives.

Vectors are rounded to integers, so that scores are exact and ties are real
ties. Their products come from a residue number system: the matrices are
reduced modulo a few small primes, multiplied in fast 32-bit floats, which
hold such products exactly, and the signed scores are put together again by
the Chinese remainder theorem.

Anchors go in blocks of bounded size to tasks that each read a share of all
rows. The first pass over a block finds every anchor's positives; their scores
give the windows in which the second pass looks for negatives. A task hands on
only the best few rows of each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideml.session import scratch_path

# Vector components in a block of anchors, blocks searched at once, and tasks that share the rows for each.
BLOCK_VALUES = 1 << 18
BLOCKS_AT_ONCE = 32
TASKS = 16
# Rows multiplied at once, at most.
PIECE = 512

_FOUND = "anchor_id long, window int, id long, score long"


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo ``p``, between about ``-p / 2`` and ``p / 2``."""
    return x - np.rint(x * x.dtype.type(1 / p)) * x.dtype.type(p)


def moduli(width: int, bound: float) -> list[int]:
    """Primes whose residues have exact 32-bit products over ``width``, enough of them for scores up to ``bound``."""
    primes, product, p = [], 1, 2 * isqrt((1 << 23) // max(width, 1)) - 2
    while product < 4 * bound + 4:
        if p < 3 or product > 1 << 52:
            raise ValueError(f"scores up to {bound:.3g} of {width} components are too large to be exact; use a smaller scale")
        if all(p % d for d in range(2, isqrt(p) + 1)):
            primes.append(p)
            product *= p
        p -= 1
    return primes


def exact_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of every two rows of two integer-valued matrices, without rounding."""
    longest = [np.sqrt((m * m).sum(axis=1).max(initial=0)) for m in (rows, others)]
    primes = moduli(rows.shape[1], longest[0] * longest[1])
    digits: list[np.ndarray] = []
    total, weight = np.zeros((len(rows), len(others))), 1
    for p in primes:
        digit = _centred(_centred(rows, p).astype(np.float32) @ _centred(others, p).astype(np.float32).T, p)
        for known, q in zip(digits, primes, strict=False):
            digit = _centred((digit - _centred(known, p)) * np.float32(_centred(np.float64(pow(q, -1, p)), p)), p)
        digits.append(digit)
        total += digit * np.float64(weight)
        weight *= p
    return total


@dataclass
class Block:
    """Anchors, and for each of them the windows of scores (windows x anchors) that are searched."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _matrix(lists: pa.Array, width: int, scale: float) -> np.ndarray:
    """Lists of numbers as rounded rows of ``width``; shorter ones are filled with zeros."""
    values = np.floor(scale * pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(lists), width)
    row = np.repeat(np.arange(len(lists)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(lists), width))
    out[row[place < width], place[place < width]] = values[place < width]
    return out


def _first(found: list[np.ndarray], keep: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The ``keep`` best of the found rows (slot, score, id) of each slot, and which of them is a slot's last."""
    order = np.lexsort((found[2], -found[1], found[0]))
    slot = found[0][order]
    rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
    kept = rank < keep
    return [column[order[kept]] for column in found], rank[kept] == keep - 1


def _search(block, scale: float, keep: int, same_label: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find, in the rows of one task, the ``keep`` best of every window of every anchor."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: Block = block.value
        anchors, width = wanted.vectors.shape
        limit, high = wanted.low.copy(), wanted.high
        found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        new, size = [found], 8  # pieces grow, so that the first rows already set limits for the rest
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            vectors, at = _matrix(batch.column("vector"), width, scale), 0
            while at < len(ids):
                piece = slice(at, at + size)
                scores = exact_products(vectors[piece], wanted.vectors)
                usable = ((labels[piece, None] == wanted.labels) == same_label) & (ids[piece, None] != wanted.ids)
                row, anchor = np.nonzero(usable & (scores >= limit.min(axis=0)) & (scores <= high.max(axis=0)))
                score = scores[row, anchor]
                for window in range(len(high)):
                    fits = (score >= limit[window, anchor]) & (score <= high[window, anchor])
                    new.append([window * anchors + anchor[fits], score[fits], ids[piece][row[fits]]])
                if sum(len(n[0]) for n in new) > 2 * len(found[0]):
                    found, last = _first([np.concatenate(c) for c in zip(*new, strict=True)], keep)
                    limit.flat[found[0][last]] = found[1][last]
                    new = [found]
                at, size = at + size, min(2 * size, PIECE)
        slot, score, row = _first([np.concatenate(c) for c in zip(*new, strict=True)], keep)[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(wanted.ids[slot % anchors]), pa.array((slot // anchors).astype(np.int32)), pa.array(row), pa.array(score.astype(np.int64))],
            ["anchor_id", "window", "id", "score"])

    return search


def _ranked(rows: DataFrame, blocks: list[Block], scale: float, keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` best rows of every window of all anchors in ``blocks``, with their ``rank`` from 1."""
    context = rows.sparkSession.sparkContext
    shares = rows.coalesce(TASKS)
    parts = [shares.mapInArrow(_search(context.broadcast(b), scale, keep, same_label), _FOUND) for b in blocks]
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def _blocks(anchors: pa.Table, scale: float, width: int) -> list[Block]:
    """Anchors by block; of rows that repeat an id, the one with the smallest label, then vector."""
    rows = sorted(zip(*(anchors.column(c).to_pylist() for c in ("block", "vec_id", "label", "vector")), strict=True))
    rows = [r for k, r in enumerate(rows) if not k or r[:2] != rows[k - 1][:2]]
    out = []
    for number in sorted({r[0] for r in rows}):
        _, ids, labels, vectors = zip(*(r for r in rows if r[0] == number), strict=True)
        matrix = _matrix(pa.array(vectors, pa.list_(pa.float64())), width, scale)
        anywhere = np.full((1, len(ids)), np.inf)
        out.append(Block(np.array(ids), np.array(labels), matrix, -anywhere, anywhere))
    return out


def _between(block: Block, positives: pa.Table, count: int, percent: tuple[int, int]) -> Block:
    """``block`` with a window below the score of each positive; windows without one stay empty."""
    low, high = np.full((count, len(block.ids)), np.inf), np.full((count, len(block.ids)), -np.inf)
    anchor, rank, score = (positives.column(c).to_numpy() for c in ("anchor_id", "rank", "score"))
    at = np.searchsorted(block.ids, anchor)
    mine = block.ids[np.minimum(at, len(block.ids) - 1)] == anchor
    window = (rank[mine] - 1, at[mine])
    low[window], high[window] = -(-percent[0] * score[mine] // 100), percent[1] * score[mine] // 100
    return Block(block.ids, block.labels, block.vectors, low, high)


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: float = 256.0,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window of scores.

    Both tables have ``vec_id``, ``vector`` and ``label``; anchors may be rows of
    the same table. Components are rounded down to multiples of ``1 / scale``;
    a score is the inner product of the rounded numbers. An anchor's positives
    are its ``positives`` best rows of the same label, and negatives must score
    between the two ``percent`` of a positive's score. Higher scores come first,
    then smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label,
    vector or component, or with one that isn't finite, take no part. A row is
    never compared with one of the same id; other rows that repeat an id count
    one by one, but an anchor is searched only once. Missing components of
    shorter vectors count as zero. Other columns are ignored.
    """
    spark = rows.sparkSession
    finite = "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> coalesce(abs(x) < double('Infinity'), false))"
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")]
    rows, anchors = rows.select(columns).where(finite), anchors.select(columns).where(finite)
    count, width = anchors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    path = scratch_path(spark, "negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    blocks = -(-count * max(width, 1) // BLOCK_VALUES)
    numbered = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))))
    for start in range(0, blocks, BLOCKS_AT_ONCE):
        chosen = _blocks(numbered.where(F.col("block").between(start, start + BLOCKS_AT_ONCE - 1)).toArrow(), scale, width)
        if not chosen:
            continue
        near = _ranked(rows, chosen, scale, positives, same_label=True).toArrow()
        found = _ranked(rows, [_between(b, near, positives, percent) for b in chosen], scale, negatives, same_label=False)
        known = spark.createDataFrame(near.select(["anchor_id", "rank", "id", "score"]).rename_columns(["anchor_id", "place", "positive_id", "positive_score"]))
        found.withColumn("place", F.col("window") + 1).join(F.broadcast(known), ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
