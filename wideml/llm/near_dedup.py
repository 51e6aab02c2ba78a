"""Near-duplicate documents by b-bit MinHash with exact confirmation.

1. Every document becomes a set of word shingles. Documents with equal sets
   are folded into the one with the smallest id before anything else, so a
   text copied a million times costs one row from there on.
2. Each distinct set gets MinHash minima. Bands of minima give bucket keys;
   two sets that are similar enough share a bucket but for a chance of about
   one in 100,000. Each bucket is tied to its smallest id only, never to all
   pairs. Sets tied together, directly or not, form a neighbourhood, and every
   link lies inside one.
3. Within a neighbourhood the low bits of the minima, packed into a signature,
   estimate similarities by counting equal bit groups, corrected for groups
   that agree by chance. Sets near enough to another one are then compared in
   full, and links that hold are returned as a spanning forest. Neighbourhoods
   above ``BLOCK`` sets are compared block by block in different tasks.
4. The links' connected components are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideml.llm.hashing import chunks, hash_words, mix
from wideml.llm.joins import components, join_hot, likely_members, stored

MINIMA = 256
BANDS = 60
MISSED = 1e-5
BITS = 2
BLOCK = 1000

_EVEN_BITS = np.uint64(0x5555555555555555)
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_ORDER = np.array([_rng.permutation(MINIMA) for _ in range(BANDS)])


def band_rows(percent: int) -> int:
    """Minima in a band, so that a pair at ``percent`` is missed by all bands with chance ``MISSED``."""
    caught = 1 - MISSED ** (1 / BANDS)
    return max(1, int(math.log(caught) / math.log(min(percent, 99) / 100)))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash minima, one row for each set; no set may be empty."""
    offsets = np.cumsum([0, *(len(s) for s in sets[:-1])])
    values = np.concatenate(sets)
    out = np.empty((len(sets), MINIMA), np.uint64)
    at_once = max(1, 2**17 // len(values))
    for k in range(0, MINIMA, at_once):
        out[:, k : k + at_once] = np.minimum.reduceat(np.outer(_FACTORS[k : k + at_once], values), offsets, axis=1).T
    return out


def bands(low: np.ndarray, rows: int) -> np.ndarray:
    """Bucket keys, one row for each set."""
    scrambled = mix(low)
    keys = np.empty((len(low), BANDS), np.uint64)
    for k, order in enumerate(_BAND_ORDER):
        key = np.full(len(low), k + 1, np.uint64)
        for column in order[:rows]:
            key = mix(key ^ scrambled[:, column])
        keys[:, k] = key
    return keys


def signatures(low: np.ndarray) -> np.ndarray:
    """The lowest ``BITS`` bits of every scrambled minimum, packed into 64-bit words."""
    groups = (mix(low) & np.uint64(2**BITS - 1)).reshape(len(low), -1, 64 // BITS)
    return np.bitwise_or.reduce(groups << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)


def estimated(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of a signature to others, without chance agreement of bit groups."""
    x = one ^ others
    differing = np.bitwise_count((x | (x >> np.uint64(1))) & _EVEN_BITS).sum(axis=1)
    chance = 2.0**-BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def _shingle_sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    return [np.unique(s) for s in hash_words(batch.column("text"), lower=True).shingles(words)]


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit name of its set, and its bucket keys."""
    rows = band_rows(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = _shingle_sets(batch, words)
            full = [k for k, s in enumerate(sets) if len(s)]
            keys: list = [[]] * len(sets)
            names = np.zeros((2, len(sets)), np.uint64)
            if full:
                for k, row in zip(full, bands(minima([sets[k] for k in full]), rows).view(np.int64), strict=True):
                    keys[k] = row
                    names[:, k] = sets[k].sum(), mix(sets[k]).sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names[0].view(np.int64)),
                 pa.array(names[1].view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "name_1", "name_2", "keys"],
            )

    schema = "doc_id long, n_shingles long, name_1 long, name_2 long, keys array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sketch, schema)


def forest(similar: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row of its component."""
    root = np.full(len(similar), -1)
    for start in range(len(similar)):
        if root[start] < 0:
            edge = np.array([start])
            while len(edge):
                root[edge] = start
                edge = np.flatnonzero(similar[edge].any(axis=0) & (root < 0))
    return root


def shared_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of ``sets``, by products of membership matrices."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    order = order[count[column[order]] > 1]
    column, row = np.unique(column[order], return_inverse=True)[1], row[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [start, start + width])
        member = np.zeros((len(sets), width), np.float32)
        member[row[a:b], column[a:b] - start] = 1
        out += member @ member.T
    return out.astype(np.int64)


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a neighbourhood that hold on the full sets, as a spanning forest."""
    packed = signatures(minima(sets))
    share = percent / 100
    floor = share - 4.5 * math.sqrt(share * (1 - share) / MINIMA + 2.0**-BITS / MINIMA)
    near = [k for k in range(len(sets)) if (estimated(packed[k], packed) >= floor).sum() > 1]
    if not near:
        return ids[:0], ids[:0]
    ids, sets = ids[near], [sets[k] for k in near]
    size = np.array([len(s) for s in sets])
    both = shared_sizes(sets)
    root = forest(100 * both >= percent * (size[:, None] + size - both))
    linked = root != np.arange(len(root))
    return ids[linked], ids[root[linked]]


def links_within(docs: DataFrame, neighbourhoods: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links (``a``, ``b``) among the documents of each neighbourhood."""
    sizes = neighbourhoods.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("CASE WHEN blocks = 1 THEN array(0) ELSE array_remove(sequence(0, blocks - 1), own) END"))
    placed = stored(
        join_hot(neighbourhoods, sizes, "component").withColumn("own", own)
        .select(F.col("id").alias("doc_id"), "component", "blocks", "own"), "placed")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = pa.array([s.view(np.int64) for s in _shingle_sets(batch, words)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "component", "blocks", "own")), found],
                                             ["doc_id", "component", "blocks", "own", "shingles"])

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        values = [np.asarray(s, np.int64).view(np.uint64) for s in rows["shingles"]]
        a, b = confirmed_links(rows["doc_id"].to_numpy(), values, percent)
        return pd.DataFrame({"a": a, "b": b})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, component long, blocks int, own int, shingles array<long>"
    return (
        likely_members(texts, placed, "doc_id").join(placed, "doc_id").mapInArrow(sets, schema).withColumn("other", other)
        .groupBy("component", F.least("own", "other"), F.greatest("own", "other")).applyInPandas(confirm, "a long, b long")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; letters A to Z count as lower case. Returns
    one row for each input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest ``doc_id`` reachable over links, itself
    included) and ``kept`` (whether that is the document itself).

    A text with fewer than ``words`` words counts as one shingle. A null, empty
    or blank text has none and is linked with nothing. Rows that repeat a
    ``doc_id`` each get a row, and their texts are compared like those of
    different documents. A row without ``doc_id`` can't be grouped and gets
    null for ``component_id`` and true for ``kept``.
    """
    known = stored(sketches(docs, words, percent), "sketches")
    named = known.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = stored(named.groupBy("name_1", "name_2").agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys")), "sets")
    buckets = firsts.select("id", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    ties = join_hot(buckets, shared, "key").where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = links_within(docs, components(ties), words, percent)
    groups = components(links)
    of_set = firsts.select("name_1", "name_2", "id").join(groups, "id", "left").select(
        "name_1", "name_2", F.coalesce("component", "id").alias("component_id"))
    alone = known.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (
        named.join(of_set, ["name_1", "name_2"]).select("doc_id", "n_shingles", "component_id").union(alone)
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )
