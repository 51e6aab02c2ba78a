"""Vectorised word and shingle hashing over Arrow batches of texts.

Words are runs of characters other than ASCII white space (space and the
control characters 9 to 13). All arithmetic is on unsigned 64-bit integers
that wrap around.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes hashed at once: bounds a worker's memory and keeps arrays in cache.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
# Letters of a case count alike, and so do digits: words of equal length and pattern are equal.
_SHAPE_VALUE = _BYTE_VALUE.copy()
_SHAPE_VALUE[97:123] = _SHAPE_VALUE[128:] = _BYTE_VALUE[97]
_SHAPE_VALUE[65:91] = _BYTE_VALUE[65]
_SHAPE_VALUE[48:58] = _BYTE_VALUE[48]
_IN_WORD = np.uint64(0x9E3779B97F4A7C15)
_IN_WINDOW = np.uint64(0xD6E8FEB86659FD93)
_IN_WINDOW_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``CHUNK_BYTES`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)


@dataclass
class Words:
    """Hashed words of several texts: text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and which of them stay in their text."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(n, np.uint64), np.zeros(n, bool)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * powers(_IN_WINDOW, n), out=sums[1:])
        out = np.zeros(n, np.uint64)
        out[: n - size + 1] = mix((sums[size:] - sums[:-size]) * powers(_IN_WINDOW_INVERSE, n - size + 1))
        left = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(n)
        return out, left >= size

    def shingles(self, size: int) -> list[np.ndarray]:
        """Hashes of each text's ``size``-word shingles, repeats included.

        A text with fewer words has its whole word sequence as its only
        shingle; a text without words has none.
        """
        hashes, whole = self.windows(size)
        out = []
        for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True):
            if b - a >= size:
                out.append(hashes[a : b - size + 1])
            elif b > a:
                few = Words(self.hashes[a:b], np.array([0, b - a]))
                out.append(few.windows(b - a)[0][:1])
            else:
                out.append(hashes[:0])
        return out


def hash_words(texts: pa.Array, lower: bool = False, shape: bool = False) -> Words:
    """Hash every word of every text; a null text has none.

    ``lower`` lets the letters A to Z, and no others, count as lower case.
    ``shape`` hashes only the pattern of small and capital letters, digits and
    other characters.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(at[0]), int(at[-1])
    if first == last:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    at = at - first
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][np.diff(at) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(int(starts[0]), len(data)) - np.repeat(starts, lengths)
    table = _SHAPE_VALUE if shape else _FOLDED_VALUE if lower else _BYTE_VALUE
    values = np.where(inside[starts[0] :], table[data[starts[0] :]], np.uint64(0))
    values *= powers(_IN_WORD, int(lengths.max()))[place]
    return Words(mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, at))
