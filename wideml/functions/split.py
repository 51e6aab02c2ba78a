"""Keyed, reproducible train/test splits and cross-validation folds.

A row's part depends only on the seed and its key, never on partitioning or
row order: the first eight hex digits of ``md5('<seed>:<key>')`` are read as
an unsigned integer, and the row trains when that integer modulo 10,000 is
below 7,000. Folds read ``md5('fold:<seed>:<key>')`` modulo the fold count.
This replaces ``randomSplit``, whose result shifts with partitioning. The
hash is a plain projection: no sort, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_SHARE_BUCKETS = 7000
BUCKETS = 10000


def _as_column(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def hash_bucket(seed, key, modulus: int = BUCKETS, prefix: str = "") -> Column:
    """``int(md5(prefix + '<seed>:<key>')[:8], 16) % modulus`` as a bigint column."""
    text = F.concat(
        F.lit(prefix),
        _as_column(seed).cast("bigint").cast("string"),
        F.lit(":"),
        _as_column(key).cast("bigint").cast("string"),
    )
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return head % F.lit(modulus)


def is_train(seed, key, train_buckets: int = TRAIN_SHARE_BUCKETS) -> Column:
    """True for training rows of the keyed 70/30 split."""
    return hash_bucket(seed, key) < F.lit(train_buckets)


def part_of(seed, key, train_buckets: int = TRAIN_SHARE_BUCKETS) -> Column:
    """``'train'`` or ``'test'`` for the keyed split."""
    return F.when(is_train(seed, key, train_buckets), F.lit("train")).otherwise(F.lit("test"))


def fold_of(seed, key, folds: int = 5) -> Column:
    """Cross-validation fold of a training row, 0 to ``folds - 1``."""
    return hash_bucket(seed, key, modulus=folds, prefix="fold:").cast("int")
