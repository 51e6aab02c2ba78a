"""Column expressions shared by the operators that run on SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``, also inside loops over arrays.

    A plain column may be inlined by the optimizer into a lambda and then be
    computed again for every array element.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The non-empty words of ``text``; none if it is null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")
