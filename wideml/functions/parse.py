"""Strict parsing of numbers written as text.

A cell is a number when, stripped of surrounding spaces and tabs, it is a
finite decimal literal: optional sign, digits with an optional fraction (or a
bare fraction), optional exponent. ``NaN``, ``Infinity``, thousands commas,
hex and empty text are rejected, as are literals that overflow a double.
Columns are parsed by JVM-side expressions. Wide tables parse faster with
:func:`parsed_numbers`, which takes Arrow arrays and reads each distinct text once.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: sign, digits with optional fraction or a bare fraction,
# optional exponent. Documented form of what ``parsed_double`` accepts.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The only characters a decimal literal may hold.
DECIMAL_CHARS = "0123456789.eE+-"

_INF = float("inf")
_DECIMAL = re.compile(DECIMAL_PATTERN.strip("^$"))


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs (and nothing else)."""
    return F.btrim(c, F.lit(" \t"))


def parsed_stripped(text: Column) -> Column:
    """Value of already stripped text when it is a finite decimal literal.

    Text made only of digits, point, exponent letters and signs that the
    double cast accepts is exactly a decimal literal: the cast rejects
    misplaced signs, points or exponents, and the character check rejects
    what the cast would also take (``NaN``, ``Infinity``, ``1d``, hex floats,
    inner blanks). This avoids a regular expression per cell.
    """
    value = text.try_cast("double")
    only_decimal_chars = F.length(F.translate(text, DECIMAL_CHARS, "")) == 0
    return F.when(only_decimal_chars & (F.abs(value) < F.lit(_INF)), value)


def strip_blanks_sql(expr: str) -> str:
    """:func:`strip_blanks` as SQL text over the SQL expression ``expr``."""
    return f"btrim({expr}, ' \\t')"


def parsed_stripped_sql(expr: str) -> str:
    """:func:`parsed_stripped` as SQL text over the SQL expression ``expr``."""
    value = f"try_cast({expr} AS DOUBLE)"
    return (f"CASE WHEN length(translate({expr}, '{DECIMAL_CHARS}', '')) = 0 "
            f"AND abs({value}) < double('inf') THEN {value} END")


def parsed_double(c: Column) -> Column:
    """The value of a strictly valid decimal cell, else null."""
    return parsed_stripped(strip_blanks(c))


def valid_decimal(c: Column) -> Column:
    """True when the cell parses strictly; false for null or bad text."""
    return F.coalesce(parsed_double(c).isNotNull(), F.lit(False))


@lru_cache(1 << 16)
def _number(text: str) -> float:
    text = text.strip(" \t")
    value = float(text) if _DECIMAL.fullmatch(text) else _INF
    return value if abs(value) < _INF else np.nan


def parsed_numbers(texts: pa.Array) -> np.ndarray:
    """:func:`parsed_double` for an Arrow array of texts; NaN stands for null."""
    found = texts.dictionary_encode()
    values = np.array([*map(_number, found.dictionary.to_pylist()), np.nan])
    return values.take(pc.fill_null(found.indices, len(values) - 1).to_numpy(zero_copy_only=False))
