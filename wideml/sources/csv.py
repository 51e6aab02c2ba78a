"""CSV readers for positional (headerless) and headed tables.

Positional tables come back as text columns ``_c0 ... _cN``; headed tables
take their names from the header and infer types. Declaring a schema avoids
the inference pass and is what production jobs should do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideml.functions.parse import parsed_double


def read_positional_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV as text columns ``_c0 ... _cN``."""
    return spark.read.csv(path)


def read_header_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV: the declared ``schema`` if given, else inferred types."""
    reader = spark.read.option("header", True)
    return reader.schema(schema).csv(path) if schema is not None else (
        reader.option("inferSchema", True).csv(path))


def cast_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse text columns strictly to doubles in place; malformed text becomes null."""
    return df.withColumns({c: parsed_double(F.col(c)) for c in columns})


def select_roles(df: DataFrame, target: str | None = None, key: str | None = None,
                 exclude: Sequence[str] = ()) -> tuple[list[str], str]:
    """Feature columns (table order) and the target (named, or the last column)."""
    target = target or df.columns[-1]
    skip = {target, *exclude} | ({key} if key else set())
    return [c for c in df.columns if c not in skip], target
