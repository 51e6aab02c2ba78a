"""Validated tables, scaling, previews and CSV reports.

Report files are small result tables: they are written as one headed CSV
file (``coalesce(1)``) and overwrite their folder; write errors propagate.
The CSV round trips check that positional (headerless) and headed CSV
readers give back what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideml.operators.scaler import feature_deviations, scale_factors
from wideml.plans.conn_holdout import typed_records
from wideml.plans.survey_models import typed_rows
from wideml.plans.tables import CONN_RECORDS, table_path
from wideml.session import scratch_path
from wideml.sources import connections as conn
from wideml.sources import survey as sv

PREVIEW_ROWS = 20


def write_report(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one headed CSV part file."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def conn_records_typed(spark: SparkSession, tables: str) -> DataFrame:
    return typed_records(spark, tables)


def conn_records_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    raw = conn.read_conn_records(spark, table_path(tables, CONN_RECORDS))
    return conn.quarantined_connections(raw)


def conn_feature_deviations(spark: SparkSession, tables: str) -> DataFrame:
    """Sample deviation and scale factor of every connection feature."""
    return feature_deviations(typed_records(spark, tables), conn.FEATURES).orderBy("position")


def conn_scaled_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid record's features times the fitted factors, as an array."""
    typed = typed_records(spark, tables, materialize=True)
    factors = scale_factors(typed, conn.FEATURES)
    return typed.select(
        conn.KEY, "label",
        F.array(*[F.col(f) * F.lit(k) for f, k in zip(conn.FEATURES, factors)]).alias("scaled"))


def conn_preview(spark: SparkSession, tables: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` valid records with the smallest ``conn_id`` (a top-k, not a sample)."""
    return typed_records(spark, tables).orderBy(conn.KEY).limit(n)


def conn_positional_csv_round_trip(spark: SparkSession, tables: str,
                                   folder: str | None = None) -> DataFrame:
    """Write features and label as headerless CSV, read back positionally, cast features."""
    folder = folder or scratch_path(spark, "conn-positional-csv")
    typed = typed_records(spark, tables)
    typed.select(*conn.FEATURES, "label").write.mode("overwrite").csv(folder)
    text = spark.read.csv(folder)
    names = text.columns
    if len(names) != len(conn.FEATURES) + 1:
        raise ValueError(f"expected {len(conn.FEATURES) + 1} columns, read {len(names)}")
    return text.select(*[F.col(c).try_cast("double").alias(c) for c in names[:-1]],
                       F.col(names[-1]).alias(names[-1]))


def survey_header_csv_round_trip(spark: SparkSession, tables: str,
                                 folder: str | None = None) -> DataFrame:
    """Write valid survey rows with a header, read back with inferred types."""
    folder = folder or scratch_path(spark, "survey-header-csv")
    typed = typed_rows(spark, tables)
    typed.write.mode("overwrite").option("header", True).csv(folder)
    back = spark.read.option("header", True).option("inferSchema", True).csv(folder)
    fields = {f.name: f.dataType for f in back.schema.fields}
    whole = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    for c in [sv.KEY, *sv.COLUMNS]:
        if c in fields and not isinstance(fields[c], whole):
            raise ValueError(f"column {c} was inferred as {fields[c]}, not a whole number")
    if "interviewed_on" in fields and not isinstance(fields["interviewed_on"], T.DateType):
        raise ValueError(f"interviewed_on was inferred as {fields['interviewed_on']}")
    return back.select(
        F.col(sv.KEY).cast("bigint"), F.col("interviewed_on").cast("date"),
        *[F.col(c).cast("int") for c in sv.COLUMNS])
