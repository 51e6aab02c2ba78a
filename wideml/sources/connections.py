"""Connection records: read, keep one delivery per connection, validate.

Raw records carry 41 features as text plus a free-text class label. A record
may be delivered more than once; the delivery with the earliest
``received_ts`` is kept (ties: the smaller raw label, then the smaller feature
texts in column order, nulls first). A kept record is valid when every feature
cell parses strictly (see :mod:`wideml.functions.parse`) and its label,
trimmed and lower-cased, is not empty. Invalid kept records go to a
quarantine table naming the first failing column and its raw text.

Scale: keeping one delivery is one shuffle keyed by ``conn_id`` (a
near-unique key, so a flooding source host does not create a hot partition)
and a sort within partitions, with the features of a record as one array.
Valid records are parsed in Arrow batches, each distinct text of a batch once;
only the others go through SQL expressions that tell what is wrong with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideml.functions.parse import parsed_numbers, parsed_stripped_sql, strip_blanks_sql

# The 41 connection features, in table order (their column names in the raw table).
FEATURES = [
    "duration", "protocol", "service", "conn_flag", "src_bytes", "dst_bytes",
    "land", "wrong_fragment", "urgent", "hot", "failed_logins", "logged_in",
    "compromised", "root_shell", "su_attempted", "root_ops", "file_creations",
    "shells", "access_files", "outbound_cmds", "is_host_login", "is_guest_login",
    "conn_count", "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate",
    "srv_rerror_rate", "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate",
    "dst_host_count", "dst_host_srv_count", "dst_host_same_srv_rate",
    "dst_host_diff_srv_rate", "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
]

# Most records that one task sorts, on average.
TASK_ROWS = 100_000

KEY = "conn_id"
LABEL = "label"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("conn_id", T.LongType()),
        T.StructField("src_host", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        *[T.StructField(f, T.StringType()) for f in FEATURES],
        T.StructField("label", T.StringType()),
    ]
)

TYPED_COLUMNS = ["conn_id", "src_host", "event_ts", "received_ts", *FEATURES, "label"]

# The feature texts of a record, in table order.
CELLS = "_cells"

QUARANTINE_COLUMNS = ["conn_id", "received_ts", "reason", "bad_column", "bad_value"]


def read_conn_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw connection records with their declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def clean_label(c: Column) -> Column:
    """Trim surrounding white space and lower-case; empty text becomes null."""
    text = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(F.length(text) > 0, text)


# clean_label as SQL text over the raw ``label`` column.
CLEAN_LABEL_SQL = (
    "CASE WHEN length(lower(regexp_replace(label, '^\\\\s+|\\\\s+$', ''))) > 0 "
    "THEN lower(regexp_replace(label, '^\\\\s+|\\\\s+$', '')) END"
)


def kept_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``conn_id``: its earliest delivery, raw text unchanged.

    A ``row_number`` window keyed by ``conn_id`` and ordered by the
    tie-break columns (ascending, nulls first) keeps the first delivery:
    one shuffle on a near-unique key and one sort, and Spark's window group
    limit drops later deliveries before the shuffle where it can. A table too
    large for one task a core gets partitions of its own number, which adaptive
    execution doesn't merge, so that the sort of one task doesn't grow with the table.
    Arrays compare cell by cell, nulls first.
    """
    parts = -(-raw.count() // TASK_ROWS)
    rows = _packed(raw)
    if parts > raw.sparkSession.sparkContext.defaultParallelism:
        rows = rows.repartition(parts, KEY)
    order = Window.partitionBy(KEY).orderBy(
        *[F.asc_nulls_first(c) for c in ("received_ts", LABEL, CELLS, "src_host", "event_ts")]
    )
    kept = rows.withColumn("_delivery", F.row_number().over(order)).filter(F.col("_delivery") == 1)
    return _unpacked(kept)


def _packed(raw: DataFrame) -> DataFrame:
    return raw.select(*TYPED_COLUMNS[:4], F.array(*FEATURES).alias(CELLS), LABEL)


def _unpacked(rows: DataFrame) -> DataFrame:
    return rows.select(*TYPED_COLUMNS[:4], *[F.col(CELLS)[j].alias(f) for j, f in enumerate(FEATURES)], LABEL)


def typed_from_kept(kept: DataFrame) -> DataFrame:
    """The valid ones of :func:`kept_deliveries`: typed features and a clean label."""
    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = parsed_numbers(batch.column(CELLS).flatten()).reshape(-1, len(FEATURES))
            valid = ~np.isnan(numbers).any(axis=1)
            others = batch.drop_columns(CELLS).filter(pa.array(valid))
            features = np.ascontiguousarray(numbers[valid].T)
            yield pa.RecordBatch.from_arrays([*others.columns[:4], *map(pa.array, features), others.column(LABEL)], TYPED_COLUMNS)

    rows = _packed(kept).withColumn(LABEL, F.expr(CLEAN_LABEL_SQL)).where(F.col(LABEL).isNotNull())
    schema = T.StructType([T.StructField(f.name, T.DoubleType()) if f.name in FEATURES else f for f in RAW_SCHEMA])
    return rows.mapInArrow(typed, schema)


def quarantine_from_kept(kept: DataFrame) -> DataFrame:
    """The invalid ones of :func:`kept_deliveries`, each with its first failure."""
    def failing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad = np.isnan(parsed_numbers(batch.column(CELLS).flatten()).reshape(-1, len(FEATURES))).any(axis=1)
            unlabelled = batch.column("_unlabelled").to_numpy(zero_copy_only=False)
            yield batch.drop_columns("_unlabelled").filter(pa.array(bad | unlabelled))

    rows = _packed(kept)
    found = rows.withColumn("_unlabelled", F.expr(CLEAN_LABEL_SQL).isNull()).mapInArrow(failing, rows.schema)
    return quarantine_from_validated(validated(_unpacked(found)))


def validated(kept: DataFrame) -> DataFrame:
    """Add parsed features, the cleaned label and the first failure, if any.

    Columns: key, times and the raw label, ``raw_<feature>`` texts, parsed
    doubles under the feature names (null when invalid), ``clean_label``
    and the flat validity flag ``is_valid``.
    """
    # Stage 1 strips every cell once, stage 2 parses the stripped text.
    # Validity is a flat conjunction of null checks; the first failure is
    # only worked out for quarantined rows, so the filters stay simple. The
    # expressions are written as SQL text: one call per column to build.
    stripped = kept.selectExpr(
        KEY, "src_host", "event_ts", "received_ts", LABEL,
        *[f"`{f}` AS raw_{f}" for f in FEATURES],
        *[f"{strip_blanks_sql(f'`{f}`')} AS txt_{f}" for f in FEATURES],
    )
    valid = " AND ".join([f"`{f}` IS NOT NULL" for f in FEATURES] + ["clean_label IS NOT NULL"])
    parsed = stripped.selectExpr(
        KEY, "src_host", "event_ts", "received_ts", LABEL,
        *[f"raw_{f}" for f in FEATURES],
        *[f"{parsed_stripped_sql(f'txt_{f}')} AS `{f}`" for f in FEATURES],
        f"{CLEAN_LABEL_SQL} AS clean_label",
    )
    # The always-true nondeterministic term keeps the optimizer from pushing
    # filters on ``is_valid`` below the parse, which would inline and run
    # every parse twice (once in the filter, once in the projection).
    return parsed.selectExpr("*", f"({valid}) AND spark_partition_id() >= 0 AS is_valid")


def unlabelled_from_validated(checked: DataFrame) -> DataFrame:
    """Records whose features all parse but that have no label."""
    parsed = " AND ".join(f"`{f}` IS NOT NULL" for f in FEATURES)
    # ``is_valid`` stands first, as in the filter above, to keep the parse from running twice.
    return checked.filter(f"NOT is_valid AND clean_label IS NULL AND {parsed}").select(*TYPED_COLUMNS[:4], *FEATURES)


def quarantine_from_validated(checked: DataFrame) -> DataFrame:
    """Describe the first failure of each invalid record (features first)."""
    bad_feature = None
    bad_text = None
    for f in FEATURES:
        cond = F.col(f).isNull()
        bad_feature = (F.when(cond, F.lit(f)) if bad_feature is None
                       else bad_feature.when(cond, F.lit(f)))
        bad_text = (F.when(cond, F.col(f"raw_{f}")) if bad_text is None
                    else bad_text.when(cond, F.col(f"raw_{f}")))
    described = checked.filter(~F.col("is_valid")).select(
        KEY, "received_ts", LABEL, bad_feature.alias("_bad_feature"), bad_text.alias("_bad_text"))
    feature_failed = F.col("_bad_feature").isNotNull()
    return described.select(
        KEY,
        "received_ts",
        F.when(feature_failed, F.lit("bad_feature")).otherwise(F.lit("bad_label")).alias("reason"),
        F.when(feature_failed, F.col("_bad_feature")).otherwise(F.lit("label")).alias("bad_column"),
        F.when(feature_failed, F.col("_bad_text")).otherwise(F.col(LABEL)).alias("bad_value"),
    )


def typed_connections(raw: DataFrame) -> DataFrame:
    """Valid kept records: typed features and a clean label, one per ``conn_id``."""
    return typed_from_kept(kept_deliveries(raw))


def quarantined_connections(raw: DataFrame) -> DataFrame:
    """Kept records that fail validation, with the first failing column."""
    return quarantine_from_kept(kept_deliveries(raw))
