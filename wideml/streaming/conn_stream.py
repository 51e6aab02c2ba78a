"""Structured Streaming over connection records.

``validate_stream`` reads raw records as they arrive. Each micro-batch appends
the earliest delivery of each of its connections to a log, in a folder of its
own that a replay after a restart replaces, so nothing is lost or written
twice. A batch never reads what earlier ones wrote. Once the source is drained,
the log is settled: of all deliveries of a connection the earliest counts,
whatever order they came in, and valid and invalid records go to their sinks.

Window counts and scoring read the valid sink as a stream (a bronze/silver
chain): counts are stateful aggregations without a watermark, so late
records still update their own window; scoring joins the stream with a
broadcast naive Bayes model fitted once on the first week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideml.operators.label_index import class_names, label_index, with_class_index
from wideml.operators.naive_bayes import fit_naive_bayes, predict_naive_bayes
from wideml.plans.conn_holdout import typed_records
from wideml.plans.tables import CONN_RECORDS, table_path
from wideml.session import fingerprint, scratch_path, state_path, written
from wideml.sources import connections as conn

TYPED_SCHEMA = (
    "conn_id bigint, src_host bigint, event_ts timestamp, received_ts timestamp, "
    + ", ".join(f"{f} double" for f in conn.FEATURES)
    + ", label string"
)
QUARANTINE_SCHEMA = (
    "conn_id bigint, received_ts timestamp, reason string, bad_column string, bad_value string"
)

TRAINING_CUTOFF = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _file_stream(spark: SparkSession, reader, source: str) -> DataFrame:
    """A file stream over a folder or glob, or over a single file through its folder."""
    if any(ch in source for ch in "*?["):
        return reader.parquet(source)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(source)
    return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def _last_batch(spark: SparkSession, log: str) -> int | None:
    """The newest batch in the log."""
    return spark.read.schema("batch int").parquet(log).agg(F.max("batch")).first()[0] if _exists(spark, log) else None


def _settle(spark: SparkSession, log: str, typed_sink: str, quarantine_sink: str) -> None:
    """Write both sinks from the log, unless they already hold all of it."""
    settled = f"{log}-settled/batch={_last_batch(spark, log)}"
    if _exists(spark, settled):
        return
    deliveries = spark.read.schema(conn.RAW_SCHEMA).parquet(log) if _exists(spark, log) else spark.createDataFrame([], conn.RAW_SCHEMA)
    # Written as compact raw text: parsed rows with their texts would fill memory and spill.
    kept = written(conn.kept_deliveries(deliveries), "kept")
    conn.typed_from_kept(kept).write.mode("overwrite").parquet(typed_sink)
    conn.quarantine_from_kept(kept).write.mode("overwrite").parquet(quarantine_sink)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(settled)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def validate_stream(spark: SparkSession, source: str, typed_sink: str, quarantine_sink: str,
                    checkpoint: str, max_files_per_trigger: int | None = None):
    """Run the validating stream until the source is drained, then settle the sinks.

    Progress is kept in ``checkpoint`` and the log beside it. A later call with
    the same folders goes on from there, also after a stop at any point.
    """
    log = f"{checkpoint}-deliveries"
    reader = spark.readStream.schema(conn.RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        conn.kept_deliveries(batch).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    query = (_file_stream(spark, reader, source).writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    _settle(spark, log, typed_sink, quarantine_sink)
    return query


def _folders(base: str) -> dict[str, str]:
    return {"base": base, "typed": f"{base}/typed", "quarantine": f"{base}/quarantine",
            "checkpoint": f"{base}/checkpoint"}


def _validated_sinks(spark: SparkSession, tables: str) -> dict[str, str]:
    """Stream the records of ``tables``; an interrupted run over the same files is continued."""
    source = table_path(tables, CONN_RECORDS)
    folders = _folders(state_path(spark, f"conn-stream-{fingerprint(spark, [source])}"))
    validate_stream(spark, source, folders["typed"], folders["quarantine"], folders["checkpoint"])
    return folders


def stream_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Final content of the valid sink after streaming every record."""
    folders = _validated_sinks(spark, tables)
    return spark.read.schema(TYPED_SCHEMA).parquet(folders["typed"]).select(*conn.TYPED_COLUMNS)


def stream_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    folders = _validated_sinks(spark, tables)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(folders["quarantine"]).select(
        *conn.QUARANTINE_COLUMNS)


def _aggregate_stream(spark: SparkSession, typed_sink: str, aggregate, name: str) -> DataFrame:
    """Run a stateful aggregation over the valid sink; return its final table."""
    folders = _folders(scratch_path(spark, name))
    out = f"{folders['base']}/result"
    source = spark.readStream.schema(TYPED_SCHEMA).parquet(typed_sink)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (aggregate(source).writeStream.outputMode("complete").foreachBatch(write_batch)
             .option("checkpointLocation", folders["checkpoint"])
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


def hourly_class_counts(typed: DataFrame) -> DataFrame:
    w = F.window("event_ts", "1 hour")
    return typed.groupBy(w.alias("w"), "label").agg(F.count(F.lit(1)).alias("records")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "label", "records")


def host_window_counts(typed: DataFrame) -> DataFrame:
    w = F.window("event_ts", "10 minutes")
    attack = F.when(F.col("label") != "normal", 1).otherwise(0)
    return typed.groupBy("src_host", w.alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(attack).alias("attack_records")
    ).select("src_host", F.col("w.start").alias("window_start"), "records",
             F.col("attack_records").cast("bigint"),
             (F.col("attack_records") / F.col("records")).alias("attack_share"))


def stream_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly event-time counts per class, late records included."""
    folders = _validated_sinks(spark, tables)
    return _aggregate_stream(spark, folders["typed"], hourly_class_counts, "conn-hourly")


def stream_host_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Ten-minute counts and attack share per source host."""
    folders = _validated_sinks(spark, tables)
    return _aggregate_stream(spark, folders["typed"], host_window_counts, "conn-hosts")


def stream_scoring(spark: SparkSession, tables: str,
                   cutoff: dt.datetime = TRAINING_CUTOFF) -> DataFrame:
    """Score records from the cutoff on with naive Bayes fitted on the week before."""
    training = typed_records(spark, tables).filter(F.col("event_ts") < F.lit(cutoff))
    classes = class_names(label_index(training))
    model = fit_naive_bayes(
        with_class_index(training, classes).withColumn("_m", F.lit(0)),
        ["_m"], "class_index", conn.FEATURES, len(classes))
    names = F.array(*[F.lit(c) for c in classes])
    folders = _validated_sinks(spark, tables)
    scored_folders = _folders(scratch_path(spark, "conn-scoring"))
    source = spark.readStream.schema(TYPED_SCHEMA).parquet(folders["typed"])
    scored = predict_naive_bayes(
        source.filter(F.col("event_ts") >= F.lit(cutoff)).withColumn("_m", F.lit(0)), model
    ).select(conn.KEY, "event_ts", "label",
             F.element_at(names, F.col("nb_prediction") + 1).alias("prediction"))
    query = (scored.writeStream.format("parquet").outputMode("append")
             .option("path", scored_folders["typed"])
             .option("checkpointLocation", scored_folders["checkpoint"])
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("conn_id bigint, event_ts timestamp, label string, "
                             "prediction string").parquet(scored_folders["typed"])
