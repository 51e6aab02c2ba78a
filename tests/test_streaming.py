import datetime as dt
import os
import tempfile
import time

import pytest

from wideml.sources import connections as conn
from wideml.streaming.conn_stream import TYPED_SCHEMA, host_window_counts, hourly_class_counts, validate_stream

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _row(conn_id, received_min, label="normal", duration="1"):
    values = {f: "0" for f in conn.FEATURES}
    values["duration"] = duration
    return (conn_id, 7, T0, T0 + dt.timedelta(minutes=received_min),
            *[values[f] for f in conn.FEATURES], label)


def test_stream_drops_late_repeats_and_restarts_exactly_once(spark):
    base = tempfile.mkdtemp(prefix="wideml-stream-")
    source = os.path.join(base, "source")
    typed_sink, quarantine_sink, ckpt = (os.path.join(base, p) for p in ("t", "q", "c"))

    def drop(name, rows):
        spark.createDataFrame(rows, conn.RAW_SCHEMA).coalesce(1).write.parquet(
            os.path.join(source, name))

    # Made-up deliveries arriving in three files.
    drop("f1", [_row(1, 1), _row(2, 1, duration="x")])
    drop("f2", [_row(3, 2), _row(1, 90)])  # id 1 repeats much later
    validate_stream(spark, os.path.join(source, "*"), typed_sink, quarantine_sink, ckpt,
                    max_files_per_trigger=1)
    drop("f3", [_row(4, 3), _row(3, 200)])
    validate_stream(spark, os.path.join(source, "*"), typed_sink, quarantine_sink, ckpt,
                    max_files_per_trigger=1)  # restart from saved progress
    typed = spark.read.schema(TYPED_SCHEMA).parquet(typed_sink).collect()
    ids = sorted(r["conn_id"] for r in typed)
    assert ids == [1, 3, 4]
    first = {r["conn_id"]: r["received_ts"] for r in typed}
    assert first[1] == T0 + dt.timedelta(minutes=1)
    assert [r["conn_id"] for r in spark.read.parquet(quarantine_sink).collect()] == [2]


def _contents(spark, typed_sink, quarantine_sink):
    return (sorted(map(str, spark.read.schema(TYPED_SCHEMA).parquet(typed_sink).select(*conn.TYPED_COLUMNS).collect())),
            sorted(map(str, spark.read.parquet(quarantine_sink).select(*conn.QUARANTINE_COLUMNS).collect())))


def test_sinks_equal_the_batch_tables_in_any_order_of_arrival(spark, tables, tmp_path):
    raw = conn.read_conn_records(spark, f"{tables}/conn_records.parquet").persist()
    expected = (sorted(map(str, conn.typed_connections(raw).collect())), sorted(map(str, conn.quarantined_connections(raw).collect())))
    # Later deliveries come first, so that every repeated connection has to be corrected.
    late = raw.exceptAll(conn.kept_deliveries(raw))
    assert late.count() > 0
    for k, part in enumerate((late, conn.kept_deliveries(raw))):
        part.coalesce(1).write.parquet(f"{tmp_path}/source/f{k}")
        validate_stream(spark, f"{tmp_path}/source/*", f"{tmp_path}/typed", f"{tmp_path}/quarantine", f"{tmp_path}/progress", max_files_per_trigger=1)
    assert _contents(spark, f"{tmp_path}/typed", f"{tmp_path}/quarantine") == expected


def test_a_stream_that_stops_midway_goes_on_in_a_new_session(spark, tmp_path, monkeypatch):
    # Made-up deliveries in three files; the second batch fails after it has written its rows.
    for k, rows in enumerate(([_row(1, 5), _row(2, 1)], [_row(1, 3), _row(3, 1, label=" ")], [_row(1, 4), _row(4, 1)])):
        spark.createDataFrame(rows, conn.RAW_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/source/f{k}")
        time.sleep(1.1)  # files are taken in the order of their times
    where = (f"{tmp_path}/source/*", f"{tmp_path}/typed", f"{tmp_path}/quarantine", f"{tmp_path}/progress")
    kept, calls = conn.kept_deliveries, []

    def failing(batch):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return kept(batch)

    monkeypatch.setattr(conn, "kept_deliveries", failing)
    with pytest.raises(Exception, match="stopped for the test"):
        validate_stream(spark, *where, max_files_per_trigger=1)
    monkeypatch.undo()
    assert not os.path.exists(f"{tmp_path}/typed")
    validate_stream(spark.newSession(), *where, max_files_per_trigger=1)
    typed = {r.conn_id: r.received_ts for r in spark.read.schema(TYPED_SCHEMA).parquet(where[1]).collect()}
    assert typed == {1: T0 + dt.timedelta(minutes=3), 2: T0 + dt.timedelta(minutes=1), 4: T0 + dt.timedelta(minutes=1)}
    assert [r.conn_id for r in spark.read.parquet(where[2]).collect()] == [3]


def test_window_counts_by_hand(spark):
    # Made-up records: two hours, two hosts, one attack.
    rows = [(1, 7, T0, "normal"), (2, 7, T0 + dt.timedelta(minutes=9), "flood"), (3, 7, T0 + dt.timedelta(minutes=10), "normal"),
            (4, 8, T0 + dt.timedelta(minutes=60), "normal")]
    df = spark.createDataFrame(rows, "conn_id long, src_host long, event_ts timestamp, label string")
    hours = {(r.window_start, r.label, r.records) for r in hourly_class_counts(df).collect()}
    assert hours == {(T0, "normal", 2), (T0, "flood", 1), (T0 + dt.timedelta(hours=1), "normal", 1)}
    hosts = {(r.src_host, r.window_start, r.records, r.attack_records, r.attack_share) for r in host_window_counts(df).collect()}
    assert hosts == {(7, T0, 2, 1, 0.5), (7, T0 + dt.timedelta(minutes=10), 1, 0, 0.0), (8, T0 + dt.timedelta(hours=1), 1, 0, 0.0)}
