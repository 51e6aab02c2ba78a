import os

import pytest
from wideml.session import by_key, state_path
from wideml.streaming import conn_stream


def test_saved_progress_lies_outside_the_session_folder(spark):
    assert state_path(spark, "sweep") == f"{spark.conf.get('spark.checkpoint.dir')}/sweep"


def test_partitions_depend_on_rows_alone(spark):
    parts = [by_key(spark.range(0, 1000, 1, n), "id").rdd.glom().collect() for n in (1, 7)]
    assert parts[0] == parts[1]


def test_stream_restarts_after_a_stop_in_its_first_write(spark, tables, tmp_path):
    for sink in ("typed", "quarantine"):
        os.makedirs(tmp_path / sink / "_temporary" / "0")
    conn_stream.validate_stream(spark, f"{tables}/conn_records.parquet", f"{tmp_path}/typed", f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint")
    assert spark.read.parquet(f"{tmp_path}/typed").count() > 0
