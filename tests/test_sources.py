import datetime as dt

from pyspark.sql import functions as F

from wideml.sources import connections as conn
from wideml.sources import survey as sv

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _raw_row(conn_id, received_min, label, **cells):
    values = {f: "0" for f in conn.FEATURES}
    values.update(cells)
    return (conn_id, 7, T0, T0 + dt.timedelta(minutes=received_min),
            *[values[f] for f in conn.FEATURES], label)


def test_keep_earliest_delivery_and_validate(spark):
    # Made-up records: repeats, padded numbers, bad cells and bad labels.
    rows = [
        _raw_row(1, 5, "normal", duration="9"),
        _raw_row(1, 1, " Normal ", duration=" 2 "),   # earliest delivery wins
        _raw_row(2, 1, "synflood", src_bytes="1,5"),  # bad feature
        _raw_row(3, 1, "   "),                         # blank label
        _raw_row(4, 1, "b", hot="NaN", land="?"),      # first bad in table order
        _raw_row(5, 1, "b"),
        _raw_row(5, 1, "a"),                           # tie on time: smaller label
    ]
    raw = spark.createDataFrame(rows, conn.RAW_SCHEMA)
    typed = {r["conn_id"]: r for r in conn.typed_connections(raw).collect()}
    assert set(typed) == {1, 5}
    assert typed[1]["label"] == "normal" and typed[1]["duration"] == 2.0
    assert typed[5]["label"] == "a"
    quarantine = {r["conn_id"]: r for r in conn.quarantined_connections(raw).collect()}
    assert (quarantine[2]["reason"], quarantine[2]["bad_column"], quarantine[2]["bad_value"]) == (
        "bad_feature", "src_bytes", "1,5")
    assert (quarantine[3]["reason"], quarantine[3]["bad_column"], quarantine[3]["bad_value"]) == (
        "bad_label", "label", "   ")
    assert quarantine[4]["bad_column"] == "land" and quarantine[4]["bad_value"] == "?"


def test_typed_and_quarantine_cover_every_connection(spark, tables):
    raw = conn.read_conn_records(spark, f"{tables}/conn_records.parquet")
    typed = conn.typed_connections(raw).select("conn_id")
    quarantine = conn.quarantined_connections(raw).select("conn_id")
    assert typed.count() == typed.distinct().count()
    assert typed.join(quarantine, "conn_id").count() == 0
    assert typed.union(quarantine).count() == raw.select("conn_id").distinct().count()


def test_survey_validation_against_codebook(spark, tables):
    codebook = sv.read_codebook(spark, f"{tables}/survey_items.parquet")
    raw = sv.read_survey_responses(spark, f"{tables}/survey_responses.parquet")
    base = raw.filter(F.col("respondent_id") == raw.agg(F.min("respondent_id")).first()[0]).first()
    good = base.asDict()
    # Made-up respondents derived from a real row.
    rows = [
        {**good, "respondent_id": 1, "age_years": 30},
        {**good, "respondent_id": 2, "age_years": None},
        {**good, "respondent_id": 3, "born_abroad": 9},       # unknown code is valid
        {**good, "respondent_id": 4, "income_band": 77, "sex": 5},
        {**good, "respondent_id": 5, "anx": 2},
    ]
    df = spark.createDataFrame(rows, sv.RAW_SCHEMA)
    df = df.union(df.filter("respondent_id = 1"))  # a whole-row repeat counts once
    typed = sorted(r["respondent_id"] for r in sv.typed_survey(df, codebook).collect())
    assert typed == [1, 3]
    q = {r["respondent_id"]: r for r in sv.quarantined_survey(df, codebook).collect()}
    assert (q[2]["reason"], q[2]["bad_column"], q[2]["bad_value"]) == ("missing", "age_years", None)
    assert (q[4]["reason"], q[4]["bad_column"], q[4]["bad_value"]) == ("out_of_range", "sex", 5)
    assert (q[5]["reason"], q[5]["bad_column"]) == ("out_of_range", "anx")


def test_large_tables_are_sorted_in_more_tasks(spark, tables, monkeypatch):
    raw = conn.read_conn_records(spark, f"{tables}/conn_records.parquet")
    usual = conn.kept_deliveries(raw)
    monkeypatch.setattr(conn, "TASK_ROWS", 100)
    many = conn.kept_deliveries(raw)
    assert many.rdd.getNumPartitions() == -(-raw.count() // 100) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(str, many.collect())) == sorted(map(str, usual.collect()))


def test_no_task_sorts_many_more_records_than_allowed(spark, monkeypatch):
    """Whatever the session's shuffle partitions, which adaptive execution merges when they are small."""
    monkeypatch.setattr(conn, "TASK_ROWS", 20)
    raw = spark.createDataFrame([_raw_row(k, 1, "normal") for k in range(1000)], conn.RAW_SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        places = [r[0] for r in conn.kept_deliveries(raw).select(F.spark_partition_id()).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(places) == 1000 and max(map(places.count, set(places))) < 60
