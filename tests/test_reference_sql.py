"""Exact queries against their reference SQL, run by DuckDB on the same tables."""

import math

import duckdb
import pytest

from wideml.plans import conn_holdout, conn_sql, survey_models, survey_sql

CASES = [
    ("conn_records_typed", conn_holdout.typed_records, conn_sql.CONN_TYPED_RECORDS_SQL),
    ("conn_label_index", conn_holdout.label_index_table, conn_sql.CONN_LABEL_INDEX_SQL),
    ("conn_naive_bayes_predictions", conn_holdout.naive_bayes_predictions,
     conn_sql.CONN_NAIVE_BAYES_PREDICTIONS_SQL),
    ("survey_typed", survey_models.typed_rows, survey_sql.SURVEY_TYPED_SQL),
    ("survey_quarantine", survey_models.quarantine_rows, survey_sql.SURVEY_QUARANTINE_SQL),
    ("survey_fold_assignment", survey_models.fold_assignment, survey_sql.SURVEY_FOLD_ASSIGNMENT_SQL),
    ("survey_target_prevalence", survey_models.target_prevalence,
     survey_sql.SURVEY_TARGET_PREVALENCE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ["conn_records", "survey_responses", "survey_items", "study_seeds", "attack_types"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables, duck, name, query, sql):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = duck.sql(sql)
    got = query(spark, tables)
    assert got.columns == expected.columns
    assert _rows(got.collect()) == _rows(expected.fetchall())
