"""Where the input tables live: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONN_RECORDS = "conn_records"
SURVEY_RESPONSES = "survey_responses"
SURVEY_ITEMS = "survey_items"
STUDY_SEEDS = "study_seeds"
ATTACK_TYPES = "attack_types"


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` inside the folder ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))
