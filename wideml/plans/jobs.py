"""Batch jobs: run an experiment on input tables and write its outputs.

Usage::

    python -m wideml.plans.jobs JOB --tables IN_FOLDER --out OUT_FOLDER

Validation jobs write Parquet tables (overwriting); experiment jobs write
one headed CSV file per report (overwriting). Write errors are raised, never
swallowed.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from wideml.plans import backtest, conn_holdout, detectors, ranking, survey_models, unlabelled
from wideml.plans.reports import write_report
from wideml.session import persisted
from wideml.sources import connections as conn
from wideml.sources import survey as sv
from wideml.plans.tables import CONN_RECORDS, SURVEY_ITEMS, SURVEY_RESPONSES, table_path


def conn_records_typed(spark: SparkSession, tables: str, out: str) -> None:
    """Write valid connection records and the quarantine as Parquet tables."""
    raw = conn.read_conn_records(spark, table_path(tables, CONN_RECORDS))
    kept = conn.kept_deliveries(raw)
    with persisted(kept):
        conn.typed_from_kept(kept).write.mode("overwrite").parquet(f"{out}/conn_records_typed")
        conn.quarantine_from_kept(kept).write.mode("overwrite").parquet(
            f"{out}/conn_records_quarantine")


def survey_typed(spark: SparkSession, tables: str, out: str) -> None:
    """Write valid survey rows and the quarantine as Parquet tables."""
    codebook = sv.read_codebook(spark, table_path(tables, SURVEY_ITEMS))
    raw = sv.read_survey_responses(spark, table_path(tables, SURVEY_RESPONSES))
    sv.typed_survey(raw, codebook).write.mode("overwrite").parquet(f"{out}/survey_typed")
    sv.quarantined_survey(raw, codebook).write.mode("overwrite").parquet(f"{out}/survey_quarantine")


def conn_unlabelled_scoring(spark: SparkSession, tables: str, out: str) -> None:
    """Save the better classifier and write the classes that it gives to unlabelled records."""
    scored = unlabelled.unlabelled_scoring(spark, tables, f"{out}/model")
    scored.write.mode("overwrite").parquet(f"{out}/conn_unlabelled_scoring")


def _holdout_job(log_fn):
    def run(spark: SparkSession, tables: str, out: str) -> None:
        start = time.time()
        log = log_fn(spark, tables)
        write_report(log, f"{out}/run_log")
        rows = conn_holdout.summarize_run_log(log, 0.0).collect()
        total = time.time() - start
        summary = spark.createDataFrame(
            [(r["split"], r["max_accuracy"], r["min_accuracy"], r["mean_accuracy"],
              r["stddev_accuracy"], total) for r in rows], conn_holdout.SUMMARY_SCHEMA)
        write_report(summary, f"{out}/summary")
    return run


def _report_job(fn):
    def run(spark: SparkSession, tables: str, out: str) -> None:
        write_report(fn(spark, tables), f"{out}/result")
    return run


JOBS = {
    "conn_records_typed": conn_records_typed,
    "survey_typed": survey_typed,
    "conn_tree_holdout": _holdout_job(conn_holdout.tree_holdout),
    "conn_logistic_holdout": _holdout_job(conn_holdout.logistic_holdout),
    "conn_scaled_logistic_holdout": _holdout_job(conn_holdout.scaled_logistic_holdout),
    "conn_naive_bayes_holdout": _holdout_job(conn_holdout.naive_bayes_holdout),
    "conn_forest_holdout": _report_job(conn_holdout.forest_holdout),
    "conn_anomaly_tree_holdout": _report_job(conn_holdout.anomaly_tree_holdout),
    "survey_model_comparison": _report_job(survey_models.model_comparison),
    "survey_scaled_model_comparison": _report_job(survey_models.scaled_model_comparison),
    "survey_naive_bayes_comparison": _report_job(survey_models.naive_bayes_comparison),
    "survey_pca_logistic_sweep": _report_job(survey_models.pca_logistic_sweep),
    "survey_ridge_sweep": _report_job(survey_models.ridge_sweep),
    "survey_lasso_sweep": _report_job(survey_models.lasso_sweep),
    "survey_sweep_resume": _report_job(survey_models.sweep_resume),
    "survey_pearson_ranking": _report_job(ranking.survey_pearson_ranking),
    "survey_pearson_ranking_wide": _report_job(ranking.survey_pearson_ranking_wide),
    "survey_chi_square_ranking": _report_job(ranking.survey_chi_square_ranking),
    "survey_feature_report": _report_job(ranking.survey_feature_report),
    "conn_unlabelled_scoring": conn_unlabelled_scoring,
    "conn_category_detectors": _report_job(detectors.category_detectors),
    "conn_weekly_backtest": _report_job(backtest.weekly_backtest),
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder of input Parquet tables")
    parser.add_argument("--out", required=True, help="folder for the outputs")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"wideml-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables, args.out.rstrip("/"))


if __name__ == "__main__":
    main()
