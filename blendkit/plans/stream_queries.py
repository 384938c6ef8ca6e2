"""Streaming jobs run over the given tables until everything has arrived.

Each call takes a fresh output and checkpoint folder under the shared folder and
runs the stream with an ``availableNow`` trigger, then reads the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blendkit.plans.linear_queries import LINEAR_MODEL, published_predictor
from blendkit.sources.tables import BLEND_CSV_LINES, BLEND_TRAIN, published_dir, run_dir, table_path
from blendkit.streaming import jobs


def stream_missing_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing-value counts per column maintained over a stream of training rows."""
    d = run_dir(spark, "stream-missing")
    jobs.missing_counts_stream(spark, table_path(sf_dir, BLEND_TRAIN), f"{d}/out", f"{d}/checkpoint")
    return jobs.read_missing_counts(spark, f"{d}/out")


def stream_fraction_sum_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fraction-sum audit maintained over a stream of training rows."""
    d = run_dir(spark, "stream-fraction-sum")
    jobs.fraction_sum_stream(spark, table_path(sf_dir, BLEND_TRAIN), f"{d}/out", f"{d}/checkpoint")
    return jobs.read_fraction_sum(spark, f"{d}/out")


def stream_ingest_train_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training CSV files ingested as they arrive, with the batch job's parsing."""
    d = run_dir(spark, "stream-ingest")
    jobs.ingest_train_stream(spark, table_path(sf_dir, BLEND_CSV_LINES), f"{d}/out", f"{d}/checkpoint")
    return jobs.read_ingested(spark, f"{d}/out")


def stream_score_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predictions for the scoring CSV files, made as they arrive with the published linear model."""
    published_predictor(spark, sf_dir)
    d = run_dir(spark, "stream-score-csv")
    jobs.score_csv_stream(spark, published_dir(spark, sf_dir, LINEAR_MODEL), table_path(sf_dir, BLEND_CSV_LINES), f"{d}/out", f"{d}/checkpoint")
    return jobs.read_scored(spark, f"{d}/out")
