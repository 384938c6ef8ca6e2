"""Batch ingest of the delivered CSV files into typed training and scoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blendkit.schema import DEFAULT as S
from blendkit.sources.csv_lines import long_values, parse_test_lines, parse_train_lines
from blendkit.sources.tables import BLEND_CSV_LINES, read_table, run_dir


def ingest_train_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed training rows from ``train_*.csv`` lines, long form: 65 values per good line."""
    parsed = parse_train_lines(read_table(spark, sf_dir, BLEND_CSV_LINES)).write(run_dir(spark, "ingest-train"))
    return long_values(parsed.good, S.input_cols + S.target_cols)


def ingest_test_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed scoring rows from ``test_*.csv`` lines, one wide row per good line."""
    return parse_test_lines(read_table(spark, sf_dir, BLEND_CSV_LINES)).write(run_dir(spark, "ingest-test")).good
