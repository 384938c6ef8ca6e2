"""Structured Streaming versions of the ingest, audit and scoring jobs.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
started again at any point: sources are replayed from the offset log, running
aggregates live in the state store, and each micro-batch writes its output under
its own batch id with overwrite, so a replayed batch replaces what it wrote the
first time instead of adding to it.  ``availableNow`` processes what has arrived
and stops; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.functions import blend as B
from blendkit.operators.predictor import Predictor
from blendkit.operators.profile import _missing_expr
from blendkit.schema import DEFAULT as S
from blendkit.sources.csv_lines import long_values, parse_test_lines, parse_train_lines, read_parsed
from blendkit.sources.store import latest_version, publish_version, read_version


def _run(query, timeout_s: float | None = None) -> None:
    query.awaitTermination(timeout_s)
    if query.exception():
        raise query.exception()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isFile()


def _source(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """Parquet files arriving under ``path``; a single-file table streams from its folder."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _overwrite_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    return write


def ingest_train_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files: int | None = None, stop_after_batches: int | None = None) -> None:
    """Parse arriving CSV-line files exactly as the batch ingest; append typed rows and quarantine.

    Each arriving file holds whole CSV files, so every micro-batch has the headers
    it needs.
    """
    stream = _source(spark, source, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parse_train_lines(batch).write(f"{out}/batch={batch_id}")

    _drive(stream.writeStream.foreachBatch(handle), checkpoint, stop_after_batches)


def _drive(writer, checkpoint: str, stop_after_batches: int | None, mode: str | None = None) -> None:
    """Run until all that has arrived is processed, or stop in the middle after some batches."""
    writer = writer.option("checkpointLocation", checkpoint)
    if mode:
        writer = writer.outputMode(mode)
    if stop_after_batches is None:
        _run(writer.trigger(availableNow=True).start())
        return
    query = writer.start()
    while query.isActive and len(query.recentProgress) < stop_after_batches:
        time.sleep(0.02)
    query.stop()
    if query.exception():
        raise query.exception()


def score_csv_stream(spark: SparkSession, models: str, source: str, out: str, checkpoint: str,
                     max_files: int | None = None, stop_after_batches: int | None = None) -> None:
    """Predict the blends of arriving scoring files with the model published under ``models``.

    Lines are judged as by the batch ingest.  A batch notes the model version before it
    writes anything, and a replay of the batch uses the version noted, so a model published in
    between changes later batches only.
    """
    stream = _source(spark, source, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        noted = f"{out}/versions/{batch_id}"
        if latest_version(spark, noted) is None:
            publish_version(spark, noted, latest_version(spark, models))
        model = Predictor.load(spark, models, read_version(spark, noted, 1))
        parsed = parse_test_lines(batch).write(f"{out}/lines/batch={batch_id}")
        model.predict(parsed.good, "file", "line_no", S.key).write.mode("overwrite").parquet(f"{out}/predictions/batch={batch_id}")

    _drive(stream.writeStream.foreachBatch(handle), checkpoint, stop_after_batches)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    columns = S.input_cols + S.target_cols
    return long_values(read_parsed(spark, out, columns).good, columns)


def missing_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files: int | None = None, stop_after_batches: int | None = None) -> None:
    """Running NULL/NaN counts of every column, kept in the state store."""
    stream = _source(spark, source, max_files)
    agg = stream.agg(*[F.count_if(_missing_expr(stream, c)).alias(c) for c in stream.columns])
    _drive(agg.writeStream.foreachBatch(_overwrite_result(out)), checkpoint, stop_after_batches, "complete")


def _overwrite_result(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/current")
    return write


def read_missing_counts(spark: SparkSession, out: str) -> DataFrame:
    row = spark.read.parquet(f"{out}/current").drop("_batch")
    long = row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("missing")) for c in row.columns])))
    return long.filter(F.col("missing") > 0).orderBy(F.col("missing").desc(), "column")


def fraction_sum_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files: int | None = None, stop_after_batches: int | None = None) -> None:
    """Running count, mean, min and max of the per-row fraction sum."""
    stream = _source(spark, source, max_files)
    fs = B.fraction_sum(S)
    agg = stream.agg(F.count("*").alias("rows"), F.avg(fs).alias("mean"), F.min(fs).alias("min"), F.max(fs).alias("max"))
    _drive(agg.writeStream.foreachBatch(_overwrite_result(out)), checkpoint, stop_after_batches, "complete")


def read_fraction_sum(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/current").select("rows", "mean", "min", "max")


def score_stream(spark: SparkSession, model, source: str, out: str, checkpoint: str,
                 max_files: int | None = None, stop_after_batches: int | None = None) -> None:
    """Score arriving blends with a fitted :class:`blendkit.operators.stacking.BlendModel`.

    Scoring is row-wise with stored statistics (medians, PCA fit, models), so a
    batch's result depends only on its own rows.  Each batch writes its features and
    predictions under its batch id with overwrite; a replayed batch rewrites the
    same rows, and the offset log guarantees no row is skipped.
    """
    stream = _source(spark, source, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = model.predict(batch, work_dir=f"{out}/_work/batch={batch_id}")
        scored.write.mode("overwrite").parquet(f"{out}/predictions/batch={batch_id}")

    _drive(stream.writeStream.foreachBatch(handle), checkpoint, stop_after_batches)


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/predictions").drop("batch")
