"""Reading the blend tables and finding the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BLEND_TRAIN = "blend_train"
BLEND_TEST = "blend_test"
BLEND_CSV_LINES = "blend_csv_lines"
EDGE_BLENDS = "edge_blends"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(table_path(base, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Work tables, checkpoints and stream state go there, so that they survive the
    loss of an executor.  Only a local-mode session without the setting gets a
    fresh private folder of its own.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="blendkit-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A path under the shared folder, unique to this call; what writes there first makes it."""
    return f"{shared_dir(spark)}/blendkit/{name}-{uuid.uuid4().hex[:12]}"


def published_dir(spark: SparkSession, folder: str, name: str) -> str:
    """Where the jobs over one table folder keep what they publish under ``name``, at every run."""
    return f"{shared_dir(spark)}/blendkit/published/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:16]}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder if it is unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/blendkit/rdd-checkpoints")
