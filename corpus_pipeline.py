"""From raw documents to packed training sequences.

Each stage takes what the one before it wrote and decides over all of it: texts without
a recognisable language go, one document of each group of near copies stays, passages
that an earlier document has are cut, secrets are masked, and the rest is packed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.llm.blocks import spare_name
from blendkit.llm.languages import UNKNOWN, fit_languages, identify
from blendkit.llm.packing import pack_documents
from blendkit.llm.passages import drop_repeats
from blendkit.llm.secrets import find_secrets, redact
from blendkit.llm.similar import similar_groups
from blendkit.sources.tables import read_table, run_dir

LEAST_LANGUAGE_SCORE = 0.3


def on_texts(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``change`` makes of doc_id and text, in the columns of ``docs``.

    Other columns come along unseen, whatever they are called.  Character counts follow
    the texts, if the table has them.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    fields = {c: f"c{i}" for i, c in enumerate(others)}
    carried = F.struct(F.lit(0).alias("row"), *[docs[f"`{c}`"].alias(f) for c, f in fields.items()])
    changed = change(docs.select("doc_id", "text", carried.alias("others")))
    own = {c: F.col("others")[f] for c, f in fields.items()}
    if "n_chars" in own:
        own["n_chars"] = F.when(F.col("text").isNull(), own["n_chars"]).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*[own[c].alias(c) if c in own else c for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter and texts unlike all languages of the table."""
    model = fit_languages(docs)
    return on_texts(docs, lambda texts: identify(texts, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of those that share 80% of their five-word shingles: the one with the smallest id.

    Rows are told apart by a number of their own, so those without an id are judged by their
    text, and of repeated rows one stays.  An id goes before none.  Texts without words are
    nobody's copies.
    """
    row, path = spare_name(docs, "row"), run_dir(spark, "numbered")
    docs.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)  # stored, so that the numbers stay
    numbered = spark.read.parquet(path)
    groups = similar_groups(numbered.select(F.col(row).alias("doc_id"), "text"), size=5, percent=80)
    ids = numbered.select(F.col(row), F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", F.col(row).alias("number")).alias("rank"))
    kept = groups.select(F.col("doc_id").alias(row), "component_id").join(ids, row).groupBy("component_id").agg(F.min("rank").alias("rank"))
    return numbered.join(kept.select(F.col("rank.number").alias(row)), row, "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 13 words or more that a document with a smaller id has."""
    return on_texts(docs, drop_repeats)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks passwords, keys and tokens."""
    return on_texts(docs, lambda texts: redact(find_secrets(texts)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each returns; the last one's table."""
    base, docs = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
