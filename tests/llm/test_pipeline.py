"""Stages of the corpus pipeline on small tables."""

import os

import pytest

import corpus_pipeline

CLASHING = ("secrets", "score", "lang_pred", "n_words", "n_removed", "others", "block", "piece", "part", "rank")


def test_one_row_of_each_group_of_copies_stays(spark, prose):
    first, second, third = (text for _, text in prose[:3])
    # Made-up rows: copies with and without an id, rows that occur twice, and one id with two texts.
    rows = [(None, first), (7, first), (5, first), (5, first), (None, second), (None, second), (5, third), (None, None), (8, ""), (8, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id BIGINT, text STRING, row STRING").repartition(4)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(5, first), (None, second), (5, third), (None, None), (8, ""), (8, "")], key=str)


@pytest.fixture(scope="module")
def clashing(spark, prose):
    """Texts with columns that are called like those the stages work with; the passwords are made up."""
    rows = [(i, t if i % 9 else f"{t} password=abc{i}defgh", "xx", *[f"{c}{i}" for c in CLASHING]) for i, t in prose]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, " + ", ".join(f"{c} STRING" for c in CLASHING)).repartition(3)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_of_any_name(spark, clashing, name, stage):
    out = stage(spark, clashing, "")
    assert out.columns == clashing.columns
    rows = out.collect()
    assert rows
    assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHING)
    if name == "secrets":
        assert len(rows) == clashing.count() and not any("password=" in (r["text"] or "") for r in rows)


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT").write.parquet(str(tmp_path / "documents.parquet"))
    assert "TOKENIZER_DIR" in os.environ
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.count() == 0 and {"doc_id", "sequence_id", "offset"} <= set(out.columns)
