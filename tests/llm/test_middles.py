"""Texts arranged for filling in the middle come back exactly."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from blendkit.llm.middles import arrange, document_middles, fill_in_middle, rearrange, restore_order

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, seed=42):
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or h3 % 100 >= 50 or any(s in text for s in ("<P>", "<S>", "<M>")):
        return len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_arranged_texts(spark, docs, prose):
    more = [(900 + i, t) for i, t in enumerate(["a <P> b c", "<M>", "x<S", "  ", " é\n\n漢 字\t", "a\x85b c", "<P", "P> <S M>"] * 12)]
    extra = spark.createDataFrame([(i, t, "x", None) for i, t in more], docs.schema)  # its column of another table's block numbers is null
    arranged = fill_in_middle(docs.unionByName(extra).withColumn("form", F.lit(1)))
    assert {"score", "block"} < set(arranged.columns)
    rows = restore_order(arranged).collect()
    want = {i: expected(i, t or "") for i, t in prose + more}
    assert {r["doc_id"]: (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in rows} == want
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert {r["doc_id"]: r["restored"] for r in rows} == {i: t or "" for i, t in prose + more}


def test_rows_without_ids_and_empty_tables(spark, docs):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, None)], "doc_id BIGINT, text STRING")
    found = fill_in_middle(rows, percent=100).collect()
    assert found[0] == found[1] and found[0]["form"] != "plain" and (found[2]["form"], found[2]["output"]) == ("plain", "")
    assert restore_order(fill_in_middle(docs.limit(0))).count() == 0


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_every_pair_of_cuts(form):
    text = b"<<S <P M> <"
    assert all(rearrange(arrange(text, a, b, form), form) == text for b in range(len(text) + 1) for a in range(b + 1))


def test_checksums_of_the_documents_table(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in document_middles(spark, odd_dir).collect():
        n, form, prefix, middle, output = expected(r["doc_id"], texts[r["doc_id"]])
        assert tuple(r) == (r["doc_id"], n, form, prefix, middle, sha(output), sha(texts[r["doc_id"]]))
