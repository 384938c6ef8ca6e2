"""Passages, similarity groups and language-model scores against plain computations."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from blendkit.llm import scoring
from blendkit.llm.graphs import components
from blendkit.llm.passages import drop_repeats
from blendkit.llm.similar import similar_groups

from .conftest import WORD


def lower(word):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in word)


def test_repeated_passages_are_cut_from_later_documents(docs, prose):
    got = {r["doc_id"]: r for r in drop_repeats(docs).collect()}
    first = {}
    for i, text in prose:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for j in range(len(words) - 12):
            if first.setdefault(tuple(words[j:j + 13]), i) < i:
                gone[j:j + 13] = [True] * 13
        row = got[i]
        assert (row["n_words"], row["n_removed"], row["score"], row["block"]) == (len(words), sum(gone), "x", i)
        assert WORD.findall(row["text"] or "") == [w for w, g in zip(words, gone) if not g]
        if not any(gone):
            assert row["text"] == text
    assert sum(r["n_removed"] > 0 for r in got.values()) > 20


def components_by_hand(sets, percent):
    group = {i: i for i in sets}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similar_documents_share_a_component(docs, prose, size, percent):
    sets = {}
    for i, text in prose:
        words = [lower(w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[j:j + size]) for j in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    want = components_by_hand(sets, percent)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(set(want.values())) < len(want) - 10


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(i, 1) for i in range(1, 41)}


@pytest.mark.parametrize("long_words", [0, 130])
def test_scores_are_those_of_a_normalised_backoff_model(docs, prose, long_words):
    """``long_words`` more texts are a word of a million letters each: the model is the same for large corpora."""
    docs = docs.select("doc_id", "text")
    if long_words:
        more = docs.sparkSession.range(1000, 1000 + 3 * long_words, 3, 16)
        docs = docs.unionByName(more.select(F.col("id").alias("doc_id"), F.repeat(F.lit("z"), 1_000_000).alias("text")))
        prose = prose + [(i, "z") for i in range(1000, 1000 + 3 * long_words, 3)]
    learn = {i for i, _ in prose if i % 3}
    rows = {r["doc_id"]: r for r in scoring.score_texts(docs.withColumn("learn", F.col("doc_id") % 3 != 0)).collect()}
    tokens = {i: [lower(w) for w in WORD.findall(t or "")] + [None] for i, t in prose}
    count = collections.Counter(w for i in learn for w in tokens[i])
    after = collections.defaultdict(collections.Counter)
    for i in learn:
        for a, b in zip(["start"] + tokens[i], tokens[i]):
            after[a, a == "start"][b] += 1
    total, places = sum(count.values()), sum(count.values()) + len(count) + 1
    often = collections.Counter(n for c in after.values() for n in c.values())
    factor = scoring.discounts([float(often[r]) for r in range(1, 7)])

    def known(c, word):
        return c[word] * (factor[c[word] - 1] if c[word] <= 5 else 1)

    def p(a, word):
        c, alone = after[a, a == "start"], (count[word] + 1) / places
        if not c:
            return alone
        mass, whole = sum(known(c, w) for w in c), sum(c.values())
        whole += not whole - mass > 1e-4 * whole
        if c[word]:
            return known(c, word) / whole
        return (1 - mass / whole) / (1 - sum(count[w] + 1 for w in c) / places) * alone

    assert sum(p("ka", w) for w in [*count, "unknown"]) == pytest.approx(1)
    for i, own in tokens.items():
        row = rows[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(count[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / places) for w in own))
        assert row["score"] == pytest.approx(sum(math.log10(p(a, w)) for a, w in zip(["start"] + own, own)), rel=1e-4)


def test_long_words_are_told_apart(spark):
    """Made-up words of two letters, in an order whose sums of powers are equal modulo 2**64."""
    one, two = "a", "b"
    for _ in range(12):
        one, two = one + two, two + one
    rows = spark.createDataFrame([(1, one, True), (2, one.upper(), True), (3, two, False)], "doc_id BIGINT, text STRING, learn BOOLEAN")
    known = {r["doc_id"]: (r["n_known"], r["train_tokens"]) for r in scoring.score_texts(rows).collect()}
    assert known == {1: (2, 4), 2: (2, 4), 3: (1, 4)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id BIGINT, text STRING, learn BOOLEAN")
    assert drop_repeats(none).count() == similar_groups(none).count() == scoring.score_texts(none).count() == 0
