"""Exact search and URL verdicts against plain computations."""

import numpy as np

from blendkit.llm.urls import Rule, judge_urls
from blendkit.llm.vectors import scaled, top_products


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 8)).round(2)
    vectors[100:400] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [float("nan")] * 8), (9002, [None] * 8)]
    table = scaled(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>"))
    got = {tuple(r) for r in top_products(table, table.where("vec_id % 50 = 0"), 5, shard_rows=700).collect()}
    whole, want = np.floor(vectors * 256).astype(int), set()
    for q in range(0, 3000, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]
        want |= {(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)}
    assert got == want


def test_longest_rule_wins_and_the_model_decides_the_rest(spark):
    rules = (Rule("block", "bad"), Rule("allow", "fine.bad", "/en/"), Rule("allow", "good"))
    urls = [f"http://casino{i}.bad/win-money/{i}" for i in range(200)] + [f"https://library{i}.good/books/{i}" for i in range(200)]
    odd = ["https://A.Fine.BAD/en/x?y", "http://fine.bad/english", "http://casino.other/win-money/3", "https://library.other/books/9", None, "", "no url", "http://xbad/"]
    table = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(odd + urls)], "page_id BIGINT, url STRING, score STRING")
    rows = {r["page_id"]: r for r in judge_urls(table, rules).collect()}
    assert [rows[i]["verdict"] for i in range(6)] == ["allow", "block", "block", "allow", "allow", "allow"]
    assert (rows[0]["host"], rows[0]["path"], rows[0]["rule"]) == ("a.fine.bad", "/en/x", "fine.bad/en/")
    assert (rows[6]["host"], rows[6]["path"], rows[7]["rule"], rows[8]["score"]) == ("", "", None, "kept")
    assert judge_urls(table.limit(0), rules).count() == 0
