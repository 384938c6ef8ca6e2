"""Connected components of random links, in one share and in many."""

import random

import pytest

from blendkit.llm import graphs


@pytest.mark.parametrize("share", [500_000, 40])
def test_components_of_random_links(spark, monkeypatch, share):
    monkeypatch.setattr(graphs, "SHARE", share)
    draw = random.Random(3)
    links = [(draw.randrange(500), draw.randrange(500)) for _ in range(220)] + [(i, i + 1) for i in range(600, 660)]
    least = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = graphs.components(spark.createDataFrame(links, "a BIGINT, b BIGINT").repartition(9))
    assert sorted(map(tuple, found.collect())) == sorted(least.items())
    assert graphs.components(found.limit(0).toDF("a", "b")).count() == 0
