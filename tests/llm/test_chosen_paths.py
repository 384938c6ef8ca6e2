"""Near copies found by chosen paths, against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from blendkit.llm import chosen_paths
from blendkit.llm.chosen_paths import near_copies
from blendkit.llm.overlaps import joined_within
from tests.llm.conftest import WORDS


def all_pairs(rows, size=5, percent=85):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    head = {i: i for i in sets}

    def top(i):
        while head[i] != i:
            i = head[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            same = len(sets[a] & sets[b])
            if same and 100 * same >= percent * (len(sets[a]) + len(sets[b]) - same):
                x, y = sorted((top(a), top(b)))
                head[y] = x
    return {i: (i, len(sets[i]), top(i), top(i) == i) for i in sets}


def test_equals_a_comparison_of_all_pairs(docs, prose):
    assert {r["doc_id"]: tuple(r) for r in near_copies(docs).collect()} == all_pairs(prose)


@pytest.mark.parametrize("last_level", [16, 1])
def test_large_groups_part_over_several_levels(spark, monkeypatch, last_level):
    monkeypatch.setattr(chosen_paths, "SMALL_NODE", 16)
    monkeypatch.setattr(chosen_paths, "LAST_LEVEL", last_level)
    draw = random.Random(9)
    base = [[draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(120)] for _ in range(2)]
    rows = []
    for i in range(400):  # made-up copies with more or fewer words changed, around the threshold
        copy = list(base[i % 2])
        for _ in range(draw.randint(0, 9)):
            copy[draw.randrange(len(copy))] = f"own{i}"
        rows.append((i, " ".join(copy)))
    found = {r["doc_id"]: tuple(r) for r in near_copies(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    want = all_pairs(rows)
    assert 10 < len({w[2] for w in want.values()}) < 390
    assert found == want


def test_odd_rows(spark, docs):
    text = "one two three four five six seven"
    rows = [(1, text), (2, text.upper()), (2, text), (None, text), (None, None), (3, None), (4, " ")]
    found = near_copies(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (None, 3, None, True),
                                                                  (None, 0, None, True), (3, 0, 3, True), (4, 0, 4, True)]))
    assert near_copies(docs.limit(0)).count() == 0


def test_sets_are_joined_over_others():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 5, 10, 300, 15)]
    a, b = joined_within(np.array([7, 3, 9, 1, 8]), sets, 85)
    assert dict(zip(a.tolist(), b.tolist())) == {7: 3, 9: 3, 8: 3}
