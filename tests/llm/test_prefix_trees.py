"""The tree of shared openings against a plain dictionary of all openings."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from blendkit.llm.prefix_trees import find_close, least_excesses, prefix_tree


def openings(conversations):
    """Rows that :func:`prefix_tree` should give for {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, m in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(m) - 1) * words
    return sorted(
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(node)).encode()).hexdigest()) for node, m in members.items())


def in_order(rows):
    return sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("shard_turns", [7, 60, 100_000])
def test_trees_over_any_number_of_shards(spark, shard_turns):
    draw = random.Random(shard_turns)
    texts = ["", "hello", "hello there ", "é\n漢 字", "a b c d"]  # made-up chat turns
    talks = {}
    for c in range(150):
        old = talks.get(draw.randrange(c)) if c and draw.random() < 0.7 else []
        talks[c] = (old or [])[:draw.randint(0, 9)] + [(draw.choice(["user", "assistant"]), draw.choice(texts)) for _ in range(draw.randint(0, 3))]
    talks |= {c: [("user", "hello")] * 3 for c in range(200, 260)} | {c: [("user", "hello")] * 12 for c in range(300, 306)} | {400: []}
    rows = [(c, i, role, text or None, 1) for c, turns in talks.items() for i, (role, text) in enumerate(turns)] + [(None, 1, "user", "x", 1)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING, depth INT")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id BIGINT")
    assert in_order(prefix_tree(turns, ids, shard_turns).collect()) == openings(talks)


def test_empty_and_odd_tables(spark):
    kind = "conv_id BIGINT, turn INT, role STRING, text STRING"
    assert prefix_tree(spark.createDataFrame([], kind)).count() == 0
    rows = [(5, None, None, None), (5, 1, "user", "a b"), (5, 1, "user", "a b")]  # a made-up chat with a repeated turn
    assert in_order(prefix_tree(spark.createDataFrame(rows, kind)).collect()) == openings({5: [("", ""), ("user", "a b"), ("user", "a b")]})


def test_closing_parentheses():
    draw = random.Random(1)
    steps, depth = [1], 1
    while depth:
        step = 1 if len(steps) < 3000 and draw.random() < 0.5 + (depth < 5) * 0.3 else -1
        steps.append(step)
        depth += step
    stack, want = [], {}
    for i, s in enumerate(steps):
        if s > 0:
            stack.append(i)
        else:
            want[stack.pop()] = i
    opens = np.flatnonzero(np.array(steps) > 0)
    assert dict(zip(opens.tolist(), find_close(least_excesses(np.cumsum(steps)), opens).tolist())) == want
