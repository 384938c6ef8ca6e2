"""The tree of shared openings of conversations, and what storing each turn once would save.

Every distinct sequence of first turns is a node.  Conversations are sorted by their turns
and dealt in that order into shards, where the tree is a string of balanced parentheses: a
node opens before its subtree and closes behind it.  Least excesses of blocks of that string
lead to the closing parenthesis, and everything asked about a subtree is then a difference of
two running totals: conversations, leaf pairs "()" and saved words.

A subtree may go on in the next shard.  The nodes along such a border, the spine, are
known from the number of turns that the border's two conversations share.  Each shard counts
its own part of them, and the parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendkit.sources.tables import run_dir

SHARD_TURNS = 1 << 16
BROADCAST_ROWS = 1_000_000  # of three integers each
WORD = r"[^\x20\x09-\x0D]+"
NODE = "conv_id BIGINT, depth BIGINT, parent_conv_id BIGINT, n_convs BIGINT, n_children BIGINT, n_leaves BIGINT, saved_tokens BIGINT, ends_sha256 STRING"
PART = f"{NODE}, home INT, parent_home INT, shard INT, ends STRING"


def least_excesses(excess: np.ndarray) -> list[np.ndarray]:
    """Least excess of blocks of 1, 2, 4, ... places."""
    levels = [excess]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append(np.minimum.reduceat(last, np.arange(0, len(last), 2)))
    return levels


def find_close(levels: list[np.ndarray], opens: np.ndarray) -> np.ndarray:
    """For each opening place, the first one behind it with a smaller excess."""
    wanted, at, height = levels[0][opens] - 1, opens.copy(), np.zeros(len(opens), np.int64)
    climbing = np.arange(len(opens))
    for h, least in enumerate(levels):  # up, until the block to the right holds the place
        right = at[climbing] + 1
        reached = (at[climbing] % 2 == 0) & (right < len(least))
        reached &= least[np.minimum(right, len(least) - 1)] <= wanted[climbing]
        found = climbing[reached]
        at[found], height[found] = at[found] + 1, h
        climbing = climbing[~reached]
        at[climbing] //= 2
    for h in range(len(levels) - 1, 0, -1):  # down, into the left half if it holds the place
        inner = np.flatnonzero(height == h)
        left = at[inner] * 2
        at[inner] = np.where(levels[h - 1][left] <= wanted[inner], left, left + 1)
        height[inner] = h - 1
    return at


def shared_turns(keys: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it."""
    index = np.arange(len(keys)) - np.repeat(start, length)
    before = np.repeat(np.append(0, start[:-1]), length) + index
    same = index < np.repeat(np.append(0, length[:-1]), length)
    same &= (keys[np.minimum(before, len(keys) - 1)] == keys).all(axis=1)
    differs = np.append(np.flatnonzero(~same), len(keys))
    return np.minimum(differs[np.searchsorted(differs, start)], start + length) - start


def running(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values, dtype=np.int64))


def least_in_ranges(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest value from each ``first`` to each ``last``, both included."""
    out, level, width = np.empty(len(first), values.dtype), values, 1
    size = np.frexp(last - first + 1)[1] - 1
    for k in range(int(size.max()) + 1):
        mine = np.flatnonzero(size == k)
        out[mine] = np.minimum(level[first[mine]], level[last[mine] - width + 1])
        level, width = np.minimum(level[:-width], level[width:]), 2 * width
    return out


def homes(depth: np.ndarray, shard: int, joins: np.ndarray) -> np.ndarray:
    """The first shard that has the nodes of these depths on the path into ``shard``."""
    home = np.full(len(depth), shard, np.int32)
    open_ = np.arange(len(depth))
    for s in range(shard, 0, -1):
        open_ = open_[depth[open_] <= (joins[s, 0] if s == shard else joins[s].min())]
        if not len(open_):
            break
        home[open_] = s - 1
    return home


def shard_nodes(table: pa.Table, joins: np.ndarray) -> pa.Table:
    """What one shard knows of its nodes, as rows of :data:`PART`.

    ``joins`` has, for each shard, the turns that its first conversation shares with the one
    before the shard, and with the shard's own last one.
    """
    table = table.sort_by("place")
    shard, conv, n = table["shard"][0].as_py(), table["conv_id"].to_numpy(), len(table)
    path, words = (table[c].combine_chunks() for c in ("path", "words"))
    words, length = words.flatten().to_numpy(), np.asarray(words.value_lengths(), np.int64)
    keys, start = path.flatten().to_numpy().reshape(-1, 2), running(length)[:-1]
    shared = shared_turns(keys, start, length)

    # Each conversation closes what it does not share with the one before it, then opens its own turns; the root is around all.
    opened, closed = length - shared, np.append(0, length[:-1]) - shared
    closed[0] = 0
    steps = np.append(np.stack([closed, opened], axis=1).ravel(), length[-1] + 1)
    kinds = np.append(np.tile([-1, 1], n), -1)
    tree = np.append(1, np.repeat(kinds, steps)).astype(np.int32)
    excess = np.cumsum(tree, dtype=np.int32)
    opens = np.flatnonzero(tree > 0)
    closes = find_close(least_excesses(excess), opens)

    depth = excess[opens].astype(np.int64) - 1
    new = np.arange(len(keys)) - np.repeat(start, length) >= np.repeat(shared, length)
    weight = np.append(0, words[new]).astype(np.int64)
    first = np.append(0, np.repeat(np.arange(n), opened))
    closed_before = (closes + 1 - excess[closes]) // 2  # closing parentheses up to there
    last = np.repeat(np.append(np.arange(n), n) - 1, np.append(closed, length[-1] + 1))[closed_before - 1]
    after = np.arange(len(opens)) + (closes - opens + 1) // 2  # the first node behind the subtree
    by_depth = np.lexsort((opens, depth))
    width = len(tree) + 1
    above = by_depth[np.maximum(np.searchsorted((depth * width + opens)[by_depth], (depth - 1) * width + opens) - 1, 0)]

    to_next = int(joins[shard + 1, 0]) if shard + 1 < len(joins) else -1
    begun = (first == 0) & (depth <= joins[shard, 0])
    goes_on = (last == n - 1) & (depth <= to_next)
    n_convs = last - first + 1
    saved = running(n_convs * weight - np.where(begun, 0, weight))
    leaves = running((tree[opens + 1] < 0) & ~goes_on)
    conv_id = least_in_ranges(conv, first, last)
    home, spine = np.full(len(opens), shard, np.int32), begun | goes_on
    home[begun] = homes(depth[begun], shard, joins)

    end = np.cumsum(opened)  # the node that each conversation ends at
    starts = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
    ends = np.full(len(opens), "", object)
    ids = conv.astype(str)
    for a, b in zip(starts, np.append(starts[1:], n)):
        ends[end[a]] = ",".join(ids[a:b])
    digest = [None if s else hashlib.sha256(e.encode()).hexdigest() for e, s in zip(ends, spine)]
    root = depth == 0
    return pa.table({
        "conv_id": conv_id, "depth": depth, "parent_conv_id": pa.array(conv_id[above], mask=root), "n_convs": n_convs,
        "n_children": np.bincount(above[~begun & ~root], minlength=len(opens)), "n_leaves": leaves[after] - leaves[:-1], "saved_tokens": saved[after] - saved[:-1],
        "ends_sha256": pa.array(digest, pa.string()), "home": pa.array(home, mask=~spine), "parent_home": pa.array(home[above], mask=root | ~spine[above]),
        "shard": np.full(len(opens), shard, np.int32), "ends": pa.array(ends, pa.string(), mask=~spine)})


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the parts of spine nodes, which come sorted by node and shard; only one part is held at a time."""
    node, digest, some = None, None, False

    def done() -> pa.RecordBatch:
        row = [node["conv_id"], node["depth"], None, node["n_convs"], node["n_children"], node["n_leaves"], node["saved_tokens"], digest.hexdigest(), node["home"], node["parent_home"], None, None]
        kinds = [pa.int64()] * 7 + [pa.string()] + [pa.int32()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], [c.split()[0] for c in PART.split(", ")])

    for b in batches:
        for i in range(len(b)):
            part = {c: b[c][i].as_py() for c in b.schema.names}
            if node and (node["home"], node["depth"]) == (part["home"], part["depth"]):
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[c] += part[c]
            else:
                if node:
                    yield done()
                node, digest, some = part, hashlib.sha256(), False
            if part["ends"]:
                digest.update((("," if some else "") + part["ends"]).encode())
                some = True
    if node:
        yield done()


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sorted_paths(turns: DataFrame, conversations: DataFrame | None, shard_turns: int) -> DataFrame:
    """Conversations with two hashes and the word count of each turn, sorted and dealt into shards."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(text, F.lit(2), role).alias("b"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.where("conv_id is not null").select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    paths = whole.select("conv_id", F.flatten(F.transform("t", lambda t: F.array(t.a, t.b))).alias("path"), F.col("t.words").alias("words"))
    spark, base = turns.sparkSession, run_dir(turns.sparkSession, "prefix-tree")
    paths = _stored(paths, f"{base}/paths")
    total = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    dealt = paths.repartitionByRange(max(1, -(-total // shard_turns)), "path", "conv_id").sortWithinPartitions("path", "conv_id")
    return _stored(dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), f"{base}/sorted")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns of the ``turns`` (conv_id, turn, role, text).

    Turns are in the order of ``turn``, null first; among equal ones the order is fixed by what they
    hold.  Null roles and texts count as empty, rows without a conv_id are left out, and other
    columns are not read.  ``conversations`` (conv_id) may name more conversations, which have no
    turns.  Without any conversation there is no node; otherwise the root, of depth 0, has all.

    ``conv_id`` is the smallest conversation that starts with the node, ``n_convs`` their number and
    ``n_leaves`` the childless nodes in its subtree.  ``saved_tokens`` are the words that the subtree,
    with its top, would save if every node's last turn were stored once.  ``ends_sha256`` is a digest
    of the ids, in order, of the conversations that end at the node.
    """
    stored = sorted_paths(turns, conversations, shard_turns)
    spark, base = turns.sparkSession, run_dir(turns.sparkSession, "prefix-nodes")
    borders = stored.groupBy("part").agg(F.min_by("path", "place").alias("first"), F.max_by("path", "place").alias("last"))
    in_order = Window.orderBy("part")  # one row for each shard
    differs = lambda a, b: F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    turns_shared = lambda a, b: F.when(differs(a, b) > 0, F.floor((differs(a, b) - 1) / 2)).otherwise(F.size(a) / 2).cast("int")
    before = F.lag("last").over(in_order)
    joins = borders.select("part", F.when(before.isNull(), -1).otherwise(turns_shared(before, F.col("first"))).alias("before"),
                           turns_shared(F.col("first"), F.col("last")).alias("within")).orderBy("part").toArrow()
    if not len(joins):
        return spark.createDataFrame([], NODE)
    number = {part: i for i, part in enumerate(joins["part"].to_pylist())}
    joins = np.stack([joins["before"].to_numpy(), joins["within"].to_numpy()], axis=1)
    numbered = stored.join(F.broadcast(spark.createDataFrame(list(number.items()), "part INT, shard INT")), "part")
    parts = _stored(numbered.groupBy("shard").applyInArrow(lambda t: shard_nodes(t, joins), PART), f"{base}/parts")
    spine = _stored(parts.where("home is not null").repartition("home", "depth").sortWithinPartitions("home", "depth", "shard").mapInArrow(add_up, PART), f"{base}/spine")
    above = spine.select(F.col("home").alias("parent_home"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    nodes = parts.where("home is null").unionByName(spine)
    joined = nodes.join(F.broadcast(above) if spine.count() <= BROADCAST_ROWS else above, ["parent_home", "depth"], "left")
    return joined.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(*[c.split()[0] for c in NODE.split(", ")])
