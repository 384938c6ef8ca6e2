"""Near copies by chosen paths: trees that part documents by a few of their minwise tokens.

Each document has minwise tokens of its shingles: the smallest hash under several hash
functions.  A node of a tree picks one or two of the functions, and documents with the same
token go to the same child, so similar documents stay together and others part quickly.
A path goes on until its node is small; there, all documents are compared on their whole
sets of shingles, as one product of matrices.  Several independent trees make a missed link
unlikely: two documents just similar enough part at the roots of all trees with a
probability of 0.15 to the power of :data:`TREES`.

Large nodes are groups with much in common.  At the roots, their members are dealt into
blocks that are compared together with one document of the node, differently in each tree.  This
joins dense groups of any size in linear time, and a node that holds a single group is done.
So is a node with one group and few others: those few are compared with the whole group, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.llm.graphs import components
from blendkit.llm.overlaps import compared, light, shingle_sets, stored
from blendkit.llm.words import mix, text_slices
from blendkit.sources.tables import read_table, run_dir

TREES = 10
TOKENS = 32
SMALL_NODE = 512  # documents
FEW = 2 * SMALL_NODE  # beside a group that is joined already
NODE_SHINGLES = 500_000
LAST_LEVEL = 16
SLICE_BYTES = 1 << 20
_FACTORS = np.random.default_rng(7).integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minwise_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """One row of :data:`TOKENS` tokens for each set that is not empty."""
    flat, starts = mix(np.concatenate(sets)), np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.stack([np.minimum.reduceat(flat * f, starts) >> np.uint64(32) for f in _FACTORS], axis=1).astype(np.uint32)


def tokens_of(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set and its minwise tokens; neither for an empty set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in text_slices(whole, SLICE_BYTES):
                sets = list(shingle_sets(b["text"], size))
                full = [s for s in sets if len(s)]
                tokens = iter(minwise_tokens(full).view(np.int32)) if full else None
                digest = [np.array([mix(s).sum(dtype=np.uint64), mix(~s).sum(dtype=np.uint64)]).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [b["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digest, pa.binary()),
                     pa.array([next(tokens) if len(s) else None for s in sets], pa.list_(pa.int32()))], ["doc_id", "n_shingles", "digest", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id BIGINT, n_shingles BIGINT, digest BINARY, tokens ARRAY<INT>")


def branches(members: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """Members of the next nodes: each node picks one token, and so often a second one that similar documents keep meeting."""
    draw = lambda salt, n: F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(n)).cast("int")
    second = F.when(draw(2, percent) < 100 - percent, draw(3, TOKENS))
    picked = F.explode(F.array_distinct(F.array_compact(F.array(draw(1, TOKENS), second))))
    child = F.xxhash64("node", "at", F.get("tokens", F.col("at"))).alias("node")
    return members.withColumn("at", picked).join(heads, "doc_id").select("doc_id", "n_shingles", child)


def open_members(members: DataFrame, groups: DataFrame, path: str) -> DataFrame:
    """Those ``members`` whose node has documents of several ``groups``; ``parts`` is 0 in small nodes, else the blocks to deal the node into."""
    named = members.join(groups, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    nodes = named.groupBy("node").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.min("doc_id").alias("first"),
                                      F.min("label").alias("low"), F.max("label").alias("high"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("same"))
    small = (F.col("n") == 2) | (F.col("n") <= SMALL_NODE) & (F.col("shingles") <= NODE_SHINGLES)
    parts = F.ceil(F.greatest(F.col("n") / (SMALL_NODE // 2), F.col("shingles") / NODE_SHINGLES)).cast("int")
    # Of small nodes with the same members, one is looked at.
    alike = F.when(small, F.lit(0)).otherwise(F.col("node"))
    chosen = nodes.where("low < high").withColumn("parts", F.when(small, 0).otherwise(parts)).groupBy("n", "same", "parts", alike).agg(
        F.min("node").alias("node"), F.min("first").alias("first"))
    chosen = stored(chosen.select("node", "first", "parts"), f"{path}-nodes")
    return stored(members.select("doc_id", "node").join(light(chosen), "node"), f"{path}-members")


def _small(inside: DataFrame) -> DataFrame:
    return inside.where("parts = 0").select("node", "doc_id")


def _blocks(large: DataFrame) -> DataFrame:
    """Members of large nodes in small groups, each with the node's first document."""
    block = lambda i: F.xxhash64("node", F.lit("block"), i)
    dealt = large.select(block(F.pmod(F.xxhash64("doc_id"), "parts")).alias("node"), "doc_id")
    first = large.where("doc_id = first").select(F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i"), "node", "doc_id")
    return dealt.unionByName(first.select(block(F.col("i")).alias("node"), "doc_id")).distinct()


def _pairs_of_blocks(large: DataFrame) -> DataFrame:
    """Members of large nodes in groups for every two blocks, so that all are compared with all."""
    own = F.pmod(F.xxhash64("doc_id"), "parts")
    both = large.select("node", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i"))
    return both.select(F.xxhash64("node", F.lit("pair"), F.least("own", "i"), F.greatest("own", "i")).alias("node"), "doc_id")


def mostly_joined(large: DataFrame, groups: DataFrame, path: str) -> DataFrame:
    """Members of those ``large`` nodes that hold one main group and few others: node, doc_id, the group, and whether it is the member's own."""
    named = large.select("node", "doc_id").join(groups, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    sizes = named.groupBy("node", "label").agg(F.count("*").alias("n"))
    main = sizes.groupBy("node").agg(F.sum("n").alias("all"), F.max(F.struct("n", "label")).alias("top"))
    main = stored(main.where(F.col("all") - F.col("top.n") <= FEW).select("node", F.col("top.label").alias("main")), f"{path}-main")
    return stored(named.join(light(main), "node").select("node", "doc_id", "main", (F.col("label") == F.col("main")).alias("own")), f"{path}-mostly")


def _around(mostly: DataFrame, heads: DataFrame, path: str) -> DataFrame:
    """Members in groups to compare: blocks of the few others of each main group with each block of it, and with each other."""
    sides = stored(mostly.select("main", "own", "doc_id").distinct().join(heads.select("doc_id", "n_shingles"), "doc_id"), f"{path}-sides")
    parts = F.ceil(F.greatest(2 * F.count("doc_id") / SMALL_NODE, 2 * F.sum("n_shingles") / NODE_SHINGLES)).cast("int")
    count = stored(sides.groupBy("main", "own").agg(parts.alias("parts")), f"{path}-parts")
    mine = count.where("own").select("main", F.col("parts").alias("mine"))
    dealt = sides.join(light(stored(mine.join(count.where("not own").select("main", F.col("parts").alias("theirs")), "main"), f"{path}-blocks")), "main")
    blocks = lambda own, n: F.transform(F.sequence(F.lit(0), F.col(n) - 1), lambda i: F.struct(F.lit(own).alias("own"), i.alias("part")))
    part = F.struct("own", F.pmod(F.xxhash64("doc_id"), F.when(F.col("own"), F.col("mine")).otherwise(F.col("theirs"))).cast("int").alias("part"))
    faced = F.when(F.col("own"), blocks(False, "theirs")).otherwise(F.concat(blocks(True, "mine"), F.when(F.col("theirs") > 1, blocks(False, "theirs")).otherwise(F.array())))
    both = dealt.select("main", "doc_id", part.alias("part"), F.explode(faced).alias("other"))
    return both.select(F.xxhash64("main", F.least("part", "other"), F.greatest("part", "other")).alias("node"), "doc_id")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and whether the row is kept.

    Two documents are linked if the shingles they share make up ``percent`` of all that
    either has.  Shingles are distinct runs of ``size`` words of ``text``, A-Z in lower
    case; a text with fewer words is one shingle.  Null texts and texts without words have
    none and are alone.  doc_id should be unique: rows of one id are one document with the
    links of all.  Rows without an id get no component and are kept.  Other columns are not read.
    """
    spark, base = docs.sparkSession, run_dir(docs.sparkSession, "near-copies")
    table = stored(tokens_of(docs, size), f"{base}/tokens")
    heads = stored(table.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("n_shingles", "doc_id").alias("n_shingles"), F.min_by("tokens", "doc_id").alias("tokens")), f"{base}/heads")
    groups, links = spark.createDataFrame([], "doc_id BIGINT, label BIGINT"), []

    def join_up(found: DataFrame, name: str) -> DataFrame:
        links.append(stored(compared(stored(found, f"{base}/{name}-compared"), docs, size, percent), f"{base}/{name}-links"))
        return light(stored(components(reduce(DataFrame.unionByName, links)).toDF("doc_id", "label"), f"{base}/{name}-groups"))

    roots = F.explode(F.array(*[F.xxhash64(F.lit(t), F.get("tokens", F.lit(t))) for t in range(TREES)]))
    inside = open_members(heads.select("doc_id", "n_shingles", roots.alias("node")), groups, f"{base}/roots")
    members, found, around = inside.where("parts > 0"), [], []
    groups = join_up(_small(inside).unionByName(_blocks(members)), "roots")
    for level in range(1, LAST_LEVEL + 1):
        around.append(mostly_joined(members, groups, f"{base}/level-{level}"))
        members = members.join(light(around[-1].select("node").distinct()), "node", "left_anti")
        if not members.take(1):
            break
        inside = open_members(branches(members.select("doc_id", "node"), heads, percent), groups, f"{base}/level-{level}")
        members = inside.where("parts > 0")
        found += [_small(inside)] + ([_pairs_of_blocks(members)] if level == LAST_LEVEL else [])
    mostly = reduce(DataFrame.unionByName, around)
    if mostly.where("not own").take(1):
        found.append(_around(mostly, heads, f"{base}/around"))
    if found:
        groups = join_up(reduce(DataFrame.unionByName, found), "paths")
    named = heads.select("digest", "doc_id").join(groups, "doc_id", "left").select("digest", F.coalesce("label", "doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return table.join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all documents, at 85% of their five-word shingles."""
    return near_copies(read_table(spark, sf_dir, "documents"))
