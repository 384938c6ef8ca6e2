"""Join documents whose word shingles overlap, exactly.

Similar sets of shingles must share one of their first few in any common order, so
documents meet in a tile for each of those, and only there.  In a tile, documents are
banded by set size, and bitmaps of their hashed shingles are compared: bits that only
one side has bound the overlap from above.  Pairs that pass are settled by intersecting
the sorted sets themselves.

To keep groups of thousands of near copies linear, each document is first compared with
one other document of each of its first and last tiles.  What these links join needs no further look:
afterwards only tiles that still hold separate components are opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.llm.graphs import components, linked_rows
from blendkit.llm.overlaps import compared, light, shingle_sets, stored
from blendkit.llm.words import text_slices
from blendkit.sources.tables import read_table, run_dir

FIRST_TILES = 6
COMMON_SHARE = 2e-4
LAST_BIT = np.uint64(1 << 63)
SLICE_BYTES = 1 << 20  # of text handled at once
RANGES = np.arange(9, dtype=np.uint64) << np.uint64(60)  # eighths of all shingle hashes, which have 63 bits


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bits that the shingles hash to, in 64-bit words; four to eight bits per shingle."""
    n = 1 << max(0, int(len(shingles) * 4 - 1).bit_length() - 6)
    place = (shingles * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(20)
    out = np.zeros(n * 64, np.uint8)
    out[(place % np.uint64(n * 64)).astype(np.int64)] = 1
    return np.packbits(out).view(np.uint64)


def _passing(n: np.ndarray, label: np.ndarray, maps: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of a tile that may overlap enough and have different labels."""
    order = np.argsort(n, kind="stable")
    n, label = n[order], label[order]
    width = np.array([len(maps[i]) for i in order])
    narrow, out = {}, []
    for w in np.unique(width):
        near = np.flatnonzero((width == w) | (width == 2 * w))  # sizes that can be similar differ by one width at most
        folded = np.stack([maps[order[i]] if width[i] == w else maps[order[i]][:w] | maps[order[i]][w:] for i in near])
        narrow[w] = near, folded
    for i in range(len(n)):
        near, folded = narrow[width[i]]
        far = np.searchsorted(n, n[i] * 100 // percent, "right")
        a, b = np.searchsorted(near, [i + 1, far])
        if a >= b:
            continue
        own = folded[np.searchsorted(near, i)]
        mine = np.bitwise_count(own & ~folded[a:b]).sum(1, dtype=np.int64)
        other = np.bitwise_count(folded[a:b] & ~own).sum(1, dtype=np.int64)
        j = near[a:b]
        overlap = np.minimum(n[i] - mine, n[j] - other)
        good = ((100 + percent) * overlap >= percent * (n[i] + n[j])) & (label[j] != label[i])
        out += [(order[i], order[k]) for k in j[good]]
    return out


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles that many texts share, sorted; they come last in the common order.

    Which they are changes the work, never the result.  At most one in
    :data:`COMMON_SHARE` texts' worth of shingles can qualify.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [s for part in text_slices(b, SLICE_BYTES) for s in shingle_sets(part["text"], size)]
            cuts = [np.searchsorted(s, RANGES) for s in sets]
            for i in range(len(RANGES) - 1):  # a range of hashes at a time takes less memory
                keys, n = np.unique(np.concatenate([*(s[c[i]:c[i + 1]] for s, c in zip(sets, cuts)), np.zeros(0, np.uint64)]), return_counts=True)
                many = n >= 3
                yield pa.RecordBatch.from_arrays([pa.array(keys[many].view(np.int64)), pa.array(n[many]), pa.array(np.full(many.sum(), len(b)))], ["key", "n", "rows"])

    rows = docs.count()
    found = docs.select("text").mapInArrow(count, "key BIGINT, n BIGINT, rows BIGINT").groupBy("key").agg(F.sum("n").alias("n"))
    return np.sort(found.where(F.col("n") >= max(3, COMMON_SHARE * rows)).select("key").toArrow()["key"].to_numpy())


def shingle_table(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: number of shingles, a digest of the set, the tiles it belongs to and its bitmap."""
    common = common_shingles(docs, size)
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = shared.value.view(np.uint64)
        for whole in batches:
            for b in text_slices(whole, SLICE_BYTES):
                n, digest, tiles, maps = [], [], [], []
                for s in shingle_sets(b["text"], size):
                    n.append(len(s))
                    digest.append((s * s).sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(s * LAST_BIT + (s >> np.uint64(7)) * s).tobytes() if len(s) else b"")
                    first = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                    ordered = s
                    if len(late) and len(s):
                        hot = late[np.minimum(np.searchsorted(late, s), len(late) - 1)] == s
                        ordered = np.concatenate([s[~hot], s[hot]])
                    tiles.append(ordered[:first].view(np.int64))
                    maps.append(bitmap(s).tobytes() if len(s) else b"")
                offsets = np.concatenate([[0], np.cumsum([len(t) for t in tiles])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [b["doc_id"], pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.ListArray.from_arrays(offsets, np.concatenate(tiles)), pa.array(maps, pa.binary())],
                    ["doc_id", "n_shingles", "digest", "tiles", "bitmap"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id BIGINT, n_shingles BIGINT, digest BINARY, tiles ARRAY<BIGINT>, bitmap BINARY")


def _labelled(table: DataFrame, joined: DataFrame) -> DataFrame:
    """``table`` with each document's component as ``label``; its own id where it has no link."""
    return table.join(light(joined.withColumnRenamed("node", "doc_id")), "doc_id", "left").withColumn("label", F.coalesce("component", "doc_id"))


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` (a, b) whose texts' shingle sets overlap enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = docs.select("doc_id", "text").join(light(ids), "doc_id", "left_semi")
    both = (pairs.join(needed.toDF("a", "one"), "a").join(needed.toDF("b", "two"), "b")).select("a", "b", "one", "two")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in text_slices(whole, SLICE_BYTES, "one"):
                good = []
                for x, y in zip(shingle_sets(b["one"], size), shingle_sets(b["two"], size)):
                    overlap = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(100 * overlap >= percent * (len(x) + len(y) - overlap))
                yield pa.RecordBatch.from_arrays([b["a"], b["b"]], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    return both.mapInArrow(compare, "a BIGINT, b BIGINT")


def similar_groups(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable over links.

    Two documents are linked if the shingles they share make up ``percent`` of all that
    either has.  Shingles are distinct runs of ``size`` words of ``text``, A-Z in lower
    case; a text with fewer words is one shingle.  Null texts and texts without words have
    none and are alone.  doc_id should be unique: rows of one id are one document with the
    links of all.  Rows without an id get no component.
    """
    spark, base = docs.sparkSession, run_dir(docs.sparkSession, "similar")
    table = stored(shingle_table(docs, size, percent), f"{base}/shingles")
    copies = table.where("n_shingles > 0 and doc_id is not null").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    heads = stored(copies.select("doc_id", "digest"), f"{base}/heads")
    unique = table.join(light(heads.select("doc_id")), "doc_id", "left_semi")

    early = unique.select("doc_id", F.explode(F.slice("tiles", 1, FIRST_TILES)).alias("tile"))
    first = early.groupBy("tile").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top").select("tile", "b")
    pairs = stored(early.join(first, "tile").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct(), f"{base}/first-pairs")
    links = stored(verified(pairs, docs, size, percent), f"{base}/first-links")

    joined = stored(components(links), f"{base}/first-components")
    labelled = _labelled(unique, joined)
    # Copies with edits of their own have those in their first tiles, and what they share in their last.
    shared = labelled.select("doc_id", "label", F.explode(F.slice(F.reverse("tiles"), 1, FIRST_TILES)).alias("tile"))
    hubs = shared.groupBy("tile").agg(F.min("doc_id").alias("b"), F.min_by("label", "doc_id").alias("other"), F.max("doc_id").alias("top")).where("b < top").drop("top")
    pairs = stored(shared.join(hubs, "tile").where("label <> other").select(F.col("doc_id").alias("a"), "b").distinct(), f"{base}/shared-pairs")
    links = links.unionByName(stored(verified(pairs, docs, size, percent), f"{base}/shared-links"))

    labelled = _labelled(unique, stored(components(links), f"{base}/shared-components"))
    members = labelled.select("doc_id", "label", "n_shingles", F.explode("tiles").alias("tile"))
    parted = members.groupBy("tile").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    still_open = stored(parted.select("tile"), f"{base}/open-tiles")
    # A tile is looked at in bands of size: documents whose sizes differ too much cannot be similar.
    inside = stored(members.join(light(still_open), "tile"), f"{base}/open-members")
    # Tiles with the same members are looked at once.
    alike = inside.groupBy("tile").agg(F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"), F.count("*").alias("n"))
    inside = inside.join(light(stored(alike.groupBy("members", "n").agg(F.min("tile").alias("tile")).select("tile"), f"{base}/distinct-tiles")), "tile", "left_semi")
    maps = table.select("doc_id", "bitmap").join(light(inside.select("doc_id").distinct()), "doc_id", "left_semi")

    def gather(tile: pa.Table) -> pa.Table:
        ids, n, label = (tile[c].to_numpy() for c in ("doc_id", "n_shingles", "label"))
        found = np.array(_passing(n, label, [np.frombuffer(m.as_buffer(), np.uint64) for m in tile["bitmap"]], percent), np.int64).reshape(-1, 2)
        group = linked_rows(len(ids), found)
        full = np.isin(group, group[found[:, 0]])
        return pa.table({"tile": pa.array(np.full(full.sum(), tile["tile"][0].as_py()), pa.int64()), "group": pa.array(group[full], pa.int32()), "doc_id": pa.array(ids[full], pa.int64())})

    # What may be similar is gathered in groups, and a group's texts are compared in one place: a row for each member, not for each pair.
    gathered = stored(inside.join(maps, "doc_id").groupBy("tile").applyInArrow(gather, "tile BIGINT, group INT, doc_id BIGINT"), f"{base}/late-groups")
    alike = gathered.groupBy("tile", "group").agg(F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"), F.count("*").alias("n"))
    once = stored(alike.groupBy("members", "n").agg(F.min_by(F.struct("tile", "group"), F.struct("tile", "group")).alias("g")).select("g.*"), f"{base}/distinct-groups")
    members = stored(gathered.join(light(once), ["tile", "group"]).select(F.xxhash64("tile", "group").alias("node"), "doc_id"), f"{base}/late-members")
    rest = stored(compared(members, docs, size, percent), f"{base}/late-links")
    groups = components(links.unionByName(rest)).withColumnRenamed("node", "head")
    named = heads.withColumnRenamed("doc_id", "head").join(groups, "head", "left").select("digest", F.coalesce("component", "head").alias("component_id"))
    return table.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by an 85% overlap of their four-word shingles."""
    return similar_groups(read_table(spark, sf_dir, "documents"))
