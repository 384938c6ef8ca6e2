"""Fingerprints of documents by MinHash.

A text's shingles are its runs of five words.  Universal hash functions permute them,
and the smallest value under each, kept to one byte, is the signature: two texts agree
in a position about as often as the Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.llm.blocks import text_size
from blendkit.llm.overlaps import light, stored
from blendkit.llm.words import find_words, grams, mix, text_bytes, text_slices
from blendkit.sources.tables import read_table, run_dir

HASHES = 128
SHINGLE = 5
SLICE_BYTES = 1 << 20  # of text read at once
STRETCH_BYTES = 1 << 24  # of text in a stretch of documents
MARGIN = 0.15  # over four standard deviations of a likeness from 128 hashes
MATCHES = "doc_id BIGINT, match BIGINT, similarity DOUBLE"
_rng = np.random.default_rng(99)
_FACTORS = _rng.integers(0, 2**31, HASHES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)[:, None]


def shingle_sets(column, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; fewer words than ``size`` are one shingle."""
    words = find_words(*text_bytes(column))
    runs = grams(words.hash, size)
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield np.unique(runs[a:b - size + 1] if b - a >= size else grams(words.hash[a:b], b - a))


def signatures(column: pa.Array) -> np.ndarray:
    """One row of :data:`HASHES` bytes per text; texts without words share one."""
    out = np.zeros((len(column), HASHES), np.uint8)
    slices = text_slices(pa.RecordBatch.from_arrays([column], ["text"]), SLICE_BYTES)
    for i, shingles in enumerate(s for part in slices for s in shingle_sets(part["text"])):
        if len(shingles):
            low = (shingles >> np.uint64(32)).astype(np.uint32)
            least = np.full(HASHES, 2**32 - 1, np.uint32)
            for at in range(0, len(low), 1024):
                np.minimum(least, (low[at:at + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
            out[i] = mix(least.astype(np.uint64)) & np.uint64(255)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of signatures; chance agreement of single bytes is taken off."""
    return np.clip(((a == b).mean(axis=-1) - 1 / 256) * 256 / 255, 0, 1)


def fingerprint(docs: DataFrame) -> DataFrame:
    """``docs`` with ``fingerprint``: the signature of ``text`` (null: empty) in hexadecimal."""
    docs = docs.drop("fingerprint")
    columns = docs.columns

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            marks = [s.tobytes().hex() for s in signatures(b["text"])]
            yield pa.RecordBatch.from_arrays([*(b[c] for c in columns), pa.array(marks, pa.string())], [*columns, "fingerprint"])

    return docs.mapInArrow(sign, docs.withColumn("fingerprint", F.lit("").cast("string")).schema)


def _alike(pairs: DataFrame, marks: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (doc_id, match) whose signatures in ``marks`` (doc_id, mark) do not rule out the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            one, two = (np.frombuffer(b"".join(b[c].to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("mark", "other"))
            yield b.select(["doc_id", "match"]).filter(pa.array(likeness(one, two) >= threshold - MARGIN))

    both = pairs.join(marks, "doc_id").join(marks.toDF("match", "other"), "match")
    return both.select("doc_id", "match", "mark", "other").mapInArrow(compare, "doc_id BIGINT, match BIGINT")


def _compared(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The stored ``pairs`` (doc_id, match) with the Jaccard similarity of their shingles, from ``threshold`` on."""
    ids = pairs.select(F.explode(F.array("doc_id", "match")).alias("doc_id")).distinct()
    texts = texts.join(light(ids), "doc_id", "left_semi")
    both = pairs.join(texts, "doc_id").join(texts.toDF("match", "other"), "match")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for whole in batches for some in text_slices(whole, SLICE_BYTES) for part in text_slices(some, SLICE_BYTES, "other")):
            shared = [len(np.intersect1d(x, y, True)) / len(np.union1d(x, y)) for x, y in zip(shingle_sets(b["text"]), shingle_sets(b["other"]))]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["match"], pa.array(shared, pa.float64())], ["doc_id", "match", "similarity"])

    return both.select("doc_id", "match", "text", "other").mapInArrow(compare, MATCHES).where(F.col("similarity") >= threshold)


def matching_documents(docs: DataFrame, threshold: float = 0.8, rows: int = 5) -> DataFrame:
    """Near copies of earlier documents: doc_id, match (the smallest doc_id that it nearly copies) and their Jaccard similarity.

    Candidates are all documents with a smaller doc_id that agree in a band of ``rows``
    signature bytes.  Whole signatures rule out most pairs that are not similar; the rest
    match if their shingles are similar from ``threshold`` on.  A
    document without an earlier near copy has no row.  Texts without words match nothing.

    Each document is first compared with the first one of each band, then those without
    a match with the first of these.  That settles most of a large group of copies; after
    it, only candidates that would be a smaller match are left to compare.
    """
    spark, base = docs.sparkSession, run_dir(docs.sparkSession, "matches")

    texts = docs.select("doc_id", "text").where(r"doc_id is not null and text rlike '[^\\x20\\x09-\\x0D]'")
    width = 2 * rows
    bands = F.transform(F.sequence(F.lit(0), F.lit(HASHES // rows - 1)), lambda i: F.xxhash64(i, F.substring(F.col("fingerprint"), i * width + 1, F.lit(width))))
    signed = stored(fingerprint(texts).select("doc_id", F.unhex("fingerprint").alias("mark"), bands.alias("bands")), f"{base}/bands")
    marks, members = signed.select("doc_id", "mark"), signed.select("doc_id", F.explode("bands").alias("band"))
    several = members.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("band")
    members = stored(members.join(light(stored(several, f"{base}/shared-bands")), "band"), f"{base}/members")

    seen = links = spark.createDataFrame([], MATCHES)
    for step in ("first", "next"):
        unmatched = members.join(links.select("doc_id").distinct(), "doc_id", "left_anti")
        firsts = unmatched.groupBy("band").agg(F.min("doc_id").alias("match"))
        fresh = unmatched.join(firsts, "band").where("match < doc_id").select("doc_id", "match").distinct().join(seen, ["doc_id", "match"], "left_anti")
        pairs = stored(_alike(fresh, marks, threshold), f"{base}/{step}-pairs")
        links = links.unionByName(stored(_compared(pairs, texts, threshold), f"{base}/{step}-links"))
        seen = seen.select("doc_id", "match").unionByName(pairs)
    best = links.groupBy("doc_id").agg(F.min("match").alias("best"))
    later = members.join(best, "doc_id", "left").select("band", "doc_id", F.coalesce("best", "doc_id").alias("best"))
    rest = later.join(members.toDF("band", "match"), "band").where("match < best").select("doc_id", "match").distinct()
    rest = stored(_alike(rest.join(seen, ["doc_id", "match"], "left_anti"), marks, threshold), f"{base}/other-pairs")
    links = links.unionByName(_compared(rest, texts, threshold))
    return stored(links.groupBy("doc_id").agg(F.min(F.struct("match", "similarity")).alias("m")).select("doc_id", "m.match", "m.similarity"), f"{base}/matches")


def with_next(docs: DataFrame, ranges: int, run, schema: str) -> DataFrame:
    """Apply ``run(ids, texts)`` to stretches of documents in descending order of doc_id.

    ``texts`` has one entry more than ``ids``: the text after the stretch, which for the
    smallest id is that of the largest.  Texts move once; a stretch is one of ``ranges``
    shares of the ids, so documents spread evenly over as many tasks.
    """
    spark = docs.sparkSession
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    spread = docs.withColumn("stretch", F.lit(0))
    if cuts:
        shares = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="place", outputCol="share").transform(docs.withColumn("place", F.col("doc_id").cast("double")))
        spread = shares.select(*docs.columns, F.coalesce(F.col("share").cast("int"), F.lit(0)).alias("stretch"))
    heads = sorted(tuple(r) for r in spread.groupBy("stretch").agg(F.max("doc_id").alias("head")).where("head is not null").collect())
    # The first document of each stretch also ends the stretch above it.
    above = spark.createDataFrame([(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)], "doc_id BIGINT, stretch INT")
    guests = docs.join(F.broadcast(above), "doc_id").select(*docs.columns, "stretch", F.lit(True).alias("guest"))
    rows = spread.withColumn("guest", F.lit(False)).unionByName(guests)

    def stretch(table: pa.Table) -> pa.Table:
        own, guest = table.filter(pc.invert(table["guest"])), table.filter(table["guest"])
        own = own.sort_by([("doc_id", "descending")])
        return run(own["doc_id"].to_pylist(), [t or "" for t in own["text"].to_pylist() + (guest["text"].to_pylist() or own["text"].to_pylist())[:1]])

    return rows.groupBy("stretch").applyInArrow(stretch, schema)


def edited_fingerprints(docs: DataFrame, stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """How fingerprints withstand an edit: each text's last third is replaced by the start of the next text.

    The next document is that with the next smaller doc_id, and for the smallest the
    largest.  Returns the digest of the edited text, both fingerprints, and the likeness
    of the text's to that of its edit and to that of the next document.  doc_id must be
    unique and not null; null texts count as empty.  A task handles about ``stretch_bytes`` of text.
    """

    def run(ids: list[int], texts: list[str]) -> pa.Table:
        edits = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for t, after in zip(texts, texts[1:])]
        plain, changed = signatures(pa.array(texts, pa.large_string())), signatures(pa.array(edits, pa.large_string()))
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edits],
            "fingerprint": [s.tobytes().hex() for s in plain[:-1]], "edited_fingerprint": [s.tobytes().hex() for s in changed],
            "near_edited": likeness(plain[:-1], changed), "near_next": likeness(plain[:-1], plain[1:])})

    return with_next(docs.select("doc_id", "text"), max(1, math.ceil(text_size(docs) / stretch_bytes)), run, "doc_id BIGINT, n_chars BIGINT, edited_sha256 STRING, fingerprint STRING, "
                     "edited_fingerprint STRING, near_edited DOUBLE, near_next DOUBLE")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, and the first document that each nearly copies."""
    docs = read_table(spark, sf_dir, "documents")
    return edited_fingerprints(docs).join(light(matching_documents(docs)), "doc_id", "left")
