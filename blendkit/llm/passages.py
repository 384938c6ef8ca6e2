"""Remove passages that an earlier document already has.

Seeds are winnowed anchors: of the ``gram``-word hashes inside each window of
``length`` words, the smallest.  Two documents that share a passage of at least
``length`` words therefore share its anchors, and only a fraction of all positions
is looked up corpus-wide.  From an anchor that several documents have, the match is
extended to both sides, word by word, for as long as the window around it also starts
in a document with a smaller id; the covered words together are the maximal repeats.

Equality of passages is equality of 64-bit hashes: among n different passages, about
n * n / 2**65 pairs are mistaken for one another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendkit.llm import blocks as B
from blendkit.llm.words import find_words, grams, same_row, text_bytes
from blendkit.sources.tables import read_table

LAST = np.iinfo(np.int64).max  # a document without an id counts as the last one
BLOCK_BYTES = 6 << 20


def _windows(table: pa.Table, length: int, gram: int):
    """Of a block: bytes, words, and per window its first word, document id, hash and anchor."""
    data, offsets = text_bytes(table["text"])
    words = find_words(data, offsets)
    at = np.flatnonzero(same_row(words.row, length))
    small = grams(words.hash, gram)
    anchor = small[at]
    for i in range(1, length - gram + 1):
        np.minimum(anchor, small[at + i], out=anchor)
    ids = table["doc_id"].cast(pa.int64()).fill_null(int(LAST)).to_numpy()
    return data, offsets, words, at, ids[words.row[at]] if len(at) else np.zeros(0, np.int64), anchor


def _distinct(keys: np.ndarray, ids: np.ndarray):
    """Sorted distinct keys, with the smallest and largest id of each."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    if not len(starts):
        return keys, ids, ids
    return keys[starts], np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)


def _seeded(anchor: np.ndarray, reply: pa.Table) -> np.ndarray:
    """Which windows have an anchor that several documents share."""
    keys, place = np.unique(anchor, return_inverse=True)
    return B.answers_in_order(reply)[0].astype(bool)[place] if len(keys) else np.zeros(0, bool)


def drop_repeats(docs: DataFrame, length: int = 13, gram: int = 5) -> DataFrame:
    """``docs`` with every word cut from ``text`` that a repeated passage covers.

    A passage is ``length`` consecutive words (runs of characters other than space and
    tab to carriage return).  It is repeated if a document with a smaller ``doc_id``
    contains it too; rows of equal id count as one document.  Input texts decide, not
    what is left of them.  Adds ``n_words`` and ``n_removed``, replacing such columns.

    Null text has no words and stays null; texts without repeats stay as they are.  A
    cut takes the white space after the word along.  Null ids count as last.  An empty
    table gives an empty table; other columns pass through.
    """
    if not 1 <= gram <= length:
        raise ValueError("gram must be between 1 and length")
    docs = docs.drop("n_words", "n_removed")
    block = B.spare_name(docs, "block")
    size = B.text_size(docs)
    parts = max(1, size // BLOCK_BYTES)
    dealt = B.deal(docs, block, size, BLOCK_BYTES)

    def anchors(table: pa.Table) -> pa.Table:
        *_, ids, anchor = _windows(table, length, gram)
        return B.ask(table[block][0].as_py(), parts, *_distinct(anchor, ids))

    def shared(starts, low, high):
        yield np.minimum.reduceat(low, starts) != np.maximum.reduceat(high, starts)

    def passages(table: pa.Table, reply: pa.Table) -> pa.Table:
        _, _, words, at, ids, anchor = _windows(table, length, gram)
        seeded = _seeded(anchor, reply)
        keys, low, _ = _distinct(grams(words.hash, length)[at[seeded]], ids[seeded])
        return B.ask(table[block][0].as_py(), parts, keys, low)

    def earliest(starts, low):
        yield np.minimum.reduceat(low, starts)

    columns = docs.columns
    schema = T.StructType(docs.schema.fields + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(table: pa.Table, reply: pa.Table) -> pa.Table:
        kinds = np.array(reply["from_part"].to_numpy() < 0, bool)
        first, second = reply.filter(pa.array(kinds)), reply.filter(pa.array(~kinds))
        data, offsets, words, at, ids, anchor = _windows(table, length, gram)
        seeded = _seeded(anchor, first.set_column(1, "from_part", pa.array(-1 - first["from_part"].to_numpy())))
        at, ids = at[seeded], ids[seeded]
        keys, place = np.unique(grams(words.hash, length)[at], return_inverse=True)
        again = at[B.answers_in_order(second)[0].astype(np.int64)[place] < ids] if len(keys) else at
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, again, 1)
        np.add.at(cover, again + length, -1)
        gone = np.cumsum(cover[:-1]) > 0
        until = np.append(words.start[1:], len(data))[:len(words)]
        until = np.minimum(until, offsets[1:][words.row])
        edge = np.zeros(len(data) + 1, np.int8)
        np.add.at(edge, words.start[gone], 1)
        np.add.at(edge, until[gone], -1)
        keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
        text = pa.LargeStringArray.from_buffers(len(table), pa.py_buffer(kept.astype(np.int64).tobytes()), pa.py_buffer(data[keep].tobytes()))
        text = pc.if_else(table["text"].is_null(), None, text)
        n_words = np.diff(words.first)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        out = {c: table[c] for c in columns} | {"text": text.cast(pa.string()), "n_words": pa.array(n_words), "n_removed": pa.array(removed)}
        return pa.table(out)

    known = B.answer(dealt.groupBy(block).applyInArrow(anchors, B.ASKED), shared)
    owners = B.answer(dealt.groupBy(block).cogroup(known.groupBy("to_block")).applyInArrow(passages, B.ASKED), earliest)
    both = known.withColumn("from_part", -1 - F.col("from_part")).unionByName(owners)
    return dealt.groupBy(block).cogroup(both.groupBy("to_block")).applyInArrow(cut, schema)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many words repeat an earlier document's 13-word passages, and a digest of the rest."""
    kept = drop_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
