"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix at token ends, sentinels are inserted before
the three, and two neighbouring blocks change places in the text's own buffer.  An exchange
is three reversals: of each block, then of both together.  The same exchange, applied to an
arranged text, puts its blocks back, so the text is restored exactly from the output alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendkit.llm.words import SPACES
from blendkit.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACES)] = False
RESULTS = {"n": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(), "output": T.StringType()}


def token_ends(text: bytes) -> np.ndarray:
    """Where each token ends: a word with the space before it, or space at the end of the text."""
    word = _IN_WORD[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(word[:-1] & ~word[1:]) + 1, [len(text)] if text else []).astype(np.int64)


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Let the blocks ``start:middle`` and ``middle:end`` change places."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def arrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text with its three parts marked, cut at bytes ``first`` and ``second``.

    ``psm`` puts the suffix before the middle, ``spm`` before prefix and middle.
    """
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    exchange(buffer, first + len(PREFIX) if form == "psm" else 0, second + len(PREFIX + MIDDLE), len(buffer))
    return bytes(buffer)


def rearrange(output: bytes, form: str) -> bytes:
    """The text that :func:`arrange` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    start, middle = (buffer.find(SUFFIX), buffer.find(MIDDLE)) if form == "psm" else (0, buffer.find(PREFIX))
    exchange(buffer, start, middle, len(buffer))
    for at in (start + len(buffer) - middle, buffer.find(MIDDLE), 0):
        del buffer[at:at + len(PREFIX)]
    return bytes(buffer)


def _as_strings(texts: list[bytes]) -> pa.Array:
    return pa.array(texts, pa.binary()).cast(options=pc.CastOptions(target_type=pa.string(), allow_invalid_utf8=True))


def _characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def _over_texts(docs: DataFrame, column: str, added: dict, work) -> DataFrame:
    """``docs`` with the columns ``added``, which ``work`` makes of each batch and its texts' bytes."""
    kept = [f for f in docs.schema if f.name.lower() not in added]
    schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in added.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = (t.as_py() or b"" for t in b[column].cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([b[f.name] for f in kept] + work(b, texts), schema.names)

    return docs.mapInArrow(run, schema)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``docs`` with each text arranged for learning to fill in the middle.

    Added are ``output``, its ``form`` (plain, psm or spm), the number ``n`` of tokens, and
    the characters in prefix and middle (null if plain); columns of these names are replaced.
    ``percent`` of the texts are rearranged, and ``suffix_first`` percent of those start with the
    suffix.  What happens to a text depends only on ``seed``, its doc_id and itself, so
    repeated rows come out alike; rows without an id share their draws.  Null texts count as
    empty.  Empty texts and those that hold a sentinel stay plain.
    """

    def work(batch: pa.RecordBatch, texts: Iterator[bytes]) -> list[pa.Array]:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), texts):
            ends = token_ends(text)
            n, (h1, h2, h3, h4) = len(ends), _draws(seed, doc_id)
            if not text or h3 % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((n, "plain", None, None, text))
                continue
            form = "spm" if h4 % 100 < suffix_first else "psm"
            first, second = (int(ends[k - 1]) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
            rows.append((n, form, _characters(text[:first]), _characters(text[first:second]), arrange(text, first, second, form)))
        n, form, prefix, middle, output = zip(*rows) if rows else [()] * 5
        return [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), _as_strings(output)]

    return _over_texts(docs, "text", RESULTS, work)


def restore_order(arranged: DataFrame) -> DataFrame:
    """``arranged`` with the original text as ``restored``, rebuilt from ``output`` and ``form`` only."""

    def work(batch: pa.RecordBatch, outputs: Iterator[bytes]) -> list[pa.Array]:
        texts = [rearrange(o, form) for o, form in zip(outputs, batch["form"].to_pylist())]
        return [_as_strings(texts)]

    return _over_texts(arranged, "output", {"restored": T.StringType()}, work)


def document_middles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, cuts and checksums of all documents arranged for filling in the middle."""
    arranged = fill_in_middle(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
    return restore_order(arranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
