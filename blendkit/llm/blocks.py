"""Questions that blocks of documents put to the whole corpus.

Many corpus operators ask, for each word, passage or shingle of a text, something
about all other texts: how often does it occur, which document has it first?  One row
for every occurrence would be far more shuffle than text.  Here documents are dealt
into blocks of a few megabytes.  Each block asks once per distinct 64-bit key, with
its own subtotal; keys are gathered by hash range, totalled over all blocks, and the
totals return to the blocks in key order.  A key on which a third of the corpus falls
is still one entry per block, so no task is larger for it.

All steps are grouped Arrow functions in one Spark plan, whose blocks Spark shuffles
once and reuses; a lost executor's share is computed again like any other.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE = "to_block INT, from_part INT, body BINARY"
ASKED = "from_block INT, to_part INT, body BINARY"
HEAD = "<4s?QI"  # of a packed array: type, whether it holds steps, where they begin, length


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def text_size(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def deal(docs: DataFrame, block: str, size: int, block_bytes: int, text: str = "text") -> DataFrame:
    """Documents with a ``block`` number, dealt evenly by a hash of the row's id and text."""
    n = max(1, math.ceil(size / block_bytes))
    return docs.withColumn(block, F.pmod(F.xxhash64("doc_id", text), F.lit(n)).cast("int"))


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes; unsigned and non-negative integers in as few bytes as they need.

    Sorted 64-bit keys are written as the steps between them, which need fewer bits.
    The first bytes of all values stand together, then the second ones, and so on: the
    high bytes of steps and small counts hardly change, and compress well.
    """
    out = []
    for a in arrays:
        steps = a.dtype == np.uint64 and len(a) > 1 and bool((a[1:] >= a[:-1]).all())
        if steps:
            a = np.concatenate([a[:1], np.diff(a)])
            first, a[0] = int(a[0]), 0
        if a.dtype.kind in "iu" and len(a) and a.dtype.itemsize > 1 and a.min() >= 0:
            a = a.astype(np.min_scalar_type(int(a.max())))
        elif a.dtype.kind == "b":
            a = a.view(np.uint8)
        a = np.ascontiguousarray(a)
        out += [struct.pack(HEAD, a.dtype.str[1:].encode(), steps, first if steps else 0, len(a)), a.view(np.uint8).reshape(len(a), a.dtype.itemsize).T.tobytes()]
    whole = b"".join(out)
    return struct.pack("<Q", len(whole)) + pa.compress(whole, "zstd", asbytes=True)


def unpack(body: pa.Buffer) -> list[np.ndarray]:
    body = pa.decompress(body[8:], struct.unpack_from("<Q", body)[0], "zstd")
    out, at = [], 0
    while at < len(body):
        kind, steps, first, n = struct.unpack_from(HEAD, body, at)
        dtype = np.dtype(kind.rstrip(b"\0").decode())
        planes = np.frombuffer(body, np.uint8, n * dtype.itemsize, at + struct.calcsize(HEAD)).reshape(dtype.itemsize, n)
        a = np.ascontiguousarray(planes.T).reshape(-1).view(dtype)
        out.append(np.cumsum(a, dtype=np.uint64) + np.uint64(first) if steps else a)
        at += struct.calcsize(HEAD) + planes.nbytes
    return out


def ask(block: int, parts: int, keys: np.ndarray, *values: np.ndarray) -> pa.Table:
    """Rows of :data:`ASKED` for sorted distinct keys and what the block has for each."""
    bounds = (np.arange(1, parts, dtype=np.float64) / parts * 2.0**64).astype(np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
    full = np.flatnonzero(np.diff(cuts))
    bodies = [pack(keys[cuts[p]:cuts[p + 1]], *(v[cuts[p]:cuts[p + 1]] for v in values)) for p in full]
    return pa.table({"from_block": pa.array(np.full(len(full), block), pa.int32()), "to_part": pa.array(full, pa.int32()),
                     "body": pa.array(bodies, pa.binary())})


def note(block: int, *arrays: np.ndarray) -> pa.Table:
    """A row of :data:`ASKED` that comes back to the block as it is, with the answers."""
    return pa.table({"from_block": pa.array([block], pa.int32()), "to_part": pa.array([-1 - block], pa.int32()), "body": pa.array([pack(*arrays)], pa.binary())})


def take_note(reply: pa.Table) -> tuple[list[np.ndarray], pa.Table]:
    """The arrays of the block's :func:`note`, and the answers."""
    mine = pc.less(reply["from_part"], 0)
    return unpack(reply.filter(mine)["body"][0].as_buffer()), reply.filter(pc.invert(mine))


def answer(asked: DataFrame, total: Callable[..., Iterable[np.ndarray]], sum_up: Callable[..., np.ndarray] | None = None) -> DataFrame:
    """Total each key over all blocks and send the totals back.

    ``total(starts, *values)`` gets the blocks' values in key order and where each key
    starts, and returns one value per key for each answer.  ``sum_up(part, keys, *totals)``
    returns an array about all keys of a part, which goes to block -1.
    """

    def one(table: pa.Table) -> pa.Table:
        if table["to_part"][0].as_py() < 0:
            return table.rename_columns(["to_block", "from_part", "body"])
        bodies = [unpack(b.as_buffer()) for b in table["body"]]
        keys = np.concatenate([b[0] for b in bodies])
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        values = [np.concatenate([b[i] for b in bodies])[order] for i in range(1, len(bodies[0]))]
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
        totals = list(total(starts, *values))
        replies, at = [], 0
        for b in bodies:
            mine = rank[at:at + len(b[0])]
            replies.append(pack(*(t[mine] for t in totals)))
            at += len(b[0])
        out = pa.table({"to_block": table["from_block"], "from_part": table["to_part"], "body": pa.array(replies, pa.binary())})
        if sum_up:
            part = table["to_part"][0].as_py()
            summary = [[-1], [part], [pack(sum_up(part, ordered[starts], *totals))]]
            out = pa.concat_tables([out, pa.table([pa.array(c, f.type) for c, f in zip(summary, out.schema)], out.schema.names)])
        return out

    return asked.groupBy("to_part").applyInArrow(one, MESSAGE)


def answers_in_order(table: pa.Table) -> list[np.ndarray]:
    """A block's answers, in the order of the sorted keys it asked for."""
    table = table.sort_by("from_part")
    bodies = [unpack(b.as_buffer()) for b in table["body"]]
    return [np.concatenate([b[i] for b in bodies]) for i in range(len(bodies[0]))] if bodies else []
