"""Sampled subword segmentation, and decoding without loss.

A text is cut only where no piece can cross: before the spaces that follow another
character, and around control characters but the carriage return.  Each part has a lattice of the vocabulary's
pieces.  Going forward, every position gets the summed probability of all ways to reach it,
as a logarithm, so that parts may be of any length; going back from the
end, a piece is drawn among those that end there, in proportion to their share.  New
parts of a batch are filtered together with NumPy and kept for the next; all are drawn together.  The draws are hashes of the row's
key, the part's number and a seed, so a row is cut alike on every run and machine.

Space is part of pieces, and characters that the vocabulary lacks become their bytes, so
decoding gives back exactly the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.llm.words import mix, text_slices
from blendkit.sources.tables import read_table

LONGEST = 24
KEPT_PARTS = 30_000
KEPT_ARCS = 2_000_000
SLICE_BYTES = 1 << 18  # of text handled at once
PART = re.compile(r" *[^\x00-\x0C\x0E-\x20]+| +|[\x00-\x0C\x0E-\x1F]")  # pieces may join a carriage return to what is before it
SPACE = "▁"  # how vocabularies write a space
_STEP = np.uint64(0x9E3779B97F4A7C15)


class PieceVocabulary:
    """Pieces by the hash of their characters, with a probability each."""

    def __init__(self, path: str, flatten: float):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        self.written = [b""] * self.size
        self.byte_ids = np.zeros(256, np.int64)
        ids, texts, scores = [], [], []
        for i in range(self.size):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(text[1:-1], 16)] = i
                self.written[i] = bytes([int(text[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.written[i] = text.replace(SPACE, " ").encode()
                if len(text) <= LONGEST:
                    ids.append(i)
                    texts.append(text.replace(SPACE, " "))
                    scores.append(model.get_score(i))
        score = np.array(scores)
        # Merge models score pieces by minus their rank; a piece's frequency falls about as one over the rank.
        log_p = -np.log(10 - score) if score.min() < -1000 else score
        hashes = np.array([self.hashes(np.frombuffer(t.encode("utf-32-le"), np.uint32), len(t))[0] for t in texts], np.uint64)
        order = np.argsort(hashes)
        self.hash, self.id, self.p = hashes[order], np.array(ids)[order], np.exp(flatten * log_p)[order]
        self.rare = self.p.min() * 1e-3
        self.likely = np.zeros(1 << 22, bool)
        self.likely[self.hash & np.uint64((1 << 22) - 1)] = True

    @staticmethod
    def hashes(codes: np.ndarray, n: int) -> np.ndarray:
        h = np.ones(max(0, len(codes) - n + 1), np.uint64)
        for i in range(n):
            h = (h ^ codes[i:i + len(h)].astype(np.uint64)) * _STEP
            h ^= h >> np.uint64(29)
        return h


def _arcs(vocabulary: PieceVocabulary, parts: list[str]):
    """Start, end, id and probability of all pieces in the parts' lattices.

    Positions are numbered through: a part with n characters has n + 1 of them.
    """
    size = np.array([len(p) for p in parts])
    codes = np.frombuffer("\0".join([*parts, ""]).encode("utf-32-le"), np.uint32)
    first = np.concatenate([[0], np.cumsum(size + 1)])[:-1]
    end_of = np.repeat(first + size, size + 1)
    chars = np.flatnonzero(np.arange(len(codes)) < end_of)
    c = codes[chars].astype(np.int64)
    found = [(chars, chars + 1, np.where(c < 128, vocabulary.byte_ids[np.minimum(c, 127)], vocabulary.size + c), np.full(len(c), vocabulary.rare))]
    h = np.ones(len(chars), np.uint64)
    for n in range(1, LONGEST + 1):
        inside = chars + n <= end_of[chars]
        chars, h = chars[inside], h[inside]
        if not len(chars):
            break
        h = (h ^ codes[chars + (n - 1)].astype(np.uint64)) * _STEP
        h ^= h >> np.uint64(29)
        maybe = vocabulary.likely[h & np.uint64((1 << 22) - 1)]
        at, likely = chars[maybe], h[maybe]
        place = np.minimum(np.searchsorted(vocabulary.hash, likely), len(vocabulary.hash) - 1)
        real = vocabulary.hash[place] == likely
        found.append((at[real], at[real] + n, vocabulary.id[place[real]], vocabulary.p[place[real]]))
    return first, size, *(np.concatenate(x) for x in zip(*found))


class Lattices:
    """Lattices of the parts met so far, ready for drawing; at :data:`KEPT_PARTS` or :data:`KEPT_ARCS` all are forgotten.

    Shares are whole numbers of 2**-32, computed for each part alone, so a part is cut alike
    whatever else is in memory.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.first, self.last, self.until, self.start, self.piece = (np.zeros(0, np.int32) for _ in range(5))
        self.bar = np.zeros(0, np.int64)

    def find(self, split: list[list[str]]) -> np.ndarray:
        """Numbers of all parts, in order; new ones get a lattice."""
        if len(self.number) > KEPT_PARTS or len(self.start) > KEPT_ARCS:
            self.clear()
        number, known = self.number, len(self.number)
        which = np.array([number.setdefault(p, len(number)) for parts in split for p in parts], np.int32)
        if len(number) > known:
            self._add(list(islice(number, known, None)))
        return which

    def _add(self, parts: list[str]) -> None:
        first, size, start, end, piece, p = _arcs(self.vocabulary, parts)
        positions = int(first[-1] + size[-1]) + 1
        order = np.argsort(end * (LONGEST + 1) + LONGEST - (end - start), kind="stable")
        start, end, piece, p = start[order], end[order], piece[order], p[order]
        reach, p = np.zeros(positions), np.log(p)
        depth = end - np.repeat(first, size + 1)[end]
        by_depth = np.argsort(depth.astype(np.min_scalar_type(int(depth.max()))), kind="stable")
        cuts = np.searchsorted(depth[by_depth], np.arange(1, depth.max() + 2))
        for a, b in zip(cuts[:-1], cuts[1:]):
            now = by_depth[a:b]  # in order of their ends
            ways, ends = reach[start[now]] + p[now], end[now]
            opens = np.flatnonzero(np.concatenate([[True], ends[1:] != ends[:-1]]))
            most = np.maximum.reduceat(ways, opens)
            share = np.exp(ways - np.repeat(most, np.diff(np.append(opens, len(ends)))))
            reach[ends[opens]] = most + np.log(np.add.reduceat(share, opens))
        total = np.exp(reach[start] + p - reach[end])
        opens = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1]]))
        arcs = np.diff(np.append(opens, len(end)))
        for i in range(1, int(arcs.max())):
            opens = opens[arcs > i]
            arcs = arcs[arcs > i]
            total[opens + i] += total[opens + i - 1]
        until = np.zeros(positions, np.int64)
        until[end] = np.arange(len(end))
        at, arc = len(self.until), len(self.start)
        bar = ((end + at) << 32) + np.minimum(total * 2.0**32, 2.0**32).astype(np.int64)
        for name, more in (("first", first + at), ("last", first + size + at), ("until", until + arc), ("start", start + at), ("piece", piece), ("bar", bar)):
            have = getattr(self, name)
            setattr(self, name, np.concatenate([have, more.astype(have.dtype)]))


def _draw(lattices: Lattices, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
    """Piece ids of each text."""
    split = [PART.findall(t) for t in texts]
    counts = np.array([len(s) for s in split])
    if not counts.sum():
        return [np.zeros(0, np.int64)] * len(texts)
    which = lattices.find(split)
    place = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    chance = mix(np.repeat(keys, counts) + place.astype(np.uint64) * _STEP)
    alive = np.argsort(which, kind="stable")  # equal parts together: their arcs are then near in memory
    node, begin, chance, steps = lattices.last[which[alive]], lattices.first[which[alive]], chance[alive], []
    length = np.zeros(len(which), np.int64)
    while len(alive):
        chance = mix(chance + _STEP)
        aim = (node.astype(np.int64) << 32) + (chance >> np.uint64(32)).astype(np.int64)
        arc = np.minimum(np.searchsorted(lattices.bar, aim, "right"), lattices.until[node])
        steps.append((alive, lattices.piece[arc]))
        length[alive] += 1
        node = lattices.start[arc]
        more = node != begin
        alive, node, begin, chance = alive[more], node[more], begin[more], chance[more]
    ends = np.cumsum(length)
    out = np.empty(ends[-1], np.int64)
    for i, (who, ids) in enumerate(steps):
        out[ends[who] - 1 - i] = ids
    return np.split(out, np.concatenate([[0], ends])[np.cumsum(counts)[:-1]])


def _spell(vocabulary: PieceVocabulary, ids: np.ndarray) -> np.ndarray:
    """Put the bytes of characters without a piece in their place."""
    if not len(ids) or ids.max() < vocabulary.size:
        return ids
    return np.concatenate([[i] if i < vocabulary.size else vocabulary.byte_ids[list(chr(i - vocabulary.size).encode())] for i in ids])


_loaded: dict[tuple[str, float], PieceVocabulary] = {}


def _vocabulary(path: str, flatten: float = 1.0) -> PieceVocabulary:
    if (path, flatten) not in _loaded:
        _loaded[path, flatten] = PieceVocabulary(path, flatten)
    return _loaded[path, flatten]


def sample_pieces(docs: DataFrame, model: str, seed: int = 0, flatten: float = 1.0) -> DataFrame:
    """``docs`` with ``pieces``: ids of a segmentation of ``text`` drawn at random.

    ``model`` is the path of a SentencePiece model with byte pieces on every machine.
    ``flatten`` below 1 makes unlikely segmentations more frequent.  The draw depends on
    doc_id, text and seed only; rows with equal id and text are cut alike.  Null and empty
    texts have no pieces.  A column called pieces is replaced.
    """
    docs = docs.drop("pieces")
    columns = docs.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model, flatten)
        lattices = Lattices(vocabulary)
        for whole in batches:
            for b in text_slices(whole, SLICE_BYTES):
                keys = mix(b["doc_id"].cast(pa.int64()).fill_null(-1).to_numpy().astype(np.uint64) + np.uint64(seed) * _STEP)
                ids = [_spell(vocabulary, i).astype(np.int32) for i in _draw(lattices, [t or "" for t in b["text"].to_pylist()], keys)]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*(b[c] for c in columns), pa.ListArray.from_arrays(offsets, np.concatenate(ids))], [*columns, "pieces"])

    return docs.mapInArrow(encode, docs.withColumn("pieces", F.array().cast("array<int>")).schema)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text that ``pieces`` spell; null pieces give an empty text."""
    encoded = encoded.drop("decoded")
    columns = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = _vocabulary(model).written
        for whole in batches:
            for at in range(0, len(whole), 300):
                b = whole.slice(at, 300)
                offsets, ids = b["pieces"].offsets.to_numpy(), b["pieces"].values.to_numpy()
                texts = [b"".join([written[i] for i in ids[x:y].tolist()]).decode() for x, y in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([*(b[c] for c in columns), pa.array(texts, pa.string())], [*columns, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit("").cast("string")).schema)


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document: number and hash of its pieces, and whether they decode to the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sample_pieces(read_table(spark, sf_dir, "documents").select("doc_id", "text"), model)
    return decode_pieces(encoded, model).select("doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"),
                                                (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))
