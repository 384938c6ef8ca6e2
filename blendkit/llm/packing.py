"""Pack tokenised documents into training sequences of a fixed length.

Which documents share a sequence depends on their lengths only, and there are no more
lengths than tokens in a sequence.  So the packing is computed from a count per length:
pieces above a third of the capacity, at most two of which fit together, are matched
greedily, the longest with the longest that fits; shorter ones go, longest first, to
the tightest gap left.  Each step places many equal pieces at once.  Spark numbers the
pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blendkit.llm.blocks import spare_name
from blendkit.llm.words import find_words, text_bytes, text_slices
from blendkit.sources.tables import read_table, run_dir

SEPARATOR = "~"  # a rare word of one token
KEPT_WORDS = 1_000_000
SLICE_BYTES = 1 << 21  # of text at once
_IS_LETTER = np.array([c < 128 and chr(c).isalpha() for c in range(256)])
_IS_CAPITAL = np.array([65 <= c < 91 for c in range(256)])
# Apostrophes belong to the letters after them, and these brackets may enclose a special token.
_IS_MARK = np.array([33 <= c < 127 and not chr(c).isalnum() and chr(c) not in "'<|>" for c in range(256)])


def simplified(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with the same tokens and fewer different words: in lower case, with spaces between letters and marks.

    A capital before a character that may combine with it stays: some have no composed
    form where the small letter has one.
    """
    if b"<|" not in data.tobytes():  # in lower case it could become a special token
        capital = _IS_CAPITAL[data]
        capital[:-1] &= data[1:] < 0xCC
        data = data + capital.view(np.uint8) * np.uint8(32)
    letter, mark = _IS_LETTER[data], _IS_MARK[data]
    cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
    return np.insert(data, cuts, 32), offsets + np.searchsorted(cuts, offsets, "right")


class WordTokens:
    """Token ids of texts, with a memory of words by their 64-bit hashes.

    For tokenizers that drop white space and case, and never join across white space or
    between a letter and a mark, so that a text's ids are those of its words in turn.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        (self.separator,) = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[int, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _keep(self, run: list[tuple[int, bytes]], ids: np.ndarray, ends: np.ndarray, gap: int = 0) -> None:
        """Note the tokens of each word of a run, which end at ``ends`` and have ``gap`` tokens between them."""
        written, at = ids.tobytes(), 0
        for (h, _), end in zip(run, (ends * 4).tolist(), strict=True):
            self.known[h] = written[at:end]
            at = end + 4 * gap

    def _learn(self, words: dict[int, bytes]) -> None:
        """Ask the tokenizer for words, many at a time.

        A word of letters has one token that ends a word, its last.  Runs where others turn
        up, and words with anything but letters, are asked for again with separators.
        """
        plain, others = [], []
        for h, w in words.items():
            (plain if w.decode().isalpha() else others).append((h, w))
        runs = [plain[i:i + 500] for i in range(0, len(plain), 500)]
        for run, ids in zip(runs, self._ids([b" ".join([w for _, w in run]).decode() for run in runs])):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(run):
                self._keep(run, ids, ends)
            else:
                others += run
        alone = [(h, w) for h, w in others if SEPARATOR.encode() in w]
        for word, ids in zip(alone, self._ids([w.decode() for _, w in alone])):
            self._keep([word], ids, np.array([len(ids)]))
        others = [(h, w) for h, w in others if SEPARATOR.encode() not in w]
        runs, between = [others[i:i + 500] for i in range(0, len(others), 500)], f" {SEPARATOR} ".encode()
        for run, ids in zip(runs, self._ids([between.join([w for _, w in run]).decode() for run in runs])):
            self._keep(run, ids, np.append(np.flatnonzero(ids == self.separator), len(ids)), 1)

    def encode(self, column) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of an Arrow column one after another, and where each text's begin; one more entry for the end."""
        data, offsets = simplified(*text_bytes(column))
        words = find_words(data, offsets)
        distinct, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        hashes, raw = distinct.tolist(), data.tobytes()
        places = zip(hashes, words.start[first].tolist(), words.end[first].tolist())
        new = {h: raw[a:b] for h, a, b in places if h not in self.known}
        if new:
            self._learn(new)
        found = [self.known[h] for h in hashes]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        count = lengths[which]
        ends = np.cumsum(count)
        begins = (np.cumsum(lengths) - lengths)[which]
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(begins - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.append(0, ends)[words.first]


_loaded: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of each text and ``end_id``, cut into pieces of ``capacity`` where longer.

    ``tokenizer`` is the path of a tokenizer file on every machine.  Returns doc_id,
    piece, start and length in tokens, and ids (little-endian unsigned 32-bit).  Null
    and empty texts are the end id alone; every input row gives its own pieces.
    """
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if tokenizer not in _loaded:
            _loaded[tokenizer] = WordTokens(tokenizer)
        for whole in batches:
            for batch in text_slices(whole, SLICE_BYTES):
                ids, first = _loaded[tokenizer].encode(batch["text"])
                ids = np.insert(ids, first[1:], end_id)
                tokens = np.diff(first) + 1
                pieces = -(-tokens // capacity)
                row = np.repeat(np.arange(len(batch)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(capacity, tokens[row] - piece * capacity)
                ends = pa.py_buffer(np.append(0, np.cumsum(length) * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length),
                     pa.Array.from_buffers(pa.binary(), len(row), [None, ends, pa.py_buffer(ids.astype("<u4"))])],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema)


def place_lengths(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for pieces, given how many there are of each length.

    Rows (length, first, bins, each, sequence, offset): pieces ``first`` and up of this
    length go, ``each`` at a time, to ``bins`` sequences from ``sequence`` on, at ``offset``.
    """
    left, used, places, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int, int]]] = {}  # room -> (sequence, bins, offset)
    rooms: list[int] = []

    def put(length: int, bins: int, each: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], bins, each, sequence, offset))
        used[length] += bins * each
        left[length] -= bins * each

    def leave(room: int, sequence: int, bins: int) -> None:
        if room and bins:
            if room not in gaps:
                gaps[room] = []
                insort(rooms, room)
            gaps[room].append((sequence, bins, capacity - room))

    large = sorted(n for n in counts if 3 * n > capacity and counts[n])
    while large:
        top = large[-1]
        fit = bisect_right(large, capacity - top) - 1
        mate = large[fit] if fit >= 0 else 0
        if mate == top and left[top] == 1:
            mate = large[fit - 1] if fit else 0
        if mate == top:
            bins = left[top] // 2
            put(top, bins, 2, sequences, 0)
        else:
            bins = min(left[top], left[mate]) if mate else left[top]
            put(top, bins, 1, sequences, 0)
            if mate:
                put(mate, bins, 1, sequences, top)
        leave(capacity - top - mate, sequences, bins)
        sequences += bins
        large = [n for n in large if left[n]] if not (left[top] and (not mate or left[mate])) else large
    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_right(rooms, length - 1)
            if at == len(rooms):
                bins = -(-left[length] // (capacity // length))
                leave(capacity, sequences, bins)
                sequences += bins
                continue
            room = rooms[at]
            sequence, bins, offset = gaps[room].pop()
            if not gaps[room]:
                del gaps[room], rooms[at]
            each = min(room // length, left[length])
            full = min(bins, left[length] // each)
            put(length, full, each, sequence, offset)
            leave(room - each * length, sequence, full)
            leave(room, sequence + full, bins - full)
    return np.array(sorted(places), np.int64).reshape(-1, 6)


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each lies in the packed sequences.

    ``pieces`` is read twice, so it should be a stored table; ``length`` must be 1 to
    ``capacity``.  Columns called sequence_id or offset are replaced, others kept.
    Offsets in a sequence follow each other without gaps.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most one row per length
    places = place_lengths(counts, capacity)
    columns = pieces.columns
    # Number the pieces of each length: within a share of them, then by the shares before it.
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part, rank = spare_name(pieces, "part"), spare_name(pieces, "rank")
    dealt = pieces.withColumn(part, F.pmod(F.xxhash64(*[c for c in ("doc_id", "piece") if c in columns]), F.lit(shares)))
    before = Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    earlier = spare_name(dealt, "earlier")
    offsets = (dealt.groupBy("length", part).agg(F.count("*").alias("n"))
               .select("length", part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(earlier)))
    own = Window.partitionBy("length", part).orderBy(*[c for c in ("doc_id", "piece") if c in columns])
    numbered = (dealt.withColumn(rank, F.row_number().over(own) - 1).join(offsets, ["length", part])
                .withColumn(rank, F.col(rank) + F.col(earlier)).select(*columns, rank))
    keys = places[:, 0] * (1 << 40) + places[:, 1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, place = b["length"].to_numpy(), b[rank].to_numpy()
            _, first, _, each, sequence, offset = places[np.searchsorted(keys, length * (1 << 40) + place, "right") - 1].T
            own = [b[c] for c in columns] + [pa.array(sequence + (place - first) // each), pa.array(offset + (place - first) % each * length)]
            yield pa.RecordBatch.from_arrays(own, [*columns, "sequence_id", "offset"])

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    return numbered.mapInArrow(look_up, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Tokenise and pack whole documents: the ids of each piece and its place; see :func:`token_pieces` and :func:`pack_pieces`."""
    spark = docs.sparkSession
    path = run_dir(spark, "token-pieces")
    pieces = token_pieces(docs, tokenizer, capacity)
    pieces.write.option("compression", "zstd").parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens: the place of each piece, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
