"""Score texts with a Katz backoff model of word pairs.

A word after a known pair of words gets its Good-Turing discounted share of the pairs
with the same first word.  What the discounts set free goes to the words never seen
there, by their own frequency, with a weight that makes the probabilities after every
word sum to one.  Words outside the learnt texts share one place in the vocabulary.

Counts of all words and pairs are totalled by hash range over the whole corpus, and
each block of documents gets back those of its own words, its own pairs and the
backoff weights of its own contexts (see :mod:`blendkit.llm.blocks`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.llm import blocks as B
from blendkit.llm.languages import fold
from blendkit.llm.words import find_words, mix, text_bytes
from blendkit.sources.tables import read_table, run_dir

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
DISCOUNTED = 5  # higher counts are trusted as they are
BLOCK_BYTES = 8 << 20


class Tokens:
    """Tokens of a block in order: its words in lower case, and an end after each text."""

    def __init__(self, table):
        words = find_words(*text_bytes(table["text"]), lower=True)
        n = np.diff(words.first)
        self.row = np.repeat(np.arange(len(n)), n + 1)
        ends = np.cumsum(n + 1) - 1
        token = np.full(len(self.row), END, np.uint64)
        token[np.delete(np.arange(len(token)), ends)] = words.hash
        context = np.concatenate([[START], token[:-1]]).astype(np.uint64)[:len(token)]
        context[context == END] = START
        learn = np.asarray(table["learn"].fill_null(False)).astype(bool) if len(n) else np.zeros(0, bool)
        self.learn, self.n_tokens, self.texts = learn[self.row], n + 1, int(learn.sum())
        self.words, number = np.unique(np.append(token, START), return_inverse=True)
        self.token, self.start = number[:-1], number[-1]
        self.context = np.where(context == START, self.start, np.concatenate([[0], self.token[:-1]])[:len(token)])
        self.pair_hash = mix(context * np.uint64(0x9E3779B97F4A7C15) + token)

    def word_counts(self) -> np.ndarray:
        """Of ``words``, in the texts to learn from; the start counts once per text."""
        n = np.bincount(self.token[self.learn], minlength=len(self.words))
        n[self.start] += self.texts
        return n

    def pairs(self):
        """Sorted distinct pairs, where each first stands, which one each token ends, and their counts."""
        keys, first, number = np.unique(self.pair_hash, return_index=True, return_inverse=True)
        return keys, first, number, np.bincount(number[self.learn], minlength=len(keys))


def corpus_statistics(counted: DataFrame) -> tuple[int, int, np.ndarray]:
    """Learnt tokens, distinct ones, and discount factors for counts of 1 to :data:`DISCOUNTED`.

    Good-Turing discounts need how many pairs occur once, twice and so on: of all pairs,
    as summed up in the parts of ``counted``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums = np.sum([B.unpack(x.as_buffer())[0] for x in b["body"]], axis=0) if len(b) else np.zeros(DISCOUNTED + 3)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums.astype(np.int64))], ["at", "n"])

    found = counted.where("to_block = -1").select("body").mapInArrow(read, "at BIGINT, n BIGINT").groupBy("at").agg(F.sum("n"))
    sums = np.zeros(DISCOUNTED + 3, np.int64)
    for at, n in found.collect():
        sums[at] = n
    return int(sums[0]), int(sums[1]), discounts(sums[2:].astype(float))


def discounts(ofs: np.ndarray) -> np.ndarray:
    """Good-Turing factors from how many pairs occur 1, 2, ... times; half a count is taken off where they fail."""
    r = np.arange(1, len(ofs))
    with np.errstate(all="ignore"):
        rest = len(ofs) * ofs[-1] / ofs[0]
        d = ((r + 1) * ofs[1:] / (r * ofs[:-1]) - rest) / (1 - rest)
    return np.where(np.isfinite(d) & (d > 0) & (d < 1), d, (r - 0.5) / r)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log-probability (base 10) of each whole ``text`` under the model learnt from those with ``learn``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in learnt
    texts), train_tokens, base_score (words alone, one added to each count) and score.
    Null and empty texts are their end alone.  A null ``learn`` counts as false.  With
    nothing to learn from, every token has probability one.
    """
    docs = docs.select("doc_id", "text", "learn")
    size = B.text_size(docs)
    parts = max(1, size // BLOCK_BYTES)
    dealt = B.deal(docs, "block", size, BLOCK_BYTES)

    def counts(table: pa.Table) -> pa.Table:
        t, block = Tokens(table), table["block"][0].as_py()
        keys, _, _, pairs = t.pairs()
        n = t.word_counts()
        words, asked = B.ask(block, parts, t.words, n), B.ask(block, parts, keys, pairs)
        return pa.concat_tables([words, asked.set_column(1, "to_part", pa.array(asked["to_part"].to_numpy() + parts, pa.int32()))])

    def add(starts, n):
        yield np.add.reduceat(n.astype(np.int64), starts)

    def sum_up(part, keys, n):
        if part < parts:
            n = n[keys != START]
            return np.array([n.sum(), (n > 0).sum(), *[0] * (DISCOUNTED + 1)], np.int64)
        return np.array([0, 0, *np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]], np.int64)

    # Stored, as the discounts are needed before the counts can be used.
    path = run_dir(docs.sparkSession, "pair-counts")
    B.answer(dealt.groupBy("block").applyInArrow(counts, B.ASKED), add, sum_up).write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    total, distinct, factor = corpus_statistics(counted)
    places = total + distinct + 1

    def contexts(table: pa.Table, reply: pa.Table) -> pa.Table:
        t, block = Tokens(table), table["block"][0].as_py()
        _, first, number, mine = t.pairs()
        part = reply["from_part"].to_numpy()
        word, pair = (B.answers_in_order(reply.filter(pa.array(rows)))[0].astype(np.int64) for rows in (part < parts, part >= parts))
        credit = np.where(pair <= DISCOUNTED, factor[np.clip(pair, 1, DISCOUNTED) - 1], 1.0)
        # Each block adds its share of a pair's count, so that all blocks together add each pair once.
        ours = np.flatnonzero(mine)
        after, ends = t.context[first[ours]], t.token[first[ours]]
        mass = np.bincount(after, credit[ours] * mine[ours], len(t.words))
        own = np.bincount(after, mine[ours] / pair[ours] * (word[ends] + 1), len(t.words))
        used = np.unique(t.context)
        asked = B.ask(block, parts, t.words[used], mass[used].astype(np.float32), own[used])
        # What is known of each text by now waits for the weights of its contexts.
        alone, seen = np.log10((word[t.token] + 1) / places), pair[number] > 0
        so_far = np.where(seen, np.log10(np.maximum(credit * pair, 1e-9))[number], alone)
        sums = (np.bincount(t.row, x, len(table)) for x in (word[t.token] > 0, alone, so_far))
        return pa.concat_tables([asked, B.note(block, *sums, np.packbits(seen), word[used])])

    def sums(starts, mass, own):
        yield np.add.reduceat(mass.astype(np.float64), starts).astype(np.float32)
        yield np.add.reduceat(own, starts)

    def score(table: pa.Table, reply: pa.Table) -> pa.Table:
        t, (notes, reply) = Tokens(table), B.take_note(reply)
        known, base, so_far, seen, follows = notes
        mass, own = (x.astype(float) for x in B.answers_in_order(reply))
        _, context = np.unique(t.context, return_inverse=True)
        # Where only trusted counts follow, one more token is assumed, so that something is left for new words.
        whole = np.where(follows - mass > 1e-4 * follows, follows, follows + 1.0)
        with np.errstate(divide="ignore", invalid="ignore"):
            back = np.where(follows > 0, (1 - mass / whole) / np.maximum(1 - own / places, 0.5 / places), 1.0)
        weight = np.where(np.unpackbits(seen, count=len(context)), -np.log10(np.maximum(whole, 1))[context], np.log10(back)[context])
        rows = len(table)
        return pa.table({
            "doc_id": table["doc_id"], "n_tokens": pa.array(t.n_tokens, pa.int64()), "n_known": pa.array(known.astype(np.int64)),
            "train_tokens": pa.array(np.full(rows, total, np.int64)), "base_score": base, "score": so_far + np.bincount(t.row, weight, rows)})

    weighed = B.answer(dealt.groupBy("block").cogroup(counted.where("to_block >= 0").groupBy("to_block")).applyInArrow(contexts, B.ASKED), sums)
    return dealt.groupBy("block").cogroup(weighed.groupBy("to_block")).applyInArrow(
        score, "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE, score DOUBLE")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, learnt from six sevenths of them."""
    held_out = fold("doc_id", 7) == 2
    scored = score_texts(read_table(spark, sf_dir, "documents").withColumn("learn", ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
