"""Identify the language of texts with a string kernel.

Two texts are alike as far as they contain the same character n-grams: the kernel is
the number of common distinct 1- to 3-grams over the root of the product of both
counts.  Landmark texts span the feature space (Nyström), and one ridge regression
per language separates it from the others.  Texts are scored in batches by matrix
products with the landmarks' n-grams and the regression weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.llm.words import text_bytes
from blendkit.sources.tables import read_table

UNKNOWN = "und"
BITS = 6  # a character class takes six bits
SPACE = 1 << (3 * BITS)
SKIP = 255
# Letters in lower case are 1 to 26; bytes inside longer characters keep five bits, which
# joins the cases of Latin letters; their first bytes are skipped; the rest is a boundary.
_CLASS = np.zeros(256, np.uint8)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:192] = 27 + (np.arange(128, 192) & 31)
_CLASS[192:] = SKIP


def text_grams(column) -> Iterator[np.ndarray]:
    """Codes of the n-grams of each text, repeated as they occur; n in the code's range."""
    data, offsets = text_bytes(column)
    for a, b in zip(offsets[:-1], offsets[1:]):
        c = _CLASS[data[a:b]]
        c = c[c != SKIP].astype(np.int32)
        c = c[np.concatenate([[True], (c[1:] != 0) | (c[:-1] != 0)])] if len(c) else c
        pair = (c[:-1] << BITS) | c[1:]
        yield np.concatenate([c + 2 * SPACE, pair + SPACE, (pair[:-1] << BITS) | c[2:]])


@dataclass
class LanguageModel:
    """``weights`` maps similarities to the landmarks, and a constant, to one score per language."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray  # landmark x gram, scaled by the root of its n-gram count
    weights: np.ndarray

    def scores(self, texts) -> np.ndarray:
        out, seen = [], np.zeros(2 * SPACE + (1 << BITS), np.uint8)
        present, size = np.zeros((256, len(self.grams)), np.float32), np.ones(256, np.float32)

        def flush(n: int) -> None:
            near = present[:n] @ self.landmarks.T / np.sqrt(size[:n, None])
            out.append(near @ self.weights[:-1] + self.weights[-1])

        n = 0
        for codes in text_grams(texts):
            seen[codes] = 1
            present[n] = seen[self.grams]
            size[n] = max(1, np.count_nonzero(seen))
            seen[codes] = 0
            n += 1
            if n == len(present):
                flush(n)
                n = 0
        flush(n)
        return np.concatenate(out)


def fit_languages(labelled: DataFrame, per_language: int = 500, landmarks: int = 400, ridge: float = 1e-2) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``; None without a labelled text.

    A language is learnt from about ``per_language`` texts, chosen by a hash of the text,
    and never from more than twice as many; the fit costs the same for any table.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))])
    draw = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes = [np.unique(c).astype("<i4").tobytes() for c in text_grams(b["text"])]
            yield pa.RecordBatch.from_arrays([b["lang"], pa.array(codes, pa.binary())], ["lang", "codes"])

    # Of copies of one text, one is enough.
    drawn = labelled.where(draw < share[F.col("lang")]).mapInArrow(distinct, "lang STRING, codes BINARY").distinct()
    rows = sorted((r["lang"], bytes(r["codes"])) for r in drawn.limit(2 * per_language * len(languages)).collect())
    rng = np.random.default_rng(7)
    rows = [rows[i] for i in rng.permutation(len(rows))]
    codes = [np.frombuffer(c, "<i4") for _, c in rows]
    marks, taken = [], dict.fromkeys(languages, 0)
    for i, (lang, _) in enumerate(rows):
        if taken[lang] * len(languages) < landmarks and len(codes[i]):
            taken[lang] += 1
            marks.append(i)
    if not marks:
        return None
    grams = np.unique(np.concatenate([codes[i] for i in marks]))
    root = np.sqrt([max(1, len(c)) for c in codes]).astype(np.float32)
    basis = np.stack([np.isin(grams, codes[i], assume_unique=True) / root[i] for i in marks]).astype(np.float32)
    near = np.stack([basis @ np.isin(grams, c, assume_unique=True).astype(np.float32) for c in codes]) / root[:, None]
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    z = np.hstack([near @ whiten, np.ones((len(near), 1))])
    target = np.where(np.array([r[0] for r in rows])[:, None] == np.array(languages), 1.0, -1.0)
    balance = 1 / (target > 0).sum(0).clip(1)[np.argmax(target, 1)][:, None]
    balance /= balance.mean()
    fit = np.linalg.solve(z.T @ (z * balance) + ridge * np.diag([1.0] * keep.sum() + [0.0]) + 1e-9 * np.eye(z.shape[1]), z.T @ (target * balance))
    return LanguageModel(languages, grams, basis, np.vstack([whiten @ fit[:-1], fit[-1:]]).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), from the whole ``text`` alone.

    ``und`` with score 0 where text is null or has no letter, or without a model.
    Columns called lang_pred or score are replaced, others kept.
    """
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns
    letters = next(n for n in ("has_letter", "has_letter_", "has_letter__") if n not in columns)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            known = b[letters].fill_null(False).to_numpy(zero_copy_only=False)
            names, score = np.full(len(b), UNKNOWN, object), np.zeros(len(b))
            if model is not None and len(b):
                all_scores = model.scores(b["text"])
                best = all_scores.argmax(1)
                names[known] = np.array(model.languages, object)[best[known]]
                score[known] = np.clip((all_scores.max(1)[known] + 1) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays([*(b[c] for c in columns), pa.array(names, pa.string()), pa.array(score, pa.float64())], [*columns, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    for f in schema.fields[-2:]:
        f.nullable = True
    return docs.withColumn(letters, F.col("text").rlike(r"\p{L}")).mapInArrow(predict, schema)


def fold(key: str, folds: int):
    """Which of so many folds a row falls in, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those with a label."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    found = identify(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
