"""Allow or block URLs by rules and, where none fits, by how they are written.

Two smoothed Markov models of characters are learnt from the URLs that the rules allow
and block.  Contexts of two, one and no preceding characters are blended by how varied
their continuations are.  A URL's mean log-likelihood difference per character decides,
against a threshold calibrated on URLs kept out of the learning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.llm.blocks import spare_name
from blendkit.llm.words import text_bytes
from blendkit.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = LOWER + "0123456789./-_:?=&#%+~@,;!$'()*[]"
K = 64  # character classes; 0 stands before the start, 63 for all others
_CLASS = np.full(256, K - 1, np.int32)
_CLASS[np.frombuffer((SYMBOLS + UPPER).encode(), np.uint8)] = [*range(1, len(SYMBOLS) + 1), *range(1, 27)]


@dataclass(frozen=True)
class Rule:
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for null and for URLs without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _triples(column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code of each character after its two predecessors, the row it is in, and the rows' lengths."""
    data, offsets = text_bytes(column)
    n = np.diff(offsets)
    row = np.repeat(np.arange(len(n)), n)
    c, place = _CLASS[data], np.arange(len(data)) - offsets[:-1][row]
    one = np.where(place >= 1, np.roll(c, 1), 0)
    two = np.where(place >= 2, np.roll(c, 2), 0)
    return (two * K + one) * K + c, row, n


def _log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each character class after each two, from their counts."""
    p = np.full(K, 1 / K)
    for order in (0, 1, 2):
        n = counts.sum(axis=tuple(range(2 - order)))
        varied = np.count_nonzero(n, axis=-1)[..., None] + 1
        p = (n + varied * p) / (n.sum(axis=-1, keepdims=True) + varied)
    return np.log(p)


@dataclass
class UrlModel:
    ratios: np.ndarray
    threshold: float = 0.0

    def scores(self, urls) -> np.ndarray:
        """Mean log-likelihood difference per character; above 0 reads like an allowed URL."""
        codes, row, n = _triples(urls)
        return np.bincount(row, self.ratios[codes], len(n)) / np.maximum(n, 1)


def fit_urls(judged: DataFrame) -> UrlModel | None:
    """Learn from ``url`` and ``allowed`` (boolean); None unless there are both kinds.

    Four fifths of the URLs, by a hash, are counted; the threshold is the one that gets
    the most of the rest right, both kinds weighing the same.
    """
    judged = judged.where("url is not null and allowed is not null").withColumn("aside", F.pmod(F.xxhash64("url"), F.lit(5)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes, row, _ = _triples(b["url"])
            keys, n = np.unique(codes * 2 + b["allowed"].to_numpy(zero_copy_only=False)[row], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(n)], ["code", "n"])

    # At most one row for each three character classes and verdict.
    found = judged.where("not aside").select("url", "allowed").mapInArrow(count, "code INT, n BIGINT").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * K**3)
    counts[found["code"].to_numpy()] = found["n"].to_numpy()
    blocked, allowed = counts.reshape(-1, 2).T.reshape(2, K, K, K)
    if not (blocked.any() and allowed.any()):
        return None
    model = UrlModel((_log_likelihoods(allowed) - _log_likelihoods(blocked)).ravel().astype(np.float32))
    steps = 400  # the score range -2 to 2 in hundredths
    rated = judged.where("aside").select("url", "allowed")
    score = _rated(rated, model, "score").select("allowed", F.greatest(F.lit(0), F.least(F.lit(steps), F.round((F.col("score") + 2) * 100))).cast("int").alias("step"))
    tally = np.zeros((2, steps + 1))
    for r in score.groupBy("allowed", "step").count().collect():
        tally[int(r["allowed"]), r["step"]] = r["count"]
    right = np.cumsum(tally[0]) / max(1, tally[0].sum()) - np.cumsum(tally[1]) / max(1, tally[1].sum())
    best = np.flatnonzero(right >= right.max() - 1e-12)
    model.threshold = (best[len(best) // 2] + 0.5) / 100 - 2 if tally.sum(1).all() else 0.0
    return model


def _rated(urls: DataFrame, model: UrlModel, name: str) -> DataFrame:
    columns = urls.columns

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*(b[c] for c in columns), pa.array(model.scores(b["url"]), pa.float64())], [*columns, name])

    return urls.mapInArrow(rate, urls.withColumn(name, F.lit(0.0)).schema)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule (text of the longest rule that fits ``url``) and verdict.

    The longest rule decides; without one the model does, learnt from the URLs of
    ``pages`` that have one.  ``default`` is for null and empty URLs and for tables
    without both kinds of examples.  Columns of the added names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col("url"))
    found = pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.host)):  # later ones go first
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    found = found.withColumns({"rule": rule, "verdict": verdict})
    model = fit_urls(found.select("url", (F.col("verdict") == "allow").alias("allowed")))
    if model is None:
        return found.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    score = spare_name(found, "score")
    own = F.when(F.coalesce(F.col("url"), F.lit("")) == "", default).when(F.col(score) >= model.threshold, "allow").otherwise("block")
    return _rated(found, model, score).withColumn("verdict", F.coalesce("verdict", own)).drop(score)


PAGE_RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL, judged by host and path rules and, without one, by the model."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
