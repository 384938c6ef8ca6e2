"""Find secrets in texts, with DataFrame functions only.

Rules find assignments to secret-like names, access keys and long hexadecimal strings.
Beyond the rules, a token is reported if it looks drawn at random: two Markov models of
characters, one of what the rules found and one of ordinary identifiers, give each pair of
neighbouring characters a log-likelihood ratio, and the mean over the token decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"(AKIA[A-Z0-9]+)()"
HEX = r"([0-9a-f]+)()"
# Kind, pattern with the match as first group, the group that must be long, its least length.
RULES = (("assign", ASSIGN, 2, 6), ("access", ACCESS, 1, 20), ("hex", HEX, 1, 24))
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = r"([A-Za-z0-9+/_=-]{20,})()"
RANDOM = "random"
LEAST_RATIO = 2.5  # names in code, paths and links stay below it, random keys above
SPAN = "array<struct<start:int,kind:string,end:int,value:string>>"


def worth_a_look(text: Column, kind: str) -> Column:
    """Cheap test that any text with a match of this kind passes, and few others."""
    if kind == "assign":
        low = F.lower(text)
        named = F.lit(False)
        for word in ("password", "passwd", "secret", "token", "apikey", "api_key"):
            named = named | F.contains(low, F.lit(word))
        return (F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))) & named
    if kind == "access":
        return F.contains(text, F.lit("AKIA"))
    if kind == "hex":
        return text.rlike("[0-9a-f]{24}")
    return text.rlike("[0-9]") & text.rlike("[A-Za-z0-9+/_=-]{20}")


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches that do not overlap, as structs in order; too short ones are dropped after matching."""
    whole = F.lit(r"(?s)\G(.*?)" + pattern)
    found = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(0)).alias("all"), F.regexp_extract_all(text, whole, F.lit(2)).alias("own"),
                         F.regexp_extract_all(text, whole, F.lit(group + 1)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, m: Column) -> Column:
        end = state["at"] + F.length(m["all"])
        span = F.struct((end - F.length(m["own"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(worth_a_look(text, kind), F.aggregate(found, start, step, lambda s: s["spans"])).otherwise(F.array().cast(SPAN))


def identifiers(text: Column) -> Column:
    """The words of a text joined up as names in code, paths or links are, in one of seven ways that a hash picks."""
    gap, number = r"[^A-Za-z0-9]+", F.pmod(F.xxhash64(text), F.lit(1000)).cast("string")
    joints = [F.lit("_"), F.lit("-"), F.lit("/"), F.concat(F.lit("_"), number, F.lit("_")), F.concat(number, F.lit("-"))]
    ways = [F.regexp_replace(text, F.lit(gap), j) for j in joints] + [F.upper(F.regexp_replace(text, gap, "_"))]
    way, name = F.pmod(F.xxhash64(text, F.lit("way")), F.lit(len(ways) + 1)), F.when(F.lit(False), "")
    for i, joined_up in enumerate(ways):
        name = name.when(way == i, joined_up)
    return name.otherwise(F.regexp_replace(F.initcap(F.regexp_replace(text, gap, " ")), " ", ""))


def pair_ratios(docs: DataFrame, sample: int = 20_000) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each character after each other one.

    Learnt from about ``sample`` rows, chosen by a hash: keys and hexadecimal strings that
    the rules find are the random examples.  Ordinary ones are :func:`identifiers` made of the words of
    texts without such a match or a long token with digits.  A larger table costs no more to learn from.
    """
    share = max(1, docs.count() // sample)
    text = F.coalesce(F.col("text"), F.lit(""))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(share)) == 0).select(text.alias("text"))
    looks = F.lit(False)
    for kind, *_ in RULES:
        looks = looks | worth_a_look(F.col("text"), kind)

    def pairs(rows: DataFrame, strings: Column) -> dict[str, int]:
        two = rows.select(F.explode(strings).alias("value")).select(
            F.explode(F.regexp_extract_all("value", F.lit(r"(?=([A-Za-z0-9+/_=-]{2}))"), F.lit(1))).alias("pair"))
        return {r["pair"]: r["count"] for r in two.groupBy("pair").count().collect()}  # at most one per pair of the alphabet

    keys = F.concat(*[F.transform(matches(F.col("text"), *r), lambda s: s["value"]) for r in RULES[1:]])
    random = pairs(chosen.where(looks), keys)
    ordinary = pairs(chosen.where(~(looks | worth_a_look(F.col("text"), RANDOM))), F.array(identifiers(F.col("text"))))
    # Keys drawn from letters of both cases and digits, not only from hexadecimal digits, are as random.
    out, flat, words = [], 1.0 / len(ALPHABET), sum(ordinary.values())
    single = {b: (sum(ordinary.get(a + b, 0) for a in ALPHABET) + 0.5) / (words + 0.5 * len(ALPHABET)) for b in ALPHABET}
    for a in ALPHABET:
        seen, usual = sum(random.get(a + b, 0) for b in ALPHABET), sum(ordinary.get(a + b, 0) for b in ALPHABET)
        for b in ALPHABET:
            p = 0.5 * flat + 0.5 * (random.get(a + b, 0) + flat) / (seen + 1)
            q = (ordinary.get(a + b, 0) + 20 * single[b]) / (usual + 20)
            out.append(math.log(p / q))
    return out


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with ``secrets``: array of (start, kind, end, value), in order of start, then kind.

    Positions are in characters (code points), the end exclusive.  Rule matches of one
    kind do not overlap; kinds may.  Tokens of kind ``random`` (20 characters or more,
    with a letter, a digit and a mean ratio of at least ``least_ratio``) lie outside all rule matches.
    Null and empty texts have none.  A column called secrets is replaced.
    """
    ratios = pair_ratios(docs) if ratios is None else ratios
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    rules = F.concat(*[matches(text, *r) for r in RULES])

    def ratio(token: Column) -> Column:
        place = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
        both = F.zip_with(F.slice(place, F.lit(1), F.length(token) - 1), F.slice(place, F.lit(2), F.length(token) - 1),
                          lambda a, b: F.get(table, a * len(ALPHABET) + b))
        return F.aggregate(both, F.lit(0.0), lambda s, x: s + x) / (F.length(token) - 1)

    tokens = matches(text, RANDOM, TOKEN, 1, 20)
    found = docs.drop("secrets").withColumn("secrets", rules)
    apart = F.filter(tokens, lambda t: t["value"].rlike("[0-9]") & t["value"].rlike("[A-Za-z]") & ~F.exists(
        F.col("secrets"), lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    found = found.withColumn("secrets", F.concat("secrets", F.filter(apart, lambda t: ratio(t["value"]) >= least_ratio)))
    order = {k: i for i, k in enumerate([r[0] for r in RULES] + [RANDOM])}

    def rank(kind: Column) -> Column:
        return F.array_position(F.array(*[F.lit(k) for k in order]), kind)

    keyed = F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), rank(s["kind"]).alias("rank"), s.alias("own")))
    return found.withColumn("secrets", F.transform(F.array_sort(keyed), lambda s: s["own"]))


def redact(found: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace what :func:`find_secrets` found by ``mark``, overlapping spans by one; drops ``secrets``."""
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        fresh = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"))

    clean = F.aggregate("secrets", start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(text)).drop("secrets")


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by rule, a digest of the rules' spans, and all spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r[0]))).cast("bigint").alias(f"n_{r[0]}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
