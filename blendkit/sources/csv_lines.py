"""Parse delivered CSV files, held as one row per text line, into typed blend rows.

Input: ``(file, line_no, line)``.  Each file's line 1 is its header, and columns are
matched by header name, so files may order their columns differently.  Every step
is a column expression on the line plus a join to the per-file headers, which hold the
position of each wanted column: the lines of a file are never gathered in one place.

Bad lines go to a quarantine table with a reason instead of the typed table:

* ``field_count`` - the line has a different number of fields than its header,
* ``bad_cell``    - a cell is neither a number, a missing token nor an infinity,
* ``missing_id``  - the ``ID`` cell is empty, a missing token or not a 64-bit integer,
* ``missing_label`` - a label cell is missing (training files only),
* ``header``      - the file's header lacks a required column (every line of it),
* ``no_header``   - the file has no first line (every line of it).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.schema import DEFAULT, BlendSchema

# Cell texts that mean a missing value.
MISSING_TOKENS = ("", "NA", "null", "nan", "NaN")
# A decimal number, optionally signed, with an optional exponent.
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = r"^[+-]?[0-9]+$"


@dataclass
class ParsedLines:
    """Lines with the values of good ones and the reason why others are bad.

    Both tables come from ``lines``, so store it with :meth:`write` before using both:
    otherwise each parses the text again.
    """

    lines: DataFrame       # file, line_no, line, reason, key, then the value columns
    key: str
    value_cols: list[str]

    @property
    def good(self) -> DataFrame:
        """file, line_no, key, then the value columns (DOUBLE)."""
        return self.lines.filter(F.col("reason").isNull()).select("file", "line_no", self.key, *self.value_cols)

    @property
    def quarantine(self) -> DataFrame:
        """file, line_no, line, reason."""
        return self.lines.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")

    def write(self, path: str) -> "ParsedLines":
        """Store typed and bad lines in two folders under ``path``, in one pass over the text."""
        kind = F.when(F.col("reason").isNull(), "typed").otherwise("quarantine")
        self.lines.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(path)
        return read_parsed(self.lines.sparkSession, path, self.value_cols, self.key)


def read_parsed(spark: SparkSession, path: str, value_cols: list[str], key: str = DEFAULT.key) -> ParsedLines:
    """What :meth:`ParsedLines.write` stored under ``path`` or its sub-folders."""
    schema = f"file STRING, line_no BIGINT, line STRING, reason STRING, `{key}` BIGINT, " + ", ".join(f"`{c}` DOUBLE" for c in value_cols) + ", kind STRING"
    stored = spark.read.schema(schema).parquet(path)
    return ParsedLines(stored, key, value_cols)


def _number(c: Column) -> Column:
    """Value of a cell that passed :func:`_cell_ok`; null for missing tokens."""
    return (F.when(c == "inf", F.lit(float("inf"))).when(c == "-inf", F.lit(float("-inf")))
            .when(c.rlike(DECIMAL), c.try_cast("double")))


def parse_lines(lines: DataFrame, value_cols: list[str], required_nonnull: list[str],
                key: str = DEFAULT.key, prefix: str | None = None) -> ParsedLines:
    """Parse files of ``lines`` whose name starts with ``prefix`` into typed rows."""
    if prefix:
        lines = lines.filter(F.col("file").startswith(prefix))
    wanted = [key] + value_cols
    lines = lines.withColumn("_text", F.regexp_replace("line", "\r$", ""))
    names = F.split("_text", ",", -1)
    places = F.transform(F.array(*[F.lit(c) for c in wanted]), lambda c: F.array_position(names, c).cast("int"))
    headers = lines.filter(F.col("line_no") == 1).select(
        "file", F.col("_text").alias("_header"), F.size(names).alias("_fields"), places.alias("_places"))
    body = (lines.filter((F.col("line_no") > 1) & (F.col("_text") != "")).join(headers, "file", "left")
            .filter(F.col("_header").isNull() | (F.col("_text") != F.col("_header"))))
    cells = F.transform(F.split("_text", ",", -1), lambda c: F.regexp_replace(F.trim(c), r'^"(.*)"$', "$1"))
    body = body.select("file", "line_no", "line", "_fields", "_places", cells.alias("_cells"))
    body = body.withColumn("_own", F.transform("_places", lambda i: F.get("_cells", i - 1)))
    needed = F.array(*[F.lit(wanted.index(c)) for c in required_nonnull]).cast("array<int>")
    reason = (F.when(F.col("_fields").isNull(), "no_header")
              .when(F.array_contains("_places", 0), "header")
              .when(F.size("_cells") != F.col("_fields"), "field_count")
              .when(~F.forall("_cells", _cell_ok), "bad_cell")
              .when(~F.get("_own", F.lit(0)).rlike(INTEGER) | F.get("_own", F.lit(0)).try_cast("bigint").isNull(), "missing_id")
              .when(F.exists(needed, lambda i: F.get("_own", i).isin(*MISSING_TOKENS)), "missing_label"))
    body = body.withColumn("reason", reason)
    body = body.select("file", "line_no", "line", "reason", F.get("_own", F.lit(0)).try_cast("bigint").alias(key), F.transform("_own", _number).alias("_numbers"))
    return ParsedLines(body.select("file", "line_no", "line", "reason", key, *[F.get("_numbers", F.lit(i)).alias(c) for i, c in enumerate(value_cols, 1)]), key, value_cols)


def _cell_ok(c: Column) -> Column:
    tokens = [F.lit(t) for t in MISSING_TOKENS + ("inf", "-inf")]
    return c.isin(*tokens) | c.rlike(DECIMAL)


def parse_train_lines(lines: DataFrame, s: BlendSchema = DEFAULT) -> ParsedLines:
    """Training files ``train_*.csv``: inputs and labels, labels required."""
    return parse_lines(lines, s.input_cols + s.target_cols, s.target_cols, s.key, prefix="train_")


def parse_test_lines(lines: DataFrame, s: BlendSchema = DEFAULT) -> ParsedLines:
    """Scoring files ``test_*.csv``: the inputs only."""
    return parse_lines(lines, s.input_cols, [], s.key, prefix="test_")


def long_values(good: DataFrame, value_cols: list[str], key: str = DEFAULT.key) -> DataFrame:
    """``(file, line_no, ID, column, value)``: one row per value column of each good line."""
    return good.select("file", "line_no", key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in value_cols])))
