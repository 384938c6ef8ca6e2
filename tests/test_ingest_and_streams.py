import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from blendkit.plans import ingest_queries as I
from blendkit.plans import profile_queries as P
from blendkit.plans import stream_queries as SQ
from blendkit.schema import DEFAULT as S
from blendkit.streaming import jobs
from tests.helpers import assert_frames_close, duck, to_pandas

TOKENS = {"", "NA", "null", "nan", "NaN"}
NUM = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _parse_files(lines: pd.DataFrame, prefix: str, labels: bool):
    """Line-by-line parse in plain Python, to compare with the Spark job."""
    good = []
    required = [S.key] + S.input_cols + (S.target_cols if labels else [])
    for name, g in lines[lines.file.str.startswith(prefix)].groupby("file"):
        g = g.sort_values("line_no")
        header = g.line.iloc[0].rstrip("\r")
        names = header.split(",")
        if any(c not in names for c in required):
            continue
        for line_no, line in zip(g.line_no.iloc[1:], g.line.iloc[1:]):
            if line == "" or line == header:
                continue
            cells = [c.strip() for c in re.sub("\r$", "", line).split(",")]
            cells = [c[1:-1] if len(c) >= 2 and c[0] == '"' and c[-1] == '"' else c for c in cells]
            if len(cells) != len(names):
                continue
            if not all(c in TOKENS or c in ("inf", "-inf") or NUM.match(c) for c in cells):
                continue
            row = dict(zip(names, cells))
            if not re.match(r"^[+-]?[0-9]+$", row[S.key]):
                continue

            def val(c):
                t = row[c]
                return None if t in TOKENS else float(t)
            if labels and any(val(t) is None for t in S.target_cols):
                continue
            good.append({"file": name, "line_no": line_no, "ID": int(row[S.key]),
                         **{c: val(c) for c in required[1:]}})
    return pd.DataFrame(good)


def test_ingest_train_matches_python_parser(spark, odd_dir):
    lines = duck(odd_dir, "SELECT * FROM blend_csv_lines")
    want = _parse_files(lines, "train_", labels=True)
    cols = S.input_cols + S.target_cols
    want_long = want.melt(id_vars=["file", "line_no", "ID"], value_vars=cols, var_name="column", value_name="value")
    got = to_pandas(I.ingest_train_csv(spark, odd_dir))
    assert_frames_close(got, want_long[["file", "line_no", "ID", "column", "value"]], ["file", "line_no", "column"])


def test_ingest_test_matches_python_parser(spark, odd_dir):
    lines = duck(odd_dir, "SELECT * FROM blend_csv_lines")
    want = _parse_files(lines, "test_", labels=False)[["file", "line_no", "ID"] + S.input_cols]
    got = to_pandas(I.ingest_test_csv(spark, odd_dir))
    assert_frames_close(got, want, ["file", "line_no"])


def _stage(spark, src, dest, parts):
    spark.read.parquet(src).repartition(parts).write.mode("overwrite").parquet(dest)
    return dest


def test_stream_audits_survive_restarts(spark, odd_dir, scratch):
    src = _stage(spark, os.path.join(odd_dir, "blend_train.parquet"), f"{scratch}/landing", 12)
    out, ck = f"{scratch}/missing", f"{scratch}/ck-missing"
    jobs.missing_counts_stream(spark, src, out, ck, max_files=1, stop_after_batches=1)
    want = to_pandas(P.missing_counts(spark, odd_dir))
    assert 0 < to_pandas(jobs.read_missing_counts(spark, out)).missing.sum() < want.missing.sum()
    jobs.missing_counts_stream(spark, src, out, ck, max_files=1)
    got = to_pandas(jobs.read_missing_counts(spark, out))
    assert_frames_close(got, want, ["column"])
    out2, ck2 = f"{scratch}/fs", f"{scratch}/ck-fs"
    jobs.fraction_sum_stream(spark, src, out2, ck2, max_files=1, stop_after_batches=1)
    assert 0 < jobs.read_fraction_sum(spark, out2).first()["rows"] < spark.read.parquet(src).count()
    jobs.fraction_sum_stream(spark, src, out2, ck2, max_files=2)
    assert_frames_close(to_pandas(jobs.read_fraction_sum(spark, out2)), to_pandas(P.fraction_sum_audit(spark, odd_dir)))


def test_stream_ingest_survives_restarts(spark, odd_dir, scratch):
    lines = spark.read.parquet(os.path.join(odd_dir, "blend_csv_lines.parquet"))
    for i in range(6):
        lines.withColumn("file", F.concat("file", F.lit(f"-{i}"))).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    src = f"{scratch}/landing"
    out, ck = f"{scratch}/ingest", f"{scratch}/ck-ingest"
    jobs.ingest_train_stream(spark, src, out, ck, max_files=1, stop_after_batches=1)
    want = to_pandas(I.ingest_train_csv(spark, odd_dir))
    before = jobs.read_ingested(spark, out).count()
    jobs.ingest_train_stream(spark, src, out, ck, max_files=1)
    got = to_pandas(jobs.read_ingested(spark, out))
    assert before < len(got)
    want = pd.concat([want.assign(file=want.file + f"-{i}") for i in range(6)])
    assert_frames_close(got, want, ["file", "line_no", "column"])


@pytest.mark.parametrize("name", ["stream_missing_counts", "stream_fraction_sum_audit", "stream_ingest_train_csv"])
def test_registered_streams_run_on_tables(spark, sf0001, name):
    assert getattr(SQ, name)(spark, sf0001).count() > 0


def test_odd_ids_headers_and_files(spark):
    from blendkit.sources.csv_lines import parse_lines
    # Invented lines: an ID too long for 64 bits, a header with a carriage return and its copy, a file without header.
    rows = [("a", 1, "x,ID\r"), ("a", 2, "1.5,7"), ("a", 3, "x,ID"), ("a", 4, "2,12345678901234567890"), ("a", 5, "inf,8\r"), ("a", 6, ""),
            ("b", 2, "1,2"), ("c", 1, "ID,y"), ("c", 2, "1,2"), ("d", 1, "ID,x"), ("d", 2, "3,NA")]
    parsed = parse_lines(spark.createDataFrame(rows, "file STRING, line_no BIGINT, line STRING"), ["x"], ["x"])
    assert {tuple(r) for r in parsed.good.collect()} == {("a", 2, 7, 1.5), ("a", 5, 8, math.inf)}
    assert {(r["file"], r["line_no"], r["reason"]) for r in parsed.quarantine.collect()} == {
        ("a", 4, "missing_id"), ("b", 2, "no_header"), ("c", 2, "header"), ("d", 2, "missing_label")}
