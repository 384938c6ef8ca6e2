"""Comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("blend_train", "blend_test", "blend_csv_lines", "edge_blends")


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_frames_close(got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None = None,
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    order = keys or list(got.columns)
    got = got.sort_values(order, kind="mergesort", na_position="last").reset_index(drop=True)
    want = want.sort_values(order, kind="mergesort", na_position="last").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(b):
            x = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            y = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            same = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True) | (x == y)
            bad = np.flatnonzero(~same)
            assert bad.size == 0, f"column {c}: {bad.size} mismatches, first rows {bad[:5]}: {x[bad[:5]]} vs {y[bad[:5]]}"
        else:
            assert a.astype(object).where(a.notna(), None).tolist() == b.astype(object).where(b.notna(), None).tolist(), c


def check_against_sql(df, sf_dir: str, sql: str, keys: list[str] | None = None, **tol) -> pd.DataFrame:
    got = to_pandas(df)
    want = duck(sf_dir, sql)
    assert_frames_close(got, want, keys, **tol)
    return got
