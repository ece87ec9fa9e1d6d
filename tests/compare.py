"""Comparing a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ledger_entries", "statement_files", "statement_rows", "labelled_phrases", "state_advice")


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if type(v).__name__ == "NaTType":
        return None
    return v


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] or a == b
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, keys, columns=None, rel=1e-9):
    """Rows of ``spark_df`` equal ``expected`` after sorting on ``keys`` (floats within ``rel``)."""
    actual = spark_df.toPandas()
    columns = list(columns or actual.columns)
    assert list(expected.columns) == columns or set(expected.columns) >= set(columns), (expected.columns, columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def rows(df):
        out = []
        for rec in df[columns].itertuples(index=False):
            out.append([_norm(v) for v in rec])
        idx = [columns.index(k) for k in keys]
        return sorted(out, key=lambda r: tuple((r[i] is None, str(r[i])) for i in idx))

    a_rows, e_rows = rows(actual), rows(expected)
    for ra, re_ in zip(a_rows, e_rows):
        for c, x, y in zip(columns, ra, re_):
            assert _same(x, y, rel), f"column {c}: {x!r} != {y!r}\n  actual row {ra}\n  expected row {re_}"
