"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("sale_feed", "feed_pages", "zip_views")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    con.close()
    return pd.DataFrame(rows, columns=cols)


def spark_result(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns)


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, v)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if hasattr(v, "isoformat"):
        return (2, pd.Timestamp(v).isoformat())
    return (3, str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 1:
        return a[1] == b[1] or abs(a[1] - b[1]) <= 1e-9 * max(1.0, abs(a[1]), abs(b[1]))
    return a[1] == b[1]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = [tuple(_norm(v) for v in row) for row in actual.itertuples(index=False)]
    e = [tuple(_norm(v) for v in row) for row in expected.itertuples(index=False)]
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    if not ordered:
        key = lambda r: tuple((x[0], x[1] if x[0] != 1 else round(x[1], 6)) for x in r)
        a, e = sorted(a, key=key), sorted(e, key=key)
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
