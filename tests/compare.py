"""Comparing a Spark result with a DuckDB result, with a tolerance for doubles."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("campaigns", "donations", "campaign_updates", "embeddings")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, float(f"{v:.8e}"))
        if isinstance(v, int) and not isinstance(v, bool):
            return (1, v)
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel: float, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (
            isinstance(a, tuple)
            and isinstance(b, tuple)
            and len(a) == len(b)
            and all(_close(x, y, rel, tol) for x, y in zip(a, b))
        )
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=tol)
    return a == b


def assert_same_rows(
    got: DataFrame, want_cols: list[str], want_rows: list[tuple], rel: float = 1e-9, tol: float = 1e-9
) -> None:
    assert got.columns == want_cols, (got.columns, want_cols)
    left = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in want_rows), key=_sort_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert all(_close(x, y, rel, tol) for x, y in zip(a, b)), (a, b)
