"""Every query that has SQL beside it returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

from fundlens.plans import jobs, reports, streams
from tests.compare import assert_same_rows, duck_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "fundlens" / "plans"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job_for(name: str):
    return getattr(reports, name, None) or getattr(streams, name, None) or getattr(jobs, f"{name}_in")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    got = job_for(name)(spark, tables)
    cols, rows = duck_rows(tables, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows(got, cols, rows)
