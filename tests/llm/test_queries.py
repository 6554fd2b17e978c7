"""Queries over whole tables, against plain Python."""

from __future__ import annotations

import base64
import hashlib

import pytest

from fundlens.llm import queries
from tests.llm.test_fill_in_middle import one_by_one
from tests.llm.test_lexical_search import brute_force


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def rows_of(spark, tables, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns).collect()]


def test_gap_filling_texts(spark, tables):
    got = {r.doc_id: r for r in queries.gap_filling_texts(spark, tables).collect()}
    docs = rows_of(spark, tables, "documents", "doc_id", "text")
    assert len(got) == len(docs)
    for doc, text in docs:
        *want, output = one_by_one(doc, text)
        digests = (hashlib.sha256(t.encode()).hexdigest() for t in (output, text or ""))
        assert tuple(got[doc])[1:] == (*want, *digests)


def test_benchmark_search(spark, tables):
    items = dict(rows_of(spark, tables, "benchmark", "item_id", "text"))
    got = {tuple(r) for r in queries.benchmark_search(spark, tables).collect()}
    assert got == brute_force(rows_of(spark, tables, "documents", "doc_id", "text"), items, 10)


def test_archived_pages(spark, tables):
    pages = [(i, (html or "").encode()) for i, html in rows_of(spark, tables, "pages", "page_id", "html")]
    first = {}
    for page, payload in sorted(pages):
        first.setdefault(payload, page)
    want = set()
    for page, payload in pages:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = first[payload] != page
        want.add((page, len(payload), digest, "revisit" if revisit else "response", first[payload] if revisit else None))
    got = queries.archived_pages(spark, tables).collect()
    assert len(got) == len(pages) and set(map(tuple, got)) == want
