from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundlens.llm.lexical_search import rank_documents
from tests.llm.made_texts import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    """Every document against every item."""
    bags = [(doc, Counter(terms_of(text))) for doc, text in docs]
    n_docs = sum(1 for _, bag in bags if bag)
    all_terms = sum(bag.total() for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    rows = set()
    for item, text in items.items():
        scores = []
        for doc, bag in bags:
            norm = 25 + 75 * bag.total() * n_docs // max(all_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * norm))
                for t in terms_of(text)
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


TEXTS = [prose(i % 40, 30 + i % 7) for i in range(300)]
TEXTS += ["alpha beta"] * 30 + ["Alpha, beta!", "beta ALPHA", "alpha alpha beta", "été 42 ÉTÉ", "", None, "...", "gamma " * 5000]
ITEMS = {1: prose(3, 20), 2: "alpha beta beta", 3: "nothing known here", 4: "", 5: "été 42 alpha [gamma]", None: "beta"}


@pytest.mark.parametrize("block_bytes", [10**6, 60])
def test_ranks_as_a_full_comparison(spark, block_bytes):
    docs = [*((i * 3 - 50, text) for i, text in enumerate(TEXTS)), (None, "alpha beta"), (7000, prose(3, 20))]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5).withColumn("score", F.lit("clash"))
    rows = [*ITEMS.items(), (2, ITEMS[2]), (9, None)]
    items = spark.createDataFrame(rows, "item_id int, text string")
    found = rank_documents(frame, items, k=4, block_bytes=block_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(docs, ITEMS, 4)


def test_texts_of_one_id_are_one_item(spark):
    docs = [(1, "alpha x"), (2, "beta y"), (3, "z")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    items = spark.createDataFrame([("a", "alpha"), ("a", "beta")], "item_id string, text string")
    assert {tuple(r) for r in rank_documents(frame, items).collect()} == brute_force(docs, {"a": "alpha beta"}, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "alpha")], "item_id int, text string")
    one = spark.createDataFrame([(1, "alpha")], none.schema)
    assert rank_documents(none, items).collect() == []
    assert rank_documents(one, items.limit(0)).collect() == []
