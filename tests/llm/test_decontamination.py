from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fundlens.llm.decontamination import drop_contaminated, find_benchmark_passages
from tests.llm.made_texts import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        for s in range(max(1, len(own) - 12) if own else 0):
            window = own[s : s + 13]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


ITEMS = [
    (1, prose(1, 30)),
    (2, "Short item, only SIX words."),
    (3, prose(1, 20) + " ending elsewhere"),  # shares windows with item 1
    (4, None),
    (5, "..."),
    (None, prose(6, 15)),
    (2, "Short item, only SIX words."),
    (7, "again again again again again again again again again again again again again again"),
]
TEXTS = [
    prose(100, 50) + " " + prose(1, 30) + ", " + prose(101, 40),
    "short ITEM - only six words and short item only six words",
    "short item only six",
    " ".join(prose(1, 30).split()[:12]),
    " ".join(prose(1, 30).split()[5:18]),
    prose(6, 15),
    "again " * 40,
    "été ÉTÉ 42",
    "",
    None,
    prose(200, 20_000) + " " + ITEMS[1][1],
    prose(100, 50),
    prose(100, 50),
]


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_finds_what_a_full_comparison_finds(spark, block_bytes):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").withColumn("n_hit", F.lit("clash"))
    benchmark = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = find_benchmark_passages(docs, benchmark, ["doc_id", "n_hit"], block_bytes=block_bytes).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        assert (row.n_words, row.n_hit, row["items"]) == brute_force(TEXTS[row.doc_id], ITEMS), row.doc_id


def test_only_contaminated_documents_are_dropped(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in ("items", "n_words", "n_hit")})
    kept = drop_contaminated(docs, spark.createDataFrame(ITEMS, "item_id int, text string"))
    want = {i for i, t in enumerate(TEXTS) for n, hit, _ in [brute_force(t, ITEMS)] if not (hit and 20 * hit >= n)}
    assert kept.columns == docs.columns
    assert {tuple(r)[2:] for r in kept.collect()} == {("own items", "own n_words", "own n_hit")}
    assert {r.doc_id for r in kept.collect()} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert find_benchmark_passages(docs, benchmark, ["doc_id"]).collect() == []
    one = spark.createDataFrame([(1, "a b")], docs.schema)
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_benchmark_passages(one, benchmark, ["doc_id"]).collect()] == [(2, 0, [])]
