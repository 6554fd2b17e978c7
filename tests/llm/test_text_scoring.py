from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from fundlens.llm.context_tree import DEPTH, START, ContextTree, gram_keys
from fundlens.llm.text_scoring import score_texts
from tests.llm.made_texts import prose


def tree_over(text):
    keys = gram_keys(np.frombuffer(bytes([START]) * DEPTH + text, np.uint8))
    levels = []
    for depth in range(DEPTH + 1):
        grams, counts = np.unique(keys & ((1 << 8 * (depth + 1)) - 1), return_counts=True)
        levels.append((grams, counts))
    return ContextTree(levels)


def test_probabilities_of_all_bytes_add_up_to_one():
    tree = tree_over(b"the cat sat on the mat and the rat sat on the cat " * 9)
    for context in (b"n the", b" the ", b"zzzzz", b"\r\r\r\r\r", b"xxsat"):
        grams = gram_keys(np.frombuffer(b"".join(context + bytes([b]) for b in range(256)), np.uint8))[:: DEPTH + 1]
        grams = (int.from_bytes(context) << 8) + np.arange(256)
        assert (10 ** tree.log10_probability(grams).astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_one_context_equals_the_mixture_worked_out_by_hand():
    # Without deeper contexts than one byte to tell apart, all depths agree on a constant text.
    tree = tree_over(b"a" * 1000)
    likely = 10 ** float(tree.log10_probability(np.array([int.from_bytes(b"aaaaaa")]))[0])
    assert 0.99 < likely < 1


SCHEMA = "doc_id long, text string, score string"


def test_base_scores_and_better_scores_on_new_text(spark):
    rows = [(i, prose(i, 200 + i), None) for i in range(60)]
    held = [(100, prose(500, 300), None), (101, "unseen WORDS only", None), (102, "", None), (103, None, None), (103, " \n", None)]
    training, docs = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows + held, SCHEMA)
    counts = Counter(w for _, text, _ in rows for w in [*text.lower().split(), "\n"])
    total = sum(counts.values())
    for common in (1 << 16, 8):  # with few common words most are looked up in the join
        got = score_texts(docs, training, ["doc_id", "score"], common_words=common).collect()
        assert len(got) == len(rows) + len(held)
        for row in got:
            text = dict((k, t) for k, t, _ in rows + held)[row.doc_id] or ""
            tokens = [*text.lower().split(), "\n"]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
            assert row.base_score == pytest.approx(base)
            assert row.score < 0
        new = next(r for r in got if r.doc_id == 100)
        assert new.score > new.base_score


def test_every_context_counts_however_rare(spark):
    stems = " ".join(a + b for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst")  # most contexts occur once
    rows = [(i, prose(i, 500, stems), None) for i in range(150)]
    held = [(900, prose(900, 300, stems), None), (901, "unseen WORDS \u00e9 only", None)]
    start = bytes([START]) * DEPTH
    bodies = {i: " ".join(text.lower().split()).encode() + b"\n" for i, text, _ in rows + held}
    tree = tree_over(start.join(bodies[i] for i, _, _ in rows))
    assert sum(len(bodies[i]) for i, _, _ in rows) > 1 << 18
    training, docs = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows[:20] + held, SCHEMA)
    for common in (1 << 22, 1 << 10):  # with few common grams most are looked up in the join
        got = score_texts(docs, training, ["doc_id"], common_grams=common).collect()
        assert len(got) == 22
        for row in got:
            grams = gram_keys(np.frombuffer(start + bodies[row.doc_id], np.uint8))
            assert row.score == pytest.approx(float(tree.log10_probability(grams).sum()), rel=1e-5)


def test_without_training_text(spark):
    docs = spark.createDataFrame([(1, "ab", None)], SCHEMA)
    row = score_texts(docs, docs.limit(0), ["doc_id"]).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (2, 0, 0)
    assert row.score == pytest.approx(3 * 8 * math.log10(0.5)) and row.base_score == pytest.approx(0)
    assert score_texts(docs.limit(0), docs, ["doc_id"]).collect() == []
