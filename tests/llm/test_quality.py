from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fundlens.llm.quality import classify_quality, drop_unfit, estimate_labellers
from tests.llm.made_texts import prose


def test_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(3)
    bad = rng.random(50_000) < 0.2
    rates = np.array([[0.9, 0.02], [0.7, 0.01], [0.6, 0.05], [0.8, 0.03]])
    votes = rng.random((len(bad), 4)) < np.where(bad[:, None], rates[:, 0], rates[:, 1])
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    judged = estimate_labellers(patterns.astype(float), counts)[at] > 0.5
    assert (judged == bad).mean() > 0.97


def made_documents():
    """Made-up rude words, inflected, in a tenth of the documents; junk in another tenth."""
    docs, labels, good = [], [], set()
    for i in range(400):
        text = prose(i, 40 + i)
        if i % 10 == 0:
            words = text.split()
            for at in (3, 17, 30):
                words[at] = f"grolk{'aeiou'[(i + at) % 5]}{'xyz'[at % 3]}"
            text = " ".join(words)
        elif i % 10 == 1:
            text = [text.upper().replace(" ", "!! "), text.replace(" ", "### "), "spam spam spam " * 30][i // 10 % 3]
        else:
            good.add(i)
        docs.append((i, text))
        if i % 3:
            labels.append((i, int(i % 10 == 0)))
    return docs, labels, good


def test_junk_and_toxic_documents_are_told_from_good_ones(spark):
    docs, labels, good = made_documents()
    odd = [(1000, None), (1001, ""), (1002, "fine"), (1003, prose(9, 30_000)), (1003, prose(9, 30_000)), (None, prose(8, 90))]
    docs = spark.createDataFrame(docs + odd, "doc_id long, text string")
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in ("kept", "junk", "toxic", "id")})
    labels = spark.createDataFrame([*labels, (5, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    kept = drop_unfit(docs, labels)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.select("kept", "junk", "toxic", "id").collect()} == {("own kept", "own junk", "own toxic", "own id")}
    got = [r.doc_id for r in kept.collect()]
    assert {i for i in got if i is not None and i < 1000} == good
    assert sorted(i for i in got if i is None or i >= 1000) if None not in got else got.count(1003) == 2


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, prose(1, 60)), (2, "#### " * 50)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.doc_id: r.toxic for r in classify_quality(docs, labels, ["doc_id"]).collect()} == {1: 0.0, 2: 0.0}
    assert classify_quality(docs.limit(0), labels, ["doc_id"]).collect() == []
