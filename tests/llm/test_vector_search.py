from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fundlens.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(rows, query, k=5):
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    unit = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
    found = sorted((-round(float(unit[i] @ unit[query]), 12), i) for i in unit if i != query)
    return [i for _, i in found[:k]]


def test_finds_most_true_neighbours_in_order(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 24))
    rows = [(i, (centres[i % 20] + rng.standard_normal(24) * 0.8).tolist()) for i in range(3000)]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = nearest_vectors(df, F.col("vec_id") % 50 == 0).toPandas().sort_values(["query_id", "rank"])
    found = got.groupby("query_id")["vec_id"].agg(list)
    assert len(found) == 60 and (got.groupby("query_id")["rank"].agg(list).map(lambda r: r == [1, 2, 3, 4, 5])).all()
    shared = sum(len(set(found[q]) & set(brute_force(rows, q))) for q in found.index)
    assert shared / 300 >= 0.9


def test_odd_vectors_copies_and_ties(spark):
    copy = [1.0, 2.0, 0.5]
    good = [(50, copy), *((i, copy) for i in range(100, 140)), (0, [0.1, 0.2, 0.3]), (1, [-1.0, 0.0, 2.0])]
    odd = [(2, None), (3, [0.0] * 3), (4, [1.0, None, 1.0]), (5, [float("nan"), 1.0, 1.0]), (6, [float("inf"), 1.0, 1.0])]
    odd += [(7, [1.0]), (8, []), (None, copy), (150, [0.0] * 3), (100, copy)]
    df = spark.createDataFrame([(*r, None) for r in good + odd], SCHEMA)
    got = nearest_vectors(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").toPandas()
    found = got.groupby("query_id")["vec_id"].agg(list).to_dict()
    assert found == {q: brute_force(dict(good).items(), q) for q in (0, 50, 100)}


def test_smallest_ids_win_among_many_equal_scores(spark):
    rows = [(i, [x * 2.0 ** (i - 120) for x in (1.0, 2.0, 0.5)], None) for i in range(140, 100, -1)]
    df = spark.createDataFrame([*rows, (50, [1.0, 2.0, 0.75], None)], SCHEMA).coalesce(1)
    got = nearest_vectors(df, F.col("vec_id") == 50).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [101, 102, 103, 104, 105]


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(50, [1.0, 0.0], None), (51, [1.0, 1.0], None)], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(two, F.col("vec_id") == 50).collect()] == [(50, 51)]
    assert nearest_vectors(two.limit(1), F.col("vec_id") == 50).collect() == []
    assert nearest_vectors(two.limit(0), F.col("vec_id") == 50).collect() == []
