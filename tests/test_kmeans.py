"""k-means against a plain NumPy version of the same algorithm on small built points.

The points include repeated rows, a far outlier and a point exactly between two
centroids, so ties, duplicates and empty clusters are all exercised.
"""

from __future__ import annotations

import numpy as np
import pytest

from fundlens.operators import kmeans as km


def np_nearest(x: np.ndarray, cs: np.ndarray) -> np.ndarray:
    d = ((x[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1)


def np_lloyd(x: np.ndarray, start, rounds: int):
    cs = np.array(start, dtype=float)
    flagged = False
    near = np_nearest(x, cs)
    for _ in range(rounds):
        near = np_nearest(x, cs)
        new = cs.copy()
        for j in range(len(cs)):
            if (near == j).any():
                new[j] = x[near == j].mean(axis=0)
            else:
                flagged = True
        cs = new
    sizes = [int((near == j).sum()) for j in range(len(cs))]
    cost = float(((x - cs[near]) ** 2).sum(axis=1).mean())
    return cs, sizes, cost, flagged


def built_points() -> np.ndarray:
    rng = np.random.default_rng(7)
    blobs = [rng.normal(loc, 0.3, size=(40, 2)) for loc in ((0, 0), (4, 0), (0, 4))]
    odd = np.array([[0.0, 0.0], [0.0, 0.0], [0.0, 0.0], [12.0, 12.0], [2.0, 0.0]])
    return np.vstack(blobs + [odd])


@pytest.fixture(scope="module")
def points(spark):
    x = built_points()
    rows = [(i, [float(v) for v in p]) for i, p in enumerate(x)]
    return x, spark.createDataFrame(rows, "id long, features array<double>").repartition(5)


def test_assign_matches_numpy_and_breaks_ties_low(points):
    x, df = points
    cs = [[0.0, 0.0], [4.0, 0.0], [0.0, 4.0]]
    got = {r["id"]: r["cluster"] for r in km.assign(df, cs).collect()}
    want = np_nearest(x, np.array(cs))
    assert [got[i] for i in range(len(x))] == list(want)
    # Row 124 is (2, 0): equally far from clusters 0 and 1.
    assert got[124] == 0


def test_init_even_spaces_the_diagonal(points):
    x, df = points
    lo, hi = x.min(axis=0), x.max(axis=0)
    got = np.array(km.init_even(df, 3))
    want = np.array([lo + j * (hi - lo) / 4 for j in (1, 2, 3)])
    np.testing.assert_allclose(got, want)


def test_lloyd_matches_numpy(points):
    x, df = points
    start = km.init_even(df, 3)
    (cs, sizes, cost, flagged), = km.lloyd(df, [start], 7, 2, len(x))
    want_cs, want_sizes, want_cost, want_flag = np_lloyd(x, start, 7)
    np.testing.assert_allclose(np.array(cs), want_cs, rtol=1e-9, atol=1e-12)
    assert sizes == want_sizes
    assert cost == pytest.approx(want_cost, rel=1e-9)
    assert flagged == want_flag


def test_many_runs_in_one_pass_match_separate_runs(points):
    x, df = points
    starts = [km.init_even(df, 2), km.init_even(df, 3), [[0.0, 0.0], [4.0, 0.0], [0.0, 4.0], [12.0, 12.0]]]
    together = km.lloyd(df, starts, 5, 2, len(x))
    for start, (cs, sizes, cost, _) in zip(starts, together):
        want_cs, want_sizes, want_cost, _ = np_lloyd(x, start, 5)
        np.testing.assert_allclose(np.array(cs), want_cs, rtol=1e-9, atol=1e-12)
        assert sizes == want_sizes
        assert cost == pytest.approx(want_cost, rel=1e-9)


def test_empty_cluster_keeps_centroid_and_flags_run(points):
    x, df = points
    start = [[0.0, 0.0], [4.0, 0.0], [100.0, 100.0]]
    (cs, sizes, _, flagged), = km.lloyd(df, [start], 3, 2, len(x))
    assert flagged
    assert sizes[2] == 0
    assert cs[2] == [100.0, 100.0]


def test_cost_and_sizes(spark, points):
    x, df = points
    cs = [[0.0, 0.0], [4.0, 0.0], [0.0, 4.0], [50.0, 50.0]]
    near = np_nearest(x, np.array(cs))
    cost = km.cost_of(df, cs).first()["cost"]
    assert cost == pytest.approx(float(((x - np.array(cs)[near]) ** 2).sum(axis=1).mean()), rel=1e-9)
    sizes = [(r["cluster"], r["n_points"]) for r in km.sizes_of(km.assign(df, cs), 4).collect()]
    assert sizes == [(j, int((near == j).sum())) for j in range(4)]
    assert sizes[3] == (3, 0)


def test_random_starts_are_reproducible_and_ignore_partitioning(points):
    x, df = points
    a = km.init_random(df, 3, seed=11, tries=4)
    b = km.init_random(df.repartition(3), 3, seed=11, tries=4)
    assert a == b
    rows = {tuple(p) for p in x.tolist()}
    for start in a:
        assert len(start) == 3
        assert all(tuple(c) in rows for c in start)
    assert km.init_random(df, 3, seed=12, tries=4) != a


def test_fit_keeps_the_cheapest_unflagged_restart(points):
    x, df = points
    model = km.fit(df, 3, max_iters=7, tries=6, seed=5)
    starts = km.init_random(df, 3, seed=5, tries=6)
    runs = [np_lloyd(x, s, 7) for s in starts]
    usable = [(round(cost, 9), r) for r, (_, _, cost, flagged) in enumerate(runs) if not flagged]
    best = min(usable)[1]
    np.testing.assert_allclose(np.array(model.centroids), runs[best][0], rtol=1e-9, atol=1e-12)
    assert model.cost == pytest.approx(runs[best][2], rel=1e-9)
    assert model.discarded == sum(1 for r in runs if r[3])
    labels = {r["id"]: r["cluster"] for r in km.label(df, model).collect()}
    assert [labels[i] for i in range(len(x))] == list(np_nearest(x, runs[best][0]))


def test_elbow_cost_falls_with_k(points):
    _, df = points
    costs = km.elbow(df, [2, 3, 4], max_iters=7, tries=5, seed=3)
    assert costs[2] > costs[3] >= costs[4]


@pytest.mark.parametrize(
    "rows, k",
    [
        ([(1, [0.0, float("nan")]), (2, [1.0, 1.0])], 1),
        ([(1, [0.0, 1.0]), (2, [1.0])], 1),
        ([(1, [0.0, 1.0]), (2, None)], 1),
        ([(1, [0.0, 1.0]), (2, [1.0, 1.0])], 3),
    ],
)
def test_invalid_points_are_refused(spark, rows, k):
    df = spark.createDataFrame(rows, "id long, features array<double>")
    with pytest.raises(km.InvalidPoints):
        km.validate_points(df, k)


def test_random_starts_keep_only_the_first_points_of_a_task(points):
    _, df = points
    plan = km.random_start_rows(df, 3, seed=11, tries=4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject(limit=3") == 4
    assert "WindowGroupLimit" not in plan
