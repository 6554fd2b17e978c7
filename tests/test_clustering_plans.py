"""The clustering queries against NumPy, from their stated parameters: three clusters,
seven rounds, fifteen restarts and seed 42."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from fundlens.plans import clustering, jobs, reports
from tests.test_kmeans import np_lloyd, np_nearest

K, ROUNDS, RESTARTS, SEED = 3, 7, 15, 42


def approx(value):
    return pytest.approx(value, rel=1e-9, abs=1e-12)


def start_of(x, ids, restart, k=K):
    order = sorted(range(len(ids)), key=lambda i: hashlib.md5(f"{SEED}:{restart}:{ids[i]}".encode()).hexdigest())
    return x[order[:k]]


def ranked_runs(x, ids, k=K):
    """The usable restarts, cheapest first: (restart, centroids, sizes, cost)."""
    runs = [(r, *np_lloyd(x, start_of(x, ids, r, k), ROUNDS)) for r in range(RESTARTS)]
    return sorted((run[:4] for run in runs if not run[4]), key=lambda run: (float(f"{run[3]:.9g}"), run[0]))


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def donors(spark, tables):
    rows = sorted((r.id, r.features) for r in reports.donor_matrix(spark, tables).collect())
    return np.array([features for _, features in rows]), [i for i, _ in rows]


@pytest.fixture(scope="module")
def even(donors):
    low, high = donors[0].min(axis=0), donors[0].max(axis=0)
    return np.array([low + j * (high - low) / (K + 1) for j in range(1, K + 1)])


@pytest.fixture(scope="module")
def best(donors):
    return ranked_runs(*donors)


def test_starts(spark, tables, donors, even):
    got = {r.cluster: r.centroid for r in clustering.kmeans_init_even(spark, tables).collect()}
    assert np.array([got[j] for j in range(K)]) == approx(even)
    got = {(r.restart, r.cluster): r.centroid for r in clustering.kmeans_init_random(spark, tables).collect()}
    assert len(got) == RESTARTS * K
    for restart in range(RESTARTS):
        assert np.array([got[restart, j] for j in range(K)]) == approx(start_of(*donors, restart))


def test_single_steps_from_the_even_start(spark, tables, donors, even):
    x, ids = donors
    near = np_nearest(x, even)
    got = {r.id: r.cluster for r in clustering.kmeans_assign(spark, tables).collect()}
    assert [got[i] for i in ids] == near.tolist()
    assert clustering.kmeans_cost(spark, tables).first()[0] == approx(((x - even[near]) ** 2).sum(axis=1).mean())
    got = {r.cluster: r.n_points for r in clustering.kmeans_sizes(spark, tables).collect()}
    assert got == {j: int((near == j).sum()) for j in range(K)}
    got = {r.cluster: r.centroid for r in clustering.kmeans_update(spark, tables).collect()}
    assert np.array([got[j] for j in range(K)]) == approx(np_lloyd(x, even, 1)[0])


def test_run_from_the_even_start(spark, tables, donors, even):
    centroids, sizes, cost, flagged = np_lloyd(donors[0], even, ROUNDS)
    for row in clustering.kmeans_run(spark, tables).collect():
        assert np.array(row.centroid) == approx(centroids[row.cluster])
        assert (row.n_points, row.cost, row.flagged) == (sizes[row.cluster], approx(cost), flagged)


def test_restarts_are_ranked(spark, tables, best):
    got = sorted(clustering.kmeans_restarts(spark, tables).collect())
    assert [(r.rank, r.restart, r.sizes) for r in got] == [(i, run[0], run[2]) for i, run in enumerate(best[:5], 1)]
    for row, run in zip(got, best, strict=False):
        assert row.cost == approx(run[3])
        assert np.array(row.centroids) == approx(run[1])


def test_elbow(spark, tables, donors):
    got = {r.k: r.cost for r in clustering.kmeans_elbow(spark, tables).collect()}
    assert got == {k: approx(ranked_runs(*donors, k)[0][3]) for k in (2, 3, 4)}


def test_fit_and_labels(spark, tables, donors, best):
    restart, centroids, sizes, cost = best[0]
    for row in clustering.kmeans_fit(spark, tables).collect():
        assert np.array(row.centroid) == approx(centroids[row.cluster])
        assert (row.n_points, row.cost, row.restart) == (sizes[row.cluster], approx(cost), restart)
    want = dict(zip(donors[1], np_nearest(donors[0], centroids).tolist(), strict=True))
    assert {r.id: r.cluster for r in clustering.kmeans_label(spark, tables).collect()} == want
    assert {r.donor_id: r.cluster for r in jobs.donor_segmentation_in(spark, tables).collect()} == want


def test_segments_of_trimmed_donors(spark, tables):
    rows = sorted((r.id, r.features) for r in reports.donor_matrix_trimmed(spark, tables).collect())
    x, ids = np.array([features for _, features in rows]), [i for i, _ in rows]
    want = np_nearest(x, ranked_runs(x, ids)[0][1]).tolist()
    got = {r.donor_id: r.cluster for r in jobs.donor_segmentation_trimmed_in(spark, tables).collect()}
    assert [got[i] for i in ids] == want and len(got) == len(ids)
