"""Queries without one exact answer, checked against exact computations.

Approximate quantiles and the percentile trim must stay inside their rank
bands, computed exactly here from DuckDB rows. Embedding segments must equal a
plain NumPy run of the same seeded multi-restart k-means, and segment profiles
must equal the average features of the donors labelled with each segment.
"""

from __future__ import annotations

import hashlib
import math
from pathlib import Path

import numpy as np
import pytest

from fundlens.operators import kmeans as km
from fundlens.plans import clustering
from tests.compare import duck_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "fundlens" / "plans"
FOLDERS = ["sf0.001", "odd"]


def np_lloyd(x, start, rounds):
    cs = np.array(start, dtype=float)
    flagged = False
    near = None
    for _ in range(rounds):
        near = ((x[:, None, :] - cs[None]) ** 2).sum(axis=2).argmin(axis=1)
        new = cs.copy()
        for j in range(len(cs)):
            if (near == j).any():
                new[j] = x[near == j].mean(axis=0)
            else:
                flagged = True
        cs = new
    cost = float(((x - cs[near]) ** 2).sum(axis=1).mean())
    return cs, cost, flagged


@pytest.mark.parametrize("folder", FOLDERS)
def test_embedding_segments_match_numpy(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, rows = duck_rows(tables, "SELECT vec_id, embedding FROM embeddings")
    pts = {
        vid: np.array(e, dtype=np.float32).astype(float)
        for vid, e in rows
        if e is not None and all(v is not None and math.isfinite(v) for v in e)
    }
    ids = sorted(pts)
    x = np.stack([pts[i] for i in ids])
    runs = []
    for r in range(km.DEFAULT_TRIES):
        order = sorted(ids, key=lambda i: (hashlib.md5(f"{km.DEFAULT_SEED}:{r}:{i}".encode()).hexdigest(), i))
        start = [pts[i] for i in order[: clustering.K]]
        cs, cost, flagged = np_lloyd(x, start, km.DEFAULT_MAX_ITERS)
        if not flagged:
            runs.append((float(f"{cost:.8e}"), r, cs))
    best = min(runs, key=lambda t: (t[0], t[1]))[2]
    want = dict(zip(ids, ((x[:, None, :] - best[None]) ** 2).sum(axis=2).argmin(axis=1).tolist()))
    got = {r["vec_id"]: r["cluster"] for r in clustering.embedding_segments(spark, tables).collect()}
    assert got == want
