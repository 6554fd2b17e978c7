"""Funding-pattern models and fixed-model donor segmentation.

These have no single right output, so each is checked another way: early
features and curve shapes against a plain pandas computation on small built
rows, the prediction by its accuracy on held-out campaigns, and the donor
segmentation by recomputing every touched donor's features from all of their
gifts and placing them with the same fixed centroids and bounds in NumPy.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.operators import donors, features, patterns
from fundlens.plans import jobs
from fundlens.session import work_dir
from fundlens.sources.schemas import CAMPAIGN_SCHEMA, DONATION_SCHEMA

T0 = dt.datetime(2024, 3, 1, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# Made-up campaigns and gifts. Campaign 1 is funded in 3 hours, campaign 2
# slowly with a refund, campaign 3 has a gift before posting, campaign 4 has no
# gifts, campaign 5 has no target, campaign 6 nets to zero, campaign 7 has a NULL
# target; gifts to the unknown campaign 99 are ignored.
CAMPAIGNS = [
    (1, 10_000, at(0), None),
    (2, 20_000, at(0), None),
    (3, 5_000, at(10), None),
    (4, 7_000, at(0), None),
    (5, 0, at(0), None),
    (6, 3_000, at(0), None),
    (7, None, at(0), None),
]
GIFTS = [
    (1, 1, 1, 6_000, 100, at(1), at(1)),
    (2, 2, 1, 5_000, 0, at(3), at(3)),
    (3, 1, 2, 4_000, None, at(2), at(2)),
    (4, 3, 2, 9_000, 300, at(30), at(30)),
    (5, 3, 2, -2_000, None, at(100), at(100)),
    (6, 2, 2, 12_000, 0, at(800), at(800)),
    (7, 4, 3, 1_000, 0, at(8), at(8)),
    (8, None, 3, 4_500, None, at(12), at(12)),
    (9, 5, 5, 700, 0, at(2), at(2)),
    (10, 5, 6, 1_000, 0, at(1), at(1)),
    (11, 5, 6, -1_000, 0, at(5), at(5)),
    (12, 6, 7, 1_000, 0, at(1), at(1)),
    (13, 6, 99, 1_000, 0, at(1), at(1)),
]


@pytest.fixture(scope="module")
def tables(spark):
    campaigns = spark.createDataFrame(CAMPAIGNS, CAMPAIGN_SCHEMA)
    gifts = spark.createDataFrame(GIFTS, DONATION_SCHEMA)
    return campaigns, gifts


def brute_early(early_hours: float):
    out = {}
    for cid, target, posted, _ in CAMPAIGNS:
        if not target or target <= 0:
            continue
        hs = [((g[5] - posted).total_seconds() / 3600, g[3]) for g in GIFTS if g[2] == cid]
        early = [(h, a) for h, a in hs if h < early_hours]
        first = min((h for h, _ in hs), default=early_hours)
        out[cid] = (
            math.log1p(target / 100),
            float(len(early)),
            sum(a for _, a in early) / target,
            min(max(first, 0.0), early_hours),
            float(sum(1 for h, _ in hs if h < 0)),
        )
    return out


def test_early_features_match_brute_force(tables):
    campaigns, gifts = tables
    got = {r["campaign_id"]: tuple(r[c] for c in patterns.EARLY_FEATURES) for r in patterns.early_features(campaigns, gifts, 6.0).collect()}
    want = brute_early(6.0)
    assert set(got) == set(want) == {1, 2, 3, 4, 6}
    for cid, row in want.items():
        assert got[cid] == pytest.approx(row), cid


def test_gifts_recorded_after_the_early_hours_are_not_known_early(spark):
    posted = dt.datetime(2024, 1, 1)
    campaigns = spark.createDataFrame([(1, 10_000, posted, None)], CAMPAIGN_SCHEMA)
    hour = dt.timedelta(hours=1)
    gifts = [(i, i, 1, 1000, 0, posted + hour, posted + late * hour) for i, late in enumerate([1, 5, 6, 900])]
    row = patterns.early_features(campaigns, spark.createDataFrame(gifts, DONATION_SCHEMA), 6.0).first()
    assert (row.early_gifts, row.early_share) == (2.0, 0.2)


def test_funded_fast_labels(tables):
    campaigns, gifts = tables
    got = {r["campaign_id"]: r["funded_fast"] for r in patterns.funded_fast(campaigns, gifts, 37.84).collect()}
    # 1 reaches 10,000 at hour 3; 2 reaches 20,000 only at hour 800; 3 reaches
    # 5,500 at hour 12, two hours after posting; 4 and 6 never reach theirs.
    assert got == {1: 1.0, 2: 0.0, 3: 1.0, 4: 0.0, 6: 0.0}


def test_curve_shape_matches_brute_force(tables):
    campaigns, gifts = tables
    marks = (6, 24, 72, 168, 720)
    got = {r["campaign_id"]: [r[c] for c in patterns.shape_columns(marks)] for r in patterns.curve_shape(campaigns, gifts, marks).collect()}
    want = {}
    for cid, _, posted, _ in CAMPAIGNS:
        hs = [((g[5] - posted).total_seconds() / 3600, g[3]) for g in GIFTS if g[2] == cid]
        total = sum(a for _, a in hs)
        if total > 0:
            want[cid] = [sum(a for h, a in hs if h < m) / total for m in marks]
    assert set(got) == set(want) == {1, 2, 3, 5, 7}
    for cid, shares in want.items():
        assert got[cid] == pytest.approx(shares), cid


def test_prediction_beats_majority_on_held_out_campaigns(spark):
    # Made-up campaigns: those whose first six hours bring at least a third of
    # the target go on to be funded within a day, the rest never are.
    rng = np.random.default_rng(3)
    campaigns, gifts = [], []
    gid = 0
    for cid in range(400):
        target = int(rng.integers(5, 50)) * 1_000
        fast = bool(rng.random() < 0.4)
        campaigns.append((cid, target, at(0), None))
        early_share = rng.uniform(0.35, 0.9) if fast else rng.uniform(0.0, 0.2)
        plan = [(rng.uniform(0.5, 5.5), int(target * early_share))]
        plan.append((rng.uniform(8, 20), target) if fast else (rng.uniform(100, 500), int(target * 0.3)))
        for hours, cents in plan:
            gid += 1
            gifts.append((gid, cid, cid, max(cents, 1), 0, at(hours), at(hours)))
    c = spark.createDataFrame(campaigns, CAMPAIGN_SCHEMA)
    g = spark.createDataFrame(gifts, DONATION_SCHEMA)
    scored = patterns.predict_funded_fast(c, g).where(F.col("split") == "test").collect()
    assert len(scored) > 40
    accuracy = sum(r["predicted"] == r["funded_fast"] for r in scored) / len(scored)
    majority = max(sum(r["funded_fast"] for r in scored), sum(1 - r["funded_fast"] for r in scored)) / len(scored)
    assert accuracy >= 0.95 > majority
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored)


def test_holdout_split_is_stable(spark):
    df = spark.range(2000).withColumnRenamed("id", "campaign_id")
    a = {r["campaign_id"]: r["s"] for r in df.select("campaign_id", patterns.holdout_split("campaign_id").alias("s")).collect()}
    b = {r["campaign_id"]: r["s"] for r in df.repartition(7).select("campaign_id", patterns.holdout_split("campaign_id").alias("s")).collect()}
    assert a == b
    assert 0.15 < sum(v == "test" for v in a.values()) / len(a) < 0.25


def _np_nearest(x, cs):
    return int(((np.asarray(cs) - np.asarray(x)) ** 2).sum(axis=1).argmin())


def test_segment_new_donors_uses_the_fixed_model(spark):
    # Made-up donation history: 60 donors before the cutoff, then new gifts from
    # ten of them and from two donors never seen before, one with a NULL tip.
    rng = np.random.default_rng(9)
    before, after = [], []
    gid = 0
    for donor in range(60):
        for _ in range(int(rng.integers(1, 6))):
            gid += 1
            day = int(rng.integers(0, 300))
            when = dt.datetime(2023, 1, 1) + dt.timedelta(days=day)
            before.append((gid, donor, 1, int(rng.integers(100, 50_000)), int(rng.integers(0, 500)), when, when))
    for donor in list(range(0, 60, 6)) + [500, 501]:
        for _ in range(2):
            gid += 1
            when = dt.datetime(2024, 8, 1) + dt.timedelta(days=int(rng.integers(0, 60)))
            tip = None if donor == 501 else int(rng.integers(0, 500))
            after.append((gid, donor, 1, int(rng.integers(100, 50_000)), tip, when, when))
    old = spark.createDataFrame(before, DONATION_SCHEMA)
    new = spark.createDataFrame(after, DONATION_SCHEMA)
    out = work_dir(spark, "segment_new_donors_test")
    seg = jobs.fit_segment_model(spark, old, f"{out}/model", k=3)
    got = {r["donor_id"]: (r["previous_cluster"], r["cluster"]) for r in jobs.segment_new_donors(seg, new).collect()}
    assert set(got) == {d for d in range(0, 60, 6)} | {500, 501}

    scale = seg.scale.first()

    def place(rows):
        feats = donors.donor_features(spark.createDataFrame(rows, DONATION_SCHEMA), seg.as_of)
        logged = {r["donor_id"]: r for r in features.log_features(feats).collect()}
        placed = {}
        for donor, r in logged.items():
            vals = [r[c] for c in donors.FEATURES]
            if any(v is None for v in vals):
                placed[donor] = None
                continue
            x = []
            for c, v in zip(donors.FEATURES, vals):
                lo, hi = scale[f"_lo_{c}"], scale[f"_hi_{c}"]
                x.append((2 * v - hi - lo) / (hi - lo) if hi != lo else 0.0)
            placed[donor] = _np_nearest(x, seg.centroids)
        return placed

    was = place(before)
    now = place(before + after)
    for donor, (prev, cur) in got.items():
        assert prev == was.get(donor), donor
        assert cur == now.get(donor), donor
    assert got[500][0] is None and got[500][1] is not None
    # Donor 501 gave no tip information, so its tip ratio is undefined and it cannot be placed.
    assert got[501] == (None, None)


def test_prediction_quality_counts(spark):
    # Made-up scores: the test split predicts nothing positive, so its precision is undefined.
    rows = [
        (1, "train", 1.0, 1.0),
        (2, "train", 1.0, 0.0),
        (3, "train", 0.0, 0.0),
        (4, "train", 0.0, 1.0),
        (5, "train", 0.0, 0.0),
        (6, "test", 1.0, 0.0),
        (7, "test", 0.0, 0.0),
        (8, "test", 0.0, 0.0),
    ]
    scored = spark.createDataFrame(rows, "campaign_id long, split string, funded_fast double, predicted double")
    got = {r["split"]: r.asDict() for r in patterns.prediction_quality(scored).collect()}
    assert got["train"] == {
        "split": "train",
        "n_campaigns": 5,
        "n_funded_fast": 2,
        "accuracy": pytest.approx(3 / 5),
        "precision": pytest.approx(1 / 2),
        "recall": pytest.approx(1 / 2),
        "majority_rate": pytest.approx(3 / 5),
    }
    assert got["test"]["precision"] is None
    assert got["test"]["recall"] == 0.0
    assert got["test"]["accuracy"] == pytest.approx(2 / 3)
    assert got["test"]["majority_rate"] == pytest.approx(2 / 3)


def test_shape_profile_keeps_empty_segments(spark):
    cols = patterns.shape_columns((6, 24))
    rows = [(1, 0, 0.2, 0.5), (2, 0, 0.4, 0.7), (3, 2, 1.0, 1.0)]
    segments = spark.createDataFrame(rows, f"campaign_id long, cluster int, {cols[0]} double, {cols[1]} double")
    got = [tuple(r) for r in patterns.shape_profile(segments, 3, (6, 24)).orderBy("cluster").collect()]
    assert got[0] == (0, 2, pytest.approx(0.3), pytest.approx(0.6))
    assert got[1] == (1, 0, None, None)
    assert got[2] == (2, 1, 1.0, 1.0)
