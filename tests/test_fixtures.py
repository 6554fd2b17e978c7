"""Hand-worked fixtures: small campaigns, donors and point sets whose results
were worked out by hand, covering tied times and amounts, a gift before
posting, a target missed by exactly the tolerance, half-dollar rounding,
one-gift donors, constant columns, tied distances and empty clusters.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.operators import campaigns as ops
from fundlens.operators import concurrency, curves, donors, features
from fundlens.operators import kmeans as km
from fundlens.sources.schemas import CAMPAIGN_SCHEMA, DONATION_SCHEMA


def t(month_day: str, hm: str = "00:00") -> dt.datetime:
    month, day = (int(x) for x in month_day.split("-"))
    hour, minute = (int(x) for x in hm.split(":"))
    return dt.datetime(2024, month, day, hour, minute)


# Made-up campaigns: 1 has tied times and amounts, 2 is funded too quickly, 3
# has a gift before posting, 4 is exactly 10% short, 5 has a half-dollar
# target, 6 has no gifts.
CAMPAIGNS = [
    (1, 10000, t("01-01"), t("01-03")),
    (2, 20000, t("01-01", "12:00"), t("01-01", "18:00")),
    (3, 10000, t("01-02"), t("01-05")),
    (4, 10000, t("01-02"), None),
    (5, 5050, t("01-10"), t("01-12")),
    (6, 10000, t("01-01"), None),
]
# Made-up gifts, the last one to an unknown campaign by a guest.
GIFTS = [
    (10, 1, 1250, 125, t("01-01", "06:00")),
    (11, 1, 1000, 0, t("01-02")),
    (12, 1, 1000, None, t("01-02")),
    (10, 1, 6750, 675, t("01-03")),
    (11, 2, 20000, 0, t("01-01", "18:00")),
    (13, 3, 4000, 200, t("01-01", "23:00")),
    (13, 3, 6000, 300, t("01-05")),
    (10, 4, 9000, 900, t("01-06")),
    (14, 5, 5050, 505, t("01-12")),
    (None, 99, 500, 0, t("01-04")),
]


@pytest.fixture(scope="module")
def tables(spark):
    campaigns = spark.createDataFrame(CAMPAIGNS, CAMPAIGN_SCHEMA)
    rows = [(i + 1, d, c, a, tip, at, at) for i, (d, c, a, tip, at) in enumerate(GIFTS)]
    return campaigns, spark.createDataFrame(rows, DONATION_SCHEMA)


def by_campaign(rows, value, order):
    out = {}
    for r in sorted(rows, key=lambda r: (r["campaign_id"], r[order], r[value])):
        out.setdefault(r["campaign_id"], []).append((r[order], r[value]))
    return out


def test_details_and_counts(tables):
    campaigns, gifts = tables
    details = ops.donation_details(campaigns, gifts).collect()
    assert len(details) == 9
    assert {r["campaign_id"] for r in details} == {1, 2, 3, 4, 5}
    counts = {r["campaign_id"]: r["n_donations"] for r in ops.donation_counts(gifts).collect()}
    assert counts == {1: 4, 2: 1, 3: 2, 4: 1, 5: 1, 99: 1}


def test_completion_times_and_rounding(tables):
    rows = {r["campaign_id"]: r for r in ops.completion_times(*tables).collect()}
    assert rows[1]["hours_to_last"] == 48.0
    assert rows[1]["span_hours"] == 42.0
    assert rows[5]["target_whole_dollars"] == 51


def test_eligible_campaigns_use_a_strict_tolerance(tables):
    assert {r["campaign_id"] for r in ops.eligible_campaigns(*tables).collect()} == {1, 5}


def test_share_curve(tables):
    rows = curves.funding_curve_pct(*tables).collect()
    assert {r["campaign_id"] for r in rows} == {1, 2, 5}
    got = by_campaign(rows, "cum_pct", "hours_after_posted")[1]
    assert [v for _, v in got] == pytest.approx([0.125, 0.325, 0.325, 1.0])


def test_dollar_curve_shares_totals_between_tied_gifts(tables):
    rows = curves.funding_curve_amount(*tables).collect()
    assert {r["campaign_id"] for r in rows} == {1, 5}
    got = by_campaign(rows, "cum_dollars", "hours_after_posted")[1]
    assert got == [(6.0, 12.5), (24.0, 32.5), (24.0, 32.5), (48.0, 100.0)]


def test_rebased_curve_rounds_half_away_from_zero(tables):
    rows = curves.funding_curve_rebased(*tables).collect()
    assert {r["campaign_id"] for r in rows} == {1, 3, 5}
    got = by_campaign(rows, "cum_whole_dollars", "hours_after_first")[1]
    assert got == [(0.0, 13), (18.0, 33), (18.0, 33), (42.0, 100)]


def test_running_total_by_amount(tables):
    rows = [r for r in curves.running_total_by_amount(*tables).collect() if r["campaign_id"] == 1]
    assert sorted(r["cum_cents"] for r in rows) == [2000, 2000, 3250, 10000]


def test_smallest_gift_ranking_order(tables):
    got = [(r["campaign_id"], r["smallest_gift_pct"]) for r in ops.smallest_gift_ranking(*tables).orderBy("position").collect()]
    assert got == [(2, 1.0), (5, 1.0), (1, 0.1)]


def test_concurrent_campaigns(tables):
    got = {r["campaign_id"]: r["n_live"] for r in concurrency.concurrent_campaigns(*tables).collect()}
    assert got == {1: 1, 2: 1}


def test_donor_features(tables):
    _, gifts = tables
    got = {r["donor_id"]: tuple(r[c] for c in donors.FEATURES) for r in donors.donor_features(gifts, "2024-01-12 00:00:00").collect()}
    assert got == {
        10: pytest.approx((17.0, 2.5, 0.3, 0.1)),
        11: pytest.approx((21.0, 1.0, 0.2, 0.0)),
        12: (1.0, None, 0.1, None),
        13: pytest.approx((10.0, 4.0, 0.2, 0.05)),
        14: (None, None, None, 0.1),
    }


def test_standardise_scale_and_constant_columns(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, None)], "donor_id long, x double, c double")
    std = {r["donor_id"]: (r["x"], r["c"]) for r in features.standardize(df, ["x", "c"]).collect()}
    scaled = {r["donor_id"]: (r["x"], r["c"]) for r in features.scale_symmetric(df, ["x", "c"]).collect()}
    assert std == {1: (-1.0, 0.0), 2: (0.0, 0.0), 3: (1.0, None)}
    assert scaled == {1: (-1.0, 0.0), 2: (0.0, 0.0), 3: (1.0, None)}


def test_positional_trim(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 21)], "donor_id long, x double")
    kept = sorted(r["donor_id"] for r in features.rank_trim(df, cols=["x"]).collect())
    assert kept == list(range(4, 19))


def _points(spark, values):
    rows = [(i, [float(v) for v in (p if isinstance(p, tuple) else (p,))]) for i, p in enumerate(values)]
    return spark.createDataFrame(rows, "id long, features array<double>")


def test_tie_goes_to_the_lower_cluster(spark):
    assert [r["cluster"] for r in km.assign(_points(spark, [1]), [[0.0], [2.0]]).collect()] == [0]


def test_even_start_run(spark):
    pts = _points(spark, [(0, 0), (0, 2), (9, 0), (9, 2)])
    start = km.init_even(pts, 2)
    assert start == [pytest.approx([3.0, 2 / 3]), pytest.approx([6.0, 4 / 3])]
    (cs, sizes, cost, flagged), = km.lloyd(pts, [start], 7, 2, 4)
    assert cs == [pytest.approx([0.0, 1.0]), pytest.approx([9.0, 1.0])]
    assert (sizes, cost, flagged) == ([2, 2], pytest.approx(1.0), False)


def test_unconverged_run_pairs_last_assignment_with_updated_centroids(spark):
    pts = _points(spark, [0, 2, 3, 10])
    (cs, sizes, cost, _), = km.lloyd(pts, [[[0.0], [3.0]]], 1, 1, 4)
    assert cs == [[0.0], [5.0]]
    assert sizes == [1, 3]
    assert cost == pytest.approx(9.5)
    labels = {r["id"]: r["cluster"] for r in km.label(pts, cs).collect()}
    assert [labels[i] for i in range(4)] == [0, 0, 1, 1]


def test_empty_cluster_is_flagged(spark):
    pts = _points(spark, [0, 1, 11, 12])
    start = km.init_even(pts, 3)
    assert start == [[3.0], [6.0], [9.0]]
    (cs, sizes, _, flagged), = km.lloyd(pts, [start], 7, 1, 4)
    assert cs == [[0.5], [6.0], [11.5]]
    assert sizes == [2, 0, 2]
    assert flagged


def test_donor_retention(tables):
    _, gifts = tables
    rows = [tuple(r) for r in donors.donor_retention(gifts).collect()]
    # Donors 10, 11 and 13 give again within days; 12 and 14 give once. A year has not passed for all of January.
    assert rows == [(dt.date(2024, 1, 1), 5, 0.6, 0.6, None)]


def test_donor_retention_ignores_refunds_and_open_windows(spark):
    at = dt.datetime
    rows = [
        (1, 500, at(2023, 1, 5)), (1, -500, at(2023, 1, 9)),  # only a refund follows
        (2, 500, at(2023, 1, 5)), (2, 700, at(2023, 3, 1)),
        (3, 500, at(2024, 11, 30)), (3, 500, at(2024, 12, 2)),  # too recent for any window but the first
    ]
    gifts = spark.createDataFrame(rows, "donor_id long, amount_cents long, donated_at timestamp_ntz")
    got = {r.cohort_month: tuple(r)[1:] for r in donors.donor_retention(gifts).collect()}
    assert got == {dt.date(2023, 1, 1): (2, 0.0, 0.5, 0.5), dt.date(2024, 11, 1): (1, 1.0, None, None)}
