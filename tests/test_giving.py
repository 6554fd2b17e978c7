"""Refund matching against taking refunds one by one, with one group that holds most rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from fundlens.operators.giving import match_refunds

SCHEMA = "donation_id long, campaign_id long, donor_id long, amount_cents long, donated_at timestamp_ntz"


def one_by_one(rows):
    free, found = [r for r in rows if r[3] > 0], {}
    for refund in sorted((r for r in rows if r[3] < 0), key=lambda r: (r[4], r[0])):
        fitting = [g for g in free if (*g[1:3], -g[3]) == refund[1:4] and g[4] < refund[4]]
        gift = min(fitting, key=lambda g: (g[4], g[0]), default=None)
        found[refund[0]] = gift and gift[0]
        if gift:
            free.remove(gift)
    return found


@pytest.mark.parametrize("seed", range(4))
def test_refunds_take_the_oldest_free_gift(spark, several_parts, seed):
    several_parts(7)
    rng = random.Random(seed)
    share = (0.3, 0.5, 0.6, 0.8)[seed]
    rows = [
        (
            i,
            rng.choice((1, 1, 1, 1, 2)),
            rng.choice((None, None, None, 5)),
            (-1 if rng.random() < share else 1) * rng.choice((500, 500, 500, 900)),
            datetime(2024, 1, 1) + timedelta(hours=rng.randrange(150)),
        )
        for i in range(400)
    ]
    got = match_refunds(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.donation_id: r.gift_id for r in got} == one_by_one(rows)
    assert all(r.is_matched == (r.gift_id is not None) for r in got)


def test_without_refunds(spark):
    rows = [(1, 1, None, 500, datetime(2024, 1, 1))]
    assert match_refunds(spark.createDataFrame(rows, SCHEMA)).collect() == []
