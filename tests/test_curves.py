"""Curves and milestones of campaigns whose gifts are dealt to several tasks."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.operators.curves import funding_curve_pct
from fundlens.operators.milestones import funding_milestones
from fundlens.sources import CAMPAIGN_SCHEMA, DONATION_SCHEMA

POSTED = dt.datetime(2024, 1, 1)
HOUR = dt.timedelta(hours=1)


@pytest.fixture
def campaigns(spark):
    # Campaign 1 is there twice, as is its posting time; campaign 3 has no target and 4 no gifts.
    rows = [(1, 5000, POSTED, None), (1, 5000, POSTED, None), (2, 300, POSTED, None), (3, None, POSTED, None), (4, 1, POSTED, None)]
    return spark.createDataFrame(rows, CAMPAIGN_SCHEMA)


@pytest.fixture
def donations(spark):
    # One gift of a dollar an hour: campaign 1 has most of them. Some rows lack a campaign, an amount or a time.
    hourly = [(i, i, 1 if i % 10 else 2, 100, 0, POSTED + i * HOUR, POSTED) for i in range(1, 61)]
    odd = [
        (70, 1, None, 9000, 0, POSTED + HOUR, POSTED),
        (71, 1, 1, None, 0, POSTED + 2 * HOUR, POSTED),
        (72, 1, 2, 100, 0, None, POSTED),
        (73, 1, 3, 100, 0, POSTED + HOUR, POSTED),
    ]
    return spark.createDataFrame(hourly + odd, DONATION_SCHEMA)


def test_milestones_read_the_gifts_of_each_moment_twice(several_parts, campaigns, donations):
    several_parts(8)
    reached = funding_milestones(campaigns, donations)
    plan = reached._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert sorted(tuple(r) for r in reached.collect()) == [(1, POSTED + 55 * HOUR, 55.0), (2, POSTED + 20 * HOUR, 20.0)]


def test_a_curve_goes_on_from_part_to_part(several_parts, campaigns, donations):
    several_parts(8)
    curve = funding_curve_pct(campaigns.where("campaign_id = 1"), donations, tol=0.1)
    hours = [i for i in range(1, 61) if i % 10]
    want = [(h, round((n + 1) / 50, 9)) for n, h in enumerate(hours)]
    got = [(r.hours_after_posted, round(r.cum_pct, 9)) for r in curve.where("donor_id = hours_after_posted").collect()]
    assert sorted(got) == sorted(want * 2)
