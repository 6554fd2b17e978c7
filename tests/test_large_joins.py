"""Joins with tables too large to broadcast hold one small side per task and sort neither."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.operators import donors, quality
from fundlens.plans import jobs
from fundlens.sources import CAMPAIGN_SCHEMA, CAMPAIGN_UPDATE_SCHEMA, DONATION_SCHEMA

AT = dt.datetime(2024, 1, 1)
DAY = dt.timedelta(1)


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture
def campaigns(spark):
    return spark.createDataFrame([(1, 100, AT, None), (2, 100, AT, None), (3, 100, AT, None)], CAMPAIGN_SCHEMA)


@pytest.fixture
def donations(spark):
    gifts = [(1, 7, 1, 300), (2, 8, 1, 100), (2, 8, 1, 100), (3, None, 1, 500), (4, 7, 2, 50), (5, 7, 3, -50), (6, 9, 4, 10)]
    rows = [(i, donor, campaign, cents, 0, AT - 2 * DAY if i == 1 else AT, AT) for i, donor, campaign, cents in gifts]
    return spark.createDataFrame(rows, DONATION_SCHEMA)


def sorts_for_a_join(df) -> bool:
    return "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_quality_report(spark, no_broadcast, campaigns, donations):
    updates = spark.createDataFrame([(1, 1, "update", 5, None, AT)] * 2 + [(2, 9, " Delete", 5, None, AT)], CAMPAIGN_UPDATE_SCHEMA)
    report = quality.data_quality_report(campaigns, donations, updates)
    assert not sorts_for_a_join(report)
    found = {(r.table_name, r.check_name): r.n_rows for r in report.collect()}
    assert len(found) == 15
    assert {key: n for key, n in found.items() if n} == {
        ("donations", "repeated_id"): 1,
        ("donations", "orphan_campaign"): 1,
        ("donations", "null_donor"): 1,
        ("donations", "negative_amount"): 1,
        ("donations", "before_posting"): 1,
        ("donations", "late_arrival"): 1,
        ("campaign_updates", "repeated_id"): 1,
        ("campaign_updates", "unknown_campaign"): 1,
        ("campaign_updates", "untidy_op"): 1,
    }


def test_campaign_share(no_broadcast, campaigns, donations):
    shares = donors.donor_campaign_share(campaigns, donations)
    assert not sorts_for_a_join(shares)
    assert {tuple(r) for r in shares.collect()} == {(7, 0.65, 1.0, 2), (8, 0.2, 0.2, 1)}


def test_segment_profile(spark, no_broadcast, donations):
    labels = spark.createDataFrame([(7, 0), (8, 2)], "donor_id long, cluster int")
    profile = jobs.segment_profile_of(labels, donors.donor_features(donations), 3)
    assert "SortMergeJoin [donor_id" not in profile._jdf.queryExecution().executedPlan().toString()
    assert [r.n_donors for r in profile.orderBy("cluster").collect()] == [1, 0, 1]
