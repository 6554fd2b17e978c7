"""Live tables over ingested donations.

Every consumer receives the donations a batch appended (each donation once, its
first arrival) and appends their aggregate per key. Reading a table merges the
aggregates of all batches. Sums, counts, minima and maxima do not depend on the order
in which gifts arrive, so a late gift counts for its own day, donor or campaign like
any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType

from fundlens.operators import donors
from fundlens.operators.milestones import funding_milestones
from fundlens.streaming.tables import BatchParts

# ---------------------------------------------------------------- campaign totals

CAMPAIGN_TOTALS_SCHEMA = StructType(
    [
        StructField("campaign_id", LongType()),
        StructField("n_donations", LongType()),
        StructField("raised_cents", LongType()),
        StructField("tip_cents", LongType()),
        StructField("last_donated_at", TimestampNTZType()),
    ]
)


def campaign_totals_of(gifts: DataFrame) -> DataFrame:
    """Per campaign id: gifts, money raised, tips (NULL when none recorded), latest gift."""
    return gifts.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_donations"),
        F.sum("amount_cents").cast("long").alias("raised_cents"),
        F.sum("tip_cents").cast("long").alias("tip_cents"),
        F.max("donated_at").alias("last_donated_at"),
    )


class CampaignTotals:
    """Keeps ``campaign_totals_of`` the ingested donations current."""

    def __init__(self, spark: SparkSession, path: str):
        self.parts = BatchParts(spark, path, CAMPAIGN_TOTALS_SCHEMA)

    def __call__(self, gifts: DataFrame, batch_id: int) -> None:
        self.parts.write(campaign_totals_of(gifts), batch_id)

    def read(self) -> DataFrame:
        summed = (F.sum(c).alias(c) for c in ("n_donations", "raised_cents", "tip_cents"))
        return self.parts.read().groupBy("campaign_id").agg(*summed, F.max("last_donated_at").alias("last_donated_at"))


# ---------------------------------------------------------------- daily curve

DAILY_SCHEMA = StructType(
    [
        StructField("campaign_id", LongType()),
        StructField("day", DateType()),
        StructField("n_donations", LongType()),
        StructField("amount_cents", LongType()),
    ]
)


def daily_totals_of(gifts: DataFrame) -> DataFrame:
    """Per campaign and calendar day of the gift: count and net amount."""
    return gifts.groupBy("campaign_id", F.to_date("donated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_donations"), F.sum("amount_cents").cast("long").alias("amount_cents")
    )


def with_cumulative(days: DataFrame) -> DataFrame:
    """Add ``cum_cents``: the campaign's net amount over days up to and including each day.

    A campaign has at most one row per calendar day, so one campaign's curve
    is a few thousand rows however many gifts it has.
    """
    upto = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("cum_cents", F.sum("amount_cents").over(upto).cast("long"))


class DailyFunding:
    """Keeps each campaign's day-grain funding curve current."""

    def __init__(self, spark: SparkSession, path: str):
        self.parts = BatchParts(spark, path, DAILY_SCHEMA)

    def __call__(self, gifts: DataFrame, batch_id: int) -> None:
        self.parts.write(daily_totals_of(gifts), batch_id)

    def read(self) -> DataFrame:
        days = self.parts.read().groupBy("campaign_id", "day")
        return with_cumulative(days.agg(*(F.sum(c).alias(c) for c in ("n_donations", "amount_cents"))))


# ---------------------------------------------------------------- donor features

DONOR_STATE_SCHEMA = StructType(
    [
        StructField("donor_id", LongType()),
        StructField("n_gifts", LongType()),
        StructField("raised_cents", LongType()),
        StructField("first_gift_at", TimestampNTZType()),
        StructField("last_gift_at", TimestampNTZType()),
        StructField("tip_cents", LongType()),
        StructField("n_tips", LongType()),
    ]
)


class DonorFeatures:
    """Keeps the state behind the four donor features current, and the features with it."""

    def __init__(self, spark: SparkSession, path: str, as_of: str | dt.datetime = donors.DEFAULT_AS_OF):
        self.parts = BatchParts(spark, path, DONOR_STATE_SCHEMA)
        self.as_of = as_of

    def __call__(self, gifts: DataFrame, batch_id: int) -> None:
        self.parts.write(donors.donor_state(gifts), batch_id)

    def read(self) -> DataFrame:
        return donors.features_from_state(donors.combined_state(self.parts.read()), self.as_of)


# ---------------------------------------------------------------- funding milestones

MOMENTS_SCHEMA = StructType(
    [
        StructField("campaign_id", LongType()),
        StructField("donated_at", TimestampNTZType()),
        StructField("amount_cents", LongType()),
    ]
)


class FundingMilestones:
    """Keeps, per campaign, the first time its gifts reached the target.

    A late gift can move a milestone earlier, and a campaign that no longer
    reaches its target loses it. Both follow from the money given at each moment.
    """

    def __init__(self, spark: SparkSession, path: str, campaigns: DataFrame):
        self.parts = BatchParts(spark, path, MOMENTS_SCHEMA)
        self.campaigns = campaigns

    def __call__(self, gifts: DataFrame, batch_id: int) -> None:
        moments = gifts.groupBy("campaign_id", "donated_at").agg(F.sum("amount_cents").alias("amount_cents"))
        self.parts.write(moments, batch_id)

    def read(self) -> DataFrame:
        return funding_milestones(self.campaigns, self.parts.read())
