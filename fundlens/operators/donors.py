"""Behavioural donor features.

All four features come from one mergeable aggregate per donor (gift count,
money given, first and last gift, tip total and tip count), computed in a
single grouped pass over donations. Because the aggregate is mergeable, new
gifts can be folded into a stored state without rescanning a donor's history
(see :func:`merge_donor_state`).

Rows with a NULL ``donor_id`` (guest gifts) are ignored. A zero divisor gives
NULL rather than infinity or an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions import MICROS_PER_DAY, calendar_days, micros_between, ratio, whole_days
from fundlens.sources.tables import dealt_by

#: Reference date of the features: tenure is counted from a donor's first gift
#: up to this moment.
DEFAULT_AS_OF = "2025-01-01 00:00:00"

FEATURES = ["dollars_per_day", "mean_gap_days", "gifts_per_day", "tip_ratio"]

STATE_COLUMNS = ["n_gifts", "raised_cents", "first_gift_at", "last_gift_at", "tip_cents", "n_tips"]


def as_of_column(as_of: str | dt.datetime | dt.date) -> Column:
    """``as_of`` as a TIMESTAMP_NTZ literal (a date means its midnight)."""
    if isinstance(as_of, dt.datetime):
        text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, dt.date):
        text = as_of.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def donor_state(donations: DataFrame) -> DataFrame:
    """Mergeable per-donor aggregate: one row per non-NULL donor_id, every row counting."""
    return (
        donations.where(F.col("donor_id").isNotNull())
        .groupBy("donor_id")
        .agg(
            F.count(F.lit(1)).alias("n_gifts"),
            F.sum("amount_cents").cast("long").alias("raised_cents"),
            F.min("donated_at").alias("first_gift_at"),
            F.max("donated_at").alias("last_gift_at"),
            F.sum("tip_cents").cast("long").alias("tip_cents"),
            F.count("tip_cents").alias("n_tips"),
        )
    )


def combined_state(states: DataFrame) -> DataFrame:
    """One row per donor from any number of donor states of different gifts."""
    sums = (F.sum(c).alias(c) for c in ("n_gifts", "raised_cents", "tip_cents", "n_tips"))
    first, last = F.min("first_gift_at").alias("first_gift_at"), F.max("last_gift_at").alias("last_gift_at")
    return states.groupBy("donor_id").agg(*sums, first, last).select("donor_id", *STATE_COLUMNS)


def merge_donor_state(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Two donor states combined as if their gifts had been aggregated together."""
    return combined_state(stored.unionByName(fresh))


def features_from_state(
    state: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, single_gift_gap: float | None = None
) -> DataFrame:
    """The four features from a donor state; undefined features are NULL.

    The mean gap of a donor with one gift is ``single_gift_gap``.
    """
    days = whole_days(F.col("first_gift_at"), as_of_column(as_of))
    gap = ratio(calendar_days("first_gift_at", "last_gift_at"), F.col("n_gifts") - 1)
    if single_gift_gap is not None:
        gap = F.when(F.col("n_gifts") == 1, F.lit(float(single_gift_gap))).otherwise(gap)
    return state.select(
        "donor_id",
        ratio(F.col("raised_cents").cast("double") / 100.0, days).alias("dollars_per_day"),
        gap.alias("mean_gap_days"),
        ratio("n_gifts", days).alias("gifts_per_day"),
        ratio("tip_cents", "raised_cents").alias("tip_ratio"),
    )


def donor_features(
    donations: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, single_gift_gap: float | None = None
) -> DataFrame:
    """All four features per non-NULL donor in one grouped pass."""
    return features_from_state(donor_state(donations), as_of, single_gift_gap)


def donor_dollars_per_day(donations: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Feature 1: dollars given per whole day since the donor's first gift."""
    return donor_features(donations, as_of).select("donor_id", "dollars_per_day")


def donor_mean_gap(donations: DataFrame, single_gift_gap: float | None = None) -> DataFrame:
    """Feature 2: mean calendar days between consecutive gifts.

    Consecutive gaps telescope, so the mean is (last date - first date) / (gifts - 1)
    and no ordering of gifts is needed. One-gift donors get ``single_gift_gap``
    (NULL by default).
    """
    return donor_features(donations, single_gift_gap=single_gift_gap).select("donor_id", "mean_gap_days")


def donor_frequency(donations: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Feature 3: gifts per whole day since the first gift, most frequent first."""
    return (
        donor_features(donations, as_of)
        .select("donor_id", "gifts_per_day")
        .orderBy(F.col("gifts_per_day").desc_nulls_last(), "donor_id")
    )


def donor_tip_ratio(donations: DataFrame) -> DataFrame:
    """Feature 4: total tips as a fraction of the total donated (a ratio of sums)."""
    return donor_features(donations).select("donor_id", "tip_ratio")


def donor_campaign_share(campaigns: DataFrame, donations: DataFrame) -> DataFrame:
    """Donor feature 5: the average share of each supported campaign that a donor funded.

    For every (donor, campaign) pair the share is the donor's net gifts to the
    campaign over the campaign's money raised (both from every donation row);
    the feature averages those shares over the donor's campaigns, so donors who
    carried most or all of a campaign score near 1. Campaigns with no positive
    total, gifts to unknown campaigns and guest gifts are left out. Also
    reports the donor's campaign count and largest share.
    """
    known = campaigns.select("campaign_id").hint("shuffle_hash")
    totals = donations.groupBy("campaign_id").agg(F.sum("amount_cents").cast("long").alias("campaign_cents"))
    supported = totals.where(F.col("campaign_cents") > 0).join(known, "campaign_id", "left_semi")
    given = donations.where(F.col("donor_id").isNotNull()).select("donor_id", "campaign_id", "amount_cents")
    per_pair = (
        dealt_by(given, donations, "donor_id", "campaign_id")
        .groupBy("donor_id", "campaign_id")
        .agg(F.sum("amount_cents").cast("long").alias("donor_cents"))
    )
    # One row per campaign is held, and the pairs pass by unsorted.
    shares = per_pair.join(supported.hint("shuffle_hash"), "campaign_id").select(
        "donor_id", ratio("donor_cents", "campaign_cents").alias("share")
    )
    # A donor has at most one share per campaign.
    return dealt_by(shares, donations, "donor_id").groupBy("donor_id").agg(
        F.avg("share").alias("mean_campaign_share"),
        F.max("share").alias("max_campaign_share"),
        F.count(F.lit(1)).alias("n_campaigns"),
    )


#: Days after a donor's first gift within which a later gift counts as a return.
RETENTION_DAYS = (30, 90, 365)


def donor_retention(
    donations: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, days: tuple[int, ...] = RETENTION_DAYS
) -> DataFrame:
    """Per cohort month of donors' first gifts: donors, and the share who gave again
    (a gift dated strictly after the first) within each number of ``days``.

    Only positive amounts are gifts; a refund is no return. A share is NULL while
    the window of the cohort's last possible donor reaches past ``as_of``, so
    recent cohorts never look worse for want of time. A donor with
    a very large share of all gifts is one hot key in the join, which adaptive
    execution splits. Guest gifts (NULL donor) are left out.
    """
    given = F.col("donor_id").isNotNull() & (F.col("amount_cents") > 0) & (F.col("donated_at") < as_of_column(as_of))
    gifts = donations.where(given).select("donor_id", "donated_at")
    first = gifts.groupBy("donor_id").agg(F.min("donated_at").alias("first_gift_at"))
    later = (
        gifts.join(first, "donor_id")
        .where(F.col("donated_at") > F.col("first_gift_at"))
        .groupBy("donor_id")
        .agg(F.min("donated_at").alias("next_gift_at"))
    )
    delay = micros_between("first_gift_at", "next_gift_at")
    cohorts = first.join(later, "donor_id", "left").groupBy(
        F.trunc(F.to_date("first_gift_at"), "month").alias("cohort_month")
    )
    shares = cohorts.agg(
        F.count(F.lit(1)).alias("n_donors"),
        *(F.avg(F.when(delay <= F.lit(d * MICROS_PER_DAY), 1.0).otherwise(0.0)).alias(f"retained_{d}d") for d in days),
    )

    def complete(d: int) -> Column:
        return F.date_add(F.add_months("cohort_month", 1), d) <= F.to_date(as_of_column(as_of))

    return shares.select(
        "cohort_month", "n_donors", *(F.when(complete(d), F.col(f"retained_{d}d")).alias(f"retained_{d}d") for d in days)
    )
