"""Campaign analytics: lookups, totals, timing, gaps, quality filters and rankings.

Every operator takes DataFrames shaped like the ``campaigns`` and ``donations``
tables and returns a DataFrame; nothing is collected. Per-campaign figures come
from one aggregation of donations by ``campaign_id`` (partially aggregated on
the map side, so a campaign holding a large share of all gifts costs no more
than any other) joined to campaigns afterwards, which is valid because
``campaign_id`` is unique in campaigns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import cents_to_dollars, hours_between, ratio, round_half_away
from fundlens.operators.prefix import sorted_positions

Ids = DataFrame | Iterable[int] | None

#: Default quality thresholds of the curve analysis: money raised within this
#: fraction of the target, and a last gift later than this many hours after
#: posting (campaigns completed faster are treated as instant).
GAP_TOLERANCE = 0.1
MIN_HOURS = 37.84


def _campaign_ids(campaigns: DataFrame, ids: Ids) -> DataFrame:
    """The chosen campaign ids, restricted to campaigns that exist."""
    known = campaigns.select("campaign_id")
    if ids is None:
        return known
    if isinstance(ids, DataFrame):
        return known.join(ids.select("campaign_id"), "campaign_id", "left_semi")
    return known.where(F.col("campaign_id").isin(list(ids)))


def restrict_campaigns(campaigns: DataFrame, ids: Ids) -> DataFrame:
    """Campaign rows whose id is chosen (all of them when ``ids`` is None)."""
    if ids is None:
        return campaigns
    return campaigns.join(_campaign_ids(campaigns, ids), "campaign_id", "left_semi")


def restrict_donations(campaigns: DataFrame, donations: DataFrame, ids: Ids) -> DataFrame:
    """Donation rows given to chosen campaigns that exist in ``campaigns``."""
    return donations.join(_campaign_ids(campaigns, ids), "campaign_id", "left_semi")


def campaign_donations(campaigns: DataFrame, donations: DataFrame, ids: Ids = None) -> DataFrame:
    """Gifts made to the chosen campaigns; repeated rows all appear, orphans do not."""
    return restrict_donations(campaigns, donations, ids).select(
        "donor_id", "donated_at", "amount_cents", "campaign_id"
    )


def campaign_lookup(campaigns: DataFrame, ids: Ids = None, limit: int | None = None) -> DataFrame:
    """Campaigns by id with their target and posting time."""
    out = restrict_campaigns(campaigns, ids).select("campaign_id", "target_cents", "posted_at")
    if limit is not None:
        out = out.orderBy("campaign_id").limit(limit)
    return out


def total_raised(campaigns: DataFrame, donations: DataFrame, ids: Ids = None) -> DataFrame:
    """One row: the sum of every gift to the chosen campaigns (NULL when none match)."""
    return restrict_donations(campaigns, donations, ids).agg(
        F.sum("amount_cents").cast("long").alias("raised_cents")
    )


def donation_counts(donations: DataFrame, limit: int | None = None) -> DataFrame:
    """Gift rows per campaign id as recorded, orphan ids included."""
    out = donations.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_donations"))
    return out.orderBy("campaign_id").limit(limit) if limit is not None else out


def smallest_donations(donations: DataFrame, limit: int | None = None) -> DataFrame:
    """Smallest gift per campaign id; refunds are negative, so they win when present."""
    out = donations.groupBy("campaign_id").agg(F.min("amount_cents").alias("min_cents"))
    return out.orderBy("campaign_id").limit(limit) if limit is not None else out


def gift_stats(donations: DataFrame) -> DataFrame:
    """Per campaign id: gift rows, money raised, smallest gift, first and last gift."""
    return donations.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_donations"),
        F.sum("amount_cents").cast("long").alias("raised_cents"),
        F.sum(F.when(F.col("amount_cents") > 0, F.col("amount_cents"))).cast("long").alias("positive_cents"),
        F.min("amount_cents").alias("min_gift_cents"),
        F.min("donated_at").alias("first_gift_at"),
        F.max("donated_at").alias("last_gift_at"),
    )


def gap_of(raised: Column | str, target: Column | str) -> Column:
    """|raised - target| / target on exact cents; NULL for a NULL or zero target."""
    raised = F.col(raised) if isinstance(raised, str) else raised
    target = F.col(target) if isinstance(target, str) else target
    return ratio(F.abs(raised - target), target)


def campaign_summary(campaigns: DataFrame, donations: DataFrame, keep_giftless: bool = False) -> DataFrame:
    """One row per campaign with its gift statistics, timing and target gap.

    By default only campaigns with at least one gift appear (an inner join, so
    gifts to unknown campaigns drop out too); ``keep_giftless`` keeps every
    campaign, with zero gifts and NULL figures where it has none.
    """
    how = "left" if keep_giftless else "inner"
    joined = campaigns.join(gift_stats(donations), "campaign_id", how)
    return joined.select(
        "campaign_id",
        "target_cents",
        "posted_at",
        "funded_at",
        F.coalesce(F.col("n_donations"), F.lit(0)).cast("long").alias("n_donations"),
        "raised_cents",
        "positive_cents",
        "min_gift_cents",
        "first_gift_at",
        "last_gift_at",
        hours_between("posted_at", "first_gift_at").alias("hours_to_first"),
        hours_between("posted_at", "last_gift_at").alias("hours_to_last"),
        hours_between("first_gift_at", "last_gift_at").alias("span_hours"),
        gap_of("raised_cents", "target_cents").alias("gap"),
    )


def campaign_timing(campaigns: DataFrame, donations: DataFrame, limit: int | None = None) -> DataFrame:
    """Hours from posting to the first and last gift, and between them, per campaign with gifts."""
    out = campaign_summary(campaigns, donations).select(
        "campaign_id",
        cents_to_dollars("target_cents").alias("target_dollars"),
        "hours_to_first",
        "hours_to_last",
        "span_hours",
        F.col("n_donations").alias("n_dated"),
    )
    return out.orderBy("campaign_id").limit(limit) if limit is not None else out


def completion_times(campaigns: DataFrame, donations: DataFrame) -> DataFrame:
    """Hours to the last gift and gift span, beside the target in whole dollars (halves away from zero)."""
    return campaign_summary(campaigns, donations).select(
        "campaign_id",
        "hours_to_last",
        "span_hours",
        round_half_away("target_cents").alias("target_whole_dollars"),
    )


def funding_gaps(campaigns: DataFrame, donations: DataFrame) -> DataFrame:
    """How far each campaign's money misses its target, worst first, with gift timing."""
    return (
        campaign_summary(campaigns, donations)
        .select(
            "campaign_id",
            "n_donations",
            "gap",
            cents_to_dollars("target_cents").alias("target_dollars"),
            "hours_to_first",
            "hours_to_last",
        )
        .orderBy(F.col("gap").desc_nulls_last(), "campaign_id")
    )


def eligible_mask(tol: float = GAP_TOLERANCE, min_hours: float = MIN_HOURS) -> Column:
    """Close to target, no gift before posting, and not completed too fast (all strict)."""
    return (F.col("gap") < tol) & (F.col("hours_to_first") > 0) & (F.col("hours_to_last") > min_hours)


def eligible_campaigns(
    campaigns: DataFrame, donations: DataFrame, tol: float = GAP_TOLERANCE, min_hours: float = MIN_HOURS
) -> DataFrame:
    """Campaigns clean enough for curve analysis, with their gift counts."""
    summary = campaign_summary(campaigns, donations)
    return summary.where(eligible_mask(tol, min_hours)).select("campaign_id", "n_donations")


def instant_funded_campaigns(
    campaigns: DataFrame, donations: DataFrame, tol: float = GAP_TOLERANCE, max_hours: float = MIN_HOURS
) -> DataFrame:
    """Campaigns that raised close to target with the last gift within ``max_hours`` of posting."""
    summary = campaign_summary(campaigns, donations)
    return summary.where((F.col("gap") < tol) & (F.col("hours_to_last") <= max_hours)).select(
        "campaign_id", "hours_to_last", "n_donations"
    )


def weird_campaign_counts(
    campaigns: DataFrame, donations: DataFrame, tol: float = GAP_TOLERANCE, min_hours: float = MIN_HOURS
) -> DataFrame:
    """One row counting campaigns with gifts that fail each curve-quality check, and any of them."""
    s = campaign_summary(campaigns, donations)
    before = F.col("hours_to_first") <= 0
    off_target = F.col("gap").isNull() | (F.col("gap") >= tol)
    too_fast = F.col("hours_to_last") <= min_hours

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1))).cast("long")

    return s.agg(
        F.count(F.lit(1)).cast("long").alias("n_campaigns"),
        n(before).alias("n_before_posting"),
        n(off_target).alias("n_off_target"),
        n(too_fast).alias("n_too_fast"),
        n(before | off_target | too_fast).alias("n_weird"),
    )


def funded_windows(campaigns: DataFrame, donations: DataFrame) -> DataFrame:
    """Funded campaigns whose first gift came after posting, with the smallest gift's share of target."""
    s = campaign_summary(campaigns, donations)
    return s.where((F.col("posted_at") < F.col("first_gift_at")) & F.col("funded_at").isNotNull()).select(
        "campaign_id",
        "posted_at",
        "first_gift_at",
        "funded_at",
        ratio("min_gift_cents", "target_cents").alias("smallest_gift_pct"),
        "target_cents",
    )


def smallest_gift_ranking(campaigns: DataFrame, donations: DataFrame, limit: int | None = None) -> DataFrame:
    """Funded windows ranked by smallest-gift share, largest first (NULLs first), ties by id.

    Positions are taken in ranges of the order, so no single task sorts every
    campaign. A ``limit`` keeps the top positions only.
    """
    rows = funded_windows(campaigns, donations).drop("target_cents")
    ranked = sorted_positions(rows, "smallest_gift_pct", "campaign_id", descending=True, nulls_first=True)
    out = ranked.select(
        (F.col("position") + 1).alias("position"),
        "campaign_id",
        "posted_at",
        "first_gift_at",
        "funded_at",
        "smallest_gift_pct",
    )
    if limit is not None:
        out = out.where(F.col("position") <= limit)
    return out


def worst_funding_gaps_top(campaigns: DataFrame, donations: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` campaigns whose money misses the target by the largest fraction, numbered 1..n.

    The limit is planned as a partial top-k per partition, so only ``n`` rows
    per partition reach the final ordering.
    """
    top = (
        campaign_summary(campaigns, donations)
        .where(F.col("gap").isNotNull())
        .orderBy(F.col("gap").desc(), F.col("campaign_id").asc())
        .limit(n)
    )
    order = Window.orderBy(F.col("gap").desc(), F.col("campaign_id").asc())
    return top.select(
        F.row_number().over(order).cast("long").alias("position"),
        "campaign_id",
        "n_donations",
        "gap",
        cents_to_dollars("target_cents").alias("target_dollars"),
        "hours_to_first",
        "hours_to_last",
    )


def donation_details(campaigns: DataFrame, donations: DataFrame, ids: Ids = None) -> DataFrame:
    """Each gift with its campaign's target, its share of the target and its delay after posting."""
    chosen = restrict_campaigns(campaigns, ids).select("campaign_id", "target_cents", "posted_at")
    gifts = restrict_donations(campaigns, donations, ids) if ids is not None else donations
    joined = gifts.select("donor_id", "campaign_id", "amount_cents", "donated_at").join(chosen, "campaign_id")
    return joined.select(
        "donor_id",
        "campaign_id",
        cents_to_dollars("target_cents").alias("target_dollars"),
        ratio("amount_cents", "target_cents").alias("pct_of_target"),
        hours_between("posted_at", "donated_at").alias("hours_after_posted"),
    )
