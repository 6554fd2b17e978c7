"""When each campaign's gifts first reached its target, and audits of ``funded_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import hours_between, whole_days
from fundlens.operators.curves import curves_of, gift_moments, summarize_moments


def first_arrivals(donations: DataFrame) -> DataFrame:
    """One row per donation_id: the copy with the earliest ``recorded_at``.

    Rows equal in both are copies, so each column can be picked on its own: that
    keeps the aggregation on fixed-width values, hashed and combined map-side,
    and an id delivered very many times costs one small row per partition.
    Select the columns that are needed first.
    """
    order = F.coalesce(F.col("recorded_at"), F.lit("9999-12-31 00:00:00").cast("timestamp_ntz"))
    others = [c for c in donations.columns if c != "donation_id"]
    picked = donations.groupBy("donation_id").agg(*(F.min_by(c, order).alias(f"_{c}") for c in others))
    return picked.select(*("donation_id" if c == "donation_id" else F.col(f"_{c}").alias(c) for c in donations.columns))


def funding_milestones(campaigns: DataFrame, gifts: DataFrame) -> DataFrame:
    """``(campaign_id, reached_at, hours_to_target)``: the earliest ``donated_at`` at which a
    campaign's running total (gifts at or before that time) reached a positive target.

    ``gifts`` should hold each donation once. Campaigns that never reach their
    target are absent; a later refund does not undo a milestone.
    """
    targets = campaigns.where(F.col("target_cents") > 0)
    moments = gift_moments(gifts)
    # A running total never passes the sum of the positive amounts, which rules out campaigns with vast targets.
    possible = summarize_moments(targets, moments).where(F.col("most_cents") >= F.col("target_cents"))
    reached = curves_of(moments, possible).where(F.col("cum_cents") >= F.col("target_cents")).groupBy("campaign_id", "posted_at").agg(
        F.min("donated_at").alias("reached_at")
    )
    return reached.select("campaign_id", "reached_at", hours_between("posted_at", "reached_at").alias("hours_to_target"))


def funded_at_audit(campaigns: DataFrame, donations: DataFrame) -> DataFrame:
    """Campaigns (positive target) whose recorded ``funded_at`` disagrees with the milestone.

    status is ``not_marked`` (reached, no funded_at), ``marked_unreached``
    (funded_at set, never reached) or ``time_differs``.
    """
    gifts = first_arrivals(donations.select("donation_id", "campaign_id", "amount_cents", "donated_at", "recorded_at"))
    reached = funding_milestones(campaigns, gifts).select("campaign_id", "reached_at")
    base = campaigns.where(F.col("target_cents") > 0).select("campaign_id", "funded_at")
    joined = base.join(reached, "campaign_id", "left")
    status = (
        F.when(F.col("funded_at").isNull() & F.col("reached_at").isNotNull(), F.lit("not_marked"))
        .when(F.col("funded_at").isNotNull() & F.col("reached_at").isNull(), F.lit("marked_unreached"))
        .when(F.col("funded_at") != F.col("reached_at"), F.lit("time_differs"))
    )
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "campaign_id", "funded_at", "reached_at", "status"
    )


def funding_survival(campaigns: DataFrame, donations: DataFrame, as_of: str) -> DataFrame:
    """Share of campaigns still short of their target after each day since posting.

    Campaigns that have not reached it count as open up to ``as_of``. One row per
    day on which a campaign got there; the window runs over those days alone.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    gifts = donations.where(F.col("donated_at") < end)
    gifts = first_arrivals(gifts.select("donation_id", "campaign_id", "amount_cents", "donated_at", "recorded_at"))
    posted = campaigns.where((F.col("target_cents") > 0) & (F.col("posted_at") < end))
    reached = funding_milestones(posted, gifts).select("campaign_id", "reached_at")
    spans = posted.join(reached, "campaign_id", "left").select(
        F.greatest(F.lit(0), whole_days(F.col("posted_at"), F.coalesce("reached_at", end))).cast("int").alias("day"),
        F.col("reached_at").isNotNull().cast("long").alias("reached"),
    )
    days = spans.groupBy("day").agg(F.count("*").alias("n"), F.sum("reached").alias("n_reached"))
    order = Window.orderBy("day")
    at_risk = days.withColumn("n_at_risk", F.sum("n").over(order.rowsBetween(0, Window.unboundedFollowing)))
    held = F.product(1 - F.col("n_reached") / F.col("n_at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.where("n_reached > 0").select("day", "n_at_risk", "n_reached", held.alias("share_open"))
