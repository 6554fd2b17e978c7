"""Funding curves: cumulative money per campaign over time, one row per gift.

Gifts are first summed per campaign and moment, and these sums are stored. They are
all that is needed to choose the campaigns and to work out the curves, so donations
are read once for them and once more to give each donor's gift its place on a curve
that is kept. Curves follow RANGE semantics (gifts with the same ``donated_at`` share
one total), and a campaign with very many gifts is summed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import hours_between, ratio, round_half_away
from fundlens.operators.campaigns import GAP_TOLERANCE, MIN_HOURS, Ids, restrict_campaigns, restrict_donations
from fundlens.operators.prefix import before_part, running_sum, running_totals, sorted_parts
from fundlens.sources.tables import interim_table


def gift_moments(donations: DataFrame) -> DataFrame:
    """Gifts and money per campaign and ``donated_at``, stored in this order."""
    sums = donations.groupBy("campaign_id", "donated_at").agg(
        F.count(F.lit(1)).alias("n_gifts"), F.sum("amount_cents").cast("long").alias("cents")
    )
    return sorted_parts(sums, "campaign_id", "donated_at")


def summarize_moments(campaigns: DataFrame, moments: DataFrame) -> DataFrame:
    """What each campaign with gifts received, from :func:`gift_moments`.

    A campaign has one row for each part of ``moments`` that it lies in. These rows differ
    only in ``_part`` and in ``_offset``, the money given before that part, which
    :func:`curves_of` needs. ``most_cents`` is the sum of the moments that added money:
    no running total is higher.
    """
    parts = moments.groupBy("campaign_id", "_part").agg(
        F.sum("n_gifts").alias("n_donations"),
        F.sum("cents").alias("raised_cents"),
        F.sum(F.greatest("cents", F.lit(0))).alias("most_cents"),
        F.min("donated_at").alias("first_gift_at"),
        F.max("donated_at").alias("last_gift_at"),
    )
    whole = Window.partitionBy("campaign_id")
    stats = parts.select(
        "campaign_id",
        "_part",
        before_part(["campaign_id"], "raised_cents").alias("_offset"),
        *(F.sum(c).over(whole).alias(c) for c in ("n_donations", "raised_cents", "most_cents")),
        F.min("first_gift_at").over(whole).alias("first_gift_at"),
        F.max("last_gift_at").over(whole).alias("last_gift_at"),
    )
    return campaigns.select("campaign_id", "target_cents", "posted_at").join(stats, "campaign_id")


def curves_of(moments: DataFrame, kept: DataFrame) -> DataFrame:
    """The running total ``cum_cents`` at each moment with gifts of the campaigns ``kept``
    from :func:`summarize_moments`, beside their columns."""
    return running_totals(moments, ["campaign_id"], "donated_at", "cents", "cum_cents", kept).drop("n_gifts", "cents")


def _curves_near_target(moments: DataFrame, summary: DataFrame, tol: float) -> DataFrame:
    """The curves of those campaigns of ``summary`` whose highest running total lies within ``tol`` of the target.

    The peak is at least the final total and at most ``most_cents``. These bounds rule out
    most campaigns, such as those with vast targets, before any curve is stored.
    """
    target = F.col("target_cents")
    slack = tol + 1e-9  # so that rounding never drops a campaign that the exact test keeps
    possible = summary.where(
        (ratio(F.col("raised_cents") - target, target) < slack) & (ratio(F.col("most_cents") - target, target) > -slack)
    )
    curves = interim_table(curves_of(moments, possible), "curves")
    peaks = curves.groupBy("campaign_id", "target_cents").agg(F.max("cum_cents").alias("peak_cents"))
    near = peaks.where(ratio(F.abs(F.col("peak_cents") - target), target) < tol)
    return curves.join(near.select("campaign_id"), "campaign_id", "left_semi")


def _gifts_on(curves: DataFrame, donations: DataFrame) -> DataFrame:
    """Each gift with its place on its campaign's curve, if that is among ``curves``."""
    return donations.select("donor_id", "campaign_id", "donated_at").join(curves, ["campaign_id", "donated_at"])


def funding_curve_pct(
    campaigns: DataFrame, donations: DataFrame, ids: Ids = None, tol: float = 0.05
) -> DataFrame:
    """Cumulative share of target per gift, for campaigns whose final total is within
    ``tol`` of target and whose every gift came after posting."""
    chosen = restrict_campaigns(campaigns, ids)
    moments = gift_moments(donations if ids is None else restrict_donations(campaigns, donations, ids))
    summary = summarize_moments(chosen, moments).withColumn("total_pct", ratio("raised_cents", "target_cents"))
    kept = summary.where((F.abs(F.col("total_pct") - 1.0) < tol) & (F.col("first_gift_at") > F.col("posted_at")))
    kept = kept.select("campaign_id", "_part", "_offset", "target_cents", "posted_at", "total_pct")
    return _gifts_on(curves_of(moments, kept), donations).select(
        "donor_id",
        "campaign_id",
        ratio("cum_cents", "target_cents").alias("cum_pct"),
        "total_pct",
        hours_between("posted_at", "donated_at").alias("hours_after_posted"),
    )


def funding_curve_amount(
    campaigns: DataFrame,
    donations: DataFrame,
    ids: Ids = None,
    tol: float = GAP_TOLERANCE,
    min_hours: float = MIN_HOURS,
) -> DataFrame:
    """Cumulative dollars over hours since posting for cleanly funded campaigns.

    Kept: peak running total within ``tol`` of target, every gift after posting,
    and the last gift more than ``min_hours`` after posting (all strict).
    """
    moments = gift_moments(donations if ids is None else restrict_donations(campaigns, donations, ids))
    timely = summarize_moments(restrict_campaigns(campaigns, ids), moments).where(
        (F.col("first_gift_at") > F.col("posted_at")) & (hours_between("posted_at", "last_gift_at") > min_hours)
    )
    return _gifts_on(_curves_near_target(moments, timely, tol), donations).select(
        "donor_id",
        "campaign_id",
        (F.col("cum_cents").cast("double") / 100.0).alias("cum_dollars"),
        hours_between("posted_at", "donated_at").alias("hours_after_posted"),
        "n_donations",
    )


def funding_curve_rebased(
    campaigns: DataFrame,
    donations: DataFrame,
    ids: Ids = None,
    tol: float = GAP_TOLERANCE,
    min_hours: float = MIN_HOURS,
) -> DataFrame:
    """Cumulative whole dollars over hours since each campaign's first gift.

    Kept: peak running total within ``tol`` of target and the last gift more
    than ``min_hours`` after posting; gifts before posting do not exclude a
    campaign.
    """
    moments = gift_moments(donations if ids is None else restrict_donations(campaigns, donations, ids))
    slow = summarize_moments(restrict_campaigns(campaigns, ids), moments).where(
        hours_between("posted_at", "last_gift_at") > min_hours
    )
    return _gifts_on(_curves_near_target(moments, slow, tol), donations).select(
        "donor_id",
        "campaign_id",
        round_half_away("cum_cents").alias("cum_whole_dollars"),
        hours_between("first_gift_at", "donated_at").alias("hours_after_first"),
        "n_donations",
    )


def running_total_by_amount(campaigns: DataFrame, donations: DataFrame, ids: Ids = None) -> DataFrame:
    """Audit view: each gift's campaign running total taken from the smallest gift up.

    Gifts of equal amount share one total; refunds come first. Only the
    (campaign, amount) totals are ordered, so no task sorts a campaign's gifts.
    """
    chosen = restrict_campaigns(campaigns, ids).select("campaign_id", "target_cents")
    gifts = donations.select("campaign_id", "amount_cents").join(chosen, "campaign_id")
    curve = running_sum(gifts, ["campaign_id"], "amount_cents", "amount_cents", "cum_cents")
    return curve.select("campaign_id", "target_cents", F.col("cum_cents").cast("long").alias("cum_cents"))


def fit_funding_curves(curve: DataFrame) -> DataFrame:
    """The least-squares line through each campaign's curve of :func:`funding_curve_amount`.

    A steady pace shows as a small error. Without a spread in time there is no
    line and all four figures are NULL; without one in money ``r2`` alone is.
    """
    y, x = "cum_dollars", "hours_after_posted"
    sums = curve.groupBy("campaign_id").agg(
        F.count("*").alias("n_donations"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("start"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"),
        (F.min(x) < F.max(x)).alias("has_time"),
        (F.min(y) < F.max(y)).alias("has_money"),
    )
    left = F.greatest(F.lit(0.0), F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"))
    lines = sums.where("has_time").select(
        "campaign_id",
        F.col("slope").alias("dollars_per_hour"),
        F.col("start").alias("start_dollars"),
        F.round(F.sqrt(left / F.col("n_donations")), 2).alias("rmse_dollars"),
        F.when(F.col("has_money"), 1 - left / F.col("syy")).alias("r2"),
    )
    return sums.select("campaign_id", "n_donations").join(lines, "campaign_id", "left")
