"""Campaign and donor reports over a folder of tables.

Each function takes a SparkSession and the folder holding ``campaigns``,
``donations`` (and ``campaign_updates``) as Parquet, and returns the report as
a DataFrame. Campaign-id parameters default to every campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import campaigns as ops
from fundlens.operators import concurrency, curves, donors, features, giving, milestones, quality
from fundlens.sources import read_table


def _campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaigns")


def _donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "donations")


def _both(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _campaigns(spark, tables_dir), _donations(spark, tables_dir)


# ------------------------------------------------------------ campaign reports


def campaign_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gifts made to the campaigns of the campaign table."""
    return ops.campaign_donations(*_both(spark, tables_dir))


def campaign_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns with their target and posting time."""
    return ops.campaign_lookup(_campaigns(spark, tables_dir))


def total_raised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money given to the campaigns of the campaign table."""
    return ops.total_raised(*_both(spark, tables_dir))


def donation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gift rows per campaign id as recorded."""
    return ops.donation_counts(_donations(spark, tables_dir))


def smallest_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest gift per campaign id."""
    return ops.smallest_donations(_donations(spark, tables_dir))


def campaign_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays from posting to first and last gift per campaign."""
    return ops.campaign_timing(*_both(spark, tables_dir))


def completion_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion measures with the target in whole dollars."""
    return ops.completion_times(*_both(spark, tables_dir))


def funding_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mismatch between money raised and target, worst first."""
    return ops.funding_gaps(*_both(spark, tables_dir))


def eligible_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns clean enough for curve analysis."""
    return ops.eligible_campaigns(*_both(spark, tables_dir))


def funded_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funded campaigns with their live window and smallest gift share."""
    return ops.funded_windows(*_both(spark, tables_dir))


def donation_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gift with its share of target and delay after posting."""
    return ops.donation_details(*_both(spark, tables_dir))


def concurrent_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funded campaigns live at each funded campaign's first gift, itself included."""
    return concurrency.concurrent_campaigns(*_both(spark, tables_dir))


def concurrent_campaigns_exclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other funded campaigns live at each funded campaign's first gift, zeros kept."""
    return concurrency.concurrent_campaigns(*_both(spark, tables_dir), include_self=False)


def funding_curve_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative share of target for campaigns within 5% of target."""
    return curves.funding_curve_pct(*_both(spark, tables_dir))


def funding_curve_rebased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative whole dollars since the first gift."""
    return curves.funding_curve_rebased(*_both(spark, tables_dir))


def running_total_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals from each campaign's smallest gift up."""
    return curves.running_total_by_amount(*_both(spark, tables_dir))


def smallest_gift_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funded campaigns ranked by smallest gift share."""
    return ops.smallest_gift_ranking(*_both(spark, tables_dir))


def worst_funding_gaps_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten campaigns furthest from their target."""
    return ops.worst_funding_gaps_top(*_both(spark, tables_dir))


def instant_funded_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns funded within 37.84 hours of posting."""
    return ops.instant_funded_campaigns(*_both(spark, tables_dir))


def weird_campaign_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many campaigns fail each curve-quality check."""
    return ops.weird_campaign_counts(*_both(spark, tables_dir))


def funded_at_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns whose funded_at disagrees with when gifts reached the target."""
    return milestones.funded_at_audit(*_both(spark, tables_dir))


def approx_completion_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of hours from posting to last gift."""
    qs = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    values = ops.completion_times(*_both(spark, tables_dir)).select("hours_to_last")
    row = values.agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("hours_to_last", qs, 10_000).alias("hours")
    )
    return row.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("hours").alias("h"))).alias("i", "p"), "n"
    ).select(F.col("p.q").cast("double").alias("q"), F.col("n").cast("long"), F.col("p.h").cast("double").alias("hours"))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each data-quality check per table."""
    c, d = _both(spark, tables_dir)
    return quality.data_quality_report(c, d, read_table(spark, tables_dir, "campaign_updates"))


# ------------------------------------------------------------ donor features


def donor_dollars_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollars given per whole day of tenure, per donor."""
    return donors.donor_dollars_per_day(_donations(spark, tables_dir))


def donor_mean_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean calendar days between a donor's gifts."""
    return donors.donor_mean_gap(_donations(spark, tables_dir))


def donor_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gifts per whole day of tenure, most frequent first."""
    return donors.donor_frequency(_donations(spark, tables_dir))


def donor_tip_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips as a fraction of money donated, per donor."""
    return donors.donor_tip_ratio(_donations(spark, tables_dir))


def donor_campaign_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average share of each supported campaign a donor funded."""
    return donors.donor_campaign_share(*_both(spark, tables_dir))


def donor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new donors who gave again within 30, 90 and 365 days."""
    return donors.donor_retention(_donations(spark, tables_dir))


def donor_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four features per donor (computed, not stored)."""
    return donors.donor_features(_donations(spark, tables_dir))


def donor_feature_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors kept per feature after the positional 10%-90% trim."""
    return features.rank_trim(donor_feature_table(spark, tables_dir))


def approx_percentile_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors kept per feature between the approximate 5th and 95th percentiles."""
    return features.percentile_trim(donor_feature_table(spark, tables_dir))


def donor_features_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged donor features."""
    return features.log_features(donor_feature_table(spark, tables_dir))


def donor_features_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged donor features standardised per column."""
    return features.standardize(donor_features_log(spark, tables_dir))


def donor_features_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised donor features scaled onto [-1, 1]."""
    return features.scale_symmetric(donor_features_standardized(spark, tables_dir))


def donor_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete donors as k-means points."""
    return features.feature_matrix(donor_feature_table(spark, tables_dir))


def donor_matrix_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete donors as k-means points after the positional trim."""
    return features.feature_matrix(features.align_features(donor_feature_trim(spark, tables_dir)))


def refund_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each refund with the gift that it takes back."""
    return giving.match_refunds(milestones.first_arrivals(_donations(spark, tables_dir)))


def funding_curve_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a steady pace describes each cleanly funded campaign."""
    return curves.fit_funding_curves(curves.funding_curve_amount(*_both(spark, tables_dir)))


def funding_time_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of campaigns still short of their target after each day."""
    return milestones.funding_survival(*_both(spark, tables_dir), donors.DEFAULT_AS_OF)
