"""Funding-pattern models over a folder of tables: predicting fast funding from
early gifts and measuring that prediction, grouping campaigns by the shape of
their funding curves and describing the groups, and how donors move between
segments as new gifts arrive.

Both count each donation once (its first arrival), so re-delivered rows do not
inflate early totals or curve shapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import kmeans as km
from fundlens.operators import patterns
from fundlens.operators.milestones import first_arrivals
from fundlens.plans import jobs
from fundlens.sources import read_table

#: Number of curve-shape segments.
SHAPE_K = 4


def _distinct_gifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_arrivals(read_table(spark, tables_dir, "donations"))


def funding_pattern_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's modelled chance of reaching its target within 37.84 hours of
    posting, from what its first six hours showed; ``split`` marks held-out rows."""
    campaigns = read_table(spark, tables_dir, "campaigns")
    return patterns.predict_funded_fast(campaigns, _distinct_gifts(spark, tables_dir))


def campaign_pattern_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns grouped by curve shape: seeded k-means on the share of the final
    total raised by 6 hours, 1, 3, 7 and 30 days after posting."""
    campaigns = read_table(spark, tables_dir, "campaigns")
    shapes = patterns.curve_shape(campaigns, _distinct_gifts(spark, tables_dir))
    cols = patterns.shape_columns()
    points = km.stable_points(shapes.select(F.col("campaign_id").alias("id"), F.array(*cols).alias("features")))
    model = km.fit(points, SHAPE_K)
    labels = km.label(points, model).select(F.col("id").alias("campaign_id"), "cluster")
    return labels.join(shapes, "campaign_id").select("campaign_id", "cluster", *cols)


def funding_prediction_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the fast-funding prediction does: accuracy, precision and recall on
    the training and held-out campaigns, beside the majority-class rate."""
    return patterns.prediction_quality(funding_pattern_prediction(spark, tables_dir))


def campaign_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each curve-shape segment's size and average share of the final total raised
    at each mark, so the segments can be told apart (early rush, steady, late push)."""
    return patterns.shape_profile(campaign_pattern_segments(spark, tables_dir), SHAPE_K)


def segment_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors whose features the newly arrived donations change, counted by the
    segment they were in (NULL: new or unplaceable) and the one they are in now."""
    moved = jobs.segment_new_donors_in(spark, tables_dir)
    return moved.groupBy("previous_cluster", "cluster").agg(F.count(F.lit(1)).alias("n_donors"))
