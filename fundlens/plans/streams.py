"""Streaming jobs over a folder of tables.

Each job reads the folder's donations (or change log) as a stream with the
declared schema, drains what is there (``availableNow``) and returns the table
it maintains. Outputs and the query checkpoint live in a fresh folder under
the shared checkpoint folder. The same library calls with a landing folder and
a processing-time trigger run them continuously; restarting with the same
output folder resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.session import work_dir
from fundlens.sources import read_table, table_path
from fundlens.streaming import changes, consumers, ingest


def _finish(query) -> None:
    """Wait for an ``availableNow`` query to drain its source; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def donation_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's donations into a table holding each donation's first arrival."""
    out = work_dir(spark, "donation_stream_ingest")
    _finish(ingest.ingest_donations(spark, table_path(tables_dir, "donations"), out))
    return ingest.ingested(spark, out)


def campaign_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-campaign totals of the folder's donations, each donation counted once."""
    out = work_dir(spark, "campaign_totals_stream")
    totals = consumers.CampaignTotals(spark, f"{out}/campaign_totals")
    _finish(ingest.ingest_donations(spark, table_path(tables_dir, "donations"), out, consumers=[totals]))
    return totals.read()


def daily_funding_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-grain funding curve of every campaign id, kept current as gifts arrive."""
    out = work_dir(spark, "daily_funding_stream")
    daily = consumers.DailyFunding(spark, f"{out}/daily")
    _finish(ingest.ingest_donations(spark, table_path(tables_dir, "donations"), out, consumers=[daily]))
    return daily.read()


def donor_features_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four donor features over distinct donations, kept current as gifts arrive."""
    out = work_dir(spark, "donor_features_stream")
    feats = consumers.DonorFeatures(spark, f"{out}/donor_features")
    _finish(ingest.ingest_donations(spark, table_path(tables_dir, "donations"), out, consumers=[feats]))
    return feats.read()


def funding_milestone_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each campaign's running total first reached its target, kept current."""
    out = work_dir(spark, "funding_milestone_stream")
    milestones = consumers.FundingMilestones(spark, f"{out}/milestones", read_table(spark, tables_dir, "campaigns"))
    _finish(ingest.ingest_donations(spark, table_path(tables_dir, "donations"), out, consumers=[milestones]))
    return milestones.read()


def campaign_update_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the folder's change log as a stream to its campaigns."""
    out = work_dir(spark, "campaign_update_stream")
    query, sink = changes.apply_change_stream(
        spark, read_table(spark, tables_dir, "campaigns"), table_path(tables_dir, "campaign_updates"), out
    )
    _finish(query)
    return sink.published()
