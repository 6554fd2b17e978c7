"""The campaign change log as a stream.

The log is read as a stream with its declared schema. Each micro-batch splits
its changes into applicable and quarantined ones (unknown op, unknown
campaign) and appends both. Reading the campaign table applies, per campaign, the
change with the highest change id. Replayed, repeated or out-of-order changes
therefore never undo a newer one, a restart neither loses nor re-applies a change,
and an update brings a deleted campaign back, exactly as in a one-shot merge of the
whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fundlens.operators import changes
from fundlens.sources import stream_path
from fundlens.sources.schemas import CAMPAIGN_UPDATE_SCHEMA
from fundlens.streaming.tables import BatchParts

QUARANTINE_SCHEMA = StructType([*CAMPAIGN_UPDATE_SCHEMA.fields, StructField("reason", StringType())])


def change_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change-log rows under ``source`` as a streaming DataFrame with the declared schema."""
    reader = spark.readStream.schema(CAMPAIGN_UPDATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(source))


class CampaignChangeApply:
    """``foreachBatch`` sink that keeps a campaign table current with its change log.

    ``out_dir/changes`` holds the applicable changes and ``out_dir/quarantine`` those
    set aside, with a ``reason``, each in one folder per batch.
    """

    def __init__(self, spark: SparkSession, campaigns: DataFrame, out_dir: str):
        self.state = changes.initial_state(campaigns)
        self.changes = BatchParts(spark, f"{out_dir}/changes", CAMPAIGN_UPDATE_SCHEMA)
        self.quarantine = BatchParts(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        good, bad = changes.split_changes(self.state, batch)
        self.quarantine.write(bad, batch_id)
        self.changes.write(good, batch_id)

    def published(self) -> DataFrame:
        """The campaign table after the changes taken in so far."""
        return changes.published(changes.apply_changes(self.state, self.changes.read()))


def apply_change_stream(
    spark: SparkSession,
    campaigns: DataFrame,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start applying the change log under ``source``; returns ``(query, sink)``.

    ``out_dir/checkpoint`` makes the query resume where it stopped.
    """
    sink = CampaignChangeApply(spark, campaigns, out_dir)
    writer = (
        change_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), sink
