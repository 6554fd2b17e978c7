"""Streaming ingest of donations: first arrival wins, forever.

The source is a folder (or file) of donation Parquet read as a stream with the
declared schema; new files are picked up in arrival order. Each micro-batch:

1. sets aside rows missing donation_id, campaign_id, amount_cents or donated_at;
2. keeps, per donation_id, the batch's earliest ``recorded_at`` copy (a grouped
   ``min_by``, combined map-side, so an id delivered many times costs one row
   per partition before the shuffle);
3. drops ids already appended by an earlier batch: the appended table itself
   is the record of seen ids, so recognising a repeat has no time limit;
4. appends the rest as the batch's own folder;
5. hands the appended rows, read back from that folder, to each consumer
   (live totals, curves, features), which fold them into tables of their own.

Consumers run inside the same batch and write folders named by its id, so a
replayed batch writes again exactly what it wrote before. Chaining a
second file stream onto the appended folders would not be safe: a replayed
batch rewrites its folder under new file names, which that stream would read
again.

Step 3 joins the stored ids with the batch's distinct ids. The appended table
is partitioned by blocks of consecutive ids, and the batch reads only the
blocks its own ids fall in, so the lookup grows with the batch and with how
far back its re-deliveries reach, not with the whole history. The batch side
is bounded by the trigger size, so adaptive execution broadcasts it when it is
under the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fundlens.operators.milestones import first_arrivals
from fundlens.sources import stream_path
from fundlens.sources.schemas import DONATION_SCHEMA
from fundlens.streaming.tables import BatchParts

REQUIRED = ("donation_id", "campaign_id", "amount_cents", "donated_at")

#: Appended donations are partitioned by ``donation_id >> ID_BLOCK_BITS``, blocks
#: of about a million consecutive ids. Ids are issued roughly in time order, so
#: a batch's ids, re-deliveries included, usually fall in a few blocks.
ID_BLOCK_BITS = 20


def id_block() -> F.Column:
    """The appended table's partition of a donation: its id shifted right by ``ID_BLOCK_BITS``."""
    return F.shiftright(F.col("donation_id"), ID_BLOCK_BITS).cast("long")


def donation_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Donations under ``source`` as a streaming DataFrame with the declared schema."""
    reader = spark.readStream.schema(DONATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(source))


def missing_reason() -> F.Column:
    """Name of the first required field that is NULL, or NULL when the row is complete."""
    reason = F.when(F.col(REQUIRED[0]).isNull(), F.lit(f"null_{REQUIRED[0]}"))
    for name in REQUIRED[1:]:
        reason = reason.when(F.col(name).isNull(), F.lit(f"null_{name}"))
    return reason


#: A consumer folds one batch's newly appended donations into its own tables.
Consumer = Callable[[DataFrame, int], None]


class DonationIngest:
    """``foreachBatch`` sink that appends each donation's first arrival once.

    ``out_dir/donations`` holds the appended rows (one folder per batch) and
    ``out_dir/quarantine`` the rows set aside, with a ``reason``.
    """

    def __init__(self, spark: SparkSession, out_dir: str, consumers: Sequence[Consumer] = ()):
        self.table = BatchParts(spark, f"{out_dir}/donations", DONATION_SCHEMA, block=("id_block", id_block()))
        quarantine_schema = StructType([*DONATION_SCHEMA.fields, StructField("reason", StringType())])
        self.quarantine = BatchParts(spark, f"{out_dir}/quarantine", quarantine_schema)
        self.consumers = list(consumers)

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's donations not appended before, one row per donation_id."""
        firsts = first_arrivals(batch.where(missing_reason().isNull()))
        if batch_id == 0:  # nothing was appended before
            return firsts
        earlier = self.table.before(batch_id, with_block=True)
        ids = firsts.select(id_block().alias("id_block"), "donation_id")
        # A partition filter from the batch's lowest to its highest block: files outside are not read.
        low, high = ids.agg(F.min("id_block"), F.max("id_block")).first()
        earlier = earlier.where(F.col("id_block").between(F.lit(low), F.lit(high)))
        seen = earlier.select("id_block", "donation_id").join(ids, ["id_block", "donation_id"], "left_semi")
        return firsts.join(seen.select("donation_id"), "donation_id", "left_anti")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.quarantine.write(
                batch.withColumn("reason", missing_reason()).where(F.col("reason").isNotNull()), batch_id
            )
            self.table.write(self.new_rows(batch, batch_id), batch_id)
        finally:
            batch.unpersist()
        if self.consumers:
            appended = self.table.part(batch_id)
            for consume in self.consumers:
                consume(appended, batch_id)


def ingest_donations(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    consumers: Sequence[Consumer] = (),
):
    """Start the ingest of ``source`` into ``out_dir``; returns the StreamingQuery.

    ``out_dir/checkpoint`` records offsets and commits: restarting with the same
    ``out_dir`` resumes after the last committed batch, and a batch whose
    commit was lost is replayed onto its own folder. With ``available_now``
    the query drains what is there and stops.
    """
    sink = DonationIngest(spark, out_dir, consumers)
    writer = (
        donation_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The donation table an ingest under ``out_dir`` has appended so far."""
    return BatchParts(spark, f"{out_dir}/donations", DONATION_SCHEMA, block=("id_block", id_block())).read()
