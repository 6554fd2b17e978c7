"""Streaming jobs over several micro-batches: arrival order, restarts and replays.

Donations land as several small Parquet files built here; each file is one
micro-batch (``maxFilesPerTrigger=1``). Every final table must equal the batch
computation over all rows, however the rows were split into batches, and
must not change when a batch is run again.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fundlens.operators import changes as change_ops
from fundlens.operators import donors
from fundlens.operators.milestones import first_arrivals, funding_milestones
from fundlens.sources.schemas import CAMPAIGN_SCHEMA, CAMPAIGN_UPDATE_SCHEMA, DONATION_SCHEMA
from fundlens.streaming import changes, consumers, ingest
from tests.compare import assert_same_rows


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


# Made-up donations: donation 2 is re-delivered in a later file, donation 3 is
# an exact copy inside one file, donation 7 is a late gift (dated before
# earlier arrivals) that moves campaign 10's milestone earlier, donation 8 a
# refund, donation 9 lacks its amount and is set aside, campaign 99 is unknown.
FILES = [
    [
        (1, 100, 10, 4000, 100, ts(2), ts(2)),
        (2, 101, 10, 3000, None, ts(3), ts(3)),
        (3, 100, 20, 500, 50, ts(3), ts(3, 13)),
        (3, 100, 20, 500, 50, ts(3), ts(3, 13)),
    ],
    [
        (2, 101, 10, 3000, None, ts(3), ts(5)),
        (4, None, 20, 700, 0, ts(4), ts(5)),
        (5, 102, 99, 100, 10, ts(4), ts(5)),
    ],
    [
        (6, 100, 10, 2500, 25, ts(6), ts(6)),
        (8, 101, 10, -3000, 0, ts(7), ts(7)),
        (9, 103, 20, None, 0, ts(7), ts(7)),
    ],
    [
        (7, 103, 10, 4000, 40, ts(2, 18), ts(9)),
        (10, 103, 20, 900, 90, ts(8), ts(9)),
    ],
]

CAMPAIGNS = [
    (10, 10000, ts(1), None),
    (20, 1500, ts(1), ts(8)),
    (30, 5000, ts(1), None),
]


@pytest.fixture()
def landing(spark):
    root = tempfile.mkdtemp(prefix="fundlens-stream-")

    def land(upto: int) -> str:
        for i, rows in enumerate(FILES[:upto]):
            spark.createDataFrame(rows, DONATION_SCHEMA).coalesce(1).write.mode("ignore").parquet(
                f"{root}/landing/file{i:02d}"
            )
        return f"{root}/landing/*"

    return root, land


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def all_rows(spark):
    return spark.createDataFrame([r for rows in FILES for r in rows], DONATION_SCHEMA)


def expected_ingest(spark):
    complete = all_rows(spark).where(F.col("amount_cents").isNotNull())
    return first_arrivals(complete)


def test_ingest_over_batches_equals_one_shot_load(spark, landing):
    root, land = landing
    source = land(len(FILES))
    _run(ingest.ingest_donations(spark, source, f"{root}/out", max_files_per_trigger=1))
    want = expected_ingest(spark)
    got = ingest.ingested(spark, f"{root}/out")
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])
    quarantined = spark.read.parquet(f"{root}/out/quarantine").select("donation_id", "reason").collect()
    assert [(r.donation_id, r.reason) for r in quarantined] == [(9, "null_amount_cents")]


def test_restart_resumes_without_loss_or_repeat(spark, landing):
    root, land = landing
    _run(ingest.ingest_donations(spark, land(2), f"{root}/out", max_files_per_trigger=1))
    assert ingest.ingested(spark, f"{root}/out").count() == 5
    # A new run with the same output folder picks up only the files that landed since.
    _run(ingest.ingest_donations(spark, land(len(FILES)), f"{root}/out", max_files_per_trigger=1))
    want = expected_ingest(spark)
    got = ingest.ingested(spark, f"{root}/out")
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_replayed_batch_changes_nothing(spark, landing):
    root, _ = landing
    totals = consumers.CampaignTotals(spark, f"{root}/out/totals")
    sink = ingest.DonationIngest(spark, f"{root}/out", [totals])
    batches = [spark.createDataFrame(rows, DONATION_SCHEMA) for rows in FILES]
    for i, batch in enumerate(batches):
        sink(batch, i)
    before = sorted(tuple(r) for r in totals.read().collect())
    sink(batches[-1], len(batches) - 1)  # the last batch runs again after a lost commit
    assert sorted(tuple(r) for r in ingest.ingested(spark, f"{root}/out").collect()) == sorted(
        tuple(r) for r in expected_ingest(spark).collect()
    )
    assert sorted(tuple(r) for r in totals.read().collect()) == before


def test_live_tables_equal_batch_results(spark, landing):
    root, land = landing
    out = f"{root}/out"
    campaigns = spark.createDataFrame(CAMPAIGNS, CAMPAIGN_SCHEMA)
    totals = consumers.CampaignTotals(spark, f"{out}/totals")
    daily = consumers.DailyFunding(spark, f"{out}/daily")
    feats = consumers.DonorFeatures(spark, f"{out}/features")
    miles = consumers.FundingMilestones(spark, f"{out}/milestones", campaigns)
    query = ingest.ingest_donations(
        spark, land(len(FILES)), out, max_files_per_trigger=1, consumers=[totals, daily, feats, miles]
    )
    _run(query)
    gifts = expected_ingest(spark)

    want = consumers.campaign_totals_of(gifts)
    assert_same_rows(totals.read(), want.columns, [tuple(r) for r in want.collect()])

    want = consumers.with_cumulative(consumers.daily_totals_of(gifts))
    assert_same_rows(daily.read(), want.columns, [tuple(r) for r in want.collect()])

    want = donors.donor_features(gifts)
    assert_same_rows(feats.read(), want.columns, [tuple(r) for r in want.collect()])

    want = funding_milestones(campaigns, gifts)
    got = miles.read()
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])
    # Without the late gift of 2 Jan 18:00 campaign 10 never reaches 10,000 cents;
    # with it the 3 Jan gift takes it to 11,000. Campaign 20 reaches 1,500 on 8 Jan.
    assert {r.campaign_id: r.reached_at for r in got.collect()} == {10: ts(3), 20: ts(8)}


def test_milestone_moves_earlier_and_survives_refund(spark):
    campaigns = spark.createDataFrame([(1, 1000, ts(1), None)], CAMPAIGN_SCHEMA)
    miles = consumers.FundingMilestones(spark, tempfile.mkdtemp(prefix="fundlens-miles-"), campaigns)
    assert miles.read().collect() == []
    batches = [
        [(1, 1, 1, 600, None, ts(2, 9), ts(2, 9)), (4, 1, 1, 400, None, ts(3), ts(3))],
        [
            (2, 1, 1, 500, None, ts(2, 10), ts(4)),  # late: total 1,100 at 10:00
            (3, 1, 1, -500, None, ts(2, 11), ts(4)),  # refund the same day: 600
        ],
    ]
    for i, (batch, reached, hours) in enumerate(zip(batches, [ts(3), ts(2, 10)], [48.0, 22.0], strict=True)):
        miles(spark.createDataFrame(batch, DONATION_SCHEMA), i)
        assert [tuple(r) for r in miles.read().collect()] == [(1, reached, hours)]


def test_a_batch_writes_no_more_than_it_brings(spark):
    """One new gift adds one row to each live table, however many gifts came before."""
    out = tempfile.mkdtemp(prefix="fundlens-live-")
    tables = [
        consumers.CampaignTotals(spark, f"{out}/totals"),
        consumers.DailyFunding(spark, f"{out}/daily"),
        consumers.DonorFeatures(spark, f"{out}/features"),
        consumers.FundingMilestones(spark, f"{out}/milestones", spark.createDataFrame(CAMPAIGNS, CAMPAIGN_SCHEMA)),
    ]
    before = [(i, i, i % 50, 100, 0, ts(2 + i % 20), ts(25)) for i in range(1000)]
    for table in tables:
        table(spark.createDataFrame(before, DONATION_SCHEMA), 0)
        table(spark.createDataFrame([(1001, 7, 7, 100, 0, ts(2), ts(26))], DONATION_SCHEMA), 1)
        assert table.parts.part(1).count() == 1


# Made-up change log: change 3 (a delete of campaign 20) arrives before change 2
# (an update of 20) in a later file, so change 2 must have no effect; change 5
# repeats; ' UPDATE ' needs normalising; 'rename' is unknown; campaign 77 is unknown.
CHANGE_FILES = [
    [
        (1, 10, " UPDATE ", 9000, ts(5), ts(5)),
        (3, 20, "delete", None, None, ts(6)),
    ],
    [
        (2, 20, "update", 2000, None, ts(4)),
        (4, 77, "update", 100, None, ts(6)),
        (5, 30, "update", None, None, ts(7)),
        (5, 30, "update", None, None, ts(7)),
    ],
    [
        (6, 10, "rename", 1, None, ts(8)),
        (7, 20, "update", 1500, ts(9), ts(9)),
    ],
]


def test_change_stream_equals_one_shot_merge(spark):
    root = tempfile.mkdtemp(prefix="fundlens-changes-")
    campaigns = spark.createDataFrame(CAMPAIGNS, CAMPAIGN_SCHEMA)
    for i, rows in enumerate(CHANGE_FILES):
        spark.createDataFrame(rows, CAMPAIGN_UPDATE_SCHEMA).coalesce(1).write.parquet(f"{root}/log/file{i:02d}")
    query, sink = changes.apply_change_stream(spark, campaigns, f"{root}/log/*", f"{root}/out", max_files_per_trigger=1)
    _run(query)
    log = spark.createDataFrame([r for rows in CHANGE_FILES for r in rows], CAMPAIGN_UPDATE_SCHEMA)
    want, _ = change_ops.merge_campaign_changes(campaigns, log)
    got = sink.published()
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])
    # Change 7 brought campaign 20 back after its delete.
    assert {r.campaign_id: r.target_cents for r in got.collect()} == {10: 9000, 20: 1500, 30: None}
    reasons = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out/quarantine").select("change_id", "reason").collect())
    assert reasons == [(4, "unknown_campaign"), (6, "unknown_op")]


def test_repeat_lookup_reads_only_the_batch_id_blocks(spark):
    # Made-up donations: batch 0 holds ids in blocks 0 and 5; batch 1 re-delivers
    # id 5 << 20 and adds a new id in the same block.
    out = tempfile.mkdtemp(prefix="fundlens-ingest-")
    sink = ingest.DonationIngest(spark, out)
    far = 5 << ingest.ID_BLOCK_BITS
    first = spark.createDataFrame(
        [(1, 100, 10, 500, 0, ts(2), ts(2)), (far, 101, 10, 700, 0, ts(2), ts(2))], DONATION_SCHEMA
    )
    sink(first, 0)
    second = spark.createDataFrame(
        [(far, 101, 10, 700, 0, ts(2), ts(3)), (far + 1, 102, 10, 900, 0, ts(3), ts(3))], DONATION_SCHEMA
    )
    fresh = sink.new_rows(second, 1)
    assert sorted(r.donation_id for r in fresh.collect()) == [far + 1]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "id_block" in plan
    sink(second, 1)
    assert sorted(r.donation_id for r in ingest.ingested(spark, out).collect()) == [1, far, far + 1]


def test_files_follow_the_id_blocks_and_not_the_tasks(spark):
    gifts = [(i << (ingest.ID_BLOCK_BITS - 2), 1, 1, 100, 0, ts(2), ts(2)) for i in range(80)]  # 20 blocks
    sink = ingest.DonationIngest(spark, tempfile.mkdtemp(prefix="fundlens-blocks-"))
    sink(spark.createDataFrame(gifts, DONATION_SCHEMA).repartition(8), 0)
    files = sink.table.read().select(F.input_file_name()).distinct().count()
    assert sink.table.read().count() == 80 and files == 20
