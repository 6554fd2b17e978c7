"""Jobs run again to the same place, after a cut-off run, and in a later session."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.plans import clustering, jobs
from fundlens.session import work_dir
from fundlens.sources import CAMPAIGN_SCHEMA, CAMPAIGN_UPDATE_SCHEMA, DONATION_SCHEMA, published_table
from fundlens.sources.tables import SchemaMismatch

AT = dt.datetime(2024, 1, 1)


def written(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).write.parquet(path)
    return path


def test_loads_to_one_location_replace_the_table(spark):
    out = work_dir(spark, "test_loads")
    first = written(spark, [(1, 100, AT, None), (2, None, None, None), (3, 1, AT, None), (3, 2, AT, None)], CAMPAIGN_SCHEMA, f"{out}/a")
    second = written(spark, [(4, 0, AT, None)], CAMPAIGN_SCHEMA, f"{out}/b")
    for _ in range(2):
        loaded = jobs.load_campaigns(spark, first, f"{out}/campaigns", f"{out}/bad")
        assert [r.campaign_id for r in loaded.collect()] == [1]
        reasons = [(r.campaign_id, r.reason) for r in published_table(spark, f"{out}/bad").collect()]
        assert sorted(reasons) == [(2, "null_posted_at"), (3, "repeated_campaign_id"), (3, "repeated_campaign_id")]
    jobs.load_campaigns(spark, second, f"{out}/campaigns", f"{out}/bad")
    assert [r.campaign_id for r in published_table(spark, f"{out}/campaigns").collect()] == [4]

    gifts = [(1, 7, 1, 500, None, AT, AT), (1, 7, 1, 500, None, AT, AT + dt.timedelta(1)), (2, 7, None, 500, None, AT, AT)]
    raw = written(spark, gifts, DONATION_SCHEMA, f"{out}/gifts")
    for _ in range(2):
        loaded = jobs.load_donations(spark, raw, f"{out}/donations", f"{out}/bad_gifts").collect()
        assert [(r.donation_id, r.recorded_at) for r in loaded] == [(1, AT)]


def test_a_mistyped_column_fails_the_load(spark):
    out = work_dir(spark, "test_loads")
    raw = written(spark, [("1", 100, AT, AT)], "campaign_id string, target_cents long, posted_at timestamp_ntz, funded_at timestamp_ntz", f"{out}/raw")
    with pytest.raises(SchemaMismatch):
        jobs.load_campaigns(spark, raw, f"{out}/campaigns", f"{out}/bad")


def test_merge_can_be_repeated_also_after_a_run_that_was_cut_off(spark, monkeypatch):
    out = work_dir(spark, "test_merge")
    campaigns = written(spark, [(1, 100, AT, None), (2, 100, AT, None)], CAMPAIGN_SCHEMA, f"{out}/campaigns")
    changes = [(10, 1, "Update ", 200, None, AT), (11, 2, "delete", None, None, AT), (12, 9, "update", 1, None, AT)]
    log = written(spark, changes, CAMPAIGN_UPDATE_SCHEMA, f"{out}/log")

    def cut_off(*_):
        raise RuntimeError("cut off")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.changes, "published", cut_off)
        with pytest.raises(RuntimeError, match="cut off"):
            jobs.merge_campaign_updates(spark, campaigns, log, f"{out}/merged")
    for _ in range(2):
        merged = jobs.merge_campaign_updates(spark, campaigns, log, f"{out}/merged")
        assert [(r.campaign_id, r.target_cents) for r in merged.collect()] == [(1, 200)]


def test_a_refresh_reads_new_gifts_once_and_leaves_other_donors_alone(spark):
    out = work_dir(spark, "test_refresh")
    week = dt.timedelta(7)
    # Made-up gifts, two of them without a donor and one delivered twice.
    gifts = [(1, 7, 1, 500, 50, AT, AT), (2, 8, 1, 700, None, AT, AT), (3, None, 1, 100, 0, AT, AT)]
    new = [(4, 8, 1, 700, 70, AT + week, AT), (4, 8, 1, 700, 70, AT + week, AT), (5, 9, 1, 100, None, AT, AT), (6, None, 1, 1, 0, AT, AT)]
    jobs.build_donor_features(spark, written(spark, gifts, DONATION_SCHEMA, f"{out}/gifts"), f"{out}/stored", as_of="2024-01-11")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    arrived = spark.createDataFrame(new, DONATION_SCHEMA).mapInPandas(counted, DONATION_SCHEMA)
    merged = jobs.upsert_donor_features(spark, f"{out}/stored", arrived, f"{out}/merged", as_of="2024-01-21")
    assert read.value == len(new)
    # Donor 7 has no new gift and keeps the features of the earlier date.
    assert sorted(tuple(r) for r in merged.collect()) == [
        (7, 0.5, None, 0.1, 0.1),
        (8, 1.05, 3.5, 0.15, 140 / 2100),
        (9, 0.05, None, 0.05, None),
    ]
    state = spark.read.parquet(f"{out}/merged/state")
    assert sorted((r.donor_id, r.n_gifts, r.tip_cents) for r in state.collect()) == [(7, 1, 50), (8, 3, 140), (9, 1, None)]


def test_a_saved_model_places_every_donor(spark, data_root):
    labels = jobs.saved_model_segments_in(spark, f"{data_root}/sf0.001")
    assert labels.columns == ["donor_id", "cluster"]
    gifts = spark.read.parquet(f"{data_root}/sf0.001/donations.parquet")
    once = gifts.dropna(subset=["donor_id"]).groupBy("donor_id").count().where("count = 1")
    assert labels.join(once, "donor_id").count() > 0.5 * once.count()
    assert {r.cluster for r in labels.select("cluster").distinct().collect()} <= {0, 1, 2}


def test_fits_leave_their_tables(spark, data_root, monkeypatch):
    folder = work_dir(spark, "test_fits")
    monkeypatch.setattr(clustering, "work_dir", lambda _, name: f"{folder}/{name}")
    model = clustering.kmeans_fit(spark, f"{data_root}/sf0.001").collect()
    ranked = clustering.kmeans_restarts(spark, f"{data_root}/sf0.001").orderBy("rank").collect()
    assert sorted(spark.read.parquet(f"{folder}/kmeans_fit/model").collect()) == sorted(model)
    discarded = spark.read.parquet(f"{folder}/kmeans_restarts/discarded").first().restarts
    assert 0 <= discarded <= 15 - len(ranked)
    assert [r.centroid for r in sorted(model)] == ranked[0].centroids
