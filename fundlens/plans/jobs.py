"""Jobs that publish tables: loads, the change-log merge, summaries, feature
tables, curve tables and donor segmentation.

Every job takes explicit input and output locations. Loads and the change-log
merge write each run to a version folder of its own and then switch a marker, so
a rerun to the same location replaces the table that readers see. Other outputs
must not exist yet. No job removes or overwrites data that is already there. The ``*_in`` variants run a job on a folder of tables
and write under a fresh folder inside the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import campaigns as ops
from fundlens.operators import changes, curves, donors, features, giving, milestones, quality
from fundlens.operators import kmeans as km
from fundlens.session import work_dir
from fundlens.sources import (
    CAMPAIGN_SCHEMA,
    CAMPAIGN_UPDATE_SCHEMA,
    DONATION_SCHEMA,
    interim_table,
    publish_table,
    read_declared,
    rows_if_any,
    stored_table,
    table_path,
)

# ------------------------------------------------------------------ loads


def load_campaigns(spark: SparkSession, raw_path: str, output_path: str, quarantine_path: str) -> DataFrame:
    """Validate raw campaign files and publish the curated campaign table.

    Invalid rows (NULL campaign_id or posted_at, or a campaign_id on more than
    one row, every copy) go to the quarantine with a ``reason``. NULL or zero
    targets, missing funded_at and funded_at before posting are business cases
    and pass unchanged.
    """
    raw = read_declared(spark, raw_path, CAMPAIGN_SCHEMA)
    counts = raw.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_copies"))
    tagged = raw.join(counts, "campaign_id", "left").withColumn(
        "reason",
        F.when(F.col("campaign_id").isNull(), F.lit("null_campaign_id"))
        .when(F.col("posted_at").isNull(), F.lit("null_posted_at"))
        .when(F.col("_copies") > 1, F.lit("repeated_campaign_id")),
    )
    cols = CAMPAIGN_SCHEMA.fieldNames()
    publish_table(tagged.where(F.col("reason").isNotNull()).select(*cols, "reason"), quarantine_path)
    return publish_table(tagged.where(F.col("reason").isNull()).select(*cols), output_path)


def load_donations(spark: SparkSession, raw_path: str, output_path: str, quarantine_path: str) -> DataFrame:
    """Validate raw donation files, keep the first delivery of each donation and publish.

    Rows missing donation_id, campaign_id, amount_cents or donated_at are
    quarantined. Among the rest, one row per donation_id survives: the copy
    with the earliest ``recorded_at``.
    """
    raw = read_declared(spark, raw_path, DONATION_SCHEMA)
    required = ["donation_id", "campaign_id", "amount_cents", "donated_at"]
    reason = F.when(F.col(required[0]).isNull(), F.lit(f"null_{required[0]}"))
    for c in required[1:]:
        reason = reason.when(F.col(c).isNull(), F.lit(f"null_{c}"))
    tagged = raw.withColumn("reason", reason)
    publish_table(tagged.where(F.col("reason").isNotNull()), quarantine_path)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    return publish_table(milestones.first_arrivals(valid).select(*DONATION_SCHEMA.fieldNames()), output_path)


# ------------------------------------------------------------------ change log


_APPLIED = "applied_through bigint, state_path string, table_path string"


def merge_campaign_updates(spark: SparkSession, campaigns_path: str, updates_path: str, out_dir: str) -> DataFrame:
    """Upsert the change log into the campaign table under ``out_dir``.

    ``out_dir/state`` keeps every campaign with its last applied change id and
    a tombstone flag, ``out_dir/table`` is the published campaign table,
    ``out_dir/quarantine`` holds changes to unknown campaigns or with unknown
    ops, and ``out_dir/applied`` records the highest change id applied. A rerun
    applies only changes above that id to the stored state, so replaying the
    same log leaves the table as it is. New states are written to a fresh
    version folder, never over the one being read.
    """
    log = read_declared(spark, updates_path, CAMPAIGN_UPDATE_SCHEMA)
    applied_path = f"{out_dir}/applied"
    prev = rows_if_any(spark, applied_path, _APPLIED).orderBy(F.desc("applied_through")).first()
    if prev is None:
        state = changes.initial_state(read_declared(spark, campaigns_path, CAMPAIGN_SCHEMA))
        through = None
    else:
        state = spark.read.parquet(prev["state_path"])
        through = prev["applied_through"]
    fresh = log if through is None else log.where(F.col("change_id") > through)
    good, bad = changes.split_changes(state, fresh)
    top = fresh.agg(F.max("change_id")).first()[0]
    if top is None and prev is not None:
        return spark.read.parquet(prev["table_path"])
    # A run that dies before its marker leaves a folder that no later run reads or meets.
    version = f"{out_dir}/v{top if top is not None else 0}-{uuid.uuid4().hex}"
    new_state = stored_table(changes.apply_changes(state, good), f"{version}/state")
    bad.write.mode("errorifexists").parquet(f"{version}/quarantine")
    table = stored_table(changes.published(new_state), f"{version}/table")
    marker = spark.createDataFrame(
        [(top, f"{version}/state", f"{version}/table")], _APPLIED
    )
    marker.write.mode("append").parquet(applied_path)
    return table


# ------------------------------------------------------------------ reports written as tables


def write_quality_report(
    spark: SparkSession, campaigns_path: str, donations_path: str, updates_path: str, output_path: str
) -> DataFrame:
    """Write the data-quality report table."""
    report = quality.data_quality_report(
        read_declared(spark, campaigns_path, CAMPAIGN_SCHEMA),
        read_declared(spark, donations_path, DONATION_SCHEMA),
        read_declared(spark, updates_path, CAMPAIGN_UPDATE_SCHEMA),
    )
    return stored_table(report, output_path)


SUMMARY_COLUMNS = [
    "campaign_id", "target_cents", "posted_at", "funded_at", "n_donations", "raised_cents", "min_gift_cents",
    "first_gift_at", "last_gift_at", "hours_to_first", "hours_to_last", "span_hours", "gap",
]


def build_campaign_summary(spark: SparkSession, campaigns_path: str, donations_path: str, output_path: str) -> DataFrame:
    """Write one summary row per campaign, with or without gifts."""
    summary = ops.campaign_summary(
        read_declared(spark, campaigns_path, CAMPAIGN_SCHEMA),
        read_declared(spark, donations_path, DONATION_SCHEMA),
        keep_giftless=True,
    ).select(*SUMMARY_COLUMNS)
    return stored_table(summary, output_path)


def write_funding_curve(
    spark: SparkSession,
    campaigns_path: str,
    donations_path: str,
    output_path: str,
    tol: float = ops.GAP_TOLERANCE,
    min_hours: float = ops.MIN_HOURS,
) -> DataFrame:
    """Write the cumulative-dollars curve of cleanly funded campaigns."""
    curve = curves.funding_curve_amount(
        read_declared(spark, campaigns_path, CAMPAIGN_SCHEMA),
        read_declared(spark, donations_path, DONATION_SCHEMA),
        tol=tol,
        min_hours=min_hours,
    )
    return stored_table(curve, output_path)


# ------------------------------------------------------------------ donor features


def build_donor_features(
    spark: SparkSession, donations_path: str, output_path: str, as_of: str | dt.datetime = donors.DEFAULT_AS_OF
) -> DataFrame:
    """Write the donor feature table and read it back.

    ``output_path/state`` keeps the mergeable per-donor aggregate beside the
    features in ``output_path/features``, so later gifts can be merged in.
    """
    state = stored_table(donors.donor_state(read_declared(spark, donations_path, DONATION_SCHEMA)), f"{output_path}/state")
    return stored_table(donors.features_from_state(state, as_of), f"{output_path}/features")


def upsert_donor_features(
    spark: SparkSession,
    stored_path: str,
    new_donations: DataFrame,
    output_path: str,
    as_of: str | dt.datetime = donors.DEFAULT_AS_OF,
) -> DataFrame:
    """Merge newly arrived donations into a stored feature table, writing ``output_path``.

    Only donors with new rows are recomputed (their stored aggregate merged
    with the new rows' aggregate); other donors keep their stored row as it is.
    Both aggregates are stored, as both output tables need them: the new rows are read once.
    """
    state = spark.read.parquet(f"{stored_path}/state")
    stored_features = spark.read.parquet(f"{stored_path}/features")
    fresh = interim_table(donors.donor_state(new_donations), "new_gifts")
    before = state.join(fresh.select("donor_id"), "donor_id", "left_semi")
    touched = interim_table(donors.merge_donor_state(before, fresh), "touched_donors")
    untouched_state = state.join(touched.select("donor_id"), "donor_id", "left_anti")
    stored_table(untouched_state.unionByName(touched), f"{output_path}/state")
    refreshed = donors.features_from_state(touched, as_of)
    kept = stored_features.join(touched.select("donor_id"), "donor_id", "left_anti")
    return stored_table(kept.unionByName(refreshed), f"{output_path}/features")


# ------------------------------------------------------------------ segmentation


def segment_donors(
    spark: SparkSession,
    donations: DataFrame,
    out_dir: str,
    as_of: str | dt.datetime = donors.DEFAULT_AS_OF,
    k: int = km.DEFAULT_K,
    seed: int = km.DEFAULT_SEED,
    max_iters: int = km.DEFAULT_MAX_ITERS,
    tries: int = km.DEFAULT_TRIES,
    trim: bool = False,
    single_gift_gap: float | None = None,
) -> tuple[DataFrame, km.KMeansModel]:
    """Build the donor matrix, fit seeded k-means and label every complete donor.

    Writes ``matrix``, ``model`` (centroids, sizes, cost, restart and the
    number of restarts discarded for an empty cluster), ``restarts`` and
    ``labels`` under ``out_dir``. Returns the labels and the model. With
    ``single_gift_gap``, donors who gave once are segmented too.
    """
    feats = donors.donor_features(donations, as_of, single_gift_gap)
    if trim:
        feats = features.align_features(features.rank_trim(feats))
    matrix = stored_table(features.feature_matrix(feats), f"{out_dir}/matrix")
    model = km.fit(matrix, k, max_iters, tries, seed, stored=True)
    km.model_frame(spark, model).withColumn("discarded", F.lit(model.discarded)).write.mode("errorifexists").parquet(
        f"{out_dir}/model"
    )
    km.restarts_frame(spark, model.ranked).write.mode("errorifexists").parquet(f"{out_dir}/restarts")
    labels = km.label(matrix, model).select(F.col("id").alias("donor_id"), "cluster")
    return stored_table(labels, f"{out_dir}/labels"), model


@dataclass(frozen=True)
class SegmentModel:
    """A fitted donor segmentation: centroids plus the scaling bounds of the logged
    features they were fitted on, and the stored donor state behind them."""

    centroids: km.Centroids
    scale: DataFrame
    state: DataFrame
    as_of: str | dt.datetime
    single_gift_gap: float | None = None


def fit_segment_model(
    spark: SparkSession,
    donations: DataFrame,
    out_dir: str,
    as_of: str | dt.datetime = donors.DEFAULT_AS_OF,
    k: int = km.DEFAULT_K,
    seed: int = km.DEFAULT_SEED,
    single_gift_gap: float | None = None,
) -> SegmentModel:
    """Fit seeded k-means on the donor matrix of ``donations`` and save what is
    needed to place other donors in the same space: ``out_dir/state`` (mergeable
    donor aggregate), ``out_dir/scale`` (one row of per-feature bounds) and
    ``out_dir/model`` (centroids). :func:`load_segment_model` reads it back."""
    state = stored_table(donors.donor_state(donations), f"{out_dir}/state")
    logged = features.log_features(donors.features_from_state(state, as_of, single_gift_gap))
    scale = stored_table(features.scale_stats(logged), f"{out_dir}/scale")
    matrix = features.to_points(features.scale_with(logged, scale))
    stored_table(km.model_frame(spark, km.fit(matrix, k, seed=seed)), f"{out_dir}/model")
    return load_segment_model(spark, out_dir, as_of, single_gift_gap)


def load_segment_model(
    spark: SparkSession,
    out_dir: str,
    as_of: str | dt.datetime = donors.DEFAULT_AS_OF,
    single_gift_gap: float | None = None,
) -> SegmentModel:
    """A model saved by :func:`fit_segment_model`, in this or an earlier session,
    for features taken ``as_of`` the given time."""
    rows = spark.read.parquet(f"{out_dir}/model").orderBy("cluster").collect()
    scale, state = (spark.read.parquet(f"{out_dir}/{name}") for name in ("scale", "state"))
    return SegmentModel([list(r.centroid) for r in rows], scale, state, as_of, single_gift_gap)


def label_states(seg: SegmentModel, state: DataFrame) -> DataFrame:
    """``(donor_id, cluster)`` of donor states under a fixed model; donors with an
    undefined feature cannot be placed and are left out."""
    logged = features.log_features(donors.features_from_state(state, seg.as_of, seg.single_gift_gap))
    points = features.to_points(features.scale_with(logged, seg.scale))
    return km.label(points, seg.centroids).select(F.col("id").alias("donor_id"), "cluster")


def segment_new_donors(seg: SegmentModel, new_donations: DataFrame) -> DataFrame:
    """Segments of the donors whose features change with ``new_donations``.

    Returns one row per donor with new gifts: ``previous_cluster`` under the
    stored state (NULL for a new donor or one that could not be placed) and
    ``cluster`` after merging the new gifts, both with the fixed centroids and
    scaling bounds. Donors without new gifts keep their segment and are not
    recomputed.
    """
    fresh = donors.donor_state(new_donations)
    touched = fresh.select("donor_id")
    before = seg.state.join(touched, "donor_id", "left_semi")
    after = donors.merge_donor_state(before, fresh)
    prev = label_states(seg, before).withColumnRenamed("cluster", "previous_cluster")
    now = label_states(seg, after)
    return touched.join(prev, "donor_id", "left").join(now, "donor_id", "left").select(
        "donor_id", F.col("previous_cluster").cast("int"), F.col("cluster").cast("int")
    )


def segment_profile_of(labels: DataFrame, feature_table: DataFrame, k: int) -> DataFrame:
    """Size and mean raw features of each segment ``0..k-1``, empty segments included."""
    spark = labels.sparkSession
    # A task holds its donors' labels, and their features pass by unsorted.
    joined = feature_table.join(labels.hint("shuffle_hash"), "donor_id")
    prof = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_donors"),
        F.avg("dollars_per_day").alias("mean_dollars_per_day"),
        F.avg("mean_gap_days").alias("mean_gap_days"),
        F.avg("gifts_per_day").alias("mean_gifts_per_day"),
        F.avg("tip_ratio").alias("mean_tip_ratio"),
    )
    clusters = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    return clusters.join(prof, "cluster", "left").select(
        "cluster",
        F.coalesce("n_donors", F.lit(0)).cast("long").alias("n_donors"),
        "mean_dollars_per_day",
        "mean_gap_days",
        "mean_gifts_per_day",
        "mean_tip_ratio",
    )


# ------------------------------------------------------------------ runs on a folder of tables


def campaign_load_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's campaigns into a fresh curated table."""
    out = work_dir(spark, "campaign_load")
    return load_campaigns(spark, table_path(tables_dir, "campaigns"), f"{out}/campaigns", f"{out}/quarantine")


def donation_load_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's donations into a fresh curated table."""
    out = work_dir(spark, "donation_load")
    return load_donations(spark, table_path(tables_dir, "donations"), f"{out}/donations", f"{out}/quarantine")


def campaign_update_merge_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the folder's change log to its campaigns."""
    out = work_dir(spark, "campaign_update_merge")
    return merge_campaign_updates(
        spark, table_path(tables_dir, "campaigns"), table_path(tables_dir, "campaign_updates"), out
    )


def data_quality_report_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the quality report of the folder's tables."""
    out = work_dir(spark, "data_quality_report")
    return write_quality_report(
        spark,
        table_path(tables_dir, "campaigns"),
        table_path(tables_dir, "donations"),
        table_path(tables_dir, "campaign_updates"),
        f"{out}/report",
    )


def campaign_summary_build_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the campaign summary of the folder's tables."""
    out = work_dir(spark, "campaign_summary")
    return build_campaign_summary(
        spark, table_path(tables_dir, "campaigns"), table_path(tables_dir, "donations"), f"{out}/summary"
    )


def funding_curve_amount_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the cumulative-dollars curve of the folder's tables."""
    out = work_dir(spark, "funding_curve_amount")
    return write_funding_curve(
        spark, table_path(tables_dir, "campaigns"), table_path(tables_dir, "donations"), f"{out}/curve"
    )


def donor_feature_build_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the donor feature table of the folder's donations."""
    out = work_dir(spark, "donor_feature_build")
    return build_donor_features(spark, table_path(tables_dir, "donations"), out)


#: Split point of the feature refresh: rows recorded before it build the
#: stored table, rows from it on are merged in.
UPSERT_CUTOFF = "2024-07-01 00:00:00"


def donor_feature_upsert_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store features of donations recorded before the cutoff, then merge the rest in."""
    out = work_dir(spark, "donor_feature_upsert")
    donations = read_declared(spark, table_path(tables_dir, "donations"), DONATION_SCHEMA)
    cutoff = F.lit(UPSERT_CUTOFF).cast("timestamp_ntz")
    before = donations.where(F.col("recorded_at") < cutoff)
    state = stored_table(donors.donor_state(before), f"{out}/stored/state")
    stored_table(donors.features_from_state(state), f"{out}/stored/features")
    return upsert_donor_features(spark, f"{out}/stored", donations.where(F.col("recorded_at") >= cutoff), f"{out}/merged")


def donor_segmentation_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment the folder's donors end to end; returns ``(donor_id, cluster)``."""
    out = work_dir(spark, "donor_segmentation")
    donations = read_declared(spark, table_path(tables_dir, "donations"), DONATION_SCHEMA)
    labels, _ = segment_donors(spark, donations, out)
    return labels


def donor_segmentation_trimmed_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment the folder's donors after trimming feature outliers."""
    out = work_dir(spark, "donor_segmentation_trimmed")
    donations = read_declared(spark, table_path(tables_dir, "donations"), DONATION_SCHEMA)
    labels, _ = segment_donors(spark, donations, out, trim=True)
    return labels


def segment_profile_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the segments of the folder's donors by their raw features."""
    out = work_dir(spark, "segment_profile")
    donations = read_declared(spark, table_path(tables_dir, "donations"), DONATION_SCHEMA)
    labels, model = segment_donors(spark, donations, out)
    return segment_profile_of(labels, donors.donor_features(donations), model.k)



def segment_new_donors_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit segments on donations recorded before the cutoff, then place the donors
    whose features the later donations change."""
    out = work_dir(spark, "segment_new_donors")
    donations = read_declared(spark, table_path(tables_dir, "donations"), DONATION_SCHEMA)
    cutoff = F.lit(UPSERT_CUTOFF).cast("timestamp_ntz")
    seg = fit_segment_model(spark, donations.where(F.col("recorded_at") < cutoff), f"{out}/model")
    return stored_table(segment_new_donors(seg, donations.where(F.col("recorded_at") >= cutoff)), f"{out}/labels")


#: When the saved model of :func:`saved_model_segments_in` was fitted.
SAVED_MODEL_AS_OF = "2024-01-01 00:00:00"


def saved_model_segments_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a model on the donations known at the start of 2024, then read it
    back and segment all of today's donors with it, one-time givers included."""
    out = work_dir(spark, "saved_model_segments")
    donations = read_declared(spark, table_path(tables_dir, "donations"), DONATION_SCHEMA)
    known = donations.where(F.col("recorded_at") < F.lit(SAVED_MODEL_AS_OF).cast("timestamp_ntz"))
    fit_segment_model(spark, known, f"{out}/model", SAVED_MODEL_AS_OF, single_gift_gap=0.0)
    saved = load_segment_model(spark, f"{out}/model", donors.DEFAULT_AS_OF, single_gift_gap=0.0)
    return stored_table(label_states(saved, donors.donor_state(donations)), f"{out}/labels")


def monthly_giving_report_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the monthly giving report of the folder's donations."""
    donations = read_declared(spark, table_path(tables_dir, "donations"), DONATION_SCHEMA)
    report = giving.monthly_giving(milestones.first_arrivals(donations))
    return stored_table(report, f"{work_dir(spark, 'monthly_giving_report')}/report")


def campaign_history_build_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return every past state of the folder's campaigns."""
    campaigns = read_declared(spark, table_path(tables_dir, "campaigns"), CAMPAIGN_SCHEMA)
    log = read_declared(spark, table_path(tables_dir, "campaign_updates"), CAMPAIGN_UPDATE_SCHEMA)
    return stored_table(changes.campaign_history(campaigns, log), f"{work_dir(spark, 'campaign_history')}/history")
