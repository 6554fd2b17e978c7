"""Applying the campaign change log: the latest change per campaign wins.

The merge keeps a *state* table: every campaign row with the id of the last
change applied to it and a ``deleted`` flag (a tombstone). Publishing filters
tombstones out. Keeping tombstones makes incremental application exact: an
update with a higher change id than an earlier delete brings the campaign back,
just as applying the whole log at once would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.quality import normalized_op

KNOWN_OPS = ("update", "delete")


def tidy_changes(changes: DataFrame) -> DataFrame:
    """Change rows with ``op`` normalised and repeated change rows counted once."""
    return changes.withColumn("op", normalized_op("op")).dropDuplicates(["change_id"])


def split_changes(state: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(applicable changes, quarantined changes with a ``reason``).

    A change is quarantined when its op is neither update nor delete, or when
    its campaign is not in ``state`` (tombstoned campaigns count as known).
    """
    tidy = tidy_changes(changes)
    known = state.select("campaign_id", F.lit(True).alias("_known"))
    tagged = tidy.join(known, "campaign_id", "left").withColumn(
        "reason",
        F.when(~F.col("op").isin(*KNOWN_OPS), F.lit("unknown_op")).when(
            F.col("_known").isNull(), F.lit("unknown_campaign")
        ),
    )
    good = tagged.where(F.col("reason").isNull()).drop("_known", "reason")
    bad = tagged.where(F.col("reason").isNotNull()).drop("_known")
    return good, bad


def initial_state(campaigns: DataFrame) -> DataFrame:
    """State of a campaign table before any change: no tombstones, no change applied."""
    return campaigns.select(
        "campaign_id",
        "target_cents",
        "posted_at",
        "funded_at",
        F.lit(None).cast("long").alias("last_change_id"),
        F.lit(False).alias("deleted"),
    )


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """New state after applying ``changes`` (already split and tidy).

    Per campaign the change with the highest change id wins; it only takes
    effect when that id is above the one already applied, so replaying old
    changes does nothing.
    """
    latest = changes.groupBy("campaign_id").agg(
        F.max_by(F.struct("change_id", "op", "target_cents", "funded_at"), F.col("change_id")).alias("_c")
    )
    joined = state.join(latest, "campaign_id", "left")
    newer = F.col("_c").isNotNull() & (
        F.col("last_change_id").isNull() | (F.col("_c.change_id") > F.col("last_change_id"))
    )
    is_update = newer & (F.col("_c.op") == "update")
    return joined.select(
        "campaign_id",
        F.when(is_update, F.col("_c.target_cents")).otherwise(F.col("target_cents")).alias("target_cents"),
        "posted_at",
        F.when(is_update, F.col("_c.funded_at")).otherwise(F.col("funded_at")).alias("funded_at"),
        F.when(newer, F.col("_c.change_id")).otherwise(F.col("last_change_id")).alias("last_change_id"),
        F.when(newer, F.col("_c.op") == "delete").otherwise(F.col("deleted")).alias("deleted"),
    )


def published(state: DataFrame) -> DataFrame:
    """The campaign table a state describes: tombstones removed."""
    return state.where(~F.col("deleted")).select("campaign_id", "target_cents", "posted_at", "funded_at")


def merge_campaign_changes(campaigns: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged campaign table, quarantined changes) for a whole change log at once."""
    state = initial_state(campaigns)
    good, bad = split_changes(state, changes)
    return published(apply_changes(state, good)), bad


def campaign_history(campaigns: DataFrame, log: DataFrame) -> DataFrame:
    """Every version of each campaign's target and funded mark, with the time it held.

    Version 0 is the campaign as it stands in ``campaigns``; its changes follow by
    change id. ``valid_from`` never runs backwards, although changes may be
    captured late: it is the latest time among posting and all changes so far.
    Changes with an unknown op or campaign are left out, repeated rows count once.
    """
    known = tidy_changes(log).where(F.col("op").isin(*KNOWN_OPS))
    known = known.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
    updated = F.col("op") == "update"
    versions = campaigns.select(
        "campaign_id", F.lit(None).cast("long").alias("change_id"), "target_cents", "funded_at",
        F.lit(False).alias("is_deleted"), F.col("posted_at").alias("at"),
    ).unionByName(
        known.select(
            "campaign_id", "change_id", F.when(updated, F.col("target_cents")).alias("target_cents"),
            F.when(updated, F.col("funded_at")).alias("funded_at"), (~updated).alias("is_deleted"),
            F.col("updated_at").alias("at"),
        )
    )
    order = Window.partitionBy("campaign_id").orderBy(F.asc_nulls_first("change_id"))
    dated = versions.select(
        "campaign_id", (F.row_number().over(order) - 1).alias("version"), "target_cents", "funded_at", "is_deleted",
        F.max("at").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("valid_from"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("campaign_id").orderBy("version"))
    return dated.withColumn("valid_to", following)
