"""Data-quality checks over campaigns, donations and the campaign change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions import MICROS_PER_DAY, micros_between
from fundlens.sources.tables import dealt_by


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def _as_rows(table: str, agg_row: DataFrame, checks: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return agg_row.select(F.expr(f"stack({len(checks)}, {pairs}) as (check_name, n_rows)")).select(
        F.lit(table).alias("table_name"), "check_name", F.col("n_rows").cast("long")
    )


def _repeated_id(table: str, df: DataFrame, id_col: str) -> DataFrame:
    """The check ``repeated_id``: rows minus distinct ids, from the ids alone."""
    ids = dealt_by(df.select(id_col), df, id_col)
    repeated = (F.count(F.lit(1)) - F.count_distinct(id_col)).cast("long")
    return _as_rows(table, ids.agg(repeated.alias("repeated_id")), ["repeated_id"])


def normalized_op(op: Column | str = "op") -> Column:
    """Operation text trimmed of surrounding white space and lower-cased."""
    op = F.col(op) if isinstance(op, str) else op
    return F.lower(F.regexp_replace(op, r"^\s+|\s+$", ""))


def data_quality_report(campaigns: DataFrame, donations: DataFrame, updates: DataFrame) -> DataFrame:
    """``(table_name, check_name, n_rows)``: rows failing each check, zeros included.

    Each table is scanned by one aggregation, and once more for repeated ids. Checks that
    need a campaign (orphans, gifts before posting, changes to unknown campaigns) join to
    the campaign columns they need first. A task holds its share of the campaigns for
    that, while gifts and changes pass by unsorted.
    """
    camp = campaigns.agg(
        _count(F.col("target_cents").isNull()).alias("null_target"),
        _count(F.col("target_cents") <= 0).alias("nonpositive_target"),
        _count(F.col("funded_at") < F.col("posted_at")).alias("funded_before_posted"),
    )
    known = campaigns.select("campaign_id", F.col("posted_at").alias("_posted_at"), F.lit(True).alias("_known"))
    gifts = donations.join(known.hint("shuffle_hash"), "campaign_id", "left")
    don = gifts.agg(
        _count(F.col("_known").isNull()).alias("orphan_campaign"),
        _count(F.col("donor_id").isNull()).alias("null_donor"),
        _count(F.col("amount_cents") < 0).alias("negative_amount"),
        _count(F.col("amount_cents") == 0).alias("zero_amount"),
        _count(F.col("tip_cents").isNull()).alias("null_tip"),
        _count(F.col("donated_at") < F.col("_posted_at")).alias("before_posting"),
        _count(micros_between("donated_at", "recorded_at") > MICROS_PER_DAY).alias("late_arrival"),
    )
    changes = updates.join(known.select("campaign_id", "_known").hint("shuffle_hash"), "campaign_id", "left")
    upd = changes.agg(
        _count(F.col("_known").isNull()).alias("unknown_campaign"),
        _count(F.col("op") != normalized_op("op")).alias("untidy_op"),
        _count(~normalized_op("op").isin("update", "delete")).alias("unknown_op"),
    )
    return (
        _as_rows("campaigns", camp, ["null_target", "nonpositive_target", "funded_before_posted"])
        .unionByName(_repeated_id("donations", donations, "donation_id"))
        .unionByName(
            _as_rows(
                "donations",
                don,
                [
                    "orphan_campaign",
                    "null_donor",
                    "negative_amount",
                    "zero_amount",
                    "null_tip",
                    "before_posting",
                    "late_arrival",
                ],
            )
        )
        .unionByName(_repeated_id("campaign_updates", updates, "change_id"))
        .unionByName(_as_rows("campaign_updates", upd, ["unknown_campaign", "untidy_op", "unknown_op"]))
    )
