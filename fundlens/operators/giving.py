"""Giving over time, and refunds paired with the gifts that they take back.

Donations should hold each donation once (see ``first_arrivals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.prefix import sorted_parts


def monthly_giving(donations: DataFrame) -> DataFrame:
    """Gifts, donors, new donors and money per calendar month of ``donated_at``.

    Refunds lower the month in which they are dated. ``known_at_close_cents`` is
    the money of the month whose rows had arrived before the next month began.
    Donors are first reduced to one row per donor and month, so a donor with very
    many gifts costs one row.
    """
    month = F.trunc(F.to_date("donated_at"), "month")
    rows = donations.withColumn("month", month)
    in_time = F.col("recorded_at") < F.add_months("month", 1).cast("timestamp_ntz")
    money = rows.groupBy("month").agg(
        F.count(F.when(F.col("amount_cents") > 0, 1)).alias("n_gifts"),
        F.sum("amount_cents").cast("long").alias("raised_cents"),
        F.sum("tip_cents").cast("long").alias("tip_cents"),
        F.coalesce(F.sum(F.when(in_time, F.col("amount_cents"))), F.lit(0)).cast("long").alias("known_at_close_cents"),
    )
    active = rows.where("amount_cents > 0 AND donor_id IS NOT NULL").groupBy("donor_id", "month").agg(F.count("*").alias("n"))
    donors = active.groupBy("month").agg(F.count("*").alias("n_donors"))
    new = active.groupBy("donor_id").agg(F.min("month").alias("month")).groupBy("month").agg(F.count("*").alias("n_new_donors"))
    joined = money.join(donors, "month", "left").join(new, "month", "left").fillna(0, ["n_donors", "n_new_donors"])
    return joined.select(
        "month", "n_gifts", "n_donors", "n_new_donors", "raised_cents", "tip_cents", "known_at_close_cents"
    )


def match_refunds(donations: DataFrame) -> DataFrame:
    """Each refund with the gift that it takes back, if one is left.

    A refund can take back an earlier gift of the same donor (NULL agrees with
    NULL), campaign and amount. Refunds take their turn by time and each takes the
    oldest gift that is still free. Before a refund stands a surplus: the gifts so
    far less the refunds so far, itself included. A refund whose surplus is below
    zero and below every earlier one finds no gift. The lowest surplus so far is
    also minus the number of refunds left out, which tells the number of the gift taken.

    Guests share one NULL donor, so their gifts of a common amount can be a large part of
    the table. Counts are therefore taken inside ranges of the sort order and carried on.
    """
    key = ["donor_key", "campaign_id", "cents"]
    rows = donations.select(
        F.struct("donor_id").alias("donor_key"), "campaign_id", F.abs("amount_cents").alias("cents"), "donation_id",
        "amount_cents", "donated_at", (F.col("amount_cents") < 0).alias("is_refund"),
    )
    refunds = rows.where("is_refund")
    gifts = rows.where("amount_cents > 0").join(refunds.select(key).distinct(), key, "left_semi")
    # At equal times refunds come first, as a gift must be earlier than its refund.
    placed = sorted_parts(refunds.unionByName(gifts), *key, "donated_at", F.desc("is_refund"), "donation_id")

    inside = Window.partitionBy(*key, "_part").orderBy("_row")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = placed.select(
        "*",
        F.count_if(~F.col("is_refund")).over(so_far).alias("gifts"),
        F.count_if("is_refund").over(so_far).alias("refunds"),
    ).withColumn("surplus", F.when(F.col("is_refund"), F.col("gifts") - F.col("refunds")))

    earlier = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.groupBy(*key, "_part").agg(F.max("gifts").alias("g"), F.max("refunds").alias("r"), F.min("surplus").alias("low"))
    parts = parts.select(
        *key, "_part", "low", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("g", "r"))
    )
    carried = F.min(F.expr("low + g_before - r_before")).over(earlier)
    parts = parts.select(*key, "_part", "g_before", "r_before", F.least(F.lit(0), carried).alias("low_before"))

    low_inside = F.min("surplus").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    counted = counted.withColumn("low_inside", low_inside).join(parts, [*key, "_part"])
    lowest = F.expr("least(low_before, low_inside + g_before - r_before)")
    finds = F.expr("surplus + g_before - r_before") >= lowest
    taking = counted.where("is_refund").withColumn("nth", F.when(finds, F.expr("refunds + r_before") + lowest))
    free = counted.where("NOT is_refund").select(*key, F.expr("gifts + g_before").alias("nth"), F.col("donation_id").alias("gift_id"))
    return taking.join(free, [*key, "nth"], "left").select(
        "donation_id", "campaign_id", "amount_cents", F.col("nth").isNotNull().alias("is_matched"), "gift_id"
    )
