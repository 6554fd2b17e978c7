"""How many funded campaigns were live when a campaign received its first gift.

Campaign ``b`` is live at time ``t`` when ``b.posted_at < t < b.funded_at``.
Rather than joining every pair of campaigns (quadratic in their number), the
count is read from a sweep over endpoints: ``+1`` where a window opens, ``-1``
where it closes, and a zero-weight probe at each first gift. Because both
bounds are strict, at equal times closes sort before probes and probes before
opens. One pass turns each window into its three events, and the probe carries
the window's own columns. The sweep's running sum is bucketed by hour, so it
runs in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import hour_bucket, micros_between
from fundlens.operators.campaigns import funded_windows
from fundlens.sources.tables import interim_table

_CLOSE, _PROBE, _OPEN = 0, 1, 2
_EPOCH_TEXT = "1970-01-01 00:00:00"


def live_counts(windows: DataFrame) -> DataFrame:
    """``windows`` (with posted_at, first_gift_at, funded_at) and for each row
    ``n_live`` = rows of ``windows`` live at its first gift, itself included,
    and ``self_live`` = whether it is live at its own first gift."""

    def event(at: str, kind: int, weight: Column, own: Column) -> Column:
        return F.struct(F.col(at).alias("ts"), F.lit(kind).alias("kind"), weight.alias("w"), own.alias("own"))

    # A window that closes before it opens is live at no time.
    valid = F.coalesce((F.col("posted_at") < F.col("funded_at")).cast("int"), F.lit(0))
    own = F.struct(*windows.columns)
    nothing = F.when(F.lit(False), own)
    events = windows.select(
        F.inline(
            F.array(
                event("posted_at", _OPEN, valid, nothing),
                event("funded_at", _CLOSE, -valid, nothing),
                event("first_gift_at", _PROBE, F.lit(0), own),
            )
        )
    ).withColumn("hour", hour_bucket("ts"))
    # One sortable number per event: microseconds since the epoch, then the kind.
    order = micros_between(F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), F.col("ts")) * 3 + F.col("kind")
    in_hour = Window.partitionBy("hour").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = interim_table(events.withColumn("local", F.sum("w").over(in_hour)).drop("ts"), "swept_windows")
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        swept.groupBy("hour")
        .agg(F.sum("w").alias("total"))
        .select("hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    )
    # offsets holds one row per hour with events, at most three per campaign, so
    # adaptive execution decides at runtime, by its measured size, whether to broadcast it.
    return (
        swept.where(F.col("kind") == _PROBE)
        .join(offsets, "hour")
        .select("own.*", (F.col("local") + F.col("offset")).cast("long").alias("n_live"))
        .withColumn("self_live", F.col("first_gift_at") < F.col("funded_at"))
    )


def concurrent_campaigns(campaigns: DataFrame, donations: DataFrame, include_self: bool = True) -> DataFrame:
    """For each funded window, how many funded windows were live at its first gift.

    With ``include_self`` a campaign counts itself when its first gift precedes
    its ``funded_at``, and campaigns with a count of zero are left out. Without
    it, only other campaigns count and zeros are kept.
    """
    counted = live_counts(funded_windows(campaigns, donations))
    if include_self:
        out = counted.where(F.col("n_live") >= 1)
        n_live = F.col("n_live")
    else:
        out = counted
        n_live = F.col("n_live") - F.when(F.col("self_live"), 1).otherwise(0)
    return out.select("campaign_id", n_live.cast("long").alias("n_live"), "smallest_gift_pct", "target_cents")
