"""Funding patterns: what is known early about a campaign, whether it was funded
right away, and the shape of its funding curve.

All three are one grouped pass over the gifts joined to their campaign, with
conditional sums instead of ordered windows, so a campaign with a very large
share of all gifts is combined map-side like any other and never sorted in one
task. Gifts should hold each donation once (see ``first_arrivals``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import hours_between, ratio
from fundlens.operators.campaigns import MIN_HOURS
from fundlens.operators.milestones import funding_milestones
from fundlens.session import work_dir
from fundlens.sources import stored_table

#: Hours after posting whose gifts count as known early.
EARLY_HOURS = 6.0

#: A campaign is funded right away when its gifts reach the target within this
#: many hours of posting, the completion threshold the curve filters use.
FAST_HOURS = MIN_HOURS

#: Hours after posting at which a curve's share of the final total is read.
SHAPE_MARKS = (6, 24, 72, 168, 720)

EARLY_FEATURES = ["log_target_dollars", "early_gifts", "early_share", "hours_to_first", "gifts_before_posting"]


def _gifts_with_campaign(campaigns: DataFrame, gifts: DataFrame) -> DataFrame:
    targets = campaigns.where(F.col("target_cents") > 0).select("campaign_id", "target_cents", "posted_at")
    return gifts.select("campaign_id", "amount_cents", "donated_at", "recorded_at").join(targets, "campaign_id")


def early_features(campaigns: DataFrame, gifts: DataFrame, early_hours: float = EARLY_HOURS) -> DataFrame:
    """Per campaign with a positive target, what its gifts show ``early_hours`` after posting.

    Only gifts both dated and recorded before posting plus ``early_hours`` are
    known by then. ``early_gifts`` and ``early_share`` (money over target) count
    them; ``hours_to_first`` is the delay to the first, capped at ``early_hours``
    (also for campaigns with no early gift); ``gifts_before_posting`` counts
    offline gifts dated before posting. Campaigns without gifts get zeros.
    """
    g = _gifts_with_campaign(campaigns, gifts).withColumn("h", hours_between("posted_at", "donated_at"))
    g = g.where(F.greatest("h", hours_between("posted_at", "recorded_at")) < F.lit(early_hours))
    agg = g.groupBy("campaign_id").agg(
        F.count("*").alias("early_gifts"),
        F.sum("amount_cents").alias("early_cents"),
        F.min("h").alias("first_h"),
        F.count(F.when(F.col("h") < 0, 1)).alias("gifts_before_posting"),
    )
    base = campaigns.where(F.col("target_cents") > 0).select("campaign_id", "target_cents", "posted_at")
    joined = base.join(agg, "campaign_id", "left")
    cap = F.lit(early_hours)
    return joined.select(
        "campaign_id",
        F.log1p(F.col("target_cents").cast("double") / 100.0).alias("log_target_dollars"),
        F.coalesce("early_gifts", F.lit(0)).cast("double").alias("early_gifts"),
        F.coalesce(ratio("early_cents", "target_cents"), F.lit(0.0)).alias("early_share"),
        F.least(F.greatest(F.coalesce("first_h", cap), F.lit(0.0)), cap).alias("hours_to_first"),
        F.coalesce("gifts_before_posting", F.lit(0)).cast("double").alias("gifts_before_posting"),
    )


def funded_fast(campaigns: DataFrame, gifts: DataFrame, fast_hours: float = FAST_HOURS) -> DataFrame:
    """``(campaign_id, funded_fast)``: 1.0 when the gifts reached a positive target
    within ``fast_hours`` of posting, else 0.0, for every campaign with a positive target."""
    reached = funding_milestones(campaigns, gifts).select("campaign_id", "hours_to_target")
    base = campaigns.where(F.col("target_cents") > 0).select("campaign_id")
    fast = F.col("hours_to_target").isNotNull() & (F.col("hours_to_target") <= F.lit(fast_hours))
    return base.join(reached, "campaign_id", "left").select(
        "campaign_id", F.when(fast, 1.0).otherwise(0.0).alias("funded_fast")
    )


def holdout_split(key: str, held_out_share: float = 0.2, seed: int = 42) -> F.Column:
    """``'test'`` for a stable ``held_out_share`` of keys (by a seeded hash), else ``'train'``.

    The hash ignores partitioning and row order, so a rerun splits the same way.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10_000))
    return F.when(bucket < F.lit(int(held_out_share * 10_000)), F.lit("test")).otherwise(F.lit("train"))


def predict_funded_fast(
    campaigns: DataFrame,
    gifts: DataFrame,
    early_hours: float = EARLY_HOURS,
    fast_hours: float = FAST_HOURS,
    seed: int = 42,
) -> DataFrame:
    """Score every campaign's chance of being funded right away from its early gifts.

    A logistic regression (Spark ML, fitted on the ``train`` split) over
    :data:`EARLY_FEATURES`, standardised. ``predicted`` is 1 from the probability
    that gives the best balance of precision and recall (F1) on the ``train``
    split, since few campaigns are funded right away. Returns ``campaign_id, split,
    funded_fast, probability, predicted`` plus the features, for every campaign
    with a positive target; ``test`` rows were not seen in fitting.
    """
    data = early_features(campaigns, gifts, early_hours).join(
        funded_fast(campaigns, gifts, fast_hours), "campaign_id"
    ).withColumn("split", holdout_split("campaign_id", seed=seed))
    data = stored_table(data, f"{work_dir(data.sparkSession, 'funded_fast')}/data")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=EARLY_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_x", labelCol="funded_fast", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn("probability", vector_to_array("probability")[1])
    least = _best_threshold(scored.where(F.col("split") == "train"))
    return scored.select(
        "campaign_id",
        "split",
        "funded_fast",
        "probability",
        (F.col("probability") >= F.lit(least)).cast("double").alias("predicted"),
        *EARLY_FEATURES,
    )


def _best_threshold(scored: DataFrame, steps: int = 100) -> float:
    """The probability, of ``steps`` even ones, from which predicting "fast" has the best F1."""
    step = F.floor(F.col("probability") * steps).alias("step")
    rows = scored.groupBy(step).agg(F.count("*").alias("n"), F.sum("funded_fast").alias("fast")).collect()
    best, threshold, n, hits = 0.0, 0.5, 0, 0.0
    total = sum(r.fast for r in rows)
    for row in sorted(rows, key=lambda r: -r.step):
        n, hits = n + row.n, hits + row.fast
        if 2 * hits / (n + total) > best:
            best, threshold = 2 * hits / (n + total), row.step / steps
    return threshold


def curve_shape(campaigns: DataFrame, gifts: DataFrame, marks: Sequence[float] = SHAPE_MARKS) -> DataFrame:
    """Share of each campaign's final net total raised by each mark (hours after posting).

    ``share_<h>h`` = gifts dated before posting plus ``h`` hours over all the
    campaign's gifts. Only campaigns (any target) whose gifts sum to a positive
    amount have a shape. Refunds can take a share below 0 or above 1.
    """
    g = gifts.select("campaign_id", "amount_cents", "donated_at").join(
        campaigns.select("campaign_id", "posted_at"), "campaign_id"
    )
    h = hours_between("posted_at", "donated_at")
    agg = g.groupBy("campaign_id").agg(
        F.sum("amount_cents").alias("_total"),
        *[F.sum(F.when(h < F.lit(float(m)), F.col("amount_cents")).otherwise(0)).alias(f"_by_{m}") for m in marks],
    )
    return agg.where(F.col("_total") > 0).select(
        "campaign_id", *[(F.col(f"_by_{m}") / F.col("_total")).alias(f"share_{m}h") for m in marks]
    )


def shape_columns(marks: Sequence[float] = SHAPE_MARKS) -> list[str]:
    return [f"share_{m}h" for m in marks]


def prediction_quality(scored: DataFrame) -> DataFrame:
    """Per ``split`` of :func:`predict_funded_fast` output: campaigns, positives,
    accuracy, precision and recall of ``predicted`` against ``funded_fast``, and
    the accuracy of always guessing the split's most common class.

    One grouped pass; precision (recall) is NULL when nothing is predicted
    (nothing is) positive.
    """
    hit = (F.col("predicted") == F.col("funded_fast")).cast("long")
    tp = ((F.col("predicted") == 1.0) & (F.col("funded_fast") == 1.0)).cast("long")
    agg = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_campaigns"),
        F.sum(F.col("funded_fast").cast("long")).alias("n_funded_fast"),
        F.sum(F.col("predicted").cast("long")).alias("n_predicted"),
        F.sum(hit).alias("_hits"),
        F.sum(tp).alias("_tp"),
    )
    majority = F.greatest(F.col("n_funded_fast"), F.col("n_campaigns") - F.col("n_funded_fast"))
    return agg.select(
        "split",
        "n_campaigns",
        "n_funded_fast",
        ratio("_hits", "n_campaigns").alias("accuracy"),
        ratio("_tp", "n_predicted").alias("precision"),
        ratio("_tp", "n_funded_fast").alias("recall"),
        ratio(majority, "n_campaigns").alias("majority_rate"),
    )


def shape_profile(segments: DataFrame, k: int, marks: Sequence[float] = SHAPE_MARKS) -> DataFrame:
    """Size and average curve shares of each curve-shape segment ``0..k-1``,
    empty segments included (averages NULL)."""
    cols = shape_columns(marks)
    agg = segments.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_campaigns"), *[F.avg(c).alias(f"mean_{c}") for c in cols]
    )
    clusters = segments.sparkSession.range(k).select(F.col("id").cast("int").alias("cluster"))
    return clusters.join(agg, "cluster", "left").select(
        "cluster",
        F.coalesce("n_campaigns", F.lit(0)).cast("long").alias("n_campaigns"),
        *[f"mean_{c}" for c in cols],
    )
