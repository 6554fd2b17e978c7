"""Feature transforms: log, standardise, scale, outlier trims and point matrices.

Column statistics are one-row aggregates over the non-NULL values of each
column (taken before any row is dropped) and are joined back as a broadcast
single row, so the data itself is never shuffled by these transforms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import ln_shifted
from fundlens.operators.donors import FEATURES
from fundlens.operators.prefix import sorted_positions

#: Added before taking logs so a zero feature maps to about -13.8155.
LOG_EPS = 1e-6


def log_features(df: DataFrame, cols: Sequence[str] = FEATURES, eps: float = LOG_EPS) -> DataFrame:
    """``ln(x + eps)`` per cell; NULL where ``x`` is NULL or ``x + eps <= 0``."""
    return df.withColumns({c: ln_shifted(c, eps) for c in cols})


def standardize(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """``(x - mean) / sd`` per column with the sample deviation.

    A column whose deviation is zero or undefined maps every non-NULL value to
    0.0; NULL stays NULL.
    """
    stats = df.agg(
        *[F.avg(c).alias(f"_mean_{c}") for c in cols], *[F.stddev_samp(c).alias(f"_sd_{c}") for c in cols]
    )
    joined = df.crossJoin(F.broadcast(stats))
    out = {}
    for c in cols:
        x, mean, sd = F.col(c), F.col(f"_mean_{c}"), F.col(f"_sd_{c}")
        spread = sd.isNotNull() & (sd != 0) & ~F.isnan(sd)
        out[c] = F.when(x.isNull(), F.lit(None).cast("double")).when(spread, (x - mean) / sd).otherwise(F.lit(0.0))
    return joined.withColumns(out).select(*df.columns)


def scale_stats(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """One row with the minimum (``_lo_<col>``) and maximum (``_hi_<col>``) of each column."""
    return df.agg(*[F.min(c).alias(f"_lo_{c}") for c in cols], *[F.max(c).alias(f"_hi_{c}") for c in cols])


def scale_with(df: DataFrame, stats: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """``(2x - max - min) / (max - min)`` per column, with the bounds taken from ``stats``
    (one row, as :func:`scale_stats` makes). Values outside the bounds land outside
    [-1, 1]; a column with ``max == min`` maps every non-NULL value to 0.0.
    """
    joined = df.crossJoin(F.broadcast(stats))
    out = {}
    for c in cols:
        x, lo, hi = F.col(c), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        out[c] = (
            F.when(x.isNull(), F.lit(None).cast("double"))
            .when(hi != lo, (F.lit(2.0) * x - hi - lo) / (hi - lo))
            .otherwise(F.lit(0.0))
        )
    return joined.withColumns(out).select(*df.columns)


def scale_symmetric(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """``(2x - max - min) / (max - min)`` per column, onto [-1, 1].

    A column with ``max == min`` maps every non-NULL value to 0.0.
    """
    return scale_with(df, scale_stats(df, cols), cols)


def to_points(df: DataFrame, key: str = "donor_id", cols: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with every column non-NULL as k-means points ``(id, features array<double>)``."""
    complete = df.dropna(subset=list(cols))
    return complete.select(
        F.col(key).cast("long").alias("id"), F.array(*[F.col(c).cast("double") for c in cols]).alias("features")
    )


def feature_matrix(df: DataFrame, key: str = "donor_id", cols: Sequence[str] = FEATURES) -> DataFrame:
    """Logged and scaled features of complete rows, as k-means points.

    Scaling onto [-1, 1] cancels a preceding standardisation exactly (both are
    affine per column), so the standardising pass is skipped here; the values
    equal standardising first, up to float rounding.
    """
    return to_points(scale_symmetric(log_features(df, cols), cols), key, cols)


def long_features(df: DataFrame, key: str = "donor_id", cols: Sequence[str] = FEATURES) -> DataFrame:
    """Wide feature rows as ``(feature, key, value)``, NULL values included."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return df.select(key, F.expr(f"stack({len(cols)}, {pairs}) as (feature, value)")).select(
        "feature", key, F.col("value").cast("double").alias("value")
    )


def rank_trim(
    df: DataFrame, key: str = "donor_id", cols: Sequence[str] = FEATURES, lo: float = 0.1, hi: float = 0.9
) -> DataFrame:
    """Drop outlying rows of each feature separately by their sorted position.

    For each feature over its ``n`` rows (NULL values included), rows are sorted
    by value ascending with NULLs last and ties broken by ``key``; 0-based
    position ``p`` is kept when ``floor(lo n) < p < floor(hi n)``. Returns the
    kept ``(feature, key, value)`` rows.
    """
    long = long_features(df, key, cols)
    counts = long.groupBy("feature").agg(F.count(F.lit(1)).alias("_n"))
    # One group per feature column: a short list fixed by ``cols``.
    ranked = sorted_positions(long, "value", key, group_cols=["feature"], few_groups=True)
    bounded = ranked.join(F.broadcast(counts), "feature")
    keep = (F.col("position") > F.floor(F.lit(lo) * F.col("_n"))) & (
        F.col("position") < F.floor(F.lit(hi) * F.col("_n"))
    )
    return bounded.where(keep).select("feature", key, "value")


def percentile_trim(
    df: DataFrame,
    key: str = "donor_id",
    cols: Sequence[str] = FEATURES,
    lo: float = 0.05,
    hi: float = 0.95,
    accuracy: int = 10_000,
) -> DataFrame:
    """Keep rows of each feature between its approximate ``lo`` and ``hi`` percentiles.

    Percentiles come from one ``percentile_approx`` pass per feature (rank
    error about ``n / accuracy``); equal values are kept or dropped together and
    NULL values are never kept. Returns kept ``(feature, key, value)`` rows.
    """
    long = long_features(df, key, cols).where(F.col("value").isNotNull())
    bounds = long.groupBy("feature").agg(F.percentile_approx("value", [lo, hi], accuracy).alias("_q"))
    joined = long.join(F.broadcast(bounds), "feature")
    keep = (F.col("value") >= F.col("_q")[0]) & (F.col("value") <= F.col("_q")[1])
    return joined.where(keep).select("feature", key, "value")


def align_features(trimmed: DataFrame, key: str = "donor_id", cols: Sequence[str] = FEATURES) -> DataFrame:
    """Kept ``(feature, key, value)`` rows back to one wide row per key, NULL where
    a feature did not survive (a single grouped pivot, no join per feature)."""
    return trimmed.groupBy(key).pivot("feature", list(cols)).agg(F.first("value")).select(
        key, *[F.col(c).cast("double").alias(c) for c in cols]
    )
