"""Seeded multi-restart k-means (Lloyd's algorithm) on DataFrames.

Points are a DataFrame ``(id bigint, features array<double>)`` with unique
ids, and they stay on the executors. Each round is one job. Every task gets
the centroids of *all* runs (every restart, and every ``k`` of an elbow
sweep), assigns each of its points to the nearest centroid in each run, and
emits per-(run, cluster) partial counts and sums, which are then added up. Only those
statistics (``runs x k x dim`` numbers) reach the driver, so the work per round
grows with the points while the driver's share stays fixed.

Conventions:

* nearest means smallest squared Euclidean distance, lowest cluster index on ties;
* a cluster left empty keeps its centroid and flags its run;
* a run's cost is the mean squared distance of each point to the updated
  centroid of the cluster it was last assigned to, and its sizes are the
  counts of that last assignment;
* random starts order points by the MD5 hex digest of ``'seed:restart:id'``,
  so they do not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from fundlens.sources.tables import interim_table

Centroids = list[list[float]]

#: Defaults of a fit: clusters, rounds per run, random restarts, seed, runs kept.
DEFAULT_K = 3
DEFAULT_MAX_ITERS = 7
DEFAULT_TRIES = 15
DEFAULT_SEED = 42
KEEP_BEST = 5


class InvalidPoints(ValueError):
    """Points or parameters that k-means cannot use."""


class NoUsableRun(RuntimeError):
    """Every restart left a cluster empty."""


@dataclass(frozen=True)
class KMeansRun:
    """Outcome of one run of Lloyd's algorithm."""

    k: int
    restart: int
    centroids: Centroids
    sizes: list[int]
    cost: float
    flagged: bool

    def rank_key(self) -> tuple[float, int]:
        # Runs reaching the same partition tie up to float noise; compare costs
        # at nine significant digits so the winner is stable between runs.
        return (float(f"{self.cost:.8e}"), self.restart)


@dataclass(frozen=True)
class KMeansModel:
    """A fitted model: the cheapest unflagged run and the ranked runs kept beside it."""

    k: int
    restart: int
    centroids: Centroids
    sizes: list[int]
    cost: float
    discarded: int
    ranked: list[KMeansRun] = field(default_factory=list)


# ---------------------------------------------------------------- validation


def _points_spark(points: DataFrame) -> SparkSession:
    return points.sparkSession


def validate_points(points: DataFrame, k: int | None = None, max_iters: int = 1, tries: int = 1) -> tuple[int, int]:
    """Check the points and parameters in one pass; return ``(m, dim)``.

    Fails unless ``1 <= k <= m``, ``max_iters`` and ``tries`` are positive, and
    every features array is non-NULL, NULL-free, finite and of one length.
    """
    if max_iters < 1 or tries < 1:
        raise InvalidPoints("max_iters and tries must be positive")
    bad = F.col("features").isNull() | F.exists(
        "features", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    )
    row = points.agg(
        F.count(F.lit(1)).alias("m"),
        F.count(F.when(bad, 1)).alias("bad"),
        F.min(F.size("features")).alias("lo"),
        F.max(F.size("features")).alias("hi"),
    ).first()
    m, n_bad, lo, hi = row["m"], row["bad"], row["lo"], row["hi"]
    if n_bad:
        raise InvalidPoints(f"{n_bad} points have a NULL, NaN or infinite feature")
    if m and lo != hi:
        raise InvalidPoints(f"feature arrays differ in length ({lo} to {hi})")
    if k is not None and not 1 <= k <= m:
        raise InvalidPoints(f"k = {k} needs 1 <= k <= number of points ({m})")
    if m and lo < 1:
        raise InvalidPoints("feature arrays are empty")
    return m, (lo or 0)


def as_points(df: DataFrame, id_col: str, features_col: str) -> DataFrame:
    """Project any id column and numeric array (or scalar) column onto ``(id, features)``."""
    feat = F.col(features_col)
    dtype = df.schema[features_col].dataType
    if not isinstance(dtype, ArrayType):
        feat = F.array(feat)
    return df.select(F.col(id_col).cast("long").alias("id"), feat.cast("array<double>").alias("features"))


def stable_points(points: DataFrame, stored: bool = False) -> DataFrame:
    """Store the points in the shared work folder, read them back and keep them cached.

    The stored table cuts the lineage back to the source tables, so the
    features are computed once and a lost executor re-reads stored points
    instead of recomputing them. Points read from a table of their own are
    ``stored`` already and not written again. Every round is a pass over the
    points, so they are spread over at least as many partitions as the cluster has cores.
    """
    spark = _points_spark(points)
    points = points.select("id", "features")
    if not stored:
        points = interim_table(points, "points")
    cores = spark.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < cores:
        points = points.repartition(cores)
    return points.persist()


# ---------------------------------------------------------------- kernels


def squared_distance(x: Column, c: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    return F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)


def nearest(x: Column, centroids: Column) -> Column:
    """Index of the nearest centroid in an ``array<array<double>>``, lowest on ties."""
    scored = F.transform(centroids, lambda c, j: F.struct(squared_distance(x, c).alias("d"), j.alias("j")))
    return F.array_min(scored)["j"].cast("int")


def _centroid_table(spark: SparkSession, runs: list[Centroids]) -> DataFrame:
    schema = StructType([StructField("runs", ArrayType(ArrayType(ArrayType(DoubleType()))))])
    return spark.createDataFrame([([[list(map(float, c)) for c in cs] for cs in runs],)], schema)


#: Most rows per block when a task computes distances.
BLOCK_ROWS = 4096

#: Bytes a block's distance temporary (``rows x runs x k x dim`` doubles) may
#: take; wide points or many runs get fewer rows per block.
BLOCK_BYTES = 64 * 1024 * 1024


def _centroid_block(runs: list[Centroids], dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of all runs as one ``(runs, k_max, dim)`` array, and a mask of real clusters."""
    k_max = max(len(cs) for cs in runs)
    block = np.zeros((len(runs), k_max, dim))
    real = np.zeros((len(runs), k_max), dtype=bool)
    for r, cs in enumerate(runs):
        for j, c in enumerate(cs):
            block[r, j] = c
            real[r, j] = True
    return block, real


def _partial_stats(runs: list[Centroids], dim: int):
    """A ``mapInPandas`` function: per task, assign its points in every run and emit
    per-(run, cluster, dim) partial count, sum and sum of squares of the offset
    from the run's current centroid (offsets keep the squares well conditioned)."""
    block, real = _centroid_block(runs, dim)
    n_runs, k_max = real.shape
    rows_per_block = max(1, min(BLOCK_ROWS, BLOCK_BYTES // (8 * n_runs * k_max * dim)))

    def stats(batches):
        count = np.zeros((n_runs, k_max))
        s1 = np.zeros((n_runs, k_max, dim))
        s2 = np.zeros((n_runs, k_max, dim))
        for pdf in batches:
            if pdf.empty:
                continue
            x_all = np.stack(pdf["features"].to_numpy()).astype(float)
            for start in range(0, len(x_all), rows_per_block):
                x = x_all[start : start + rows_per_block]
                diff = x[:, None, None, :] - block[None]
                dist = np.einsum("nrkd,nrkd->nrk", diff, diff)
                dist[:, ~real] = np.inf
                nearest_j = dist.argmin(axis=2)
                for r in range(n_runs):
                    off = x - block[r, nearest_j[:, r]]
                    count[r] += np.bincount(nearest_j[:, r], minlength=k_max)
                    for i in range(dim):
                        s1[r, :, i] += np.bincount(nearest_j[:, r], weights=off[:, i], minlength=k_max)
                        s2[r, :, i] += np.bincount(nearest_j[:, r], weights=off[:, i] ** 2, minlength=k_max)
        rr, jj = np.nonzero(count)
        if rr.size == 0:
            return
        yield pd.DataFrame(
            {
                "run": rr.astype("int32"),
                "cluster": jj.astype("int32"),
                "n": count[rr, jj].astype("int64"),
                "s1": list(s1[rr, jj]),
                "s2": list(s2[rr, jj]),
            }
        )

    return stats


_STATS_SCHEMA = "run int, cluster int, n bigint, s1 array<double>, s2 array<double>"


def _round_stats(points: DataFrame, runs: list[Centroids], dim: int) -> dict[tuple[int, int], tuple[int, list[float], float]]:
    """One assignment pass for every run: {(run, cluster): (count, means, squared error about the mean)}.

    Tasks emit at most ``runs x k`` partial rows each; they are summed by
    (run, cluster, dimension) in a small aggregation.
    """
    partial = points.select("features").mapInPandas(_partial_stats(runs, dim), _STATS_SCHEMA)
    per_dim = partial.select(
        "run", "cluster", "n", F.posexplode(F.arrays_zip("s1", "s2")).alias("i", "s")
    ).groupBy("run", "cluster", "i").agg(
        F.sum("n").alias("n"), F.sum("s.s1").alias("s1"), F.sum("s.s2").alias("s2")
    )
    out: dict[tuple[int, int], tuple[int, list[float], float]] = {}
    acc: dict[tuple[int, int], tuple[int, list[float], float]] = {}
    for row in per_dim.collect():
        key = (row["run"], row["cluster"])
        n, means, err = acc.get(key, (row["n"], [0.0] * dim, 0.0))
        c = runs[key[0]][key[1]][row["i"]]
        shift = row["s1"] / n
        means[row["i"]] = c + shift
        err += max(row["s2"] - row["s1"] * shift, 0.0)
        acc[key] = (n, means, err)
    out.update(acc)
    return out


def lloyd(points: DataFrame, starts: list[Centroids], max_iters: int, dim: int, m: int) -> list[tuple[Centroids, list[int], float, bool]]:
    """Advance every run in ``starts`` for ``max_iters`` rounds, all runs in one job per round.

    Stops early only at an exact fixed point of every run, where further rounds
    would change nothing. Returns ``(centroids, sizes, cost, flagged)`` per run.
    """
    current = [[list(map(float, c)) for c in cs] for cs in starts]
    flagged = [False] * len(current)
    sizes: list[list[int]] = [[0] * len(cs) for cs in current]
    sse = [0.0] * len(current)
    for _ in range(max_iters):
        stats = _round_stats(points, current, dim)
        updated = []
        for r, cs in enumerate(current):
            new_cs, new_sizes, total = [], [], 0.0
            for j, c in enumerate(cs):
                got = stats.get((r, j))
                if got is None:
                    new_cs.append(c)
                    new_sizes.append(0)
                    flagged[r] = True
                else:
                    n, means, err = got
                    new_cs.append([float(v) for v in means])
                    new_sizes.append(int(n))
                    total += float(err or 0.0)
            updated.append(new_cs)
            sizes[r] = new_sizes
            sse[r] = total
        settled = updated == current
        current = updated
        if settled:
            break
    return [(current[r], sizes[r], sse[r] / m if m else float("nan"), flagged[r]) for r in range(len(current))]


# ---------------------------------------------------------------- starts


def init_even(points: DataFrame, k: int, dim: int | None = None) -> Centroids:
    """Centroids spaced evenly along the bounding-box diagonal: ``lo + j (hi - lo) / (k + 1)``, j = 1..k."""
    if dim is None:
        _, dim = validate_points(points, k)
    row = points.agg(
        F.array(*[F.min(F.col("features")[i]) for i in range(dim)]).alias("lo"),
        F.array(*[F.max(F.col("features")[i]) for i in range(dim)]).alias("hi"),
    ).first()
    lo, hi = row["lo"], row["hi"]
    return [[lo[i] + j * (hi[i] - lo[i]) / (k + 1) for i in range(dim)] for j in range(1, k + 1)]


def random_start_rows(points: DataFrame, k: int, seed: int, tries: int) -> DataFrame:
    """``(restart, cluster, centroid)``: for each restart, the features of the first
    ``k`` points in MD5 order of ``'seed:restart:id'``.

    Each restart takes its first ``k`` ids by a sort with a limit, for which a task
    keeps ``k`` rows however many points it reads; ranking all points at once would
    make it sort each of them ``tries`` times. The features of the ``tries x k``
    picks are joined back.
    """

    def first_ids(restart: int) -> DataFrame:
        digest = F.md5(F.concat_ws(":", F.lit(f"{seed}:{restart}"), F.col("id").cast("string")))
        hashed = points.select(F.lit(restart).alias("restart"), digest.alias("_h"), "id")
        return hashed.orderBy("_h", "id").limit(k)

    order = Window.partitionBy("restart").orderBy("_h", "id")
    picked = reduce(DataFrame.unionAll, map(first_ids, range(tries))).withColumn("_rn", F.row_number().over(order))
    # picked holds tries x k rows: bounded by the parameters, not the data.
    return points.join(F.broadcast(picked), "id").select(
        "restart", (F.col("_rn") - 1).cast("int").alias("cluster"), F.col("features").alias("centroid")
    )


def init_random(points: DataFrame, k: int, seed: int, tries: int) -> list[Centroids]:
    """Random starts per restart as driver-side lists (``tries x k`` centroids)."""
    rows = random_start_rows(points, k, seed, tries).collect()
    starts: list[Centroids] = [[[] for _ in range(k)] for _ in range(tries)]
    for r in rows:
        starts[r["restart"]][r["cluster"]] = list(r["centroid"])
    return starts


# ---------------------------------------------------------------- single steps


def assign(points: DataFrame, centroids: Centroids) -> DataFrame:
    """``(id, cluster)``: each point's nearest centroid."""
    table = _centroid_table(_points_spark(points), [centroids])
    # The centroid table is one row of k x dim doubles: bounded by the parameters.
    paired = points.crossJoin(F.broadcast(table))
    return paired.select("id", nearest(F.col("features"), F.col("runs")[0]).alias("cluster"))


def update(points: DataFrame, centroids: Centroids, dim: int) -> tuple[Centroids, list[int]]:
    """One assignment and mean update; an empty cluster keeps its centroid."""
    (new, sizes, _, _), = lloyd(points, [centroids], 1, dim, 1)
    return new, sizes


def cost_of(points: DataFrame, centroids: Centroids) -> DataFrame:
    """One row: mean squared distance of each point to its nearest given centroid."""
    table = _centroid_table(_points_spark(points), [centroids])
    d = F.array_min(F.transform(F.col("runs")[0], lambda c: squared_distance(F.col("features"), c)))
    return points.crossJoin(F.broadcast(table)).agg(F.avg(d).alias("cost"))


def sizes_of(assignment: DataFrame, k: int) -> DataFrame:
    """``(cluster, n_points)`` for clusters ``0..k-1``, empty clusters included."""
    spark = assignment.sparkSession
    clusters = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    counts = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"))
    return clusters.join(counts, "cluster", "left").select(
        "cluster", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points")
    ).orderBy("cluster")


# ---------------------------------------------------------------- fits


def run_restarts(
    points: DataFrame,
    ks: list[int],
    max_iters: int = DEFAULT_MAX_ITERS,
    tries: int = DEFAULT_TRIES,
    seed: int = DEFAULT_SEED,
    checked: tuple[int, int] | None = None,
) -> dict[int, list[KMeansRun]]:
    """Run ``tries`` seeded restarts for every ``k`` in ``ks``, all in the same passes.

    ``points`` should already be stable (see :func:`stable_points`).
    """
    m, dim = checked or validate_points(points, max(ks), max_iters, tries)
    order = init_random(points, max(ks), seed, tries)
    starts, keys = [], []
    for k in ks:
        for r in range(tries):
            starts.append(order[r][:k])
            keys.append((k, r))
    results = lloyd(points, starts, max_iters, dim, m)
    out: dict[int, list[KMeansRun]] = {k: [] for k in ks}
    for (k, r), (cs, sizes, cost, flagged) in zip(keys, results):
        out[k].append(KMeansRun(k, r, cs, sizes, cost, flagged))
    return out


def best_runs(runs: list[KMeansRun], keep: int = KEEP_BEST) -> tuple[list[KMeansRun], int]:
    """Unflagged runs ranked by cost (nine significant digits) then restart; the first ``keep``,
    and how many runs were discarded for an empty cluster."""
    usable = [r for r in runs if not r.flagged]
    if not usable:
        raise NoUsableRun(f"all {len(runs)} restarts left a cluster empty")
    return sorted(usable, key=KMeansRun.rank_key)[:keep], len(runs) - len(usable)


def fit(
    points: DataFrame,
    k: int = DEFAULT_K,
    max_iters: int = DEFAULT_MAX_ITERS,
    tries: int = DEFAULT_TRIES,
    seed: int = DEFAULT_SEED,
    stored: bool = False,
) -> KMeansModel:
    """Validate, run seeded restarts and return the cheapest unflagged run as a model.

    ``stored`` says that ``points`` are read from a table of their own.
    """
    stable = stable_points(points, stored)
    try:
        checked = validate_points(stable, k, max_iters, tries)
        runs = run_restarts(stable, [k], max_iters, tries, seed, checked)[k]
    finally:
        stable.unpersist()
    ranked, discarded = best_runs(runs)
    top = ranked[0]
    return KMeansModel(k, top.restart, top.centroids, top.sizes, top.cost, discarded, ranked)


def elbow(
    points: DataFrame,
    ks: list[int] = (2, 3, 4),
    max_iters: int = DEFAULT_MAX_ITERS,
    tries: int = DEFAULT_TRIES,
    seed: int = DEFAULT_SEED,
) -> dict[int, float]:
    """Best cost per ``k``: every ``(k, restart)`` run advances in the same passes."""
    ks = list(ks)
    stable = stable_points(points)
    try:
        checked = validate_points(stable, max(ks), max_iters, tries)
        runs = run_restarts(stable, ks, max_iters, tries, seed, checked)
    finally:
        stable.unpersist()
    return {k: best_runs(runs[k])[0][0].cost for k in ks}


def label(points: DataFrame, model: KMeansModel | Centroids) -> DataFrame:
    """``(id, cluster)``: a fresh assignment of every point to the model's nearest centroid."""
    centroids = model.centroids if isinstance(model, KMeansModel) else model
    return assign(points, centroids)


# ---------------------------------------------------------------- tables


def centroid_frame(spark: SparkSession, centroids: Centroids) -> DataFrame:
    """``(cluster int, centroid array<double>)``."""
    schema = StructType([StructField("cluster", IntegerType()), StructField("centroid", ArrayType(DoubleType()))])
    return spark.createDataFrame([(j, list(map(float, c))) for j, c in enumerate(centroids)], schema)


def run_frame(spark: SparkSession, centroids: Centroids, sizes: list[int], cost: float, flagged: bool) -> DataFrame:
    """``(cluster, centroid, n_points, cost, flagged)``, one row per cluster of a run."""
    schema = StructType(
        [
            StructField("cluster", IntegerType()),
            StructField("centroid", ArrayType(DoubleType())),
            StructField("n_points", LongType()),
            StructField("cost", DoubleType()),
            StructField("flagged", BooleanType()),
        ]
    )
    rows = [(j, list(map(float, c)), int(sizes[j]), float(cost), bool(flagged)) for j, c in enumerate(centroids)]
    return spark.createDataFrame(rows, schema)


def model_frame(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """``(cluster, centroid, n_points, cost, restart)``: the model as a table."""
    schema = StructType(
        [
            StructField("cluster", IntegerType()),
            StructField("centroid", ArrayType(DoubleType())),
            StructField("n_points", LongType()),
            StructField("cost", DoubleType()),
            StructField("restart", IntegerType()),
        ]
    )
    rows = [
        (j, list(map(float, c)), int(model.sizes[j]), float(model.cost), int(model.restart))
        for j, c in enumerate(model.centroids)
    ]
    return spark.createDataFrame(rows, schema)


def restarts_frame(spark: SparkSession, ranked: list[KMeansRun]) -> DataFrame:
    """``(rank, restart, cost, sizes, centroids)`` for ranked runs."""
    schema = StructType(
        [
            StructField("rank", IntegerType()),
            StructField("restart", IntegerType()),
            StructField("cost", DoubleType()),
            StructField("sizes", ArrayType(LongType())),
            StructField("centroids", ArrayType(ArrayType(DoubleType()))),
        ]
    )
    rows = [
        (i + 1, run.restart, float(run.cost), [int(s) for s in run.sizes], [list(map(float, c)) for c in run.centroids])
        for i, run in enumerate(ranked)
    ]
    return spark.createDataFrame(rows, schema)
