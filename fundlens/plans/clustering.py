"""K-means reports on donor points and stored embeddings.

Points are checkpointed once to the shared checkpoint folder before the
repeated passes of a fit, so each pass reads them back instead of recomputing
the donor features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from fundlens.operators import kmeans as km
from fundlens.plans import reports
from fundlens.session import work_dir
from fundlens.sources import interim_table, stored_table, table_path

K = km.DEFAULT_K


def donor_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The donor matrix, checkpointed for repeated passes."""
    return km.stable_points(reports.donor_matrix(spark, tables_dir))


def embedding_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored embeddings as points: rows with a NULL vector or a NULL, NaN or
    infinite element are left out."""
    emb = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    vec = F.col("embedding").cast("array<double>")
    bad = F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    kept = emb.where(F.col("embedding").isNotNull() & ~bad)
    return kept.select(F.col("vec_id").cast("long").alias("id"), vec.alias("features"))


def kmeans_init_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even start along the bounding-box diagonal of the donor points."""
    pts = donor_points(spark, tables_dir)
    return km.centroid_frame(spark, km.init_even(pts, K))


def kmeans_init_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random starts of the donor points, 15 restarts."""
    pts = donor_points(spark, tables_dir)
    km.validate_points(pts, K)
    return km.random_start_rows(pts, K, km.DEFAULT_SEED, km.DEFAULT_TRIES)


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donor points assigned to the even start's centroids."""
    pts = donor_points(spark, tables_dir)
    return km.assign(pts, km.init_even(pts, K))


def kmeans_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even-start centroids after one mean update."""
    pts = donor_points(spark, tables_dir)
    _, dim = km.validate_points(pts, K)
    new, _ = km.update(pts, km.init_even(pts, K, dim), dim)
    return km.centroid_frame(spark, new)


def kmeans_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven Lloyd rounds from the even start: centroids, sizes, cost, flag."""
    pts = donor_points(spark, tables_dir)
    m, dim = km.validate_points(pts, K)
    (cs, sizes, cost, flagged), = km.lloyd(pts, [km.init_even(pts, K, dim)], km.DEFAULT_MAX_ITERS, dim, m)
    return km.run_frame(spark, cs, sizes, cost, flagged)


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared distance of donor points to their nearest even-start centroid."""
    pts = donor_points(spark, tables_dir)
    return km.cost_of(pts, km.init_even(pts, K))


def kmeans_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donor points per even-start cluster, empty clusters included."""
    pts = donor_points(spark, tables_dir)
    return km.sizes_of(km.assign(pts, km.init_even(pts, K)), K)


def kmeans_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cheapest of 15 seeded restarts on the donor points, written as a table.

    A one-row table ``discarded`` beside it says how many restarts left a cluster
    empty and were discarded.
    """
    model = km.fit(reports.donor_matrix(spark, tables_dir))
    out = work_dir(spark, "kmeans_restarts")
    stored_table(spark.createDataFrame([(model.discarded,)], "restarts int"), f"{out}/discarded")
    return stored_table(km.restarts_frame(spark, model.ranked), f"{out}/ranked")


def kmeans_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best cost for k = 2, 3, 4 on the donor points."""
    costs = km.elbow(reports.donor_matrix(spark, tables_dir), [2, 3, 4])
    schema = StructType([StructField("k", IntegerType()), StructField("cost", DoubleType())])
    return spark.createDataFrame([(k, float(c)) for k, c in sorted(costs.items())], schema)


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest seeded model of the donor points, written as a table that is never changed."""
    model = km.fit(reports.donor_matrix(spark, tables_dir))
    return stored_table(km.model_frame(spark, model), f"{work_dir(spark, 'kmeans_fit')}/model")


def kmeans_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donor points labelled with the fitted model."""
    pts = interim_table(reports.donor_matrix(spark, tables_dir), "donor_matrix")
    return km.label(pts, km.fit(pts, stored=True))


def embedding_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored embeddings labelled by a seeded 3-cluster model."""
    pts = embedding_points(spark, tables_dir)
    model = km.fit(pts)
    return km.label(pts, model).select(F.col("id").alias("vec_id"), "cluster")
