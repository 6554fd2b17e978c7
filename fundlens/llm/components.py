"""Connected components of a graph whose edges stay on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges``.

    ``edges`` has integer columns ``a`` and ``b``; direction, repeats and loops do
    not matter. Alternately, each node ties its larger neighbours and then its
    smaller ones to the smallest node it knows, which ends in one star per
    component after about as many rounds as the logarithm of the longest path.
    Nodes with very many edges are only ever grouped by minimum and joined.
    """
    tied = store(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct(),
        "components",
    )
    before = None
    while True:
        state = tied.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return tied.select("node", F.col("root").alias("component")).unionByName(
                tied.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
            )
        before = state
        both = tied.unionByName(tied.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = store(larger.distinct(), "components")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        tied = store(
            smaller.where("node > root").unionByName(least.select("node", F.col("least").alias("root"))).distinct(),
            "components",
        )
