"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree splits the vectors at the median of a random projection, level by
level, down to its leaves. The forest is fitted on a bounded sample and then
files every vector. A search walks all trees through one priority queue that
holds the branches not taken, nearest boundary first, and collects leaves until
they hold enough candidates. These are ranked by their exact cosine.

Leaves meet their searches in a shuffle; large leaves are cut into chunks, and
many searches into groups, so that no task holds more than a bounded block.
Equal vectors are searched and filed once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.sampling import sampled
from fundlens.llm.storage import store

TREES = 8
LEAF_VECTORS = 64

#: About the most vectors that the forest is fitted on.
SAMPLE_VECTORS = 8192

#: Share of the true neighbours that a search should find, as measured within the sample.
TARGET_RECALL = 0.97

#: Vectors of a leaf chunk, and searches of a group, that meet in one block.
CHUNK_VECTORS, GROUP_SEARCHES = 16_384, 4096
_PENDING = 1_000_000


@dataclass
class Forest:
    """Per tree, one random direction for each level and a threshold for each inner node."""

    directions: np.ndarray
    thresholds: np.ndarray
    #: Vectors filed in each leaf of each tree, known after indexing.
    filed: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.int64))

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.empty((len(vectors), len(self.directions)), np.int64)
        for t, (directions, thresholds) in enumerate(zip(self.directions, self.thresholds, strict=True)):
            places, node = vectors @ directions.T, np.zeros(len(vectors), np.int64)
            for level in range(self.depth):
                node = 2 * node + 1 + (places[:, level] > thresholds[node])
            found[:, t] = node - (2**self.depth - 1)
        return found

    def search(self, vector: np.ndarray, wanted: float) -> Iterator[tuple[int, int]]:
        """(tree, leaf) in order of the distance to their boundaries, until they hold ``wanted`` vectors."""
        places = self.directions @ vector
        queue, held, first = [(0.0, t, 0, 0) for t in range(len(places))], 0, 2**self.depth - 1
        while queue and held < wanted:
            distance, tree, node, level = heapq.heappop(queue)
            for at in range(level, self.depth):
                off = places[tree, at] - self.thresholds[tree, node]
                heapq.heappush(queue, (max(distance, abs(off)), tree, 2 * node + 1 + (off <= 0), at + 1))
                node = 2 * node + 1 + (off > 0)
            held += int(self.filed[tree, node - first])
            yield tree, node - first


def fit_forest(sample: np.ndarray, trees: int, leaf_vectors: int, seed: int = 0) -> Forest:
    """``sample`` holds unit vectors."""
    random = np.random.RandomState(seed)
    depth = max(0, int(np.log2(max(1, len(sample) / leaf_vectors))))
    directions = random.standard_normal((trees, depth, sample.shape[1]))
    thresholds = np.zeros((trees, 2**depth))
    for t in range(trees):
        places, node = sample @ directions[t].T, np.zeros(len(sample), np.int64)
        for level in range(depth):
            for at in range(2**level - 1, 2 ** (level + 1) - 1):
                here = places[node == at, level]
                thresholds[t, at] = np.median(here) if len(here) else 0.0
            node = 2 * node + 1 + (places[:, level] > thresholds[t, node])
    return Forest(directions, thresholds)


def needed_share(forest: Forest, sample: np.ndarray, neighbours: int, recall: float, searches: int = 200) -> float:
    """Candidates to collect, as a share of all vectors, to find ``recall`` of the nearest ones within the sample."""
    if len(sample) <= neighbours + 1:
        return float("inf")
    leaves = forest.leaves(sample)
    size = 2**forest.depth
    forest.filed = np.stack([np.bincount(column, minlength=size) for column in leaves.T])
    needed = []
    for i in range(min(searches, len(sample))):
        likeness = sample @ sample[i]
        likeness[i] = -2
        nearest = np.argsort(-likeness)[:neighbours]
        held, reached = 0, {}
        for tree, leaf in forest.search(sample[i], float("inf")):
            held += int(forest.filed[tree, leaf])
            for j in nearest[leaves[nearest, tree] == leaf]:
                reached.setdefault(int(j), held)
            if len(reached) == len(nearest):
                break
        needed += reached.values()
    return float(np.quantile(needed, recall)) / len(sample)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 5,
    trees: int = TREES,
    leaf_vectors: int = LEAF_VECTORS,
    sample_vectors: int = SAMPLE_VECTORS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """The ``neighbours`` vectors of largest cosine for each query row, searched among all other rows.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries by
    vec_id. Returns query_id, rank from 1, vec_id and score; equal scores go to
    the smaller vec_id. Vectors that are null, zero, hold null or non-finite
    components, or differ in length from most others take no part, nor do rows
    without an id. Rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    one = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).groupBy("vec_id")
    one = one.agg(F.min("embedding").alias("embedding"))
    kind = vectors.schema["embedding"].dataType.simpleString()
    length = one.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    size = length.length if length else 0
    # Equal vectors: the smallest ids stand for all, as others cannot come among the nearest.
    same = [F.xxhash64("embedding"), F.hash("embedding")]
    order = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    filed = one.where(F.size("embedding") == size).withColumn("same", F.struct(*same))
    members = store(filed.withColumn("place", order).where(F.col("place") <= neighbours + 1), "vector_search")
    distinct = members.where("place = 1").select("vec_id", "embedding", "same")
    queries = store(filed.where(is_query).select(F.col("vec_id").alias("query_id"), "same"), "vector_search")

    sample = sampled(distinct, sample_vectors, "vec_id").orderBy("vec_id").select("embedding").toArrow()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample.num_rows:
        return spark.createDataFrame([], schema)
    sample = _unit(_matrix(sample.column(0).combine_chunks()))
    forest = fit_forest(sample, trees, leaf_vectors)
    share = needed_share(forest, sample, neighbours, recall)
    fitted = spark.sparkContext.broadcast(forest)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = fitted.value.leaves(_unit(_matrix(batch.column(1)))) if batch.num_rows else np.zeros((0, trees), np.int64)
            leaves += np.arange(trees) * 2**fitted.value.depth
            rows = pa.ListArray.from_arrays(pa.array(np.arange(0, leaves.size + 1, trees), pa.int32()), pa.array(leaves.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, rows], names=["vec_id", "embedding", "leaves"])

    placed = distinct.select("vec_id", "embedding").mapInArrow(file, f"vec_id long, embedding {kind}, leaves array<long>")
    placed = store(placed, "vector_search").select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
    counts = placed.groupBy("leaf").count().toPandas()
    forest.filed = np.zeros(trees * 2**forest.depth, np.int64)
    forest.filed[counts["leaf"]] = counts["count"]
    forest.filed = forest.filed.reshape(trees, -1)
    total = int(forest.filed[0].sum())
    searching = distinct.join(queries.select("same").distinct(), "same", "left_semi").select("vec_id", "embedding")
    groups = -(-searching.count() // GROUP_SEARCHES) or 1
    chunks = -(-forest.filed // CHUNK_VECTORS)
    counted = spark.sparkContext.broadcast((forest, chunks))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, chunks = counted.value
        for batch in batches:
            vectors = _unit(_matrix(batch.column(1))) if batch.num_rows else []
            for i, vector in enumerate(vectors):
                found = [
                    (tree * 2**forest.depth + leaf, chunk)
                    for tree, leaf in forest.search(vector, share * total)
                    for chunk in range(chunks[tree, leaf])
                ]
                take = np.full(len(found), i)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), *map(pa.array, zip(*found, strict=True))],
                    names=["vec_id", "embedding", "leaf", "chunk"],
                )

    probes = searching.mapInArrow(probe, f"vec_id long, embedding {kind}, leaf long, chunk long")
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    columns = ["leaf", "chunk", "group", "is_candidate", "vec_id", "embedding"]
    probes = probes.withColumns({"group": group, "is_candidate": F.lit(False)}).select(columns)
    cut = spark.createDataFrame([(leaf, int(n)) for leaf, n in enumerate(chunks.ravel()) if n], "leaf long, chunks long")
    chunk = F.pmod(F.xxhash64("vec_id"), F.col("chunks"))
    candidates = placed.join(F.broadcast(cut), "leaf").withColumns({"chunk": chunk, "is_candidate": F.lit(True)})
    candidates = candidates.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    met = probes.unionByName(candidates.select(columns)).repartition("leaf", "chunk", "group")
    # Among equal scores the ranker keeps those that come first.
    met = met.sortWithinPartitions("leaf", "chunk", "group", "is_candidate", "vec_id")
    found = met.mapInArrow(_ranker(neighbours + 1), "query long, vec_id long, score double")

    # Classes of equal vectors back to rows.
    classes = members.groupBy("same").agg(F.min("vec_id").alias("first"), F.collect_list("vec_id").alias("ids"))
    classes = store(classes, "vector_search")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    found = found.where(F.col("rank") <= neighbours + 1).select("query", F.col("vec_id").alias("first"), "score")
    asked = queries.join(classes.select("same", F.col("first").alias("query")), "same").select("query_id", "query")
    pairs = found.join(classes.select("first", "ids"), "first").select("query", "score", F.explode("ids").alias("vec_id"))
    pairs = pairs.join(asked, "query").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= neighbours)


def _ranker(keep: int):
    """Ranks candidates for the searches that precede them under the same leaf, chunk and group.

    A task holds the searches of one block and the best candidates so far.
    """

    def best(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, vector, score = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        # The same vector may have been met in several trees.
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (vector[1:] != vector[:-1])
        query, vector, score = query[new], vector[new], score[new]
        starts = np.flatnonzero(np.diff(query, prepend=query[0] - 1)) if len(query) else np.zeros(0, np.int64)
        place = np.arange(len(query)) - np.repeat(starts, np.diff(starts, append=len(query)))
        top = place < keep
        return query[top], vector[top], score[top]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, names, searches, parts, pending = None, [], [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[:4]])
            ids, vectors = batch.column(4).to_numpy(), _unit(_matrix(batch.column(5)))
            edges = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1), batch.num_rows]
            for start, end in zip(edges, edges[1:], strict=False):
                here = tuple(key[:3, start])
                if here != block:
                    block, names, searches = here, [], []
                if not key[3, start]:
                    names.append(ids[start:end])
                    searches.append(vectors[start:end])
                elif names:
                    names, searches = [np.concatenate(names)], [np.concatenate(searches)]
                    score = searches[0] @ vectors[start:end].T
                    top = np.argsort(-score, axis=1, kind="stable")[:, :keep]
                    parts.append(
                        (
                            np.repeat(names[0], top.shape[1]),
                            ids[start:end][top.ravel()],
                            np.take_along_axis(score, top, 1).ravel(),
                        )
                    )
                    pending += top.size
                    if pending > _PENDING:
                        parts = [best(parts)]
                        if len(parts[0][0]) > _PENDING // 2:
                            yield pa.RecordBatch.from_arrays([pa.array(c) for c in parts.pop()], names=["query", "vec_id", "score"])
                        pending = sum(len(p[0]) for p in parts)
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best(parts)], names=["query", "vec_id", "score"])

    return rank
