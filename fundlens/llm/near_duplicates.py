"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles is summarised by the minima of many hash
functions. Bands of full minima bring candidates together. Of each minimum only
two low bits are kept beyond that, packed into a few integers: counting equal
bit pairs, corrected for pairs that agree by chance, estimates the similarity of
two candidates without their texts. What passes is confirmed on the full sets.

Documents with equal sets are one node from the start. In a large group of near
copies each node is first compared with one plain member of its bucket. What that
leaves apart is compared across components only, and only where two nodes share
one of their rarest shingles early enough to reach the similarity. So the work
follows the number of documents and not the number of pairs in a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField

from fundlens.llm.components import connected_components
from fundlens.llm.shingles import mixed, shingle_set
from fundlens.llm.storage import store
from fundlens.llm.texts import map_texts, slices

#: 32 bands of 5 minima miss a pair of similarity 0.8 with probability 3e-6.
BANDS, ROWS = 32, 5
_HASHES = BANDS * ROWS
_PAIRS_PER_LONG = 32
_LONGS = _HASHES // _PAIRS_PER_LONG

#: Standard deviations by which an estimate may fall short before a pair is given up.
_SLACK = 5.0

_RANDOM = np.random.RandomState(20)
_FACTORS = (_RANDOM.randint(0, 2**31, _HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _RANDOM.randint(0, 2**31, _HASHES).astype(np.uint32)[:, None]
_BAND_SEEDS = np.arange(1, BANDS + 1, dtype=np.uint64)
_BLOCK = 4096

#: Buckets in which shingles are counted to put rare ones first. Any order gives the same links.
ORDER_BUCKETS = 1 << 20

#: Shingle sets that a task keeps at hand while it compares pairs.
_KNOWN_SETS = 2000


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a non-empty shingle set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), _BLOCK):
        np.minimum(least, (_FACTORS * values[start : start + _BLOCK] + _SHIFTS).min(1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = _BAND_SEEDS
    for row in least.reshape(BANDS, ROWS).T:
        keys = mixed(keys + row)
    return keys.view(np.int64)


def low_bits(least: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, 32 minima to an integer."""
    pairs = ((least ^ (least >> np.uint32(15))) & np.uint32(3)).astype(np.uint64).reshape(_LONGS, _PAIRS_PER_LONG)
    return np.bitwise_or.reduce(pairs << np.arange(0, 64, 2, dtype=np.uint64), axis=1).view(np.int64)


def differing_minima(a: Column, b: Column) -> Column:
    """Number of minima whose kept bits differ."""
    x = [F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))) for i in range(_LONGS)]
    return reduce(
        Column.__add__, (F.bit_count(v.bitwiseOR(F.shiftrightunsigned(v, 1)).bitwiseAND(F.lit(0x5555555555555555))) for v in x)
    )


def _most_differing(similarity: float) -> int:
    """Differing minima up to which a pair may still have ``similarity``; a quarter of unequal minima agree by chance."""
    p = 0.75 * (1 - similarity)
    return math.ceil(_HASHES * p + _SLACK * math.sqrt(_HASHES * p * (1 - p)))


def _signatures(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    def make():
        def work(texts: list[str | None]) -> list[pa.Array]:
            sizes, digests, keys, bits = [], [], [], []
            for value in texts:
                shingles = shingle_set(value or "", words)
                sizes.append(len(shingles))
                if len(shingles):
                    least = minima(shingles)
                    # Two sums of mixed values tell sets apart whatever their order.
                    digests.append(np.array([mixed(shingles).sum(), mixed(~shingles).sum()]).tobytes())
                    keys.append(band_keys(least))
                    bits.append(low_bits(least))
                else:
                    digests.append(None)
                    keys.append(None)
                    bits.append(None)
            longs = pa.list_(pa.int64())
            return [
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(keys, longs),
                pa.array(bits, longs),
            ]

        return work

    fields = [
        StructField("n_shingles", LongType()),
        StructField("digest", BinaryType()),
        StructField("bands", ArrayType(LongType())),
        StructField("bits", ArrayType(LongType())),
    ]
    return map_texts(docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text")), make, fields, ["id"])


def _shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all texts fall in each of ``ORDER_BUCKETS`` buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ORDER_BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, _order_bucket(shingle_set(text.as_py() or "", words)), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows, counts = counted.toArrow(), np.zeros(ORDER_BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _order_bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(ORDER_BUCKETS)).astype(np.int64)


def _prefixes(texts: DataFrame, counts: Broadcast, words: int, percent: int) -> DataFrame:
    """The rarest shingles of each node: node, size, shingle, place.

    Shingles are put in one order for all nodes, rare ones first. Two sets of the
    wanted similarity share at least one shingle among the first of each.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [shingle_set(text or "", words) for text in part.column(1).to_pylist()]
                sizes = np.array([len(s) for s in sets])
                taken = sizes - -(-sizes * percent // 100) + 1
                rare = [s[np.lexsort((s, counts.value[_order_bucket(s)]))[:n]] for s, n in zip(sets, taken, strict=True)]
                columns = [
                    np.repeat(part.column(0).to_numpy(), taken),
                    np.repeat(sizes, taken),
                    np.concatenate(rare).view(np.int64),
                    np.concatenate([np.arange(n) for n in taken]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "size", "shingle", "place"])

    return texts.select("node", "text").mapInArrow(first, "node long, size long, shingle long, place long")


def _rarity(texts: DataFrame, counts: Broadcast, words: int) -> DataFrame:
    """About the share of a node's shingles that stand in no other text: node, rarity."""

    def work(values: list[str | None]) -> list[pa.Array]:
        return [pa.array([float((1 / counts.value[_order_bucket(shingle_set(v or "", words))]).mean()) for v in values])]

    return map_texts(texts, lambda: work, [StructField("rarity", DoubleType())], ["node"])


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are at least ``percent`` % similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}

        def shingles(node: int, text: pa.Scalar) -> np.ndarray:
            if node not in known:
                if len(known) >= _KNOWN_SETS:
                    known.clear()
                known[node] = shingle_set(text.as_py(), words)
            return known[node]

        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            linked = []
            for i in range(len(a)):
                left, right = shingles(a[i], batch.column(2)[i]), shingles(b[i], batch.column(3)[i])
                shared = len(np.intersect1d(left, right, assume_unique=True))
                if 100 * shared >= percent * (len(left) + len(right) - shared):
                    linked.append(i)
            yield pa.RecordBatch.from_arrays(
                [pa.array([a[i] for i in linked], pa.int64()), pa.array([b[i] for i in linked], pa.int64())], names=["a", "b"]
            )

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles have at
    least ``percent`` % of their union in common. ``component_id`` is the smallest
    key reachable over links; ``kept`` is true for the document that has it. A
    shorter text is one shingle. Null and wordless texts have no shingles and no
    links. Rows that repeat a key count as one document when linking. A row with
    a null key is linked like others but never names a component of other rows.
    """
    signatures = store(_signatures(docs, key, text, words), "near_duplicates")
    nodes = store(
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            F.first("n_shingles").alias("size"),
            F.first("bands").alias("bands"),
            F.first("bits").alias("bits"),
        )
        .where("node IS NOT NULL"),
        "near_duplicates",
    )
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    entries = store(entries.join(shared.select("bucket"), "bucket"), "near_duplicates")
    suspects = entries.select("node").distinct()
    sources = docs.select(F.col(f"`{key}`").alias("node"), F.col(f"`{text}`").cast("string").alias("text"))
    texts = store(sources.join(suspects, "node", "left_semi").dropDuplicates(["node"]), "near_duplicates")

    most = _most_differing(percent / 100)
    counts = docs.sparkSession.sparkContext.broadcast(_shingle_counts(texts, words))
    entries = store(entries.join(_rarity(texts, counts, words), "node"), "near_duplicates")

    # Each node against the plainest node of the bucket where it meets the same one most often.
    plainest = F.min_by("node", F.struct("rarity", "node")).alias("centre")
    centres = entries.groupBy("bucket").agg(plainest, F.min("rarity").alias("least"))
    met = entries.join(centres, "bucket").where("node <> centre")
    met = met.groupBy("node", "centre").agg(F.count("*").alias("n"), F.min("least").alias("least"))
    stars = met.groupBy("node").agg(F.max_by("centre", F.struct("n", -F.col("least"), "centre")).alias("b"))
    bits_a, bits_b = (nodes.select(F.col("node").alias(side), F.col("bits").alias(f"bits_{side}")) for side in "ab")
    differing = differing_minima(F.col("bits_a"), F.col("bits_b"))
    stars = stars.withColumnRenamed("node", "a").join(bits_a, "a").join(bits_b, "b").where(differing <= most)
    tried = store(stars.select("a", "b"), "near_duplicates")
    links = store(_confirmed(tried, texts, words, percent), "near_duplicates")

    groups, prefixes = store(connected_components(links), "near_duplicates"), None
    for best_only in (True, False):
        open_ = _open_nodes(entries, groups)
        if prefixes is None:  # later rounds have fewer open nodes
            found = _prefixes(texts.join(open_.select("node"), "node", "left_semi"), counts, words, percent)
            prefixes = store(found, "near_duplicates")
        pairs = _across_components(prefixes, open_, percent)
        done = tried.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        pairs = pairs.join(done, (F.greatest("a", "b") == done.high) & (F.least("a", "b") == done.low), "left_anti")
        pairs = pairs.join(bits_a, "a").join(bits_b, "b").where(differing <= most)
        if best_only:  # the likeliest partner in each other component joins most of what belongs together
            pairs = pairs.groupBy("a", "other").agg(F.min_by("b", F.struct(differing, "b")).alias("b"))
        pairs = store(pairs.select("a", "b"), "near_duplicates")
        if pairs.isEmpty():
            break
        tried = tried.unionByName(pairs)
        links = store(links.unionByName(_confirmed(pairs, texts, words, percent)), "near_duplicates")
        groups = store(connected_components(links), "near_duplicates")

    named = nodes.select("digest", "node").join(groups, "node", "left")
    named = store(named.select("digest", F.coalesce("component", "node").alias("component")), "near_duplicates")
    component = F.coalesce("component", "id")
    return signatures.join(named, "digest", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.col("id").isNull() & component.isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest key.

    Of rows equal in key and text one stays. Documents without a key stay, as
    there is nothing to tell them apart by.
    """
    groups = near_duplicate_groups(docs.select(key, text), key, text, words, percent)
    kept = groups.where(F.col("kept") | F.col(key).isNull()).select(F.col(key).alias("__kept")).distinct()
    return docs.join(kept, docs[key].eqNullSafe(kept["__kept"]), "left_semi").dropDuplicates([key, text])


def _open_nodes(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Nodes that share a bucket with a node of another component: node, own (its component), minor.

    ``minor`` marks those outside the largest component of some bucket.
    """
    placed = entries.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("own"))
    placed = store(placed, "near_duplicates")
    main = (
        placed.groupBy("bucket", "own")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(F.max_by("own", F.struct("n", "own")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1")
    )
    met = placed.join(main, "bucket").groupBy("node", "own").agg(F.max(F.col("own") != F.col("main")).alias("minor"))
    return store(met, "near_duplicates")


def _across_components(prefixes: DataFrame, open_: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that can reach the similarity, with the component ``other`` of b.

    Their first common shingle, in the order of the prefixes, leaves at most what
    follows it in either set to be shared. In the smaller set of a pair it must
    stand earlier than in the larger one, so the smaller is looked up by a shorter
    prefix. That keeps texts apart that share a common form but not enough of it,
    before they are paired. A large group that is already connected is not compared within.
    """
    placed = prefixes.join(open_, "node")
    early = (100 + percent) * (F.col("size") - F.col("place")) >= 2 * percent * F.col("size")
    can_share = F.expr("least(size_a - place_a, size_b - place_b)")
    apart = F.expr("own <> other AND (NOT minor_b OR a > b)") & ((100 + percent) * can_share >= percent * F.expr("size_a + size_b"))

    def meeting(a: DataFrame, b: DataFrame, sizes: str) -> DataFrame:
        a = a.where("minor").selectExpr("shingle", "node a", "own", "size size_a", "place place_a")
        b = b.selectExpr("shingle", "node b", "own other", "minor minor_b", "size size_b", "place place_b")
        return a.join(b, "shingle").where(apart & F.expr(sizes)).select("a", "b", "other")

    smaller_a = meeting(placed.where(early), placed, "size_a <= size_b")
    return smaller_a.unionByName(meeting(placed, placed.where(early), "size_a > size_b")).distinct()
