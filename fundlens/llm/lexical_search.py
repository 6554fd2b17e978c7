"""Ranked lexical search: the best documents for each of many items, by rare common terms.

A document's score for an item depends on no more than its bag (how often it holds each
term of the items) and its length. So documents are first reduced to their bags, equal
bags of equal length norm are grouped into classes, and each class is scored once.
Copies and the many documents that differ only in terms nobody asks for cost nothing
more. The best classes of each item are then expanded into their documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField

from fundlens.llm.storage import store
from fundlens.llm.texts import alphanumeric_words, map_texts

#: Text of the items searched for in one pass. More items take several passes over the
#: documents, so what a task and Spark's driver hold does not grow with them.
BLOCK_BYTES = 2 * 1024 * 1024

#: Scores and products of terms that a task works out at once.
_CELLS = 1 << 20


class Postings(NamedTuple):
    """The items that hold each term: those of term ``t`` stand from ``starts[t]`` to ``starts[t + 1]``."""

    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    n_items: int


def _items_by_id(rows: Iterable[tuple]) -> dict[object, Counter]:
    """The terms of each item with the number of times they occur."""
    terms: dict[object, Counter] = {}
    for item, text in rows:
        terms.setdefault(item, Counter()).update(alphanumeric_words(text))
    return terms


def _bags(docs: DataFrame, terms: dict[bytes, int], text: str, key: str) -> DataFrame:
    """Per document its number of terms and which of ``terms`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def make():
        known = shared.value

        def work(texts: list[str | None]) -> list[pa.Array]:
            lengths, found, counts, ends = [], [], [], [0]
            for value in texts:
                words = alphanumeric_words(value or "")
                own, n = np.unique(np.array([known[w] for w in words if w in known], np.int32), return_counts=True)
                lengths.append(len(words))
                found.append(own)
                counts.append(n)
                ends.append(ends[-1] + len(own))
            return [
                pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32)),
                pa.ListArray.from_arrays(ends, np.concatenate(counts).astype(np.int64)),
            ]

        return work

    fields = [
        StructField("n_terms", LongType()),
        StructField("terms", ArrayType(IntegerType())),
        StructField("counts", ArrayType(LongType())),
    ]
    return map_texts(docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text")), make, fields, ["doc"])


def _classes(bags: DataFrame, n_docs: int, all_terms: int, k: int) -> DataFrame:
    """Documents of one bag and length norm as one row, with the ``k`` smallest ids among them.

    The hash brings equal bags together; the bags themselves tell them apart.
    """
    # Decimals, as the product may pass 64 bits in a very large corpus.
    norm = F.expr(f"25 + (CAST(75 * n_terms AS DECIMAL(20, 0)) * {n_docs}) DIV {all_terms}").cast("long")
    hashed = (
        bags.where((F.size("terms") > 0) & F.col("doc").isNotNull())
        .withColumn("norm", norm)
        .withColumn("hash", F.xxhash64("norm", "terms", "counts"))
    )
    alike = ["hash", "norm", "terms", "counts"]
    first = F.row_number().over(Window.partitionBy(*alike).orderBy("doc"))
    members = hashed.withColumn("place", first).where(F.col("place") <= k)
    return members.groupBy(*alike).agg(F.sort_array(F.collect_list("doc")).alias("docs")).drop("hash")


def _best(item: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the ``k`` best of their item; equal scores by ``first``."""
    order = np.lexsort((first, -score, item))
    starts = np.flatnonzero(np.diff(item[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < k]


def _scored(postings: Postings, owner: np.ndarray, term: np.ndarray, part: np.ndarray, n: int) -> np.ndarray:
    """Scores of ``n`` classes (rows) for all items (columns): each term adds its part times its weight."""
    start, size = postings.starts[term], np.diff(postings.starts)[term]
    entry = np.repeat(np.arange(len(term)), size)
    at = np.arange(len(entry)) + np.repeat(start - (np.cumsum(size) - size), size)
    scores = np.zeros(n * postings.n_items, np.int64)
    np.add.at(scores, owner[entry] * postings.n_items + postings.items[at], postings.weights[at] * part[entry])
    return scores.reshape(n, postings.n_items)


def _rank_classes(classes: DataFrame, postings: Postings, k: int) -> DataFrame:
    """From each task, its ``k`` best classes for every item."""
    shared = classes.sparkSession.sparkContext.broadcast(postings)
    doc_type = classes.schema["docs"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = shared.value
        reach = np.diff(postings.starts)
        best = None
        for batch in batches:
            norms = batch.column("norm").to_numpy()
            ends = batch.column("terms").value_lengths().to_numpy().cumsum()
            terms, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            owner = np.repeat(np.arange(len(norms)), np.diff(ends, prepend=0))
            part = 1_000_000_000 * counts // (1000 * counts + 8 * norms[owner])
            # Classes are taken in runs of about _CELLS scores or products of terms.
            work = np.cumsum(np.bincount(owner, reach[terms], len(norms)) + postings.n_items) // _CELLS
            edges = [0, *(np.flatnonzero(np.diff(work)) + 1), len(norms)]
            for low, high in zip(edges, edges[1:], strict=False):
                own = slice(ends[low - 1] if low else 0, ends[high - 1])
                scores = _scored(postings, owner[own] - low, terms[own], part[own], high - low)
                row, item = np.nonzero(scores)
                score = scores[row, item]
                docs = batch.column("docs").slice(low, high - low)
                first = docs.values.to_numpy()[docs.offsets.to_numpy()[:-1]]
                chosen = _best(item, score, first[row], k)
                found = pa.table(
                    {
                        "item": item[chosen],
                        "score": score[chosen],
                        "first": first[row[chosen]],
                        "docs": docs.take(pa.array(row[chosen])),
                    }
                )
                best = found if best is None else pa.concat_tables([best, found])
                best = best.take(_best(*(best[c].to_numpy() for c in ("item", "score", "first")), k))
        if best is not None:
            yield from best.select(["item", "score", "docs"]).combine_chunks().to_batches()

    return classes.mapInArrow(run, f"item bigint, score bigint, docs {doc_type}")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    text: str = "text",
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: item_id, rank, doc_id, score.

    Terms are lower-cased runs of letters, digits and non-ASCII characters. A term that
    few documents hold weighs more, one that a document repeats counts less each time,
    and long documents are marked down. Equal scores stand by ascending ``doc_id``, an
    integer; ranks run from 1 without gaps.

    Null and wordless documents have no terms and are found nowhere; so are documents
    without an id, which still count in the statistics. Each row of ``docs`` is a
    document, repeated rows too. Repeated rows of ``items`` are one item, and different
    texts of one id are read as one text. Items without a known term get no rows.
    """
    spark = docs.sparkSession
    queries = items.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{item_text}`").alias("text")).dropna(
        subset=["text"]
    )
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first().n
    blocks = -(-size // block_bytes) or 1
    ranked = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).distinct()
        wanted = _items_by_id(own.collect())
        terms = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
        bags = store(_bags(docs, terms, text, doc_id), "bags")
        total = bags.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.sum("n_terms").alias("terms")).first()
        holding = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [math.floor(1000 * math.log((2 * total.docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(terms))]
        places = sorted((terms[w], i, n) for i, words in enumerate(wanted.values()) for w, n in words.items())
        term, item, n = np.array(places, np.int64).reshape(-1, 3).T
        starts = np.searchsorted(term, np.arange(len(terms) + 1))
        postings = Postings(starts, item, n * np.array(weights, np.int64)[term], len(wanted))
        classes = _classes(bags, total.docs, max(total.terms or 0, 1), k)
        names = spark.createDataFrame(list(enumerate(wanted)), f"item bigint, item_id {dict(queries.dtypes)['item']}")
        found = _rank_classes(classes, postings, k).select("item", "score", F.explode("docs").alias("doc_id"))
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        top = found.withColumn("rank", place).where(F.col("rank") <= k)
        ranked.append(top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, ranked)
