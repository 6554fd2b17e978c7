"""Scoring texts by how well a model of the corpus predicts them.

The score is the log-probability under context-tree weighting; a smoothed
unigram model over words gives a base to compare it with. Both are fitted on
counts over all training texts, gathered inside the tasks and summed in a
shuffle.

What the models know grows with the corpus. Its ``COMMON_WORDS`` most frequent words
and ``COMMON_GRAMS`` most frequent byte grams are broadcast; the others, which make
up a small part of any text, are looked up in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from fundlens.llm.context_tree import (
    DEPTH,
    SHARED,
    START,
    ContextTree,
    GramTable,
    gram_keys,
    levels_of,
    longer_contexts,
)
from fundlens.llm.shingles import word_hashes
from fundlens.llm.storage import store
from fundlens.llm.texts import map_texts, slices, spaced_words

COMMON_WORDS = 1 << 18
COMMON_GRAMS = 1 << 19

#: Keys of words are negative, those of byte grams are not. The least one is the end of a text.
_END = -(1 << 63)
_PENDING = 4_000_000

#: Small parts of the context tree are worked out together up to about this many grams.
_PART_GRAMS = 1 << 18


class _Tally:
    """Counts of integers, merged whenever many are pending."""

    def __init__(self) -> None:
        self.keys, self.counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.pending = 0

    def add(self, values: np.ndarray) -> None:
        keys, counts = np.unique(values, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.pending += len(keys)
        if self.pending > max(_PENDING, len(self.keys[0])):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate(self.keys), return_inverse=True)
        counts = np.bincount(at, np.concatenate(self.counts), len(keys)).astype(np.int64)
        self.keys, self.counts, self.pending = [keys], [counts], 0
        return keys, counts


def _coded(texts: list[str | None]) -> tuple[np.ndarray, list[int], list[int]]:
    """The texts' words in one byte string, with the number of bytes to code and of words of each."""
    words = [spaced_words(text or "") for text in texts]
    bodies = [b" ".join(own) + b"\n" for own in words]
    start = bytes([START]) * DEPTH
    return np.frombuffer(start + start.join(bodies), np.uint8), [len(b) for b in bodies], [len(own) for own in words]


def _word_keys(coded: np.ndarray) -> np.ndarray:
    return word_hashes(coded).view(np.int64) | _END


def _count(texts: DataFrame) -> DataFrame:
    """How often each byte gram and each word occurs: key, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words, ends = _Tally(), _Tally(), 0
        for batch in batches:
            for part in slices(batch):
                coded, bodies, _ = _coded(part.column(0).to_pylist())
                grams.add(gram_keys(coded))
                words.add(_word_keys(coded))
                ends += len(bodies)
        if ends:
            words.keys.append(np.array([_END]))
            words.counts.append(np.array([ends]))
        for tally in (grams, words):
            keys, counts = tally.merge()
            for at in range(0, len(keys), _PENDING // 16):
                part = slice(at, at + _PENDING // 16)
                yield pa.RecordBatch.from_arrays([pa.array(keys[part]), pa.array(counts[part])], names=["key", "n"])

    counted = texts.mapInArrow(count, "key long, n long")
    return store(counted.groupBy("key").agg(F.sum("n").alias("n")), "text_scoring")


def _among_most_frequent(counts: DataFrame, most: int) -> Column:
    """True for the rows of ``counts`` with the highest ``n``: as many as fit into ``most`` without parting equal ones."""
    order = Window.orderBy(F.desc("n"))  # over one row per distinct count
    ranked = counts.groupBy("n").agg(F.count("*").alias("rows")).select("n", F.sum("rows").over(order).alias("rank"))
    least = ranked.where(F.col("rank") <= most).agg(F.min("n")).first()[0]
    return F.lit(False) if least is None else F.col("n") >= least


def _in_parts(grams: DataFrame) -> DataFrame:
    """Grams that share their last ``SHARED + 1`` context bytes side by side: part, key, n."""
    part = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * (SHARED + 1)) - 1))
    return grams.select(part.alias("part"), "key", "n").repartition("part").sortWithinPartitions("part")


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of one or more whole parts at a time."""
    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        rows = np.stack([column.to_numpy() for column in batch.columns])
        if size >= _PART_GRAMS and rows.shape[1]:
            edge = np.searchsorted(rows[0], held[-1][0, -1], "right")
            held.append(rows[:, :edge])
            if edge == rows.shape[1]:
                continue
            _, keys, counts = np.concatenate(held, axis=1)
            yield keys, counts
            held, size, rows = [], 0, rows[:, edge:]
        if rows.shape[1]:
            held.append(rows)
            size += rows.shape[1]
    if held:
        _, keys, counts = np.concatenate(held, axis=1)
        yield keys, counts


class _Model:
    """The context tree over all training grams, which stay in their table."""

    def __init__(self, grams: DataFrame):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, counts in _whole_parts(batches):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in longer_contexts(keys, counts)], names=["id", "longer"])

        short = F.col("key").bitwiseAND(F.lit((1 << 8 * (SHARED + 1)) - 1))
        top = grams.groupBy(short.alias("key")).agg(F.sum("n").alias("n")).toPandas()
        longer = _in_parts(grams).mapInArrow(add, "id long, longer double").groupBy("id").agg(F.sum("longer").alias("longer"))
        longer = longer.toPandas().sort_values("id")
        self.grams = grams
        self.shared = grams.sparkSession.sparkContext.broadcast(
            (
                levels_of(top["key"].to_numpy(np.int64), top["n"].to_numpy(np.int64), range(SHARED + 1)),
                (longer["id"].to_numpy(np.int64), longer["longer"].to_numpy(float)),
            )
        )

    def answers(self, asked: DataFrame) -> DataFrame:
        """``key`` of distinct grams, seen in training or not, with the log10 probability of their last byte."""
        shared = self.shared

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top, longer = shared.value
            for keys, counts in _whole_parts(batches):
                wanted, seen = keys[counts == 0], counts > 0
                if len(wanted):
                    tree = ContextTree([*top, *levels_of(keys[seen], counts[seen], range(SHARED + 1, DEPTH + 1))], longer)
                    answers = tree.log10_probability(wanted)
                    yield pa.RecordBatch.from_arrays([pa.array(wanted), pa.array(answers)], names=["key", "value"])

        rows = self.grams.unionByName(asked.select("key", F.lit(0).cast("long").alias("n")))
        return _in_parts(rows).mapInArrow(answer, "key long, value double")


def _lists(keys: np.ndarray, sizes: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(keys, pa.int64()))


def score_texts(
    docs: DataFrame,
    training: DataFrame,
    keep: list[str],
    text: str = "text",
    common_words: int = COMMON_WORDS,
    common_grams: int = COMMON_GRAMS,
) -> DataFrame:
    """Columns ``keep`` of ``docs`` with the log10 probabilities of their texts.

    A text is its words between ASCII white space, with A-Z lower-cased, and one
    end; null counts as empty and is scored for its end alone. ``score`` is the
    tree's, ``base_score`` that of single words with 0.1 added to each count.
    ``n_tokens`` counts words and end, ``n_known`` those that occur in
    ``training``, whose tokens number ``train_tokens``. Without training text
    every bit has probability one half and ``base_score`` is 0.
    """
    spark = docs.sparkSession
    counts = _count(training.select(F.col(f"`{text}`").cast("string").alias("text")))
    words = counts.where("key < 0")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_common = _among_most_frequent(words, common_words) | (F.col("key") == _END)
    common = words.where(is_common).toPandas().sort_values("key")
    grams = counts.where("key >= 0")
    model = _Model(grams)
    often = model.answers(grams.where(_among_most_frequent(grams, common_grams))).toPandas()
    shared = spark.sparkContext.broadcast(
        (
            GramTable(often["key"].to_numpy(np.int64), often["value"].to_numpy(np.float32)),
            common["key"].to_numpy(np.int64),
            common["n"].to_numpy(np.int64),
        )
    )

    def make():
        table, keys, counts = shared.value
        ends = counts[keys == _END].sum()
        weights = np.log10(counts + 0.1)

        def work(texts: list[str | None]) -> list[pa.Array]:
            coded, n_bytes, n_words = _coded(texts)
            grams = gram_keys(coded)
            chance, answered = table.look_up(grams)
            starts = np.cumsum([0, *n_bytes[:-1]])
            hashes = _word_keys(coded)
            at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
            found = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            known = np.concatenate([[0], np.cumsum(found)])
            base = np.zeros(len(hashes) + 1)
            base[1:][found] = weights[at[found]]
            base = np.cumsum(base)
            stops = np.concatenate([[0], np.cumsum(n_words)])
            n_known = known[stops[1:]] - known[stops[:-1]]
            others = pa.ListArray.from_arrays(
                pa.array(stops - known[stops], pa.int32()), pa.array(hashes[~found], pa.int64())
            )
            return [
                pa.array(np.add.reduceat(chance.astype(np.float64), starts)),
                pa.array(np.array(n_words) + 1, pa.int64()),
                pa.array(n_known + int(ends > 0), pa.int64()),
                pa.array(base[stops[1:]] - base[stops[:-1]] + np.log10(ends + 0.1)),
                others,
                _lists(grams[~answered], np.add.reduceat((~answered).astype(np.int64), starts)),
            ]

        return work

    fields = [
        StructField("score", DoubleType()),
        StructField("n_tokens", LongType()),
        StructField("__known", LongType()),
        StructField("__base", DoubleType()),
        StructField("__others", ArrayType(LongType())),
        StructField("__grams", ArrayType(LongType())),
    ]
    results = {"n_tokens", "n_known", "train_tokens", "base_score", "score"}
    keep = [c for c in keep if c not in results]
    scored = map_texts(docs, make, fields, keep, text).withColumn("__row", F.monotonically_increasing_id())
    scored = store(scored, "text_scoring")
    asked = scored.select(F.explode("__grams").alias("key")).distinct()
    values = words.where(~is_common).select("key", F.log10(F.col("n") + 0.1).alias("value")).unionByName(model.answers(asked))
    others = scored.select("__row", F.explode(F.concat("__others", "__grams")).alias("key")).join(values, "key")
    others = others.groupBy("__row").agg(
        F.count(F.when(F.col("key") < 0, 1)).alias("__rare"),
        F.sum(F.when(F.col("key") < 0, F.col("value"))).alias("__more"),
        F.sum(F.when(F.col("key") >= 0, F.col("value"))).alias("__rest"),
    )
    rare = F.coalesce("__rare", F.lit(0))
    # A word that never occurred in training counts 0.1.
    base = F.col("__base") + F.coalesce("__more", F.lit(0.0)) - (F.size("__others") - rare)
    return scored.join(others, "__row", "left").select(
        *(F.col(f"`{c}`") for c in keep),
        "n_tokens",
        (F.col("__known") + rare).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (base - F.col("n_tokens") * F.log10(F.lit(float(tokens) + 0.1 * (kinds + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("__rest", F.lit(0.0))).alias("score"),
    )
