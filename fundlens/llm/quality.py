"""Quality classifier from weak labels.

Cheap heuristics each vote against documents that look bad in their own way.
None is right on its own. How often each fires on good and on bad documents is
estimated by expectation-maximisation from the votes over all documents, which
reach the driver only as counts of the vote patterns. The posterior of each
pattern then labels a bounded sample, on which a linear scorer over hashed
features is trained; that scorer judges every document.

Two faults are judged this way. Junk is text by its form: symbols, shouting,
repetition. Its scorer sees the same measures in steps. Toxic text is known by
its words: its voters are word lists drawn from labelled documents, and its
scorer sees all words and word beginnings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType

from fundlens.llm.sampling import sampled
from fundlens.llm.shingles import word_hashes
from fundlens.llm.storage import store
from fundlens.llm.texts import alphanumeric, aside, map_texts, set_aside, taken_back

#: About the most documents that the word lists and linear scorers are trained on.
SAMPLE_DOCUMENTS = 5_000

#: Sizes in bytes of the word beginnings that are features, to know inflected forms of a word.
_BEGINNINGS = (4, 5, 6, 7)
_STEPS = 20
_PLAIN = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b) in " \t\n\r.,;:'\"()-?!/")
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))

#: Measures of form from 0 to 1, each with the value above which its labeller votes against a document.
FORM_LIMITS = {
    "symbols": 0.04,  # share of bytes that are unusual symbols
    "shouting": 0.4,  # share of ASCII letters in upper case
    "stutter": 0.1,  # share of words equal to the word before
    "monotony": 0.75,  # share of words that occurred earlier in the text
    "marked": 0.3,  # words followed by two or more marks, as a share of all
    "wordless": 0.1,  # words without a letter or digit, as a share of all
}


def form_measures(text: str) -> np.ndarray:
    """The measures of ``FORM_LIMITS``, in order; all 0 for a wordless text."""
    raw = text.encode()
    words = word_hashes(np.frombuffer(raw.lower(), np.uint8))
    if not len(words):
        return np.zeros(len(FORM_LIMITS))
    plain = alphanumeric(text)
    spelled = np.frombuffer(plain, np.uint8) != 32
    mark = ~spelled & (np.frombuffer(raw, np.uint8) > 32)
    upper, lower = (len(raw) - len(raw.translate(None, letters)) for letters in (_UPPER, _LOWER))
    wordless = sum(word.isascii() and not word.strip(_MARKS) for word in raw.split()) if mark.any() else 0
    return np.array(
        [
            len(raw.translate(None, _PLAIN)) / len(raw),
            upper / max(1, upper + lower),
            np.count_nonzero(words[1:] == words[:-1]) / len(words),
            1 - len(np.unique(words)) / len(words),
            min(1.0, np.count_nonzero(spelled[:-2] & mark[1:-1] & mark[2:]) / len(words)),
            wordless / len(words),
        ]
    )


def word_features(text: str) -> np.ndarray:
    """Distinct 31-bit hashes of a text's words and word beginnings."""
    return np.unique((word_hashes(np.frombuffer(alphanumeric(text), np.uint8), *_BEGINNINGS) >> np.uint64(33)).astype(np.int32))


def form_features(measures: np.ndarray) -> np.ndarray:
    """One negative feature for each measure and the step that its value falls in."""
    return (-1 - np.arange(len(measures)) * (_STEPS + 1) - np.minimum(1, measures) * _STEPS).astype(np.int32)


def estimate_labellers(fired: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior probability of the fault for each row of ``fired`` (patterns by labellers).

    Labellers are taken as independent given the truth. The first guess is that
    whatever any labeller votes against is bad.
    """
    bad = np.where(fired.any(1), 0.9, 0.01)
    for _ in range(rounds):
        log_odds = np.zeros(len(fired))
        for sign, share in ((1, bad), (-1, 1 - bad)):
            weight = counts * share
            rate = (weight @ fired + 0.01) / (weight.sum() + 1)
            log_odds += sign * (
                np.log((weight.sum() + 1) / (counts.sum() + 2)) + fired @ np.log(rate) + (1 - fired) @ np.log(1 - rate)
            )
        bad = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
    return bad


@dataclass(frozen=True)
class LinearScorer:
    """Weights of hashed features; features without one weigh nothing."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, features: np.ndarray) -> float:
        if not len(self.features):
            return 0.0
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        total = self.bias + self.weights[at[self.features[at] == features]].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit_scorer(rows: list[np.ndarray], bad: np.ndarray, weight: np.ndarray, rounds: int = 300) -> LinearScorer:
    """Logistic regression with a penalty on the sum of absolute weights, so that few features keep one."""
    if not len(rows):
        return LinearScorer(np.zeros(0, np.int32), np.zeros(0), 0.0)
    used, at, seen = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    often = seen >= min(4, len(rows))
    row, at = row[often[at]], (np.cumsum(often) - 1)[at[often[at]]]
    used = used[often]
    w, total, bias, bias_total = np.zeros(len(used)), np.full(len(used), 1e-8), 0.0, 1e-8
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[at], len(rows)) + bias, -500, 500)))
        error = (p - bad) * weight
        slope = np.bincount(at, error[row], len(used))
        total += slope**2
        step = 1 / np.sqrt(total)
        w = w - step * slope
        w = np.sign(w) * np.maximum(0, np.abs(w) - step * 1.0)
        bias_total += error.sum() ** 2
        bias -= error.sum() / np.sqrt(bias_total)
    kept = w != 0
    return LinearScorer(used[kept], w[kept], float(bias))


def _thinned(rows: list[np.ndarray]) -> np.ndarray:
    """Weights by which near copies count about as one: documents that share their least feature share one weight."""
    least = np.array([row.min() if len(row) else -1 for row in rows])
    _, at, copies = np.unique(least, return_inverse=True, return_counts=True)
    return 1 / copies[at]


def fault_words(rows: list[np.ndarray], bad: np.ndarray, least: float, share: float) -> np.ndarray:
    """Features seen in ``least`` bad documents and in hardly any good ones: at least ``share`` of the documents with them are bad."""
    if not len(rows):
        return np.zeros(0, np.int32)
    used, at = np.unique(np.concatenate(rows), return_inverse=True)
    weight = _thinned(rows)
    sizes = [len(r) for r in rows]
    in_bad = np.bincount(at, np.repeat(weight * bad, sizes), len(used))
    in_all = np.bincount(at, np.repeat(weight, sizes), len(used))
    return used[(in_bad >= least) & (in_bad >= share * in_all)]


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep: list[str],
    key: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``junk``, ``toxic``, and ``kept``.

    ``junk`` and ``toxic`` are the probabilities of the two faults; ``kept`` is
    true where neither reaches one half. ``labels`` says by ``key`` which
    documents are toxic (1) or not (0); a null says nothing, and of repeated keys
    one row counts. Word lists and scorers are trained on about
    ``sample_documents`` documents at most, labelled ones first; the accuracies of the
    labellers are estimated on all. Null and wordless texts show neither fault.
    Without labels nothing is known to be toxic.
    """
    spark = docs.sparkSession
    said = labels.select(F.col(f"`{key}`").alias("id"), F.col(f"`{toxic}`").alias("toxic")).dropna().dropDuplicates(["id"])
    ids = store(docs.select(F.col(f"`{key}`").alias("id")).dropna().distinct().join(said, "id", "left"), "quality_ids")
    labelled = ids.where("toxic IS NOT NULL")
    others = sampled(ids.where("toxic IS NULL"), max(0, sample_documents - labelled.count()), "id")
    chosen = store(sampled(labelled, sample_documents, "id").unionByName(others), "quality_sample")

    texts = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    labelled = texts.join(F.broadcast(chosen.dropna()), "id")

    def words():
        return lambda values: [pa.array([word_features(v or "") for v in values], pa.list_(pa.int32()))]

    features = [StructField("features", ArrayType(IntegerType()))]
    sample = map_texts(labelled, words, features, ["id", "toxic"]).toPandas().sort_values("id")
    rows, bad = [np.asarray(r, np.int32) for r in sample["features"]], sample["toxic"].to_numpy(float)
    fold = np.arange(len(rows)) % 3
    lists = [
        fault_words([r for r, f in zip(rows, fold, strict=True) if f != left_out], bad[fold != left_out], 3.0, 0.95)
        for left_out in range(3)
    ]
    shared = spark.sparkContext.broadcast((np.union1d(fault_words(rows, bad, 2.0, 0.5), np.concatenate(lists)), lists))
    del sample, rows

    def vote():
        telling, lists = shared.value
        limits = np.array(list(FORM_LIMITS.values()))

        def work(values: list[str | None]) -> list[pa.Array]:
            votes, seen = [], []
            for value in values:
                measures = form_measures(value or "")
                found = np.intersect1d(word_features(value or ""), telling, assume_unique=True)
                fired = [*(measures > limits), *(np.isin(found, own).any() for own in lists)]
                votes.append(sum(1 << i for i, yes in enumerate(fired) if yes))
                seen.append(np.concatenate([form_features(measures), found]))
            return [pa.array(votes, pa.int32()), pa.array(seen, pa.list_(pa.int32()))]

        return work

    results = {"junk", "toxic", "kept"}
    keep = [c for c in keep if c not in results]
    voted = docs.select(F.col(f"`{key}`").alias("__id"), *dict.fromkeys([*keep, text]))
    fields = [StructField("__votes", IntegerType()), StructField("__features", ArrayType(IntegerType()))]
    voted = store(map_texts(voted, vote, fields, ["__id", *keep], text), "quality_votes")

    patterns = voted.groupBy("__votes").count().toPandas().sort_values("__votes")
    seen, counts = patterns["__votes"].to_numpy(), patterns["count"].to_numpy(float)
    fired = (seen[:, None] >> np.arange(len(FORM_LIMITS) + 3) & 1).astype(float)
    training = voted.join(F.broadcast(chosen.select(F.col("id").alias("__id"))), "__id").select("__id", "__votes", "__features")
    training = training.toPandas().sort_values("__id")
    at = np.searchsorted(seen, training["__votes"])
    rows = [np.asarray(r, np.int32) for r in training["__features"]]
    scorers = []
    for labellers, own in ((slice(None, len(FORM_LIMITS)), np.less), (slice(len(FORM_LIMITS), None), np.greater_equal)):
        bad = estimate_labellers(fired[:, labellers], counts)
        scorers.append(fit_scorer([r[own(r, 0)] for r in rows], bad[at], np.ones(len(rows))))
    scorers = spark.sparkContext.broadcast(scorers)

    def score(batches):
        for batch in batches:
            features = [np.asarray(f, np.int32) for f in batch.column(batch.num_columns - 1).to_pylist()]
            junk, toxic = (np.array([s.probability(f) for f in features]) for s in scorers.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(junk), pa.array(toxic), pa.array((junk < 0.5) & (toxic < 0.5))],
                names=[*keep, *("junk", "toxic", "kept")],
            )

    scored = voted.select(*(F.col(f"`{c}`") for c in keep), "__features")
    fields = [StructField("junk", DoubleType()), StructField("toxic", DoubleType()), StructField("kept", BooleanType())]
    return scored.mapInArrow(score, StructType([*(scored.schema[c] for c in keep), *fields]))


def drop_unfit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are neither junk nor toxic, as they are."""
    said = labels.select(F.col("doc_id").alias(aside("doc_id")), "toxic")
    own = set_aside(docs)
    judged = classify_quality(own, said, own.columns, key=aside("doc_id"), text=aside("text"))
    return taken_back(judged.where("kept"), docs.columns)
