"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text inside the tasks that read
them and sums the counts per language and bucket in a shuffle. The fitted model
is one log-probability per bucket and language, so its size is set by the number
of buckets and languages and not by the corpus; it is broadcast for scoring.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from fundlens.llm.texts import map_texts, slices

#: Predicted for texts without any letter.
UNDETERMINED = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")
_MAX_N = 3
_STEP = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)

#: Texts that are scored together.
_ROWS = 64

#: Characters of a text whose n-grams are held at once.
_PIECE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[bucket, language]`` and ``prior[language]``, natural logarithms."""

    languages: tuple[str, ...]
    log_prob: np.ndarray
    prior: np.ndarray


def gram_counts(text: str, bits: int) -> np.ndarray:
    """How many 1- to 3-grams of a text's letters fall in each bucket, each run of other characters being one space."""
    letters = _NO_LETTERS.sub(" ", text.lower())
    letters, counts = f" {letters.strip()} ", np.zeros(1 << bits, np.int64)
    for start in range(0, len(letters), _PIECE):
        # Grams that begin in this piece may end in the next.
        codes = np.frombuffer(letters[start : start + _PIECE + _MAX_N - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = np.zeros(len(codes) + 1, np.uint32)
        for n in range(1, _MAX_N + 1):
            grams = grams[:-1] * _STEP + codes[n - 1 :] + np.uint32(n)
            counts += np.bincount((grams[:_PIECE] * _MIX) >> np.uint32(32 - bits), minlength=len(counts))
    return counts


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", bits: int = 15) -> LanguageModel:
    """Fit on every row with a text and a language.

    Rows where either is null take no part. Without any such row the model knows
    no language and predicts ``und`` throughout.
    """
    size = 1 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                for name, words in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    total = totals.setdefault(name, np.zeros(size + 1, np.int64))
                    total[:size] += gram_counts(words, bits)
                    total[size] += 1
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used])],
                names=["lang", "bucket", "n"],
            )

    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = (
        labelled.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    ).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((size + 1, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams, rows = table[:size], table[size]
    return LanguageModel(
        languages,
        np.log((grams + 0.5) / (grams.sum(0) + 0.5 * size)).astype(np.float32),
        np.log(rows / max(1.0, rows.sum())),
    )


def _sparse_product(counts: list[np.ndarray], log_prob: np.ndarray) -> np.ndarray:
    """One row per text: the sum of ``log_prob`` over its buckets, as often as each was counted.

    Only buckets that a text uses are read. Every text has some.
    """
    used = [np.flatnonzero(c) for c in counts]
    values = np.concatenate([c[u] for c, u in zip(counts, used, strict=True)])
    starts = np.cumsum([0, *map(len, used[:-1])])
    return np.add.reduceat(values[:, None] * log_prob[np.concatenate(used)], starts, axis=0)


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``lang_pred`` and ``score``, its posterior probability.

    A text that is null or has no letter gets ``und`` with score 0. Equal scores
    go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bits = len(model.log_prob).bit_length() - 1

    def make():
        model = shared.value

        def work(texts: list[str | None]) -> list[pa.Array]:
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if model.languages and t and any(map(str.isalpha, t))]
            for start in range(0, len(known), _ROWS):
                rows = known[start : start + _ROWS]
                totals = model.prior + _sparse_product([gram_counts(texts[i], bits) for i in rows], model.log_prob)
                best = totals.argmax(1)
                scores[rows] = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
                for i, language in zip(rows, best, strict=True):
                    names[i] = model.languages[language]
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

        return work

    return map_texts(docs, make, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], keep, text)
