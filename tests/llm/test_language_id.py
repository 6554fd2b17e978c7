from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from fundlens.llm.language_id import fit_language_model, gram_counts, predict_languages
from tests.llm.made_texts import prose

STEMS = {"xa": "ba co di fu ge", "xb": "kri sto plu gre", "xc": "да не ко та ри"}  # made-up languages


def test_new_texts_and_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(i, prose(i, 30, stems), lang, None) for lang, stems in STEMS.items() for i in range(20)]
    model = fit_language_model(spark.createDataFrame([*rows, (1, None, "xa", None), (2, "ba", None, None)], schema))
    assert model.languages == ("xa", "xb", "xc")
    new = [(i, prose(500 + i, 8, stems), lang, None) for i, (lang, stems) in enumerate(STEMS.items())]
    odd = [(10, None, None, None), (11, "", None, None), (12, "12 + 3 !", None, None), (13, prose(7, 20_000, STEMS["xb"]), None, None)]
    got = {r.doc_id: r for r in predict_languages(spark.createDataFrame(new + odd, schema), model, ["doc_id", "score"]).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 10, 11, 12, 13)] == ["xa", "xb", "xc", "und", "und", "und", "xb"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert predict_languages(docs, fit_language_model(docs), ["doc_id"]).first().lang_pred == "und"
    assert predict_languages(docs.limit(0), fit_language_model(docs), ["doc_id"]).collect() == []


def grams(text):
    letters = f" {re.sub(r'[^a-zа-я]+', ' ', text.lower()).strip()} "
    return Counter(letters[i : i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1))


def test_scores_equal_naive_bayes_over_plain_grams(spark):
    bits = 22  # so many buckets that these few n-grams hardly ever share one
    rows = [(10 * k + i, prose(i, 12, stems), lang) for k, (lang, stems) in enumerate(STEMS.items()) for i in range(2 + k)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    counts = {lang: sum((grams(t) for _, t, own in rows if own == lang), Counter()) for lang in STEMS}
    new = [(i, text) for i, text in enumerate(["ba", "kri да", "o", "sto co", "12 ко ba!"])]
    got = predict_languages(spark.createDataFrame(new, "doc_id long, text string"), fit_language_model(docs, bits=bits), ["doc_id"])
    for row in got.collect():
        total = {
            lang: math.log(sum(own == lang for *_, own in rows) / len(rows))
            + sum(n * math.log((seen[g] + 0.5) / (seen.total() + 0.5 * 2**bits)) for g, n in grams(new[row.doc_id][1]).items())
            for lang, seen in counts.items()
        }
        best = max(total, key=total.get)
        assert row.lang_pred == best
        assert row.score == pytest.approx(1 / sum(math.exp(t - total[best]) for t in total.values()), rel=1e-3)


def test_a_very_long_text_takes_little_memory():
    text = prose(1, 30_000, STEMS["xb"])
    tracemalloc.start()
    counts = gram_counts(text * 40, 15)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * 40 * len(text)
    # The joints between repetitions differ from the ends of a single text.
    assert np.abs(counts - 40 * gram_counts(text, 15)).sum() < 40 * 12
