from __future__ import annotations

import re
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlens.llm.personal_data import (
    KINDS,
    _candidates,
    find_personal_data,
    fit_span_model,
    mask_personal_data,
    passes_luhn,
    pattern_spans,
    token_runs,
    train_span_model,
    training_pieces,
    true_spans,
)
from tests.llm.made_texts import prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(part) <= 255 for part in match[0].split("."))
                or kind == "card" and 12 <= len(digits) <= 19 and passes_luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                found.append((match.start(), order, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


PIECES = ["a.b", "@", "x-1", ".", "com", " ", "4", "0", "255", "256", "-", "+1", "(017)", "555", "4111 1111 1111 1111", "é", "\n", "1.2.3.4"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_patterns_match_what_the_plain_expressions_match(text):
    assert pattern_spans(text) == plain_spans(text)


def test_known_cards():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def made_documents():
    """Made-up contact data and keys in made-up prose."""
    rows = []
    for i in range(200):
        key = "".join("0123456789abcdef"[(i * 31 + j * j * 7 + j) % 16] for j in range(40))
        said = [f"mail{i}@host.example", f"10.0.{i}.7", "4111 1111 1111 1111", f"+1 (555) 010-{1000 + i}", f'token = "{key}"', f"version {i}.0"]
        rows.append((i, f"{prose(i, 20)} {said[i % 6]} {prose(i + 999, 20)}"))
    return rows


def test_the_model_adds_keys_and_leaves_plain_numbers_alone(spark):
    docs = spark.createDataFrame(made_documents(), "doc_id long, text string")
    found = find_personal_data(docs, fit_span_model(docs), ["doc_id"]).collect()
    kinds = {r.doc_id: [(s.kind, s.by_pattern) for s in r.spans] for r in found}
    want = [[("email", True)], [("ip", True)], [("card", True)], [("phone", True)], [("secret", False)], []]
    assert sum(kinds[i] == want[i % 6] for i in kinds) >= 0.98 * len(kinds)


def test_numbers_in_many_groups_are_one_span():
    # Made-up phone numbers.
    starts = ("+33 6", "+4")
    groups = [" ".join(str(10 + i * step % 90) for step in (1, 7, 3, 11)) for i in range(150)]
    texts = [f"call {starts[i % 2]} {group}{i % 2 or ''} today, version {i}.0" for i, group in enumerate(groups)]
    model = train_span_model(texts)
    for number in ("+33 6 12 34 56 78", "06 12 34 56 78"):
        text = f"call {number} today"
        assert [model.best(text, run) for run in token_runs(text)] == [[(5, 5 + len(number), "phone")]]


def test_the_best_segmentation_is_found():
    """Against all ways to part short runs into spans and tokens outside."""
    model = train_span_model([text for _, text in made_documents()])
    rng = np.random.default_rng(5)
    parts = ["12", "4111", "+1", "(555)", "010-1234", "1111", "a9", "7", "x@y.example", "3.", "deadbeef0123456789abcdef"]
    for _ in range(150):
        text = "call " + " ".join(rng.choice(parts, rng.integers(1, 8)))
        (run,) = token_runs(text)
        model.weights += rng.normal(0, 0.3, model.weights.shape)
        candidates = _candidates(text, run)
        scores = {ends: (score.max(), KINDS[score.argmax()]) for ends, score in zip(candidates.ends, model.scores(candidates), strict=True)}

        def parted(at, run=run, scores=scores):
            if at == len(run):
                yield 0.0, []
                return
            for score, spans in parted(at + 1):
                yield score, spans
            for end in range(at, len(run)):
                if (at, end) in scores:
                    own, kind = scores[at, end]
                    yield from ((own + score, [(run[at][0], run[end][1], kind), *spans]) for score, spans in parted(end + 1))

        assert model.best(text, run) == max(parted(0), key=lambda found: found[0])[1]


def test_long_runs_are_searched_in_bounded_time():
    model = train_span_model([text for _, text in made_documents()][:60])
    text = " ".join(str(i * 7919 % 1000) for i in range(60_000))
    (run,) = token_runs(text)
    began = time.process_time()
    model.best(text, run)
    assert time.process_time() - began < 20


def test_training_pieces_cover_whole_texts():
    said = " ".join(str(i) for i in range(63)) + " 4111 1111 1111 1111 " + " ".join(str(i) for i in range(90))
    text = f"{prose(1, 900)} {said} {prose(2, 900)} me@a.example"  # made up
    pieces = training_pieces(text)
    assert len(pieces) == 4 and all(len(list(token_runs(piece))) == 1 for piece in pieces)
    kinds = [sorted(true_spans(piece).values()) for piece in pieces]
    assert sorted(sum(kinds, [])) == sorted(true_spans(text).values())


def test_masking_and_odd_rows(spark):
    rows = [(900, None), (901, ""), (902, "me@a.example, you@b.example"), (902, "me@a.example, you@b.example")]
    rows += [(903, "1" * 50_000), (904, "7 " * 20_000), (905, "a" * 50_000 + "@"), (None, "x 0001.2.3.4")]
    docs = spark.createDataFrame(made_documents() + rows, "doc_id long, text string").withColumn("n_chars", F.lit(0))
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    got = masked.where("doc_id >= 900 OR doc_id IS NULL").collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[900].text is None and by_id[901].text == "" and by_id[None].text == "x <ip>"
    assert by_id[902].text == "<email>, <email>" and by_id[902].n_chars == 16
    assert mask_personal_data(docs.limit(0)).collect() == []
