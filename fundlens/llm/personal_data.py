"""Personal data: exact patterns, and a semi-Markov conditional random field for the rest.

Emails, IP addresses, payment cards and phone numbers in their standard forms are
found by pattern and checked. A model finds what the patterns leave, such as
access keys and unusually written numbers. It looks at runs of neighbouring
tokens with a digit or an at sign, scores whole candidate spans of up to
``MOST_TOKENS`` tokens by their features, and picks boundaries and kinds together
by dynamic programming over the run.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from fundlens.llm.sampling import sampled
from fundlens.llm.storage import store
from fundlens.llm.texts import map_texts

#: Kinds found by pattern, in the order in which spans with the same start are listed.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")

#: Each token of a number holds a digit, and the longest numbers looked for, payment cards, have 19.
MOST_TOKENS = 19

#: About the most documents, and pieces of their texts, that the model is trained on.
SAMPLE_DOCUMENTS = 2000
SAMPLE_PIECES = 5_000

_PIECE_TOKENS = 64
_PIECE_CHARS = 4096

#: First tokens whose spans are held in memory at once.
_STARTS = 256

Span = tuple[int, int, str]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_LETTER = re.compile("[A-Za-z]")
_NO_DIGIT = re.compile("[^0-9]+")

#: Access keys for training: long runs that mix letters and digits.
_SECRET = re.compile("[A-Za-z0-9_-]{20,}")
_TOKEN = re.compile(r"[^\s\"'|,;:!*#%&$<>=\[\]{}]+")
_FEATURE_BITS = 14


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Checked matches of the standard forms, leftmost first and without overlaps within a kind.

    Every pattern starts from a rare character or the start of a digit run, so the
    search stays linear in long texts.
    """
    found: list[Span] = []
    last = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in _MAILBOX:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append((start, last, "email"))
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
            if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                found.append((*match.span(), "ip"))
        for match in _CARD.finditer(text):
            digits = _NO_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*match.span(), "card"))
        for match in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def token_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that each hold a digit or an at sign."""
    run: list[tuple[int, int]] = []
    for match in _TOKEN.finditer(text) if "@" in text or _DIGIT.search(text) else ():
        token = match[0]
        if "@" in token or _DIGIT.search(token):
            run.append((match.start(), match.start() + len(token.rstrip(".?)")) + (token.endswith(")") and "(" in token)))
        elif run:
            yield run
            run = []
    if run:
        yield run


@lru_cache(maxsize=1 << 16)
def _bucket(name: str) -> int:
    value = 2166136261
    for byte in name.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return value >> (32 - _FEATURE_BITS)


def _log_size(n: int, steps: int = 1) -> int:
    return int(math.log2(n) * steps)


@dataclass(frozen=True)
class _Candidates:
    """Spans of one run: first and last token, place in the text, one row of hashed features each."""

    tokens: int
    ends: list[tuple[int, int]]
    places: list[tuple[int, int]]
    features: np.ndarray


def _candidates(text: str, run: list[tuple[int, int]], low: int = 0, high: int | None = None) -> _Candidates:
    """All candidate spans whose first token is among ``low`` to ``high``.

    A span of several tokens has no more digits than a number can have. What is known
    of it follows from its tokens, so each longer span adds one token to the last.
    """
    high = len(run) if high is None else high
    pieces = []
    for k in range(low, min(len(run), high + MOST_TOKENS)):
        start, end = run[k]
        token, gap = text[start:end], text[run[k - 1][1] : start] if k > low else ""
        shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", token[:64]))
        marks = frozenset(c for c in token if not c.isalnum())
        pieces.append((gap, _NO_DIGIT.sub("", token), sum(map(str.isalpha, token)), shape, marks))
    ends, places, features = [], [], []
    for i in range(low, high):
        start = run[i][0]
        before = [w for w in text[max(0, start - 24) : start].split()[-2:] if not _DIGIT.search(w)]
        fixed = [_bucket("any"), _bucket(f"starts {text[start] if not text[start].isalnum() else 'plain'}")]
        fixed += [_bucket(f"before {word.lower()[:12]}") for word in (*before, "", "")[:2]]
        digits, letters, shape, marks = "", 0, "", frozenset()
        for j in range(i, min(len(run), i + MOST_TOKENS)):
            gap, own_digits, own_letters, own_shape, own_marks = pieces[j - low]
            digits += own_digits
            if j > i:
                if len(digits) > MOST_TOKENS:
                    break
                shape, marks = f"{shape}{gap}", marks.union(gap)
            letters, shape, marks = letters + own_letters, shape + own_shape, marks | own_marks
            end = run[j][1]
            is_card = not letters and 12 <= len(digits) <= 19 and passes_luhn(digits)
            ends.append((i, j))
            places.append((start, end))
            features.append(
                (
                    *fixed,
                    _bucket(f"shape {shape if len(shape) <= 16 else 'long'}"),
                    _bucket(f"digits {min(len(digits), 24)}"),
                    _bucket(f"letters {letters and _log_size(letters) + 1}"),
                    _bucket(f"size {_log_size(end - start, 2)} mixed {letters > 0 and digits != ''}"),
                    _bucket(f"marks {''.join(sorted(marks))[:8]}"),
                    _bucket(f"tokens {j - i + 1}"),
                    _bucket(f"card {is_card}"),
                )
            )
    return _Candidates(len(run), ends, places, np.array(features))


@dataclass
class SpanModel:
    """One weight per kind and hashed feature; a token outside all spans scores 0."""

    weights: np.ndarray

    def scores(self, candidates: _Candidates) -> np.ndarray:
        return self.weights[:, candidates.features].sum(2).T

    def best(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The spans of the best segmentation of a run.

        Spans are worked out for ``_STARTS`` first tokens at a time, so a long run takes
        no more memory than its tokens.
        """
        total = [0.0] + [-math.inf] * len(run)
        back: list[tuple[int, int, int] | None] = [None] * (len(run) + 1)
        for low in range(0, len(run), _STARTS):
            candidates = _candidates(text, run, low, min(len(run), low + _STARTS))
            scores = self.scores(candidates)
            spans = zip(candidates.ends, candidates.places, scores.max(1).tolist(), scores.argmax(1).tolist(), strict=True)
            for (i, j), (_, end), score, kind in spans:
                if i == j and total[i - 1] >= total[i] and i:
                    total[i], back[i] = total[i - 1], None
                if total[i] + score > total[j + 1]:
                    total[j + 1], back[j + 1] = total[i] + score, (i, end, kind)
        if len(run) and total[-2] >= total[-1]:
            back[-1] = None
        found, j = [], len(run)
        while j:
            if back[j] is None:
                j -= 1
            else:
                i, end, kind = back[j]
                found.append((run[i][0], end, KINDS[kind]))
                j = i
        return found[::-1]

    def learn(self, candidates: _Candidates, truth: dict[tuple[int, int], str], rate: float, squares: np.ndarray) -> None:
        """One gradient step on the log-likelihood of the true segmentation."""
        scores, n = self.scores(candidates), candidates.tokens
        inside = np.logaddexp.reduce(scores, axis=1)
        before, after = np.zeros(n + 1), np.zeros(n + 1)
        ending, starting = [[] for _ in range(n)], [[] for _ in range(n)]
        for (i, j), score in zip(candidates.ends, inside, strict=True):
            ending[j].append((i, score))
            starting[i].append((j, score))
        for j in range(n):
            before[j + 1] = np.logaddexp.reduce([before[j], *(before[i] + score for i, score in ending[j])])
        for i in range(n - 1, -1, -1):
            after[i] = np.logaddexp.reduce([after[i + 1], *(after[j + 1] + score for j, score in starting[i])])
        first, last = np.array(candidates.ends).T
        slope = -np.exp(before[first, None] + scores + after[last + 1, None] - before[n])
        for at, place in enumerate(candidates.places):
            if place in truth:
                slope[at, KINDS.index(truth[place])] += 1
        used, at = np.unique(candidates.features, return_inverse=True)
        each = np.repeat(slope.T, candidates.features.shape[1], axis=1)
        at = at.ravel()
        squares[:, used] += [np.bincount(at, own * own, len(used)) for own in each]
        total = np.array([np.bincount(at, own, len(used)) for own in each])
        self.weights[:, used] += rate * total / np.sqrt(squares[:, used])


def true_spans(text: str) -> dict[tuple[int, int], str]:
    """What the model learns to find: the pattern matches and long access keys."""
    truth = {span[:2]: span[2] for span in pattern_spans(text)}
    for match in _SECRET.finditer(text):
        if match.span() not in truth and _DIGIT.search(match[0]) and _LETTER.search(match[0]):
            truth[match.span()] = "secret"
    return truth


def training_pieces(text: str) -> list[str]:
    """The runs of a whole text with what stands before them, each a text to learn from.

    A run of more than ``_PIECE_TOKENS`` tokens gives several pieces; no true span is cut.
    """
    pieces, spans, last = [], sorted(true_spans(text)), 0
    at = 0
    for run in token_runs(text):
        first = 0
        while first < len(run):
            stop = min(len(run), first + _PIECE_TOKENS)
            while at < len(spans) and spans[at][1] <= run[stop - 1][1]:
                at += 1
            while stop < len(run) and at < len(spans) and spans[at][0] < run[stop][0] < spans[at][1]:
                stop += 1
            pieces.append(text[max(last, run[first][0] - 24) : run[stop - 1][1]])
            last, first = run[stop - 1][1], stop
    return pieces


def train_span_model(texts: list[str], rounds: int = 6) -> SpanModel:
    """Learn from texts in which :func:`true_spans` are known."""
    examples = []
    for text in texts:
        truth = true_spans(text)
        examples += [(_candidates(text, run), truth) for run in token_runs(text)]
    model = SpanModel(np.zeros((len(KINDS), 1 << _FEATURE_BITS)))
    model.weights[:, _bucket("any")] = -1.0
    squares = np.full(model.weights.shape, 1e-6)
    for _ in range(rounds):
        for candidates, truth in examples:
            model.learn(candidates, truth, 0.3, squares)
    return model


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The pattern matches, and the model's spans that touch none of them."""
    base = pattern_spans(text)
    added, at, ends = [], 0, sorted(base)
    for run in token_runs(text):
        for span in model.best(text, run):
            while at < len(ends) and ends[at][1] <= span[0]:
                at += 1
            if not any(s < span[1] and e > span[0] for s, e, _ in ends[at : at + len(KINDS)]):
                added.append(span)
    return base, added


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("by_pattern", pa.bool_())])
_SPAN_TYPE = StructType(
    [
        StructField("start", LongType()),
        StructField("end", LongType()),
        StructField("kind", StringType()),
        StructField("by_pattern", BooleanType()),
    ]
)


def fit_span_model(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_pieces: int = SAMPLE_PIECES,
) -> SpanModel:
    """Train on about ``sample_pieces`` of the :func:`training_pieces` of about ``sample_documents`` documents.

    The pieces come from whole texts. Those of more than ``_PIECE_CHARS`` characters,
    such as encoded files, are left out, which bounds what is collected.
    """
    telling = docs.where(F.col(f"`{text}`").rlike("[0-9@]")).select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))

    def make():
        return lambda texts: [pa.array([training_pieces(t or "") for t in texts], pa.list_(pa.string()))]

    found = map_texts(sampled(telling, sample_documents, "id"), make, [StructField("pieces", ArrayType(StringType()))], [])
    pieces = store(found.select(F.explode("pieces").alias("piece")), "personal_data")
    chosen = sampled(pieces.where(F.char_length("piece") <= _PIECE_CHARS), sample_pieces, "piece")
    return train_span_model(sorted(row.piece for row in chosen.collect()))


def find_personal_data(docs: DataFrame, model: SpanModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``spans``: start, end (exclusive, in characters), kind and whether a pattern found it.

    Spans are sorted by start, then by kind in the order of ``KINDS``. A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def work(texts: list[str | None]) -> list[pa.Array]:
            rows = []
            for value in texts:
                base, added = all_spans(value or "", model)
                spans = [(*s, True) for s in base] + [(*s, False) for s in added]
                spans.sort(key=_order)
                rows.append([dict(zip(("start", "end", "kind", "by_pattern"), s, strict=True)) for s in spans])
            return [pa.array(rows, pa.list_(_SPAN))]

        return work

    return map_texts(docs, make, [StructField("spans", ArrayType(_SPAN_TYPE))], keep, text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in angle brackets.

    Overlapping spans are replaced as one, named for the first. ``n_chars``, where
    present, follows the new text. Null texts stay null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_span_model(docs))

    def make():
        model = shared.value

        def mask(value: str | None) -> str | None:
            if value is None:
                return None
            base, added = all_spans(value, model)
            parts, last = [], 0
            for start, end, kind in sorted(base + added, key=_order):
                if start >= last:
                    parts += [value[last:start], f"<{kind}>"]
                last = max(last, end)
            return "".join([*parts, value[last:]])

        return lambda texts: [pa.array([mask(t) for t in texts], pa.string())]

    masked = map_texts(docs, make, [StructField("text", StringType())], docs.columns)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)
