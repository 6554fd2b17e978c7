"""Benchmark decontamination: find benchmark passages inside documents.

A benchmark item is cut into windows of consecutive words. A window occurs in a
document only if all its words do, so one necessary word is enough to find it:
its rarest word in the corpus. Documents are searched for these prefix words;
where one stands, the word's offset in the window fixes where the window would
start, the document's ends bound that position, and the words there are compared
with the window.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fundlens.llm.storage import store
from fundlens.llm.texts import alphanumeric_words, aside, map_texts, set_aside, slices, taken_back

#: Words of a window.
WINDOW_WORDS = 13

#: Benchmark text searched for in one pass. A larger benchmark takes several
#: passes over the documents, so what a task holds does not grow with it.
BLOCK_BYTES = 32 * 1024 * 1024

_SPAN_TYPE = StructType([StructField("start", LongType()), StructField("end", LongType())])
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])

Windows = dict[tuple[bytes, ...], list[str]]


def item_windows(items: list[Row], size: int) -> Windows:
    """Every window with the ids of the items it occurs in; a short item is one window."""
    windows: Windows = defaultdict(list)
    for item, text in items:
        words = alphanumeric_words(text)
        for start in range(max(1, len(words) - size + 1) if words else 0):
            found = windows[tuple(words[start : start + size])]
            if item is not None and item not in found:
                found.append(item)
    return dict(windows)


def _word_counts(docs: DataFrame, words: frozenset[bytes], text: str) -> dict[bytes, int]:
    """How often each of ``words`` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total = shared.value, Counter()
        for batch in batches:
            for part in slices(batch):
                for value in part.column(0).to_pylist():
                    total.update(filter(wanted.__contains__, alphanumeric_words(value)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], names=["word", "n"]
        )

    counted = docs.select(F.col(text).alias("text")).dropna().mapInArrow(count, "word binary, n bigint")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def prefix_index(windows: Windows, counts: dict[bytes, int]) -> dict[bytes, list[tuple[int, int]]]:
    """For each prefix word, the (offset, length) of the windows that it stands for."""
    index: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
    for window in windows:
        offset = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
        index[window[offset]].add((offset, len(window)))
    return {word: sorted(places) for word, places in index.items()}


def occurrences(words: list[bytes], index: dict[bytes, list[tuple[int, int]]], windows: Windows):
    """Yield (start, end, items) of every window that occurs in ``words``."""
    for at in [i for i, word in enumerate(words) if word in index]:
        for offset, length in index[words[at]]:
            start = at - offset
            if 0 <= start <= len(words) - length:
                items = windows.get(tuple(words[start : start + length]))
                if items is not None:
                    yield start, start + length, items


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Columns ``keep`` of every document with what it shares with the benchmark.

    ``n_words`` is the document's length, ``n_hit`` the number of its words inside
    an occurring window, ``items`` the sorted ids (as strings) of the items with
    such windows. Null and wordless texts have no words and no hits; items
    without words are found nowhere; an item without an id hits words but is not
    listed. Rows are neither dropped nor merged.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna(
        subset=["text"]
    )
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first().n
    blocks = -(-size // block_bytes) or 1
    found = docs
    for block in range(blocks):
        windows = item_windows(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect(), window_words)
        index = prefix_index(windows, _word_counts(docs, frozenset(w for x in windows for w in x), text))
        shared = docs.sparkSession.sparkContext.broadcast((windows, index))

        def make(shared=shared):
            windows, index = shared.value

            def work(texts: list[str | None]) -> list[pa.Array]:
                lengths, spans, names = [], [], []
                for value in texts:
                    words = alphanumeric_words(value or "")
                    hits = list(occurrences(words, index, windows))
                    lengths.append(len(words))
                    spans.append([{"start": start, "end": end} for start, end in sorted({hit[:2] for hit in hits})])
                    names.append(sorted({item for hit in hits for item in hit[2]}))
                return [
                    pa.array(lengths, pa.int64()),
                    pa.array(spans, pa.list_(_SPAN)),
                    pa.array(names, pa.list_(pa.string())),
                ]

            return work

        fields = [
            StructField("n_words", LongType()),
            StructField(f"__spans{block}", ArrayType(_SPAN_TYPE)),
            StructField(f"__items{block}", ArrayType(StringType())),
        ]
        carried = [f"__{kind}{b}" for b in range(block) for kind in ("spans", "items")]
        found = map_texts(found, make, fields, [*keep, *carried, *([text] if block + 1 < blocks else [])], text)
        if block + 1 < blocks:  # one block in a task's memory at a time
            found = store(found, "benchmark_passages")
    spans = F.array_sort(F.flatten(F.array(*(f"__spans{b}" for b in range(blocks)))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda sum_, span: F.struct(
            (sum_.n + F.greatest(F.lit(0), span.end - F.greatest(sum_.end, span.start))).alias("n"),
            F.greatest(sum_.end, span.end).alias("end"),
        ),
        lambda sum_: sum_.n,
    )
    names = F.array_sort(F.array_distinct(F.flatten(F.array(*(f"__items{b}" for b in range(blocks))))))
    results = {"n_words", "n_hit", "items"}
    return found.select(
        *(F.col(f"`{c}`") for c in keep if c not in results), "n_words", covered.alias("n_hit"), names.alias("items")
    )


def is_contaminated(n_words: Column, n_hit: Column, least_percent: int = 5) -> Column:
    """True where hits make up at least ``least_percent`` of a document's words."""
    return (n_hit > 0) & (100 * n_hit >= least_percent * n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share less than 5% of their words with the benchmark, as they are."""
    own = set_aside(docs)
    found = find_benchmark_passages(own, benchmark, own.columns, text=aside("text"))
    return taken_back(found.where(~is_contaminated(F.col("n_words"), F.col("n_hit"))), docs.columns)
