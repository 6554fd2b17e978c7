"""Running a batch function over a text column, beside the columns that go along."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Texts are handed over in slices of about this many bytes, so that a run of
#: very long texts does not multiply in memory.
SLICE_BYTES = 2 * 1024 * 1024

_TEXT = "__text"

_ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def alphanumeric(text: str) -> bytes:
    """UTF-8 with A-Z in lower case and a space for each ASCII character that is no letter or digit."""
    return text.encode().translate(_ALPHANUMERIC)


def alphanumeric_words(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters, as UTF-8."""
    return alphanumeric(text).split()


def spaced_words(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, as UTF-8."""
    return text.encode().lower().split()


def slices(batch: pa.RecordBatch, text_column: int = -1) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows with about ``SLICE_BYTES`` of text each."""
    size = batch.columns[text_column].nbytes
    step = max(1, batch.num_rows * SLICE_BYTES // max(size, SLICE_BYTES))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def aside(column: str) -> str:
    """A private name for a column that the user's table may hold."""
    return f"__own_{column}"


def set_aside(df: DataFrame) -> DataFrame:
    """``df`` with all columns under private names, out of the way of what is worked out beside them."""
    return df.select(*(F.col(f"`{c}`").alias(aside(c)) for c in df.columns))


def taken_back(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``columns`` under their own names again, and nothing else."""
    return df.select(*(F.col(f"`{aside(c)}`").alias(c) for c in columns))


def map_texts(
    df: DataFrame,
    make: Callable[[], Callable[[list[str | None]], Sequence[pa.Array]]],
    fields: Sequence[StructField],
    keep: Iterable[str],
    text: str = "text",
) -> DataFrame:
    """Columns ``keep`` of ``df`` beside ``fields`` worked out from the text of each row.

    ``make`` runs once per task and returns the function from a list of texts to
    one Arrow array per field. A kept column whose name is among ``fields`` gives
    way to the new one. Rows keep their order within a partition.
    """
    new = {f.name for f in fields}
    kept = [c for c in dict.fromkeys(keep) if c not in new]
    names = [*kept, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, at):
                columns = work(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *columns], names=names)

    # A text that is kept anyway is not handed over twice.
    own = dict(df.dtypes)[text] == "string" and text in kept
    at = kept.index(text) if own else len(kept)
    extra = [] if own else [F.col(f"`{text}`").cast("string").alias(_TEXT)]
    source = df.select(*(F.col(f"`{c}`") for c in kept), *extra)
    return source.mapInArrow(run, StructType([*(source.schema[c] for c in kept), *fields]))
