"""Fill-in-the-middle: texts cut in three and put in another order, to teach a model to fill gaps.

A text is a run of units, each a word with the white space before it. One match of a
repeated group over the whole text keeps the end of every repetition, so the number of
units and both cuts are read from the match. Where to cut and which form to take
follow from a hash of the document's key, so a rerun gives the same output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: A longer text is matched in pieces of about this many characters, each ending
#: where a unit does: what a match remembers grows with the number of units.
PIECE_CHARS = 1_000_000

_SPACE = r"\x20\x09-\x0D"
_UNITS = regex.compile(rf"([{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++)*")
_UNIT_END = regex.compile(rf"(?<=[^{_SPACE}])(?=[{_SPACE}])")

_CUTS = StructType([StructField(name, LongType()) for name in ("n", "first", "second")])


def unit_ends(text: str, piece_chars: int = PIECE_CHARS) -> np.ndarray:
    """Where the units of ``text`` end, in characters, after a leading 0."""
    ends, start = [np.zeros(1, np.int64)], 0
    while start < len(text):
        border = _UNIT_END.search(text, start + piece_chars) if len(text) - start > piece_chars else None
        stop = border.start() if border else len(text)
        ends.append(np.array(_UNITS.fullmatch(text, start, stop).ends(1), np.int64))
        start = stop
    return np.concatenate(ends)


@F.arrow_udf(_CUTS)
def _cuts(texts: pa.Array, draws: pa.Array, more_draws: pa.Array) -> pa.Array:
    found = []
    for text, *drawn in zip(texts, draws, more_draws, strict=True):
        ends = unit_ends(text.as_py())
        first, second = sorted(ends[draw.as_py() % len(ends)] for draw in drawn)
        found.append((len(ends) - 1, first, second))
    columns = np.array(found, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], names=_CUTS.names)


def fill_in_middle(
    docs: DataFrame,
    into: str = "fim",
    text: str = "text",
    key: str = "doc_id",
    seed: int = 42,
    percent: int = 50,
    suffix_first_percent: int = 80,
) -> DataFrame:
    """``docs`` with a column ``into``: a struct of ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``percent`` of the texts are cut; of those, ``suffix_first_percent`` take the
    form ``spm`` (``<S>`` suffix ``<P>`` prefix ``<M>`` middle) and the others ``psm``
    (``<P>`` prefix ``<S>`` suffix ``<M>`` middle). The rest are ``plain``: the text as
    it is, and no lengths. So are empty texts and those that hold one of the three
    markers. ``n`` counts the units. A null text is empty; a null key draws like an
    empty one; repeated rows give equal results. A column of ``docs`` named ``into`` is
    replaced, all others stay.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    cut = F.col("__cuts")
    prefix = F.substring(whole, F.lit(1), cut.first)
    middle = F.substring(whole, cut.first + 1, cut.second - cut.first)
    suffix = F.substring(whole, cut.second + 1, F.char_length(whole))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (
        F.when((whole == "") | marked | (draw[2] % 100 >= percent), "plain")
        .when(draw[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    output = (
        F.when(F.col("__form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("__form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(whole)
    )
    is_cut = F.col("__form") != "plain"
    result = F.struct(
        cut.n.alias("n"),
        F.col("__form").alias("form"),
        F.when(is_cut, cut.first).alias("prefix_chars"),
        F.when(is_cut, cut.second - cut.first).alias("middle_chars"),
        output.alias("output"),
    )
    drawn = docs.withColumns({"__cuts": _cuts(whole, draw[0], draw[1]), "__form": form})
    return drawn.withColumn(into, result).drop("__cuts", "__form")


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from. Texts with markers stay plain, so each marker stands once."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
