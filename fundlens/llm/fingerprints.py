"""Document fingerprints that add up: a hash of the multiset of a text's paragraphs.

Each paragraph is hashed to a wide vector of zeros and ones, and a fingerprint is the
sum of its paragraphs' vectors, lane by lane, modulo a power of two. So

* texts of the same paragraphs have the same fingerprint, in whatever order;
* a paragraph is put in or taken out by adding or subtracting its own fingerprint,
  without the rest of the text;
* the distance of two fingerprints estimates how many paragraphs the texts do not share.

Everything is a column expression. It guards against chance, not against someone who
looks for texts with equal sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Paragraphs end at a line break or at the end of a sentence, so that the many texts
#: of one line can be compared in parts too.
PARAGRAPH_END = r"\n|(?<=[.!?])[ \t]"

#: Lanes are 20 bits wide. A long holds three, each below a spare bit that takes its carry.
_LANE_BITS = 20
_PER_LONG = 3
_ONES = sum(1 << (_LANE_BITS + 1) * i for i in range(_PER_LONG))
_ONE_LANE = (1 << _LANE_BITS) - 1
_LANES = _ONES * _ONE_LANE
_SPARE = _ONES << _LANE_BITS

#: Independent hashes of a paragraph. Each of their 63 bits feeds a lane of its own.
HASHES = 2


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sum_bits(hashes: Column) -> Column:
    """How many of ``hashes`` have each bit set, packed: 21 longs for 63 bits."""

    def lanes(shift: Column) -> Column:
        def add(total: Column, value: Column) -> Column:
            return (total + F.call_function("shiftrightunsigned", value, shift).bitwiseAND(_ONES)).bitwiseAND(_LANES)

        return F.aggregate(hashes, F.lit(0).cast("long"), add)

    return F.transform(F.sequence(F.lit(0), F.lit(_LANE_BITS)), lanes)


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text, without what parts them; none for a null or empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), "")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array with the number of its paragraphs, then the packed lanes.

    A null text has that of an empty one, all zeros.
    """

    def vectors(parts: Column, seed: int) -> Column:
        return _let(F.transform(parts, lambda part: F.xxhash64(F.lit(seed), part)), _sum_bits)

    def summed(parts: Column) -> Column:
        number = F.size(parts).cast("long").bitwiseAND(_ONE_LANE)
        return F.concat(F.array(number), *(vectors(parts, seed) for seed in range(HASHES)))

    return _let(paragraphs(text), summed)


def inserted(whole: Column, part: Column) -> Column:
    """The fingerprint of a text after the paragraphs behind ``part`` have been put in."""
    return F.zip_with(whole, part, lambda a, b: (a + b).bitwiseAND(_LANES))


def deleted(whole: Column, part: Column) -> Column:
    """The fingerprint of a text after the paragraphs behind ``part`` have been taken out."""
    return F.zip_with(whole, part, lambda a, b: (a.bitwiseOR(_SPARE) - b).bitwiseAND(_LANES))


def likeness(one: Column, other: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 (no common paragraph) to 1 (the same ones).

    Estimates twice the common paragraphs over all paragraphs of both, to within about
    0.1; paragraphs that repeat weigh by their squared number. 1 exactly if the
    fingerprints are equal.
    """

    def signed(packed: Column) -> Column:
        """A paragraph adds 1 or -1 to each lane: lanes of unlike texts cancel out on average."""
        lanes = F.flatten(
            F.transform(
                F.slice(packed, 2, 21 * HASHES),
                lambda x: F.array(*(F.shiftright(x, (_LANE_BITS + 1) * i).bitwiseAND(_ONE_LANE) for i in range(_PER_LONG))),
            )
        )
        return F.transform(lanes, lambda lane: (2 * lane - packed[0]).cast("double"))

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    def compare(pair: Column) -> Column:
        a, b = pair.a, pair.b
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * product(a, b) / (product(a, a) + product(b, b))))

    return F.when(one == other, 1.0).otherwise(
        F.coalesce(_let(F.struct(signed(one).alias("a"), signed(other).alias("b")), compare), F.lit(0.0))
    )


def as_hex(packed: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
