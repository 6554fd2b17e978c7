from __future__ import annotations

from collections import Counter
from statistics import mean

from pyspark.sql import functions as F

from fundlens.llm.fingerprints import as_hex, deleted, fingerprint, inserted, likeness
from tests.llm.made_texts import prose


def fingerprints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r.f for r in rows.select("id", fingerprint(F.col("text")).alias("f")).orderBy("id").collect()]


PARTS = [prose(i, 12) for i in range(40)]


def test_only_the_paragraphs_count(spark):
    one, turned, twice, fewer, null, empty = fingerprints(
        spark, ["\n".join(PARTS), "\n\n".join(reversed(PARTS)), "\n".join(PARTS + PARTS[:1]), "\n".join(PARTS[1:]), None, ""]
    )
    assert one == turned
    assert len({tuple(f) for f in (one, twice, fewer, empty)}) == 4
    assert null == empty == [0] * len(one)


def test_lanes_hold_the_sums_of_all_paragraphs(spark):
    """The packed sums equal those of the single paragraphs, counted lane by lane."""
    *single, whole = fingerprints(spark, [*PARTS, "\n".join(PARTS)])

    def lanes(packed):
        return [x >> 21 * i & (1 << 20) - 1 for x in packed for i in range(3)]

    assert lanes(whole) == [sum(column) for column in zip(*map(lanes, single), strict=True)]
    assert set(lanes(single[0])) == {0, 1}


def test_paragraphs_are_put_in_and_taken_out(spark):
    rows = spark.createDataFrame([("\n".join(PARTS), PARTS[3], "\n".join(PARTS[:3] + PARTS[4:]))], "whole string, part string, rest string")
    whole, part, rest = (fingerprint(F.col(c)) for c in ("whole", "part", "rest"))
    row = rows.select(
        (deleted(whole, part) == rest).alias("out"),
        (inserted(rest, part) == whole).alias("put_in"),
        (inserted(deleted(rest, whole), whole) == rest).alias("below_zero"),
    ).first()
    assert tuple(row) == (True, True, True)


def test_more_paragraphs_than_a_lane_counts(spark):
    """Sums wrap within their lane and leave the others alone."""
    many = 2**20 + 5
    rows = spark.range(1).select(
        fingerprint(F.repeat(F.lit("same\n"), many)).alias("long"), fingerprint(F.repeat(F.lit("same\n"), 5)).alias("short")
    )
    assert rows.where("long = short").count() == 1


def test_likeness_follows_the_share_of_common_paragraphs(spark):
    texts, shares = [], []
    for i in range(60):
        kept = i % 5 * 10
        texts.append(("\n".join(prose(1000 * i + j, 9) for j in range(40)), "\n".join(prose(1000 * i + j, 9) for j in range(40 - kept, 80 - kept))))
        one, other = (Counter(t.split("\n")) for t in texts[-1])
        shares.append(2 * (one & other).total() / (one.total() + other.total()))
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "id int, a string, b string")
    near = likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))
    got = [r.near for r in rows.select("id", near.alias("near")).orderBy("id").collect()]
    assert all(0 <= x <= 1 for x in got)
    assert max(abs(x - y) for x, y in zip(got, shares, strict=True)) < 0.35
    for share in set(shares):
        assert abs(mean(x for x, y in zip(got, shares, strict=True) if y == share) - share) < 0.1


def test_likeness_of_equal_and_empty_texts(spark):
    rows = spark.createDataFrame([("a\nb", "b\na"), ("", None), ("a", ""), (None, "a")], "a string, b string")
    a, b = fingerprint(F.col("a")), fingerprint(F.col("b"))
    assert [r.near for r in rows.select(likeness(a, b).alias("near")).collect()] == [1, 1, 0, 0]
    assert rows.select(as_hex(a).alias("x")).where("length(x) != 16 * 43").count() == 0
