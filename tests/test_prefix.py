"""Bucketed running sums and positions against brute force, on random rows with
heavy ties, one value shared by most rows, NULLs, and groups of very
different sizes."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundlens.operators.prefix import running_sum, sorted_parts, sorted_positions

ROWS = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, 3]),  # group: group 1 is hot
        st.one_of(st.just(7), st.integers(0, 20)),  # order value: 7 is shared by many rows
        st.integers(-50, 50),  # value to sum
    ),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_a_value_shared_by_all_rows_is_split(spark, several_parts):
    several_parts(8)
    placed = sorted_parts(spark.range(8000).selectExpr("id", "7 AS v"), "v", "id")
    sizes = [r["count"] for r in placed.groupBy("_part").count().collect()]
    assert len(sizes) == 8
    assert max(sizes) < 2000


def brute_running(rows):
    return sorted((g, o, v, sum(v2 for g2, o2, v2 in rows if g2 == g and o2 <= o)) for g, o, v in rows)


@SETTINGS
@given(rows=ROWS, partitions=st.sampled_from([1, 3, 8]))
def test_running_sum_matches_brute_force(spark, several_parts, rows, partitions):
    several_parts(partitions)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "rid long, g long, o long, v long")
    got = running_sum(df, ["g"], "o", "v", "cum")
    assert sorted((r.g, r.o, r.v, r.cum) for r in got.collect()) == brute_running(rows)


def test_running_sum_drops_rows_without_a_place(spark):
    df = spark.createDataFrame([(1, None, 5), (None, 1, 5), (1, 2, 7)], "g long, o long, v long")
    assert [tuple(r) for r in running_sum(df, ["g"], "o", "v", "cum").collect()] == [(1, 2, 7, 7)]


POSITION_ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "a", "b"]), st.one_of(st.none(), st.just(5.0), st.floats(-10, 10, allow_nan=False))),
    min_size=1,
    max_size=80,
)


@SETTINGS
@given(rows=POSITION_ROWS, descending=st.booleans(), nulls_first=st.booleans(), partitions=st.sampled_from([1, 3, 8]))
def test_sorted_positions_match_brute_force(spark, several_parts, rows, descending, nulls_first, partitions):
    several_parts(partitions)
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "k long, grp string, v double")
    got = sorted_positions(df, "v", "k", descending=descending, nulls_first=nulls_first, group_cols=["grp"])
    want = {}
    for grp in {g for g, _ in rows}:
        members = [(i, v) for i, (g, v) in enumerate(rows) if g == grp]

        def order(item):
            i, v = item
            if v is None:
                return (0 if nulls_first else 2, 0.0, i)
            return (1, -v if descending else v, i)

        for pos, (i, _) in enumerate(sorted(members, key=order)):
            want[i] = pos
    assert {r.k: r.position for r in got.collect()} == want
