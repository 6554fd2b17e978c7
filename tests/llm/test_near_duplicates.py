from __future__ import annotations

import random

import pytest

from fundlens.llm.components import connected_components
from fundlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.made_texts import edited, prose


def shingles_of(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size):
    sets = [shingles_of(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    least = {}
    for (key, _), g in zip(rows, group, strict=True):
        least[g] = min(key, least.get(g, key))
    return {key: (len(s), least[g]) for (key, _), s, g in zip(rows, sets, group, strict=True)}


def corpus():
    rng = random.Random(5)
    texts = [prose(i, rng.choice((3, 30, 120))) for i in range(60)]
    origin = prose(900, 150)
    # A family so loose that many of its members are linked only through others.
    texts += [edited(origin, 1000 + i, rng.randrange(0, 16)) for i in range(80)]
    texts += [texts[0].upper(), texts[0], "one", "ONE", "one two", "", None, " \n", prose(77, 20_000)]
    texts.append(edited(texts[-1], 3, 500))
    keys = rng.sample(range(10_000), len(texts))
    return list(zip(keys, texts, strict=True))


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, size):
    rows = corpus()
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


@pytest.mark.parametrize("size", [2, 5])
def test_letters_of_one_form_around_the_threshold(spark, size):
    form = prose(1, 130)
    rows = [(i, f"{form} {prose(100 + i, 4 + i % 37)}") for i in range(150)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=size).collect()
    want = brute_force(rows, size)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert 1 < len({group for _, group in want.values()}) < len(rows)


def test_one_row_of_each_group_stays(spark):
    text = prose(1, 50)
    rows = [(3, text, "x"), (1, text, "y"), (1, text, "y"), (2, prose(2, 50), None), (None, None, "z"), (None, text, "n"), (4, "", "e")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, kept string"))
    assert kept.columns == ["doc_id", "text", "kept"]
    assert sorted(r.kept or "" for r in kept.collect()) == ["", "e", "n", "y", "z"]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_near_duplicates(empty).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    edges = [*chain, *((7, i) for i in range(8, 40)), (5, 5), (50, 51), (51, 50), (50, 51)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 40)}, 50: 50, 51: 50}
    assert got == want
