"""Mixing sources to target weights as a min-cost flow.

A document may belong to several sources. Documents with the same membership
pattern are interchangeable to the solver, so it sees only the words of each
pattern. Each pattern offers its words once per repetition, at a cost that rises
with every repetition, and each source demands its quota. The cheapest flow
fills the quotas with as little repetition as possible. Back in Spark, a
seeded order of the documents turns each pattern's flow into whole documents.

The solver's input is bounded by the number of patterns and sources; documents
never leave the executors.
"""

from __future__ import annotations

import json
from collections import deque
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.storage import store

#: Weights given to the sources in order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)

#: The most often that a mix takes one document.
MOST_REPEATS = 3

#: Slices of the seeded order within a pattern; only the slice where the flow ends is ordered by document.
SLICES = 4096


def capped_targets(
    sizes: dict[str | None, int], weights: tuple[int, ...] = SOURCE_WEIGHTS, most_repeats: int = MOST_REPEATS
) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code-point order, null last, take the weights in turn and share
    the total size. No target passes ``most_repeats`` times its source's size;
    what is above that goes to the other sources by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets: dict[str | None, Fraction] = {}
    free, left = list(order), Fraction(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        full = [s for s in free if share * weight[s] > most_repeats * sizes[s]]
        for s in full or free:
            targets[s] = Fraction(most_repeats * sizes[s]) if full else share * weight[s]
            left -= targets[s]
        free = [s for s in free if s not in full] if full else []
    return {s: float(t) for s, t in targets.items()}


def cheapest_flow(
    patterns: list[tuple[int, tuple[int, ...]]], quotas: list[int], most_repeats: int = MOST_REPEATS
) -> list[dict[int, int]]:
    """Words that each pattern sends to each source.

    ``patterns`` has a size in words and the sources it belongs to. Repetition r
    of a pattern's words costs r a word, so a flow of least cost repeats as
    little as it can. Paths are added cheapest first: an augmenting path search
    at each cost level, reversing earlier choices where that frees capacity.
    """
    sent: list[dict[int, int]] = [dict.fromkeys(sources, 0) for _, sources in patterns]
    used, need = [0] * len(patterns), list(quotas)
    members: list[list[int]] = [[p for p, (_, own) in enumerate(patterns) if s in own] for s in range(len(quotas))]
    for repeat in range(1, most_repeats + 1):
        while True:
            # From patterns with room at this repetition, over sources, back over patterns whose flow can move.
            room = [p for p, (size, _) in enumerate(patterns) if used[p] < repeat * size]
            came: dict[tuple[str, int], tuple[str, int] | None] = {("p", p): None for p in room}
            queue, goal = deque(came), None
            while queue and goal is None:
                kind, at = node = queue.popleft()
                steps = (
                    [("s", s) for s in patterns[at][1]] if kind == "p" else [("p", p) for p in members[at] if sent[p][at]]
                )
                for step in steps:
                    if step not in came:
                        came[step] = node
                        queue.append(step)
                        if step[0] == "s" and need[step[1]]:
                            goal = step
                            break
            if goal is None:
                break
            path = [goal]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            first = path[0][1]
            amount = min(need[goal[1]], repeat * patterns[first][0] - used[first])
            for (kind, a), (_, b) in zip(path, path[1:], strict=False):
                if kind == "s":
                    amount = min(amount, sent[b][a])
            for (kind, a), (_, b) in zip(path, path[1:], strict=False):
                if kind == "p":
                    sent[a][b] += amount
                else:
                    sent[b][a] -= amount
            used[first] += amount
            need[goal[1]] -= amount
    return sent


def word_count(text: str) -> Column:
    """Words between ASCII white space in the column ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def mix_sources(
    docs: DataFrame,
    size: Column,
    sources: Column,
    key: str = "doc_id",
    weights: tuple[int, ...] = SOURCE_WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    seed: int = 0,
    slices: int = SLICES,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` is a document's words and ``sources`` the array of sources it
    belongs to; a null or empty array means the null source. A document counts
    towards the size of its first source, whose size and target it carries.
    ``taken`` is the number of words that the mix takes from it, repetitions
    included: a multiple of its size, except for the one document of a pattern
    where the flow ends, which is cut to fit. The choice depends on the seed and
    ``key`` alone. Rows that repeat a key are taken alike. Empty documents are
    taken with 0 words.
    """
    results = {"size", "source_size", "target", "taken"}
    listed = F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>"))))
    work = docs.select(
        *(F.col(f"`{c}`") for c in docs.columns if c not in results),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.to_json(F.when(F.size(listed) > 0, listed).otherwise(F.array(F.lit(None).cast("string")))).alias("__pattern"),
        F.xxhash64(F.lit(seed), F.col(f"`{key}`")).alias("__place"),
    )
    sizes = store(work.select("__pattern", "__place", "size"), "source_mixing")
    taken = _taken_by_pattern(sizes, weights, most_repeats, slices)
    schema = (
        "__pattern string, source_size long, target double, __repeats long, __cut long, __cut_words long, __cut_size long"
    )
    mix = work.join(F.broadcast(docs.sparkSession.createDataFrame(taken, schema)), "__pattern", "left")
    more = (
        F.when(F.col("__place") < F.col("__cut"), F.col("size"))
        .when(F.col("__place") == F.col("__cut"), F.expr("size * __cut_words div __cut_size"))
        .otherwise(0)
    )
    return mix.withColumn("taken", F.col("size") * F.col("__repeats") + more).select(
        *(F.col(f"`{c}`") for c in docs.columns if c not in results), "size", "source_size", "target", "taken"
    )


def _taken_by_pattern(sizes: DataFrame, weights: tuple[int, ...], most_repeats: int, slices: int) -> list[tuple]:
    """For each pattern, how often all its documents are taken and where the next repetition ends."""
    # The high bits of the place split a pattern's order into slices whose sums are cheap to add up.
    sliced = sizes.withColumn("__slice", F.floor(F.col("__place") / F.lit(2.0**64 / slices)).cast("int"))
    per_slice = store(sliced.groupBy("__pattern", "__slice").agg(F.sum("size").alias("words")), "mixing_slices")
    words = {r["__pattern"]: r.n for r in per_slice.groupBy("__pattern").agg(F.sum("words").alias("n")).collect()}
    patterns = sorted(words)
    members = {p: json.loads(p) for p in patterns}
    per_source: dict[str | None, int] = {}
    for p in patterns:
        per_source[members[p][0]] = per_source.get(members[p][0], 0) + words[p]
        for source in members[p][1:]:
            per_source.setdefault(source, 0)
    targets = capped_targets(per_source, weights, most_repeats)
    names = list(targets)
    flow = cheapest_flow(
        [(words[p], tuple(names.index(s) for s in members[p])) for p in patterns],
        [round(targets[s]) for s in names],
        most_repeats,
    )
    repeats, rest = {}, {}
    for p, sent in zip(patterns, flow, strict=True):
        repeats[p], rest[p] = divmod(sum(sent.values()), words[p]) if words[p] else (0, 0)

    spark = sizes.sparkSession
    ends = F.broadcast(spark.createDataFrame([(p, n) for p, n in rest.items() if n], "__pattern string, rest long"))

    def crossing(df: DataFrame, unit: str, already: str) -> DataFrame:
        """The unit of each pattern's order within which the running sum reaches ``rest``."""
        order = Window.partitionBy("__pattern").orderBy(unit).rowsBetween(Window.unboundedPreceding, -1)
        before = F.col(already) + F.coalesce(F.sum("words").over(order), F.lit(0))
        return df.withColumn("before", before).where("before < rest AND before + words >= rest")

    last_slice = crossing(per_slice.join(ends, "__pattern").withColumn("none", F.lit(0)), "__slice", "none")
    last_slice = F.broadcast(last_slice.select("__pattern", "__slice", "rest", F.col("before").alias("skipped")))
    places = sliced.join(last_slice, ["__pattern", "__slice"]).groupBy("__pattern", "__place", "rest", "skipped")
    cuts = crossing(places.agg(F.sum("size").alias("words")), "__place", "skipped")
    cut = {r["__pattern"]: (r["__place"], r.rest - r.before, r.words) for r in cuts.collect()}
    return [
        (p, per_source[members[p][0]], targets[members[p][0]], repeats[p], *cut.get(p, (None, None, None))) for p in patterns
    ]
