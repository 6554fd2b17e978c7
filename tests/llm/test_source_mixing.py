from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundlens.llm.source_mixing import capped_targets, cheapest_flow, mix_sources, word_count


def test_targets_share_by_weight_up_to_the_cap():
    assert capped_targets({"a": 400, "b": 400}) == pytest.approx({"a": 800 * 5 / 7, "b": 800 * 2 / 7})
    # "a" may take 3 x 10; the rest goes to "b" and null by 2 to 1.
    assert capped_targets({"a": 10, "b": 400, None: 590}) == pytest.approx({"a": 30, "b": 970 * 2 / 3, None: 970 / 3})
    assert capped_targets({"b": 0, "a": 0}) == {"a": 0, "b": 0}
    assert capped_targets({}) == {}


def test_flow_moves_shared_documents_to_where_they_are_needed():
    # The shared pattern could serve both; only it can save the second source from repetition.
    sent = cheapest_flow([(100, (0,)), (100, (0, 1))], [100, 100])
    assert sent == [{0: 100}, {0: 0, 1: 100}]
    sent = cheapest_flow([(10, (0,)), (10, (0, 1))], [35, 15])
    used = [sum(s.values()) for s in sent]
    assert sum(used) == 50 and max(used) <= 30 and sorted(used) == [20, 30]
    assert sum(s.get(1, 0) for s in sent) == 15


ROWS = [(i, "w " * (i % 37), f"s{i % 3}" if i % 5 else None) for i in range(600)]


def test_mix_meets_every_target_without_too_much_repetition(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    mix = mix_sources(docs, word_count("text"), F.array("source"), slices=8).toPandas()
    assert len(mix) == len(ROWS) and (mix["size"] == mix["doc_id"] % 37).all()
    assert (mix["taken"] <= 3 * mix["size"]).all() and (mix["taken"] >= 0).all()
    for _, own in mix.groupby("source", dropna=False):
        assert own["source_size"].iloc[0] == own["size"].sum()
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1
        assert (own["taken"] % own["size"].clip(lower=1) != 0).sum() <= 1  # one document is cut to fit
    again = mix_sources(docs.repartition(5), word_count("text"), F.array("source"), slices=8).toPandas()
    assert mix.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()


def test_odd_rows(spark):
    schema = "doc_id long, text string, sources array<string>"
    rows = [(1, None, ["a"]), (2, "x y", None), (3, "x y", []), (None, "z", ["a", "b"]), (4, "q", ["b"]), (4, "q", ["b"])]
    mix = mix_sources(spark.createDataFrame(rows, schema), word_count("text"), F.col("sources")).collect()
    assert len(mix) == len(rows)
    assert all(0 <= r.taken <= 3 * r.size for r in mix)
    twins = [r.taken for r in mix if r.doc_id == 4]
    assert twins[0] == twins[1]
    assert mix_sources(spark.createDataFrame([], schema), word_count("text"), F.col("sources")).collect() == []
