from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fundlens.llm.fill_in_middle import fill_in_middle, restore, unit_ends
from tests.llm.made_texts import prose

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def one_by_one(key, text):
    """The expected result, with the units listed one by one."""
    text, units = text or "", UNIT.findall(text or "")
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    draw = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draw[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted(d % (len(units) + 1) for d in draw[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    if draw[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


ODD = ["", None, " ", "\n \t", "a", " a ", "été x  y\n", "no <P> here", "a < P> b", "ends in <", "😀 one two", "x" * 5000, "a " * 40_000]


def test_cuts_where_a_list_of_units_says(spark):
    texts = [*ODD, *(prose(i, 5 + i) + "\n" * (i % 3) for i in range(100)), *ODD]
    rows = [(None if i == 5 else i, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumns({"n": F.lit("own"), "form": F.lit("own")})
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "n", "form", "fim"]
    got = made.withColumn("back", restore(F.col("fim.output"), F.col("fim.form"))).collect()
    assert {r.fim.form for r in got} == {"plain", "psm", "spm"}
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row.fim) == one_by_one(row.doc_id, row.text), row.doc_id
        assert (row.back, row.n, row.form) == (row.text or "", "own", "own")


@pytest.mark.parametrize("text", [*filter(None, ODD), prose(1, 300)])
def test_long_texts_are_matched_in_pieces(text):
    whole = [0, *(m.end() for m in UNIT.finditer(text))]
    assert unit_ends(text).tolist() == unit_ends(text, piece_chars=7).tolist() == whole


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id int, text string")).collect() == []
