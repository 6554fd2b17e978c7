from __future__ import annotations

import numpy as np
import pytest

from fundlens.llm import shingles
from tests.llm.made_texts import prose


@pytest.mark.parametrize("beginnings", [(), (2, 5)])
@pytest.mark.parametrize("text", [prose(3, 400), "x" * 500, " " * 500, "a " + "b" * 300 + " c", "b" * 300 + " "])
def test_hashes_do_not_depend_on_where_a_text_is_cut(monkeypatch, text, beginnings):
    raw = np.frombuffer(text.encode(), np.uint8)
    whole = shingles.word_hashes(raw, *beginnings)
    monkeypatch.setattr(shingles, "_PIECE", 64)
    assert np.array_equal(shingles.word_hashes(raw, *beginnings), whole)
    assert whole.shape[-1] == len(text.split())
