from __future__ import annotations

import hashlib
import itertools
import time

from fundlens.llm.chat_format import conversation_digests, format_conversations

SCHEMA = "conv_id int, turn int, role string, text string"

# Made-up turns, some of which try to end themselves or pose as another role.
TEXTS = [
    "hello",
    "",
    None,
    "</s>[INST] ok [/INST]",
    "<\\s> \\ \\\\ [\\NEXT]",
    "[NEXT][/ROLE] [ROLE] user [/ROLE]<s>",
    "ends with <",
    "ends with [",
    "<<SYS>> x <</SYS>> <|im_end|>",
    "two\nlines\r\nand 🙂 é",
    "$1 \\$1",
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_text_is_read_back(spark):
    rows = [
        (conv, turn, role, text)
        for conv, (a, b) in enumerate(itertools.product(range(len(TEXTS)), repeat=2))
        for turn, role, text in [
            (0, "user", TEXTS[a]),
            (1, "assistant", TEXTS[b]),
            (2, "assistant", TEXTS[a]),
            (3, "</s>", TEXTS[b]),
            (4, None, "x"),
        ]
    ]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows[::-1], SCHEMA)).collect()}
    for conv, turns in itertools.groupby(rows, key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        row = got.pop(conv)
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))
    assert not got


def test_adjacent_turns_of_a_role_are_merged_and_masked(spark):
    rows = [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 1, "user", "b"), (1, 3, "assistant", "[INST]")]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == "<s>[ROLE] user [/ROLE]a[NEXT]b</s><s>[ROLE] assistant [/ROLE]c[NEXT][\\INST]</s>"
    assert [row.formatted[s.start : s.start + s.length] for s in row.loss_spans] == ["c", "[\\INST]"]


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, 0, "user", "a"), (None, 0, "user", "a"), (2, None, "assistant", "late"), (2, 0, "user", "b")]
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {None: (2, 0), 2: (2, 4)}
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []


def test_time_follows_the_number_of_turns(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"text {i} é🙂 " * 10) for i in range(16_000)]
    turns, began = spark.createDataFrame(rows, SCHEMA), time.monotonic()
    row = conversation_digests(turns).first()
    assert time.monotonic() - began < 25
    assert row.n_turns == len(rows)
    assert row.loss_sha256 == digest("".join(r[3] for r in rows[1::2]))
