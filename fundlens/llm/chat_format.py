"""Chat formatting: conversations as training text with a loss mask, in Spark expressions only.

Adjacent turns of one role are merged into one block of the formatted text:

    <s>[ROLE] user [/ROLE]text</s><s>[ROLE] assistant [/ROLE]text[NEXT]text</s>

``[NEXT]`` stands between merged turns. Control strings inside a text or role,
those of this template and other common instruction markers, are broken up by a
backslash after their first character, and backslashes are doubled. So no text
can end its own turn, and every text can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, ROLE_END, NEXT, END = "<s>[ROLE] ", " [/ROLE]", "[NEXT]", "</s>"

#: Where a string starts that a tokenizer may read as a control token.
_CONTROL = r"([<\[])(?=/?s>|\||</?SYS>>|/?(?:ROLE|NEXT|INST)\])"

#: The role whose texts are learned.
LEARNED_ROLE = "assistant"

#: Turns whose places are worked out in one go. Each step copies the places before
#: it in its stretch, so a long conversation is not taken as one.
_STRETCH = 256


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and its loss mask ``loss_spans``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    stand in order of their number, equal numbers by role and text, a null number
    first. Null roles and texts are empty. Repeated rows are repeated turns, and
    rows with a null conv_id form one conversation. ``loss_spans`` has the start
    (from 0) and length, in characters, of each assistant text in ``formatted``.
    """
    empty = F.lit("")
    ordered = (
        turns.select(
            "conv_id",
            F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")).alias("said"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("said")).alias("turns"))
    )

    def piece(turn: Column, i: Column) -> Column:
        header = F.concat(F.when(i > 0, F.lit(END)).otherwise(empty), F.lit(BEGIN), escape(turn.role), F.lit(ROLE_END))
        merged = (i > 0) & (F.get("turns", i - 1).role == turn.role)
        return F.struct(
            F.when(merged, F.lit(NEXT)).otherwise(header).alias("before"),
            escape(turn.text).alias("text"),
            (turn.role == LEARNED_ROLE).alias("learned"),
        )

    pieces = ordered.select("conv_id", F.transform("turns", piece).alias("pieces"))
    no_spans = F.slice(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("length"))), 1, 0)

    def state(end: Column, spans: Column) -> Column:
        return F.struct(end.alias("end"), spans.alias("spans"))

    def advance(so_far: Column, part: Column) -> Column:
        start, length = so_far.end + part.before, part.text
        here = F.array(F.struct(start.alias("start"), length.alias("length")))
        return state(start + length, F.when(part.learned, F.concat(so_far.spans, here)).otherwise(so_far.spans))

    def advance_stretch(done: Column, stretch: Column) -> Column:
        return F.concat(done, F.array(F.aggregate(stretch, state(F.element_at(done, -1).end, no_spans), advance)))

    sizes = F.transform(
        "pieces",
        lambda p: F.struct(F.char_length(p.before).alias("before"), F.char_length(p.text).alias("text"), p.learned.alias("learned")),
    )
    whole = F.array_join(F.transform("pieces", lambda p: F.concat(p.before, p.text)), "")
    sized = pieces.select("conv_id", F.concat(whole, F.lit(END)).alias("formatted"), sizes.alias("sizes"))
    starts = F.sequence(F.lit(1), F.size("sizes"), F.lit(_STRETCH))
    stretches = _with(F.col("sizes"), lambda all_: F.transform(starts, lambda start: F.slice(all_, start, _STRETCH)))
    done = F.aggregate(stretches, F.array(state(F.lit(0), no_spans)), advance_stretch)
    return sized.select("conv_id", "formatted", F.flatten(F.transform(done, lambda d: d.spans)).alias("loss_spans"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before merging and escaping."""
    inside = F.substring(formatted, F.lit(len(BEGIN) + 1), F.char_length(formatted) - len(BEGIN) - len(END))
    blocks = F.split(inside, r"</s><s>\[ROLE\] ", -1)

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, ROLE_END, 1)
        body = F.substring(block, F.char_length(role) + len(ROLE_END) + 1, F.char_length(block))
        return F.transform(
            F.split(body, r"\[NEXT\]", -1),
            lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns_of))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans.

    Spans are cut from four bytes a character, where each is found without
    reading what stands before it.
    """

    def cut(wide: Column) -> Column:
        return F.transform(
            loss_spans, lambda s: unescape(F.decode(F.substring(wide, 4 * s.start + 1, 4 * s.length), "UTF-32"))
        )

    return F.array_join(_with(F.encode(formatted, "UTF-32"), cut), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and digests."""
    back = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
