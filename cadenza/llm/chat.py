"""Formats conversations for training, and proves that the text reads back as it was.

A conversation becomes one string in an instruction template:

    <<SYS>>\\n text \\n<</SYS>>\\n\\n    a system turn
    [INST] text [/INST]              a user turn
    text</s>                         an assistant turn
    [ROLE]name[/ROLE]text[/TURN]     a turn of any other role

A text that itself holds such control strings could end a turn early. So every
rendered conversation is parsed again with the template's grammar and compared
with its source. Where they differ, the texts are escaped, one backslash after the
first character of each control string, and rendered anew. The parser takes one
backslash off each escaped control string, so any text comes back unchanged.

All of this is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"/?s>|</?SYS>>|/?INST\]|/?ROLE\]|/TURN\]"
_TO_ESCAPE = rf"([<\[])(\\*)(?={_CONTROL})"
_ESCAPED = rf"([<\[])\\(\\*)(?={_CONTROL})"
_TURN = (
    r"(?s)<<SYS>>\n.*?\n<</SYS>>\n\n"
    r"|\[INST\] .*? \[/INST\]"
    r"|\[ROLE\].*?\[/ROLE\].*?\[/TURN\]"
    r"|.*?</s>"
)
#: Text before and after a turn, by role.
_MARKS = {"system": ("<<SYS>>\n", "\n<</SYS>>\n\n"), "user": ("[INST] ", " [/INST]"), "assistant": ("", "</s>")}


def escape(text: Column) -> Column:
    """Mark control strings inside a text as plain text."""
    return F.regexp_replace(text, _TO_ESCAPE, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _prefix(role: Column) -> Column:
    out = F.concat(F.lit("[ROLE]"), escape(role), F.lit("[/ROLE]"))
    for name, (before, _) in _MARKS.items():
        out = F.when(role == name, before).otherwise(out)
    return out


def _suffix(role: Column) -> Column:
    out = F.lit("[/TURN]")
    for name, (_, after) in _MARKS.items():
        out = F.when(role == name, after).otherwise(out)
    return out


def _render(turns: Column) -> Column:
    """Each turn's text within its role's marks."""
    return F.transform(turns, lambda t: F.concat(_prefix(t["role"]), t["text"], _suffix(t["role"])))


def _inner(turn: Column, before: str, after: str) -> Column:
    return F.substring(turn, F.lit(len(before) + 1), F.length(turn) - len(before) - len(after))


def _parse_turn(turn: Column) -> Column:
    close = F.instr(turn, "[/ROLE]")
    role = F.substring(turn, F.lit(7), close - 7)
    text = F.substring(turn, close + 7, F.length(turn) - close - 6 - len("[/TURN]"))
    out = F.struct(F.lit("assistant").alias("role"), _inner(turn, *_MARKS["assistant"]).alias("text"))
    out = F.when(turn.startswith("[ROLE]"), F.struct(role.alias("role"), text.alias("text"))).otherwise(out)
    for name in ("user", "system"):
        own = F.struct(F.lit(name).alias("role"), _inner(turn, *_MARKS[name]).alias("text"))
        out = F.when(turn.startswith(_MARKS[name][0]), own).otherwise(out)
    return out


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    raw = F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), _parse_turn)
    return F.transform(
        raw, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text"))
    )


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format columns conv_id, turn, role and text; returns one row per conversation:

    conv_id, formatted, loss_spans (start and end, in characters, of each assistant
    turn's text within ``formatted``), escaped, and exact (whether ``formatted``
    parses to the source turns).

    Turns are ordered by turn number; null numbers come first, and equal ones are ordered by role and
    text. A null role or text is read as empty. Repeated rows are turns of their
    own, null conversation ids form one conversation, and further columns are not
    read. One conversation is one string, so it has to fit into memory.
    """
    turn = F.struct(
        "turn",
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    escaped = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), escape(t["text"]).alias("text")))
    plain = grouped.select("conv_id", source.alias("turns"), _render(source).alias("plain"), _render(escaped).alias("safe"))
    checked = plain.withColumn("escaped", ~_same(parse(F.array_join("plain", "")), F.col("turns")))
    chosen = checked.select(
        "conv_id", "turns", "escaped", F.when(F.col("escaped"), F.col("safe")).otherwise(F.col("plain")).alias("parts")
    )
    formatted = F.array_join("parts", "")
    return chosen.select(
        "conv_id",
        formatted.alias("formatted"),
        _loss_spans(F.col("turns"), F.col("parts")).alias("loss_spans"),
        "escaped",
        _same(parse(formatted), F.col("turns")).alias("exact"),
    )


def _same(parsed: Column, turns: Column) -> Column:
    return F.to_json(parsed) == F.to_json(turns)


def _loss_spans(turns: Column, parts: Column) -> Column:
    """Start and end of the text in each assistant part."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    before, after = (len(x) for x in _MARKS["assistant"])

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part["parts"])
        span = F.struct((state["at"] + before).alias("start"), (end - after).alias("end"))
        spans = F.when(part["turns"]["role"] == "assistant", F.array_append(state["spans"], span))
        return F.struct(end.alias("at"), spans.otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(F.arrays_zip(turns.alias("turns"), parts.alias("parts")), start, step, lambda s: s["spans"])


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, read from the formatted string and unescaped."""
    texts = F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
    return F.array_join(texts, "")
