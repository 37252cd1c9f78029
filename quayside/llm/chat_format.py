"""Chat transcripts as training text with a loss mask, formatted with Spark expressions only.

A conversation becomes one string. A block of turns by one role opens with the role's header and
closes with the end mark; turns that follow each other in the same role share a block, with a break
between them. Marks are made of control strings, which never occur inside a written text because
every ``<|`` in them is escaped. The format can therefore be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, HEADER_END, BREAK, END = "<|role|>", "<|text|>", "<|turn|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings: one more backslash stands between each ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: its id and ``formatted``, the whole transcript.

    Turns are ordered by ``turn`` (NULLs first), ties by role and text. NULL texts are empty, NULL
    roles have an empty name. Repeated rows are turns of their own, rows with a NULL id form one
    conversation, and an empty table gives an empty result. A transcript is a single value, so a
    conversation must fit in a task's memory.
    """
    turns = df.select(
        F.col(conversation).alias("id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("turn"),
    )
    collected = turns.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    marked = F.transform(
        "turns",
        lambda t, i: F.concat(
            F.when(F.get("turns", i - 1)["role"].eqNullSafe(t["role"]), F.lit(BREAK)).otherwise(
                F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(HEADER), escape(t["role"]), F.lit(HEADER_END))
            ),
            escape(t["text"]),
        ),
    )
    return collected.select(F.col("id").alias(conversation), F.concat(F.array_join(marked, ""), F.lit(END)).alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript as an array of ``role`` and ``text``, in order."""
    blocks = F.filter(F.split(formatted, r"<\|role\|>"), lambda block, i: i > 0)

    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>")
        texts = F.split(F.regexp_replace(F.get(parts, F.lit(1)), r"<\|end\|>$", ""), r"<\|turn\|>")
        name = unescape(F.get(parts, F.lit(0)))
        return F.transform(texts, lambda t: F.struct(name.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_spans(formatted: Column) -> Column:
    """The stretches of a transcript that count in training: ``start`` and ``end`` in code points.

    They are the texts of the trained role, without headers, breaks and end marks.
    """
    marks = F.regexp_extract_all(formatted, F.lit(r"<\|[a-z]+\|>"), F.lit(0))
    parts = F.arrays_zip(F.split(formatted, r"<\|[a-z]+\|>").alias("text"), F.concat(F.array(F.lit("")), marks).alias("mark"))
    kind = "array<struct<start:int,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("role"), F.array().cast(kind).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["mark"])
        end = begin + F.length(part["text"])
        is_text = part["mark"].isin(HEADER_END, BREAK) & (state["role"] == TRAINED_ROLE)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(part["mark"] == HEADER, unescape(part["text"])).otherwise(state["role"]).alias("role"),
            F.when(is_text, F.concat(state["spans"], span)).otherwise(state["spans"]).cast(kind).alias("spans"),
        )

    return F.aggregate(parts, start, step, lambda state: state["spans"])


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), ""
    )
