"""Chat conversations as one text each, with a loss mask, in Spark expressions only.

A message opens with ``<|im_start|>role`` and a line feed and closes with ``<|im_end|>`` and a
line feed. Adjacent turns of one role share a message, divided by ``<|im_next|>``. Texts and
roles can't hold such marks: after a ``<``, and any backslashes that follow it, a ``|`` gets
one more backslash. Reading a text back takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _segments(turns: Column) -> Column:
    """The pieces of the formatted text in order, each with whether it counts for the loss."""
    def piece(text: Column, loss: Column = F.lit(False)) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def one(turn: Column, i: Column) -> Column:
        begins = (i == 0) | (F.get(turns, i - 1)["role"] != turn["role"])
        ends = (i == F.size(turns) - 1) | (F.get(turns, i + 1)["role"] != turn["role"])
        opening = F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        return F.array(piece(F.when(begins, opening).otherwise(NEXT)),
                       piece(escape(turn["text"]), turn["role"] == "assistant"),
                       piece(F.when(ends, END).otherwise("")))

    return F.flatten(F.transform(turns, one))


def format_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """A row for each conversation: its id, ``formatted`` and ``segments``.

    ``segments`` is the formatted text in pieces (text, loss); loss marks what the assistant
    says. Turns are sorted by number, role and text, nulls first; repeated rows are turns of
    their own. Null roles and texts count as empty, and null ids are one conversation.
    A conversation is one value, so its turns have to fit into one.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    return grouped.select(id_col, _segments(F.col("_turns")).alias("segments")).withColumn(
        "formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    def message(text: Column) -> Column:
        head = F.substring_index(text, "\n", 1)
        role = unescape(F.replace(F.replace(head, F.lit(START)), F.lit(LINE), F.lit("\n")))
        body = F.substring(text, F.length(head) + 2, F.length(text))
        return F.transform(F.split(body, r"<\|im_next\|>", -1),
                           lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    messages = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), message))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    conv_id, n_turns, turns_sha256 (of role, line feed, text and line feed of each turn),
    loss_chars and loss_sha256 (of the text under the loss mask) and formatted_chars.
    """
    read = format_conversations(rows).withColumns({"turns": read_turns(F.col("formatted")), "loss": loss_text(F.col("segments"))})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
