r"""Chat transcripts as training examples, one for each reply of the assistant.

An example holds every turn up to the reply, so the model sees the context it would have had, and
only that reply is trainable. Turns after the last reply come as one more example without a trainable
part, so that the examples hold the whole conversation.

A turn is written as ``<s>[role]``, a line break, its text and ``</s>``. In roles and texts a backslash
follows every ``<``, ``[``, ``]`` and backslash. So a text can hold neither these marks nor those of other
common templates, and taking the backslashes out again gives back the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<s>[", "]\n", "</s>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\]\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\]\\])\\", "$1")


def format_conversations(turns: DataFrame, conversation_col: str = "conv_id", order_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conversation, example, text, loss_start, loss_length, complete)`` for every reply.

    ``example`` is the number of turns it holds. The trainable part is ``loss_length`` characters of
    ``text`` after the first ``loss_start``: the reply as escaped, without its marks. ``complete`` marks
    the example that holds all turns. Null roles and texts are empty, turns of equal order go by role
    and text, a null order comes first, and rows without a conversation id form a conversation.
    """
    turn = F.struct(
        F.col(order_col).alias("position"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(conversation_col).alias("conversation")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(
        F.lit(TURN_START), escape(t["role"]), F.lit(ROLE_END), escape(t["text"]), F.lit(TURN_END)))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda n: (
        (F.element_at("turns", n)["role"] == ASSISTANT) | (n == F.size("turns"))))
    examples = whole.select("conversation", "turns", written.alias("written"), ends.alias("ends")).select(
        "conversation", "turns", "written", F.explode("ends").alias("example"))
    last = F.element_at("turns", F.col("example"))
    return examples.select(
        "conversation", "example", F.concat_ws("", F.slice("written", 1, F.col("example"))).alias("text"),
        F.when(last["role"] == ASSISTANT, F.char_length(escape(last["text"]))).otherwise(0).alias("loss_length"),
        (F.col("example") == F.size("turns")).alias("complete")).select(
        "conversation", "example", "text",
        (F.char_length("text") - len(TURN_END) - F.col("loss_length")).alias("loss_start"),
        "loss_length", "complete")


def trainable_text(example_text: str = "text") -> Column:
    """The reply that an example trains on, as it was before formatting."""
    return unescape(F.substring(F.col(example_text), F.col("loss_start") + 1, F.col("loss_length")))


def parse_turns(example_text: str = "text") -> Column:
    """``array<struct<role, text>>`` of the turns in an example, as they were before formatting."""
    written = F.filter(F.split(example_text, TURN_END), lambda t: t != "")
    body = lambda t: F.instr(t, ROLE_END)
    return F.transform(written, lambda t: F.struct(
        unescape(F.substring(t, F.lit(len(TURN_START) + 1), body(t) - len(TURN_START) - 1)).alias("role"),
        unescape(F.substring(t, body(t) + len(ROLE_END), F.char_length(t))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, to compare with its source.

    Columns: ``conversation``, ``n_turns``, ``turns_sha256`` over role and text of every turn, a line
    break after each; ``loss_chars`` and ``loss_sha256`` of all trainable text in order; and
    ``formatted_chars``, the size of the examples.
    """
    lines = F.concat_ws("", F.transform(parse_turns(), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    read = examples.select(
        "conversation", "example", F.char_length("text").alias("size"), trainable_text().alias("loss"),
        F.when(F.col("complete"), F.struct(F.size(parse_turns()).alias("n"), F.sha2(lines, 256).alias("sha"))).alias("whole"))
    replies = F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda r: r["loss"]))
    return read.groupBy("conversation").agg(
        F.max("whole").alias("whole"), replies.alias("loss"), F.sum("size").alias("formatted_chars")).select(
        "conversation", F.col("whole.n").cast("long").alias("n_turns"), F.col("whole.sha").alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
