"""Chat conversations as training text, written with Spark expressions only.

A conversation's turns are collected, put in order and joined; neighbouring turns of one role share a block. All control
strings begin with ``<|``, and texts can't hold that: ``<|`` in a text becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on,
which can be undone. So a text can't end its turn or start another, and the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings: before a block's role, between turns of a block, after a block, and for a line break in a role.
START, NEXT, END, BREAK = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|im_line|>"


def escape(text: Column) -> Column:
    """The text without ``<|``; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that escape() was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row for each conversation: its id, formatted, and parts.

    formatted is the training text. parts is the same text in pieces (text, trained); the loss counts where trained is true,
    which is in the texts of trained_role and in nothing between them. Turns come in the order of turn_col, those
    without a number last; of equal numbers, the order is that of role and text. Repeated rows are turns of their own. A
    null role or text counts as empty; turns with a null id form one conversation. Other columns are left out, and an empty
    table gives an empty one. A conversation becomes one value, so it has to fit in one (2 GB).
    """
    role = F.replace(escape(F.col(role_col)), F.lit("\n"), F.lit(BREAK))
    turn = F.struct(
        F.col(turn_col).isNull().alias("last"), F.col(turn_col).alias("turn"), role.alias("role"), escape(F.col(text_col)).alias("text")
    )
    chats = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(turn: Column, at: Column) -> Column:
        """What stands before the turn's text, the text, and what stands behind it."""
        follows = (at > 0) & (F.get("turns", at - 1)["role"] == turn["role"])
        goes_on = F.coalesce(F.get("turns", at + 1)["role"] == turn["role"], F.lit(False))
        before = F.when(follows, F.lit(NEXT)).otherwise(F.concat(F.lit(START), turn["role"], F.lit("\n")))
        after = F.when(goes_on, F.lit("")).otherwise(F.lit(END))
        trained = turn["role"] == F.lit(trained_role)
        return F.array(*[F.struct(t.alias("text"), s.alias("trained")) for t, s in ((before, F.lit(False)), (turn["text"], trained), (after, F.lit(False)))])

    chats = chats.select(F.col("conv_id").alias(conv_col), F.flatten(F.transform("turns", pieces)).alias("parts"))
    return chats.select(conv_col, F.array_join("parts.text", "").alias("formatted"), F.filter("parts", lambda p: p["text"] != "").alias("parts"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""

    def block_turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.substring(block, F.length(role) + 2, F.length(block)), r"\Q" + NEXT + r"\E")
        role = unescape(F.replace(F.substring(role, F.lit(len(START) + 1), F.length(role)), F.lit(BREAK), F.lit("\n")))
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"\Q" + END + r"\E")
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block_turns))


def trained_text(parts: Column) -> Column:
    """All text that the loss counts, as it was before the conversation was formatted."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["trained"]), lambda p: unescape(p["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of what can be read back from the formatted conversations, to compare with their source."""
    chats = format_chats(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("parts")).alias("trained"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
