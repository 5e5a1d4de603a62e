"""Format conversations as single training texts with a loss mask, and read them back.

A conversation becomes a run of messages::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Adjacent turns of one role share a message.  Inside roles and texts a backslash
goes before each backslash and before the ``|`` of each ``<|``, so no text can
hold a control string, and reading back restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\|(?<=<)\|)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _role(text: Column) -> Column:
    """A role ends at the first line break, so its own line breaks are escaped too."""
    return F.regexp_replace(escape(text), "(\n)", r"\\$1")


def format_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    Turns are in order of their number, null last; turns of equal number are in
    order of role and text, and repeated rows are all kept.  A null role or text
    is empty.  ``loss_spans`` bounds each assistant text in ``formatted`` as
    written there (escaped), in characters, end exclusive.  An empty table gives
    no rows.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(F.col(conversation_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    opens = ~F.lag("role").over(order).eqNullSafe(F.col("role"))
    closes = ~F.lead("role").over(order).eqNullSafe(F.col("role"))
    pieces = rows.select(
        "id", (F.col("role") == LOSS_ROLE).alias("loss"), escape(F.col("text")).alias("text"), F.row_number().over(order).alias("place"),
        F.when(opens, F.concat(F.lit(START), _role(F.col("role")), F.lit("\n"))).otherwise(SEPARATOR).alias("before"),
        F.when(closes, END).otherwise("").alias("after"))
    # A running sum places all texts in one pass, however many turns there are.
    read = Window.partitionBy("id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.length("before") + F.length("text") + F.length("after")).over(read) - F.length("after")
    piece = F.struct("place", F.concat("before", "text", "after").alias("written"), "loss",
                     F.struct((F.col("end") - F.length("text")).cast("int").alias("start"), F.col("end").cast("int").alias("end")).alias("span"))
    written = pieces.withColumn("end", end).groupBy("id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return written.select(F.col("id").alias(conversation_col), F.array_join("pieces.written", "").alias("formatted"),
                          F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: p["span"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    bodies = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda m: m != "")

    def turns(message: Column) -> Column:
        header = F.regexp_extract(message, r"^<\|im_start\|>((?:[^\\\n]|\\[\s\S])*+)\n", 1)
        body = F.substring(message, F.length(header) + len(START) + 2, F.length(message))
        return F.transform(F.split(body, r"<\|im_sep\|>"),
                           lambda t: F.struct(unescape(header).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(bodies, turns))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what their formatted texts say when read back.

    The digests let a trainer check a delivered file against the conversations
    it came from without holding either.
    """
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
