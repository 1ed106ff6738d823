"""Conversations as training text: turns between control strings, with a loss mask and attachments.

A message holds typed parts. Text is written with its own control strings
escaped; images, audio and documents become placeholders in their place, and
what they refer to is recorded in order, with the tokens that the placeholder
stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"

#: Placeholder tokens of an attachment that doesn't state its own.
ATTACHMENT_TOKENS = {"image": 256, "audio": 128, "document": 512}

PARTS = "array<struct<type: string, text: string, ref: string, tokens: int>>"


def escape(text: Column) -> Column:
    r"""Text without control strings: ``<|`` becomes ``<\|``, and one more backslash goes in where some are there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A message of one text part."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("ref"), none.cast("int").alias("tokens"))
    return F.array(part).cast(PARTS)


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*ATTACHMENT_TOKENS), F.lit(False))


def flatten_parts(parts: Column) -> tuple[Column, Column]:
    """Visit a message's parts in order: its text with placeholders, and its attachments (type, ref, tokens).

    Text parts that follow each other are escaped as one text, since a control
    string may begin in one and end in another.
    """

    def visit(so_far: Column, p: Column) -> Column:
        placeholder = F.concat(so_far["done"], escape(so_far["open"]), F.lit("<|"), p["type"], F.lit("|>"))
        text = F.concat(so_far["open"], F.coalesce(p["text"], F.lit("")))
        return F.when(_is_attachment(p), F.struct(placeholder.alias("done"), F.lit("").alias("open"))).otherwise(
            F.struct(so_far["done"].alias("done"), text.alias("open"))
        )

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    body = F.aggregate(parts, nothing, visit, lambda end: F.concat(end["done"], escape(end["open"])))
    usual = F.create_map(*[F.lit(x) for pair in ATTACHMENT_TOKENS.items() for x in pair])
    attachments = F.transform(
        F.filter(parts, _is_attachment),
        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], usual[p["type"]]).alias("tokens")),
    )
    return F.coalesce(body, F.lit("")), F.coalesce(attachments, F.array().cast("array<struct<type: string, ref: string, tokens: int>>"))


def format_chats(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One training text per conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see
    ``PARTS``); other columns are left aside. Turns are in ascending order,
    null first; rows that share a turn follow their role and text, and a row
    that is there twice is written twice. A null role, text or list of parts is
    empty, and a part of an unknown type is read as text.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (start and length in
    characters of what ``learn_from`` says), ``attachments`` in the order of
    their placeholders, and ``attachment_tokens``, the tokens that all
    placeholders expand to. A conversation is one row, so it must fit in one.
    """
    body, attachments = flatten_parts(F.col("parts"))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    written = messages.select(
        "conv_id", "turn", head.alias("head"), body.alias("body"), attachments.alias("attachments"), (role == learn_from).alias("learn")
    )
    size = F.length("head") + F.length("body") + len(END)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "head", "body")
    before = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")
    turns = F.sort_array(F.collect_list(F.struct("start", "head", "body", "learn", "attachments")))
    chats = written.withColumn("start", before).groupBy("conv_id").agg(turns.alias("turns"))
    learned = F.transform(
        F.filter("turns", lambda t: t["learn"]),
        lambda t: F.struct((t["start"] + F.length(t["head"])).alias("start"), F.length(t["body"]).cast("long").alias("length")),
    )
    all_attachments = F.flatten(F.col("turns.attachments"))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        learned.alias("loss_spans"),
        all_attachments.alias("attachments"),
        F.aggregate(all_attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, with control strings restored."""
    return F.transform(
        F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0),
        lambda turn: F.struct(
            unescape(F.replace(F.substring_index(turn, "\n", 1), F.lit(LINE), F.lit("\n"))).alias("role"),
            unescape(
                turn.substr(F.length(F.substring_index(turn, "\n", 1)) + 2, F.length(turn) - F.length(F.substring_index(turn, "\n", 1)) - 1 - len(END))
            ).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, joined, with control strings restored."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(formatted.substr((s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and describe each one as read back from the formatted text.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    chats = format_chats(conversations.withColumn("parts", text_parts(F.col("text"))))
    chats = chats.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
