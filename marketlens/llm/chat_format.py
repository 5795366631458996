"""Chats as training text: typed content parts, control marks and a loss mask.

A turn's content is a list of parts. Text parts are written as they are; image,
audio and document parts become a placeholder each, and the attachments they
stand for are listed in the same order with the number of tokens they expand to.
Turns are enclosed in control strings. Where a text itself contains a control
string, of this template or of other common ones, a backslash breaks it up; the
texts come back unchanged with :func:`unescape`.

Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
PARTS = "array<struct<kind:string,text:string,source:string,tokens:int>>"
# Tokens that a placeholder expands to where the part does not say.
EXPANDED_TOKENS = {"image": 256, "audio": 128, "document": 512}
TRAINED_ROLE = "assistant"

# Where a backslash goes in: after a bracket that opens a control string, and
# after every backslash of the text.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|/?SYS>|<SYS>)|(\\)"


def escape(text: Column) -> Column:
    """Break up the control strings inside ``text``."""
    return F.regexp_replace(text, _CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)([<\[\\])\\", "$1")


def text_part(text: Column) -> Column:
    """A turn's content made of one text."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            text.alias("text"),
            F.lit(None).cast("string").alias("source"),
            F.lit(None).cast("int").alias("tokens"),
        )
    ).cast(PARTS)


def _visit(part: Column) -> Column:
    """A part as text: escaped if it is text, else its placeholder."""
    placeholder = F.coalesce(*(F.when(part["kind"] == k, F.lit(f"<|{k}|>")) for k in EXPANDED_TOKENS))
    return F.coalesce(placeholder, escape(F.coalesce(part["text"], F.lit(""))))


def _attachment(part: Column) -> Column:
    usual = F.coalesce(*(F.when(part["kind"] == k, F.lit(n)) for k, n in EXPANDED_TOKENS.items()))
    return F.struct(part["kind"].alias("kind"), part["source"].alias("source"), F.coalesce(part["tokens"], usual).alias("tokens"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` has ``conv_id, turn, role, parts``, the parts of type ``PARTS``.
    Turns are ordered by ``turn``, nulls first, then by role and content, so
    repeated turns have a fixed order too; all of them are kept. A null role,
    null text or missing part list counts as empty. Other columns are ignored.

    Returns ``conv_id``; ``segments``, pieces of text with ``trained`` marking
    those that count towards the loss; ``formatted``, their concatenation;
    ``attachments`` in the order of their placeholders, each with the tokens it
    expands to; and ``attached_tokens``, their sum.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    body = F.array_join(F.transform(parts, _visit), "")
    attached = F.transform(F.filter(parts, lambda p: p["kind"].isin(list(EXPANDED_TOKENS))), _attachment)
    role = F.coalesce("role", F.lit(""))
    turn = F.struct("turn", role.alias("role"), body.alias("body"), attached.alias("attached"))
    chats = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    segments = F.flatten(
        F.transform(
            "t",
            lambda t: F.array(
                segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY)), F.lit(False)),
                segment(t["body"], t["role"] == TRAINED_ROLE),
                segment(F.lit(END), F.lit(False)),
            ),
        )
    )
    attachments = F.flatten(F.transform("t", lambda t: t["attached"]))
    return chats.select("conv_id", segments.alias("segments"), attachments.alias("attachments")).select(
        "conv_id",
        "segments",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attached_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as ``array<struct<role, text>>``.

    Placeholders of attachments are returned as they stand.
    """
    pieces = F.split(formatted, r"<\|end\|>")
    turns = F.slice(pieces, 1, F.size(pieces) - 1)
    inner = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), r"<\|body\|>"))
    return F.transform(inner, lambda t: F.struct(unescape(t[0]).alias("role"), unescape(t[1]).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of what a reader gets back from the formatted chats.

    ``turns`` is as for :func:`format_chats`. Returns per conversation ``conv_id,
    n_turns, turns_sha256`` (of role, newline, text, newline for each turn),
    ``loss_chars`` and ``loss_sha256`` of the trained text, and
    ``formatted_chars``.
    """
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"]))
    read = format_chats(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def text_turns(conversations: DataFrame) -> DataFrame:
    """Turns of plain text (``conv_id, turn, role, text``) as turns of one text part each."""
    return conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
