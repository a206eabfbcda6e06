"""Conversations rebuilt from their event logs and rendered for training.

A chat is logged as it happens: messages start, their text streams in as deltas,
is edited, or is thrown away and generated again. The log is folded into final
messages, and these are rendered with marks around each turn. Control strings
inside texts are escaped, so that the rendered text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>\n"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""One more backslash between ``<`` and ``|``, so that no text holds ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """Roles end at a line end, so they must not hold one."""
    role = F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    return F.replace(role, F.lit("<|"), F.lit("%3C|"))


def _unescape_role(role: Column) -> Column:
    role = F.replace(F.replace(role, F.lit("%3C|"), F.lit("<|")), F.lit("%0A"), F.lit("\n"))
    return F.replace(role, F.lit("%25"), F.lit("%"))


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages of a log ``(conv_id, seq, message, kind, role, text)``.

    Events apply in the order of ``seq``: ``start`` opens a message with its role,
    ``delta`` adds text, ``edit`` replaces the text so far, and ``regenerate``
    drops it, for deltas to follow. An event delivered again, equal in every
    column, counts once. Messages stand in the order of their first events.

    One row for each message: ``conv_id, begins, message, role, text``. Null texts
    add nothing; a message without a role has an empty one.
    """
    renews = F.col("kind").isin("edit", "regenerate")
    events = events.withColumn("text", F.coalesce("text", F.lit("")))
    logged = F.array_distinct(F.sort_array(F.collect_list(F.struct("seq", "kind", "text"))))
    return (
        events.groupBy("conv_id", "message")
        .agg(
            F.min("seq").alias("begins"),
            F.max(F.when(renews, F.col("seq"))).alias("renewed"),
            F.min_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
            logged.alias("log"),
        )
        .select(
            "conv_id",
            "begins",
            "message",
            F.coalesce("role", F.lit("")).alias("role"),
            F.array_join(
                F.transform(
                    F.filter("log", lambda e: F.col("renewed").isNull() | (e["seq"] >= F.col("renewed"))),
                    lambda e: e["text"],
                ),
                "",
            ).alias("text"),
        )
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """One training text for each conversation of an event log (see ``fold_messages``).

    ``conv_id``, ``formatted``, and ``segments``: the same text in pieces, each
    with ``learnt``, whether it is under the loss mask. Only what the assistant
    said is; marks and other roles are context.

    A conversation is one row, so its text must fit into a task's memory.
    """
    messages = fold_messages(events).select(
        "conv_id",
        F.struct(
            "begins",
            "message",
            F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n")).alias("head"),
            escape(F.col("text")).alias("text"),
            (F.col("role") == LEARNT_ROLE).alias("learnt"),
        ).alias("m"),
    )
    piece = lambda text, learnt: F.struct(text.alias("text"), learnt.alias("learnt"))
    segments = F.flatten(
        F.transform(
            F.sort_array("turns"),
            lambda m: F.array(
                piece(m["head"], F.lit(False)), piece(m["text"], m["learnt"]), piece(F.lit(END), F.lit(False))
            ),
        )
    )
    return (
        messages.groupBy("conv_id")
        .agg(F.collect_list("m").alias("turns"))
        .select("conv_id", segments.alias("segments"))
        .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role`` and ``text``) of a rendered conversation."""
    marked = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")

    def turn(t: Column) -> Column:
        role = F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)
        text = F.substr(t, F.length(role) + len(START) + 2)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(marked, turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What rendered conversations say when read back, as counts and SHA-256 sums.

    Sums are taken over role, line end, text, line end of every turn, and over all
    learnt text without escapes.
    """
    learnt = F.array_join(
        F.transform(F.filter("segments", lambda s: s["learnt"]), lambda s: unescape(s["text"])), ""
    )
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learnt.alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
