"""Rebuild conversations from an event log and render them for training, all in Spark expressions.

An event is (``conv_id``, ``seq``, ``turn``, ``kind``, ``role``, ``text``). ``turn`` is the position
of the target message in the conversation, and ``seq`` orders the events.

The log is shuffled once, by conversation and part. A part is a fixed-size range of turns, so a
typical conversation fits in one part, while a very long one is split across tasks to limit skew.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakepub.llm.shards import text_or_empty

TURNS_PER_PART = 128

# These events replace a message's text. A "delta" appends to it, and a "delete" removes it.
REPLACE_EVENT_TYPES = ("message", "edit", "regenerate")

# Chat template: the beginning-of-sequence token and each role's opening and closing delimiters.
BOS_TOKEN = "<s>"
TURN_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Any other role is rendered as [ROLE]name[TEXT]text[/TEXT].
ROLE_MARK = "[ROLE]"
TEXT_MARK = "[TEXT]"
TEXT_END = "[/TEXT]"

_OPENING_DELIMITERS = [ROLE_MARK, *(opener for opener, _ in TURN_DELIMITERS.values())]
_CLOSING_DELIMITERS = [TEXT_END, *(closer for _, closer in TURN_DELIMITERS.values())]
_CONTROL_SUFFIX_PATTERN = "|".join(
    re.escape(token[1:])
    for token in (BOS_TOKEN, TEXT_MARK, *_OPENING_DELIMITERS, *_CLOSING_DELIMITERS)
)


def escape(text: Column) -> Column:
    """Escape control tokens by inserting a backslash after their first character.

    Tokens that are already escaped get another backslash, so :func:`unescape` restores any text.
    """
    return F.regexp_replace(
        text, rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Restore text escaped by :func:`escape`."""
    return F.regexp_replace(
        text, rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", "$1"
    )


def reconstruct_messages(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    The text is that of the last replace event plus any later deltas, or just the deltas if there
    is no replace event. The message is dropped if a delete follows that event. Its role is the
    last non-null role.

    Events are deduplicated and sorted by ``seq`` (nulls first), with ties broken by kind, role and
    text. A null text or role becomes an empty string. A null ``conv_id`` is treated as a regular
    conversation, and a null ``turn`` sorts before all other messages. Events with a null or unknown
    kind are ignored, as are extra columns. Empty input returns no rows.
    """
    part = F.floor(F.greatest(F.col("turn"), F.lit(0)) / turns_per_part).alias("part")
    event = F.struct("seq", "kind", "role", text_or_empty("text").alias("text"))
    histories_df = (
        events_df.filter(F.col("kind").isin(*REPLACE_EVENT_TYPES, "delta", "delete"))
        .select("conv_id", part, "turn", event.alias("event"))
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn")
        .agg(F.sort_array(F.collect_set("event")).alias("events"))
    )
    history = F.col("events")
    last_reset_index = F.array_max(
        F.transform(
            history["kind"], lambda kind, i: F.when(kind != "delta", i).otherwise(0)
        )
    )
    role = F.try_element_at(F.array_compact(history["role"]), F.lit(-1))
    return histories_df.filter(
        F.get(history["kind"], last_reset_index) != "delete"
    ).select(
        "conv_id",
        "part",
        "turn",
        F.coalesce(role, F.lit("")).alias("role"),
        F.array_join(
            F.slice(history["text"], last_reset_index + 1, F.size(history)), ""
        ).alias("text"),
    )


def render_messages(messages_df: DataFrame) -> DataFrame:
    """Apply the chat template, returning one row per conversation part.

    The columns are ``conv_id``, ``part``, ``formatted`` and ``loss_mask``. Each part starts with
    ``BOS_TOKEN``. The loss mask lists the (``start``, ``length``) character span of every assistant
    message, excluding its delimiters.
    """
    role = F.col("role")

    def get_delimiter(index: int, default: Column) -> Column:
        cases = [
            (role == name, delimiters[index])
            for name, delimiters in TURN_DELIMITERS.items()
        ]
        return reduce(lambda acc, case: F.when(*case).otherwise(acc), cases, default)

    opener = get_delimiter(
        0, F.concat(F.lit(ROLE_MARK), escape(role), F.lit(TEXT_MARK))
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn")
    turn_offset = (
        F.sum(F.length("rendered")).over(turn_window)
        - F.length("rendered")
        + len(BOS_TOKEN)
    )
    span = F.struct(
        (turn_offset + F.length(opener)).alias("start"),
        F.length("text").alias("length"),
    )
    turns_df = (
        messages_df.withColumn("text", escape(F.col("text")))
        .withColumn(
            "rendered", F.concat(opener, "text", get_delimiter(1, F.lit(TEXT_END)))
        )
        .withColumn("loss", F.when(role == "assistant", span))
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "rendered", "loss"))).alias(
                "turns"
            )
        )
    )
    return turns_df.select(
        "conv_id",
        "part",
        F.concat(F.lit(BOS_TOKEN), F.array_join("turns.rendered", "")).alias(
            "formatted"
        ),
        F.array_compact("turns.loss").alias("loss_mask"),
    )


def format_chats(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format an event log with :func:`reconstruct_messages` and :func:`render_messages`."""
    return render_messages(reconstruct_messages(events_df, turns_per_part))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (``role``, ``text``) structs, one per turn."""
    openers, closers = (
        "|".join(map(re.escape, delimiters))
        for delimiters in (_OPENING_DELIMITERS, _CLOSING_DELIMITERS)
    )
    pattern = f"(?s)(?:{openers}).*?(?={closers})"

    def parse_turn(turn: Column) -> Column:
        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), unescape(text).alias("text"))

        def strip_opener(opener: str) -> Column:
            return F.substr(turn, F.lit(len(opener) + 1))

        role_name, text = (
            F.substring_index(strip_opener(ROLE_MARK), TEXT_MARK, count)
            for count in (1, -1)
        )
        result = build_turn(unescape(role_name), text)
        for role, (opener, _) in TURN_DELIMITERS.items():
            result = F.when(
                turn.startswith(opener), build_turn(F.lit(role), strip_opener(opener))
            ).otherwise(result)
        return result

    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), 0), parse_turn)


def audit_formatted(parts_df: DataFrame) -> DataFrame:
    """Compute counts and digests of each conversation's turns and loss-mask text.

    Use these to reconcile the output with the source. SHA-256 can't be partially aggregated, so
    unlike the formatting step, this collects each conversation's full text into a single row.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        parse_turns(formatted),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    loss_segments = F.transform(
        "loss_mask",
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )
    parsed_part = F.struct("part", lines.alias("lines"), loss_segments.alias("masked"))
    conversations_df = parts_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )
    turns = F.flatten("parts.lines")
    loss_text = F.array_join(F.flatten("parts.masked"), "")
    return conversations_df.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
