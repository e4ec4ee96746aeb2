"""Tests for chat log reconstruction and formatting. All turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from lakepub.llm.chat import (
    audit_formatted,
    reconstruct_messages,
    format_chats,
    parse_turns,
)
from lakepub.runtime import create_local_dataframe

EVENT_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
FRAGMENTS = r"<s> </s> [INST] [/INST] [\INST] <\\/s> [ROLE] [TEXT] [/TEXT]".split()
FRAGMENTS += r"[ < \ INST] s> $1 🙂".split()


def test_reconstructs_final_messages_from_events(spark):
    event_rows = [
        (1, 1, 0, "message", "user", "Helo"),
        (1, 2, 1, "delta", "assistant", "Wh"),
        (1, 3, 0, "edit", None, "Hello"),
        (1, 4, 1, "regenerate", None, None),
        (1, 5, 1, "delta", None, "ha"),
        (1, 5, 1, "delta", None, "ha"),
        (1, 6, 1, "delta", None, "ha"),
        (1, 7, 2, "message", "user", "gone"),
        (1, 8, 2, "delete", None, None),
        (1, 9, 2, "delta", None, "too late"),
        (1, 10, 1, "typing", None, "ignored"),
        (1, 11, 1, None, None, "ignored"),
        (None, 1, None, "delta", None, "c"),
        (None, 1, None, "delta", None, "b"),
        (None, None, None, "delta", None, "a"),
    ]
    conflicting_cols = {
        name: F.lit("x") for name in ("part", "event", "events", "formatted")
    }
    events = create_local_dataframe(
        spark, reversed(event_rows), EVENT_SCHEMA
    ).withColumns(conflicting_cols)
    assert reconstruct_messages(events).orderBy("conv_id", "turn").collect() == [
        (None, 0, None, "", "abc"),
        (1, 0, 0, "user", "Hello"),
        (1, 0, 1, "assistant", "haha"),
    ]
    formatted_rows = format_chats(events).filter("conv_id = 1").collect()
    assert formatted_rows == [
        (1, 0, "<s>[INST]Hello[/INST][ANSWER]haha</s>", [(29, 4)])
    ]
    assert audit_formatted(format_chats(events.limit(0))).count() == 0


def test_arbitrary_turns_round_trip_and_long_conversation_is_split(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "system", "tool", "", "[TEXT]x[", "assistant"]
    turns = [
        (rng.choice(roles), "".join(rng.choices([*FRAGMENTS, "\n"], k=n % 9)))
        for n in range(400)
    ]
    turns.append(("assistant", "long " * 200_000))
    events = create_local_dataframe(
        spark,
        [(1, n, n, "message", *turn) for n, turn in enumerate(turns)],
        EVENT_SCHEMA,
    )
    parts = format_chats(events, turns_per_part=50)
    parsed = [
        row[0]
        for row in parts.orderBy("part")
        .select(parse_turns(F.col("formatted")))
        .collect()
    ]
    assert max(map(len, parsed)) == 50 and sum(parsed, []) == turns

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    assert audit_formatted(parts).first()[:5] == (
        1,
        401,
        digests[0],
        len(loss_text),
        digests[1],
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    events = create_local_dataframe(
        spark, [(1, 1, 0, "message", "user", "a")], EVENT_SCHEMA
    )
    plan = format_chats(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
