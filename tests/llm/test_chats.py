"""Tests for deduplicating chat snapshots to the longest conversation. All turns are synthetic."""

import random
from collections import Counter

from sluice.llm.chats import ChatTemplate, format_chats
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_dicts, make_dataframe, get_physical_plan, values

PLAIN_TEMPLATE = ChatTemplate("", ":", ";")


def make_turns(spark, rows: list[tuple]):
    records = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(
        make_dataframe(spark, records, schema), "n_turns", "content"
    )


def test_maximal_conversations_match_brute_force(spark):
    rng = random.Random(5)
    messages = [("user", "a"), ("assistant", "a"), ("use", "ra")]
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 5))) for _ in range(200)]
    rows = [
        (n, n + 3 * i, *turn)
        for n, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    rendered = format_chats(
        make_turns(spark, rng.sample(rows, len(rows)) + rows[:50]), PLAIN_TEMPLATE
    )
    assert "Python" not in get_physical_plan(
        rendered
    ) and "LeftAnti" in get_physical_plan(rendered)
    assert values(rendered, "conv_id", "n_copies", "text") == [
        (chats.index(chat), n_copies, "".join(f"{role}:{text};" for role, text in chat))
        for chat, n_copies in Counter(chats).items()
        if chat not in prefixes
    ]


def test_trained_spans_cover_assistant_turns(spark):
    long_text = "😀" * 100_000
    rows = [
        (1, 0, "user", "hé"),
        (1, 1, "assistant", long_text),
        (1, 2, "assistant", ""),
    ]
    (chat,) = collect_dicts(format_chats(make_turns(spark, rows)))
    assert chat["text"].startswith(
        "<|im_start|>user\nhé<|im_end|>\n<|im_start|>assistant\n😀"
    )
    spans = [
        chat["text"][span["start"] : span["end"]] for span in chat["trained_spans"]
    ]
    assert spans == [f"{long_text}<|im_end|>\n", "<|im_end|>\n"]


def test_handles_nulls_and_tied_turn_numbers(spark):
    rows = [
        (1, 5, "r", None),
        (1, None, None, "a"),
        (2, 0, "", "a"),
        (None, 0, "r", "z"),
    ]
    rows += [(3, 0, "r", "x"), (3, 0, "r", "y"), (4, 7, "r", "y"), (4, 7, "r", "x")]
    *untied, tied = values(
        format_chats(make_turns(spark, rows), PLAIN_TEMPLATE),
        "conv_id",
        "n_copies",
        "text",
    )
    assert untied == [(None, 1, "r:z;"), (1, 1, ":a;r:;")]
    assert tied in [(3, 2, "r:x;r:y;"), (3, 2, "r:y;r:x;")]


def test_large_conversation_is_hashed_in_blocks_and_rendered_in_parts(
    spark, split_everything
):
    rows = [
        (n, i, "r", str(i))
        for n, length in enumerate([3, 400, 450])
        for i in range(length)
    ]
    rendered = format_chats(make_turns(spark, rows), PLAIN_TEMPLATE, turns_per_row=100)
    parts = values(rendered, "conv_id", "part", "n_turns", "text")
    assert [part[:3] for part in parts] == [
        *((2, n, 100) for n in range(4)),
        (2, 4, 50),
    ]
    assert "".join(part[3] for part in parts) == "".join(f"r:{i};" for i in range(450))


def test_handles_empty_input(spark):
    assert format_chats(make_turns(spark, [])).isEmpty()
