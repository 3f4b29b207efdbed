"""Tests for conversation snapshot deduplication and rendering. All chat turns are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from farflung.frames import create_small_dataframe
from farflung.llm import chat, queries
from farflung.llm.chat import ChatTemplate, format_chats, find_maximal_conversations
from tests.llm import plainly
from tests.llm.shuffles import count_shuffles

LOGS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_transcripts(rows) -> dict[int, tuple[str, int]]:
    turns = defaultdict(tuple)
    for conv_id, _, role, text in sorted(set(rows)):
        turns[conv_id] += (f"<|im_start|>{role}\n{text}<|im_end|>\n",)
    prefixes = {conv[:n] for conv in turns.values() for n in range(len(conv))}
    min_ids = {conv: conv_id for conv_id, conv in reversed(turns.items())}
    counts = Counter(turns.values())
    return {
        conv_id: ("".join(conv), counts[conv])
        for conv, conv_id in min_ids.items()
        if conv not in prefixes
    }


def assert_transcripts(result, rows):
    actual = {}
    for row in sorted(result.collect()):
        actual[row.conv_id] = (
            actual.get(row.conv_id, [""])[0] + row.text,
            row.n_copies,
        )
        responses = re.findall(
            r"<\|im_start\|>assistant\n(.*?<\|im_end\|>\n)", row.text, re.DOTALL
        )
        assert [row.text[start:end] for start, end in row.loss_spans] == responses
    assert actual == reference_transcripts(rows)


@pytest.mark.parametrize("segment_turns", [chat.SEGMENT_TURNS, 4])
def test_handles_snapshots_branches_duplicates_and_long_conversations(
    spark, monkeypatch, segment_turns
):
    monkeypatch.setattr(chat, "SEGMENT_TURNS", segment_turns)
    rng, rows = random.Random(0), []
    conversations = [
        rng.choices(["yes", "🙂 no"], k=rng.randint(1, 7)) for _ in range(150)
    ]
    conversations += [[str(n) for n in range(length)] for length in (299, 300, 5)]
    for conv_id, texts in enumerate(conversations):
        first_turn, step = rng.randint(-9, 9), rng.randint(1, 3)
        rows += [
            (conv_id, first_turn + step * n, ("user", "assistant")[n % 2], text)
            for n, text in enumerate(texts)
        ]
    rows = rng.sample(rows + rows[:99], len(rows) + 99)
    result = format_chats(create_small_dataframe(spark, rows, LOGS_SCHEMA))

    assert_transcripts(result, rows)
    assert max(row.n_turns for row in result.collect()) < 2 * segment_turns


@pytest.mark.usefixtures("only_asked_broadcasts")
@pytest.mark.parametrize("broadcast_keys", [chat.MAX_BROADCAST_KEYS, 5])
def test_text_is_shuffled_once_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(chat, "MAX_BROADCAST_KEYS", broadcast_keys)
    rows = [
        (n, turn, "user", f"{n // 2} {turn}")
        for n in range(40)
        for turn in range(1 + n % 3)
    ]
    result = format_chats(create_small_dataframe(spark, rows, LOGS_SCHEMA))

    assert_transcripts(result, rows)
    assert count_shuffles("text", result) == 1


def test_turn_order_and_roles_distinguish_conversations(spark):
    conversations = map(
        str.split, ["ua ub", "ub ua uc", "sa ub uc", "ua ua", "ub ub ub", "ub"]
    )
    rows = [
        (n, turn, *message)
        for n, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    result = find_maximal_conversations(
        create_small_dataframe(spark, rows, LOGS_SCHEMA)
    )
    assert sorted(result.collect()) == [
        (0, 2, 1),
        (1, 3, 1),
        (2, 3, 1),
        (3, 2, 1),
        (4, 3, 1),
    ]


def test_handles_nulls_ties_long_texts_and_extra_columns(spark):
    long_text = "word " * 200_000
    rows = [
        (None, 0, "user", "lost"),
        (1, 0, "bot", None),
        (1, None, None, "first"),
        (2, 0, "bot", long_text),
    ]
    rows += [
        (3, 5, "user", "a"),
        (3, 5, "user", "b"),
        (4, 0, "user", "b"),
        (4, 0, "user", "a"),
    ]
    logs = create_small_dataframe(
        spark, [(*row, 0, 0) for row in rows], f"{LOGS_SCHEMA}, part int, digest int"
    )
    first, second, tied = sorted(
        format_chats(logs, ChatTemplate("%s: ", ";", "bot")).collect()
    )

    assert first == (1, 0, 2, 1, "unknown: first;bot: ;", [(20, 21)])
    assert second.text == f"bot: {long_text};"
    assert tied[:4] == (3, 0, 2, 2)
    assert format_chats(logs.limit(0)).collect() == []


def test_sample_conversations_match_reference(spark, datasets):
    rows = plainly.table(
        datasets["small"], "conversations", "conv_id", "turn", "role", "text"
    )
    assert_transcripts(queries.chat_transcripts(spark, datasets["small"]), rows)
