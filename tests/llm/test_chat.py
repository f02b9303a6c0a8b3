"""Test that chat windows round-trip every turn and target exactly once. All conversations are synthetic."""

import hashlib
import itertools
import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from quotemart.llm import chat
from quotemart.llm.tables import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows


def words(text):
    return F.regexp_count(text, F.lit(r"\S+"))


def compute_expected_digests(conv_id, turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    target_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_hash, target_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, target_text)
    )
    return conv_id, len(turns), transcript_hash, len(target_text), target_hash


def collect_digests(windows) -> list[tuple]:
    return collect_sorted_rows(
        chat.compute_conversation_digests(windows).drop("formatted_chars")
    )


def test_windows_keep_system_turn_and_exclude_repeated_history_from_targets(spark):
    roles = ["system", *["user", "assistant"] * 3]
    turns = table(
        spark,
        "conversations",
        [(1, index, role, f"t{index}") for index, role in enumerate(roles)],
    )
    windows = chat.parse_chat_windows(
        chat.build_chat_windows(turns, budget=25, history=10, count_tokens=words)
    )

    def render_turns(*indices: int) -> str:
        return "".join(
            f"<turn>{roles[index]}<text>t{index}</turn>\n" for index in indices
        )

    assert collect_sorted_rows(
        windows, "first_token", "text", "n_tokens", "repeated_turns", "targets"
    ) == [
        (0, render_turns(0, 1, 2, 3, 4), 25, 0, ["t2", "t4"]),
        (25, render_turns(0, 3, 4, 5, 6), 25, 3, ["t6"]),
    ]


def test_arbitrary_text_and_roles_round_trip(spark):
    parts = [
        "",
        "<",
        "\\",
        "</turn>\n",
        "<turn>",
        "<text>",
        "/turn>",
        "<\\/turn>",
        "$1",
        "😀",
    ]
    texts = [*map("".join, itertools.product(parts, repeat=3)), *EDGE_CASE_TEXTS]
    conversations = [
        [("assistant", text), (text, text), ("assistant", text)] for text in texts
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    windows = chat.build_chat_windows(table(spark, "conversations", rows))
    assert collect_digests(windows) == [
        compute_expected_digests(*case) for case in enumerate(conversations)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_skewed_conversation_is_split_within_token_budget(spark):
    rng = random.Random(1)
    conversation = [("system", "be brief")]
    conversation += [
        (role, generate_text(rng, rng.randint(0, 30)))
        for role in ["user", "assistant"] * 400
    ]
    conversation[300] = ("assistant", generate_text(rng, 500))
    conversations = {
        None: conversation[:200],
        1: conversation,
        2: conversation[1:6],
        3: conversation[:1],
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    with patch.object(chat, "_BUDGETS_PER_SECTION", 3):
        windows = chat.build_chat_windows(
            table(spark, "conversations", rows),
            budget=100,
            history=40,
            count_tokens=words,
        )
    assert collect_digests(windows) == [
        compute_expected_digests(*case) for case in conversations.items()
    ]

    later_windows = windows.filter("conv_id = 1 AND first_token > 0").collect()
    assert all(
        window.text.startswith("<turn>system<text>be brief</turn>\n")
        for window in later_windows
    )
    assert [
        (window.n_tokens, window.over_budget)
        for window in later_windows
        if window.n_tokens > 100
    ] == [(510, True)]
    assert sum(window.repeated_turns == 1 for window in later_windows) == 2


def test_null_and_duplicate_keys(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(None, 5, "assistant", "again")] * 2,
    ]
    windows = chat.build_chat_windows(
        with_conflicting_columns(table(spark, "conversations", rows))
    )
    assert collect_digests(windows) == [
        compute_expected_digests(None, [("assistant", "again")] * 2),
        compute_expected_digests(1, [("user", text) for text in ("a", "b", "last")]),
    ]


def test_no_conversations(spark):
    assert (
        collect_digests(chat.build_chat_windows(table(spark, "conversations", [])))
        == []
    )


def test_typical_conversations_use_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = get_query_plan(
        chat.compute_conversation_digests(
            chat.build_chat_windows(read_corpus(spark, sample_dir, "conversations"))
        )
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
