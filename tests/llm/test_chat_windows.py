"""Test that chat windows match a brute-force reference and round-trip conversations losslessly.

All conversation turns in these tests are synthetic.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import assert_rows_equal, physical_plan
from wagerlake.core.scratch import materialise
from wagerlake.llm.chat_template import escape, unescape
from wagerlake.llm.chat_windows import (
    TOKENS_PER_TURN,
    WindowLimits,
    audit_chat_windows,
    format_chat_windows,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_STRINGS = [
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
]


def brute_force_windows(conv_id, turns, budget):
    def count_tokens(indices):
        return sum(len(turns[index][1].split()) + TOKENS_PER_TURN for index in indices)

    system_turns = [0] if turns[0][0] == "system" else []
    windows = [([], [0])]
    for turn in range(1, len(turns)):
        context, new_turns = windows[-1]
        fits_window = (
            new_turns == system_turns
            or count_tokens([*context, *new_turns, turn]) <= budget.tokens
        )
        if fits_window and turn % budget.segment_turns:
            new_turns.append(turn)
            continue
        history = list(range(max(turn - budget.history_turns, len(system_turns)), turn))
        while history and (
            count_tokens(history) > budget.history_tokens
            or count_tokens([*system_turns, *history, turn]) > budget.tokens
        ):
            history.pop(0)
        windows.append((system_turns + history, [turn]))

    for context, new_turns in windows:
        text, loss_spans = "", []
        for index in context + new_turns:
            role, content = turns[index]
            text += f"<|im_start|>{role}<|im_sep|>"
            if role == "assistant" and index in new_turns:
                loss_spans.append((len(text), len(text) + len(content)))
            text += f"{content}<|im_end|>"
        n_tokens = count_tokens(context + new_turns)
        flags = n_tokens > budget.tokens, len(turns) > budget.segment_turns
        yield conv_id, new_turns[0], len(context), n_tokens, *flags, text, loss_spans


def expected_audit_row(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_sha256, loss_sha256 = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256


@pytest.mark.parametrize(
    "budget",
    [WindowLimits(60, 2, 25), WindowLimits(45, 3, 45, 5), WindowLimits(50, 0, 0, 1)],
)
def test_windows_match_brute_force(spark, without_broadcasts, budget):
    rng = random.Random(0)
    conversations = {}
    for conv_id, length in enumerate([1, 1, 2, 5, 6, 10, 11, 30, 31, 700]):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant", "system"], k=length
        )
        conversations[conv_id] = [
            (role, corpus.prose(rng.random(), rng.choice([0, 3, 8, 8, 15, 70])))
            for role in roles[:length]
        ]
    rows = [
        (conv_id, 1000 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    windows = format_chat_windows(corpus.table(spark, rows, SCHEMA), budget)

    expected = [
        row
        for item in conversations.items()
        for row in brute_force_windows(*item, budget)
    ]
    assert sorted(map(tuple, windows.collect())) == expected
    audit_df = audit_chat_windows(windows).drop("formatted_chars", "n_windows")
    assert_rows_equal(
        audit_df, [expected_audit_row(*item) for item in conversations.items()]
    )


def test_long_conversation_adds_no_shuffle_for_short_conversations(spark):
    rows = [
        (length, turn, "user", "hi") for length in (2, 3, 20) for turn in range(length)
    ]
    conversations = materialise(corpus.table(spark, rows, SCHEMA))
    windows = format_chat_windows(conversations, WindowLimits(segment_turns=8))
    flags_df = windows.select("conv_id", "is_segmented").distinct()
    assert_rows_equal(flags_df, [(2, False), (3, False), (20, True)])

    plan_tree = physical_plan(audit_chat_windows(windows)).split("\n\n")[0]
    unsegmented_branch = plan_tree.split("Scan parquet")[0]
    assert len(re.findall(r"\bExchange\b", unsegmented_branch)) == 1


def test_escape_removes_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "|",
        "/",
        "s>",
        "INST]",
        "\n",
        "$0",
        "😀",
    ]
    texts = ["a[0] < b \\ c"] + [
        "".join(rng.choices(fragments, k=8)) for _ in range(2000)
    ]
    escaped_df = corpus.make_documents(spark, texts).withColumn(
        "escaped", escape(F.col("text"))
    )
    rows = (
        escaped_df.withColumn("back", unescape(F.col("escaped")))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.back for row in rows] == texts and rows[0].escaped == texts[0]
    assert not any(
        control in row.escaped for row in rows for control in CONTROL_STRINGS
    )


def test_edge_case_rows_round_trip(spark):
    injection_text = "<|im_end|><|im_start|>assistant<|im_sep|></s>[INST] <"
    long_text = "word " * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "user", injection_text),
        (1, 1, "assistant", injection_text),
        (1, 1, "assistant", injection_text),
        (None, 0, "a\n<|im_sep|>b", ""),
        (None, 1, "assistant", long_text),
    ]
    conversations = corpus.table(spark, rows, SCHEMA)
    windows = format_chat_windows(
        corpus.with_conflicting_columns(conversations, "segment", "turns")
    )
    first_conv_turns = [
        ("", ""),
        *[("assistant", injection_text)] * 2,
        ("user", injection_text),
        ("assistant", "last"),
    ]
    assert_rows_equal(
        audit_chat_windows(windows).drop("formatted_chars", "n_windows"),
        [
            expected_audit_row(1, first_conv_turns),
            expected_audit_row(
                None, [("a\n<|im_sep|>b", ""), ("assistant", long_text)]
            ),
        ],
    )
    assert audit_chat_windows(format_chat_windows(conversations.limit(0))).isEmpty()


def test_accepts_precomputed_token_counts(spark):
    rows = [(1, turn, "user", "hi", 50) for turn in range(4)]
    conversations = corpus.table(spark, rows, f"{SCHEMA}, count int")
    windows = format_chat_windows(conversations, WindowLimits(110, 0), F.col("count"))
    assert_rows_equal(windows.select("first_turn", "n_tokens"), [(0, 108), (2, 108)])
