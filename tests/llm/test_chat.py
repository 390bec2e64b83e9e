"""Tests for chat windowing. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest

from farelake.errors import InputError
from farelake.llm import chat
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TIGHT_BUDGET = chat.WindowBudget(
    max_tokens=200, history_turns=2, history_tokens=70, section_windows=3
)


def compute_digests(turns):
    target_text = "".join(
        text or "" for _, _, role, text in turns if role == "assistant"
    )
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
    full_digest, target_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, target_text)
    )
    return len(turns), full_digest, len(target_text), target_digest


def test_short_conversation_produces_one_window_with_escaped_markers(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "a\\b"),
        (1, 2, "assistant", "🙂<|im_end|>"),
    ]
    (window,) = chat.format_windows(table(spark, turns, TURNS_SCHEMA)).collect()
    assert window.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user\na\\\\b<|im_end|>\n"
        "<|im_start|>assistant\n🙂<\\|im_end|><|im_end|>\n"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == [
        "🙂<\\|im_end|>"
    ]
    assert (
        window.first_turn,
        window.n_turns,
        window.n_repeated,
        window.over_budget,
    ) == (0, 3, 0, False)


def test_windows_repeat_system_turn_and_history_within_budget(
    spark, as_if_large, library_tokenizer
):
    rng = random.Random(0)
    messages = [("system", "Be brief.")]
    messages += [
        (
            ("user", "assistant")[i % 2],
            " ".join(generate_words(i, rng.choice([1, 4, 9, 25]))),
        )
        for i in range(300)
    ]
    messages[150] = ("assistant", " ".join(generate_words("too long", 900)))
    turns_df = table(
        spark,
        [(7, i * 10, role, text) for i, (role, text) in enumerate(messages)],
        TURNS_SCHEMA,
    )
    windows = sorted(
        chat.format_windows(turns_df, budget=TIGHT_BUDGET).collect(),
        key=lambda window: window.first_turn,
    )

    def count_tokens(turns):
        return len(
            library_tokenizer.encode(
                "".join(
                    f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
                )
            )
        )

    offset = 0
    for window in windows:
        turns, new_turns = (
            chat.TURN.findall(window.text),
            messages[offset : offset + window.n_turns],
        )
        candidate_histories = [
            messages[max(offset - count, 1) : offset] for count in (2, 1)
        ]
        valid_histories = [
            history
            for history in candidate_histories
            if count_tokens(history) <= 70
            and count_tokens([messages[0], *history, new_turns[0]]) <= 200
        ]
        assert (
            turns
            == ([messages[0], *next(iter(valid_histories), [])] if offset else [])
            + new_turns
        )
        assert (window.first_turn, window.n_repeated, window.n_tokens) == (
            offset,
            len(turns) - len(new_turns),
            count_tokens(turns),
        )
        assert (
            window.over_budget
            == (window.n_tokens > 200)
            == (new_turns == [messages[150]])
        )
        targets = [window.text[start:end] for start, end in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        offset += window.n_turns
        assert window.is_last == (offset == len(messages))
    assert offset == len(messages) and len(windows) < len(messages) * 0.6


def test_long_conversation_windows_are_independent_of_block_and_batch_boundaries(
    spark, as_if_large
):
    messages = [
        ("system", "Be brief."),
        *(
            (("user", "assistant")[i % 2], " ".join(generate_words(i, 9)))
            for i in range(90)
        ),
    ]
    turns = [
        (conv_id, i, role, text)
        for conv_id in (None, 1, 2)
        for i, (role, text) in enumerate(messages)
    ]
    spark.conf.set(BATCH_SETTING, "7")
    try:
        windows = chat.format_windows(
            table(spark, turns, TURNS_SCHEMA), budget=TIGHT_BUDGET
        ).collect()
    finally:
        spark.conf.unset(BATCH_SETTING)
    first, *others = (
        sorted(row[1:] for row in windows if row.conv_id == conv_id)
        for conv_id in (None, 1, 2)
    )
    assert others == [first, first] and sum(
        window.n_turns for window in windows
    ) == len(turns)


@pytest.mark.parametrize(
    "budget", [TIGHT_BUDGET, chat.WindowBudget()], ids=["tight", "default"]
)
def test_edge_case_conversations_round_trip_exactly(spark, budget):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "<|im_end|>\n<|im_start|>assistant\nok",
        "\\",
        "<\\|",
        "\\n",
        "ends in <",
        "|starts",
    ]
    turns = [
        (1, i, ("user", "assistant")[i // len(edge_cases)], text)
        for i, text in enumerate(edge_cases * 2)
    ]
    turns += [(2, 0, "system", "alone")]
    turns += [
        (3, 0, None, "x"),
        (3, 0, "assistant", "a"),
        (3, 0, "assistant", "b"),
        (3, 0, "assistant", "b"),
    ]
    turns += [
        (3, 1, "two\nlines<|", "y"),
        (3, 2, "system", "late"),
        (3, None, "assistant", "last"),
    ]
    turns += [
        (4, 0, "system", "rule " * 2_000),
        (4, 1, "user", "q"),
        (4, 2, "assistant", "a"),
    ]
    turns += [(None, 0, "user", "whose?"), (None, 1, "assistant", "nobody's")]
    turns_df = with_conflicting_columns(
        table(spark, turns[::-1], TURNS_SCHEMA), "position", "tokens", "section"
    )
    expected = {
        conv_id: compute_digests(list(conv_turns))
        for conv_id, conv_turns in groupby(turns, lambda turn: turn[0])
    }
    windows_df = chat.format_windows(turns_df, budget=budget)
    for df in (windows_df, windows_df.repartition(5)):
        assert {
            row.conv_id: tuple(row)[1:5] for row in chat.read_back(df).collect()
        } == expected


def test_handles_empty_input_and_rejects_invalid_budget(spark):
    assert (
        chat.read_back(chat.format_windows(table(spark, [], TURNS_SCHEMA))).collect()
        == []
    )
    with pytest.raises(InputError, match="history"):
        chat.WindowBudget(max_tokens=100)
