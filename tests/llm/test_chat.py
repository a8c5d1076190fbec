"""Tests for chat window formatting and auditing. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows
from tests.helpers import settings
from tests.llm.inputs import (
    NO_COALESCE_CONF,
    generate_random_words,
    read_rows,
    get_shuffle_write_bytes,
)
from wordodds.llm.chat import Budget, audit_windows, format_windows
from wordodds.llm.chat.template import CONTROL_STRINGS, parse_window
from wordodds.storage import scratch
from wordodds.storage.local import create_local_dataframe

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_audit(rows: list[tuple]) -> list[tuple]:
    """Compute ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256`` directly from the input turns."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audits = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        audits.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return audits


def make_conversation(conv_id: int, n_exchanges: int) -> list[tuple]:
    turns = [("system", "be brief")]
    for i in range(n_exchanges):
        turns += ("user", f"q{i}"), ("assistant", f"a{i}")
    return [(conv_id, index, *turn) for index, turn in enumerate(turns)]


def test_windows_keep_system_turn_and_mask_repeated_context(spark, byte_tokenizer):
    first = [
        "<s>",
        "<<SYS>>be brief<</SYS>>",
        "[INST]q0[/INST]",
        "[ANSWER]a0</s>",
        "[INST]q1[/INST]",
        "[ANSWER]a1</s>",
    ]
    n_tokens = sum(
        len(encoding)
        for encoding in Tokenizer.from_file(byte_tokenizer).encode_batch(first)
    )
    windows = format_windows(
        create_local_dataframe(spark, make_conversation(1, 3), SCHEMA),
        byte_tokenizer,
        Budget(n_tokens, 2),
    ).collect()
    second = "<s><<SYS>>be brief<</SYS>>[INST]q1[/INST][ANSWER]a1</s>[INST]q2[/INST][ANSWER]a2</s>"
    expected = [("".join(first), n_tokens, 0), (second, n_tokens, 3)]
    assert [
        (row.text, row.n_tokens, row.n_context_turns) for row in windows
    ] == expected
    assert [
        [row.text[start:end] for start, end in row.loss_spans] for row in windows
    ] == [["a0", "a1"], ["a2"]]


def test_long_conversation_is_split_across_partitions_without_losing_context(
    spark, byte_tokenizer
):
    rows = make_conversation(1, 150) + make_conversation(2, 2)
    with settings(spark, NO_COALESCE_CONF):
        windows_df = format_windows(
            create_local_dataframe(spark, rows, SCHEMA),
            byte_tokenizer,
            Budget(90, 2),
            segment_turns=25,
        )
        windows = (
            windows_df.selectExpr("*", "spark_partition_id() AS task")
            .filter("conv_id = 1")
            .collect()
        )
        assert_rows(
            audit_windows(windows_df).drop("formatted_chars", "n_windows"),
            expected_audit(rows),
        )
    assert len({row.task for row in windows}) > 1
    all_turns = [row[2:] for row in make_conversation(1, 150)]
    for row in windows:
        system_turn, *turns = parse_window(row.text)
        assert (
            system_turn == all_turns[0]
            and turns == all_turns[all_turns.index(turns[0]) :][: len(turns)]
        )
        assert row.n_tokens <= 90 and row.n_context_turns == (
            0 if (row.segment, row.window) == (0, 0) else 3
        )


@pytest.mark.parametrize(
    "budget",
    [Budget(), Budget(60, 3), Budget(1, 0)],
    ids=["wide", "narrow", "too small"],
)
def test_edge_case_rows_and_control_strings_round_trip(spark, byte_tokenizer, budget):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "&",
        "&amp;",
        "&lt;",
        "&lsqb;",
        "<",
        "[",
        "/",
        "s>",
        "<SYS>>",
        "\n",
        "é😀",
        "\\",
        "$1",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    roles = ["system", "user", "assistant", "assistant", "tool", None, "", "[TEXT]"]
    rows = [
        (
            *map(rng.choice, ([None, *range(20)], [None, *range(-3, 9)], roles)),
            make_adversarial_text(),
        )
        for _ in range(400)
    ]
    rows += [
        *rows[:30],
        (50, 0, "assistant", None),
        (51, 2**63 - 1, "assistant", "very long " * 30_000),
    ]
    turns_df = create_local_dataframe(
        spark, [(*row, 1, 2) for row in rows], f"{SCHEMA}, segment int, marked int"
    )
    windows_df = format_windows(turns_df, byte_tokenizer, budget, segment_turns=4)
    assert_rows(
        audit_windows(windows_df).drop("formatted_chars", "n_windows"),
        expected_audit(rows),
    )
    assert_rows(windows_df.filter("conv_id = 51").select("over_budget"), [(True,)])


def test_only_first_and_last_windows_are_flagged_and_audit_ignores_row_order(
    spark, byte_tokenizer
):
    rows = [
        *make_conversation(1, 30),
        *make_conversation(2, 8),
        *make_conversation(None, 1),
        (None, None, "user", "x"),
        (3, None, "user", "y"),
    ]
    windows_df = scratch.materialize(
        format_windows(
            create_local_dataframe(spark, rows, SCHEMA), byte_tokenizer, Budget(70), 25
        )
    )
    sorted_windows = windows_df.orderBy(
        windows_df["segment"].asc_nulls_last(), "window"
    ).collect()
    for conv_id in (1, 2, 3, None):
        flags = [
            (row.is_first, row.is_last)
            for row in sorted_windows
            if row.conv_id == conv_id
        ]
        assert flags == [
            (index == 0, index == len(flags) - 1) for index in range(len(flags))
        ]
    for df in (
        windows_df,
        windows_df.repartition(3, "text"),
        windows_df.orderBy("conv_id", "window", ascending=False),
    ):
        assert_rows(
            audit_windows(df).drop("formatted_chars", "n_windows"), expected_audit(rows)
        )


def test_audit_does_not_shuffle_text_of_colocated_conversations(spark, byte_tokenizer):
    rows = [
        (n // 4, n % 4, "assistant", " ".join(generate_random_words(200, n)))
        for n in range(80)
    ]
    windows_df = scratch.materialize(
        format_windows(create_local_dataframe(spark, rows, SCHEMA), byte_tokenizer)
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert_rows(
        audit_windows(windows_df).drop("formatted_chars", "n_windows"),
        expected_audit(rows),
    )
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < sum(len(row[-1]) for row in rows) / 10
    )


def test_empty_input_returns_no_windows(spark, byte_tokenizer):
    assert (
        audit_windows(
            format_windows(create_local_dataframe(spark, [], SCHEMA), byte_tokenizer)
        ).collect()
        == []
    )


def test_generated_conversations_round_trip(spark, small_tables, byte_tokenizer):
    rows = read_rows(small_tables, "conversations", "conv_id", "turn", "role", "text")
    windows_df = format_windows(
        create_local_dataframe(spark, rows, SCHEMA), byte_tokenizer, Budget(512)
    )
    assert_rows(
        audit_windows(windows_df).drop("formatted_chars", "n_windows"),
        expected_audit(rows),
    )
