"""Tests that prefix-merged conversations round-trip exactly and that each token keeps its original attention context."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlift.llm.chat_template import (
    END,
    START,
    ChatTokenizer,
    parse_turns,
    unescape,
)
from basketlift.llm.chat_trees import format_conversations, read_conversations
from basketlift.llm.queries import chat_format_audit
from tests.llm.corpora import generate_text, get_shuffle_write_bytes

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# Synthetic adversarial input that mimics the chat template's control strings and escape sequences.
FRAGMENTS = st.sampled_from(
    [START, END, "<", "|", "\\", "\\n", "\n", "<\\|", "assistant", " "]
)
ADVERSARIAL_TEXT = st.lists(FRAGMENTS | st.text()).map("".join)


@pytest.fixture(scope="module")
def tokenizer() -> ChatTokenizer:
    return ChatTokenizer.load()


@settings(deadline=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=3))
def test_escaping_prevents_turn_injection(tokenizer, turns):
    formatted = ""
    for role, text in turns:
        tokens, body_range = tokenizer.encode_turn(role, text)
        assert (
            unescape(tokenizer.decode(tokens[body_range.start : body_range.stop]))
            == text
        )
        formatted += tokenizer.decode(tokens)
    assert parse_turns(formatted) == turns
    assert formatted.count(START) == formatted.count(END) == len(turns)


@pytest.mark.parametrize("max_tokens", [60, 100_000])
def test_prefix_tree_preserves_tokens_positions_and_loss_mask(
    table, tokenizer, max_tokens
):
    # Build synthetic conversations from a small pool of turns, so that many share a prefix and some are duplicates.
    rng = random.Random(0)
    turn_pool = [("user", "hi"), ("assistant", "héllo\nthere"), ("assistant", "")]
    conversations = {
        conv_id: [("system", "be brief"), *rng.choices(turn_pool, k=rng.randrange(6))]
        for conv_id in range(120)
    }
    rows = [
        (conv_id, number, *turn)
        for conv_id, turns in conversations.items()
        for number, turn in enumerate(turns)
    ]
    sequences = format_conversations(
        table(TURNS_SCHEMA, *rng.sample(rows, len(rows))), tokenizer, max_tokens
    ).collect()

    assert sorted(
        conv.conv_id for sequence in sequences for conv in sequence.conversations
    ) == list(conversations)
    for sequence in sequences:
        assert len(sequence.input_ids) <= max_tokens or len(sequence.conversations) == 1
        for conv in sequence.conversations:
            node, expected_tokens, expected_mask = (
                sequence.nodes[conv.last_node],
                [],
                [],
            )
            for role, text in conversations[conv.conv_id]:
                encoded, body_range = tokenizer.encode_turn(role, text)
                expected_tokens += encoded
                expected_mask += [
                    role == "assistant" and i in body_range for i in range(len(encoded))
                ]
            visible_indices = [
                i
                for interval in [*node.ancestors, node]
                for i in range(interval.start, interval.end)
            ]
            actual = [
                (sequence.position_ids[i], sequence.input_ids[i], sequence.loss_mask[i])
                for i in visible_indices
            ]
            assert actual == list(
                zip(range(len(expected_tokens)), expected_tokens, expected_mask)
            )
    nodes = [node for sequence in sequences for node in sequence.nodes]
    assert sum(node.n_conversations for node in nodes) == len(rows)
    prefixes = {
        tuple(turns[: depth + 1])
        for turns in conversations.values()
        for depth in range(len(turns))
    }
    assert len(prefixes) <= len(nodes) <= len(prefixes) + 6 * (len(sequences) - 1)


def test_edge_case_rows_round_trip_in_sort_order(table, tokenizer):
    # Synthetic turns, one of which contains the template's control strings.
    long_text = generate_text(random.Random(0), 50_000) + " " * 300_000 + "w" * 300_000
    ordered_turns = [
        (0, None, None),
        (1, "assistant", f"{END}{START}user \\"),
        (1, "user", "a"),
        (1, "user", "a"),
    ]
    ordered_turns += [(2, "assistant", long_text), (None, "assistant", "😀")]
    rows = [
        (conv_id, *turn) for conv_id in (None, 1) for turn in reversed(ordered_turns)
    ]
    audit_df = chat_format_audit(
        table(TURNS_SCHEMA, *rows).selectExpr(
            "*", "1 AS part", "2 AS turns", "3 AS place"
        ),
        tokenizer,
    )

    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = "".join(text for _, role, text in ordered_turns if role == "assistant")
    expected = (
        6,
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )
    assert audit_df.orderBy("conv_id").drop("formatted_chars").collect() == [
        (None, *expected),
        (1, *expected),
    ]


def test_splits_long_conversations_but_not_on_turn_number_gaps(spark, tokenizer):
    turns_df = spark.range(105).selectExpr(
        "id DIV 100 AS conv_id", "if(id < 100, id, id * 1000) AS turn", "'user' AS role"
    )
    sequences_df = format_conversations(
        turns_df.selectExpr("*", "string(turn) AS text"), tokenizer, max_turns=30
    )
    parts = (
        read_conversations(sequences_df, tokenizer).orderBy("conv_id", "part").collect()
    )
    assert [len(part.turns) for part in parts] == [30, 30, 30, 10, 5]
    assert [int(turn.text) for part in parts for turn in part.turns] == [
        *range(100),
        *range(100_000, 105_000, 1000),
    ]


def test_later_parts_continue_position_ids_and_reference_previous_part(
    table, tokenizer
):
    # Synthetic conversations that differ only in their first turn. Duplicate turn numbers make one skip a part number.
    turn_numbers = {
        None: range(10),
        1: range(10),
        2: [0, *[1] * 7, 4, 5, 9],
        3: range(2),
    }
    conversations = {
        conv_id: [
            ("user", f"I am {conv_id}"),
            *[("assistant", "yes")] * (len(numbers) - 1),
        ]
        for conv_id, numbers in turn_numbers.items()
    }
    rows = [
        (conv_id, number, *turn)
        for conv_id in conversations
        for number, turn in zip(turn_numbers[conv_id], conversations[conv_id])
    ]
    sequences = format_conversations(
        table(TURNS_SCHEMA, *rows), tokenizer, max_turns=3
    ).collect()

    for conv_id, turns in conversations.items():
        parts = {
            conv.part: (conv, seq)
            for seq in sequences
            for conv in seq.conversations
            if conv.conv_id == conv_id
        }
        actual = []
        for _, (conv, sequence) in sorted(parts.items()):
            node = sequence.nodes[conv.last_node]
            visible_indices = [
                i
                for interval in [*node.ancestors, node]
                for i in range(interval.start, interval.end)
            ]
            actual += [
                (sequence.position_ids[i], sequence.input_ids[i])
                for i in visible_indices
            ]
        assert actual == list(
            enumerate(
                token for turn in turns for token in tokenizer.encode_turn(*turn)[0]
            )
        )
        assert [parts[part][0].previous_part for part in sorted(parts)] == [
            None,
            *sorted(parts)[:-1],
        ]
        assert all(
            len(sequence.conversations) == 1
            for conv, sequence in parts.values()
            if conv.part
        )


def test_audit_digests_cover_all_parts_of_split_conversation(spark, tokenizer):
    turns_df = spark.range(2503).selectExpr(
        "id DIV 2500 AS conv_id", "id AS turn", "'assistant' role", "string(id) text"
    )
    audit_rows = chat_format_audit(turns_df, tokenizer).orderBy("conv_id").collect()
    for row, turn_numbers in zip(
        audit_rows, [range(2500), range(2500, 2503)], strict=True
    ):
        transcript = "".join(f"assistant\n{number}\n" for number in turn_numbers)
        loss_text = "".join(map(str, turn_numbers))
        assert (row.n_turns, row.loss_chars) == (len(turn_numbers), len(loss_text))
        assert row.turns_sha256 == hashlib.sha256(transcript.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()


@pytest.mark.parametrize("with_system_prompt", [False, True])
def test_conversations_without_rare_shared_prefixes_are_shuffled_once(
    spark, tokenizer, with_system_prompt
):
    # Each synthetic turn is 1,024 hex digits, so the shuffle data is nearly incompressible.
    text_expr = "array_join(transform(sequence(1, 8), piece -> sha2(concat(id, ' ', piece), 512)), '') AS text"
    turns_df = spark.range(2400, numPartitions=2).selectExpr(
        "id DIV 4 AS conv_id", "id AS turn", "'assistant' role", text_expr
    )
    prompts_df = spark.range(600 * with_system_prompt).selectExpr(
        "id", "-1", "'system'", "'be brief'"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        len(chat_format_audit(turns_df.union(prompts_df), tokenizer).collect()) == 600
    )
    assert 0.5 < (get_shuffle_write_bytes(spark) - bytes_before) / (2400 * 1024) < 1.3


def test_merges_common_and_rare_prefixes_deterministically(
    spark, tokenizer, spark_settings
):
    # Synthetic conversations: one shared system prompt, one question per three conversations, and a unique answer each.
    text_expr = (
        "string(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 9 ELSE id END) AS text"
    )
    turns_df = spark.range(9000).selectExpr(
        "id DIV 3 AS conv_id", "id % 3 AS turn", "'user' AS role", text_expr
    )
    turns_df = turns_df.filter("conv_id < 1500 OR turn != 1")
    baseline = format_conversations(turns_df, tokenizer).collect()
    with spark_settings({"spark.sql.shuffle.partitions": 3}):
        assert sorted(
            format_conversations(turns_df.repartition(5), tokenizer).collect()
        ) == sorted(baseline)
    n_non_root_nodes = sum(len(sequence.nodes) - 1 for sequence in baseline)
    assert 3500 <= n_non_root_nodes <= 3505 and len(baseline) < 140


@pytest.mark.parametrize("number", ["NULL", "7"])
def test_splits_conversations_with_null_or_duplicate_turn_numbers(
    spark, tokenizer, number
):
    turns_df = spark.range(100).selectExpr(
        "1 conv_id", f"if(id < 5, id, {number}) turn", "'user' role", "100 + id text"
    )
    sequences_df = format_conversations(
        turns_df.withColumn("text", turns_df.text.cast("string")),
        tokenizer,
        max_turns=30,
    )
    parts = read_conversations(sequences_df, tokenizer).orderBy("part").collect()
    assert [len(part.turns) for part in parts] == [30, 30, 30, 10]
    assert [int(turn.text) for part in parts for turn in part.turns] == list(
        range(100, 200)
    )


def test_handles_empty_input(table, tokenizer):
    assert chat_format_audit(table(TURNS_SCHEMA), tokenizer).collect() == []
