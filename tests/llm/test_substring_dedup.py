"""Tests that substring deduplication is exact across runs, document boundaries and bundles."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.llm import bundles, substring_dedup
from basketlift.llm.arrays import mix64
from basketlift.llm.dictionaries import WindowDictionary
from basketlift.llm.recompression import compute_anchors
from basketlift.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    DOCS_SCHEMA,
    apply_random_edits,
    generate_text,
    split_words,
)

WORD = st.integers(1, 4)


def reference_substring_dedup(
    docs: dict[int, str], window: int
) -> dict[int, list[str]]:
    first_doc_by_ngram, remaining_words = {}, {}
    for doc_id in sorted(docs):
        words, removed = split_words(docs[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + window))
        remaining_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed
        ]
    return remaining_words


@settings(deadline=None, max_examples=300)
@given(
    st.lists(WORD, min_size=1, max_size=60),
    st.lists(st.lists(WORD, max_size=9), min_size=3),
)
def test_window_anchor_is_independent_of_context(passage, prefixes):
    text, starts = [], []
    for prefix in prefixes:
        starts.append(len(text) + len(prefix))
        text += prefix + passage
    assert (
        len(
            set(
                compute_anchors(
                    mix64(np.array(text, np.uint64)), np.array(starts), len(passage)
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize(("window", "most_per_word"), [(13, 0.65), (50, 0.35)])
def test_anchors_are_shared_by_adjacent_windows_but_not_unrelated_ones(
    window, most_per_word
):
    words = mix64(np.random.default_rng(0).integers(1, 1000, 20_000).astype(np.uint64))
    anchors = compute_anchors(words, np.arange(len(words) - window + 1), window)
    assert len(set(anchors)) < most_per_word * len(words)
    assert not set(anchors[:9000]) & set(anchors[10_000:])


@pytest.mark.parametrize(
    ("window", "n_rounds"), [(1, 3), (4, 3), (13, 3), (50, 3), (2, 1), (7, 5)]
)
def test_matches_brute_force(table, monkeypatch, window, n_rounds):
    monkeypatch.setattr(bundles, "BUNDLE_BYTES", 3000)
    rng = random.Random(window)
    passage = generate_text(rng, 60)
    base_text = generate_text(rng, 120)
    texts = [
        f"{generate_text(rng, rng.randrange(40))} {passage} {generate_text(rng, rng.randrange(40))}"
        for _ in range(20)
    ]
    texts += [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(60)]
    texts += [generate_text(rng, rng.randrange(150), ["a", "b"]) for _ in range(40)]
    texts += [
        "a " * length + "c" for length in (window - 1, window, window + 1, 200)
    ] + ["x y " * 40, "y x " * 30]
    docs = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    actual = remove_repeated_passages(
        table(DOCS_SCHEMA, *docs.items()), window, n_rounds
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in actual
    } == reference_substring_dedup(docs, window)
    for row in actual:
        words = split_words(docs[row.doc_id])
        removed = {pos for span in row.removed_spans for pos in range(*span)}
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [
            word for pos, word in enumerate(words) if pos not in removed
        ] == split_words(row.text)


def test_symbol_matching_alone_removes_most_of_long_repeats_without_false_positives(
    table, monkeypatch
):
    class NoMatchDictionary(WindowDictionary):
        def read(self, replies):
            memo, matches = WindowDictionary.read(self, replies)
            return memo, np.zeros_like(matches)

    monkeypatch.setattr(substring_dedup, "WindowDictionary", NoMatchDictionary)
    rng = random.Random(0)
    passage = generate_text(rng, 3000)
    docs = {
        doc_id: f"{generate_text(rng, 80)} {apply_random_edits(rng, passage, doc_id % 3)} {generate_text(rng, 80)}"
        for doc_id in range(20)
    }
    actual = {
        row.doc_id: row
        for row in remove_repeated_passages(
            table(DOCS_SCHEMA, *docs.items()), 13
        ).collect()
    }

    seen = set()
    n_duplicate_words = sum(
        len(split_words(docs[key])) - len(remaining)
        for key, remaining in reference_substring_dedup(docs, 13).items()
    )
    for doc_id, text in docs.items():
        words = split_words(text)
        windows = [tuple(words[start : start + 13]) for start in range(len(words) - 12)]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(13)
        }
        assert {
            pos for span in actual[doc_id].removed_spans for pos in range(*span)
        } <= duplicate_positions
        seen.update(windows)
    assert (
        0.85 * n_duplicate_words
        < sum(row.n_removed for row in actual.values())
        < n_duplicate_words
    )


def test_symbols_do_not_span_rows_with_same_doc_id(table, monkeypatch):
    monkeypatch.setattr(
        bundles.DocumentBundles,
        "of",
        lambda docs: bundles.DocumentBundles(docs.withColumn("bundle", F.lit(0)), 3),
    )
    rows = [(1, "a " * 20), (1, "b " * 20), (2, "a " * 20 + "b " * 20), (3, "a a b b")]
    deduped_df = remove_repeated_passages(table(DOCS_SCHEMA, *rows), 4)
    assert sorted(deduped_df.select("doc_id", "n_removed").collect()) == [
        (1, 0),
        (1, 0),
        (2, 40),
        (3, 4),
    ]


def test_handles_nulls_duplicate_ids_whitespace_and_unicode(table):
    rows = [
        (1, " é\tb\x0bc  é b c\n"),
        (1, " é\tb\x0bc  é b c\n"),
        (2, "  keep\n\né b\r\nc\nme\xa0too "),
        (3, "é b c"),
        (4, None),
        (5, ""),
        (6, " \n"),
        (7, "É b c"),
        (7, "x é b c"),
        (None, "é b c d e f"),
        (None, "d e f"),
    ]
    deduped_df = remove_repeated_passages(table(DOCS_SCHEMA, *rows), 3).select(
        "doc_id", "text", "n_words", "n_removed"
    )
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        [
            (*rows[0], 6, 0),
            (*rows[0], 6, 0),
            (2, "  keep\n\nme\xa0too ", 5, 3),
            (3, "", 3, 3),
            (4, None, 0, 0),
            (5, "", 0, 0),
            (6, " \n", 0, 0),
            (7, "É b c", 3, 0),
            (7, "x ", 4, 3),
            (None, "d e f", 6, 3),
            (None, "d e f", 3, 0),
        ],
        key=str,
    )


def test_deduplicates_very_long_text(table):
    text = generate_text(random.Random(0), 400_000) + " " + "w" * 1_000_000
    deduped_df = remove_repeated_passages(
        table(DOCS_SCHEMA, (1, text), (2, text + " more"))
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {1: text, 2: "more"}


def test_extra_columns_pass_through_despite_name_collisions(table):
    docs = table(
        f"{DOCS_SCHEMA}, bundle string, carried_0 int, n_words string, `a.b` int",
        (1, "a", "x", 7, "old", None),
    )
    deduped_df = remove_repeated_passages(
        docs.withColumns({"tags": F.expr("map('k', 1)"), "seen": F.current_timestamp()})
    )
    assert deduped_df.drop("seen").first().asDict() == {
        "doc_id": 1,
        "text": "a",
        "bundle": "x",
        "carried_0": 7,
        "n_words": 1,
        "a.b": None,
        "tags": {"k": 1},
        "n_removed": 0,
        "removed_spans": [],
    }


def test_accepts_empty_input_and_rejects_zero_window_or_rounds(table):
    assert remove_repeated_passages(table(DOCS_SCHEMA)).collect() == []
    with pytest.raises(InputError):
        remove_repeated_passages(table(DOCS_SCHEMA), 0)
    with pytest.raises(InputError):
        remove_repeated_passages(table(DOCS_SCHEMA), n_rounds=0)


def test_text_shuffle_is_reused_across_all_four_passes(spark, sample_dir):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduped_df.collect()
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 3
    )
