"""Tests that the Jaccard join is exact, regardless of how sets are packed and posting lists are split."""

import random
import time
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlift.llm import jaccard_join
from basketlift.llm.bundles import store_and_release
from basketlift.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from basketlift.llm.set_relations import DeltaEncodedSets, derive_overlaps, probe_lists
from tests.llm.corpora import (
    DOCS_SCHEMA,
    apply_random_edits,
    linked_groups,
    lower_ascii,
    generate_text,
    split_words,
)

SETS = st.lists(st.frozensets(st.integers(0, 30), min_size=1), min_size=1, max_size=6)


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


@settings(deadline=None)
@given(SETS, SETS)
def test_derived_overlaps_equal_intersection_sizes(left_sets, right_sets):
    def delta_encode(sets):
        return DeltaEncodedSets.of(
            np.array([token for tokens in sets for token in tokens]),
            np.array(list(map(len, sets))),
        )

    assert derive_overlaps(
        delta_encode(left_sets), delta_encode(right_sets)
    ).tolist() == [[len(a & b) for b in right_sets] for a in left_sets]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(8, 20), st.integers(0, 7)), min_size=1
    ),
    st.integers(3, 10),
)
def test_probe_lists_returns_exactly_the_pairs_passing_position_filter(
    entries, threshold_tenths
):
    threshold = Fraction(threshold_tenths, 10)

    def passes_position_filter(left, right):
        max_overlap = min(left[1] - left[2], right[1] - right[2])
        return left[0] == right[0] and max_overlap >= threshold * (
            left[1] + right[1] - max_overlap
        )

    actual = set(map(frozenset, zip(*probe_lists(*np.array(entries).T, threshold))))
    assert actual == {
        frozenset([i, j])
        for i, a in enumerate(entries)
        for j, b in enumerate(entries)
        if passes_position_filter(a, b)
    }


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_matches_brute_force(table, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard_join, "PACK_SETS", 8)
    monkeypatch.setattr(jaccard_join, "LIST_PART_ROWS", 16)
    rng = random.Random(width)
    hot_text = generate_text(rng, 150)
    chain = [generate_text(rng, 100)]
    shared_prefix = generate_text(rng, 80)
    while len(chain) < 40:
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        chain
        + [apply_random_edits(rng, hot_text, rng.randrange(6)) for _ in range(120)]
        + [hot_text.upper()] * 10
    )
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(30))}" for _ in range(40)
    ]
    texts += [generate_text(rng, rng.randrange(25), ["a", "b", "c"]) for _ in range(80)]
    docs = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs.items()}
    expected = linked_groups(
        shingle_sets, lambda a, b: len(a & b) >= Fraction(threshold) * len(a | b) > 0
    )
    actual = jaccard_groups(
        table(DOCS_SCHEMA, *docs.items()), width, float(threshold)
    ).collect()
    assert {row.doc_id: (row.n_links, row.component_id) for row in actual} == expected
    assert sorted((row.doc_id, row.n_shingles) for row in actual) == sorted(
        (doc_id, len(shingle_sets[doc_id])) for doc_id in docs
    )


def test_edge_case_rows_and_pair_exactly_at_threshold(table):
    long_text = generate_text(random.Random(0), 200_000)
    rows = [
        (1, "a b c d e f g h i j k"),
        (2, "A b c d e f g h i j\nk l"),
        (3, "a b c d e f g h i j"),
        (4, None),
        (5, ""),
        (6, " "),
        (7, "é x"),
        (7, "é x"),
        (8, "É x"),
        (9, " é\tX"),
        (None, "é x"),
        (10, long_text),
        (11, long_text + " more"),
    ]
    actual = jaccard_groups(
        table(DOCS_SCHEMA, *rows).selectExpr(
            "*", "1 AS node", "2 AS size", "3 AS bundle"
        ),
        3,
        0.9,
    )
    assert actual.orderBy("doc_id").select(
        "doc_id", "component_id", "n_links"
    ).collect() == [
        (None, None, 0),
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, 0),
        (6, 6, 0),
        (7, 7, 2),
        (7, 7, 2),
        (8, 8, 0),
        (9, 7, 2),
        (10, 10, 1),
        (11, 10, 1),
    ]


def test_keeps_one_document_per_group_and_preserves_columns(table):
    docs = table(
        f"component_id string, {DOCS_SCHEMA}",
        ("x", 2, "a b"),
        ("y", 1, "A b"),
        ("z", 3, None),
        ("w", None, "a b"),
    )
    deduplicated_df = drop_near_duplicates(docs).orderBy("doc_id")
    assert deduplicated_df.collect() == [
        ("w", None, "a b"),
        ("y", 1, "A b"),
        ("z", 3, None),
    ]


def test_store_and_release_deletes_upstream_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    counts = spark.range(1000).groupBy("id").count()
    materialized_df = store_and_release(counts)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before and materialized_df.count() == 1000


def test_empty_input(table):
    assert jaccard_groups(table(DOCS_SCHEMA)).collect() == []
