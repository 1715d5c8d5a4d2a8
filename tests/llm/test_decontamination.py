"""Tests that the q-gram filter finds every match within the edit budget and none beyond it."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlift.errors import InputError
from basketlift.llm import decontamination, qgram_filter
from basketlift.llm.decontamination import (
    MatchRule,
    decontaminate,
    find_contamination,
    find_too_short_items,
)
from basketlift.llm.qgram_filter import PassageIndex
from basketlift.sources.scratch import materialize_columnar
from tests.llm.corpora import DOCS_SCHEMA, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between the passage and any substring of the text."""
    prev_row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        curr_row = [i]
        for j, text_char in enumerate(text):
            curr_row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return min(prev_row)


def add_typos(
    rng: random.Random, text: str, n_edits: int, letters: str = "xyzé"
) -> str:
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(text)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        text = text[:pos] + rng.choice(letters) * n_inserted + text[pos + n_deleted :]
    return text


@settings(deadline=None, max_examples=60)
@given(
    st.integers(),
    st.sampled_from(["ab", "abcš ", "abcdefghijklmnop"]),
    st.sampled_from([0, 0.05, 0.125]),
)
def test_batched_search_matches_brute_force(seed, letters, edit_rate):
    rng = random.Random(seed)

    def random_string(min_len: int, max_len: int) -> str:
        return "".join(rng.choices(letters, k=rng.randint(min_len, max_len)))

    passages = [random_string(8, 60) for _ in range(3)] + [letters[0] * 30]
    texts = [
        random_string(0, 2)
        + add_typos(rng, text, rng.randrange(7), letters)
        + random_string(0, 40)
        for text in passages * 2
    ]
    index = PassageIndex.of(passages, edit_rate)
    actual = {}
    with pytest.MonkeyPatch.context() as patch:
        for name, value in {
            "CHARS_AT_ONCE": 300,
            "HITS_AT_ONCE": 100,
            "ALIGNMENTS_AT_ONCE": 50,
        }.items():
            patch.setattr(qgram_filter, name, value)
        for text_idx, passage_idx, edits, _ in (
            hit for batch in index.search(texts) for hit in zip(*batch)
        ):
            actual[text_idx, passage_idx] = min(
                edits, actual.get((text_idx, passage_idx), edits)
            )
    distances = {
        (i, j): substring_edit_distance(passages[j], texts[i])
        for i in range(len(texts))
        for j in range(len(passages))
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= index.budgets[pair[1]]
    }


@pytest.mark.parametrize("chars_per_index", [decontamination.CHARS_PER_INDEX, 300])
def test_flags_edited_and_partial_copies_but_not_clean_documents(
    table, monkeypatch, chars_per_index
):
    monkeypatch.setattr(decontamination, "CHARS_PER_INDEX", chars_per_index)
    rng = random.Random(0)
    long_item = generate_text(rng, 70)
    short_item = "Which Straße leads to the old mill?"
    benchmark = table(
        ITEMS_SCHEMA,
        (1, long_item),
        (2, short_item),
        (2, short_item),
        (None, short_item),
        (3, "ka"),
        (4, None),
        (5, ""),
    )
    snippets = [
        long_item,
        add_typos(rng, long_item, 12),
        long_item[90:250],
        long_item.replace(" ", " \n"),
        short_item.upper(),
        long_item[:60],
        "ka",
    ]
    docs = table(
        DOCS_SCHEMA,
        *(
            (doc_id, f"{generate_text(rng, 50)} {text} {generate_text(rng, 50)}")
            for doc_id, text in enumerate(snippets)
        ),
    )
    report = find_contamination(docs, benchmark).orderBy("doc_id")
    assert (
        report.select("contaminated", "n_items").collect()
        == [(True, 1)] * 4 + [(True, 2)] + [(False, 0)] * 2
    )


@pytest.mark.parametrize("chars_per_piece", [1 << 13, 70])
def test_finds_partial_quotes_at_every_offset(table, monkeypatch, chars_per_piece):
    monkeypatch.setattr(
        decontamination, "CHARS_PER_PIECE", chars_per_piece, raising=False
    )
    # A synthetic benchmark item and quotes from it, some deliberately corrupted.
    rng = random.Random(1)
    item = generate_text(rng, 70)
    words = item.split()
    passages = [item[start : start + 100] for start in range(len(item) - 99)]
    quotes = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    quotes += passages + [add_typos(rng, passage, 10) for passage in passages]
    quotes = [quote for quote in quotes if "  " not in quote]
    too_short = [
        " ".join(words[start : start + 12]) for start in range(len(words) - 11)
    ]
    docs = table(
        DOCS_SCHEMA,
        *(
            (doc_id, f"{'#' * 30}{text}{'#' * 30}")
            for doc_id, text in enumerate(quotes + too_short)
        ),
    )
    report = (
        find_contamination(docs, table(ITEMS_SCHEMA, (1, item)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.contaminated for row in report] == [True] * len(quotes) + [False] * len(
        too_short
    )


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnop"])
def test_matched_items_equal_brute_force_over_all_windows(table, letters):
    # Synthetic benchmark items and deliberately corrupted substrings of them.
    rng = random.Random(0)
    rule = MatchRule(passage_chars=30)
    items = ["".join(rng.choices(letters, k=70)) for _ in range(2)] + [letters[:2] * 35]
    texts = [
        add_typos(rng, item[start : start + 31], rng.randrange(7), letters)
        for item in items
        for start in range(45)
    ]
    report = find_contamination(
        table(DOCS_SCHEMA, *enumerate(texts)),
        table(ITEMS_SCHEMA, *enumerate(items)),
        rule,
    ).collect()
    for row in report:
        distances = [
            min(
                substring_edit_distance(item[start : start + 30], texts[row.doc_id])
                for start in range(41)
            )
            for item in items
        ]
        actual = {
            match.item_id: match.edits
            for match in sorted(row.matches, key=lambda match: -match.edits)
        }
        assert actual == {
            item_id: edits
            for item_id, edits in enumerate(distances)
            if edits < 30 // qgram_filter.Q
        }


@pytest.mark.parametrize(
    ("shards_per_scan", "n_scans"), [(decontamination.SHARDS_PER_SCAN, 1), (6, 2)]
)
def test_shards_share_a_scan_and_match_brute_force(
    table, monkeypatch, metered, shards_per_scan, n_scans
):
    # Synthetic items that fill twelve shards, with deliberately corrupted copies among many short documents.
    monkeypatch.setattr(decontamination, "CHARS_PER_INDEX", 120)
    monkeypatch.setattr(decontamination, "SHARDS_PER_SCAN", shards_per_scan)
    rng = random.Random(0)
    items = ["".join(rng.choices("abcdefgh", k=40)) for _ in range(36)]
    texts = [
        f"{add_typos(rng, item, rng.randrange(9))} {rng.choice(items)}"
        for item in items
    ]
    docs = materialize_columnar(
        table(DOCS_SCHEMA, *enumerate(texts), *[(-1, "clean")] * 10_000)
    )
    with metered() as metrics:
        report = find_contamination(docs, table(ITEMS_SCHEMA, *enumerate(items)))
    assert metrics.rows_read // 10_000 == n_scans
    actual = report.selectExpr("doc_id", "inline(matches)").select(
        "doc_id", "item_id", "edits"
    )
    distances = [
        (i, j, substring_edit_distance(item, text))
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
    ]
    assert sorted(actual.collect()) == [match for match in distances if match[2] <= 4]


@pytest.mark.parametrize("operator", [decontaminate, find_contamination])
def test_scan_runs_search_udf_once_and_materializes_only_matches(
    table, monkeypatch, plan_of, operator
):
    scans = []

    def materialize_spy(df):
        plan = plan_of(df)
        materialized_df = materialize_columnar(df)
        if "search(" in plan:
            scans.append(
                (
                    plan.count("ArrowEvalPython"),
                    materialized_df.select("row_key.doc_id", "match.item_id").collect(),
                )
            )
        return materialized_df

    monkeypatch.setattr(decontamination, "materialize_columnar", materialize_spy)
    item = "what is the capital of the made-up land"
    docs = materialize_columnar(table(DOCS_SCHEMA, (1, item), (2, "clean"), (3, None)))
    operator(docs, table(ITEMS_SCHEMA, (9, item)))
    assert scans == [(1, [(1, 9)])]


def test_short_items_require_full_match_and_too_short_items_are_reported(table, caplog):
    benchmark = table(
        ITEMS_SCHEMA,
        (1, "What is 17 times 23?"),
        (2, "the red fox"),
        (3, " 2 + 2 "),
        (4, " "),
    )
    expected_by_text = {
        "Quiz:what is 17  TIMES 23?Think.": [(1, 0, 0, 25)],
        "what is 17 times 24?": [],
        "somewhat is 17 times 23?": [],
        "the red foxes, the red fox.": [(2, 0, 0, 26)],
        "2 + 2": [],
    }
    report = find_contamination(
        table(DOCS_SCHEMA, *enumerate(expected_by_text)), benchmark
    ).orderBy("doc_id")
    assert [row.matches for row in report.collect()] == list(expected_by_text.values())
    assert (
        find_too_short_items(benchmark).collect() == [(3, "2 + 2")]
        and "1 benchmark items" in caplog.text
    )


def test_reports_disjoint_quotes_as_separate_matches(table):
    item = "".join(random.Random(0).choices("abcdefghijklmnop", k=500))
    docs = table(DOCS_SCHEMA, (1, f"{item[23:123]} and {item[371:471]}"))
    assert find_contamination(docs, table(ITEMS_SCHEMA, (7, item))).first().matches == [
        (7, 23, 0, 100),
        (7, 371, 0, 205),
    ]


def test_edge_case_rows_and_column_name_collisions(table):
    item = "what is the capital of the made-up land"
    filler = generate_text(random.Random(0), 300_000)
    rows = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, item),
        (None, "clean"),
        (2, None),
        (3, ""),
    ]
    rows.append((4, f"{filler} {item}"))
    docs = table(DOCS_SCHEMA, *rows).selectExpr("*", "7 AS row_key", "8 AS matches")
    benchmark = table(ITEMS_SCHEMA, (9, item))
    assert decontaminate(docs, benchmark).orderBy("doc_id").collect() == [
        (None, "clean", 7, 8),
        (1, "clean", 7, 8),
        (2, None, 7, 8),
        (3, "", 7, 8),
    ]
    report = find_contamination(docs, benchmark)
    assert report.count() == len(rows)
    assert report.filter("doc_id = 4").first().matches == [
        (9, 0, 0, len(filler) + 1 + len(item))
    ]


def test_empty_inputs_and_invalid_edit_rate(table):
    assert find_contamination(
        table(DOCS_SCHEMA, (1, "text")), table(ITEMS_SCHEMA)
    ).collect() == [(1, False, 0, [])]
    assert (
        find_contamination(
            table(DOCS_SCHEMA), table(ITEMS_SCHEMA, (1, "long enough to be looked for"))
        ).collect()
        == []
    )
    with pytest.raises(InputError):
        MatchRule(edit_rate=0.3)
