"""Tests that the class-based language model is a valid distribution, recovers known classes and matches reference scores."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from basketlift.llm import exchange, packed_counts
from basketlift.llm.class_model import MIN_WORD_COUNT, N_ENDINGS, ClassModel
from basketlift.llm.exchange import log_likelihood, move_to_best_class
from tests.comparing import assert_same_rows
from tests.llm.corpora import DOCS_SCHEMA, lower_ascii, generate_text, split_words

# Synthetic grammar: each sentence has one word from each class, in this order.
WORD_CLASSES = [
    ["the", "a", "some"],
    ["cat", "dog", "émeu", "fox"],
    ["sleeps", "runs", "eats"],
]


def generate_sentences(rng: random.Random, n_sentences: int) -> str:
    return " ".join(
        rng.choice(word_class)
        for _ in range(n_sentences)
        for word_class in WORD_CLASSES
    )


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), ""]


def get_unit_ids(model: ClassModel, words: list[str]) -> np.ndarray:
    encoded = model.lexicon.read(pa.array(words))
    return np.array(
        list(
            map(
                dict(zip(encoded.tokens.vocabulary.to_pylist(), encoded.units)).get,
                words,
            )
        )
    )


def get_word_classes(model: ClassModel, words: list[str]) -> dict[str, int]:
    return dict(zip(words, model.classes[get_unit_ids(model, words)]))


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = random.Random(0)
    return (
        [generate_sentences(rng, 8).capitalize() for _ in range(150)]
        + [generate_text(rng, 20) for _ in range(10)]
        + [None, ""]
    )


@pytest.fixture(scope="module")
def model(spark, training) -> ClassModel:
    docs_df = spark.createDataFrame(list(enumerate(training)), DOCS_SCHEMA)
    return ClassModel.fit(docs_df, n_classes=5)


def test_fit_recovers_grammar_word_classes(model):
    learned_classes = [
        set(get_word_classes(model, word_class).values()) for word_class in WORD_CLASSES
    ]
    assert [len(classes) for classes in learned_classes] == [1, 1, 1] and len(
        set.union(*learned_classes)
    ) == 3


def test_each_frequent_word_is_a_separate_clustering_unit(spark):
    # Synthetic words with the same suffix, and enough of them that a pair of word IDs needs more than 32 bits.
    n_words = 66_000
    docs_df = spark.range(n_words).selectExpr(
        f"repeat(concat(id, 'ing '), {MIN_WORD_COUNT} - int(id = 0)) AS text"
    )
    model = ClassModel.fit(docs_df, n_classes=4, sweeps=1)
    unit_ids = get_unit_ids(model, [f"{i}ing" for i in range(n_words)])
    assert (
        len(set(unit_ids)) == n_words and unit_ids[0] <= N_ENDINGS < unit_ids[1:].min()
    )
    assert model.n_tokens == n_words * (MIN_WORD_COUNT + 1) - 1
    assert set(model.classes[unit_ids]) == {1, 2, 3}


def test_scores_match_reference_implementation(table, model, training):
    rows = [
        *enumerate([*training[140:], "THE Émeu unheard", " \n", "the cat " * 100_000]),
        *[(None, "a ka")] * 2,
    ]
    word_counts = Counter(token for text in training for token in tokenize(text))
    classes = get_word_classes(
        model,
        list({*word_counts, *(token for _, text in rows for token in tokenize(text))}),
    )
    transition_counts = Counter(
        (classes[a], classes[b])
        for text in training
        for a, b in pairwise(["", *tokenize(text)])
    )
    class_tokens = Counter(b for _, b in transition_counts.elements())
    class_types = Counter(map(classes.get, word_counts))
    n_tokens = word_counts.total()

    def bigram_probability(previous: str, word: str) -> float:
        a, b = classes[previous], classes[word]
        transition_prob = (
            transition_counts[a, b] + 5 * (class_tokens[b] + 0.5) / (n_tokens + 2.5)
        ) / (class_tokens[a] + 5)
        return (
            transition_prob
            * (word_counts[word] + 0.5)
            / (class_tokens[b] + 0.5 * (class_types[b] + bool(word)))
        )

    scored_rows = model.score(
        table(DOCS_SCHEMA, *rows).selectExpr("*", "1 AS score", "2 AS key")
    ).collect()
    assert len(scored_rows) == len(rows) and (model.n_tokens, model.n_words) == (
        n_tokens,
        len(word_counts),
    )
    for row in scored_rows:
        tokens = tokenize(dict(rows)[row.doc_id])
        expected_unigram = sum(
            math.log10(
                (word_counts[word] + 0.5) / (n_tokens + 0.5 * (len(word_counts) + 1))
            )
            for word in tokens
        )
        expected_score = sum(
            map(math.log10, map(bigram_probability, ["", *tokens], tokens))
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(word in word_counts for word in tokens),
        )
        assert (row.score, row.unigram_score) == pytest.approx(
            (expected_score, expected_unigram)
        )
        assert row.perplexity == pytest.approx(10 ** (-expected_score / len(tokens)))


def test_join_fallback_for_out_of_lexicon_words_matches_full_lexicon(
    table, monkeypatch
):
    monkeypatch.setattr(exchange, "MIN_SHARDS", 3)
    rng = random.Random(0)
    texts = [*(generate_text(rng, 80) for _ in range(150)), "ka ka ka", "", None]
    docs_df = table(DOCS_SCHEMA, *enumerate(texts), (0, texts[0])).coalesce(2)
    full_model, capped_model = (
        ClassModel.fit(docs_df, n_classes=6, sweeps=1, lexicon_size=size)
        for size in (1000, 7)
    )
    assert (
        len(capped_model.lexicon.hashes) == 8
        and capped_model.other_classes.count()
        == len(full_model.lexicon.hashes) - 8
        > 40
    )
    assert_same_rows(capped_model.score(docs_df), full_model.score(docs_df))


def test_packed_counts_round_trip_any_integer_width():
    keys = np.array([0, 3, 2**40, 2**62])
    counts = np.array([1, 2**33, 255, 256])
    packed = packed_counts.pack_counts(keys, counts, np.array([7, 300, 7, 7]))
    key_deltas, decoded_counts = (
        [packed_counts.from_bytes(cell) for cell in packed[column]]
        for column in ("gaps", "counts")
    )
    assert [deltas.cumsum().tolist() for deltas in key_deltas] == [
        [0, 2**40, 2**62],
        [3],
    ]
    assert [values.tolist() for values in decoded_counts] == [
        [1, 255, 256],
        [2**33],
    ] and packed["part"].to_pylist() == [7, 300]


def test_exchange_breaks_ties_by_lowest_class_id():
    class_bigrams = np.zeros((4, 4))
    boundary_counts = np.array([5.0, 0, 0, 0])
    class_bigrams[0, 3] = class_bigrams[3, 0] = 5
    assert (
        move_to_best_class(class_bigrams, 3, boundary_counts, boundary_counts, 0) == 1
    )


def test_word_order_matters_on_unseen_text(table, model):
    fluent = generate_sentences(random.Random(1), 30)
    scrambled = " ".join(random.Random(2).sample(fluent.split(), 90))
    fluent_row, scrambled_row = (
        model.score(table(DOCS_SCHEMA, (1, fluent), (2, scrambled)))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        fluent_row.score > fluent_row.unigram_score + 30
        and scrambled_row.score < scrambled_row.unigram_score
    )


def test_incremental_exchange_matches_full_recomputation():
    rng = np.random.default_rng(0)
    bigrams = rng.integers(0, 30, (12, 12)) * rng.integers(0, 2, (12, 12))
    classes = np.append(0, rng.integers(1, 4, 11))

    def count_class_bigrams(assignment: np.ndarray) -> np.ndarray:
        return np.eye(4)[assignment].T @ bigrams @ np.eye(4)[assignment]

    for word in range(1, 12):
        others_one_hot = np.eye(4)[classes] * (np.arange(12) != word)[:, None]
        class_bigrams = count_class_bigrams(classes)
        candidates = [
            np.where(np.arange(12) == word, class_id, classes) for class_id in (1, 2, 3)
        ]
        context_counts = (
            bigrams[word] @ others_one_hot,
            bigrams[:, word] @ others_one_hot,
            bigrams[word, word],
        )
        best_class = move_to_best_class(class_bigrams, classes[word], *context_counts)
        classes = max(
            candidates,
            key=lambda candidate: log_likelihood(count_class_bigrams(candidate)),
        )
        assert best_class == classes[word] and np.array_equal(
            class_bigrams, count_class_bigrams(classes)
        )


def test_handles_empty_input(table):
    untrained_model = ClassModel.fit(table(DOCS_SCHEMA), n_classes=4)
    assert untrained_model.score(table(DOCS_SCHEMA)).collect() == []
    (row,) = untrained_model.score(table(DOCS_SCHEMA, (1, "two words"))).collect()
    assert (row.n_known, row.perplexity, row.unigram_score) == (
        0,
        pytest.approx(4),
        pytest.approx(0),
    )
