"""Tests for the quality and toxicity k-NN classifiers: exact neighbour search, held-out accuracy and edge cases."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from basketlift.llm import quality, toxicity
from basketlift.llm.block_max import BlockMaxIndex
from basketlift.llm.latent import top_singular_vectors
from basketlift.llm.quality import QualityModel
from basketlift.llm.terms import SparseVectors, limit_by_hash, sample_labelled_examples
from basketlift.llm.toxicity import ToxicityModel, fit_platt_scaling
from tests.llm.corpora import DOCS_SCHEMA, generate_text

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
# Nonsense words used as placeholders for insults.
INSULTS = ["grobnik", "zarthu", "blixen", "quorf"]
N_TRAINING = 300


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a labelled synthetic corpus in which about 20% of documents are corrupted and 25% contain insults."""
    rng, rows = random.Random(0), []
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
    ]
    for doc_id in range(N_TRAINING + 100):
        text, is_high_quality, is_toxic = (
            generate_text(rng, rng.randrange(20, 120)),
            rng.random() > 0.2,
            rng.random() < 0.25,
        )
        text += (
            f" {rng.choice(INSULTS).title()}, {rng.choice(INSULTS)}" if is_toxic else ""
        )
        rows.append(
            (
                doc_id,
                text if is_high_quality else rng.choice(corruptions)(text),
                int(is_high_quality),
                int(is_toxic),
            )
        )
    return spark.createDataFrame(rows, f"{DOCS_SCHEMA}, quality int, toxic int").cache()


@pytest.fixture(scope="module")
def models(corpus):
    labels_df = corpus.filter(F.col("doc_id") < N_TRAINING)
    return {
        "quality": QualityModel.fit(corpus, labels_df),
        "toxic": ToxicityModel.fit(corpus, labels_df),
    }


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifies_held_out_documents_correctly(corpus, models, label):
    scored_df = models[label].score(corpus.filter(F.col("doc_id") >= N_TRAINING))
    assert scored_df.agg(F.max(F.abs(F.col("score") - F.col(label)))).first()[0] < 0.3


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_edge_case_scores_depend_only_on_text(table, models, label):
    long_text = generate_text(random.Random(1), 400_000) + " " + INSULTS[0]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (4, long_text),
        (None, long_text),
    ]
    docs_df = table(DOCS_SCHEMA, *rows).selectExpr("*", "'old' AS score", "7 AS label")
    scored_df = models[label].score(
        docs_df.unionByName(
            docs_df.limit(1).withColumn("text", F.expr("string(X'FF20C3')"))
        )
    )
    scores = [row.score for row in scored_df.select("score").collect()]
    assert scored_df.select("label").distinct().collect() == [(7,)]
    assert len(set(scores[:3])) == len(set(scores[3:6])) == 1 and scores[3] > 0.7
    assert all(0 <= score <= 1 for score in scores)
    assert models[label].score(table(DOCS_SCHEMA)).collect() == []


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
@pytest.mark.parametrize(
    ("docs", "labels"), [([], [(1, 1, 1)]), ([(1, "a")], [(1, None, 7), (None, 1, 1)])]
)
def test_score_defaults_to_half_without_training_examples(table, model, docs, labels):
    fitted_model = model.fit(table(DOCS_SCHEMA, *docs), table(LABELS_SCHEMA, *labels))
    assert fitted_model.score(table(DOCS_SCHEMA, (1, "a"))).first().score == 0.5


def test_sample_is_bounded_and_deduplicated_by_text(table):
    docs_df = table(
        f"{DOCS_SCHEMA}, label string",
        (1, "a", "x"),
        (1, "a", "x"),
        (2, "a", "x"),
        (3, None, "x"),
        (4, "b", "x"),
    )
    labels_df = table(
        LABELS_SCHEMA,
        (1, 0, 0),
        (2, 0, 0),
        (2, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, 0),
    )
    assert sorted(
        sample_labelled_examples(docs_df, labels_df, "quality", 10).collect()
    ) == [("", 3, 0), ("a", 1, 1)]
    assert sample_labelled_examples(docs_df, labels_df, "quality", 1).count() == 1
    assert (
        limit_by_hash(
            sample_labelled_examples(docs_df, labels_df, "quality", 10), 1
        ).count()
        == 1
    )


def test_evidence_lists_labelled_examples_with_same_insult(corpus, table, models):
    (row,) = (
        models["toxic"]
        .score(table(DOCS_SCHEMA, (-1, f"you {INSULTS[0].upper()}!")))
        .collect()
    )
    text_by_id = dict(corpus.select("doc_id", "text").collect())
    assert len(row.evidence) == 15 and row.evidence[0].cosine == pytest.approx(
        1, abs=1e-3
    )
    for example in row.evidence:
        assert (
            example.doc_id < N_TRAINING
            and example.label == 1
            and INSULTS[0] in text_by_id[example.doc_id].lower()
        )


def test_word_seen_once_in_clean_texts_is_toxic_only_when_repeated(table):
    rng = random.Random(2)
    insult_counts = [3] * 60 + [1] * 25 + [0] * 215
    rows = [
        (doc_id, generate_text(rng, 40) + f" {INSULTS[0]}" * count, int(count > 1))
        for doc_id, count in enumerate(insult_counts)
    ]
    train_df = table(f"{DOCS_SCHEMA}, toxic int", *rows)
    test_df = table(
        DOCS_SCHEMA,
        *(
            (count, generate_text(rng, 40) + f" {INSULTS[0]}" * count)
            for count in (0, 1, 4)
        ),
    )
    absent_score, single_score, repeated_score = (
        row.score
        for row in ToxicityModel.fit(train_df, train_df)
        .score(test_df)
        .orderBy("doc_id")
        .collect()
    )
    assert max(absent_score, single_score) < 0.3 and repeated_score > 0.7


def reference_tfidf(
    term_counts: list[Counter], term_boosts: dict | None = None
) -> np.ndarray:
    """Compute a dense, L2-normalized TF-IDF matrix from per-document term counts. All documents contribute to the IDF."""
    terms = list({term for doc_counts in term_counts for term in doc_counts})
    matrix = np.array(
        [[doc_counts[term] for term in terms] for doc_counts in term_counts], float
    )
    idf = 1 + np.log((1 + len(term_counts)) / (1 + np.count_nonzero(matrix, axis=0)))
    return normalize_rows(
        np.sqrt(matrix) * idf * [(term_boosts or {}).get(term, 1) for term in terms]
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def hash_text(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode(), 42)


def test_toxicity_matches_brute_force_knn_including_ties(table):
    rng = random.Random(3)
    insult_counts = [3] * 40 + [1] * 12 + [0] * 108
    texts = [
        generate_text(rng, 30) + f" {rng.choice(INSULTS[:2])}s!" * count
        for count in insult_counts
    ]
    # Permutations of the same words have identical vectors. Add enough that the ties outnumber the k neighbours.
    texts += [" ".join(rng.sample(texts[-1].split(), 30)) for _ in range(20)]
    labels = np.array([int(count > 1) for count in insult_counts] + [0, 1] * 10)
    texts += [
        f"{generate_text(rng, 50)} {INSULTS[0].upper() * (i % 2)}" for i in range(20)
    ] + ["", "unheard"]
    docs_df = table(DOCS_SCHEMA, *enumerate(texts))
    model = ToxicityModel.fit(
        docs_df, table("doc_id long, toxic int", *enumerate(labels.tolist()))
    )

    doc_words = [
        [word.lower().strip(toxicity.PUNCTUATION) for word in text.split()]
        for text in texts
    ]
    stem_counts = [
        Counter(
            (length, word[:length])
            for word in words
            for length in toxicity.STEM_LENGTHS
        )
        for words in doc_words
    ]
    repeat_counts = [
        Counter({("again", stem): count - 1 for stem, count in stems.items()})
        for stems in stem_counts
    ]
    term_counts = [
        Counter(words) + stems + repeats
        for words, stems, repeats in zip(doc_words, stem_counts, repeat_counts)
    ]
    doc_freq, toxic_freq = (
        Counter(
            t for terms, selected in zip(term_counts, mask) if selected for t in terms
        )
        for mask in (labels >= 0, labels)
    )
    toxic_prior = (labels.sum() + 1) / (len(labels) + 2)

    def is_toxic_indicator(term) -> bool:
        outcomes = [
            (toxic_freq[term], toxic_prior),
            (doc_freq[term] - toxic_freq[term], 1 - toxic_prior),
        ]
        g_statistic = 2 * sum(
            observed * np.log(observed / doc_freq[term] / prior)
            for observed, prior in outcomes
            if observed
        )
        return g_statistic >= 20 and 2 * toxic_freq[term] >= doc_freq[term]

    toxic_rates = {
        term: toxic_freq[term] / doc_freq[term]
        for term in doc_freq
        if is_toxic_indicator(term)
    }
    term_boosts = {
        term: 1000
        for term in toxic_rates
        if term[0] != "again" or toxic_rates[term] > toxic_rates.get(term[1], 0)
    }
    bucket_counts = [
        Counter(hash_text(word) % toxicity.NUM_WORD_BUCKETS for word in words)
        for words in doc_words
    ]
    vectors = reference_tfidf(
        [
            buckets + Counter({t: terms[t] for t in term_boosts})
            for buckets, terms in zip(bucket_counts, term_counts)
        ],
        term_boosts,
    )
    cosines = (vectors @ vectors[: len(labels)].T).round(12)

    def knn_vote(row: int, excluded: int = -1) -> tuple[list[int], float]:
        nearest = [
            i
            for i in np.argsort(-cosines[row], kind="stable")
            if cosines[row, i] > 0 and i != excluded
        ][:15]
        return nearest, labels[nearest] @ cosines[row, nearest] ** 2 / (
            0.1 + np.square(cosines[row, nearest]).sum()
        )

    leave_one_out_votes = np.round(
        [knn_vote(row, excluded=row)[1] for row in range(len(labels))], 3
    )
    intercept, slope = fit_platt_scaling(
        leave_one_out_votes, labels, np.ones(len(labels))
    )
    assert any(term[0] == "again" for term in term_boosts)
    for row in model.score(docs_df).collect():
        nearest, vote_share = knn_vote(row.doc_id)
        assert [example.doc_id for example in row.evidence] == nearest
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-intercept - slope * vote_share))
        )


def test_quality_matches_exact_svd_and_knn_including_ties(table):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 40).replace(" ", separator, rng.randrange(30))
        for separator in [" ", "! ", " | ", ". A"] * 15
    ]
    # Texts that differ only in whitespace have identical vectors. Add enough that the ties outnumber the k neighbours.
    texts = [*(texts[0] + " " * count for count in range(1, 12)), *texts, "", "UNHEARD"]
    labels = np.array([rng.randrange(2) for _ in range(48)])
    docs_df = table(DOCS_SCHEMA, *enumerate(texts))
    model = QualityModel.fit(
        docs_df, table("doc_id long, quality int", *enumerate(labels.tolist()))
    )

    def count_terms(words: list[str]) -> Counter:
        shapes = [
            ("" if w[-1].isalnum() else w[-1], w.isupper(), w.islower(), w.istitle())
            for w in words
        ]
        repeats = [
            "again" for word, next_word in zip(words, words[1:]) if word == next_word
        ]
        return Counter(
            [
                *(hash_text(word.lower()) % quality.WORD_TERMS for word in words),
                *shapes,
                *repeats,
            ]
        )

    term_counts = [count_terms(text.split()) for text in texts]
    prior = (labels.sum() + 1) / 50
    vectors = reference_tfidf(
        term_counts,
        {
            term: 4
            for terms in term_counts
            for term in terms
            if not isinstance(term, int)
        },
    )
    embeddings = normalize_rows(
        vectors @ np.linalg.svd(vectors[:48], full_matrices=False)[2][:32].T
    )
    cosines = embeddings @ embeddings[:48].T
    weights = np.maximum(cosines, 0) ** 8 * (
        cosines >= np.sort(cosines)[:, [-9]] - 1e-9
    )
    expected = (weights @ labels + 0.01 * prior) / (weights.sum(axis=1) + 0.01)
    assert np.count_nonzero(weights[0]) == 12
    assert [
        row.score for row in model.score(docs_df).orderBy("doc_id").collect()
    ] == pytest.approx(expected, abs=1e-4)


def test_approximate_svd_captures_nearly_as_much_energy_as_exact_svd():
    rng = random.Random(5)
    matrix = reference_tfidf(
        [Counter(generate_text(rng, 60).split()) for _ in range(400)]
    )
    vectors = SparseVectors(
        matrix.nonzero()[1], matrix[matrix > 0], np.count_nonzero(matrix, axis=1)
    )
    components = top_singular_vectors(vectors, matrix.shape[1], 32)
    assert components.T @ components == pytest.approx(np.eye(32), abs=1e-4)
    assert (
        np.square(matrix @ components).sum()
        > 0.96 * np.square(np.linalg.svd(matrix, compute_uv=False)[:32]).sum()
    )


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_block_max_index_returns_exact_top_k_with_ties_and_prunes_blocks(
    k, monkeypatch
):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 3, (4000, 30)) * (rng.random((4000, 30)) < 0.06)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    index = BlockMaxIndex.of(
        SparseVectors(
            matrix.nonzero()[1], matrix[matrix > 0], (matrix > 0).sum(axis=1)
        ),
        30,
    )
    original_score = BlockMaxIndex._score
    scored_blocks = []
    n_candidate_blocks = 0
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: scored_blocks.extend(args[1]) or original_score(*args),
    )
    for query in matrix[:60]:
        cosines = (matrix @ query).round(12)
        expected = [
            row
            for row in np.lexsort((np.arange(len(matrix)), -cosines))[:k]
            if cosines[row] > 0
        ]
        actual, actual_cosines = index.nearest(query.nonzero()[0], query[query > 0], k)
        assert actual.tolist() == expected and actual_cosines == pytest.approx(
            cosines[expected]
        )
        n_candidate_blocks += np.diff(index.first_piece)[query > 0].sum()
    assert (
        len(scored_blocks) == n_candidate_blocks
        if k > len(matrix)
        else len(scored_blocks) < n_candidate_blocks / 2
    )


def test_platt_scaling_recovers_positive_rates():
    intercept, slope = fit_platt_scaling(
        np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1]), np.array([9800, 200, 300, 2700])
    )
    assert [
        1 / (1 + np.exp(-intercept - slope * vote)) for vote in (0, 1)
    ] == pytest.approx([0.02, 0.9], abs=0.002)
