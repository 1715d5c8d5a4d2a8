"""Tests for the built-in queries on sample tables, against reference SQL where possible, else labels or source data."""

import html
import re

import pytest
from pyspark.sql import functions as F

from basketlift.llm import queries, queries_sql
from basketlift.llm.queries import read_table
from tests.comparing import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.embedding_near_duplicates: queries_sql.EMBEDDING_NEAR_DUPLICATES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.shingle_near_duplicates: queries_sql.SHINGLE_NEAR_DUPLICATES,
    queries.embedding_clusters: queries_sql.EMBEDDING_CLUSTERS,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.infilling_audit: queries_sql.INFILLING_AUDIT,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(query(spark, sample_dir), run_sql(SQL_BY_QUERY[query], sample_dir))


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label
):
    scores = query(spark, sample_dir).cache()
    labels = read_table(spark, sample_dir, "labels")
    recall_by_label = (
        scores.where("held_out")
        .join(labels, "doc_id")
        .groupBy(label)
        .agg(F.expr(f"avg(int(predicted = {label}))"))
    )
    (_, negative_recall), (_, positive_recall) = sorted(recall_by_label.collect())
    assert negative_recall > 0.95 and positive_recall > 0.75

    flipped_labels = labels.join(scores, "doc_id").select(
        "doc_id", F.expr(f"if(held_out, 1 - {label}, {label}) AS {label}")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(query(spark, str(tmp_path)), scores)


def test_class_based_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    held_out = scores[scores.held_out]
    training = scores[~scores.held_out]
    assert (
        set(scores.train_tokens)
        == {training.n_tokens.sum()}
        == {training.n_known.sum()}
    )
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        row.text.casefold()
        for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: row.text.casefold()
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    flags = dict(
        queries.benchmark_contamination(spark, sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert flags == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }


def test_extracts_article_text_from_each_page(spark, sample_dir):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        page.page_id: extract_article_text(page.html)
        for page in read_table(spark, sample_dir, "pages").collect()
    }
    assert (
        dict(
            queries.page_main_text(spark, sample_dir)
            .select("page_id", "text")
            .collect()
        )
        == expected
    )
