"""Predefined corpus reports, each taking a SparkSession and a directory of Parquet tables.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `embeddings` (vec_id,
embedding), `pages` (page_id, url, html) and `benchmark` (item_id, text). Each report reads only the tables it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlift.llm.centroids import cluster_embeddings
from basketlift.llm.chat_template import ChatTokenizer
from basketlift.llm.chat_trees import (
    digest_conversations,
    format_conversations,
    read_conversations,
)
from basketlift.llm.class_model import ClassModel
from basketlift.llm.decontamination import find_contamination
from basketlift.llm.embedding_dedup import embedding_groups
from basketlift.llm.fill_in_middle import fill_in_middle, restore_text
from basketlift.llm.jaccard_join import jaccard_groups
from basketlift.llm.mixing import MixPlan
from basketlift.llm.quality import QualityModel
from basketlift.llm.style_tree import extract_main_text
from basketlift.llm.substring_dedup import remove_repeated_passages
from basketlift.llm.top_k import top_k_search
from basketlift.llm.toxicity import ToxicityModel
from basketlift.llm.words import SPACE_PATTERN
from basketlift.sources.files import join_path

TOXIC_FROM, GOOD_FROM = 0.7, 0.3
SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in `fold`, based on the CRC32 of `doc_id` cast to a string."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, duplicate group and keep flag at a cosine similarity threshold of 0.95."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with supporting examples. A third of the labels is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    evidence = F.to_json("evidence").alias("evidence")
    return model.score(docs).select(
        "doc_id", *_prediction_columns(held_out, TOXIC_FROM), evidence
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return word counts and a hash of the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=13
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_PATTERN, " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a data mix with a budget of 150% of the corpus word count and at most two epochs.

    Sources are sorted by name and assigned `SOURCE_WEIGHTS` round-robin.
    """
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit(list(SOURCE_WEIGHTS)), source_index % len(SOURCE_WEIGHTS))
    return MixPlan.plan(
        docs,
        docs.select("source").distinct().withColumn("weight", weight),
        budget=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `standard_mix` samples from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    return (
        standard_mix(docs)
        .allot(docs)
        .select("doc_id", "size", "source_size", "target", "taken", "copies")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under class-based and unigram models trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = ClassModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and list the matches."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.withColumn("matches", F.to_json("matches"))


def shingle_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and link count at a Jaccard threshold of 0.9 over 3-word shingles."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth of the labels is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select("doc_id", *_prediction_columns(held_out, GOOD_FROM))


def chat_format_audit(turns: DataFrame, tokenizer: ChatTokenizer) -> DataFrame:
    """Round-trip conversations through the chat template, and return sizes and hashes to compare with the source."""
    return digest_conversations(
        read_conversations(format_conversations(turns, tokenizer), tokenizer)
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's k-means cluster (k=16, three iterations), with inertias and a hash of its centroid."""
    embeddings = read_table(spark, data_dir, "embeddings")
    members, clusters = cluster_embeddings(
        embeddings, dimensions=64, n_clusters=16, rounds=3, scale=64, seed=1
    )
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return members.join(F.broadcast(cluster_stats), "cluster").select(
        *members.columns, *cluster_stats.columns[1:]
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each vector whose `vec_id` is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k_search(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings, k=5, scale=256
    )


def infilling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the transformed and restored text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle(
        docs, percent=50, spm_percent=80, unit="word", seed=42
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column]:
    return [
        held_out.alias("held_out"),
        F.col("score"),
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]
