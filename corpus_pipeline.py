"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate, then mix sources.

Every stage takes the session, the output of the previous stage, and the folder with the `labels` and `benchmark`
tables. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.columns import column
from basketlift.llm.decontamination import decontaminate
from basketlift.llm.jaccard_join import drop_near_duplicates
from basketlift.llm.quality import QualityModel
from basketlift.llm.queries import GOOD_FROM, in_fold, read_table, standard_mix
from basketlift.llm.substring_dedup import remove_repeated_passages
from basketlift.session import get_session
from basketlift.sources.scratch import materialize_columnar


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. A fifth of the labels is held out for evaluation.

    Null and empty texts get the average score, so they are kept unless most examples are negative. Without labels,
    all documents are kept. Texts are scored without truncation, and duplicate rows are kept or dropped together.
    All columns pass through, including one named `score`. Empty input gives empty output.
    """
    model = QualityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    )
    scored_df = model.score(docs.select(F.struct("*").alias("row"), "text"))
    return scored_df.filter(F.col("score") >= GOOD_FROM).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity threshold 0.8 on 5-word shingles).

    Rows with no words or a null id are kept, as are all rows with the retained id, including its duplicates. Texts
    are compared without truncation. All columns pass through regardless of name. Empty input gives empty output.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id, and update `n_chars`.

    A document is dropped if all its words are removed, and unchanged if none are, as with null or empty text.
    Texts are searched without truncation, duplicate rows are not matched against each other, and null ids sort
    last. Other columns pass through regardless of name. Empty input gives empty output.
    """
    passthrough = F.struct(*map(column, docs.drop("text").columns)).alias("row")
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", passthrough), window=50
    )
    updated_cols = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("row.n_chars")
        )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return retained_df.select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a passage from the benchmark.

    Null and empty texts never match. Texts are searched without truncation, and duplicate rows are kept or dropped
    together. All columns pass through regardless of name. Empty input gives empty output, and an empty benchmark
    drops nothing.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document for each `epoch` in which the standard mix samples it.

    A null source is treated as a separate source, and null or empty texts use none of the word budget. Texts are
    never truncated, and duplicate rows are sampled identically. Other columns pass through, except that an existing
    `epoch` column is replaced. Empty input gives empty output.
    """
    return standard_mix(docs).sample(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_columnar(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output_dir", help="new folder for the mixed corpus")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
