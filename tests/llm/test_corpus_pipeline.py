"""Tests that each pipeline stage removes the bad data injected for it and leaves other documents unchanged."""

import random

import pytest

import corpus_pipeline
from basketlift.llm.queries import read_table
from basketlift.sources.scratch import materialize_columnar
from tests.llm.corpora import apply_random_edits, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long, score string, row int, n_removed int"


@pytest.fixture
def write_tables(table, tmp_path):
    def write(texts: list[tuple], labels: list[tuple], benchmark: list[tuple]) -> str:
        rows = [
            (
                doc_id,
                text,
                f"s{doc_id % 3}" if doc_id else None,
                len(text or ""),
                "mine",
                1,
                2,
            )
            for doc_id, text in texts
        ]
        table(DOCUMENTS_SCHEMA, *rows).write.parquet(f"{tmp_path}/documents.parquet")
        table("doc_id long, quality int", *labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        table("item_id long, text string", *benchmark).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_removes_injected_cases_despite_executor_loss(
    spark, write_tables, monkeypatch, lose_executor_data
):
    rng = random.Random(0)
    texts, passage, benchmark_text = (
        {doc_id: generate_text(rng, 150) for doc_id in range(100)},
        generate_text(rng, 60),
        generate_text(rng, 30),
    )
    low_quality_texts = {
        doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in range(80, 100)
    }
    texts |= low_quality_texts | {
        100: texts[1],
        101: apply_random_edits(rng, texts[2], 1),
        102: f"{passage}\n{generate_text(rng, 99)}",
        103: f"{passage}\nrest",
        104: passage,
        105: f"{generate_text(rng, 99)} {benchmark_text}",
        106: None,
        107: "",
        None: generate_text(rng, 30_000),
    }
    labels = [(doc_id, int(doc_id not in low_quality_texts)) for doc_id in range(100)]
    data_dir = write_tables(
        [*texts.items(), (3, texts[3])], labels, [(1, benchmark_text)]
    )

    stage_dfs = [read_table(spark, data_dir, "documents")]

    def materialize_after_executor_loss(df):
        lose_executor_data()
        stage_dfs.append(materialize_columnar(df))
        return stage_dfs[-1]

    monkeypatch.setattr(
        corpus_pipeline, "materialize_columnar", materialize_after_executor_loss
    )
    mixed_df = corpus_pipeline.run(spark, data_dir)

    snapshots = [{row.doc_id: row for row in df.collect()} for df in stage_dfs[:-1]]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    changed_ids = [
        {doc_id for doc_id in before if before[doc_id] != after.get(doc_id)}
        for before, after in zip(snapshots, snapshots[1:])
    ]
    assert changed_ids == [set(low_quality_texts), {100, 101, 104}, {103}, {105}]
    assert snapshots[-1][103] == (103, "rest", "s1", 4, "mine", 1, 2)
    assert set(mixed_df.drop("epoch").collect()) <= set(snapshots[-1].values())
    assert {row.epoch for row in mixed_df.collect()} == {0, 1}


def test_drops_document_containing_only_duplicate_passages(spark, table):
    text = generate_text(random.Random(0), 200)
    docs_df = table(
        "doc_id long, text string",
        (1, text),
        (2, " ".join(text.split()[50:120])),
        (3, None),
    )
    assert sorted(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, "unused").collect()
    ) == [(1, text), (3, None)]


def test_handles_empty_input(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([], [], [])).collect() == []
