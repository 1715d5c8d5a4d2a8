"""Tests for data mixing: per-source targets, epochs and weighted sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketlift.llm.mixing import MixPlan
from basketlift.llm.queries import source_mix, standard_mix
from tests.llm.corpora import DOCS_SCHEMA, generate_text, split_words

SOURCED = f"{DOCS_SCHEMA}, source string"
WEIGHTS = "source string, weight double"


def reference_mixing_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: cap
            for source in targets
            if targets[source] > (cap := max_epochs * sizes[source])
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_mix_matches_per_source_sort_and_running_sum(table):
    rng = random.Random(0)
    sources = rng.choices(
        ["B", "a", "b", "é", "ü", None], [40, 2, 25, 10, 15, 8], k=2000
    )
    docs = table(
        SOURCED,
        *(
            (doc_id, generate_text(rng, rng.randrange(40)) + " !", source)
            for doc_id, source in enumerate(sources)
        ),
    )
    mix = standard_mix(docs)
    rows = mix.allot(docs.withColumn("order", mix.ticket)).orderBy("order").collect()

    sizes = Counter()
    for row in rows:
        sizes[row.source] += len(split_words(row.text))
    targets = reference_mixing_targets(
        sizes, {"B": 3, "a": 1, "b": 2, "é": 3, "ü": 1, None: 2}, 1.5, 2
    )
    remaining_quota = {source: targets[source] % size for source, size in sizes.items()}
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.copies == targets[row.source] // sizes[row.source] + (
            row.size / 2 < remaining_quota[row.source]
        )
        assert row.taken == row.copies * len(split_words(row.text))
        remaining_quota[row.source] -= row.size

    reordered = docs.repartition(5).orderBy(F.desc("text"))
    sampled = (
        standard_mix(reordered).sample(reordered).select("doc_id", "epoch").collect()
    )
    assert sorted(sampled) == sorted(
        (row.doc_id, epoch) for row in rows for epoch in range(row.copies)
    )


def test_higher_quality_documents_are_sampled_more_often(spark, table):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'s' AS source", "1 + id % 2 * 3 AS stars"
    )
    mix = MixPlan.plan(
        docs, table(WEIGHTS, ("s", 1)), budget=0.1, quality=F.col("stars")
    )
    counts_by_stars = dict(mix.sample(docs).groupBy("stars").count().collect())
    assert counts_by_stars[1] + counts_by_stars[4] == 600
    assert 3 < counts_by_stars[4] / counts_by_stars[1] < 4.6


def test_edge_case_rows_and_column_name_collisions(table):
    rows = [
        *[(1, "a b", "twice")] * 2,
        (None, "c " * 100_000, None),
        (2, None, "blank"),
        (3, "", "blank"),
    ]
    rows += [(4, "d", "unlisted"), (5, "e", "negative"), (6, "!!", "twice")]
    docs = table(SOURCED, *rows).selectExpr(
        "*", "'x' AS size", "'y' AS ticket", "'z' AS row", "9 AS epochs"
    )
    weights = table(
        WEIGHTS,
        ("twice", 1),
        ("twice", 1),
        (None, 1),
        ("blank", 1),
        ("negative", -1),
        ("absent", 5),
    )
    allocation_df = MixPlan.plan(docs, weights, budget=5, max_epochs=2).allot(docs)
    assert allocation_df.select("ticket", "row", "epochs").distinct().collect() == [
        ("y", "z", 9)
    ]
    assert allocation_df.orderBy("doc_id").select(
        "doc_id", "size", "target", "taken"
    ).collect() == [
        (None, 100_000, 200_000, 200_000),
        (1, 2, 10, 4),
        (1, 2, 10, 4),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 1, 0, 0),
        (5, 1, 0, 0),
        (6, 1, 10, 2),
    ]


def test_overwrites_existing_epoch_column(table):
    docs = table(SOURCED, (1, "a b", "only")).selectExpr("*", "'old' AS epoch")
    mix = MixPlan.plan(docs, table(WEIGHTS, ("only", 1)), budget=2, max_epochs=2)
    assert mix.sample(docs).collect() == [(1, "a b", "only", 0), (1, "a b", "only", 1)]


def test_empty_input(table):
    assert standard_mix(table(SOURCED)).sample(table(SOURCED)).collect() == []


def test_mix_query_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = source_mix(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "hashpartitioning")
    )
