"""Tests that tiled top-k search matches exact integer brute force regardless of partitioning."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from basketlift.errors import InputError
from basketlift.llm import top_k
from basketlift.llm.top_k import top_k_search

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    queries: list[tuple], rows: list[tuple], k: int = 5, skip_own_id: bool = True
) -> list[tuple]:
    def quantize_valid_rows(records: list[tuple]) -> set[tuple]:
        return {
            (vec_id, tuple(math.floor(256 * x) for x in embedding))
            for vec_id, embedding in records
            if None not in (vec_id, embedding)
            and all(x is not None and math.isfinite(x) for x in embedding)
        }

    hits = defaultdict(list)
    candidates = quantize_valid_rows(rows)
    for query_id, query in quantize_valid_rows(queries):
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if vec_id != query_id or not skip_own_id
        ]
        hits[query_id] += [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        ]
    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id, query_hits in hits.items()
        for rank, (neg_score, vec_id) in enumerate(sorted(query_hits)[:k], start=1)
    )


def random_rows(count: int, dimensions: int, magnitude: float) -> list[tuple]:
    return list(
        enumerate(
            (
                magnitude * np.random.default_rng(0).uniform(-1, 1, (count, dimensions))
            ).tolist(),
            -20,
        )
    )


@pytest.mark.parametrize(
    "magnitude",
    [0.005, 1, 1e3, 3e6],
    ids=["many ties", "24 bits", "53 bits", "64 bits"],
)
def test_scores_are_exact_at_every_magnitude(table, magnitude):
    rows = random_rows(300, 6, magnitude)
    result_df = top_k_search(
        table(EMBEDDINGS_SCHEMA, *rows[::9]), table(EMBEDDINGS_SCHEMA, *rows)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(result_df.collect()) == brute_force_top_k(rows[::9], rows)


def test_matches_brute_force_across_blocks_shards_passes_and_merge_levels(
    table, monkeypatch, lose_executor_data
):
    monkeypatch.setattr(top_k, "FAN_IN", 3)
    rows = [
        (vec_id, [0.5] * 4 if vec_id % 3 == 0 else embedding)
        for vec_id, embedding in random_rows(400, 4, 0.5)
    ]
    queries = [(max(vec_id, 100), embedding) for vec_id, embedding in rows[::7]]
    result_df = top_k_search(
        table(EMBEDDINGS_SCHEMA, *queries),
        table(EMBEDDINGS_SCHEMA, *rows),
        k=7,
        part_rows=20,
    )
    lose_executor_data()
    assert sorted(result_df.collect()) == brute_force_top_k(queries, rows, k=7)


@pytest.mark.parametrize("k", [1, 4, 30])
def test_tiled_shard_search_breaks_ties_by_smallest_id(monkeypatch, k):
    monkeypatch.setattr(top_k, "TILE_QUERIES", 5)
    monkeypatch.setattr(top_k, "TILE_VECTORS", 16)
    rows = random_rows(200, 3, 0.006)[::-1]
    vectors = [[math.floor(256 * x) for x in embedding] for _, embedding in rows]
    shard = pa.table(
        {"vec_id": list(dict(rows)), "vector": vectors, "shard": [0] * len(rows)}
    )
    actual = [
        (query_result["query_id"], rank, hit["vec_id"], -hit["negated"])
        for query_result in top_k._ShardSearcher(k, True, np.float32)
        .lists(shard[:23], shard)
        .to_pylist()
        for rank, hit in enumerate(query_result["best"], start=1)
    ]
    assert actual == brute_force_top_k(rows[:23], rows, k)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_handles_edge_case_rows_and_column_name_collisions(table, skip_own_id):
    edge_cases = [
        None,
        [],
        [1.0],
        [0.1] * 50_000,
        [1.0, None],
        [math.nan, 0.0],
        [-math.inf, 0.0],
        [0.0, 0.0],
        [-1.0, -2.0],
    ]
    rows = [
        *enumerate(edge_cases),
        (None, [9.0, 9.0]),
        *[(20, [1.0, 1.0])] * 3,
        (21, [2.0, 0.0]),
        (21, [0.0, 3.0]),
    ]
    embeddings = table(EMBEDDINGS_SCHEMA, *rows).selectExpr(
        "*", "1 AS score", "2 AS shard", "3 AS vector", "4 AS query_id"
    )
    result_df = top_k_search(embeddings, embeddings, k=20, skip_own_id=skip_own_id)
    assert sorted(result_df.collect()) == brute_force_top_k(rows, rows, 20, skip_own_id)


def test_returns_no_rows_without_queries_or_candidates(table):
    empty_df = table(EMBEDDINGS_SCHEMA)
    single_row_df = table(EMBEDDINGS_SCHEMA, (1, [1.0]))
    assert [
        top_k_search(*inputs).count()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    ] == [0, 0, 0]


def test_raises_when_scores_could_overflow(table):
    large_values_df = table(EMBEDDINGS_SCHEMA, (1, [1e9]), (2, [1e9]))
    with pytest.raises(InputError, match="smaller scale"):
        top_k_search(large_values_df, large_values_df)
