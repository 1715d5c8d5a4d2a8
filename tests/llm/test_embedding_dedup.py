"""Tests for near-duplicate embedding detection and connected components."""

import math
import random

import numpy as np
import pytest

from basketlift.llm import embedding_dedup
from basketlift.llm.components import (
    LinkBlock,
    join_skewed_nodes,
    connected_components,
    summarise_links,
)
from basketlift.llm.embedding_dedup import HyperplaneLSH, embedding_groups
from basketlift.llm.tiles import partition_into_tiles
from tests.llm.corpora import linked_groups

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_matches_brute_force_with_hot_cluster_split_into_tiles(
    table, monkeypatch, spark_settings
):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 20)
    rng = np.random.default_rng(0)
    centre = rng.normal(size=32)
    chain = [rng.normal(size=32)]
    while len(chain) < 30:
        chain.append(chain[-1] + rng.normal(size=32) * 0.2)
    vectors = [
        *chain,
        *(centre + rng.normal(size=(100, 32)) * 0.2),
        *[centre] * 30,
        *rng.normal(size=(140, 32)),
    ]
    vectors_by_id = dict(zip(rng.permutation(1000).tolist(), vectors))

    expected = linked_groups(
        vectors_by_id,
        lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95,
    )
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        actual = embedding_groups(
            table(
                VECTORS_SCHEMA,
                *((vec_id, v.tolist()) for vec_id, v in vectors_by_id.items()),
            ),
            recall=0.999999,
        )
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in actual.collect()
    } == expected


@pytest.mark.parametrize("n_vectors", [1000, 10**8])
def test_lsh_reaches_target_recall_at_threshold_for_any_input_size(n_vectors):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(3000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    similar = 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    lsh = HyperplaneLSH.reaching(0.99, 0.95, n_vectors, seed=0)
    assert (lsh.codes(base) == lsh.codes(similar)).any(axis=1).mean() > 0.98
    assert (lsh.codes(base) == lsh.codes(orthogonal)).mean() < 0.01


def test_defaults_find_pairs_just_above_threshold_and_none_just_below(table):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(3).normal(size=(2000, 64, 2))
    )[0].transpose(2, 0, 1)
    cosines = 0.95 + 1e-9 * np.where(np.arange(2000) < 1500, 1, -1)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    dropped = (
        embedding_groups(table(VECTORS_SCHEMA, *enumerate(vectors.tolist())))
        .filter("NOT kept")
        .collect()
    )
    assert len(dropped) >= 0.997 * 1500 and all(
        row.vec_id - 2000 == row.component_id < 1500 for row in dropped
    )


def test_similarity_threshold_is_inclusive(table):
    actual = embedding_groups(
        table(
            VECTORS_SCHEMA,
            (1, [1.0, 0.0, 0.0, 0.0, 0.0]),
            (2, [19.0, 6.0, 1.0, 1.0, 1.0]),
        )
    )
    assert sorted(actual.collect()) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_hash_codes_do_not_depend_on_how_tables_are_split_into_passes():
    vectors = np.random.default_rng(2).normal(size=(50, 16))
    lsh = HyperplaneLSH(n_tables=7, n_bits=9, seed=0)
    codes_by_pass = [
        lsh.codes(vectors, table_range)
        for table_range in (range(0), range(3), range(3, 6), range(6, 7))
    ]
    assert np.array_equal(np.hstack(codes_by_pass), lsh.codes(vectors))


def test_rows_per_part_is_clamped_average_partition_size(spark, spark_settings):
    with spark_settings({"spark.sql.shuffle.partitions": 100}):
        assert [
            embedding_dedup._rows_per_part(spark, n) for n in (0, 100_000, 10**9)
        ] == [256, 1000, 2048]


def test_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (1, [1e300, 2e300]),
        (2, [1e-300, 2e-300]),
        (2, [1e-300, 2e-300]),
        (3, [1.0, 2.0, 0.0]),
        (4, [-1.0, -2.0]),
    ]
    rows += [(None, [1.0, 2.0]), *enumerate(invalid_vectors, 10)]
    actual = embedding_groups(
        table(VECTORS_SCHEMA, *rows).selectExpr(
            "*", "0 AS node", "'x' AS kept", "1 AS part"
        )
    )
    assert actual.orderBy("vec_id").collect() == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in [3, 4, *range(10, 22)]),
    ]


def test_empty_input(table):
    assert embedding_groups(table(VECTORS_SCHEMA)).collect() == []


def test_connected_components_with_long_chain_hub_and_degenerate_edges(table):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((2000, spoke) for spoke in range(1000, 1100))]
    edges += [(3000, 3000), (None, 5), (2000, 1000)]
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1100), 2000], 1000
    )
    assert sorted(
        connected_components(table("a long, b long", *edges)).collect()
    ) == sorted(expected.items())


def test_skew_join_splits_hub_edges_across_tasks(spark, spark_settings):
    edges = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS high", "if(id % 3 = 0, 0, id) AS low"
    )
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with spark_settings(scaled_down_conf):
        joined_df = join_skewed_nodes(
            edges, "low", edges.selectExpr("low AS node").groupBy("node").count()
        )
        assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_clique_summary_has_one_row_per_member():
    members = np.arange(50), np.full(50, 2)
    (summary,) = summarise_links(
        [LinkBlock(np.triu(np.ones((50, 50), bool), 1), *members, *members)]
    )
    assert summary.to_pydict() == {
        "node": list(range(50)),
        "n_links": [98] * 50,
        "leader": [0] * 50,
    }


@pytest.mark.parametrize("density", [0.005, 0.02, 0.3])
def test_block_summary_preserves_link_counts_and_components(density):
    rng = np.random.default_rng(0)
    adjacency, (row_nodes, col_nodes) = rng.random((60, 90)) < density, np.split(
        rng.permutation(150), [60]
    )
    edges = set(
        zip(row_nodes[adjacency.nonzero()[0]], col_nodes[adjacency.nonzero()[1]])
    )
    expected = linked_groups(
        {node: node for node in range(150)},
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )
    (summary,) = summarise_links(
        [LinkBlock(adjacency, row_nodes, np.ones(60, int), col_nodes, np.ones(90, int))]
    )
    actual = {
        row["node"]: (row["n_links"], row["leader"]) for row in summary.to_pylist()
    }
    assert actual == {node: group for node, group in expected.items() if group[0]}


def test_tile_size_is_bounded_for_hot_key(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 1000, 0, id) AS key")
    tile_sizes = (
        partition_into_tiles(df, ["key"], ["id"], 100)
        .groupBy("key", "low_part", "high_part")
        .count()
    )
    assert tile_sizes.selectExpr("max(count) < 260", "count_if(key = 0)").first() == (
        True,
        55,
    )
