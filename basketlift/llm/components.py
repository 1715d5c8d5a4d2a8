"""Connected components over similarity links, without collecting all links or a whole component in one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.sources.scratch import materialize_columnar

SUMMARY_SCHEMA = "node long, n_links long, leader long"
BLOCKS_PER_BATCH = 256


class LinkBlock(NamedTuple):
    """An adjacency matrix (`linked`) between two sets of nodes. Each node represents `copies` identical items."""

    linked: np.ndarray
    nodes: np.ndarray
    copies: np.ndarray
    other_nodes: np.ndarray
    other_copies: np.ndarray


def summarise_links(blocks: Iterable[LinkBlock]) -> Iterator[pa.RecordBatch]:
    """Reduce each block to one row per node: its linked item count and the smallest node reachable within the block.

    The rows preserve connectivity, but a clique yields one row per member instead of one per pair.
    """
    for summaries in batched(
        (_summarise_block(block) for block in blocks if block.linked.any()),
        BLOCKS_PER_BATCH,
    ):
        yield pa.record_batch(list(np.hstack(summaries)), ["node", "n_links", "leader"])


def with_components(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Replace each item's `node` and `copies` with `n_links` and `component_id`, given summaries of all links."""
    summaries = materialize_columnar(summaries)
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_linked"))
    components = connected_components(summaries.select("node", "leader"))
    component_columns = {
        "n_links": F.coalesce("n_linked", F.lit(0)) + F.col("copies") - 1,
        "component_id": F.coalesce("component_id", "node"),
    }
    node_stats = link_counts.join(components, "node", "left")
    return (
        join_skewed_nodes(items, "node", node_stats)
        .withColumns(component_columns)
        .drop("node", "copies", "n_linked")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component_id`, the smallest node in its component.

    The smallest node itself is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and
    beyond" (2014), until every component is a star. Even a long chain converges in a few iterations. Each step is a
    min aggregation, which is combined map-side, and a join, which Spark splits when a high-degree node causes skew.
    """
    src, dst = edges.columns
    edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize_columnar(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize_columnar(_small_star(_large_star(edges)))
    return edges.toDF("node", "component_id")


def join_skewed_nodes(df: DataFrame, join_key: str, node_stats: DataFrame) -> DataFrame:
    """Left-join `node_stats` to `df` on `join_key` = `node`, where a single node may account for most of the rows.

    Spark splits a skewed join only if both sides come directly from a shuffle, which is not true of a side aggregated
    by the join key. Wrapping the keys in structs forces an extra shuffle of that side.
    """
    wrapped_stats = node_stats.withColumn("wrapped_node", F.struct("node")).drop("node")
    return df.join(
        wrapped_stats,
        F.struct(F.col(join_key).alias("node")) == F.col("wrapped_node"),
        "left",
    ).drop("wrapped_node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = join_skewed_nodes(edges, "low", _smallest_neighbours(edges))
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = join_skewed_nodes(edges, "high", _smallest_neighbours(edges))
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND degree > 1").isEmpty()


def _summarise_block(block: LinkBlock) -> np.ndarray:
    """Return a three-row array of the linked nodes, their linked item counts, and their smallest reachable nodes."""
    nodes, node_indices = np.unique(
        np.concatenate([block.nodes, block.other_nodes]), return_inverse=True
    )
    counts = [
        _count_linked_items(block.linked, block.other_copies),
        _count_linked_items(block.linked.T, block.copies),
    ]
    n_links = np.bincount(node_indices, np.concatenate(counts)).astype(np.int64)
    roots = _min_reachable_nodes(
        block.linked, *np.split(node_indices, [len(block.nodes)]), len(nodes)
    )
    return np.array([nodes, n_links, nodes[roots]])[:, n_links > 0]


def _count_linked_items(adjacency: np.ndarray, copies: np.ndarray) -> np.ndarray:
    duplicated_nodes = np.flatnonzero(copies > 1)
    return np.count_nonzero(adjacency, axis=1) + adjacency[:, duplicated_nodes] @ (
        copies[duplicated_nodes] - 1
    )


def _min_reachable_nodes(
    adjacency: np.ndarray, row_nodes: np.ndarray, column_nodes: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Find the smallest node reachable from each node. Each iteration follows one cross-component edge per node."""
    roots = np.arange(n_nodes)
    while (
        cross_edges := adjacency & (roots[row_nodes, None] != roots[column_nodes])
    ).any():
        rows = np.flatnonzero(cross_edges.any(axis=1))
        columns = np.flatnonzero(cross_edges.any(axis=0))
        src = row_nodes[np.append(rows, cross_edges.argmax(axis=0)[columns])]
        dst = column_nodes[np.append(cross_edges.argmax(axis=1)[rows], columns)]
        while not np.array_equal(src := roots[src], dst := roots[dst]):
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(roots, next_roots := roots[roots]):
                roots = next_roots
    return roots
