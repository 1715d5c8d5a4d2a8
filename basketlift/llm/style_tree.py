"""Extract the main text of web pages using a site style tree.

The pages of a host are merged into one tree, where each node represents the same DOM position across pages. Content
that repeats across a site is boilerplate, so a node's importance is the entropy of its text and layout across pages
(Yi, Liu and Li, "Eliminating noisy information in web pages for data mining", 2003).

The tree is a DataFrame built by aggregation, so no task has to hold all pages of a host in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructType

from basketlift.functions.columns import column
from basketlift.functions.frames import require_columns
from basketlift.llm.bundles import DocumentBundles, store_and_release
from basketlift.llm.main_text import NodeImportance, main_text
from basketlift.llm.page_tree import name_hash, parse_page
from basketlift.llm.words import sanitize_text, iter_text_chunks
from basketlift.sources.scratch import temporary_copy

IMPORTANCE_THRESHOLD = 0.5
# Entropy is normalised as if each node had this many extra distinct pages, since e.g. two pages are weak evidence.
SMOOTHING_PAGES = 2

# Hashes of a page's main text (`story`), and of each node's layout (`chars` = 0) and text blocks (`variants`).
OUTLINE_SCHEMA = "bundle int, host string, story long, variants array<struct<node long, variant long, chars int>>"


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Compute page statistics and importance scores for each `host` and `node`.

    Returns `n_pages`, the `content` and `presentation` importance scores, `n_layouts` and `mean_chars`.

    Each host's pages are deduplicated on the main text extracted from markup alone, so that duplicates are not
    mistaken for boilerplate. Nodes that appear on only one page cannot be boilerplate and are omitted. Every other
    node gets a row, regardless of host size.
    """
    with temporary_copy(_extract_outlines(_bundle_pages(pages))) as outlines:
        return _build_style_tree(outlines)


def extract_main_text(
    pages: DataFrame,
    tree: DataFrame | None = None,
    threshold: float = IMPORTANCE_THRESHOLD,
) -> DataFrame:
    """Replace each page's `html` with its main `text`: one line per block, in page order, with whitespace collapsed.

    Subtrees with importance below `threshold` are pruned. Importance comes from `tree` (by default,
    `build_site_style_tree` of the input pages) and decreases with link density. Entropy cannot distinguish user
    comments or rotating ads from an article, or score a single page, so subtrees whose markup clearly identifies
    them as boilerplate get zero importance.

    Pages are partitioned into bundles regardless of host, and each bundle receives one copy of the nodes it uses.

    Null or empty HTML yields empty text. Extraction falls back to markup alone if a page has no host or would be
    pruned entirely. Duplicate rows are preserved. Other columns pass through, except an existing `text` column.
    Pages are never truncated by length or depth. Empty input returns an empty DataFrame.
    """
    bundles = _bundle_pages(pages)
    with temporary_copy(_extract_outlines(bundles)) as outlines:
        tree = _build_style_tree(outlines) if tree is None else tree
        bundle_nodes = outlines.select(
            "bundle", "host", F.explode(F.array_distinct("variants.node")).alias("node")
        )
        node_scores = store_and_release(
            bundle_nodes.distinct().join(tree, ["host", "node"])
        )

    schema = StructType(
        [*bundles.rows.drop("doc_id", "host", "text", "bundle").schema]
    ).add("text", "string")
    # Pass-through timestamps arrive in the session time zone but must be returned as UTC.
    arrow_schema = to_arrow_schema(schema)

    def extract_bundle_text(rows: pa.Table, scores: pa.Table) -> pa.Table:
        importance_by_host = defaultdict(dict)
        for host, node, *metrics in zip(
            *scores.select(["host", "node", *NodeImportance._fields])
            .to_pydict()
            .values()
        ):
            importance_by_host[host][node] = NodeImportance(*metrics)
        host_html_pairs = zip(rows["host"].to_pylist(), rows["text"])
        texts = [
            main_text(parse_page(html.as_py()), importance_by_host[host], threshold)
            for host, html in host_html_pairs
        ]
        return (
            rows.select(schema.names[:-1])
            .append_column("text", pa.array(texts, pa.string()))
            .cast(arrow_schema)
        )

    return bundles.apply_with(node_scores, extract_bundle_text, schema).toDF(
        *pages.drop("html", "text").columns, "text"
    )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or an empty string if it has none."""
    return F.lower(
        F.regexp_extract(
            sanitize_text(url),
            r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)",
            1,
        )
    )


def _bundle_pages(pages: DataFrame) -> DocumentBundles:
    """Bundle pages with their `host` and their HTML as `text`, aliasing other columns to avoid name collisions."""
    require_columns(pages, ["url", "html"], "the pages")
    passthrough_schema = pages.drop("html", "text").schema
    passthrough_cols = [
        column(field.name).alias(f"carried_{i}")
        for i, field in enumerate(passthrough_schema)
    ]
    doc_id = F.xxhash64(
        *(
            column(field.name)
            for field in passthrough_schema
            if isinstance(field.dataType, NumericType | StringType)
        )
    )
    page_cols = {
        "doc_id": doc_id,
        "host": extract_host("url"),
        "text": sanitize_text("html"),
    }
    return DocumentBundles.of(
        pages.select(
            *(value.alias(name) for name, value in page_cols.items()), *passthrough_cols
        )
    )


def _extract_outlines(bundles: DocumentBundles) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(OUTLINE_SCHEMA))

    def build_outline(page: dict) -> dict:
        nodes, blocks = parsed = parse_page(page["text"])
        layout_variants = [
            (node.key, name_hash(",".join(node.layout)), 0) for node in nodes
        ]
        text_variants = [
            (nodes[node_index].key, name_hash(text), len(text))
            for node_index, text in dict.fromkeys(blocks)
        ]
        return page | {
            "story": name_hash(main_text(parsed, {}, IMPORTANCE_THRESHOLD)),
            "variants": layout_variants + text_variants,
        }

    def build_outline_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_chunks(batch["text"])
        ):
            yield pa.RecordBatch.from_pylist(
                list(map(build_outline, chunk.to_pylist())), schema
            )

    return (
        bundles.rows.where("host != ''")
        .select("bundle", "host", "text")
        .mapInArrow(build_outline_batches, OUTLINE_SCHEMA)
    )


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    deduplicated = outlines.groupBy("host", "story").agg(
        F.min("variants").alias("variants")
    )
    variant_counts = (
        deduplicated.select("host", F.inline("variants"))
        .groupBy("host", "node", "variant", "chars")
        .count()
    )
    count, chars = F.col("count"), F.col("chars")
    count_log_count = count * F.log(count)
    nodes = variant_counts.groupBy("host", "node").agg(
        F.sum(F.when(chars == 0, count)).alias("n_pages"),
        F.count_if(chars == 0).alias("n_layouts"),
        F.sum(F.when(chars == 0, count_log_count)).alias("layout_repetition"),
        F.try_divide(F.sum(chars * count_log_count), F.sum(chars * count)).alias(
            "text_spread"
        ),
        F.sum(chars * count).alias("all_chars"),
    )
    nodes = store_and_release(nodes.where("n_pages > 1"))
    max_entropy = F.log(F.col("n_pages") + SMOOTHING_PAGES)
    layout_entropy = F.log("n_pages") - F.col("layout_repetition") / F.col("n_pages")
    return nodes.select(
        "host",
        "node",
        "n_pages",
        F.round(1 - F.coalesce("text_spread", F.lit(0)) / max_entropy, 9).alias(
            "content"
        ),
        F.round(layout_entropy / max_entropy, 9).alias("presentation"),
        "n_layouts",
        (F.col("all_chars") / F.col("n_pages")).alias("mean_chars"),
    ).join(nodes.where("node = 0").select("host"), "host", "left_semi")
