"""Exact Jaccard similarity self-join over documents represented as sets of word shingles.

1. Order shingles by ascending document frequency. Prune documents with too many unique shingles to match any
   other document, and deduplicate identical sets.
2. Group likely near-duplicates into families, and split each family into packs of bounded size. A pack is
   delta-encoded: it stores one reference set (the leader) and each other set's differences from it.
3. Generate candidate pack pairs by prefix filtering: similar sets must share one of their rarest tokens. The
   inverted index over these prefixes has one entry per pack and set size rather than one per set.
4. Intersect only the leaders of each candidate pair, and derive all other overlaps from that result and the deltas.

Families are only an optimization: every similar pair is compared exactly once regardless of how sets are packed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.frames import require_columns
from basketlift.llm.arrays import (
    from_lists,
    list_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    find_runs,
    mix64,
    tally,
    to_lists,
)
from basketlift.llm.bundles import (
    DocumentBundles,
    DocumentFrequencies,
    KeyIncidence,
    store_and_release,
)
from basketlift.llm.components import (
    SUMMARY_SCHEMA,
    LinkBlock,
    summarise_links,
    with_components,
)
from basketlift.llm.set_relations import DeltaEncodedSets, derive_overlaps, probe_lists
from basketlift.llm.tiles import partition_into_tiles, rebatch_by_tile
from basketlift.llm.words import TokenizedTexts, hash_windows
from basketlift.sources.scratch import materialize_columnar

SETS_SCHEMA = "doc_id long, size long, digest long, second_digest long, family long, tokens array<long>"
PACKS_SCHEMA = """
    pack long, nodes array<long>, copies array<long>, sizes array<long>,
    leader array<long>, changes array<long>, signs array<byte>, lengths array<long>,
    entry_tokens array<long>, entry_sizes array<long>, entry_positions array<long>
"""
PACK_CONTENT_COLUMNS = ("nodes", "copies", "sizes", *DeltaEncodedSets._fields)
PACK_ENTRY_COLUMNS = ("entry_tokens", "entry_sizes", "entry_positions")
DIGEST_COLUMNS = ["digest", "second_digest"]

PACK_SETS, PACK_TOKENS = 2048, 1 << 20
# Even a family that fits in fewer packs is split into up to SPREAD_PACKS, provided each gets at least SPREAD_SETS sets.
SPREAD_PACKS, SPREAD_SETS = 16, 64
LIST_PART_ROWS = 512
PROBES_PER_BATCH = 1 << 20
# A token stores the shingle hash in this many low bits, and log2 of its document frequency in the high bits.
HASH_BITS = 57


def jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents whose shingle sets have Jaccard similarity >= `threshold`, and find connected components.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and
    `n_links` (the number of other rows linked directly). The threshold is treated as an exact fraction, so a pair
    exactly at the threshold is linked.

    Only ASCII letters are lowercased. A text with fewer than `shingle_words` words yields one shingle; a null or
    blank text yields none and is never linked. Duplicate rows are treated like any other exact duplicates. A row
    with a null id is never linked and has no component. Texts are not truncated. Other columns are ignored, and
    empty input gives empty output.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    if shingle_words < 1 or not 0.001 <= threshold <= 1:
        raise InputError(
            f"need a word per shingle and a threshold in [0.001, 1], not {shingle_words} and {threshold}"
        )
    bundles = DocumentBundles.of(docs.select(F.col("doc_id").cast("long"), "text"))
    join = _SimilarityJoin(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        DocumentFrequencies(bundles.n_buckets),
    )

    counts = join.holders.answers(
        bundles.apply(join.report_shingles, DocumentFrequencies.SCHEMA)
    )
    sets = store_and_release(bundles.apply_with(counts, join.order_sets, SETS_SCHEMA))
    is_eligible = F.col("family").isNotNull() & F.col("doc_id").isNotNull()
    distinct = (
        sets.filter(is_eligible)
        .groupBy(*DIGEST_COLUMNS, "family", "size")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("tokens").alias("tokens"),
        )
    )
    nodes = materialize_columnar(distinct.drop("tokens"))
    packs = materialize_columnar(
        _build_packs(distinct, nodes).mapInArrow(join.relate_sets, PACKS_SCHEMA)
    )

    members = sets.filter(is_eligible).join(nodes.drop("size"), DIGEST_COLUMNS)
    singletons = sets.filter(~is_eligible).select(
        "doc_id", "size", F.col("doc_id").alias("node"), F.lit(1).alias("copies")
    )
    grouped = with_components(
        members.select(*singletons.columns).unionByName(singletons),
        _compare_packs(packs, join),
    )
    return grouped.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id in each `jaccard_groups` component, and null-id rows, with all columns."""
    duplicates = (
        jaccard_groups(docs, shingle_words, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    duplicates = materialize_columnar(duplicates)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _build_packs(distinct: DataFrame, nodes: DataFrame) -> DataFrame:
    """Group the distinct sets into one `sets` array per `pack`. `nodes` is `distinct` without the tokens column."""
    set_weight = F.greatest("size", F.lit(PACK_TOKENS // PACK_SETS))
    min_packs = F.least(F.floor(F.count("*") / SPREAD_SETS), F.lit(SPREAD_PACKS))
    n_packs = F.greatest(F.ceil(F.sum(set_weight) / PACK_TOKENS), min_packs)
    split_families = materialize_columnar(
        nodes.groupBy("family").agg(n_packs.alias("n_packs")).filter("n_packs > 1")
    )
    pack = F.xxhash64(
        "family", F.pmod(F.xxhash64("node"), F.coalesce("n_packs", F.lit(1)))
    )
    sets = F.collect_list(F.struct("node", "copies", "size", "tokens"))
    return (
        distinct.join(split_families, "family", "left")
        .groupBy(pack.alias("pack"))
        .agg(sets.alias("sets"))
    )


def _compare_packs(packs: DataFrame, join: _SimilarityJoin) -> DataFrame:
    """Summarise the links within each pack and between the candidate pack pairs from the inverted index."""
    entries = packs.select(
        "pack",
        F.inline(F.arrays_zip(*PACK_ENTRY_COLUMNS)).alias("token", "size", "position"),
    )
    posting_lists = partition_into_tiles(
        entries, ["token"], ["pack", "size"], LIST_PART_ROWS
    )
    contents = packs.select("pack", F.struct(*PACK_CONTENT_COLUMNS).alias("sets"))
    candidate_pairs = (
        posting_lists.mapInArrow(join.candidate_packs, "pack long, other_pack long")
        .distinct()
        .join(contents, "pack")
        .join(contents.toDF("other_pack", "other_sets"), "other_pack")
    )
    comparisons = candidate_pairs.unionByName(
        contents.filter(F.size("sets.nodes") > 1), allowMissingColumns=True
    )
    return comparisons.select("sets", "other_sets").mapInArrow(
        join.verify, SUMMARY_SCHEMA
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """The executor-side steps of the similarity join."""

    shingle_words: int
    threshold: Fraction
    holders: DocumentFrequencies

    def report_shingles(self, docs: pa.Table) -> pa.Table:
        return self.holders.report(docs, self._shingles(docs))

    def order_sets(self, docs: pa.Table, counts: pa.Table) -> pa.Table:
        """Compute each document's set size and digests, plus its shared tokens and family if it can have a match."""
        shingles = self._shingles(docs)
        log_doc_freqs = self.holders.look_up(counts, shingles.keys)
        is_shared = (log_doc_freqs > 0)[shingles.codes]
        sizes = np.bincount(shingles.rows, minlength=len(docs))
        n_shared = np.bincount(shingles.rows[is_shared], minlength=len(docs))
        can_match = (sizes > 0) & (n_shared >= self._least_overlaps(sizes))

        key_tokens = log_doc_freqs << HASH_BITS | (
            shingles.keys >> np.uint64(64 - HASH_BITS)
        ).astype(np.int64)
        keep_mask = is_shared & can_match[shingles.rows]
        ordered = KeyIncidence.of(
            shingles.rows[keep_mask], key_tokens[shingles.codes[keep_mask]]
        )
        tokens = ordered.keys[ordered.codes]
        lengths = np.where(can_match, n_shared, 0)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "size": sizes,
                "digest": _sum_hashes(shingles.keys[shingles.codes], sizes),
                "second_digest": _sum_hashes(
                    mix64(shingles.keys)[shingles.codes], sizes
                ),
                "family": pa.array(_family_keys(tokens, lengths), mask=~can_match),
                "tokens": to_lists(tokens, lengths),
            }
        )

    def relate_sets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = zip(
                *(self._pack(*sets.values.flatten()) for sets in batch["sets"])
            )
            list_arrays = [
                to_lists(np.concatenate(parts), list(map(len, parts)))
                for parts in columns
            ]
            yield pa.record_batch(
                [batch["pack"], *list_arrays],
                ["pack", *PACK_CONTENT_COLUMNS, *PACK_ENTRY_COLUMNS],
            )

    def candidate_packs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tiles, tile_sizes in rebatch_by_tile(batches, ["token"]):
            offsets = list_offsets(tile_sizes)
            for tile_slice in slice_by_weight(tile_sizes**2, PROBES_PER_BATCH):
                entries = tiles[offsets[tile_slice.start] : offsets[tile_slice.stop]]
                packs, pack_indices = np.unique(
                    entries["pack"].to_numpy(), return_inverse=True
                )
                sizes = entries["size"].to_numpy()
                positions = entries["position"].to_numpy()
                probes, matches = probe_lists(
                    parent_indices(tile_sizes[tile_slice]),
                    sizes,
                    positions,
                    self.threshold,
                )
                left = pack_indices[probes]
                right = pack_indices[matches]
                pairs, _ = tally(
                    (np.minimum(left, right) << 32 | np.maximum(left, right))[
                        left != right
                    ]
                )
                yield pa.record_batch(
                    {
                        "pack": packs[pairs >> 32],
                        "other_pack": packs[pairs & 0xFFFFFFFF],
                    }
                )

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summarise_links(
            self._links(pack, other_pack)
            for batch in batches
            for pack, other_pack in zip(
                _deserialise_packs(batch["sets"]),
                _deserialise_packs(batch["other_sets"]),
            )
        )

    def _pack(
        self, nodes: pa.Array, copies: pa.Array, sizes: pa.Array, sets: pa.Array
    ) -> list[np.ndarray]:
        """Encode a pack and build its index entries: the minimum position per prefix token and set size."""
        sizes, (tokens, lengths) = sizes.to_numpy(), from_lists(sets)
        prefix_lengths = lengths - self._least_overlaps(sizes) + 1
        # Shingles unique to a document sort first but are omitted from `tokens`, so offset the positions past them.
        positions = concat_ranges(sizes - lengths, prefix_lengths)
        prefixes = tokens[concat_ranges(list_offsets(lengths)[:-1], prefix_lengths)]
        entries = np.array([prefixes, np.repeat(sizes, prefix_lengths), positions])
        entries = entries[:, np.lexsort(entries[::-1])]
        earliest_entries = entries[:, find_runs(entries[0], entries[1])[0]]
        return [
            nodes.to_numpy(),
            copies.to_numpy(),
            sizes,
            *DeltaEncodedSets.of(tokens, lengths),
            *earliest_entries,
        ]

    def _links(self, pack: _Pack, other_pack: _Pack | None) -> LinkBlock:
        """Find the similar pairs between two packs, or within `pack` if `other_pack` is None."""
        other = other_pack or pack
        # Cross-multiply overlap / (size + other size - overlap) >= numerator / denominator to avoid division.
        numerator, denominator = self.threshold.as_integer_ratio()
        scores = derive_overlaps(pack.sets, other.sets) * np.int64(
            numerator + denominator
        )
        scores -= numerator * other.sizes
        is_similar = scores >= numerator * pack.sizes[:, None]
        return LinkBlock(
            is_similar if other_pack else np.triu(is_similar, 1),
            pack.nodes,
            pack.copies,
            other.nodes,
            other.copies,
        )

    def _least_overlaps(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _shingles(self, docs: pa.Table) -> KeyIncidence:
        """Return each document's distinct shingles. Short texts are zero-padded to the length of one shingle."""
        words = TokenizedTexts.of(pc.ascii_lower(docs["text"]))
        padded_lengths = np.where(
            words.lengths > 0, np.maximum(words.lengths, self.shingle_words), 0
        )
        text_starts = list_offsets(padded_lengths)
        hashes = np.zeros(text_starts[-1], np.uint64)
        hashes[concat_ranges(text_starts[:-1], words.lengths)] = words.hashes()
        counts = np.maximum(padded_lengths - self.shingle_words + 1, 0)
        return KeyIncidence.of(
            parent_indices(counts),
            hash_windows(
                hashes, concat_ranges(text_starts[:-1], counts), self.shingle_words
            ),
        )


def _family_keys(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each set's first token in the same frequency bucket as its 40th-percentile token.

    Edited shingles are rarer than the text that near-duplicates share, so nearly all of them get the same key.
    """
    bucket_keys = parent_indices(lengths) << 8 | tokens >> HASH_BITS
    non_empty = np.flatnonzero(lengths)
    pivot_indices = list_offsets(lengths)[non_empty] + lengths[non_empty] * 2 // 5
    families = np.zeros(len(lengths), np.int64)
    families[non_empty] = tokens[
        np.searchsorted(bucket_keys, bucket_keys[pivot_indices])
    ]
    return families


class _Pack(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    sets: DeltaEncodedSets


def _deserialise_packs(contents: pa.StructArray) -> Iterator[_Pack | None]:
    fields = [
        np.split(values, list_offsets(lengths)[1:-1])
        for values, lengths in map(from_lists, contents.flatten())
    ]
    for is_valid, nodes, copies, sizes, *sets in zip(
        contents.is_valid().to_pylist(), *fields
    ):
        yield _Pack(nodes, copies, sizes, DeltaEncodedSets(*sets)) if is_valid else None


def _sum_hashes(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list of hashes with 64-bit wraparound."""
    return np.diff(
        np.append(np.uint64(0), np.cumsum(hashes))[list_offsets(lengths)]
    ).view(np.int64)
