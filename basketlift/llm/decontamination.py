"""Detect and remove documents that contain exact or approximate matches of benchmark passages."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.frames import require_columns, union_all
from basketlift.llm.arrays import find_runs, to_lists
from basketlift.llm.qgram_filter import PassageIndex, Q, normalise
from basketlift.llm.words import sanitize_text, iter_text_chunks, make_text_udf
from basketlift.sources.scratch import materialize_columnar

logger = logging.getLogger(__name__)

MATCHES_SCHEMA = (
    "array<struct<item_id long, item_offset int, edits int, text_end long>>"
)
# Number of benchmark characters that a task indexes at a time. Each index takes about 100 MB.
CHARS_PER_INDEX = 1 << 19
# Number of shards (134 million characters in total) that are broadcast together and share one corpus scan.
SHARDS_PER_SCAN = 256
# Longer items are split into pieces, with enough overlap that every passage is fully contained in one piece.
CHARS_PER_PIECE = 1 << 13


@dataclass(frozen=True)
class MatchRule:
    """Criteria for deciding whether a document contains a benchmark item.

    A passage is any `passage_chars` consecutive characters of an item, at any offset; a shorter item is a single
    passage. A document matches if it contains a passage with at most `edit_rate` insertions, deletions and
    substitutions per character, and fewer than one per eight characters. Any `quote_words` consecutive words also
    form a passage, which must match exactly. Case and the amount of whitespace are ignored. Below `min_chars`, quotes
    and approximate matches would occur by chance, so only a whole item can match, exactly and on word boundaries.
    Items shorter than one q-gram cannot be searched; `find_too_short_items` lists them.
    """

    passage_chars: int = 100
    edit_rate: float = 0.1
    min_chars: int = 24
    quote_words: int = 13

    def __post_init__(self) -> None:
        if not (
            Q <= self.min_chars <= self.passage_chars and 0 <= self.edit_rate <= 1 / Q
        ):
            raise InputError(
                f"need {Q} <= min_chars <= passage_chars and an edit rate from 0 to {1 / Q}, not {self}"
            )
        if self.quote_words < 1:
            raise InputError(f"a quote needs one word at least, not {self.quote_words}")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the number of matched items (`n_items`) and the `matches` for every row.

    A match holds the `item_id`, the passage's `item_offset`, its minimum edit distance (`edits`), and the first
    `text_end` at which it occurs with that distance. Offsets are character positions in the normalised texts. Matched
    passages that overlap within a piece of an item are merged into one match: the first with the fewest edits.

    Null and empty texts never match, on either side, so an empty benchmark produces no matches. Ids may be null or
    duplicated: each row is checked against its own full text, regardless of length. Other columns are ignored, and
    empty input produces empty output.
    """
    matches = _find_matches(docs, benchmark, rule)
    report = docs.select("doc_id", _row_key(docs).alias("row_key")).join(
        matches, "row_key", "left"
    )
    matches_or_empty = F.coalesce("matches", F.array().cast(MATCHES_SCHEMA))
    return report.select(
        "doc_id",
        (F.size(matches_or_empty) > 0).alias("contaminated"),
        F.size(F.array_distinct(matches_or_empty["item_id"]))
        .cast("long")
        .alias("n_items"),
        matches_or_empty.alias("matches"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, keeping all columns."""
    matches = _find_matches(docs, benchmark, rule)
    return docs.join(matches, _row_key(docs) == matches["row_key"], "left_anti")


def find_too_short_items(benchmark: DataFrame) -> DataFrame:
    """Return the `item_id` and normalised `text` of non-empty items that are too short to search for."""
    return _normalised_items(benchmark).filter(F.length("text").between(1, Q - 1))


def _normalised_items(benchmark: DataFrame) -> DataFrame:
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    normalise_udf = make_text_udf(
        lambda texts: pa.array(map(normalise, texts.to_pylist()), pa.string()), "string"
    )
    return benchmark.select(
        F.col("item_id").cast("long"), normalise_udf(F.col("text")).alias("text")
    )


def _row_key(docs: DataFrame) -> Column:
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def _find_matches(docs: DataFrame, benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the `matches` for each contaminated `row_key`, without shuffling the document texts."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    row_key = _row_key(docs).alias("row_key")
    match_dfs = [
        docs.limit(0).select(
            row_key, F.explode(F.array().cast(MATCHES_SCHEMA)).alias("match")
        )
    ]
    for shards in _broadcast_shards(benchmark, rule):
        search_results = docs.select(
            row_key, _search_shards(sanitize_text("text"), shards).alias("matches")
        )
        # With a plain `explode`, Spark first filters out empty arrays using a second copy of the search UDF. That needs
        # a second Python worker per task, which stays in the executor's pool and adds to every later job's memory use.
        exploded = search_results.select(
            "row_key", F.explode_outer("matches").alias("match")
        )
        match_dfs.append(
            materialize_columnar(exploded.filter(F.col("match").isNotNull()))
        )
        for shard in shards:
            shard.destroy()
    matches = (
        union_all(match_dfs)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("match")).alias("matches"))
    )
    return materialize_columnar(matches)


@dataclass(frozen=True, eq=False)
class _BenchmarkShard:
    """Item pieces totalling about `CHARS_PER_INDEX` characters, broadcast as text and indexed on the executors."""

    pieces: pa.Table
    rule: MatchRule


def _broadcast_shards(
    benchmark: DataFrame, rule: MatchRule
) -> Iterator[list[Broadcast[_BenchmarkShard]]]:
    """Yield one list of broadcast shards per corpus scan. Together, the shards cover every piece of every item."""
    items = materialize_columnar(_normalised_items(benchmark))
    if n_too_short := items.filter(F.length("text").between(1, Q - 1)).count():
        logger.warning(
            "%d benchmark items have under %d characters and are not searched",
            n_too_short,
            Q,
        )
    max_offset = F.greatest(F.length("text") - rule.passage_chars - 1, F.lit(0))
    piece_offsets = F.sequence(F.lit(0), max_offset, F.lit(CHARS_PER_PIECE))
    exploded_items = items.filter(F.length("text") >= Q).select(
        "*", F.explode(piece_offsets).alias("item_offset")
    )
    offset = F.col("item_offset")
    width = CHARS_PER_PIECE + rule.passage_chars
    piece = F.substring("text", offset + 1, width).alias("piece")
    boundary_flags = (offset == 0).alias("is_first"), (
        offset + width >= F.length("text")
    ).alias("is_last")
    pieces = materialize_columnar(
        exploded_items.select(
            "item_id", "item_offset", piece, *boundary_flags
        ).distinct()
    )

    n_shards = math.ceil(
        (pieces.agg(F.sum(F.length("piece"))).first()[0] or 0) / CHARS_PER_INDEX
    )
    for shard_ids in batched(range(n_shards), SHARDS_PER_SCAN):
        sharded_pieces = pieces.withColumn(
            "shard", F.pmod(F.xxhash64("*"), F.lit(n_shards))
        )
        scan_pieces = sharded_pieces.filter(
            F.col("shard").between(shard_ids[0], shard_ids[-1])
        ).toArrow()
        shard_tables = (
            scan_pieces.filter(
                scan_pieces["shard"].to_numpy() == shard_id
            ).combine_chunks()
            for shard_id in shard_ids
        )
        if len(scan_pieces):
            yield [
                benchmark.sparkSession.sparkContext.broadcast(
                    _BenchmarkShard(table, rule)
                )
                for table in shard_tables
                if len(table)
            ]


def _search_shards(
    text: Column, shards: Sequence[Broadcast[_BenchmarkShard]]
) -> Column:
    """Return each text's matches. A batch of texts is normalised once, then searched against each shard in turn."""

    def search(texts: pa.Array) -> pa.Array:
        chunks = (
            (list(map(normalise, texts[rows].to_pylist())), rows.start)
            for rows in iter_text_chunks(texts)
        )
        if len(shards) > 1:
            chunks = list(chunks)
        match_batches = (
            _search_shard(*chunk, shard.value) for shard in shards for chunk in chunks
        )
        matches = pa.concat_batches(list(match_batches)).sort_by("row")
        return to_lists(
            matches.drop_columns("row").to_struct_array(),
            np.bincount(matches["row"], minlength=len(texts)),
        )

    return F.arrow_udf(search, MATCHES_SCHEMA)(text)


@lru_cache(maxsize=1)
def _build_index(shard: _BenchmarkShard) -> PassageIndex:
    pieces = shard.pieces.select(["piece", "is_first", "is_last"]).to_pylist()
    windows = [_windows(shard.rule, **piece) for piece in pieces]
    return PassageIndex.of(
        [piece["piece"] for piece in pieces], shard.rule.edit_rate, windows
    )


def _windows(rule: MatchRule, piece: str, is_first: bool, is_last: bool) -> np.ndarray:
    """Return the offset and length of every passage in a piece, and whether it allows edits.

    A quote of `passage_chars` or more needs no separate window, because it already contains a full passage.
    """
    width = min(len(piece), rule.passage_chars)
    starts = np.arange(len(piece) - width + 1)
    space_positions = [
        position for position, character in enumerate(piece) if character == " "
    ]
    word_boundaries = np.array(
        [-1] * is_first + space_positions + [len(piece)] * is_last, np.int64
    )
    quote_starts = word_boundaries[: -rule.quote_words] + 1
    quote_lengths = word_boundaries[rule.quote_words :] - quote_starts
    needs_window = (rule.min_chars <= quote_lengths) & (quote_lengths < width)
    passages = np.broadcast_arrays(starts, width, int(width >= rule.min_chars))
    return np.hstack(
        [
            passages,
            np.broadcast_arrays(
                quote_starts[needs_window], quote_lengths[needs_window], 0
            ),
        ]
    )


def _search_shard(
    texts: list[str], row_offset: int, shard: _BenchmarkShard
) -> pa.RecordBatch:
    """Return the `row` and best occurrence for each span of overlapping passages found in the normalised texts."""
    index, pieces, candidates = (
        _build_index(shard),
        shard.pieces,
        [np.empty((4, 0), np.int64)],
    )
    for occurrences in index.search(texts):
        candidates.append(np.array(occurrences))
        if sum(batch.size for batch in candidates) >= 2 * candidates[0].size:
            candidates = [_best_occurrences(candidates)]
    rows, passage_ids, edits, ends = _best_occurrences(candidates)

    starts = rows << 32 | index.starts[passage_ids]
    prev_max_ends = np.append(
        0, np.maximum.accumulate(starts + index.lengths[passage_ids])
    )[:-1]
    span_ids = np.cumsum(starts >= prev_max_ends)
    best_indices = np.lexsort((edits, span_ids))[find_runs(span_ids)[0]]
    piece_ids = index.items[passage_ids[best_indices]]
    item_offsets = (
        pieces["item_offset"].to_numpy()[piece_ids]
        + index.starts[passage_ids[best_indices]]
        - index.item_starts[piece_ids]
    )
    for match_index, piece_id in zip(best_indices, piece_ids):
        if len(item := pieces["piece"][piece_id].as_py()) < shard.rule.min_chars:
            ends[match_index] = _find_whole_word_end(item, texts[rows[match_index]])
    matches = {
        "row": row_offset + rows[best_indices],
        "item_id": pieces["item_id"].chunk(0).take(piece_ids),
        "item_offset": item_offsets.astype(np.int32),
        "edits": edits[best_indices].astype(np.int32),
        "text_end": ends[best_indices],
    }
    return pa.record_batch(matches).filter(ends[best_indices] >= 0)


def _find_whole_word_end(item: str, text: str) -> int:
    """Return the end offset of the first whole-word match of `item` in `text`, or -1 if there is none."""
    word_boundary = r"(?:(?<!\w)|(?!\w))"
    match = re.search(word_boundary + re.escape(item) + word_boundary, text)
    return match.end() if match else -1


def _best_occurrences(candidates: list[np.ndarray]) -> np.ndarray:
    """Sort occurrences, stored as (text, passage, edits, end) columns, and keep the first per text and passage."""
    occurrences = np.hstack(candidates)
    occurrences = occurrences[:, np.lexsort(occurrences[::-1])]
    return occurrences[:, find_runs(occurrences[0], occurrences[1])[0]]
