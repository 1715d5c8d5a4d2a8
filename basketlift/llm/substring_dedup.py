"""Exact substring deduplication: remove passages that already appear in an earlier document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketlift.errors import InputError
from basketlift.functions.columns import column
from basketlift.functions.frames import require_columns
from basketlift.llm import recompression
from basketlift.llm.arrays import (
    to_contiguous_array,
    list_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    to_lists,
    to_structs,
)
from basketlift.llm.bundles import DocumentBundles, DocumentFrequencies, KeyIncidence
from basketlift.llm.dictionaries import NO_DOC_ID, RuleDictionary, WindowDictionary
from basketlift.llm.grammar import Grammar, Parse
from basketlift.llm.words import SECOND_SEQUENCE_BASE, TokenizedTexts, hash_windows

RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start long, end long>>"
RESULT_COLUMNS = ("text", "n_words", "n_removed", "removed_spans")


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, n_rounds: int = 3
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller `doc_id`.

    Windows are matched against the original input, so the first document containing a passage keeps all its
    occurrences. Returns every row with the deduplicated `text`, `n_words` (before removal), `n_removed` and
    `removed_spans` (zero-based word positions, end exclusive). Each word is removed with its trailing whitespace;
    all other bytes are preserved.

    Recompression assigns each window an anchor of interior symbols, and shared anchors identify candidate duplicate
    spans. `n_rounds` Spark rounds build progressively longer symbols over these spans, and a symbol found in an
    earlier document verifies every window it covers. The remaining windows, such as those at the boundaries of a
    duplicate, are compared using two hashes of their words. More rounds leave fewer windows to compare but do not
    change the result. Documents are never compared pairwise, so even a passage that appears in a third of the
    corpus costs no more than any other.

    Null texts stay null, and texts shorter than the window are unchanged. Null ids sort last. Rows with the same id
    are not deduplicated against each other. Other columns pass through unless they share a name with a result
    column. Texts are never truncated. Empty input returns an empty DataFrame.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    if window < 1:
        raise InputError(f"a window needs at least one word, not {window}")
    if n_rounds < 1:
        raise InputError(f"n_rounds must be at least 1, not {n_rounds}")
    passthrough_aliases = {
        name: f"carried_{i}"
        for i, name in enumerate(docs.columns)
        if name.lower() not in RESULT_COLUMNS
    }
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        *(column(name).alias(alias) for name, alias in passthrough_aliases.items()),
    )
    schema = StructType(
        [
            *(input_df.schema[name] for name in passthrough_aliases.values()),
            *StructType.fromDDL(RESULT_SCHEMA),
        ]
    )

    bundles = DocumentBundles.of(input_df)
    grammar = Grammar(window, n_rounds, RuleDictionary(bundles.n_buckets))
    finder = _DuplicatePassageFinder(
        window,
        DocumentFrequencies(bundles.n_buckets),
        grammar,
        WindowDictionary(bundles.n_buckets),
    )
    shared_anchors = finder.anchor_holders.answers(
        bundles.apply(finder.report_anchors, DocumentFrequencies.SCHEMA)
    )
    symbols = grammar.run(
        bundles.apply_with(
            shared_anchors, finder.parse_suspects, RuleDictionary.QUESTIONS
        )
    )
    window_matches = finder.windows.reply(
        bundles.apply_with(
            symbols, finder.report_open_windows, WindowDictionary.QUESTIONS
        )
    )
    # Pass-through timestamps arrive in the session time zone but must be returned as UTC.
    arrow_schema = to_arrow_schema(schema)
    deduplicated = bundles.apply_with(
        window_matches,
        lambda *tables: finder.cut_repeats(*tables).cast(arrow_schema),
        schema,
    )

    output_cols = dict.fromkeys(
        [
            *(
                name if name in passthrough_aliases else name.lower()
                for name in docs.columns
            ),
            *RESULT_COLUMNS,
        ]
    )
    return deduplicated.select(
        *(
            F.col(passthrough_aliases.get(name, name)).alias(name)
            for name in output_cols
        )
    )


@dataclass(frozen=True)
class _DuplicatePassageFinder:
    """Implements the four deduplication passes over a bundle of documents."""

    window: int
    anchor_holders: DocumentFrequencies
    grammar: Grammar
    windows: WindowDictionary

    def report_anchors(self, docs: pa.Table) -> pa.Table:
        words, starts, rows = self._windows(docs)
        anchors = recompression.compute_anchors(words.hashes(), starts, self.window)
        run_starts, _ = find_runs(rows, anchors)
        return self.anchor_holders.report(
            docs, KeyIncidence.of(rows[run_starts], anchors[run_starts])
        )

    def parse_suspects(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        words, starts, rows = self._windows(docs := _sort_docs(docs))
        hashes = words.hashes()
        anchors = recompression.compute_anchors(hashes, starts, self.window)
        run_starts, n_windows = find_runs(anchors)
        unique_anchors, inverse = np.unique(anchors[run_starts], return_inverse=True)
        is_candidate = np.repeat(
            (self.anchor_holders.look_up(shared_anchors, unique_anchors) > 0)[inverse],
            n_windows,
        )
        word_rows, word_indices = _get_covered_words(
            rows[is_candidate], starts[is_candidate], self.window
        )
        positions = np.array([word_rows, word_indices, word_indices + 1], np.int32)
        spans = _windows_to_spans(starts[is_candidate], self.window)
        parse = Parse(
            _get_doc_ids(docs),
            suspect=spans,
            verified=spans[:, :0],
            places=positions,
            names=hashes[word_indices],
        )
        return self.grammar.first_rules(docs["bundle"][0].as_py(), parse)

    def report_open_windows(self, docs: pa.Table, symbols: pa.Table) -> pa.Table:
        words, starts, rows = self._windows(_sort_docs(docs))
        parse = self.grammar.parse(symbols)
        span_state = {"suspect": parse.suspect, "verified": parse.verified}
        _, is_unresolved = self._verified_and_open(starts, **span_state)
        _, word_indices = _get_covered_words(
            rows[is_unresolved], starts[is_unresolved], self.window
        )
        hashes = words.hashes()[word_indices]
        positions = np.searchsorted(word_indices, starts[is_unresolved])
        high_hashes = hash_windows(hashes, positions, self.window)
        low_hashes = hash_windows(
            mix64(hashes), positions, self.window, SECOND_SEQUENCE_BASE
        )
        return self.windows.ask(
            docs["bundle"][0].as_py(),
            span_state,
            high_hashes,
            low_hashes,
            parse.ids[rows[is_unresolved]],
        )

    def cut_repeats(self, docs: pa.Table, window_matches: pa.Table) -> pa.Table:
        words = _WordByteOffsets.of((docs := _sort_docs(docs))["text"])
        n_windows = np.maximum(words.lengths - self.window + 1, 0)
        starts = concat_ranges(list_offsets(words.lengths)[:-1], n_windows)
        rows = parent_indices(n_windows)
        span_state, found_earlier = self.windows.read(window_matches)
        is_duplicate, is_unresolved = self._verified_and_open(starts, **span_state)
        is_duplicate[is_unresolved] = found_earlier
        span_rows, span_starts, span_ends = _merge_windows(
            rows[is_duplicate], starts[is_duplicate], self.window
        )
        text_start = list_offsets(words.lengths)[span_rows]
        spans = to_structs(start=span_starts - text_start, end=span_ends - text_start)
        results = {
            "text": words.without(span_rows, span_starts, span_ends),
            "n_words": words.lengths,
            "n_removed": np.bincount(
                span_rows, span_ends - span_starts, len(docs)
            ).astype(np.int64),
            "removed_spans": to_lists(
                spans, np.bincount(span_rows, minlength=len(docs))
            ),
        }
        return pa.table(
            {
                name: docs[name]
                for name in docs.column_names
                if name.startswith("carried_")
            }
            | results
        )

    def _windows(self, docs: pa.Table) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the bundle's tokenized texts, and the start position and row index of each window."""
        words = TokenizedTexts.of(docs["text"])
        starts, counts = words.windows(self.window)
        return words, starts, parent_indices(counts)

    def _verified_and_open(
        self, starts: np.ndarray, suspect: np.ndarray, verified: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the windows verified as duplicates by a symbol, and of those that still need comparing."""
        is_verified = _is_within_spans(starts, verified, self.window)
        return (
            is_verified,
            _is_within_spans(starts, suspect, self.window) & ~is_verified,
        )


def _sort_docs(docs: pa.Table) -> pa.Table:
    """Sort documents so that word indices are the same in every pass, regardless of shuffle order."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _get_doc_ids(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].fill_null(NO_DOC_ID).to_numpy()


def _windows_to_spans(starts: np.ndarray, width: int) -> np.ndarray:
    """Return the spans that contain exactly the given windows, as a 2 x N array of start and end word indices."""
    run_starts, run_lengths = find_runs(starts - np.arange(len(starts)))
    return np.array(
        [starts[run_starts], starts[run_starts] + run_lengths - 1 + width], np.int32
    )


def _is_within_spans(starts: np.ndarray, spans: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the windows that are fully contained in one of the spans."""
    mask = np.zeros(starts.max(initial=0) + 1, bool)
    mask[concat_ranges(spans[0], spans[1] - spans[0] - width + 1)] = True
    return mask[starts]


def _get_covered_words(
    rows: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word index of every word covered by at least one window."""
    span_rows, span_starts, span_ends = _merge_windows(rows, starts, width)
    return np.repeat(span_rows, span_ends - span_starts), concat_ranges(
        span_starts, span_ends - span_starts
    )


def _merge_windows(
    rows: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows and return the row index, start and end of each resulting span."""
    span_ids = np.cumsum(np.diff(starts, prepend=0) > width)
    run_starts, run_lengths = find_runs(rows, span_ids)
    return (
        rows[run_starts],
        starts[run_starts],
        starts[run_starts + run_lengths - 1] + width,
    )


@dataclass(frozen=True)
class _WordByteOffsets:
    """Texts concatenated into one `data` buffer, with text and word byte offsets and the word count of each text."""

    texts: pa.Array
    data: np.ndarray
    text_starts: np.ndarray
    word_starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> _WordByteOffsets:
        filled = texts.fill_null("")
        text_starts = list_offsets(pc.binary_length(filled).to_numpy())
        data = np.frombuffer(
            b"".join(filled.cast(pa.large_binary()).to_pylist()), np.uint8
        )
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        can_start_word = np.append(True, is_space)
        can_start_word[text_starts] = True
        word_starts = np.append(
            np.flatnonzero(can_start_word[:-1] & ~is_space), len(data)
        )
        lengths = np.diff(np.searchsorted(word_starts, text_starts))
        return cls(to_contiguous_array(texts), data, text_starts, word_starts, lengths)

    def without(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the texts with the given word spans removed. Word indices are global across all texts."""
        byte_starts = self.word_starts[starts]
        byte_ends = np.minimum(self.word_starts[ends], self.text_starts[rows + 1])
        segment_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(self.data),
        )
        retained_bytes = self.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        sizes = np.diff(self.text_starts) - np.bincount(
            rows, byte_ends - byte_starts, len(self.texts)
        ).astype(np.int64)
        result = pa.LargeStringArray.from_buffers(
            len(self.texts),
            pa.py_buffer(list_offsets(sizes)),
            pa.py_buffer(retained_bytes),
        )
        return pc.if_else(self.texts.is_null(), None, result.cast(self.texts.type))
