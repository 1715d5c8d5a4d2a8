"""Tokenization on ASCII whitespace, and word hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlift.llm.arrays import (
    to_contiguous_array,
    list_offsets,
    slice_by_weight,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Approximate amount of text a task processes at a time, which bounds the size of its temporary arrays.
CHUNK_BYTES = 2 << 20
# This seed makes string hashes match Spark's `xxhash64`.
SPARK_HASH_SEED = 42
# Two unrelated odd multipliers, for computing independent sequence hashes.
SEQUENCE_BASE = np.uint64(0x9E3779B97F4A7C15)
SECOND_SEQUENCE_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated words of a batch of texts, dictionary-encoded as indices into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize texts. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(to_contiguous_array(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        lengths = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in text order."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each `width`-word sliding window within a text, and the window count per text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return concat_ranges(list_offsets(self.lengths)[:-1], counts), counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(SPARK_HASH_SEED)),
        np.uint64,
        len(encoded),
    )


def hash_low_cardinality_strings(strings: pa.Array) -> np.ndarray:
    """Like `hash_strings`, but faster when there are few distinct strings."""
    encoded = strings.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int, base: np.uint64 = SEQUENCE_BASE
) -> np.ndarray:
    """Return the polynomial hash of the `width` consecutive hashes at each start offset."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= base
        combined += hashes[shift : shift + n_windows]
    return mix64(combined[starts])


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices covering about `CHUNK_BYTES` of text each. Individual texts are never split."""
    # The fixed per-row overhead also bounds the number of short texts in a chunk.
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 256, CHUNK_BYTES
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Wrap `func` as a chunked Arrow UDF. It receives only valid UTF-8, with nulls replaced by empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts)]
        )

    return lambda text: F.arrow_udf(apply_in_chunks, result_type)(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
