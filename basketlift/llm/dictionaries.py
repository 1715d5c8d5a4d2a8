"""Corpus-wide dictionaries that document bundles query with one shuffle for requests and one for responses.

A bundle sends its deduplicated entries as one row of arrays per bucket, and receives the responses in the same order.
This limits skew: an entry shared by a third of all documents is still sent only once per bundle. State that the bundle
needs afterwards is passed in the `memo` column through a dedicated bucket, so lookups form a linear chain of shuffles.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketlift.llm.arrays import (
    to_contiguous_array,
    from_lists,
    parent_indices,
    find_runs,
    to_lists,
)

NO_DOC_ID = np.iinfo(np.int64).max

Memo = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleDictionary:
    """Assigns an id to every distinct rule. A rule is the byte string of the symbol ids that a new symbol replaces.

    Rules are compared by their full value, and an id is derived from the rule's rank within its bucket. Ids are
    therefore collision-free and deterministic across task retries.
    """

    QUESTIONS = "bundle int, bucket int, memo binary, rules array<binary>, firsts array<long>, lasts array<long>"
    REPLIES = (
        "bundle int, bucket int, memo binary, names array<long>, firsts array<long>"
    )
    UNSHARED = 0

    n_buckets: int

    def ask(
        self,
        bundle_id: int,
        state: Memo,
        rules: pa.Array,
        bucket_hashes: np.ndarray,
        doc_ids: np.ndarray,
    ) -> pa.Table:
        """Build a bundle's requests from each symbol's rule, bucketing hash and document id."""
        buckets = (bucket_hashes % np.uint64(self.n_buckets)).astype(np.int64)
        keys = buckets << 32 | rules.dictionary_encode().indices.to_numpy()
        _, unique_indices, codes = np.unique(
            keys, return_index=True, return_inverse=True
        )
        min_doc_ids, max_doc_ids = _id_ranges(codes, doc_ids, doc_ids)
        entries = {
            "rules": rules.take(unique_indices),
            "firsts": min_doc_ids,
            "lasts": max_doc_ids,
        }
        return _build_requests(
            bundle_id,
            state | {"codes": codes.astype(np.int32)},
            buckets[unique_indices],
            entries,
        )

    def reply(self, requests: DataFrame) -> DataFrame:
        """Assign ids to the rules of all bundles."""

        def assign_rule_ids(bucket_requests: pa.Table) -> pa.Table:
            ranks = (
                pc.rank(
                    to_contiguous_array(bucket_requests["rules"]).flatten(),
                    tiebreaker="dense",
                )
                .to_numpy()
                .astype(np.int64)
            )
            min_doc_ids, max_doc_ids = _id_ranges(
                ranks,
                from_lists(bucket_requests["firsts"])[0],
                from_lists(bucket_requests["lasts"])[0],
            )
            rule_ids = ranks * self.n_buckets + bucket_requests["bucket"][0].as_py()
            return _build_responses(
                bucket_requests,
                names=np.where(
                    (min_doc_ids < max_doc_ids)[ranks], rule_ids, self.UNSHARED
                ),
                firsts=min_doc_ids[ranks],
            )

        return requests.groupBy("bucket").applyInArrow(assign_rule_ids, self.REPLIES)

    def read(self, responses: pa.Table) -> tuple[Memo, np.ndarray, np.ndarray]:
        """Return the bundle's state, and each symbol's rule id and the smallest id of a document containing it.

        The rule id is `UNSHARED` if the rule occurs under only one document id.
        """
        state, (rule_ids, min_doc_ids) = _opened(responses, "names", "firsts")
        codes = state.pop("codes")
        return state, rule_ids[codes], min_doc_ids[codes]


@dataclass(frozen=True)
class WindowDictionary:
    """Detects word windows that also occur in a document with a smaller id. Windows are keyed by two 64-bit hashes."""

    QUESTIONS = "bundle int, bucket int, memo binary, highs array<long>, lows array<long>, firsts array<long>"
    REPLIES = "bundle int, bucket int, memo binary, is_later array<byte>"

    n_buckets: int

    def ask(
        self,
        bundle_id: int,
        state: Memo,
        high_hashes: np.ndarray,
        low_hashes: np.ndarray,
        doc_ids: np.ndarray,
    ) -> pa.Table:
        """Build a bundle's requests from each window's two hashes and document id."""
        unique_indices, codes = _distinct_pairs(high_hashes, low_hashes)
        min_doc_ids, _ = _id_ranges(codes, doc_ids, doc_ids)
        high_hashes = high_hashes[unique_indices]
        low_hashes = low_hashes[unique_indices]
        buckets = (high_hashes >> 32) * np.uint64(self.n_buckets) >> 32
        # A window that occurs in an earlier document of the same bundle is a known duplicate and needs no response.
        pending_codes = np.where(min_doc_ids[codes] < doc_ids, -1, codes).astype(
            np.int32
        )
        entries = {
            "highs": high_hashes.view(np.int64),
            "lows": low_hashes.view(np.int64),
            "firsts": min_doc_ids,
        }
        return _build_requests(
            bundle_id,
            state | {"awaited": pending_codes},
            buckets.astype(np.int64),
            entries,
        )

    def reply(self, requests: DataFrame) -> DataFrame:
        """Flag each bundle's windows that also occur in an earlier document of another bundle."""

        def flag_duplicates(bucket_requests: pa.Table) -> pa.Table:
            high_hashes, low_hashes, doc_ids = (
                from_lists(bucket_requests[name])[0]
                for name in ("highs", "lows", "firsts")
            )
            _, codes = _distinct_pairs(high_hashes, low_hashes)
            min_doc_ids, _ = _id_ranges(codes, doc_ids, doc_ids)
            return _build_responses(
                bucket_requests, is_later=(min_doc_ids[codes] < doc_ids).view(np.int8)
            )

        return requests.groupBy("bucket").applyInArrow(flag_duplicates, self.REPLIES)

    def read(self, responses: pa.Table) -> tuple[Memo, np.ndarray]:
        """Return the bundle's state and a mask of the windows that occur in an earlier document."""
        state, (is_duplicate,) = _opened(responses, "is_later")
        return state, np.append(is_duplicate > 0, True)[state.pop("awaited")]


def _build_requests(
    bundle_id: int,
    state: Memo,
    buckets: np.ndarray,
    entries: dict[str, np.ndarray | pa.Array],
) -> pa.Table:
    """Build one row per bucket, plus a final row holding only the serialised state. Entries must be sorted by bucket."""
    starts, lengths = find_runs(buckets)
    np.savez(buffer := io.BytesIO(), **state)
    header_columns = {
        "bundle": np.full(len(starts) + 1, bundle_id, np.int32),
        "bucket": np.append(buckets[starts], -1 - bundle_id).astype(np.int32),
        "memo": pa.array([None] * len(starts) + [buffer.getvalue()], pa.binary()),
    }
    return pa.table(
        header_columns
        | {
            name: to_lists(values, np.append(lengths, 0))
            for name, values in entries.items()
        }
    )


def _build_responses(requests: pa.Table, **results: np.ndarray) -> pa.Table:
    _, lengths = from_lists(requests["firsts"])
    header_columns = {name: requests[name] for name in ("bundle", "bucket", "memo")}
    return pa.table(
        header_columns
        | {name: to_lists(values, lengths) for name, values in results.items()}
    )


def _opened(responses: pa.Table, *column_names: str) -> tuple[Memo, list[np.ndarray]]:
    """Unpack a bundle's state and the given response columns, with values in request order."""
    sorted_responses = responses.sort_by("bucket")
    state = dict(np.load(io.BytesIO(sorted_responses["memo"][0].as_py())))
    return state, [from_lists(sorted_responses[name])[0] for name in column_names]


def _distinct_pairs(
    high_hashes: np.ndarray, low_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash pair, in ascending pair order, and every pair's position in that order."""
    order = np.lexsort((low_hashes, high_hashes))
    starts, lengths = find_runs(high_hashes[order], low_hashes[order])
    codes = np.empty(len(order), np.int64)
    codes[order] = parent_indices(lengths)
    return order[starts], codes


def _id_ranges(
    codes: np.ndarray, first_ids: np.ndarray, last_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of `first_ids` and the maximum of `last_ids` for each code."""
    min_ids = np.full(codes.max(initial=-1) + 1, NO_DOC_ID)
    np.minimum.at(min_ids, codes, first_ids)
    max_ids = min_ids.copy()
    np.maximum.at(max_ids, codes, last_ids)
    return min_ids, max_ids
