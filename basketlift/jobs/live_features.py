"""Incrementally refresh stored purchase features from the purchase state. Cost scales with the changed clients."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.campaign import Campaign
from basketlift.errors import StateMismatchError
from basketlift.functions.columns import column
from basketlift.operators.purchase_features import purchase_feature_names
from basketlift.operators.purchase_lines import compute_catalogue_checksum
from basketlift.operators.purchase_state import PurchaseState
from basketlift.operators.running_quantiles import (
    ValueCounts,
    to_weighted_values,
    write_count_deltas,
)
from basketlift.operators.segments import (
    SEGMENT_QUANTILE,
    SEGMENTS,
    segment_measures,
    with_segment_flags,
)
from basketlift.operators.tallies import collect_categories_if_small
from basketlift.sources.bucketed import BucketedTable, KeySelection
from basketlift.sources.files import join_path
from basketlift.sources.versioned import Commit, latest_per_key

REFRESH_COLUMN = "refresh"
# Subdirectory of each part that holds the value count deltas of the segment measures. Ignored when reading the part.
MEASURE_COUNTS = "_counts/segment_measures"


class LiveFeatureTable:
    """Features for the clients in `state`, plus any `extra_columns` derived from its aggregates, stored in `table_dir`.

    The table is bucketed by client in the same way as the state. A refresh reads only the buckets of both tables
    that contain clients with new purchase lines, and upserts only those clients' rows.

    Any new purchase line can shift the segment thresholds and change any client's flags, so the flags are not
    stored. Instead, each commit records the four thresholds, which are applied on read. Thresholds are computed from
    stored value counts for each measure, which a refresh updates by retracting the changed clients' old values and
    adding their new ones. The counts are stored inside the part they describe, so both are committed, compacted and
    expired together.

    All rows must be built from the same catalogue, so opening the table with a different one raises
    `StateMismatchError`. With `new_catalogue`, the next refresh recomputes all clients from the aggregates instead.
    """

    def __init__(
        self,
        campaign: Campaign,
        state: PurchaseState,
        table_dir: str,
        extra_columns: Mapping[str, Column] | None = None,
        new_catalogue: bool = False,
    ) -> None:
        self._spark = campaign.spark
        self._state = state
        self._extra = dict(extra_columns or {})
        self._names = campaign.settings.columns
        self._catalogue = campaign.catalogue
        self._fingerprint, self._categories = compute_catalogue_checksum(
            self._catalogue
        ), collect_categories_if_small(self._catalogue)
        key = self._names.client_id
        keep_versions = campaign.settings.keep_versions
        self._newest = latest_per_key(key, REFRESH_COLUMN)
        self._table = BucketedTable(
            self._spark,
            table_dir,
            self._newest,
            keep_versions,
            key,
            state.table.n_buckets,
        )
        head = self._table.head()
        if (
            head is not None
            and head.note["catalogue"] != self._fingerprint
            and not new_catalogue
        ):
            raise StateMismatchError(
                f"{table_dir} was built with another catalogue ({head.note['catalogue']}); "
                "accept the new catalogue to recompute all clients"
            )

    def read(self) -> DataFrame:
        """Return the features as of the last committed refresh."""
        head = self._table.required_head()
        flagged_df = with_segment_flags(
            self._names.to_standard(self._table.read(head)), head.note["thresholds"]
        )
        return flagged_df.select(
            "client_id", *purchase_feature_names(self._state.windows), *self._extra
        )

    def thresholds(self) -> list[tuple[str, int, float | None]]:
        """Return (segment, total clients, threshold) for each segment, reading only the latest commit's metadata."""
        metadata = self._table.required_head().note
        return [
            (segment, metadata["n_clients"], threshold)
            for segment, threshold in metadata["thresholds"].items()
        ]

    def refresh(self, as_of: Commit | None = None) -> None:
        """Atomically update the features to the state commit `as_of`, which defaults to the latest."""
        as_of = as_of or self._state.table.required_head()
        head = self._table.head()
        version = 0 if head is None else head.version + 1
        prepare_commit = partial(self._conclude, as_of.version)
        if head is None or head.note["catalogue"] != self._fingerprint:
            self._table.replace(
                self._rows(None, as_of, version), version, partial(prepare_commit, None)
            )
        elif (last_state_version := head.note["state_version"]) < as_of.version:
            with self._state.table.picking(
                self._state.changed_clients(last_state_version, as_of)
            ) as changed_keys:
                self._table.add(
                    self._rows(changed_keys, as_of, version),
                    version,
                    partial(prepare_commit, changed_keys),
                )

    def _rows(
        self, key_filter: KeySelection | None, as_of: Commit, version: int
    ) -> DataFrame:
        feature_cols = [
            name
            for name in purchase_feature_names(self._state.windows)
            if name not in SEGMENTS
        ]
        added_cols = self._extra | {REFRESH_COLUMN: F.lit(version)}
        clients = self._state.clients(
            self._catalogue, key_filter, as_of, self._categories
        ).withColumns(added_cols)
        return self._names.to_own(
            clients.select("client_id", *feature_cols, *added_cols)
        )

    def _conclude(
        self,
        state_version: int,
        changed_keys: KeySelection | None,
        pending_commit: Commit,
    ) -> dict:
        """Write the value count deltas for a written but uncommitted part, and return its commit metadata."""
        new_df = self._table.newest_part(pending_commit).filter(
            F.col(REFRESH_COLUMN) == pending_commit.version
        )
        deltas = [to_weighted_values(segment_measures(new_df), 1)]
        if changed_keys is not None:
            required_cols = [
                column(self._table.key),
                REFRESH_COLUMN,
                *SEGMENTS.values(),
            ]
            previous_df = self._table.unmerged_of(changed_keys).select(*required_cols)
            deltas.append(
                to_weighted_values(segment_measures(self._newest(previous_df)), -1)
            )
            if compacted_parts := set(self._table.required_head().parts).difference(
                pending_commit.parts
            ):
                deltas.append(self._counts(compacted_parts).differences())
        write_count_deltas(deltas, self._counts_folder(pending_commit.version))

        segment_quantiles = self._counts(pending_commit.parts).quantile(
            SEGMENT_QUANTILE
        )
        return {
            "state_version": state_version,
            "catalogue": self._fingerprint,
            "n_clients": max(
                (quantiles.count for quantiles in segment_quantiles.values()), default=0
            ),
            "thresholds": {
                segment: (
                    segment_quantiles[segment].values[0]
                    if segment in segment_quantiles
                    else None
                )
                for segment in SEGMENTS
            },
        }

    def _counts(self, parts: Iterable[int]) -> ValueCounts:
        return ValueCounts(self._spark, list(map(self._counts_folder, parts)))

    def _counts_folder(self, part: int) -> str:
        return join_path(self._table.part_folder(part), MEASURE_COUNTS)
