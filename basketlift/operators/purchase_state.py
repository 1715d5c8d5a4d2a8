"""Persistent per-client purchase state for computing features incrementally, without rescanning old lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.errors import StateMismatchError
from basketlift.operators.purchase_features import with_derived_features
from basketlift.operators.tallies import (
    AGGREGATE_KEY,
    PartialAggregates,
    merge_aggregates_by_kind,
    merge_tallies,
    summarise_clients,
    summarise_stacked,
    aggregate_lines,
)
from basketlift.settings import DEFAULT_SETTINGS, MIN_CLIENT_BUCKETS
from basketlift.sources.bucketed import BucketedTable, KeySelection
from basketlift.sources.versioned import Commit, VersionedTable


class PurchaseState:
    """Persisted partial aggregates of all batches processed so far.

    Exact distinct counts require every transaction, product, store and day seen for a client. Each is stored as a
    separate row, so even a heavily skewed client's state is distributed across the cluster. The aggregates are valid
    for one cutoff and one set of lookback windows; opening the state with others raises `StateMismatchError`.

    Rows are hash-bucketed by client, so recomputing a subset of clients reads only their buckets.
    `n_buckets` applies only to new state; existing state keeps its original bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cutoff: datetime,
        windows: Sequence[int],
        keep_versions: int = DEFAULT_SETTINGS.keep_versions,
        n_buckets: int = MIN_CLIENT_BUCKETS,
    ) -> None:
        self.cutoff = cutoff
        self.windows = list(windows)
        head = VersionedTable(spark, path).head()
        if head is not None:
            n_buckets = head.note["definition"].get("buckets", n_buckets)
        # Retain at least two versions, since one may still be read while the next is written.
        keep_versions = max(keep_versions, 2)
        self.table = BucketedTable(
            spark, path, merge_tallies, keep_versions, "client_id", n_buckets, ["kind"]
        )
        self._definition = {
            "cutoff": cutoff.isoformat(),
            "windows": self.windows,
            "buckets": n_buckets,
        }
        if head is not None and head.note["definition"] != self._definition:
            raise StateMismatchError(
                f"{path} was built for {head.note['definition']}, not for {self._definition}"
            )

    def tally(self, purchases: DataFrame) -> PartialAggregates:
        """Compute the partial aggregates for a batch of purchase lines."""
        return aggregate_lines(purchases, self.cutoff, self.windows)

    def add(self, aggregates: PartialAggregates, version: int, **metadata) -> None:
        """Commit a batch's partial aggregates. Idempotent: adding an already committed version is a no-op."""
        days = aggregates.days.withColumn("last_version", F.lit(version).cast("long"))
        self.table.add(
            aggregates._replace(days=days).stacked(),
            version,
            {"definition": self._definition, **metadata},
        )

    def changed_clients(
        self, after_version: int, as_of: Commit | None = None
    ) -> DataFrame:
        """Return the distinct ids of clients with lines added after `after_version`, even after compaction."""
        days = PartialAggregates.from_stacked(
            self.table.unmerged(after_version, as_of)
        ).days
        return (
            days.filter(F.col("last_version") > after_version)
            .select("client_id")
            .distinct()
        )

    def clients(
        self,
        products: DataFrame | None,
        selection: KeySelection | None = None,
        as_of: Commit | None = None,
        categories: Sequence[str] | None = None,
    ) -> DataFrame:
        """Compute every feature except the segment flags, for all clients or a key `selection` from the table.

        Passing `categories`, the result of `collect_categories_if_small` for the same products, avoids a shuffle
        without changing the result.
        """
        if selection is None:
            as_of = as_of or self.table.required_head()
            aggregates = PartialAggregates.from_stacked(
                self.table.unmerged(commit=as_of)
            )
            if len(as_of.parts) > 1:
                aggregates = merge_aggregates_by_kind(aggregates)
            summary = summarise_clients(
                aggregates, products, self.cutoff, self.windows, categories
            )
        else:
            # If there are too many ids to broadcast, the join shuffles by client. Repartitioning afterwards
            # lets Spark split skewed partitions in the join, and redistributes skewed clients for the merge.
            selected_df = merge_tallies(
                self.table.unmerged_of(selection, as_of).repartition(*AGGREGATE_KEY)
            )
            summary = summarise_stacked(
                selected_df, products, self.cutoff, self.windows, categories
            )
        return with_derived_features(summary, self.cutoff)
