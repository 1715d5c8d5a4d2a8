"""Per-client purchase aggregates maintained from a stream of receipt lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlift.campaign import Campaign
from basketlift.errors import StateMismatchError
from basketlift.functions.columns import or_zero
from basketlift.jobs.live_features import LiveFeatureTable
from basketlift.operators.purchase_lines import get_client_history
from basketlift.settings import DEFAULT_SETTINGS, Settings
from basketlift.sources import files
from basketlift.sources.files import join_path
from basketlift.sources.sinks import write_parquet
from basketlift.sources.versioned import VersionedTable, latest_per_key
from basketlift.streaming.runner import BATCH_COLUMN, start_query, start_upserts


class PurchaseTotalsStream:
    """A live table of each client's line count, spend, quantity and first and last purchase before the cutoff.

    Running totals are kept in Spark's aggregation state, one fixed-size row per client. Each batch upserts only the
    clients it changed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self._spark = spark
        merge = latest_per_key("client_id", BATCH_COLUMN)
        self._table = VersionedTable(
            spark, join_path(folder, "purchase_totals"), merge, settings.keep_versions
        )

    def start(
        self, purchases: DataFrame, cutoff: datetime, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Resuming requires the same cutoff as the previous run."""
        self._pin_cutoff(cutoff)
        totals_df = (
            get_client_history(purchases, cutoff)
            .groupBy("client_id")
            .agg(
                F.count("*").alias("rows_cnt"),
                F.sum(or_zero("purchase_sum")).alias("total_spent"),
                F.sum(or_zero("product_quantity")).alias("total_quantity"),
                F.min("transaction_datetime").alias("first_purchase"),
                F.max("transaction_datetime").alias("last_purchase"),
            )
        )
        return start_upserts(totals_df, self._table, every)

    def read(self) -> DataFrame:
        """Return the totals as of the last completed batch."""
        return self._table.read().drop(BATCH_COLUMN)

    def _pin_cutoff(self, cutoff: datetime) -> None:
        path = f"{self._table.folder}_cutoff"
        if not files.exists(self._spark, path):
            files.write_text_atomically(self._spark, path, cutoff.isoformat())
        elif (saved_cutoff := files.read_text(self._spark, path)) != cutoff.isoformat():
            raise StateMismatchError(
                f"{self._table.folder} holds totals up to {saved_cutoff}, not {cutoff.isoformat()}"
            )


class PurchaseFeatureStream:
    """Computes all purchase features from a stream, matching the batch job for any batching and arrival order.

    Streaming aggregations do not support exact distinct counts, so each batch is aggregated into a `PurchaseState`.
    Features are then refreshed for clients with new lines. See `LiveFeatureTable` for details and `new_catalogue`.
    """

    def __init__(
        self, campaign: Campaign, folder: str, new_catalogue: bool = False
    ) -> None:
        self._folder = folder
        self._names = campaign.settings.columns
        state_dir = join_path(folder, "purchase_state")
        features_dir = join_path(folder, "live_features")
        self._state = campaign.purchase_state(state_dir)
        self._features = LiveFeatureTable(
            campaign, self._state, features_dir, new_catalogue=new_catalogue
        )

    def start(self, purchases: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume merging batches into the state.

        With a processing-time trigger (`every`), features are also refreshed after each batch. With an available-now
        trigger, call `features` once after the query finishes to refresh them.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._fold(batch_df, batch_id)
            if every is not None:
                self._features.refresh()

        return start_query(
            get_client_history(purchases, self._state.cutoff),
            process_batch,
            self._state.table.folder,
            every,
        )

    def read(self) -> DataFrame:
        """Return the features as of the last completed refresh. Read-only, so safe while the stream is running."""
        return self._features.read()

    def features(self) -> DataFrame:
        """Refresh the stored features up to the last completed batch and return them."""
        self._features.refresh()
        return self.read()

    def write_features(self) -> DataFrame:
        """Export `features` as a plain Parquet table for other tools, and return its rows."""
        path = join_path(self._folder, "purchase_features")
        return self._names.to_standard(
            write_parquet(self._names.to_own(self.features()), path)
        )

    def _fold(self, batch_df: DataFrame, batch_id: int) -> None:
        # Column pruning does not apply to a micro-batch, so cache it to avoid a full scan for each of the four
        # aggregations. The stream reader limits the batch size, which also bounds this cache.
        batch_df.persist()
        try:
            self._state.add(self._state.tally(batch_df), batch_id)
        finally:
            batch_df.unpersist()
