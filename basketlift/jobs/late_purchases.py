"""Incrementally merge late-arriving purchases into the stored features, with the same result as a full rebuild."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.campaign import Campaign
from basketlift.errors import InputError
from basketlift.functions.frames import collect_small, create_literal_table
from basketlift.jobs.live_features import LiveFeatureTable
from basketlift.session import run_concurrently
from basketlift.sources.files import join_path
from basketlift.sources.sinks import read_written_csv, write_report

logger = logging.getLogger(__name__)

THRESHOLD_HISTORY = "threshold_history"
HISTORY_SCHEMA = (
    "delivery_date date, segment string, n_clients bigint, threshold double"
)


class PurchaseFeatureTable:
    """Purchase features built from a campaign's purchase log and late deliveries, stored in `base_dir`.

    Each delivery is first committed to the aggregate state under its name, which makes merges idempotent. The
    features are then refreshed; see `LiveFeatureTable` for details and for `new_catalogue`. If a run is interrupted,
    the last committed feature table stays readable and the next call completes the work.
    """

    def __init__(
        self, campaign: Campaign, base_dir: str, new_catalogue: bool = False
    ) -> None:
        state_dir = join_path(base_dir, "merged_state")
        features_dir = join_path(base_dir, "merged_features")
        self._campaign = campaign
        self._state = campaign.purchase_state(state_dir)
        history_source = F.expr(
            "CASE late_rows WHEN 0 THEN 'log' WHEN rows_cnt THEN 'late' ELSE 'both' END"
        )
        self._features = LiveFeatureTable(
            campaign,
            self._state,
            features_dir,
            {"history_source": history_source},
            new_catalogue,
        )

    def read(self) -> DataFrame:
        """Return the stored features with each client's `history_source`: 'log', 'late' or 'both'."""
        return self._features.read()

    def thresholds(self) -> list[tuple[str, int, float | None]]:
        """Return (segment, total clients in the table, threshold) for each segment."""
        return self._features.thresholds()

    def load_log(self) -> None:
        """Run the initial load from the purchase log, unless it has already been done."""
        self.merge_all({})

    def merge(self, delivery_name: str, purchases: DataFrame) -> None:
        """Merge a delivery's purchase lines. A delivery name that was already merged is skipped."""
        self.merge_all({delivery_name: purchases})

    def merge_all(
        self, deliveries: Mapping[str, DataFrame]
    ) -> dict[str | None, list[tuple]]:
        """Merge deliveries in order, aggregating each one concurrently with the feature refresh for the previous one.

        Returns the `thresholds` after each new delivery, keyed by name. The None key holds the initial thresholds.
        """
        if not self._state.table.has(0):
            self._record(self._campaign.past_purchases, version=0, deliveries=[])
        history, last_delivery = {}, None
        for name, purchases in deliveries.items():
            head = self._state.table.required_head()
            if name in head.note["deliveries"]:
                logger.info("delivery %s is already merged", name)
                continue
            commit_delivery = partial(
                self._record,
                purchases,
                head.version + 1,
                [*head.note["deliveries"], name],
            )
            run_concurrently(
                self._campaign.spark,
                [partial(self._features.refresh, head), commit_delivery],
            )
            history[last_delivery], last_delivery = self.thresholds(), name
        self._features.refresh()
        return history | {last_delivery: self.thresholds()}

    def _record(
        self, purchases: DataFrame, version: int, deliveries: list[str]
    ) -> None:
        aggregates = self._state.tally(purchases)
        daily_df = aggregates.days.withColumn(
            "late_rows", F.col("rows_cnt") if deliveries else F.lit(0).cast("long")
        )
        self._state.add(
            aggregates._replace(days=daily_df), version, deliveries=deliveries
        )


def merge_late_purchases(
    campaign: Campaign, output_dir: str, new_catalogue: bool = False
) -> DataFrame:
    """Merge late purchases for each new `delivery_date`, oldest first, and return the updated features.

    Also writes the `threshold_history` report, which lists the segment thresholds at the start of the run (with a
    null date) and after each merged delivery.
    """
    late_df = campaign.raw.standard("late_purchases")
    delivery_dates = [
        row[0]
        for row in collect_small(
            late_df.select("delivery_date").distinct(), "delivery dates"
        )
    ]
    if None in delivery_dates:
        raise InputError("every late purchase needs a delivery_date")
    table = PurchaseFeatureTable(campaign, output_dir, new_catalogue)
    history = table.merge_all(
        {
            day.isoformat(): late_df.filter(F.col("delivery_date") == day)
            for day in sorted(delivery_dates)
        }
    )
    rows = [
        (name and date.fromisoformat(name), *segment_row)
        for name, thresholds in history.items()
        for segment_row in thresholds
    ]
    report = create_literal_table(campaign.spark, rows, HISTORY_SCHEMA)
    write_report(
        report, join_path(output_dir, THRESHOLD_HISTORY), ["delivery_date", "segment"]
    )
    return table.read()


def read_threshold_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the `threshold_history` report from the latest `merge_late_purchases` run."""
    return read_written_csv(
        spark, join_path(output_dir, THRESHOLD_HISTORY), HISTORY_SCHEMA
    )
