"""Entry point for notebooks and jobs: access to a campaign's raw tables and the tables derived from them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from basketlift.operators.clients import client_features, infer_cutoff
from basketlift.operators.experiment import experiment_frame
from basketlift.operators.feature_store import (
    NON_FEATURE_COLUMNS,
    join_features,
    union_campaign_clients,
    fill_nulls,
)
from basketlift.operators.purchase_features import (
    MIX_FEATURES,
    purchase_feature_names,
    purchase_features,
)
from basketlift.operators.purchase_lines import require_history, require_unique_products
from basketlift.operators.purchase_state import PurchaseState
from basketlift.session import run_concurrently
from basketlift.settings import (
    CLIENTS_PER_BUCKET,
    DEFAULT_SETTINGS,
    MIN_CLIENT_BUCKETS,
    Settings,
)
from basketlift.sources.tables import CAMPAIGN_TABLES, RawTables


class Campaign:
    """A campaign's input data and settings.

    Results use the standard column names; `settings.columns.to_own` maps them to the configured names.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        given: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.raw = RawTables(spark, input_dir, settings, given)

    @cached_property
    def cutoff(self) -> datetime:
        """The campaign start time. Purchases at or after it are excluded from all features."""
        return self.settings.cutoff or infer_cutoff(self.raw.clients)

    @cached_property
    def catalogue(self) -> DataFrame:
        """The products table, validated for unique join keys. Duplicates would double-count purchase lines."""
        require_unique_products(self.raw.products)
        return self.raw.products

    @cached_property
    def past_purchases(self) -> DataFrame:
        """The purchase log used for features. If it is partitioned by day, partitions after the cutoff are pruned."""
        return self.raw.purchases_until(self.cutoff)

    @cached_property
    def client_buckets(self) -> int:
        """The number of client buckets for newly written tables."""
        configured_buckets = self.settings.client_buckets
        return configured_buckets or max(
            MIN_CLIENT_BUCKETS, math.ceil(self.raw.clients.count() / CLIENTS_PER_BUCKET)
        )

    def purchase_state(self, state_dir: str) -> PurchaseState:
        """Return the persisted purchase aggregates in `state_dir` for this campaign's cutoff and lookback windows."""
        windows = self.settings.windows
        keep_versions = self.settings.keep_versions
        return PurchaseState(
            self.spark,
            state_dir,
            self.cutoff,
            windows,
            keep_versions,
            self.client_buckets,
        )

    def client_features(self) -> DataFrame:
        """Return tenure, age and gender features for every card holder."""
        return client_features(self.raw.clients, self.cutoff)

    def purchase_features(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return the requested behavioural features for every client with purchase history.

        If `names` is None, return the full set for persisting; this requires a non-empty purchase history.
        """
        purchases = self.past_purchases
        cutoff = self.cutoff
        if names is None:
            run_concurrently(
                self.spark,
                [partial(require_history, purchases, cutoff), lambda: self.catalogue],
            )
        products = (
            self.catalogue if names is None or set(names) & set(MIX_FEATURES) else None
        )
        return purchase_features(
            purchases, products, cutoff, self.settings.windows, names
        )

    def feature_store(
        self, names: Sequence[str] | None = None, filled: bool = True
    ) -> DataFrame:
        """Return one row per train and test client with labels, split and the requested features (default: all).

        The median age and segment thresholds are computed over all card holders, not just the campaign's clients.
        With `filled=False`, nulls are preserved instead of being filled with 0 or 'missing'.
        """
        self.raw.open_all(CAMPAIGN_TABLES)
        cutoff = self.cutoff
        purchase_cols = purchase_feature_names(self.settings.windows)
        selected_purchase_cols = (
            None if names is None else [name for name in names if name in purchase_cols]
        )
        needs_client_features = names is None or len(selected_purchase_cols) < len(
            names
        )
        builders = (
            [partial(client_features, self.raw.clients, cutoff)]
            if needs_client_features
            else []
        )
        builders.append(partial(self.purchase_features, selected_purchase_cols))
        campaign_clients = union_campaign_clients(
            self.raw.uplift_train, self.raw.uplift_test
        )
        features = join_features(
            campaign_clients, *run_concurrently(self.spark, builders)
        )
        if names is not None:
            features = features.select(*NON_FEATURE_COLUMNS, *names)
        return fill_nulls(features) if filled else features

    def experiment_frame(self) -> DataFrame:
        """Return the experiment's clients with their raw attributes and tenure."""
        return experiment_frame(
            self.raw.uplift_train, self.raw.clients, self.settings.cutoff
        )
