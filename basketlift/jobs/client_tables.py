"""Store the feature store's component tables, co-bucketed by client ID.

Features for all card holders are built once per cutoff. Joining them to the client lists of this or any later
campaign does not shuffle the feature rows, because each task joins one bucket from each table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketlift.campaign import Campaign
from basketlift.operators.feature_store import (
    join_features,
    union_campaign_clients,
    fill_nulls,
)
from basketlift.session import run_concurrently
from basketlift.settings import DEFAULT_SETTINGS, Settings
from basketlift.sources.colocated import read_colocated, save_colocated
from basketlift.sources.files import join_path
from basketlift.sources.staging import StagedRelease, resolve_published_path
from basketlift.sources.tables import CAMPAIGN_TABLES

CLIENT_TABLES = "client_tables"
LISTS = "campaign_clients"
FEATURE_PARTS = ("client_features", "purchase_features")


def store_client_tables(campaign: Campaign, feature_dir: str) -> None:
    """Atomically overwrite the campaign's client lists and the client and purchase features of all clients."""
    raw = campaign.raw
    column_mapping = campaign.settings.columns
    raw.open_all(CAMPAIGN_TABLES)
    builders = {
        LISTS: lambda: union_campaign_clients(raw.uplift_train, raw.uplift_test)
    }
    builders |= zip(
        FEATURE_PARTS, [campaign.client_features, campaign.purchase_features]
    )
    with StagedRelease(campaign.spark) as release:
        staging_dir = release.draft(join_path(feature_dir, CLIENT_TABLES))
        n_buckets = campaign.client_buckets

        def save_table(table_name: str) -> None:
            save_colocated(
                column_mapping.to_own(builders[table_name]()),
                join_path(staging_dir, table_name),
                column_mapping.client_id,
                n_buckets,
            )

        run_concurrently(
            campaign.spark, [partial(save_table, table_name) for table_name in builders]
        )


def assemble_feature_store(
    spark: SparkSession,
    feature_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    clients: DataFrame | None = None,
) -> DataFrame:
    """Join the stored component tables into the feature store without a shuffle, and fill nulls.

    If `clients` is given, features are joined to it instead of the stored client lists, and only it is shuffled.
    """
    tables_dir = resolve_published_path(spark, join_path(feature_dir, CLIENT_TABLES))

    def read_table(table_name: str) -> DataFrame:
        return settings.columns.to_standard(
            read_colocated(spark, join_path(tables_dir, table_name))
        )

    # Force a sort-merge join. Spark would otherwise broadcast small tables, which costs more than the bucketed join.
    feature_dfs = [read_table(table_name).hint("merge") for table_name in FEATURE_PARTS]
    return fill_nulls(
        join_features(read_table(LISTS) if clients is None else clients, *feature_dfs)
    )
