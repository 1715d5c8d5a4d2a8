"""Feature store assembly: one row of features per campaign client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.frames import union_all
from basketlift.operators.profiling import get_first_rows
from basketlift.operators.segments import SEGMENTS

TRAIN, TEST = "train", "test"
SPLITS = (TRAIN, TEST)

# Key, label and split columns; all others are model inputs.
NON_FEATURE_COLUMNS = ("client_id", "treatment_flg", "target", "dataset_split")

MISSING_TEXT = "missing"

# Features included in the sample for manual inspection.
SAMPLE_FEATURES = (
    "total_spent",
    "transaction_cnt",
    "unique_product_cnt",
    "days_since_last_purchase",
    "spent_last_7d",
    "spent_last_30d",
    "spent_last_90d",
    *SEGMENTS,
)


def union_campaign_clients(
    uplift_train: DataFrame, uplift_test: DataFrame
) -> DataFrame:
    """Union the train and test clients, tagged by `dataset_split`. A client in both splits gets two rows."""
    clients_by_split = {TRAIN: uplift_train, TEST: uplift_test}
    return union_all(
        clients.withColumn("dataset_split", F.lit(split))
        for split, clients in clients_by_split.items()
    )


def join_features(clients: DataFrame, *feature_tables: DataFrame) -> DataFrame:
    """Left join feature tables that have one row per `client_id`. Unmatched clients get nulls."""
    for features in feature_tables:
        clients = clients.join(features, "client_id", "left")
    return clients


def fill_nulls(df: DataFrame) -> DataFrame:
    """Fill nulls with 'missing' in string columns and 0 in numeric columns.

    This also fills the labels, so test rows then look like control clients who did not convert. Filter to the
    train split before comparing arms.
    """
    return df.fillna(MISSING_TEXT).fillna(0)


def filter_split(feature_store: DataFrame, split: str) -> DataFrame:
    """Return the rows of the given split, keeping all columns."""
    return feature_store.filter(F.col("dataset_split") == split)


def get_feature_columns(feature_store: DataFrame) -> list[str]:
    """Return the names of the model input columns."""
    return [name for name in feature_store.columns if name not in NON_FEATURE_COLUMNS]


def sample_feature_store(feature_store: DataFrame, n_rows: int = 50) -> DataFrame:
    """Return a deterministic sample: the first `n_rows` rows, ordered train before test and then by `client_id`.

    Sample features that are missing from the feature store are skipped.
    """
    sort_keys = [F.col("dataset_split") != TRAIN, "client_id"]
    return get_first_rows(
        feature_store,
        sort_keys,
        ["client_id", "dataset_split", "treatment_flg", "target", *SAMPLE_FEATURES],
        n_rows,
    )
