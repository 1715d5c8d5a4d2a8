"""Design the next experiment: assign clients to treatment and control, and check covariate balance."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.campaign import Campaign
from basketlift.functions.frames import collect_small, numeric_columns
from basketlift.operators.assignment import DEFAULT_SEED, DEFAULT_STRATA, assign_arms
from basketlift.operators.experiment import balance_report
from basketlift.operators.feature_store import NON_FEATURE_COLUMNS, TEST, filter_split
from basketlift.sources.sinks import to_single_sorted_partition, write_tables

logger = logging.getLogger(__name__)

ASSIGNMENT = "assignment"
ASSIGNMENT_BALANCE = "assignment_balance"


def design_experiment(
    campaign: Campaign,
    output_dir: str,
    strata: Sequence[str] = DEFAULT_STRATA,
    seed: str = DEFAULT_SEED,
) -> DataFrame:
    """Atomically write `assignment` for the test clients and `assignment_balance` for all numeric features.

    `strata` are standard column names in the feature store. Returns each client's position within its stratum, its
    arm, and `max_abs_smd`, the largest absolute standardized mean difference of any feature (null if an arm is empty).
    """
    clients = filter_split(campaign.feature_store(), TEST)
    assigned_df = assign_arms(clients, strata, seed)
    balance_df = balance_report(
        assigned_df, numeric_columns(clients.drop(*NON_FEATURE_COLUMNS)), "assigned_flg"
    )
    arms_df = campaign.settings.columns.to_own(
        assigned_df.selectExpr("client_id", "assigned_flg AS treatment_flg")
    )
    tables = {
        ASSIGNMENT: arms_df,
        ASSIGNMENT_BALANCE: to_single_sorted_partition(
            balance_df, [F.desc_nulls_last("abs_smd"), "feature"]
        ),
    }
    balance_rows = collect_small(
        write_tables(campaign.spark, output_dir, csv=tables)[ASSIGNMENT_BALANCE],
        "features",
    )
    if imbalanced_features := [row.feature for row in balance_rows if row.imbalanced]:
        logger.warning(
            "the arms differ in %s; consider further strata",
            ", ".join(imbalanced_features),
        )
    max_abs_smd = F.lit(
        max(
            (row.abs_smd for row in balance_rows if row.abs_smd is not None),
            default=None,
        )
    ).cast("double")
    return assigned_df.select(
        "client_id",
        "stratum_size",
        "position",
        "assigned_flg",
        max_abs_smd.alias("max_abs_smd"),
    )
