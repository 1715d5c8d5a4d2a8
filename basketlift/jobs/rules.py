"""Learn and publish interpretable targeting rules, each evaluated on a holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.campaign import Campaign
from basketlift.functions.frames import numeric_columns
from basketlift.models.rule_tree import RuleTree
from basketlift.models.uplift import get_training_rows
from basketlift.models.validation import is_held_out
from basketlift.operators.experiment import filter_labelled
from basketlift.operators.feature_store import NON_FEATURE_COLUMNS, fill_nulls
from basketlift.sources.files import join_path
from basketlift.sources.sinks import write_report

TARGETING_RULES = "targeting_rules"


def learn_targeting_rules(
    campaign: Campaign, report_dir: str, max_depth: int = 4, min_arm_rows: int = 100
) -> DataFrame:
    """Write `targeting_rules`, one row per `RuleTree` leaf in descending uplift order, and return all tree nodes.

    Only clients with a known arm and outcome are used, and 20% of them are held out. Splits are selected on the
    training rows, so `uplift` is optimistically biased; rely on `holdout_uplift` instead.
    """
    labelled_df = get_training_rows(
        fill_nulls(filter_labelled(campaign.feature_store(filled=False)))
    )
    tree = RuleTree.grow(
        labelled_df.filter(~is_held_out()),
        numeric_columns(labelled_df.drop(*NON_FEATURE_COLUMNS)),
        max_depth,
        min_arm_rows,
    )
    nodes = tree.describe(labelled_df, is_held_out())
    leaves = nodes.filter(F.isnull("feature")).drop("feature", "threshold", "gain")
    write_report(
        leaves,
        join_path(report_dir, TARGETING_RULES),
        [F.desc_nulls_last("uplift"), "node"],
    )
    return nodes
