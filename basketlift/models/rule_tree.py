"""A shallow uplift decision tree that shows where a campaign's effect differs, for explainable targeting rules.

Every distinct feature value is evaluated as a threshold, without binning. One pass handles all nodes of a level: rows
are counted per node, feature and value, and cumulative sums of these counts give both sides of every split.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.columns import column, or_zero
from basketlift.functions.frames import (
    broadcast_if_small,
    collect_small,
    create_literal_table,
)
from basketlift.operators.ranking import rank_by_score
from basketlift.operators.uplift_metrics import arm_indicators

ROOT = 1
# Round features to this many decimals, so that floating-point summation order cannot create spurious thresholds.
DECIMALS = 6
# Limit the depth because the tree must stay interpretable and its nodes are collected to the driver.
MAX_DEPTH = 10

NODES_SCHEMA = (
    "node int, feature string, threshold double, gain double, n_treated bigint, n_control bigint, uplift double, "
    "n_holdout bigint, holdout_uplift double, rule string"
)


class Split(NamedTuple):
    """A split of node k: rows with `feature <= threshold` go to node 2k, and the rest to node 2k + 1."""

    feature: str
    threshold: float
    gain: float


class ArmCounts(NamedTuple):
    """Client and buyer counts per arm, in the same order as `arm_indicators`."""

    treated: int = 0
    control: int = 0
    treated_buyers: int = 0
    control_buyers: int = 0

    @property
    def size(self) -> int:
        return self.treated + self.control

    def uplift(self) -> Fraction | None:
        """Return the exact treated minus control conversion rate, or None if either arm is empty."""
        if not (self.treated and self.control):
            return None
        return Fraction(self.treated_buyers, self.treated) - Fraction(
            self.control_buyers, self.control
        )


@dataclass(frozen=True)
class RuleTree:
    """An uplift tree, stored as a mapping from internal node ID to its split."""

    splits: dict[int, Split]

    @classmethod
    def grow(
        cls,
        df: DataFrame,
        features: Sequence[str],
        depth: int = 4,
        min_arm_rows: int = 100,
    ) -> RuleTree:
        """Grow the tree level by level, splitting each node that has a split with positive gain.

        `df` should be materialised and have non-null labels and features. For children with sizes a and b and uplifts
        u and v, the gain is a * b / (a + b) * (u - v)^2. Each child needs at least `min_arm_rows` rows per arm.
        Gains are compared exactly; ties are broken by feature order, then by the smaller threshold.
        """
        if not (0 <= depth <= MAX_DEPTH and min_arm_rows >= 1 and features):
            raise InputError(
                f"need some features, a depth from 0 to {MAX_DEPTH}, and at least one row per arm"
            )
        tree, level_nodes = cls({}), [ROOT]
        for _ in range(depth):
            level_df = df.withColumn("_node", tree.leaf()).filter(
                F.col("_node").isin(level_nodes)
            )
            if not (splits := _find_best_splits(level_df, features, min_arm_rows)):
                break
            tree = cls(tree.splits | splits)
            level_nodes = [2 * node + side for node in splits for side in (0, 1)]
        return tree

    def leaf(self, node: int = ROOT) -> Column:
        """Return the ID of the leaf each row reaches from `node`. Works on any DataFrame with the feature columns."""
        if node not in self.splits:
            return F.lit(node)
        feature, threshold, _ = self.splits[node]
        return F.when(
            _round_feature(feature) <= threshold, self.leaf(2 * node)
        ).otherwise(self.leaf(2 * node + 1))

    def rule(self, node: int) -> str:
        """Format the decision path to a node as text, keeping only the tightest bound per feature and direction."""
        bounds = {}
        for path_node in (
            node >> shift for shift in reversed(range(node.bit_length() - 1))
        ):
            feature, threshold, _ = self.splits[path_node // 2]
            bounds[feature, ">" if path_node % 2 else "<="] = (
                f"{threshold:.{DECIMALS}f}".rstrip("0").rstrip(".")
            )
        return (
            " and ".join(
                f"{feature} {op} {bound}" for (feature, op), bound in bounds.items()
            )
            or "everyone"
        )

    def describe(self, df: DataFrame, holdout_condition: Column) -> DataFrame:
        """Return one row per node with its split, training and holdout row counts and uplift, and `rule`."""
        counts = defaultdict(ArmCounts)
        for leaf, is_holdout, *leaf_counts in collect_small(
            df.groupBy(self.leaf(), holdout_condition).agg(*_arm_sums()), "leaves"
        ):
            for node in (leaf >> shift for shift in range(leaf.bit_length())):
                counts[node, is_holdout] = ArmCounts(
                    *map(sum, zip(counts[node, is_holdout], leaf_counts))
                )

        def build_node_row(node: int) -> tuple:
            train = counts[node, False]
            holdout = counts[node, True]
            uplift, holdout_uplift = (
                None if subset.uplift() is None else float(subset.uplift())
                for subset in (train, holdout)
            )
            split = self.splits.get(node, [None] * len(Split._fields))
            return (
                node,
                *split,
                train.treated,
                train.control,
                uplift,
                holdout.size,
                holdout_uplift,
                self.rule(node),
            )

        nodes = [
            ROOT,
            *(2 * node + side for node in sorted(self.splits) for side in (0, 1)),
        ]
        return create_literal_table(
            df.sparkSession, map(build_node_row, nodes), NODES_SCHEMA
        )


def _find_best_splits(
    df: DataFrame, features: Sequence[str], min_arm_rows: int
) -> dict[int, Split]:
    """Return the highest-gain split for each `_node` that has a valid split."""
    # Double-precision gains are accurate to about 15 digits, so the true best split has one of the top two values in
    # single precision. Each task emits only its local top candidates, which are then compared as exact fractions.
    gain_window = Window.partitionBy("_node").orderBy(
        F.col("gain").cast("float").desc()
    )
    top_splits_df = (
        _compute_split_gains(df, features, min_arm_rows)
        .withColumn("place", F.dense_rank().over(gain_window))
        .filter("place <= 2")
    )
    candidates = defaultdict(list)
    for node, feature_index, threshold, *child_counts in collect_small(
        top_splits_df.drop("gain", "place"), "equally good splits"
    ):
        left, right = (ArmCounts(*counts) for counts in child_counts)
        gain = (
            Fraction(left.size * right.size, left.size + right.size)
            * (left.uplift() - right.uplift()) ** 2
        )
        candidates[node].append((-gain, feature_index, threshold))
    best = {node: min(node_candidates) for node, node_candidates in candidates.items()}
    return {
        node: Split(features[feature_index], threshold, float(-neg_gain))
        for node, (neg_gain, feature_index, threshold) in best.items()
    }


def _compute_split_gains(
    df: DataFrame, features: Sequence[str], min_arm_rows: int
) -> DataFrame:
    """Return each valid split with positive `gain`, with its node, feature index, threshold and child counts."""
    count_cols = list(arm_indicators())
    feature_values = F.posexplode(F.array(*map(_round_feature, features))).alias(
        "number", "value"
    )
    counts = df.select("_node", "treatment_flg", "target", feature_values).groupBy(
        "_node", "number", "value"
    )
    counts = counts.agg(*_arm_sums("at_")).withColumn("descending", -F.col("value"))
    cumsum_cols = {name: F.col(f"at_{name}") for name in count_cols}
    totals_df = broadcast_if_small(df.groupBy("_node").agg(*_arm_sums("all_")))
    splits_df = rank_by_score(
        counts, "descending", "value", ["_node", "number"], cumsum_cols
    ).join(totals_df, "_node")

    left = ArmCounts(*map(F.col, count_cols))
    right = ArmCounts(*(F.col(f"all_{name}") - F.col(name) for name in count_cols))
    # Subtract the uplifts in integer arithmetic over a common denominator to avoid catastrophic cancellation.
    treated_diff = (
        left.treated_buyers * right.treated - right.treated_buyers * left.treated
    ).cast("decimal(19)")
    control_diff = (
        left.control_buyers * right.control - right.control_buyers * left.control
    ).cast("decimal(19)")
    treated_denominator = left.treated * right.treated
    control_denominator = left.control * right.control
    numerator = (
        treated_diff * control_denominator - control_diff * treated_denominator
    ).cast("double")
    uplift_diff = F.try_divide(
        numerator, treated_denominator.cast("double") * control_denominator
    )
    gain = (
        F.try_divide(left.size.cast("double") * right.size, left.size + right.size)
        * uplift_diff**2
    )
    valid_df = splits_df.filter(
        F.least(left.treated, left.control, right.treated, right.control)
        >= min_arm_rows
    )
    child_counts = [F.array(*left).alias("low"), F.array(*right).alias("high")]
    return valid_df.select(
        "_node", "number", "value", *child_counts, gain.alias("gain")
    ).filter("gain > 0")


def _arm_sums(prefix: str = "") -> list[Column]:
    return [
        or_zero(F.sum(indicator)).alias(prefix + name)
        for name, indicator in arm_indicators().items()
    ]


def _round_feature(feature: str) -> Column:
    return F.round(column(feature).cast("double"), DECIMALS)
