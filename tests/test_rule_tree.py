"""Tests for the rule tree against a brute-force reference that evaluates every threshold in exact arithmetic."""

import random
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketlift.models.rule_tree import RuleTree, Split
from basketlift.plans import modelling
from basketlift.plans.feature_reports_sql import NUMERIC_FEATURES
from basketlift.plans.features_sql import FEATURE_STORE
from tests import brute_force
from tests.comparing import read_csv_folder, run_sql


def uplift(
    treated: int, control: int, treated_buyers: int, control_buyers: int
) -> Fraction | None:
    return (
        Fraction(treated_buyers, treated) - Fraction(control_buyers, control)
        if treated and control
        else None
    )


def reference_rule_tree(
    pdf: pd.DataFrame, features: list[str], min_arm_rows: int, node: int = 1
) -> list[tuple]:
    arm, target = pdf.treatment_flg, pdf.target
    indicators = pd.DataFrame(
        {"t": arm, "c": 1 - arm, "tb": arm * target, "cb": (1 - arm) * target}
    )
    train_counts, holdout_counts = (
        indicators[mask].sum().tolist() for mask in (~pdf.held_out, pdf.held_out)
    )
    candidates = []
    for feature_idx, feature in enumerate(features if node < 16 else []):
        for threshold, *left in (
            indicators[~pdf.held_out]
            .groupby(pdf[feature].round(6))
            .sum()
            .cumsum()
            .itertuples()
        ):
            right = [
                total - left_count for total, left_count in zip(train_counts, left)
            ]
            if min(*left[:2], *right[:2]) >= min_arm_rows:
                weight = Fraction(sum(left[:2]) * sum(right[:2]), sum(train_counts[:2]))
                candidates.append(
                    (
                        -weight * (uplift(*left) - uplift(*right)) ** 2,
                        feature_idx,
                        threshold,
                    )
                )
    loss, feature_idx, threshold = min(candidates, default=(0, 0, 0))
    train_uplift, holdout_uplift = (
        None if uplift(*counts) is None else float(uplift(*counts))
        for counts in (train_counts, holdout_counts)
    )
    stats = (*train_counts[:2], train_uplift, sum(holdout_counts[:2]), holdout_uplift)
    if loss == 0:
        return [(node, None, None, None, *stats)]
    is_right = pdf[features[feature_idx]].round(6) > threshold
    subtrees = (
        reference_rule_tree(
            pdf[is_right == side], features, min_arm_rows, 2 * node + side
        )
        for side in (0, 1)
    )
    return sorted(
        [
            (node, features[feature_idx], threshold, float(-loss), *stats),
            *(row for subtree in subtrees for row in subtree),
        ]
    )


def test_published_tree_matches_reference(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(modelling, "new_folder", lambda *_: str(tmp_path))
    actual = sorted(modelling.targeting_rule_tree(spark, sample_dir).collect())
    labelled_sql = "SELECT client_id, 'train' AS dataset_split FROM uplift_train WHERE treatment_flg + target IS NOT NULL"
    pdf = run_sql(
        f"FROM ({FEATURE_STORE}) NATURAL JOIN ({labelled_sql})", sample_dir
    ).to_pandas()
    assert actual == reference_rule_tree(
        pdf.assign(held_out=pdf.client_id.map(brute_force.is_held_out)),
        NUMERIC_FEATURES,
        100,
    )
    rules = read_csv_folder(tmp_path / "targeting_rules")
    assert (
        sorted(rules.node)
        == [node.node for node in actual if node.feature is None]
        != [1]
    )
    assert (
        rules.uplift.is_monotonic_decreasing
        and rules.rule.str.startswith(actual[0].feature).all()
    )


def test_four_level_tree_with_tied_gains_matches_reference(spark):
    rng = random.Random(0)
    pdf = pd.DataFrame(
        {
            name: rng.choices([0, 1], k=90)
            for name in ("treatment_flg", "target", "flag")
        }
    )
    pdf = pdf.assign(
        a=[rng.randrange(-4, 5) + rng.random() * 1e-8 for _ in pdf.index],
        held_out=pdf.index > 79,
    )
    pdf, features = pdf.assign(mirror=-pdf.a, copy=pdf.a, constant=1), [
        "constant",
        "mirror",
        "a",
        "copy",
        "flag",
    ]
    df = spark.createDataFrame(pdf)
    tree = RuleTree.grow(df.where("NOT held_out"), features, min_arm_rows=2)
    assert max(tree.splits) >= 8
    assert sorted(
        tree.describe(df, F.col("held_out")).drop("rule").collect()
    ) == reference_rule_tree(pdf, features, 2)


@pytest.mark.parametrize(
    ("n_rows", "figures"), [(0, (0, 0, None)), (60, (30, 30, 1 / 3))]
)
def test_root_is_leaf_for_empty_input_or_zero_gain(spark, n_rows, figures):
    df = spark.range(n_rows).selectExpr(
        "int(id % 2) AS treatment_flg", "int(id % 6 = 1) AS target", "id DIV 6 AS x"
    )
    nodes = RuleTree.grow(df, ["x"], min_arm_rows=1).describe(df, F.col("x") < 0)
    assert nodes.collect() == [(1, None, None, None, *figures, 0, None, "everyone")]


def test_rule_keeps_only_tightest_bounds():
    tree = RuleTree(
        {1: Split("age", 60.0, 1), 2: Split("age", 30.5, 1), 5: Split("age", 40.0, 1)}
    )
    assert [tree.rule(node) for node in (3, 4, 10)] == [
        "age > 60",
        "age <= 30.5",
        "age <= 40 and age > 30.5",
    ]
