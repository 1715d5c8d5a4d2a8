"""Encoding of client features as model inputs: missing value imputation and one-hot encoding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import quote_identifier, sql_double, sql_text
from basketlift.functions.frames import (
    collect_small,
    numeric_columns,
    create_literal_table,
    unpivot_features,
)
from basketlift.operators.distributions import value_counts
from basketlift.operators.quantiles import exact_quantiles
from basketlift.session import run_concurrently


@dataclass(frozen=True)
class FeatureEncoding:
    """Fill values and categories fitted on one training sample. Inputs that are entirely missing are dropped.

    Attributes:
        medians: The fill value of each numeric input.
        modes: The fill value of each categorical input: its most frequent value, the smallest on a tie.
        categories: The sorted distinct values of each categorical input. An unseen value encodes as all zeros.
    """

    medians: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)

    @property
    def inputs(self) -> list[str]:
        return [*self.medians, *self.categories]

    def filled(self, name: str) -> str:
        """Return the SQL expression for an input with missing values imputed."""
        if name in self.medians:
            return f"coalesce(nanvl(double({quote_identifier(name)}), NULL), {sql_double(self.medians[name])})"
        return (
            f"coalesce(string({quote_identifier(name)}), {sql_text(self.modes[name])})"
        )

    def terms(self) -> dict[str, str]:
        """Map each term name to its SQL expression: numeric inputs first, then one-hot indicators."""
        indicators = {
            f"{name}={value}": f"double({self.filled(name)} = {sql_text(value)})"
            for name, values in self.categories.items()
            for value in values
        }
        return {name: self.filled(name) for name in self.medians} | indicators

    def contributions(self, weights: Mapping[str, float]) -> list[str]:
        """Return the SQL expression for each input's weighted terms. Categorical weights use a map lookup."""
        expressions = [
            f"{sql_double(weights[name])} * {self.filled(name)}"
            for name in self.medians
        ]
        for name, values in self.categories.items():
            lookup = ", ".join(
                f"{sql_text(value)}, {sql_double(weights[f'{name}={value}'])}"
                for value in values
            )
            expressions.append(f"coalesce(map({lookup})[{self.filled(name)}], 0D)")
        return expressions


class TrainingSample(NamedTuple):
    """One model's training rows, identified by their cell ids, and their feature encoding."""

    cells: set[int]
    encoding: FeatureEncoding


def fit_encodings(
    df: DataFrame,
    group_cols: Sequence[str],
    inputs: Sequence[str],
    never_null: Sequence[str] = (),
) -> dict[tuple, FeatureEncoding]:
    """Fit a separate encoding on each of a small number of groups, such as the arms.

    Numeric inputs listed in `never_null` need no imputation, so their medians are not computed.
    """
    numeric_cols = [name for name in inputs if name in numeric_columns(df)]
    categorical_cols = [name for name in inputs if name not in numeric_cols]
    nullable_cols = [name for name in numeric_cols if name not in never_null]

    def collect_groups() -> list[tuple]:
        return [
            tuple(group)
            for group in collect_small(
                df.select(*group_cols).dropna().distinct(), "groups"
            )
        ]

    def compute_medians() -> dict[tuple, float]:
        quantiles_by_key = (
            exact_quantiles(
                unpivot_features(df, nullable_cols, group_cols),
                ["feature", *group_cols],
                [0.5],
            )
            if nullable_cols
            else {}
        )
        return {key: quantiles.values[0] for key, quantiles in quantiles_by_key.items()}

    def count_categories() -> dict[tuple, dict[str, int]]:
        counts = defaultdict(dict)
        if categorical_cols:
            for *key, value, count in collect_small(
                value_counts(df, categorical_cols, group_cols, "string").dropna(),
                "categories",
            ):
                counts[tuple(key)][value] = count
        return counts

    groups, medians, counts = run_concurrently(
        df.sparkSession, [collect_groups, compute_medians, count_categories]
    )

    def build_encoding(group: tuple) -> FeatureEncoding:
        fill_values = {
            name: medians.get((name, *group)) if name in nullable_cols else 0.0
            for name in numeric_cols
        }
        category_counts = {
            name: counts[name, *group]
            for name in categorical_cols
            if counts[name, *group]
        }
        return FeatureEncoding(
            medians={
                name: fill_value
                for name, fill_value in fill_values.items()
                if fill_value is not None
            },
            modes={
                name: max(sorted(values), key=values.get)
                for name, values in category_counts.items()
            },
            categories={
                name: sorted(values) for name, values in category_counts.items()
            },
        )

    return {group: build_encoding(group) for group in sorted(groups)}


def fit_arm_encodings(
    train_df: DataFrame, inputs: Sequence[str]
) -> dict[int, FeatureEncoding]:
    """Fit an encoding for each non-null arm."""
    return {
        arm: encoding
        for (arm,), encoding in fit_encodings(
            train_df, ["treatment_flg"], inputs
        ).items()
    }


def imputer_statistics(train_df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Return the null count `n_missing` and the fill value (`fill_number` or `fill_text`) per arm and `feature`."""
    fill_rows = [
        (arm, name, encoding.medians.get(name), encoding.modes.get(name))
        for arm, encoding in fit_arm_encodings(train_df, inputs).items()
        for name in inputs
    ]
    schema = "treatment_flg int, feature string, fill_number double, fill_text string"
    null_counts = [
        F.expr(
            f"count_if({quote_identifier(name)} IS NULL) AS {quote_identifier(name)}"
        )
        for name in inputs
    ]
    missing_df = (
        train_df.groupBy("treatment_flg")
        .agg(*null_counts)
        .unpivot("treatment_flg", None, "feature", "n_missing")
    )
    return missing_df.join(
        F.broadcast(create_literal_table(train_df.sparkSession, fill_rows, schema)),
        ["treatment_flg", "feature"],
    )


def build_design_matrix(
    clients: DataFrame, encodings: Mapping[int, FeatureEncoding]
) -> DataFrame:
    """Return the design matrix in long format for inspection, with one `value` per arm, client and `term`."""
    structs_sql = ", ".join(
        f"struct({arm} AS treatment_flg, {sql_text(term)} AS term, {value} AS value)"
        for arm, encoding in encodings.items()
        for term, value in encoding.terms().items()
    )
    array_sql = f"CAST(array({structs_sql}) AS array<struct<treatment_flg int, term string, value double>>)"
    return clients.selectExpr("client_id", f"inline({array_sql})").select(
        "treatment_flg", "client_id", "term", "value"
    )
