"""Distributed fitting of per-value weights for categorical features with too many values to fit on one machine.

The values and their weights stay in a DataFrame, which is joined to the training rows and re-aggregated from them
each round. No task holds more than one partition of it, and Spark broadcasts it only if its stored size allows.

Each value's rows give a Newton step for its weight. Applying all steps at once would overshoot, because stores,
products and brands explain the same clients, so they serve only as a search direction. Per category, that direction,
the previous step and the current weights each become an extra numeric input, and a standard Newton fit finds their
coefficients jointly with those of the base model. This is the sequential subspace optimisation (SESOP) of Narkiss
and Zibulevsky (2005). It never increases the objective and converges like the conjugate gradient method.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from basketlift.functions.columns import column, sql_text
from basketlift.models import newton
from basketlift.models.encoding import TrainingSample
from basketlift.models.logistic import ResponseModel, sigmoid, prepare_solver_input
from basketlift.operators.feature_store import MISSING_TEXT
from basketlift.sources.scratch import materialize_columnar

logger = logging.getLogger(__name__)

MAX_ROUNDS = 1000
# The fit has converged when the predicted relative decrease in the objective falls below this threshold.
TOLERANCE = 1e-6

# Optimiser state stored per value alongside its row count. The new weight is a linear combination of these columns.
SLOT_COLUMNS = ("weight", "last_step", "direction")
IDENTITY_SLOT_COEFFICIENTS = (1.0, 0.0, 0.0)

_CATEGORY_WEIGHT_SCHEMA = (
    "struct<category string, value string, weight double, last_weight double>"
)


class _CategoryState(NamedTuple):
    """The materialized per-value state table, and the Gram matrix of its `SLOT_COLUMNS` for each category."""

    table: DataFrame
    products: np.ndarray


def category_value(name: str) -> Column:
    """Cast a categorical column to string, treating null as a value of its own."""
    return F.coalesce(column(name).cast("string"), F.lit(MISSING_TEXT))


def fit_with_categories(
    rows: DataFrame,
    outcome: str,
    start: ResponseModel,
    categories: Sequence[str],
    c: float = 1.0,
) -> tuple[ResponseModel, DataFrame]:
    """Refit a model on the materialized `rows`, adding an equally penalised indicator for each category value.

    Returns the updated base model, and the `weight` and `n_rows` of every `category` and `value`, however rare.
    """
    slots = {
        name: [f"_{slot}_{index}" for slot in SLOT_COLUMNS]
        for index, name in enumerate(categories)
    }
    slot_defaults = {name: 0.0 for slot_cols in slots.values() for name in slot_cols}
    encoding = replace(start.encoding, medians=slot_defaults | start.encoding.medians)
    model = start
    identity_coefficients = np.tile(IDENTITY_SLOT_COEFFICIENTS, (len(categories), 1))
    joined_df = rows.withColumns(
        {name: F.lit(default) for name, default in slot_defaults.items()}
    )
    state = _update_category_state(
        joined_df, outcome, model, slots, identity_coefficients, c
    )

    for n_rounds in range(MAX_ROUNDS):
        joined_df = _join_slots(rows, state.table, slots)
        coefficients = np.array(
            [model.intercept, *identity_coefficients.ravel(), *model.weights.values()]
        )
        newton_state = newton.NewtonState(
            0, coefficients, _penalty(state.products, len(coefficients)) / c, TOLERANCE
        )
        newton.descend(
            prepare_solver_input(joined_df, outcome, encoding.inputs, F.lit(0)),
            [TrainingSample({0}, encoding)],
            [newton_state],
        )
        if np.array_equal(newton_state.best, coefficients):
            logger.info(
                "the weights of %s converged in %d rounds",
                ", ".join(categories),
                n_rounds,
            )
            break
        (intercept,), slot_coefficients, weights = np.split(
            newton_state.best, [1, 1 + identity_coefficients.size]
        )
        model = replace(
            model,
            intercept=float(intercept),
            weights=dict(zip(model.weights, weights.tolist())),
        )
        state = _update_category_state(
            joined_df,
            outcome,
            model,
            slots,
            slot_coefficients.reshape(identity_coefficients.shape),
            c,
        )
    else:
        logger.warning(
            "the weights of %s have not converged in %d rounds",
            ", ".join(categories),
            MAX_ROUNDS,
        )
    return model, state.table.select("category", "value", "weight", "n_rows")


def _join_slots(
    rows: DataFrame, table: DataFrame, slots: dict[str, list[str]]
) -> DataFrame:
    """Left-join each category's per-value state onto the rows, using the column names in `slots`."""
    for name, slot_cols in slots.items():
        lookup_df = (
            table.filter(F.col("category") == name)
            .select("value", *SLOT_COLUMNS)
            .toDF("_value", *slot_cols)
        )
        rows = rows.join(
            lookup_df, category_value(name) == F.col("_value"), "left"
        ).drop("_value")
    return rows


def _update_category_state(
    joined_df: DataFrame,
    outcome: str,
    model: ResponseModel,
    slots: dict[str, list[str]],
    slot_coefficients: np.ndarray,
    c: float,
) -> _CategoryState:
    """Combine each value's slots into its new weight, and compute its next search direction from its rows."""
    weights = [
        _dot_product(slot_cols, coefficients)
        for slot_cols, coefficients in zip(slots.values(), slot_coefficients)
    ]
    weight_structs = [
        F.struct(F.lit(name), category_value(name), weight, slot_cols[0]).cast(
            _CATEGORY_WEIGHT_SCHEMA
        )
        for (name, slot_cols), weight in zip(slots.items(), weights)
    ]
    base_log_odds = _dot_product(
        ["1D", *model.encoding.terms().values()],
        np.array([model.intercept, *model.weights.values()]),
    )
    fitted = sigmoid(sum(weights, base_log_odds))
    scored_df = joined_df.select(
        column(outcome).alias("outcome"),
        fitted.alias("fitted"),
        F.array(*weight_structs).alias("cells"),
    )
    value_stats = (
        scored_df.select("outcome", "fitted", F.inline("cells"))
        .groupBy("category", "value")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("weight").alias("weight"),
            F.expr("max(weight - last_weight)").alias("last_step"),
            F.expr("sum(outcome - fitted)").alias("pull"),
            F.expr("sum(fitted * (1 - fitted))").alias("curvature"),
        )
    )
    direction = (F.col("pull") - F.col("weight") / c) / (F.col("curvature") + 1 / c)
    slot_pairs = product(map(sql_text, slots), SLOT_COLUMNS, SLOT_COLUMNS)
    gram_sql = ", ".join(
        f"sum(if(category = {name}, {left} * {right}, 0))"
        for name, left, right in slot_pairs
    )
    observation = Observation()
    state_df = value_stats.withColumn("direction", direction).drop("pull", "curvature")
    materialized_df = materialize_columnar(
        state_df.observe(observation, F.expr(f"array({gram_sql}) AS products"))
    )
    return _CategoryState(
        materialized_df,
        np.reshape(
            observation.get["products"],
            (len(slots), len(SLOT_COLUMNS), len(SLOT_COLUMNS)),
        ),
    )


def _dot_product(terms: Sequence[str], coefficients: np.ndarray) -> Column:
    """Return the dot product of SQL terms and coefficients. An array literal avoids recompiling code each round."""
    products = F.zip_with(
        F.expr(f"array({', '.join(terms)})"),
        F.lit(coefficients),
        lambda term, coefficient: term * coefficient,
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _penalty(products: np.ndarray, n_coefficients: int) -> np.ndarray:
    """Build the L2 penalty matrix, whose quadratic form sums the squared per-value and base model weights."""
    penalty = np.diag([0.0] + [1.0] * (n_coefficients - 1))
    for index, gram_matrix in enumerate(products):
        slot_slice = slice(
            1 + index * len(SLOT_COLUMNS), 1 + (index + 1) * len(SLOT_COLUMNS)
        )
        penalty[slot_slice, slot_slice] = gram_matrix
    return penalty
