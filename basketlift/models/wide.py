"""Two-model uplift estimator for high-cardinality categorical features, such as stores, products or brands."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.aggregates import ARM_NAMES
from basketlift.functions.columns import flag, or_zero
from basketlift.functions.frames import require_columns
from basketlift.models.category_weights import category_value, fit_with_categories
from basketlift.models.logistic import ResponseModel, sigmoid
from basketlift.models.uplift import UpliftModel, get_training_rows
from basketlift.session import run_concurrently
from basketlift.sources import files
from basketlift.sources.staging import StagedRelease, resolve_published_path

CATEGORIES_FILE = "categories.json"
NARROW_MODELS = "narrow"
WEIGHTS = "category_weights"


@dataclass(frozen=True)
class WideUpliftModel:
    """One response model per arm, with the `categories` weights held in a DataFrame instead of the query plan.

    Attributes:
        narrow: The intercepts and the weights of all other features.
        weights: One row per `category` and `value` seen in either arm, with `treated_weight`,
            `treated_rows`, `control_weight` and `control_rows`. An arm's columns are null if it never saw the value.
    """

    narrow: UpliftModel
    categories: list[str]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        feature_store: DataFrame,
        categories: Sequence[str],
        c: float = 1.0,
        stored: bool = False,
    ) -> WideUpliftModel:
        """Fit like `UpliftModel.fit`, one-hot encoding the `categories` columns without dropping or merging values."""
        if not categories:
            raise InputError("name at least one category")
        require_columns(feature_store, categories, "the training table")
        train_df = get_training_rows(feature_store, stored)
        initial_model = UpliftModel.fit(train_df.drop(*categories), c, stored=True)

        def fit_arm(arm: int, arm_name: str) -> tuple[ResponseModel, DataFrame]:
            arm_df = train_df.filter(F.col("treatment_flg") == arm)
            model, weights_df = fit_with_categories(
                arm_df, "target", getattr(initial_model, arm_name), categories, c
            )
            return model, weights_df.toDF(
                "category", "value", f"{arm_name}_weight", f"{arm_name}_rows"
            )

        models, weight_dfs = zip(
            *run_concurrently(
                feature_store.sparkSession,
                [partial(fit_arm, *arm) for arm in ARM_NAMES.items()],
            )
        )
        joined_weights_df = weight_dfs[0].join(
            weight_dfs[1], ["category", "value"], "full"
        )
        return cls(
            UpliftModel(*models, initial_model.features),
            list(categories),
            joined_weights_df,
        )

    @property
    def features(self) -> list[str]:
        return [*self.narrow.features, *self.categories]

    def transform(self, clients: DataFrame) -> DataFrame:
        """Add `p_treated`, `p_control` and `uplift_score`, using one join per categorical column.

        `unseen_treated` and `unseen_control` count a client's values unseen in that arm's training data, which get weight 0.
        """
        require_columns(clients, self.features, "the table to score")
        weight_cols = [f"_weights_{index}" for index in range(len(self.categories))]
        for name, alias in zip(self.categories, weight_cols):
            lookup_df = self.weights.filter(F.col("category") == name)
            lookup_df = lookup_df.select(
                F.col("value").alias("_value"),
                F.struct("treated_weight", "control_weight").alias(alias),
            )
            clients = clients.join(
                lookup_df, category_value(name) == F.col("_value"), "left"
            ).drop("_value")
        output_cols = {}
        for arm in ARM_NAMES.values():
            weights = [F.col(alias)[f"{arm}_weight"] for alias in weight_cols]
            output_cols[f"unseen_{arm}"] = sum(
                flag(weight.isNull()) for weight in weights
            )
            output_cols[f"p_{arm}"] = sigmoid(
                sum(map(or_zero, weights), getattr(self.narrow, arm).log_odds())
            )
        return (
            clients.withColumns(output_cols)
            .drop(*weight_cols)
            .withColumn("uplift_score", F.expr("p_treated - p_control"))
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write both models and all category weights. Any existing model is replaced only after the write completes."""
        with StagedRelease(spark) as release:
            staging_dir = release.draft(model_dir)
            self.weights.sortWithinPartitions("category", "value").write.parquet(
                files.join_path(staging_dir, WEIGHTS)
            )
            self.narrow.save(spark, files.join_path(staging_dir, NARROW_MODELS))
            files.write_text(
                spark,
                files.join_path(staging_dir, CATEGORIES_FILE),
                json.dumps(self.categories),
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> WideUpliftModel:
        """Load a model written by `save`. Category weights are read lazily and not collected to the driver."""
        model_dir = resolve_published_path(spark, model_dir)
        narrow = UpliftModel.load(spark, files.join_path(model_dir, NARROW_MODELS))
        categories = json.loads(
            files.read_text(spark, files.join_path(model_dir, CATEGORIES_FILE))
        )
        return cls(
            narrow, categories, spark.read.parquet(files.join_path(model_dir, WEIGHTS))
        )
