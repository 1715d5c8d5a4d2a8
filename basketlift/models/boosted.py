"""Two-model uplift estimator using MLlib gradient-boosted trees, for non-linear responses."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.aggregates import ARM_NAMES
from basketlift.functions.frames import require_columns
from basketlift.models.encoding import FeatureEncoding, fit_arm_encodings
from basketlift.models.logistic import validate_sample_sizes
from basketlift.models.uplift import get_training_rows
from basketlift.operators.feature_store import get_feature_columns
from basketlift.session import run_concurrently
from basketlift.sources import files
from basketlift.sources.scratch import get_scratch_dir
from basketlift.sources.staging import StagedRelease, resolve_published_path

INPUTS_FILE = "boosted_inputs.json"


class BoostingParams(NamedTuple):
    """GBT hyperparameters. Campaign responses are noisy, so the defaults use few, shallow trees and a small step."""

    n_trees: int = 25
    depth: int = 2
    step: float = 0.1
    min_leaf_rows: int = 20


class BoostedResponseModel(NamedTuple):
    """One arm's GBT model and its feature encoding."""

    encoding: FeatureEncoding
    trees: GBTClassificationModel


@dataclass(frozen=True)
class BoostedUpliftModel:
    """GBT models for the 'treated' and 'control' arms, and the features they were trained on."""

    arms: dict[str, BoostedResponseModel]
    features: list[str]

    @classmethod
    def fit(
        cls,
        feature_store: DataFrame,
        params: BoostingParams = BoostingParams(),
        stored: bool = False,
    ) -> BoostedUpliftModel:
        """Fit `target` per arm on the same encoded features as `UpliftModel`. Each arm must contain both classes."""
        spark = feature_store.sparkSession
        train_df = get_training_rows(feature_store, stored)
        validate_sample_sizes(
            train_df, "target", ["treatment_flg"], [(arm,) for arm in ARM_NAMES]
        )
        encodings = fit_arm_encodings(train_df, get_feature_columns(train_df))
        # MLlib checkpoints every few trees to truncate lineage, but only if a checkpoint directory is set.
        get_scratch_dir(spark)

        def fit_arm(arm: int) -> BoostedResponseModel:
            arm_df = train_df.filter(F.col("treatment_flg") == arm).select(
                "target", _build_feature_vector(encodings[arm]).alias("_terms")
            )
            classifier = GBTClassifier(
                labelCol="target",
                featuresCol="_terms",
                maxIter=params.n_trees,
                maxDepth=params.depth,
                stepSize=params.step,
                minInstancesPerNode=params.min_leaf_rows,
                seed=0,
            )
            # MLlib skips output columns whose name is empty.
            trees = (
                classifier.fit(arm_df)
                .setProbabilityCol("_chances")
                .setRawPredictionCol("")
                .setPredictionCol("")
            )
            return BoostedResponseModel(encodings[arm], trees)

        arm_models = run_concurrently(
            spark, [partial(fit_arm, arm) for arm in ARM_NAMES]
        )
        return cls(
            dict(zip(ARM_NAMES.values(), arm_models)), get_feature_columns(train_df)
        )

    def transform(self, clients: DataFrame) -> DataFrame:
        """Add `p_treated`, `p_control` and `uplift_score`."""
        require_columns(clients, self.features, "the table to score")
        for name, (encoding, trees) in self.arms.items():
            scored_df = trees.transform(
                clients.withColumn("_terms", _build_feature_vector(encoding))
            )
            clients = scored_df.withColumn(
                f"p_{name}", vector_to_array("_chances")[1]
            ).drop("_terms", "_chances")
        return clients.withColumn("uplift_score", F.expr("p_treated - p_control"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, encodings and feature list. An existing model is replaced only after all writes finish."""
        metadata = {"features": self.features} | {
            name: asdict(arm.encoding) for name, arm in self.arms.items()
        }
        with StagedRelease(spark) as release:
            staging_path = release.draft(path)
            files.write_text(
                spark,
                files.join_path(staging_path, INPUTS_FILE),
                json.dumps(metadata, indent=2),
            )
            run_concurrently(
                spark,
                [
                    partial(arm.trees.save, files.join_path(staging_path, name))
                    for name, arm in self.arms.items()
                ],
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedUpliftModel:
        """Load a model written by `save`."""
        path = resolve_published_path(spark, path)
        metadata = json.loads(
            files.read_text(spark, files.join_path(path, INPUTS_FILE))
        )
        arms = {
            name: BoostedResponseModel(
                FeatureEncoding(**metadata[name]),
                GBTClassificationModel.load(files.join_path(path, name)),
            )
            for name in ARM_NAMES.values()
        }
        return cls(arms, metadata["features"])


def _build_feature_vector(encoding: FeatureEncoding) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(encoding.terms().values())})"))
