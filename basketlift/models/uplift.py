"""Two-model (T-learner) uplift estimator: the increase in a client's purchase probability when treated."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.aggregates import CONTROL, TREATED
from basketlift.functions.frames import require_columns, create_literal_table
from basketlift.models.encoding import FeatureEncoding
from basketlift.models.logistic import ResponseModel, fit_response_models
from basketlift.operators.feature_store import TRAIN, get_feature_columns, filter_split
from basketlift.sources import files
from basketlift.sources.scratch import materialize

MODEL_FILE = "two_models.json"


@dataclass(frozen=True)
class UpliftModel:
    """One response model per arm, and the features they were fitted on."""

    treated: ResponseModel
    control: ResponseModel
    features: list[str]

    @classmethod
    def fit(
        cls,
        feature_store: DataFrame,
        c: float = 1.0,
        solver: str = "newton",
        stored: bool = False,
    ) -> UpliftModel:
        """Fit `target` on all features separately per arm. Each arm learns its own imputation values and categories."""
        train_df = get_training_rows(feature_store, stored)
        features = get_feature_columns(train_df)
        arms = [(TREATED,), (CONTROL,)]
        models = fit_response_models(
            train_df, "target", features, ["treatment_flg"], arms, [c], solver=solver
        )
        return cls(models[(TREATED,)][c], models[(CONTROL,)][c], features)

    @classmethod
    def of(cls, treated: ResponseModel, control: ResponseModel) -> UpliftModel:
        """Build an uplift model from two fitted response models."""
        return cls(
            treated,
            control,
            list(dict.fromkeys([*treated.encoding.inputs, *control.encoding.inputs])),
        )

    def score(self) -> Column:
        """Return the uplift score: the treated probability minus the control probability."""
        return self.treated.probability() - self.control.probability()

    def transform(self, clients: DataFrame) -> DataFrame:
        """Add `p_treated`, `p_control` and `uplift_score`. This is a projection, so it also supports streaming."""
        require_columns(clients, self.features, "the table to score")
        probabilities = {
            "p_treated": self.treated.probability(),
            "p_control": self.control.probability(),
        }
        return clients.withColumns(probabilities).withColumn(
            "uplift_score", F.expr("p_treated - p_control")
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per arm and `term`, with its unscaled `coefficient` and the arm's `n_rows`."""
        rows = [
            (arm, term, coefficient, model.n_rows)
            for arm, model in ((TREATED, self.treated), (CONTROL, self.control))
            for term, coefficient in [
                ("intercept", model.intercept),
                *model.weights.items(),
            ]
        ]
        return create_literal_table(
            spark,
            rows,
            "treatment_flg int, term string, coefficient double, n_rows bigint",
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write both models to a single human-readable JSON file, so the arms always come from the same run.

        Any existing model is replaced only after the new one is fully written.
        """
        files.replace_text(
            spark,
            files.join_path(model_dir, MODEL_FILE),
            json.dumps(asdict(self), indent=2),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> UpliftModel:
        """Load a model written by `save`. Its scores are bit-identical to the original's."""
        path = files.join_path(model_dir, MODEL_FILE)
        if not files.exists(spark, path):
            raise InputError(f"there is no saved model in {model_dir}")
        try:
            payload = json.loads(files.read_text(spark, path))
        except json.JSONDecodeError as error:
            raise InputError(
                f"{path} is incomplete; was a copy of it cut short?"
            ) from error
        treated, control = (
            ResponseModel(
                **(
                    payload[arm]
                    | {"encoding": FeatureEncoding(**payload[arm]["encoding"])}
                )
            )
            for arm in ("treated", "control")
        )
        return cls(treated, control, payload["features"])


def get_training_rows(feature_store: DataFrame, stored: bool = False) -> DataFrame:
    """Return the train split of a feature store. Test rows would be mistaken for non-converting control clients.

    Fitting scans the rows several times, so they are checkpointed unless `stored` marks them as read directly from files.
    """
    require_columns(feature_store, ["treatment_flg", "target"], "the training table")
    train_df = (
        filter_split(feature_store, TRAIN)
        if "dataset_split" in feature_store.columns
        else feature_store
    )
    return train_df if stored else materialize(train_df)
