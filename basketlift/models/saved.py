"""Load a saved uplift model, detecting its type automatically."""

from __future__ import annotations

from pyspark.sql import SparkSession

from basketlift.models.boosted import INPUTS_FILE, BoostedUpliftModel
from basketlift.models.uplift import MODEL_FILE, UpliftModel
from basketlift.models.wide import CATEGORIES_FILE, WideUpliftModel
from basketlift.sources import files
from basketlift.sources.staging import resolve_published_path

# All model types provide `features`, `save` and `transform`, which adds `p_treated`, `p_control` and `uplift_score`.
AnyUpliftModel = UpliftModel | WideUpliftModel | BoostedUpliftModel

# Marker file for each model type, in lookup order. Wide and boosted models overwrite the whole directory on save,
# so an `UpliftModel` file found alongside them must be newer.
MODEL_CLASS_BY_FILE = {
    MODEL_FILE: UpliftModel,
    CATEGORIES_FILE: WideUpliftModel,
    INPUTS_FILE: BoostedUpliftModel,
}


def load_model(spark: SparkSession, model_dir: str) -> AnyUpliftModel:
    """Load the most recently saved model from `model_dir`."""
    model_dir = resolve_published_path(spark, model_dir)
    matching_classes = (
        model_cls
        for name, model_cls in MODEL_CLASS_BY_FILE.items()
        if files.exists(spark, files.join_path(model_dir, name))
    )
    return next(matching_classes, UpliftModel).load(spark, model_dir)
