"""Job that builds a submission from raw tables, adding each client's favourite store, product and brand as features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlift.campaign import Campaign
from basketlift.jobs.features import write_features, write_splits
from basketlift.jobs.modelling import MODELS, write_submission
from basketlift.models.wide import WideUpliftModel
from basketlift.operators.favourites import FAVOURITE_COLUMNS, compute_favourites
from basketlift.operators.feature_store import TEST, TRAIN, join_features, fill_nulls
from basketlift.sources.files import join_path


def train_with_favourites(
    campaign: Campaign, output_dir: str, c: float = 1.0
) -> DataFrame:
    """Write the feature store with the three favourite columns, its splits, the `models` and the `submission`.

    Score the test clients with the saved models and return them with their features, scores and unseen values.
    """
    spark = campaign.spark
    settings = campaign.settings
    model_dir = join_path(output_dir, MODELS)
    favourites_df = compute_favourites(
        campaign.past_purchases, campaign.catalogue, campaign.cutoff
    )
    features_df = fill_nulls(
        join_features(campaign.feature_store(filled=False), favourites_df)
    )
    splits = write_splits(
        write_features(features_df, output_dir, settings=settings), output_dir, settings
    )
    WideUpliftModel.fit(
        splits[TRAIN], [*FAVOURITE_COLUMNS, *settings.wide_categories], c, stored=True
    ).save(spark, model_dir)

    saved_model = WideUpliftModel.load(spark, model_dir)
    write_submission(saved_model, splits[TEST], output_dir, settings)
    return saved_model.transform(splits[TEST])
