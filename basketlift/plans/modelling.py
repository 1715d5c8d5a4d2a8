"""Plans for training, validating and scoring with the uplift model."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from basketlift.campaign import Campaign
from basketlift.functions.frames import numeric_columns
from basketlift.jobs.audience import launch_audience, refresh_audience, report_drift
from basketlift.jobs.challenger import compare_with_baseline
from basketlift.jobs.end_to_end import run_pipeline
from basketlift.jobs.features import build_feature_store, read_features, write_splits
from basketlift.jobs.modelling import (
    TrainingResult,
    read_submission,
    report_calibration,
    train_and_score,
    write_submission,
)
from basketlift.jobs.rules import learn_targeting_rules
from basketlift.jobs.targeting import target_campaign
from basketlift.jobs.wide_model import train_with_favourites
from basketlift.models import encoding, importance, propensity, validation
from basketlift.models.logistic import ResponseModel
from basketlift.models.uplift import UpliftModel, get_training_rows
from basketlift.operators.clients import with_tenure
from basketlift.operators.favourites import FAVOURITE_COLUMNS
from basketlift.operators.feature_store import (
    TEST,
    join_features,
    get_feature_columns,
    filter_split,
)
from basketlift.sources.scratch import materialize, new_folder

# Model features derived from loyalty card data only.
CARD_INPUTS = (
    "age",
    "gender",
    "days_since_first_issue",
    "days_since_first_redeem",
    "issue_to_redeem_days",
)

# Treatment and control response models with fixed coefficients on client features, for scoring without training.
CARD_SCORECARD = UpliftModel.of(
    treated=ResponseModel.from_coefficients(
        -0.9,
        {
            "age": 0.025,
            "days_since_first_issue": 0.0002,
            "has_redeem_history": 0.4,
            "gender_is_female": 0.7,
            "gender_is_male": -0.5,
        },
    ),
    control=ResponseModel.from_coefficients(
        -0.6,
        {
            "age": 0.01,
            "days_since_first_issue": 0.0001,
            "has_redeem_history": 0.45,
            "gender_is_female": 0.05,
        },
    ),
)

SCORE_COLUMNS = ("client_id", "p_treated", "p_control", "uplift_score")


def imputer_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and imputation values per arm and feature, before the feature store's final null fill."""
    train_df = get_training_rows(Campaign(spark, data_dir).feature_store(filled=False))
    return encoding.imputer_statistics(train_df, get_feature_columns(train_df))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test clients' loyalty card features using the encoding fitted on each training arm."""
    campaign = Campaign(spark, data_dir)
    card_features_df = with_tenure(campaign.raw.clients, campaign.cutoff).select(
        "client_id", *CARD_INPUTS
    )
    train_df = materialize(join_features(campaign.raw.uplift_train, card_features_df))
    encodings = encoding.fit_arm_encodings(train_df, CARD_INPUTS)
    return encoding.build_design_matrix(
        join_features(campaign.raw.uplift_test, card_features_df), encodings
    )


def two_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the treatment and control response models and return their coefficients."""
    return UpliftModel.fit(Campaign(spark, data_dir).feature_store()).coefficients(
        spark
    )


def predict_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test clients with the fixed scorecard, write the submission, and return scores and probabilities."""
    campaign = Campaign(spark, data_dir)
    test_df = materialize(
        join_features(campaign.raw.uplift_test, campaign.client_features())
    )
    write_submission(CARD_SCORECARD, test_df, new_folder(spark, "scores"))
    return CARD_SCORECARD.transform(test_df).select(*SCORE_COLUMNS)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test scores after a model save/load round trip, with the original model's score as `score_before`."""
    features_df = Campaign(spark, data_dir).feature_store()
    model_dir = new_folder(spark, "models")
    fitted_model = UpliftModel.fit(features_df)
    fitted_model.save(spark, model_dir)
    scored_df = UpliftModel.load(spark, model_dir).transform(
        filter_split(features_df, TEST)
    )
    return scored_df.select(*SCORE_COLUMNS, fitted_model.score().alias("score_before"))


def train_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stored features, save the models, and return the written submission."""
    return _train(spark, data_dir).submission


def model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stored features and return the training set scores with in-sample metrics."""
    return _train(spark, data_dir).train_scores


def raw_to_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through the features stage, then resume; return scores with transaction counts and spend."""
    output_dir = new_folder(spark, "run")
    run_pipeline(Campaign(spark, data_dir), output_dir, stop_after="features")
    run_pipeline(Campaign(spark, data_dir), output_dir)
    scored_df = join_features(
        read_submission(spark, output_dir),
        filter_split(read_features(spark, output_dir), TEST),
    )
    return scored_df.select(
        "client_id", "transaction_cnt", "total_spent", "uplift_score"
    )


def cross_validated_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold training scores with per-fold metrics from five-fold cross-validation."""
    return validation.with_fold_quality(
        validation.out_of_fold_scores(Campaign(spark, data_dir).feature_store())
    )


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training client's out-of-fold probability with the observed conversion rate of its arm's decile."""
    scores_df = validation.out_of_fold_scores(Campaign(spark, data_dir).feature_store())
    return report_calibration(scores_df, new_folder(spark, "reports"))


def uplift_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their effect on the uplift scores of the training set."""
    train_df = get_training_rows(Campaign(spark, data_dir).feature_store())
    return importance.compute_feature_importance(
        UpliftModel.fit(train_df, stored=True), train_df
    )


def campaign_targeting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the audience size, write the contact list, and return every client's rank and selection status."""
    return target_campaign(Campaign(spark, data_dir), new_folder(spark, "targeting"))


def wide_category_uplift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save models with one coefficient per favourite store, product and brand; return the test scores."""
    scored_df = train_with_favourites(
        Campaign(spark, data_dir), new_folder(spark, "wide-models")
    )
    return scored_df.select(
        "client_id",
        *FAVOURITE_COLUMNS,
        "unseen_treated",
        "unseen_control",
        "uplift_score",
    )


def audience_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a contact list, refresh it a week later with the same models, and return the changes per test client."""
    campaign = Campaign(spark, data_dir)
    output_dir = new_folder(spark, "audience")
    launch_audience(campaign, output_dir)
    features_df, comparison_df = refresh_audience(
        spark, data_dir, output_dir, campaign.cutoff + timedelta(weeks=1)
    )
    report_columns = [
        "days_since_first_issue",
        "transaction_cnt",
        "spent_last_30d",
        "high_value_user",
    ]
    return join_features(
        features_df.select("client_id", *report_columns), comparison_df.drop("old_rank")
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature drift between the training set and the test set one week into the campaign."""
    campaign = Campaign(spark, data_dir)
    output_dir = new_folder(spark, "drift")
    build_feature_store(campaign, output_dir)
    return report_drift(
        spark, data_dir, output_dir, output_dir, campaign.cutoff + timedelta(weeks=1)
    )


def boosted_challenger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a boosted-tree challenger with the logistic baseline on a holdout set; score all clients with both."""
    output_dir = new_folder(spark, "challenge")
    build_feature_store(Campaign(spark, data_dir), output_dir)
    return compare_with_baseline(spark, output_dir, output_dir)


def targeting_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write human-readable targeting rules and return their decision tree nodes with holdout uplift."""
    return learn_targeting_rules(
        Campaign(spark, data_dir), new_folder(spark, "rules")
    ).drop("rule")


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout log loss of four regularization strengths per arm, identifying the best for each arm."""
    return validation.tune_regularization(Campaign(spark, data_dir).feature_store())


def treatment_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate training clients' propensity scores from loyalty card features; wide spread indicates selection bias."""
    campaign = Campaign(spark, data_dir)
    features_df = campaign.client_features()
    train_df = join_features(campaign.raw.uplift_train, features_df)
    return propensity.estimate_propensity(train_df, numeric_columns(features_df))


def propensity_adjusted_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average treatment effect, using inverse propensity weighting to adjust for loyalty card features."""
    campaign = Campaign(spark, data_dir)
    features_df = campaign.client_features()
    return propensity.estimate_ipw_uplift(
        join_features(campaign.raw.uplift_train, features_df),
        numeric_columns(features_df),
    )


def _train(spark: SparkSession, data_dir: str) -> TrainingResult:
    output_dir = new_folder(spark, "training")
    write_splits(Campaign(spark, data_dir).feature_store(), output_dir)
    return train_and_score(spark, output_dir, output_dir)
