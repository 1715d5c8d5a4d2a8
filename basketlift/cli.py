"""Command-line interface with one subcommand per job. Paths may be on any file system that Spark supports."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from basketlift.campaign import Campaign
from basketlift.errors import InputError
from basketlift.functions.time_layouts import PLAIN_TIME
from basketlift.jobs import (
    challenger,
    client_tables,
    design,
    end_to_end,
    features,
    ingest,
    late_purchases,
    modelling,
    reports,
    rules,
    targeting,
    wide_model,
)
from basketlift.jobs import audience as audiences
from basketlift.models.saved import load_model
from basketlift.operators.assignment import DEFAULT_SEED, DEFAULT_STRATA
from basketlift.operators.feature_store import TEST
from basketlift.operators.uplift_metrics import DEFAULT_TOP_SHARE
from basketlift.session import get_session
from basketlift.settings import DEFAULT_SETTINGS, Settings
from basketlift.sources import schemas, staging
from basketlift.sources.csv_files import CsvFiles
from basketlift.streaming.ingest import PurchaseCsvStream
from basketlift.streaming.monitors import ExperimentMonitor, MissingValueMonitor
from basketlift.streaming.purchases import PurchaseFeatureStream, PurchaseTotalsStream
from basketlift.streaming.runner import read_parquet_stream
from basketlift.streaming.scoring import UpliftScoringStream

# Options for all commands. Each command accepts the options that match its function's parameter names.
OPTIONS = {
    "input_dir": {
        "required": True,
        "help": "folder with the raw tables, as Parquet or headed CSV",
    },
    "landing_dir": {"required": True, "help": "folder in which files are delivered"},
    "feature_dir": {"required": True, "help": "folder of the feature store"},
    "model_dir": {"required": True, "help": "folder of the saved models"},
    "report_dir": {"required": True, "help": "folder for the CSV reports"},
    "output_dir": {"required": True, "help": "folder for the results"},
    "table": {
        "required": True,
        "choices": list(ingest.DELIVERY_SCHEMAS),
        "help": "what the files hold",
    },
    "as_of": {
        "required": True,
        "nargs": "+",
        "type": datetime.fromisoformat,
        "help": "cutoffs, such as 2024-03-01",
    },
    "cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the new cutoff, such as 2024-04-10",
    },
    "result": {
        "required": True,
        "help": "a folder that a job has replaced, such as out/submission",
    },
    "strata": {
        "nargs": "*",
        "default": DEFAULT_STRATA,
        "help": "columns of the feature store to balance exactly",
    },
    "seed": {"default": DEFAULT_SEED, "help": "text that decides the draw"},
    "depth": {"type": int, "default": 4, "help": "most conditions in a rule"},
    "min_arm_rows": {
        "type": int,
        "default": 100,
        "help": "fewest clients of each arm in a group",
    },
    "charts": {
        "action": "store_true",
        "help": "also write histograms, densities, box plots and correlations",
    },
    "c": {"type": float, "default": 1.0, "help": "inverse strength of the penalty"},
    "folds": {"type": int, "default": 5, "help": "number of cross-validation folds"},
    "score_column": {"default": "score", "help": "column to rank by, highest first"},
    "share": {
        "type": float,
        "default": DEFAULT_TOP_SHARE,
        "help": "share of clients to contact",
    },
    "stop_after": {"choices": end_to_end.STAGE_NAMES, "help": "last stage to run"},
    "new_catalogue": {
        "action": "store_true",
        "help": "accept a changed catalogue, and recompute all clients",
    },
    "files_per_batch": {"type": int, "help": "most files to take in one batch"},
    "every": {
        "help": "keep running at this interval, such as '10 minutes', instead of ending when caught up"
    },
}


def run_all(
    spark: SparkSession, settings: Settings, input_dir, output_dir, stop_after
) -> None:
    """Profile, build features, split, train and score, resuming an interrupted run."""
    end_to_end.run_pipeline(
        Campaign(spark, input_dir, settings), output_dir, stop_after
    )


def target_campaign(
    spark: SparkSession, settings: Settings, input_dir, output_dir, folds, c
) -> None:
    """Choose how many clients to contact from cross-validated scores, and write the contact list."""
    targeting.target_campaign(
        Campaign(spark, input_dir, settings), output_dir, folds, c
    )


def ingest_csv(
    spark: SparkSession, settings: Settings, table, landing_dir, output_dir
) -> None:
    """Ingest a batch of CSV files into a typed Parquet table."""
    schema = ingest.delivery_schema(table, settings)
    ingest.ingest_csv(
        spark, landing_dir, output_dir, schema, settings.time_layouts or PLAIN_TIME
    )


def ingest_any_dates(
    spark: SparkSession, settings: Settings, table, landing_dir, output_dir
) -> None:
    """Ingest CSV files, inferring date formats per file and column, and report the inferred formats."""
    ingest.ingest_inferring_times(spark, {table: landing_dir}, output_dir, settings)


def lay_out_by_day(
    spark: SparkSession, settings: Settings, input_dir, output_dir
) -> None:
    """Copy the purchase log partitioned by day, so that jobs can prune partitions after their cutoff."""
    print(ingest.lay_out_by_day(Campaign(spark, input_dir, settings).raw, output_dir))


def report_time_layouts(
    spark: SparkSession, settings: Settings, table, landing_dir, output_dir
) -> None:
    """Ingest CSV files, and report the timestamp formats and the number of unparseable timestamps per file."""
    csv_files = CsvFiles.from_folder(
        spark, landing_dir, ingest.delivery_schema(table, settings)
    )
    ingest.ingest_with_time_report(
        {table: csv_files}, output_dir, settings.time_layouts or PLAIN_TIME
    )


def validate_csv(
    spark: SparkSession, settings: Settings, table, landing_dir, output_dir
) -> None:
    """Validate each CSV file and quarantine malformed records."""
    schema = ingest.delivery_schema(table, settings)
    csv_files = CsvFiles.from_folder(spark, landing_dir, schema)
    ingest.validate_csv(csv_files, output_dir, settings.time_layouts or PLAIN_TIME)


def profile(spark: SparkSession, settings: Settings, input_dir, report_dir) -> None:
    """Publish profiles and a data dictionary of the raw tables."""
    reports.profile_raw_tables(Campaign(spark, input_dir, settings), report_dir)


def audit(spark: SparkSession, settings: Settings, input_dir, report_dir) -> None:
    """Profile the purchase log, and audit its keys, the cutoff and the receipt amounts."""
    reports.audit_purchases(Campaign(spark, input_dir, settings), report_dir).show(
        truncate=False
    )


def report_experiment(
    spark: SparkSession, settings: Settings, input_dir, report_dir, charts
) -> None:
    """Publish the reports on arm sizes, conversion and balance."""
    reports.report_experiment(
        Campaign(spark, input_dir, settings), report_dir, charts
    ).show()


def build_features(
    spark: SparkSession, settings: Settings, input_dir, feature_dir
) -> None:
    """Write the feature store."""
    features.build_feature_store(Campaign(spark, input_dir, settings), feature_dir)


def store_client_tables(
    spark: SparkSession, settings: Settings, input_dir, feature_dir
) -> None:
    """Write the campaign lists and all card holders' features as tables bucketed identically by client."""
    client_tables.store_client_tables(Campaign(spark, input_dir, settings), feature_dir)


def assemble_features(spark: SparkSession, settings: Settings, feature_dir) -> None:
    """Write the feature store from the stored client tables, without a shuffle."""
    feature_store = client_tables.assemble_feature_store(spark, feature_dir, settings)
    features.write_features(feature_store, feature_dir, settings=settings)


def report_features(
    spark: SparkSession, settings: Settings, input_dir, feature_dir, report_dir, charts
) -> None:
    """Write the feature store and publish its quality reports."""
    reports.report_features(
        Campaign(spark, input_dir, settings), feature_dir, report_dir, charts
    ).show()


def split_features(spark: SparkSession, settings: Settings, feature_dir) -> None:
    """Split the feature store into train and test features."""
    features.split_feature_store(spark, feature_dir, settings).show()


def backfill(
    spark: SparkSession, settings: Settings, input_dir, feature_dir, as_of
) -> None:
    """Write snapshots of the main features as of earlier dates."""
    features.backfill_features(Campaign(spark, input_dir, settings), as_of, feature_dir)


def merge_late(
    spark: SparkSession, settings: Settings, input_dir, output_dir, new_catalogue
) -> None:
    """Merge new late-arriving purchases into the stored purchase features."""
    late_purchases.merge_late_purchases(
        Campaign(spark, input_dir, settings), output_dir, new_catalogue
    )


def train(spark: SparkSession, settings: Settings, feature_dir, output_dir, c) -> None:
    """Fit and save both models, and write in-sample metrics and the submission."""
    modelling.train_and_score(spark, feature_dir, output_dir, settings, c)


def train_wide(
    spark: SparkSession, settings: Settings, input_dir, output_dir, c
) -> None:
    """Train and score from raw tables, adding each client's top store, product and brand as features."""
    wide_model.train_with_favourites(
        Campaign(spark, input_dir, settings), output_dir, c
    )


def challenge(
    spark: SparkSession, settings: Settings, feature_dir, output_dir, c
) -> None:
    """Compare boosted trees with the logistic baseline on a holdout set, then save and score with the better model."""
    challenger.compare_with_baseline(spark, feature_dir, output_dir, settings, c)


def learn_rules(
    spark: SparkSession, settings: Settings, input_dir, report_dir, depth, min_arm_rows
) -> None:
    """Publish interpretable rules for segments with different treatment effects."""
    rules.learn_targeting_rules(
        Campaign(spark, input_dir, settings), report_dir, depth, min_arm_rows
    )


def design_experiment(
    spark: SparkSession, settings: Settings, input_dir, output_dir, strata, seed
) -> None:
    """Assign the test clients to the arms of a new experiment, and report the balance of all features."""
    design.design_experiment(
        Campaign(spark, input_dir, settings), output_dir, strata, seed
    )


def validate_model(
    spark: SparkSession, settings: Settings, feature_dir, report_dir, folds, c
) -> None:
    """Publish cross-validated metrics, calibration and a comparison of regularization strengths."""
    modelling.validate_model(spark, feature_dir, report_dir, settings, folds, c).show()


def explain_model(
    spark: SparkSession, settings: Settings, feature_dir, model_dir, report_dir
) -> None:
    """Publish each feature's effect on the scores of the saved models."""
    modelling.explain_saved_model(
        spark, feature_dir, model_dir, report_dir, settings
    ).show(truncate=False)


def score(
    spark: SparkSession, settings: Settings, feature_dir, model_dir, output_dir
) -> None:
    """Write the submission from saved models."""
    modelling.score_with_saved_model(
        spark, feature_dir, model_dir, output_dir, settings
    )


def report_ranking(
    spark: SparkSession, settings: Settings, input_dir, report_dir, score_column
) -> None:
    """Publish ranking metrics for a score column in the scored clients table."""
    scored = Campaign(spark, input_dir, settings).raw.standard("scored_clients")
    reports.report_ranking(scored, report_dir, score_column).show()


def audience(spark: SparkSession, settings: Settings, output_dir, share) -> None:
    """Write the contact list from the submission in the same directory."""
    modelling.export_audience(
        modelling.read_submission(spark, output_dir),
        output_dir,
        share,
        "uplift_score",
        settings,
    )


def launch_audience(
    spark: SparkSession, settings: Settings, input_dir, output_dir, share, c
) -> None:
    """Fit and save both models, and publish an initial contact list that can be refreshed."""
    audiences.launch_audience(
        Campaign(spark, input_dir, settings), output_dir, share, c
    )


def refresh_audience(
    spark: SparkSession, settings: Settings, input_dir, output_dir, cutoff, share
) -> None:
    """Rescore as of a later date with the saved models, replace the contact list, and report membership changes."""
    audiences.refresh_audience(spark, input_dir, output_dir, cutoff, settings, share)


def report_drift(
    spark: SparkSession, settings: Settings, input_dir, feature_dir, report_dir, cutoff
) -> None:
    """Report feature drift between the training set and the test clients at a later date, to decide when to retrain."""
    audiences.report_drift(spark, input_dir, feature_dir, report_dir, cutoff, settings)


def roll_back(spark: SparkSession, settings: Settings, result) -> None:
    """Restore the output that the last run replaced."""
    staging.roll_back(spark, result)


def stream_csv(
    spark: SparkSession,
    settings: Settings,
    landing_dir,
    output_dir,
    files_per_batch,
    every,
) -> None:
    """Ingest purchase CSV files as they arrive."""
    PurchaseCsvStream(spark, landing_dir, output_dir, settings).start(
        files_per_batch, every
    ).awaitTermination()


def stream_features(
    spark: SparkSession,
    settings: Settings,
    input_dir,
    landing_dir,
    output_dir,
    files_per_batch,
    new_catalogue,
    every,
) -> None:
    """Merge incoming purchases into per-client state; update features continuously, or export them once caught up."""
    job = PurchaseFeatureStream(
        Campaign(spark, input_dir, settings), output_dir, new_catalogue
    )
    purchases = read_parquet_stream(
        spark, landing_dir, schemas.PURCHASES, files_per_batch, settings
    )
    job.start(purchases, every).awaitTermination()
    job.write_features()


def stream_totals(
    spark: SparkSession,
    settings: Settings,
    input_dir,
    landing_dir,
    output_dir,
    files_per_batch,
    every,
) -> None:
    """Keep each client's running purchase totals up to date."""
    purchases = read_parquet_stream(
        spark, landing_dir, schemas.PURCHASES, files_per_batch, settings
    )
    cutoff = Campaign(spark, input_dir, settings).cutoff
    PurchaseTotalsStream(spark, output_dir, settings).start(
        purchases, cutoff, every
    ).awaitTermination()


def stream_scores(
    spark: SparkSession,
    settings: Settings,
    feature_dir,
    model_dir,
    landing_dir,
    output_dir,
    files_per_batch,
    every,
) -> None:
    """Score incoming client ids using saved models and stored features."""
    client_stream = read_parquet_stream(
        spark, landing_dir, schemas.UPLIFT_TEST, files_per_batch, settings
    )
    test_features = features.read_features(spark, feature_dir, TEST, settings)
    model = load_model(spark, model_dir)
    UpliftScoringStream(spark, output_dir).start(
        client_stream, test_features, model, every
    ).awaitTermination()


def monitor_missing(
    spark: SparkSession,
    settings: Settings,
    landing_dir,
    output_dir,
    files_per_batch,
    every,
) -> None:
    """Maintain a report of missing values per day and column for incoming purchases."""
    purchases = read_parquet_stream(
        spark, landing_dir, schemas.PURCHASES, files_per_batch, settings
    )
    MissingValueMonitor(spark, output_dir, settings).start(
        purchases, every
    ).awaitTermination()


def monitor_experiment(
    spark: SparkSession,
    settings: Settings,
    input_dir,
    landing_dir,
    output_dir,
    files_per_batch,
    every,
) -> None:
    """Maintain a report of conversion, uplift and age balance as outcomes arrive."""
    outcomes = read_parquet_stream(
        spark, landing_dir, schemas.UPLIFT_TRAIN, files_per_batch, settings
    )
    clients = Campaign(spark, input_dir, settings).raw.clients
    ExperimentMonitor(spark, output_dir, settings).start(
        outcomes, clients, every
    ).awaitTermination()


COMMANDS = (
    run_all,
    target_campaign,
    ingest_csv,
    ingest_any_dates,
    validate_csv,
    report_time_layouts,
    lay_out_by_day,
    profile,
    audit,
    report_experiment,
    design_experiment,
    build_features,
    store_client_tables,
    assemble_features,
    report_features,
    split_features,
    backfill,
    merge_late,
    train,
    train_wide,
    challenge,
    learn_rules,
    validate_model,
    explain_model,
    score,
    report_ranking,
    audience,
    launch_audience,
    refresh_audience,
    report_drift,
    roll_back,
    stream_csv,
    stream_features,
    stream_totals,
    stream_scores,
    monitor_missing,
    monitor_experiment,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(prog="basketlift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--settings",
            type=Path,
            help="TOML file with names, formats, windows, cutoff and solver",
        )
        for name in inspect.signature(command).parameters:
            if name in OPTIONS:
                subparser.add_argument("--" + name.replace("_", "-"), **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On invalid input, print a one-line error and return exit code 2."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    settings_file = options.pop("settings")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("basketlift").setLevel(logging.INFO)
    try:
        settings = _read_settings(settings_file) if settings_file else DEFAULT_SETTINGS
        command(get_session(f"basketlift {command.__name__}"), settings, **options)
    except (InputError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"basketlift: {error}", file=sys.stderr)
        return 2
    return 0


def _read_settings(path: Path) -> Settings:
    if not path.is_file():
        raise InputError(f"there is no settings file {path}")
    return Settings.from_toml(path.read_text(encoding="utf-8"))
