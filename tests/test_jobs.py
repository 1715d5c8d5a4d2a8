"""End-to-end tests for job outputs, reruns and crash recovery."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pytest

from basketlift import Campaign, ColumnNames, FileNames, Settings
from basketlift.cli import COMMANDS, main
from basketlift.errors import InputError, MissingColumnsError, StateMismatchError
from basketlift.jobs import end_to_end, late_purchases, live_features, modelling
from basketlift.jobs.end_to_end import run_pipeline
from basketlift.jobs.features import backfill_features, read_features
from basketlift.jobs.late_purchases import PurchaseFeatureTable
from basketlift.jobs.reports import report_experiment, report_features
from basketlift.operators.purchase_state import PurchaseState
from basketlift.plans.features_sql import (
    FEATURE_STORE,
    FEATURES_WITH_LATE_PURCHASES,
    PURCHASE_FEATURES,
)
from basketlift.sources import versioned
from basketlift.sources.sinks import write_csv
from basketlift.sources.staging import SUPERSEDED
from basketlift.sources.tables import CAMPAIGN_TABLES, RawTables
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import CUTOFF

CUSTOM_SETTINGS_TOML = """
[files]
clients = "cards"
[columns]
client_id = "card_no"
treatment = "contacted"
target = "bought"
age = "years"
"""


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise Stopped


def read_csv(directory: Path) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part_file, dtype={"card_no": str})
        for part_file in sorted(directory.glob("*.csv"))
    )


def list_outputs(directory: Path) -> set[str]:
    return {path.name for path in directory.iterdir()} - {SUPERSEDED}


@pytest.fixture(scope="module")
def csv_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Write the edge-case tables as CSV, using the file and column names in `CUSTOM_SETTINGS_TOML`."""
    directory = tmp_path_factory.mktemp("csv")
    settings = Settings.from_toml(CUSTOM_SETTINGS_TOML)
    raw = RawTables(spark, odd_dir)
    for role in CAMPAIGN_TABLES:
        write_csv(
            settings.columns.to_own(raw.standard(role)),
            f"{directory}/{getattr(settings.files, role)}.csv",
        )
    return str(directory)


def test_csv_pipeline_resumes_after_interruptions_and_feeds_scoring_commands(
    spark, odd_dir, csv_dir, tmp_path, monkeypatch
):
    settings = Settings.from_toml(CUSTOM_SETTINGS_TOML)
    output_dir = tmp_path / "out"

    def run(**options):
        return run_pipeline(
            Campaign(spark, csv_dir, settings), str(output_dir), **options
        )

    assert run(stop_after="features") == ["profile", "features"]
    store_files = list_outputs(output_dir / "full_features")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(modelling, "_rate_in_sample", stop)
        run()
    assert (output_dir / "submission").exists()
    assert run() == ["model"]
    assert run() == []

    assert list_outputs(output_dir / "full_features") == store_files
    assert spark.read.parquet(str(output_dir / "train_features")).columns[:3] == [
        "card_no",
        "contacted",
        "bought",
    ]
    expected_store = run_sql(FEATURE_STORE, odd_dir)
    assert_same_rows(
        read_features(spark, str(output_dir), settings=settings), expected_store
    )
    (_, test), (_, train) = expected_store.to_pandas().groupby("dataset_split")
    submission = (
        read_csv(output_dir / "submission")
        .set_index("card_no")
        .uplift_score.sort_index()
    )
    assert submission.to_dict() == pytest.approx(
        brute_force.uplift_scores(train, test).to_dict(), abs=1e-4
    )

    (tmp_path / "settings.toml").write_text(CUSTOM_SETTINGS_TOML)
    shutil.copytree(output_dir / "test_features", tmp_path / "later" / "test_features")
    common_args = [
        f"--settings={tmp_path}/settings.toml",
        f"--output-dir={tmp_path}/later",
    ]
    assert (
        main(
            [
                "score",
                f"--feature-dir={tmp_path}/later",
                f"--model-dir={output_dir}/models",
                *common_args,
            ]
        )
        == 0
    )
    assert main(["audience", "--share=0.1", *common_args]) == 0
    audience = read_csv(tmp_path / "later" / "audience").sort_values("rank")
    assert (
        audience.card_no.tolist()
        == submission.nlargest(len(submission) // 10).index.tolist()
    )


def test_stages_rerun_on_changed_settings_changed_inputs_or_missing_outputs(
    spark, odd_dir, tmp_path, monkeypatch
):
    input_dir = shutil.copytree(odd_dir, tmp_path / "in")
    output_dir = tmp_path / "out"
    stages = {
        name: end_to_end.Stage((output_dir / name).touch, [str(output_dir / name)])
        for name in end_to_end.STAGE_NAMES
    }
    monkeypatch.setattr(end_to_end, "_stages", lambda *_: stages)

    def run(settings=Settings(), **options):
        return run_pipeline(
            Campaign(spark, str(input_dir), settings), str(output_dir), **options
        )

    assert run() == list(stages)
    assert run(Settings(windows=(14,)), stop_after="features") == [
        "profile",
        "features",
    ]
    assert run(stop_after="features") == ["profile", "features"]
    assert run() == ["split", "model"]
    (output_dir / "split").unlink()
    assert run() == ["split", "model"]
    pd.DataFrame({"client_id": ["new"]}).to_parquet(input_dir / "uplift_test.parquet")
    assert run() == list(stages)


def test_required_columns_are_validated_before_writing(spark, odd_dir, tmp_path):
    with pytest.raises(MissingColumnsError, match="purchases table lacks amount"):
        run_pipeline(
            Campaign(spark, odd_dir, Settings(ColumnNames(purchase_sum="amount"))),
            str(tmp_path),
        )
    assert list_outputs(tmp_path) == set()


def test_feature_reports_use_configured_windows(spark, odd_dir, tmp_path):
    report_dir = tmp_path / "reports"
    report_features(
        Campaign(spark, odd_dir, Settings(windows=(30,))),
        str(tmp_path),
        str(report_dir),
        charts=True,
    )
    row_counts = {
        name: len(read_csv(report_dir / name)) for name in list_outputs(report_dir)
    }
    assert row_counts.pop("feature_histograms")
    assert row_counts == {
        "feature_missing_report": 45,
        "constant_features": 0,
        "feature_sample_table": 50,
        "feature_summary_stats": 5,
        "feature_density": 1000,
        "feature_box_stats": 10,
        "segment_counts": 8,
        "feature_correlations": 81,
    }


@pytest.mark.parametrize(
    ("command", "sizes"),
    [
        (
            "audit",
            {
                "key_coverage": 7,
                "cutoff_audit": 1,
                "purchase_dictionary": 13,
                "purchase_summary": 8,
            },
        ),
        (
            "report-ranking",
            {
                "ranking_quality": 1,
                "uplift_at_k": 5,
                "uplift_by_decile": 10,
                "qini_points": 100,
            },
        ),
    ],
)
def test_report_commands(spark, odd_dir, tmp_path, command, sizes):
    assert main([command, f"--input-dir={odd_dir}", f"--report-dir={tmp_path}"]) == 0
    assert {name: len(read_csv(tmp_path / name)) for name in sizes} == sizes


def test_backfill_overwrites_only_requested_snapshots(spark, odd_dir, tmp_path):
    unchanged_cutoff = CUTOFF
    rerun_cutoff = CUTOFF - timedelta(days=7)
    emptied_cutoff = datetime(2024, 1, 10, 6, 30)
    campaign = Campaign(spark, odd_dir)
    output_dir = str(tmp_path)
    initial_counts = dict(
        backfill_features(
            campaign, [unchanged_cutoff, rerun_cutoff, emptied_cutoff], output_dir
        )
        .groupBy("as_of")
        .count()
        .collect()
    )
    corrected_df = campaign.raw.purchases.where(
        "client_id = 'house' AND transaction_datetime > '2024-02-01'"
    )
    rerun_df = backfill_features(
        Campaign(spark, odd_dir, given={"purchases": corrected_df}),
        [rerun_cutoff, emptied_cutoff],
        output_dir,
    )
    assert rerun_df.select("as_of", "client_id").collect() == [(rerun_cutoff, "house")]
    snapshots_df = spark.read.schema(rerun_df.schema).parquet(
        str(tmp_path / "feature_snapshots")
    )
    assert initial_counts[emptied_cutoff] > 0
    assert dict(snapshots_df.groupBy("as_of").count().collect()) == {
        unchanged_cutoff: initial_counts[unchanged_cutoff],
        rerun_cutoff: 1,
    }


def test_late_batch_merges_are_idempotent_order_independent_and_crash_safe(
    spark, odd_dir, tmp_path, monkeypatch
):
    campaign = Campaign(spark, odd_dir)
    late_df = campaign.raw.standard("late_purchases")
    first_df = late_df.where("day(delivery_date) = 10")
    second_df = late_df.where("day(delivery_date) = 11")
    feature_table = PurchaseFeatureTable(campaign, str(tmp_path))
    feature_table.load_log()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(live_features.ValueCounts, "quantile", stop)
        feature_table.merge("second", second_df)
    assert_same_rows(
        feature_table.read().drop("history_source"), run_sql(PURCHASE_FEATURES, odd_dir)
    )

    restarted_table = PurchaseFeatureTable(campaign, str(tmp_path))
    for name, batch_df in [
        ("first", first_df),
        ("second", second_df),
        ("first", first_df),
    ]:
        restarted_table.merge(name, batch_df)
    assert_same_rows(
        restarted_table.read(), run_sql(FEATURES_WITH_LATE_PURCHASES, odd_dir)
    )
    with pytest.raises(StateMismatchError):
        PurchaseFeatureTable(
            Campaign(spark, odd_dir, Settings(windows=(14,))), str(tmp_path)
        )


def test_merge_result_is_unchanged_with_auto_broadcast_disabled(
    spark, odd_dir, tmp_path, spark_settings
):
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        merged_df = late_purchases.merge_late_purchases(
            Campaign(spark, odd_dir), str(tmp_path)
        )
    assert_same_rows(merged_df, run_sql(FEATURES_WITH_LATE_PURCHASES, odd_dir))


def test_single_client_batch_writes_one_row_and_catalogue_change_requires_opt_in(
    spark, odd_dir, tmp_path
):
    campaign = Campaign(spark, odd_dir)
    output_dir = str(tmp_path)
    batch_df = campaign.raw.purchases.where("client_id = 'house'")
    feature_table = PurchaseFeatureTable(campaign, output_dir)
    feature_table.merge("again", batch_df)
    assert pd.read_parquet(
        tmp_path / "merged_features" / "version-0000000001"
    ).client_id.tolist() == ["house"]

    tables = {
        "purchases": campaign.raw.purchases.union(batch_df),
        "products": campaign.raw.products.drop("is_alcohol"),
    }
    updated_campaign = Campaign(spark, odd_dir, given=tables)
    with pytest.raises(StateMismatchError, match="another catalogue"):
        PurchaseFeatureTable(updated_campaign, output_dir)
    updated_table = PurchaseFeatureTable(
        updated_campaign, output_dir, new_catalogue=True
    )
    updated_table.load_log()
    assert_same_rows(
        updated_table.read().drop("history_source"),
        updated_campaign.purchase_features(),
    )


def test_compaction_does_not_mark_clients_as_changed(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FAN_IN", 2)
    purchases_df = Campaign(spark, odd_dir).raw.purchases
    state = PurchaseState(spark, str(tmp_path), CUTOFF, [7])
    state.add(state.tally(purchases_df), 0)
    state.add(state.tally(purchases_df.where("client_id = 'house'")), 1)
    assert state.table.head().parts == [1] and state.changed_clients(0).collect() == [
        ("house",)
    ]


def test_catalogue_join_rejects_duplicate_products(spark, odd_dir):
    products_df = Campaign(spark, odd_dir).raw.products
    with pytest.raises(InputError, match="2 times"):
        Campaign(
            spark, odd_dir, given={"products": products_df.union(products_df)}
        ).purchase_features(["alcohol_share"])


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert "--settings" in capsys.readouterr().out


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(["profile", f"--input-dir={tmp_path}", f"--report-dir={tmp_path}/reports"])
        == 2
    )
    assert f"there is no {tmp_path}/{FileNames().clients}" in capsys.readouterr().err
    assert main(["train", f"--feature-dir={tmp_path}", f"--output-dir={tmp_path}"]) == 2
    assert "train_features" in capsys.readouterr().err
