"""Tests that an audience refresh uses features as of the new cutoff and keeps the old contact list on failure."""

import shutil
from datetime import timedelta

import pandas as pd
import pytest

from basketlift.cli import main
from basketlift.errors import InputError
from basketlift.jobs.audience import refresh_audience
from basketlift.plans import modelling
from basketlift.plans.features_sql import FEATURE_STORE
from basketlift.plans.modelling_sql import FEATURE_STORE_ONE_WEEK_LATER
from basketlift.sources import sinks
from tests import brute_force
from tests.comparing import read_csv_folder, run_sql
from tests.odd_tables import CUTOFF


def top_30_percent_clients(scores: pd.Series) -> list[str]:
    return [client_id for _, client_id in sorted(zip(-scores, scores.index))][
        : int(len(scores) * 0.3)
    ]


def test_refresh_scores_next_week_features_with_existing_models(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(modelling, "new_folder", lambda *_: str(tmp_path))
    actual = (
        modelling.audience_refresh_job(spark, sample_dir)
        .toPandas()
        .set_index("client_id")
        .sort_index()
    )
    (_, old_features), (_, train) = (
        run_sql(FEATURE_STORE, sample_dir).to_pandas().groupby("dataset_split")
    )
    (_, new_features), _ = (
        run_sql(FEATURE_STORE_ONE_WEEK_LATER, sample_dir)
        .to_pandas()
        .groupby("dataset_split")
    )
    scores = {
        f"{snapshot}_score": brute_force.uplift_scores(train, features)
        for snapshot, features in [("old", old_features), ("new", new_features)]
    }
    expected = (
        new_features.set_index("client_id")
        .sort_index()
        .assign(**scores)[actual.columns[:-2]]
    )
    assert actual[expected.columns].to_numpy() == pytest.approx(
        expected.to_numpy(), abs=1e-4
    )

    old_audience = top_30_percent_clients(actual.old_score)
    new_audience = top_30_percent_clients(actual.new_score)
    change_labels = {
        (True, True): "stays",
        (False, True): "joins",
        (True, False): "leaves",
        (False, False): "outside",
    }
    assert actual.change.tolist() == [
        change_labels[client_id in old_audience, client_id in new_audience]
        for client_id in actual.index
    ]
    contacts = read_csv_folder(tmp_path / "contact_list").sort_values("rank")
    assert (
        contacts.columns.tolist() == ["client_id", "rank", "uplift_score"]
        and contacts.client_id.tolist() == new_audience
    )
    assert (
        actual.new_rank.sort_values().index.tolist()[: len(new_audience)]
        == new_audience
    )
    changes = read_csv_folder(tmp_path / "audience_changes")
    assert set(changes.client_id) == set(old_audience) ^ set(new_audience) != set()


def test_refresh_needs_no_labels_and_replaces_outputs_atomically(
    spark, odd_dir, tmp_path, monkeypatch
):
    refresh_dir = tmp_path / "later"
    output_dir = tmp_path / "out"
    with pytest.raises(InputError, match="no audience"):
        refresh_audience(spark, odd_dir, str(output_dir), CUTOFF)
    assert (
        main(
            ["launch-audience", f"--input-dir={odd_dir}", f"--output-dir={output_dir}"]
        )
        == 0
    )
    initial_contacts = read_csv_folder(output_dir / "contact_list")
    shutil.copytree(
        odd_dir,
        refresh_dir,
        ignore=shutil.ignore_patterns("uplift_train*", "late_purchases*"),
    )
    clients = pd.read_parquet(refresh_dir / "uplift_test.parquet")
    removed_id = initial_contacts.client_id.iloc[0]
    clients[clients.client_id != removed_id].to_parquet(
        refresh_dir / "uplift_test.parquet", index=False
    )
    refresh_args = [
        "refresh-audience",
        f"--input-dir={refresh_dir}",
        f"--output-dir={output_dir}",
        f"--cutoff={CUTOFF + timedelta(3)}",
    ]

    def fail_after_writing(df, path, save=sinks.save_csv):
        save(df, path)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(sinks, "save_csv", fail_after_writing)
        main(refresh_args)
    assert (
        read_csv_folder(output_dir / "contact_list").equals(initial_contacts)
        and not (output_dir / "audience_changes").exists()
    )

    assert main(refresh_args) == 0
    assert (
        removed_id
        not in read_csv_folder(output_dir / "contact_list").client_id.tolist()
    )
    assert (
        read_csv_folder(output_dir / "audience_changes")
        .set_index("client_id")
        .change[removed_id]
        == "leaves"
    )
