"""Tests for calibration and contact selection against exact model fits and a reference Qini curve."""

import numpy as np
import pandas as pd
import pytest

from basketlift.jobs.modelling import report_calibration
from basketlift.models.uplift import UpliftModel
from basketlift.plans import modelling
from basketlift.plans.features_sql import FEATURE_STORE
from tests import brute_force
from tests.comparing import read_csv_folder, run_sql


def test_contact_list_is_cut_off_at_out_of_fold_qini_peak(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(modelling, "new_folder", lambda *_: str(tmp_path))
    (_, test), (_, train) = (
        run_sql(FEATURE_STORE, sample_dir).to_pandas().groupby("dataset_split")
    )
    actual = modelling.campaign_targeting_job(spark, sample_dir).toPandas()
    ranked = actual.sort_values(["uplift_score", "client_id"], ascending=[False, True])
    (_, candidates), (_, out_of_fold) = ranked.groupby("dataset_split")

    def assert_scores_match_reference(
        actual_pdf: pd.DataFrame, train_pdf: pd.DataFrame, scoring_pdf: pd.DataFrame
    ) -> None:
        expected = brute_force.uplift_scores(train_pdf, scoring_pdf).to_dict()
        assert dict(
            zip(actual_pdf.client_id, actual_pdf.uplift_score)
        ) == pytest.approx(expected, abs=1e-4)

    in_fold = train.client_id.isin(out_of_fold.client_id[out_of_fold.fold == 2])
    assert_scores_match_reference(
        out_of_fold[out_of_fold.fold == 2], train[~in_fold], train[in_fold]
    )
    assert_scores_match_reference(candidates, train, test)
    assert (
        candidates.fold.isna().all()
        and UpliftModel.load(spark, f"{tmp_path}/models").treated.n_rows > 0
    )

    arm, target = (
        train.set_index("client_id")
        .loc[out_of_fold.client_id, ["treatment_flg", "target"]]
        .to_numpy()
        .T
    )
    n_control = np.cumsum(1 - arm)
    qini = np.cumsum(arm * target) - np.cumsum((1 - arm) * target) * (
        np.cumsum(arm) / np.maximum(n_control, 1)
    )
    peak_rank = np.argmax(qini * (n_control > 0)) + 1
    assert set(zip(actual.peak_qini, actual.contact_share)) == {
        (qini[peak_rank - 1], peak_rank / len(train))
    }
    for pdf in (out_of_fold, candidates):
        assert pdf["rank"].tolist() == list(range(1, len(pdf) + 1))
        assert pdf.selected.equals(pdf["rank"] * len(train) <= peak_rank * len(pdf))
    contact_list = read_csv_folder(tmp_path / "contact_list").sort_values("rank")
    assert (
        contact_list.client_id.tolist()
        == candidates.client_id[candidates.selected].tolist()
    )
    assert read_csv_folder(
        tmp_path / "contact_share"
    ).contact_share.tolist() == pytest.approx([peak_rank / len(train)])


def test_calibration_uses_per_arm_model_probabilities(table, tmp_path):
    schema = "client_id string, treatment_flg int, target int, fold int, p_treated double, p_control double"
    treated = [
        (f"t{i:02}", 1, i % 4 // 3, 0, 0.75 if i < 3 else 0.25, 0.99) for i in range(20)
    ]
    actual = report_calibration(
        table(schema, *treated, ("c", 0, 1, 3, 0.99, 0.5)), str(tmp_path)
    ).orderBy("client_id")
    assert actual.take(5) == [
        ("c", 0, 1, 3, 0.5, 1, 1, 0.5, 1, -0.5),
        ("t00", 1, 0, 0, 0.75, 1, 2, 0.75, 0, 0.75),
        ("t01", 1, 0, 0, 0.75, 1, 2, 0.75, 0, 0.75),
        ("t02", 1, 0, 0, 0.75, 2, 2, 0.5, 0.5, 0),
        ("t03", 1, 1, 0, 0.25, 2, 2, 0.5, 0.5, 0),
    ]
    assert read_csv_folder(tmp_path / "calibration").decile.tolist() == [
        1,
        *range(1, 11),
    ]
