"""Tests that arm assignment is reproducible from SHA-256 alone and balanced within each stratum."""

import hashlib
from collections import defaultdict

import pytest

from basketlift import Campaign
from basketlift.cli import main
from basketlift.jobs.design import design_experiment
from basketlift.operators.assignment import assign_arms
from tests.comparing import read_csv_folder
from tests.odd_tables import CLIENT_IDS


@pytest.mark.parametrize("strata", [["gender", "flag"], []])
def test_assignment_matches_sha256_reference(table, strata):
    genders = ["F"] * 9 + ["f", "F ", None]
    rows = [
        (client_id, genders[i % 12], i % 7 // 6)
        for i, client_id in enumerate(CLIENT_IDS)
    ]
    clients_by_stratum = defaultdict(list)
    expected = {}
    for client_id, *values in rows:
        client_hash = int.from_bytes(hashlib.sha256(f"é:{client_id}".encode()).digest())
        clients_by_stratum[tuple(values[: len(strata)])].append(
            (client_hash, client_id)
        )
    for stratum in map(sorted, clients_by_stratum.values()):
        expected |= {
            client_id: (len(stratum), pos + 1, (stratum[0][0] + pos) % 2)
            for pos, (_, client_id) in enumerate(stratum)
        }
    assigned_df = assign_arms(
        table("client_id string, gender string, flag int", *rows).repartition(3),
        strata,
        "é:",
    )
    assert {row.client_id: row[3:] for row in assigned_df.collect()} == expected


def test_rerun_overwrites_assignment_and_balance_report(
    spark, odd_dir, table, tmp_path
):
    single_client_campaign = Campaign(
        spark, odd_dir, given={"uplift_test": table("client_id string", ("house",))}
    )
    assert (
        design_experiment(single_client_campaign, str(tmp_path)).first().max_abs_smd
        is None
    )
    options = [
        f"--input-dir={odd_dir}",
        f"--output-dir={tmp_path}",
        "--strata",
        "age_missing",
        "--seed=spring",
    ]
    assert main(["design-experiment", *options]) == 0
    arms, balance = (
        read_csv_folder(tmp_path / name)
        for name in ("assignment", "assignment_balance")
    )
    assert arms.columns.tolist() == ["client_id", "treatment_flg"] and len(arms) == 61
    assert arms.treatment_flg.sum() in (30, 31)
    assert len(balance) == 47 and balance.imbalanced.equals(balance.abs_smd > 0.1)
