"""Tests that each streaming job matches its batch equivalent across restarts and micro-batch replays."""

import os
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from basketlift import Campaign, Settings
from basketlift.errors import StateMismatchError
from basketlift.plans import experiment_sql, features_sql, modelling_sql
from basketlift.plans.modelling import CARD_SCORECARD
from basketlift.sources import files, schemas, versioned
from basketlift.streaming import runner
from basketlift.streaming.ingest import PurchaseCsvStream
from basketlift.streaming.monitors import ExperimentMonitor, MissingValueMonitor
from basketlift.streaming.purchases import PurchaseFeatureStream, PurchaseTotalsStream
from basketlift.streaming.runner import read_parquet_stream
from basketlift.streaming.scoring import UpliftScoringStream
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import CUTOFF, PURCHASE_FILES, write_table


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def bumpy_run(landing, out):
    """Run two micro-batches, simulating a crash after the first is written but before its checkpoint commit."""

    def run(
        start_query: Callable[[], StreamingQuery], write_batch: Callable[[int], None]
    ) -> None:
        write_batch(0)
        start_query().awaitTermination()
        for commit in Path(out).glob("*_checkpoint/commits/*"):
            commit.unlink()
        write_batch(1)
        resumed_query = start_query()
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [0, 1]

    return run


@pytest.fixture
def halves(odd_dir, landing):
    """Write alternating rows of a table as two input files, so that transactions and days span micro-batches."""

    def make_batch_writer(table_name: str) -> Callable[[int], None]:
        rows = pq.read_table(f"{odd_dir}/{table_name}.parquet")

        def write_batch(batch_id: int) -> None:
            pq.write_table(rows[batch_id::2], landing / "_uploading")
            (landing / "_uploading").rename(landing / f"wave-{batch_id}.parquet")

        return write_batch

    return make_batch_writer


@pytest.fixture(params=[16, 2], ids=["merged on reading", "merged on writing"])
def either_merging(request, monkeypatch):
    monkeypatch.setattr(versioned, "FAN_IN", request.param)


@pytest.mark.usefixtures("either_merging")
def test_purchase_features(spark, odd_dir, landing, out, bumpy_run, halves):
    campaign = Campaign(spark, odd_dir)
    purchases = read_parquet_stream(spark, str(landing), schemas.PURCHASES)
    bumpy_run(
        lambda: PurchaseFeatureStream(campaign, out).start(purchases),
        halves("purchases"),
    )
    PurchaseFeatureStream(campaign, out).write_features()
    assert_same_rows(
        spark.read.parquet(f"{out}/purchase_features"),
        run_sql(features_sql.PURCHASE_FEATURES, odd_dir),
    )


def test_feature_refresh_after_replay_reads_only_updated_buckets(
    spark, odd_dir, landing, out, unreadable
):
    campaign = Campaign(spark, odd_dir, Settings(client_buckets=32))
    lines = pq.read_table(f"{odd_dir}/purchases.parquet")
    is_late = pc.equal(lines["client_id"], "c004").fill_null(False)
    for batch_id, rows in enumerate(
        [lines.filter(pc.invert(is_late)), lines.filter(is_late)]
    ):
        pq.write_table(rows, landing / f"wave-{batch_id}.parquet")
        for commit in Path(out).glob("*_checkpoint/commits/*"):
            commit.unlink()
        job = PurchaseFeatureStream(campaign, out)
        job.start(
            read_parquet_stream(spark, str(landing), schemas.PURCHASES)
        ).awaitTermination()
        updated_buckets = {
            path.name
            for path in Path(out).glob(f"purchase_state/version-*{batch_id}/bucket=*")
        }
        unchanged_files = [
            path
            for path in Path(out).glob("*/*/bucket=*/*.parquet")
            if path.parent.name not in updated_buckets
        ]
        with unreadable(unchanged_files):
            features = job.features()
    assert len(updated_buckets) == 1 and len(unchanged_files) > 50
    assert_same_rows(features, run_sql(features_sql.PURCHASE_FEATURES, odd_dir))


@pytest.mark.usefixtures("either_merging")
def test_purchase_totals(spark, odd_dir, landing, out, bumpy_run, halves):
    job = PurchaseTotalsStream(spark, out)
    purchases = read_parquet_stream(spark, str(landing), schemas.PURCHASES)
    bumpy_run(lambda: job.start(purchases, CUTOFF), halves("purchases"))
    expected_sql = f"""
        SELECT client_id, rows_cnt, total_spent, total_quantity,
            min(transaction_datetime) AS first_purchase, max(transaction_datetime) AS last_purchase
        FROM ({features_sql.PURCHASE_TOTALS}) JOIN ({features_sql.HISTORY}) USING (client_id)
        GROUP BY ALL"""
    assert_same_rows(job.read(), run_sql(expected_sql, odd_dir))
    with pytest.raises(StateMismatchError):
        job.start(purchases, CUTOFF + timedelta(days=1))


def test_missing_value_monitor(spark, odd_dir, landing, out, bumpy_run, halves):
    job = MissingValueMonitor(spark, out)
    bumpy_run(
        lambda: job.start(read_parquet_stream(spark, str(landing), schemas.PURCHASES)),
        halves("purchases"),
    )
    expected_sql = " UNION ALL ".join(
        f"""SELECT transaction_datetime::DATE AS purchase_date, '{name}' AS feature, count(*) AS n_rows,
            n_rows - count({name}) AS missing, missing / n_rows AS missing_ratio FROM purchases GROUP BY 1"""
        for name in schemas.PURCHASES.names
    )
    assert_same_rows(job.read(), run_sql(expected_sql, odd_dir))


def test_experiment_monitor(spark, odd_dir, landing, out, bumpy_run, halves):
    job = ExperimentMonitor(spark, out)
    outcomes = read_parquet_stream(spark, str(landing), schemas.UPLIFT_TRAIN)
    bumpy_run(
        lambda: job.start(outcomes, Campaign(spark, odd_dir).raw.clients),
        halves("uplift_train"),
    )
    expected_sql = f"""
        SELECT treatment_flg, n_clients, arms.count, positives, conversion_rate, mean AS mean_age, observed_uplift,
            (SELECT smd FROM ({experiment_sql.COVARIATE_BALANCE}) WHERE feature = 'age') AS age_smd
        FROM ({experiment_sql.EXPERIMENT_SUMMARY}) AS arms
        JOIN ({experiment_sql.AGE_SUMMARY_BY_TREATMENT}) USING (treatment_flg)"""
    assert_same_rows(job.read(), run_sql(expected_sql, odd_dir))


def test_scoring(spark, odd_dir, landing, out, bumpy_run, halves):
    job = UpliftScoringStream(spark, out)
    client_stream = read_parquet_stream(spark, str(landing), schemas.UPLIFT_TEST)
    features = Campaign(spark, odd_dir).client_features()
    assert job.read().isEmpty()
    bumpy_run(
        lambda: job.start(client_stream, features, CARD_SCORECARD),
        halves("uplift_test"),
    )
    expected_sql = (
        f"SELECT client_id, uplift_score FROM ({modelling_sql.SCORECARD_UPLIFT})"
    )
    assert_same_rows(job.read(), run_sql(expected_sql, odd_dir))


def test_stream_validates_and_cleans_raw_files_like_batch_read(spark, landing, out):
    line = dict.fromkeys(schemas.PURCHASES.names) | {
        "client_id": "a",
        "transaction_datetime": CUTOFF - timedelta(1),
    }
    lines = [
        tuple((line | {"purchase_sum": amount}).values())
        for amount in (10, float("nan"), None)
    ]
    write_table(landing / "first.parquet", schemas.PURCHASES, lines)
    job = PurchaseTotalsStream(spark, out)
    purchases = read_parquet_stream(spark, str(landing), schemas.PURCHASES)
    job.start(purchases, CUTOFF).awaitTermination()
    assert job.read().first().total_spent == 10

    valid_table = pq.read_table(landing / "first.parquet")
    pq.write_table(valid_table.drop_columns("purchase_sum"), landing / "second.parquet")
    with pytest.raises(
        StreamingQueryException, match="second.parquet lacks the column purchase_sum"
    ):
        job.start(purchases, CUTOFF).awaitTermination()
    pq.write_table(valid_table, landing / "second.parquet")
    job.start(purchases, CUTOFF).awaitTermination()
    assert job.read().first().total_spent == 20


def test_backlog_is_processed_in_bounded_batches_and_old_versions_expire(
    spark, table, landing, out, monkeypatch
):
    for i in range(40):
        write_table(
            landing / f"{i}.parquet", schemas.UPLIFT_TRAIN, [(str(i), i % 3, 1)]
        )
    clients = table("client_id string, age double", *((str(i), i) for i in range(39)))
    listing_calls = []
    monkeypatch.setattr(runner, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(files, "last_match", lambda *_: listing_calls.append(1))

    job = ExperimentMonitor(spark, out, Settings(keep_versions=3))
    job.start(
        read_parquet_stream(spark, str(landing), schemas.UPLIFT_TRAIN), clients
    ).awaitTermination()
    assert sorted(
        path.name[-2:] for path in Path(out).glob("experiment_status/version-*")
    ) == ["37", "38", "39"]
    assert len(listing_calls) <= 2
    arm_stats = (
        job.read()
        .orderBy("treatment_flg")
        .select("treatment_flg", "n_clients", "mean_age", "age_smd")
        .collect()
    )
    assert list(map(tuple, arm_stats)) == [
        pytest.approx((arm, size, mean, 1 / 136.5**0.5))
        for arm, size, mean in [(0, 14, 18), (1, 13, 19), (2, 13, 20)]
    ]


def test_running_stream_processes_new_files(spark, odd_dir, landing, out, halves):
    job = MissingValueMonitor(spark, out)
    write_batch = halves("purchases")
    query = job.start(
        read_parquet_stream(spark, str(landing), schemas.PURCHASES),
        every="200 milliseconds",
    )
    try:
        for batch_id in (0, 1):
            write_batch(batch_id)
            # Wait twice: the first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    row_count = (
        job.read().filter("feature = 'client_id'").groupBy().sum("n_rows").first()[0]
    )
    assert row_count == pq.read_metadata(f"{odd_dir}/purchases.parquet").num_rows


def test_running_feature_stream_refreshes_after_each_batch(
    spark, odd_dir, landing, out, halves
):
    job = PurchaseFeatureStream(Campaign(spark, odd_dir), out)
    write_batch = halves("purchases")
    for batch_id in (0, 1):
        write_batch(batch_id)
    query = job.start(
        read_parquet_stream(spark, str(landing), schemas.PURCHASES, files_per_batch=1),
        every="1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(list(Path(out).glob("live_features/version-*"))) == 2
    assert_same_rows(job.read(), run_sql(features_sql.PURCHASE_FEATURES, odd_dir))


def test_late_file_with_old_modification_time_is_ingested(spark, landing, out):
    job = PurchaseCsvStream(spark, str(landing), out)
    (landing / "new.csv").write_text(PURCHASE_FILES["plain.csv"])
    job.start().awaitTermination()
    (landing / "old.csv").write_text(PURCHASE_FILES["plain.csv"])
    os.utime(landing / "old.csv", (1e9, 1e9))
    job.start().awaitTermination()
    assert dict(job.read().groupBy("file_name").count().collect()) == {
        "new.csv": 2,
        "old.csv": 2,
    }


def test_streams_sharing_output_dir_use_separate_checkpoints(
    spark, landing, out, halves
):
    halves("purchases")(0)
    purchases = read_parquet_stream(spark, str(landing), schemas.PURCHASES)
    totals = PurchaseTotalsStream(spark, out)
    monitor = MissingValueMonitor(spark, out)
    totals.start(purchases, CUTOFF).awaitTermination()
    monitor.start(purchases).awaitTermination()
    assert not totals.read().isEmpty() and not monitor.read().isEmpty()


def test_existing_table_without_checkpoint_is_rejected(spark, landing, out):
    Path(out, "missing_by_day").mkdir(parents=True)
    with pytest.raises(StateMismatchError, match="lost its checkpoint"):
        MissingValueMonitor(spark, out).start(
            read_parquet_stream(spark, str(landing), schemas.PURCHASES)
        )
