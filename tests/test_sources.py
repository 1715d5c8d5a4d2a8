"""Tests for raw table and CSV readers, output sinks and versioned tables."""

import csv
import gzip
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from basketlift import ColumnNames, FileNames, Settings
from basketlift.errors import InputError, MissingColumnsError
from basketlift.sources import files, schemas, scratch, versioned
from basketlift.sources.sinks import write_csv, write_report
from basketlift.sources.tables import CAMPAIGN_TABLES, RawTables
from basketlift.sources.versioned import VersionedTable
from tests.comparing import assert_same_rows
from tests.odd_tables import PURCHASE_FILES, PURCHASE_HEADER, PURCHASE_RECORD


@pytest.fixture
def landing_dir(tmp_path):
    directory = tmp_path / "landing"
    directory.mkdir()
    for name, content in PURCHASE_FILES.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


@pytest.mark.parametrize("role", CAMPAIGN_TABLES)
def test_table_round_trips_through_csv(spark, odd_dir, tmp_path, role):
    original = RawTables(spark, odd_dir).standard(role)
    write_csv(
        original.select(*reversed(original.columns)), str(tmp_path / "export.csv")
    )
    csv_tables = RawTables(
        spark, str(tmp_path), Settings(files=FileNames(**{role: "export"}))
    )
    assert_same_rows(csv_tables.standard(role), original)


def test_csv_columns_are_cast_by_name_and_extra_columns_are_kept(spark, tmp_path):
    (tmp_path / "cards.csv").write_text(
        "sex,age,card.no,first_issue_date,first_redeem_date,income,city\n"
        'F,NaN,007,2024-01-01 10:00:00,junk,1.5,"Two\nLines"\n'
        "NA,41,008,2024-01-02,,n/a,12\n"
    )
    column_names = ColumnNames(client_id="card.no", gender="sex")
    settings = Settings(
        column_names, FileNames(clients="cards.csv"), multiline_csv=True
    )
    clients = RawTables(spark, str(tmp_path), settings).clients
    assert clients.columns == [*schemas.CLIENTS.names, "income", "city"]
    assert sorted(clients.collect()) == [
        ("007", datetime(2024, 1, 1, 10), None, None, "F", 1.5, "Two\nLines"),
        ("008", datetime(2024, 1, 2), None, 41.0, None, None, "12"),
    ]


def test_csv_part_files_with_mismatched_column_order_raise(spark, tmp_path):
    directory = tmp_path / "uplift_train.csv"
    directory.mkdir()
    (directory / "a.csv").write_text("client_id,treatment_flg,target\na,1,0\n")
    (directory / "b.csv").write_text("client_id,target,treatment_flg\nb,0,1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        RawTables(spark, str(tmp_path)).uplift_train.collect()


def test_provided_dataframes_are_cast_to_declared_schema(spark, table):
    schema = "client_id bigint, first_issue_date string, first_redeem_date date, age float, gender string"
    clients = table(
        schema, (1, "junk", datetime(2024, 1, 2).date(), float("nan"), "NA")
    )
    typed_df = RawTables(spark, "unused", given={"clients": clients}).clients
    assert typed_df.collect() == [("1", None, datetime(2024, 1, 2), None, "NA")]


def test_malformed_values_are_counted_and_timestamp_formats_are_configurable(
    spark, tmp_path, caplog
):
    timestamps = [
        "2019-01-01 10:00:00",
        "2019/01/02 10:00:00",
        "2019-01-03T10:00:00Z",
        "2019-01-04 9:00:00",
        "NA",
    ]
    lines = [
        PURCHASE_RECORD.replace("2024-03-01 10:00:00", timestamp)
        for timestamp in timestamps
    ]
    (tmp_path / "purchases.csv").write_text(
        "\n".join([PURCHASE_HEADER, *lines]).replace(",2,99,", ",2 kg,99,", 1)
    )
    iso_tables = RawTables(spark, str(tmp_path))
    assert iso_tables.purchases.filter("transaction_datetime IS NOT NULL").count() == 3
    assert iso_tables.unreadable == {
        "purchases": {"transaction_datetime": 1, "product_quantity": 1}
    }
    assert "purchases table has unreadable cells" in caplog.text

    custom_tables = RawTables(
        spark,
        str(tmp_path),
        Settings.from_toml('[time_layouts]\nslashed = "yyyy/MM/dd H:mm:ss"'),
    )
    assert custom_tables.purchases.select(
        "transaction_datetime"
    ).dropna().collect() == [(datetime(2019, 1, 2, 10),)]


def test_header_only_csv_has_no_malformed_values(spark, tmp_path):
    (tmp_path / "purchases.csv").write_text(PURCHASE_HEADER)
    raw = RawTables(spark, str(tmp_path))
    assert raw.purchases.isEmpty() and raw.unreadable == {"purchases": {}}


@pytest.mark.parametrize(
    ("zone", "shown"), [("UTC", (2024, 3, 9, 17)), ("Asia/Tokyo", (2024, 3, 10, 2))]
)
def test_timestamps_use_configured_time_zone_not_session_time_zone(
    spark, table, zone, shown
):
    schema = "client_id string, first_issue_date timestamp, first_redeem_date timestamp, age double, gender string"
    clients = table(
        schema, ("a", datetime(2024, 3, 9, 17, 30, 0, 123457, UTC), None, 30, "F")
    )
    raw = RawTables(
        spark, "unused", Settings(time_zone=zone), given={"clients": clients}
    )
    assert raw.clients.first().first_issue_date == datetime(*shown, 30, 0, 123457)


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "uplift_train.csv").write_text("id,target\na,1\n")
    raw = RawTables(spark, str(tmp_path))
    with pytest.raises(
        MissingColumnsError, match="uplift_train table lacks client_id, treatment_flg"
    ):
        raw.standard("uplift_train")
    with pytest.raises(InputError, match="products table was not found"):
        raw.standard("products")


def test_write_csv_round_trips_losslessly(table, tmp_path):
    ids = ["", None, " a ", "NA", 'x,"y"\n\\', "a\r\nb", "\0", "#1"]
    df = table("id string, score double", *((text, 0.1 + 0.2) for text in ids))
    assert_same_rows(write_csv(df, str(tmp_path / "out")), df, atol=0)


def test_write_report_overwrites_with_single_sorted_file(spark, tmp_path):
    write_report(spark.range(100, numPartitions=4), str(tmp_path), ["id"])
    write_report(spark.range(5, numPartitions=4), str(tmp_path), [F.desc("id")])
    (path,) = tmp_path.glob("*.csv")
    assert path.read_text().split() == ["id", "4", "3", "2", "1", "0"]


def test_versioned_table_merges_compacts_and_ignores_replays(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FAN_IN", 2)
    counts = VersionedTable(
        spark, str(tmp_path), lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    parts = []
    for version in (0, 1, 1, 2, 0, 3, 4, 5):
        counts.add(
            table("key string, n bigint", ("all", 1), (f"v{version}", 1)), version
        )
        parts.append(counts.head().parts)
    assert dict(counts.read().collect()) == {"all": 6} | {
        f"v{version}": 1 for version in range(6)
    }
    assert parts == [[0], [1], [1], [1, 2], [1, 2], [3], [3, 4], [3, 5]]


def test_uncommitted_version_is_invisible_and_can_be_rewritten(
    spark, tmp_path, monkeypatch
):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(InputError, match="nothing has been written"):
        versioned_table.read()
    versioned_table.replace(spark.range(1), 0)
    with monkeypatch.context() as patch:
        patch.setattr(files, "replace_text", lambda *_: None)
        versioned_table.replace(spark.range(100), 1)
    assert versioned_table.read().count() == 1
    versioned_table.replace(spark.range(2), 1)
    assert versioned_table.read().count() == 2


def test_retention_expires_only_superseded_versions_from_same_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1), 0)
    versioned_table = VersionedTable(spark, str(tmp_path), keep_versions=2)
    for version in range(1, 5):
        versioned_table.replace(spark.range(version), version)
    assert sorted(int(path.name[-2:]) for path in tmp_path.glob("version-*")) == [
        0,
        3,
        4,
    ]
    (tmp_path / versioned.COMMIT_FILE).unlink()
    assert versioned_table.read().count() == 4


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
