"""Tests that CSV deliveries are read once without a shuffle and that their date formats are inferred."""

import bz2
import zlib
from datetime import datetime
from pathlib import Path

import pytest

from basketlift import Campaign, FileNames, Settings
from basketlift.errors import AmbiguousDatesError
from basketlift.plans.features_sql import FEATURE_STORE
from basketlift.sources.sinks import CSV_DIALECT
from basketlift.sources.tables import RawTables
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import PURCHASE_HEADER, PURCHASE_RECORD

NO_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.maxPartitionBytes": 600_000,
}

# Timestamps for synthetic exports. Each file simulates a point-of-sale system with its own date format.
TIMESTAMPS_BY_FILE = {
    "iso.csv": ["2024-04-03", " 2024-04-13 10:30 ", "2024-02-30", "03.04.2024", "NA"],
    "american.csv": ["04/03/2024 10:30:15", "04/13/2024"],
    "british.csv": ["03/04/2024", "13/04/2024", "13/04/2024", "04/14/2024"],
    "either.csv": ["03/04/2024", "05/05/2024"],
    "split vote.csv": ["13/04/2024", "04/14/2024"],
    "harmless tie.csv": ["05/05/2024"],
    "junk.csv": ["soon", "3.4.2024", "2024/04/03 24:00", "", "null"],
}


def write_timestamp_files(output_dir: Path, *file_names: str) -> str:
    output_dir.mkdir(exist_ok=True)
    for name in file_names or TIMESTAMPS_BY_FILE:
        lines = [
            PURCHASE_RECORD.replace("2024-03-01 10:00:00", timestamp)
            for timestamp in TIMESTAMPS_BY_FILE[name]
        ]
        (output_dir / name).write_text("\n".join([PURCHASE_HEADER, *lines]))
    return str(output_dir)


def test_raw_tables_raise_on_ambiguous_dates_unless_configured(spark, tmp_path, caplog):
    write_timestamp_files(tmp_path / "purchases.csv", "american.csv", "either.csv")

    def get_min_timestamp(settings_toml: str) -> datetime:
        purchases = RawTables(
            spark, str(tmp_path), Settings.from_toml(settings_toml)
        ).purchases
        return purchases.selectExpr("min(transaction_datetime)").first()[0]

    with pytest.raises(
        AmbiguousDatesError, match="transaction_datetime .* in 1 file.*either.csv"
    ):
        get_min_timestamp("")
    assert (
        get_min_timestamp('ambiguous_dates = "month_first"') == datetime(2024, 3, 4)
        and "month is taken" in caplog.text
    )
    assert get_min_timestamp('[time_layouts]\nown = "dd/MM/yyyy"') == datetime(
        2024, 4, 3
    )


def test_inferred_date_formats_produce_same_feature_store(
    spark, odd_dir, tmp_path, plan_of
):
    raw = RawTables(spark, odd_dir)
    paths = {name: f"{tmp_path}/{name}.csv" for name in ("clients", "purchases")}
    date_formats = ["yyyy-MM-dd", "yyyy/MM/dd", "M/d/yyyy", "dd/MM/yyyy", "d.M.yyyy"]
    exports = [
        ("purchases", raw.purchases.filter(f"pmod(hash(*), 5) = {i}"), date_format)
        for i, date_format in enumerate(date_formats)
    ]
    for name, df, date_format in [*exports, ("clients", raw.clients, "dd.MM.yyyy")]:
        df.write.options(
            timestampNTZFormat=f"{date_format} H:mm:ss.SSSSSS", **CSV_DIALECT
        ).csv(paths[name], mode="append")

    campaign = Campaign(spark, odd_dir, Settings(files=FileNames(**paths)))
    assert_same_rows(campaign.feature_store(), run_sql(FEATURE_STORE, odd_dir))
    assert campaign.raw.unreadable == {"clients": {}, "purchases": {}}
    assert (
        campaign.raw.inferred_layouts["purchases"].select("layout").distinct().count()
        == 5
    )
    single_format_plan = plan_of(
        campaign.raw.clients.filter("first_issue_date < TIMESTAMP_NTZ '2024-01-01'")
    )
    assert (
        "Join" not in single_format_plan
        and "LessThan(first_issue_date" in single_format_plan
    )
