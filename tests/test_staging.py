"""Tests that a rerun failing at any point leaves the previous output intact and readable."""

from itertools import count

import pytest
from pyspark.errors import SparkRuntimeException

from basketlift.cli import main
from basketlift.errors import InputError
from basketlift.jobs.features import read_features, write_features
from basketlift.sources import files
from basketlift.sources.sinks import write_csv, write_parquet, write_tables
from basketlift.sources.staging import SUPERSEDED, roll_back
from tests.comparing import read_csv_folder


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises on its last row, so a write fails after producing partial output."""
    return spark.range(4000, numPartitions=4).selectExpr(
        "if(id < 3999, id, raise_error('made-up failure')) AS id"
    )


@pytest.mark.parametrize(
    ("write", "kind"), [(write_parquet, "parquet"), (write_csv, "csv")]
)
def test_failed_write_keeps_previous_output_and_removes_staged_files(
    spark, tmp_path, failing, write, kind
):
    write(spark.range(3), f"{tmp_path}/result")
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        write(failing, f"{tmp_path}/result")
    assert spark.read.load(f"{tmp_path}/result", kind, header=True).count() == 3
    assert not list(tmp_path.glob(f".*/*.{kind}"))


def test_multi_table_write_is_all_or_nothing(spark, tmp_path, failing):
    write_tables(
        spark, str(tmp_path), {"store": spark.range(1)}, {"list": spark.range(1)}
    )
    with pytest.raises(SparkRuntimeException):
        write_tables(spark, str(tmp_path), {"store": spark.range(2)}, {"list": failing})
    assert (
        spark.read.parquet(f"{tmp_path}/store").count()
        == len(read_csv_folder(tmp_path / "list"))
        == 1
    )


@pytest.mark.parametrize("refused", range(4))
def test_failed_rename_rolls_back_earlier_renames(
    spark, tmp_path, monkeypatch, refused
):
    write_tables(spark, str(tmp_path), csv={"a": spark.range(1), "b": spark.range(1)})
    original_move, call_counter = files.move, count()

    def flaky_move(*args):
        if next(call_counter) == refused:
            raise PermissionError
        original_move(*args)

    monkeypatch.setattr(files, "move", flaky_move)
    with pytest.raises(PermissionError):
        write_tables(
            spark, str(tmp_path), csv={"a": spark.range(2), "b": spark.range(2)}
        )
    assert [len(read_csv_folder(tmp_path / name)) for name in "ab"] == [1, 1]


def test_read_falls_back_to_previous_output_after_crash_between_renames(
    spark, tmp_path
):
    write_features(spark.range(1), str(tmp_path))
    files.move(
        spark,
        f"{tmp_path}/full_features",
        f"{tmp_path}/{SUPERSEDED}/full_features/version-000000",
    )
    assert read_features(spark, str(tmp_path)).count() == 1
    write_features(spark.range(2), str(tmp_path))
    assert read_features(spark, str(tmp_path)).count() == 2


def test_output_can_overwrite_its_own_input_and_be_rolled_back(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    df = write_parquet(spark.range(1), path)
    for _ in range(2):
        df = write_parquet(df.union(df), path)
    row_counts = [df.count()]
    for _ in range(2):
        assert main(["roll-back", f"--result={path}"]) == 0
        row_counts.append(spark.read.parquet(path).count())
    assert (
        row_counts == [4, 2, 1]
        and len(list(tmp_path.glob(f"{SUPERSEDED}/numbers/withdrawn-*"))) == 2
    )
    with pytest.raises(InputError, match="no earlier version"):
        roll_back(spark, path)
