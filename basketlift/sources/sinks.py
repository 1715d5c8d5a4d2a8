"""Output sinks. Each sink replaces the previous run's output only after its own write has completed."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlift.session import run_concurrently
from basketlift.sources.files import join_path
from basketlift.sources.staging import StagedRelease, resolve_published_path

# A report DataFrame and its sort columns.
Report = tuple[DataFrame, Sequence[Column | str]]

# By default Spark escapes quotes with backslashes and trims whitespace, which would alter IDs and categories.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
OUTPUT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# A multiline CSV file is not splittable and is read by a single task, so the output rolls over to a new file after
# this many cells (about 30 MB of IDs and numbers).
CELLS_PER_CSV_FILE = 4_000_000


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and return the written rows."""
    with StagedRelease(table.sparkSession) as release:
        table.write.parquet(release.draft(path))
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_csv(table: DataFrame, path: str, split: bool = True) -> DataFrame:
    """Write a table of any size as a directory of CSV files with headers and return the written rows."""
    with StagedRelease(table.sparkSession) as release:
        save_csv(table, release.draft(path), split)
    return read_written_csv(table.sparkSession, path, table.schema)


def write_report(
    report_df: DataFrame, path: str, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Write a small human-readable report (one row per table, column, arm or bin) as a single sorted CSV file."""
    return write_csv(
        to_single_sorted_partition(report_df, sort_cols), path, split=False
    )


def write_tables(
    spark: SparkSession,
    folder: str,
    parquet: Mapping[str, DataFrame] | None = None,
    csv: Mapping[str, DataFrame] | None = None,
    split: bool = True,
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to a subdirectory named after it, and return the written rows by name.

    If any write fails, no existing output is replaced. A table may be derived from any of the outputs being replaced.
    """
    parquet, csv = parquet or {}, csv or {}
    save_fn = save_csv if split else partial(save_csv, split=False)
    with StagedRelease(spark) as release:
        writes = [
            partial(df.write.parquet, release.draft(join_path(folder, name)))
            for name, df in parquet.items()
        ]
        writes += [
            partial(save_fn, df, release.draft(join_path(folder, name)))
            for name, df in csv.items()
        ]
        run_concurrently(spark, writes)
    written_dfs = {
        name: spark.read.schema(df.schema).parquet(join_path(folder, name))
        for name, df in parquet.items()
    }
    return written_dfs | {
        name: read_written_csv(spark, join_path(folder, name), df.schema)
        for name, df in csv.items()
    }


def publish_reports(
    spark: SparkSession, reports: Mapping[str, Report], report_dir: str
) -> dict[str, DataFrame]:
    """Publish reports together, each as a single sorted CSV file, and return the written rows by name."""
    sorted_reports = {
        name: to_single_sorted_partition(*report) for name, report in reports.items()
    }
    return write_tables(spark, report_dir, csv=sorted_reports, split=False)


def to_single_sorted_partition(
    report_df: DataFrame, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Repartition a small report into one sorted partition so that it is written as a single file."""
    return report_df.repartition(1).sortWithinPartitions(*sort_cols)


def save_csv(table: DataFrame, new_folder: str, split: bool = True) -> None:
    """Write CSV files with headers to a new directory, such as a `StagedRelease` staging directory.

    With `split`, each file has at most `CELLS_PER_CSV_FILE` cells; otherwise each partition is written as one file.
    """
    rows_per_file = max(1, CELLS_PER_CSV_FILE // len(table.columns)) if split else 0
    writer = table.write.options(
        timestampNTZFormat=OUTPUT_TIMESTAMP_FORMAT,
        maxRecordsPerFile=rows_per_file,
        **CSV_DIALECT,
    )
    writer.csv(new_folder)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv` losslessly, preserving line breaks and distinguishing empty strings from null."""
    reader = spark.read.schema(schema).options(
        timestampNTZFormat=OUTPUT_TIMESTAMP_FORMAT, **CSV_DIALECT
    )
    # Unquoted empty values are always null. A nullValue that never occurs keeps quoted ones as empty strings.
    return reader.csv(
        resolve_published_path(spark, path),
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        mode="FAILFAST",
    )
