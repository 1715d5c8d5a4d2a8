"""Streaming ingestion of purchase CSV files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketlift.functions.columns import or_zero
from basketlift.functions.frames import collect_small
from basketlift.functions.time_layouts import PLAIN_TIME
from basketlift.session import run_concurrently
from basketlift.settings import DEFAULT_SETTINGS, Settings
from basketlift.sources.csv_files import FILE_SCHEMA, CsvFiles, zero_byte_files
from basketlift.sources.daily_log import DAY_COLUMN, repartition_by_day
from basketlift.sources.files import join_path
from basketlift.sources.schemas import PURCHASES
from basketlift.streaming.runner import (
    append_batch,
    create_file_stream_reader,
    read_appended,
    start_query,
)

# Maximum files per micro-batch. Excess files are deferred to later batches, never dropped.
FILES_PER_BATCH = 10_000
# Schema of Spark's binaryFile source, which only opens a file if `content` is selected.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class PurchaseCsvStream:
    """Parses each new file in `landing_dir` into typed records and appends them to a Parquet table partitioned by day.

    Files must be fully written before they are moved into the landing directory, and each file name is loaded once.
    The stream carries only file paths, so a batch can inspect the headers first and then read the data in one pass.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._spark = spark
        self._names = settings.columns
        self._time_layouts = settings.time_layouts or PLAIN_TIME
        self._landing_dir = landing_dir
        self._records = join_path(folder, "landed_purchases")
        self._rejected = join_path(folder, "rejected_landings")

    def start(
        self, files_per_batch: int | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingestion."""
        reader = create_file_stream_reader(
            self._spark, files_per_batch or FILES_PER_BATCH
        )
        paths_df = reader.load(
            self._landing_dir, format="binaryFile", schema=BINARY_FILE_SCHEMA
        ).select("path")
        return start_query(paths_df, self._load, self._records, every)

    def read(self) -> DataFrame:
        """Return all ingested records, with their `file_name` and `purchase_date`."""
        schema = StructType([*StructType.fromDDL("file_name string"), *PURCHASES]).add(
            "purchase_date", "date"
        )
        return self._names.to_standard(
            read_appended(self._spark, self._records, self._names.own_schema(schema))
        )

    def rejected_files(self) -> DataFrame:
        """Return the files that produced no rows, with the reason.

        Zero-byte files never reach a batch, so they are listed from the landing directory.
        """
        rejected_df = read_appended(
            self._spark, self._rejected, StructType.fromDDL(FILE_SCHEMA)
        )
        return rejected_df.unionByName(zero_byte_files(self._spark, self._landing_dir))

    def daily_totals(self) -> DataFrame:
        """Return control totals of the ingested table per `purchase_date`."""
        return (
            self.read()
            .groupBy("purchase_date")
            .agg(
                F.count("*").alias("n_lines"),
                F.count_distinct("file_name").alias("n_files"),
                F.count_distinct("client_id").alias("n_clients"),
                F.sum(or_zero("purchase_sum")).alias("total_purchase_sum"),
            )
        )

    def _load(self, paths_df: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in collect_small(paths_df, "files in one batch")]
        with CsvFiles.from_paths(
            self._spark, paths, self._names.own_schema(PURCHASES)
        ) as csv_files:
            records_df = repartition_by_day(
                csv_files.typed_records(self._time_layouts),
                self._names.transaction_datetime,
            )
            run_concurrently(
                self._spark,
                [
                    lambda: append_batch(
                        records_df, batch_id, self._records, [DAY_COLUMN]
                    ),
                    lambda: append_batch(
                        csv_files.rejected(), batch_id, self._rejected
                    ),
                ],
            )
