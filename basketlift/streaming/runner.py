"""Shared helpers for streaming jobs: file sources, checkpoints, triggers and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructField, StructType

from basketlift.errors import StateMismatchError
from basketlift.functions.columns import column
from basketlift.functions.frames import create_literal_table
from basketlift.settings import DEFAULT_SETTINGS, Settings
from basketlift.sources import files
from basketlift.sources.tables import cast_to_declared_type
from basketlift.sources.versioned import VersionedTable

BatchWriter = Callable[[DataFrame, int], None]

BATCH_COLUMN = "batch_id"

# By default Spark ignores a new file whose modification time is over a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

# Input size limit per micro-batch. Excess files are deferred to later batches, never dropped.
BYTES_PER_BATCH = 8 << 30

# Sentinel values by type, which never occur in real data. Spark substitutes them for a column missing from a file.
MISSING_COLUMN_SENTINELS = {
    "string": "'<no such column in this file>'",
    "double": "-1.2345678E300D",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "date": "DATE '0001-01-02'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-02 03:04:05'",
}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader limited to `files_per_batch` files per trigger, or to `BYTES_PER_BATCH` if unset."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.options(maxFileAge=MAX_FILE_AGE, **limit)


def read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stream the Parquet files arriving in `landing_dir`, with the declared schema and standard column names.

    As in a batch read, NaN is treated as missing. A file that lacks a column used by the job fails the query instead
    of silently producing nulls. To recover, replace the file under the same name and restart.
    """
    source_schema = settings.columns.own_schema(schema)
    sentinels = [
        MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in source_schema
    ]
    read_fields = [
        StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": s})
        for field, s in zip(source_schema, sentinels)
    ]

    def require_column(name: str, sentinel: str) -> Column:
        error = F.raise_error(
            F.concat("_metadata.file_path", F.lit(f" lacks the column {name}"))
        )
        return (
            F.when(column(name) == F.expr(sentinel), error)
            .otherwise(column(name))
            .alias(name)
        )

    raw_df = (
        create_file_stream_reader(spark, files_per_batch)
        .schema(StructType(read_fields))
        .parquet(landing_dir)
    )
    validated_df = raw_df.select(*map(require_column, source_schema.names, sentinels))
    return validated_df.select(
        *(
            cast_to_declared_type(field, field.dataType, settings)
            for field in source_schema
        )
    ).toDF(*schema.names)


def start_query(
    rows: DataFrame,
    write_batch: BatchWriter,
    table_path: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query. `write_batch` must be idempotent, since a restart can replay a batch.

    The checkpoint is stored next to the target table. If `every` is set, such as "10 minutes", the query keeps
    running at that trigger interval; otherwise it stops after processing all available data.
    """
    checkpoint = f"{table_path}_checkpoint"
    if files.exists(rows.sparkSession, table_path) and not files.exists(
        rows.sparkSession, checkpoint
    ):
        raise StateMismatchError(
            f"{table_path} has lost its checkpoint, so new batches would be taken for replays"
        )
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = rows.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()


def append_batch(
    rows: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch to a Parquet table. Its id is the innermost partition, so replays overwrite only its own rows."""
    writer = rows.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.partitionBy(
        *partition_by, BATCH_COLUMN
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows written by `append_batch`, or return an empty DataFrame before the first batch."""
    if not files.exists(spark, path):
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def start_upserts(
    aggregated_df: DataFrame, table: VersionedTable, every: str | None
) -> StreamingQuery:
    """Keep `table` in sync with a streaming aggregation by upserting each batch's changed rows with the batch id."""

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark only commits its aggregation state when the rows are consumed, so a replay must consume them too.
            rows.write.format("noop").mode("append").save()
        else:
            table.add(
                rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), batch_id
            )

    return start_query(aggregated_df, write_batch, table.folder, every, "update")


def look_up(batch_df: DataFrame, clients: DataFrame) -> DataFrame:
    """Left join a batch to a large table with one row per client. Unmatched clients get nulls.

    A plain left join would shuffle the whole table. Filtering it with a semi join first lets Spark broadcast the batch.
    """
    return batch_df.join(
        clients.join(batch_df.select("client_id"), "client_id", "left_semi"),
        "client_id",
        "left",
    )
