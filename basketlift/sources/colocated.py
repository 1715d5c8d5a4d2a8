"""Bucketed Parquet tables that Spark can join without a shuffle when they share a key and bucket count.

Spark stores bucketing metadata in its catalog, which often does not outlive the session. This module stores the
bucket spec in a sidecar file instead, and registers a table in the catalog only while writing or opening it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlift.errors import InputError
from basketlift.functions.columns import column, quote_identifier
from basketlift.sources import files

BUCKET_SPEC_FILE = "_buckets.json"


def save_colocated(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write a table with few rows per key to a new directory, as one sorted, standard Parquet file per bucket."""
    spark = df.sparkSession
    repartitioned_df = df.repartition(n_buckets, column(key))
    with _temp_catalog_table(spark) as table_name:
        writer = repartitioned_df.write.bucketBy(n_buckets, key).sortBy(key)
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, path)
        )
    bucket_spec = {
        "key": key,
        "n_buckets": n_buckets,
        "schema": df.schema.toNullable().jsonValue(),
    }
    files.write_text(
        spark, files.join_path(path, BUCKET_SPEC_FILE), json.dumps(bucket_spec)
    )


def read_colocated(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `save_colocated` in any session. Joins and aggregations on its key need no shuffle."""
    if not files.exists(spark, files.join_path(path, BUCKET_SPEC_FILE)):
        raise InputError(f"there is no bucketed table in {path}")
    bucket_spec = json.loads(
        files.read_text(spark, files.join_path(path, BUCKET_SPEC_FILE))
    )
    schema_ddl = StructType.fromJson(bucket_spec["schema"]).toDDL()
    key = quote_identifier(bucket_spec["key"])
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(bucket_spec['n_buckets'])} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table keeps its files."""
    table_name = f"colocated_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
