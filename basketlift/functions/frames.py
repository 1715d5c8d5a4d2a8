"""Helpers for reshaping and validating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from basketlift.errors import MissingColumnsError, TooManyGroupsError
from basketlift.functions.columns import quote_identifier

MAX_COLLECTED_ROWS = 100_000


def require_columns(table: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumnsError` unless the table has all the named columns."""
    actual_cols = table.columns
    missing_cols = [name for name in names if name not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{table_name} lacks {', '.join(missing_cols)}; its columns are: {', '.join(actual_cols)}"
        )


def numeric_columns(table: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_features(
    table: DataFrame,
    names: Sequence[str],
    keep: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot the named columns into (`feature`, `value`) rows, so that a single aggregation covers all of them.

    NaN is converted to null, since Spark orders it above every other number.
    """
    cast_template = (
        "nanvl(double({0}), NULL) AS {0}"
        if as_type == "double"
        else f"CAST({{0}} AS {as_type}) AS {{0}}"
    )
    id_cols = [quote_identifier(name) for name in keep]
    value_exprs = [cast_template.format(quote_identifier(name)) for name in names]
    return table.selectExpr(*id_cols, *value_exprs).unpivot(
        id_cols, None, "feature", "value"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows.

    The data is embedded in the query plan, so Spark knows its size and starts no Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def pad_missing_features(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add an all-null row per `feature`, so that a report grouped by feature lists them all even for empty input."""
    return union_all(
        [
            rows,
            create_literal_table(
                rows.sparkSession, [(name,) for name in names], "feature string"
            ),
        ]
    )


def collect_small(table: DataFrame, description: str) -> list[Row]:
    """Collect a small result, raising `TooManyGroupsError` above `MAX_COLLECTED_ROWS` to avoid a driver OOM."""
    rows = table.take(MAX_COLLECTED_ROWS + 1)
    if len(rows) > MAX_COLLECTED_ROWS:
        raise TooManyGroupsError(
            f"more than {MAX_COLLECTED_ROWS} {description}; is an id column being used as a category?"
        )
    return rows


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize and broadcast an aggregated table if it is small; otherwise return it unchanged for a shuffle join.

    Spark overestimates the size of aggregates, and would shuffle the other join side before knowing the actual size.
    """
    arrow_table = table.limit(MAX_COLLECTED_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_COLLECTED_ROWS:
        return table
    return F.broadcast(table.sparkSession.createDataFrame(arrow_table, table.schema))
