"""Data quality reports for any table: size, duplicates, nulls, distinct counts and constant columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import column, or_zero, quote_identifier
from basketlift.functions.frames import (
    numeric_columns,
    create_literal_table,
    unpivot_features,
    union_all,
)
from basketlift.functions.workload import estimate_workload
from basketlift.session import run_concurrently


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, columns, duplicate rows (beyond the first, with null-safe equality) and null cells."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        quoted_cols = [quote_identifier(column_name) for column_name in df.columns]
        nulls_in_row = F.expr(
            " + ".join(f"int({column_name} IS NULL)" for column_name in quoted_cols)
        )
        occurrences = F.col("_copies")
        return _count_row_duplicates(df).agg(
            F.lit(table_name).alias("table_name"),
            or_zero(F.sum(occurrences)).alias("n_rows"),
            F.lit(len(quoted_cols)).alias("n_cols"),
            or_zero(F.sum(occurrences - 1)).alias("duplicates"),
            or_zero(F.sum(occurrences * nulls_in_row)).alias("missing_total"),
        )

    spark = next(iter(tables.values())).sparkSession
    return union_all(
        run_concurrently(
            spark,
            [
                partial(profile_table, table_name, df)
                for table_name, df in tables.items()
            ],
        )
    )


def data_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `position`, data type, null count and exact distinct count of every column in each table.

    Columns of the same type, across all tables, share one aggregation over narrow (column, value) rows. A
    `count_distinct` per column would instead shuffle full-width rows once for each column.
    """
    column_metadata = [
        (table_name, name, position, data_type)
        for table_name, df in tables.items()
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    column_ids = {
        (table_name, name): column_id
        for column_id, (table_name, name, *_) in enumerate(column_metadata)
    }
    unpivoted_by_type = defaultdict(list)
    for table_name, df in tables.items():
        for data_type, columns in _group_columns_by_type(df, df.columns).items():
            stack_args = ", ".join(
                f"{column_ids[table_name, name]}, {quote_identifier(name)}"
                for name in columns
            )
            unpivoted_by_type[data_type].append(
                df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (id, value)")
            )

    distinct_value_dfs = [
        union_all(unpivoted_dfs)
        .groupBy("id", "value")
        .count()
        .selectExpr(
            "id",
            "if(value IS NULL, count, 0) AS missing",
            "value IS NOT NULL AS is_value",
        )
        for unpivoted_dfs in unpivoted_by_type.values()
    ]
    schema = "id int, table_name string, column_name string, position int, dtype string"
    metadata_df = create_literal_table(
        distinct_value_dfs[0].sparkSession,
        [(column_ids[row[:2]], *row) for row in column_metadata],
        schema,
    )
    counts = (
        union_all([*distinct_value_dfs, metadata_df.select("id")])
        .groupBy("id")
        .agg(
            or_zero(F.sum("missing")).alias("missing"),
            F.count_if("is_value").alias("n_unique"),
        )
    )
    return F.broadcast(metadata_df).join(counts, "id").drop("id")


def missing_report(df: DataFrame) -> DataFrame:
    """Return the null count, ratio and percentage per `feature`, with `position` ranking by most nulls.

    The percentage is rounded half-to-even to two decimal places. Ratios are null for an empty table.
    """
    columns = df.columns
    non_null_counts = F.expr(
        f"array({', '.join(f'count({quote_identifier(name)})' for name in columns)})"
    )
    counts = df.agg(
        F.count("*").alias("rows"),
        non_null_counts.alias("present"),
        F.lit(columns).alias("feature"),
    )
    ranked = counts.select(
        "rows", F.posexplode(F.sort_array(F.arrays_zip("present", "feature")))
    )
    null_count = F.col("rows") - F.col("col.present")
    null_ratio = F.try_divide(null_count, "rows")
    return ranked.select(
        "col.feature",
        null_count.alias("missing"),
        null_ratio.alias("missing_ratio"),
        (F.rint(null_ratio * 100 * 100) / 100).alias("missing_pct"),
        (F.col("pos") + 1).alias("position"),
    )


def find_constant_columns(
    df: DataFrame, scopes: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return `is_constant` for each `scope` and numeric `feature`, counting null as a distinct value.

    `scopes` maps names to row filters and defaults to a single 'all' scope. Scopes may overlap and share one pass.
    """
    scopes = scopes or {"all": F.lit(True)}
    numeric_cols = numeric_columns(df)
    matching_scopes = F.array_compact(
        F.array(*(F.when(condition, scope) for scope, condition in scopes.items()))
    )
    scoped_df = df.withColumn("_scope", F.explode(matching_scopes))
    varies = F.expr(
        "min(value) < max(value) OR count(value) NOT IN (0, count(*))"
    ).alias("varies")
    variation_dfs = [
        unpivot_features(scoped_df, columns, ["_scope"], data_type)
        .groupBy("_scope", "feature")
        .agg(varies)
        for data_type, columns in _group_columns_by_type(df, numeric_cols).items()
    ]
    all_pairs = create_literal_table(
        df.sparkSession, product(scopes, numeric_cols), "_scope string, feature string"
    )
    return (
        union_all([*variation_dfs, all_pairs.withColumn("varies", F.lit(False))])
        .groupBy(F.col("_scope").alias("scope"), "feature")
        .agg((~F.bool_or("varies")).alias("is_constant"))
    )


def get_first_rows(
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    columns: Sequence[str],
    n_rows: int,
) -> DataFrame:
    """Return the first `n_rows` rows by ascending `sort_keys`, numbered by `position`. Missing columns are skipped."""
    existing_cols = [column(name) for name in columns if name in df.columns]
    first_rows = (
        df.select(
            F.struct(*sort_keys).alias("key"), F.struct(*existing_cols).alias("row")
        )
        .orderBy("key")
        .limit(n_rows)
    )
    numbered = first_rows.agg(
        F.sort_array(F.collect_list(F.struct("key", "row"))).alias("rows")
    ).select(F.posexplode("rows"))
    return numbered.select((F.col("pos") + 1).alias("position"), "col.row.*")


def _count_row_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `_copies`.

    Large inputs are partitioned by row hash, but rows are still compared on all columns. Heavily duplicated rows
    would skew their partition, so they are aggregated map-side instead.
    """
    all_cols = list(map(column, df.columns))
    occurrences = F.count("*").alias("_copies")
    # xxhash64 rejects map columns and skips nulls, so exclude maps and also hash each column's null indicator.
    hashable_cols = [
        column(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    hashed_df = df.withColumn(
        "_hash", F.xxhash64(*hashable_cols, *map(F.isnull, all_cols))
    )
    workload = estimate_workload(hashed_df, "_hash")
    if workload is None:
        return df.groupBy(*all_cols).agg(occurrences)
    is_hot_key = F.col("_hash").isin(workload.crowded)
    subsets = [
        hashed_df.filter(~is_hot_key).repartition(workload.n_tasks, "_hash"),
        hashed_df.filter(is_hot_key),
    ]
    return union_all(
        subset.groupBy("_hash", *all_cols).agg(occurrences).drop("_hash")
        for subset in subsets
    )


def _group_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Group column names by SQL type, so each group can be unpivoted and compared without type coercion."""
    dtypes = dict(df.dtypes)
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[dtypes[name]].append(name)
    return columns_by_type
