"""Read a campaign's raw tables from Parquet or CSV with headers and cast them to their declared schemas."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import cached_property, partial
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from basketlift.errors import AmbiguousDatesError, InputError
from basketlift.functions.columns import column
from basketlift.functions.csv_text import null_if_missing, parse_cell
from basketlift.functions.dates import to_local_time
from basketlift.functions.frames import collect_small, require_columns
from basketlift.functions.time_layouts import ISO_TIME
from basketlift.session import run_concurrently
from basketlift.settings import DEFAULT_SETTINGS, REFUSE, Settings
from basketlift.sources import files, schemas
from basketlift.sources.daily_log import day_partition_filter, is_partitioned_by_day
from basketlift.sources.scratch import materialize_columnar
from basketlift.sources.sinks import CSV_DIALECT
from basketlift.sources.time_inference import VARIABLE_WIDTH_FORMATS

logger = logging.getLogger(__name__)

# Temporary column that holds each row's source file during timestamp format inference.
FILE_COLUMN = "_source_file"


class TableSpec(NamedTuple):
    """A raw table's schema, its required columns, and whether undeclared columns are retained."""

    schema: StructType
    required: list[str]
    keeps_extra_columns: bool = True


TABLE_SPECS = {
    "clients": TableSpec(schemas.CLIENTS, schemas.CLIENTS.names),
    "products": TableSpec(schemas.PRODUCTS, ["product_id"]),
    "purchases": TableSpec(
        schemas.PURCHASES, schemas.PURCHASES.names, keeps_extra_columns=False
    ),
    "uplift_train": TableSpec(schemas.UPLIFT_TRAIN, schemas.UPLIFT_TRAIN.names),
    "uplift_test": TableSpec(schemas.UPLIFT_TEST, schemas.UPLIFT_TEST.names),
    "late_purchases": TableSpec(
        schemas.LATE_PURCHASES, schemas.LATE_PURCHASES.names, keeps_extra_columns=False
    ),
    "scored_clients": TableSpec(schemas.SCORED_CLIENTS, schemas.SCORED_CLIENTS.names),
}

SMALL_TABLES = ("clients", "products", "uplift_train", "uplift_test")
CAMPAIGN_TABLES = ("clients", "products", "purchases", "uplift_train", "uplift_test")


class RawTables:
    """The tables in one input directory. Each is loaded, validated and cast on first use.

    Tables are identified by role, a key of `TABLE_SPECS`. `given` supplies DataFrames for roles that are not
    read from the directory, such as catalog tables.

    A table with strings to parse, as in CSV, is parsed once and materialized as Parquet. Unparseable values
    become null; they are logged as a warning and counted in `unreadable` by role and column.

    Unless the settings specify `time_layouts`, timestamp formats are inferred per file (see `time_inference`),
    and `inferred_layouts` holds the results by role. A file with an ambiguous day/month order raises
    `AmbiguousDatesError`, or is parsed month-first with a warning if the settings allow it.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        given: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = input_dir
        self.settings = settings
        self._given = dict(given or {})
        self._opened: dict[str, DataFrame] = {}
        self.unreadable: dict[str, dict[str, int]] = {}
        self.inferred_layouts: dict[str, DataFrame] = {}

    @cached_property
    def clients(self) -> DataFrame:
        return self.standard("clients")

    @cached_property
    def products(self) -> DataFrame:
        return self.standard("products")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.standard("purchases")

    @cached_property
    def uplift_train(self) -> DataFrame:
        return self.standard("uplift_train")

    @cached_property
    def uplift_test(self) -> DataFrame:
        return self.standard("uplift_test")

    def standard(self, role: str) -> DataFrame:
        """Return a table with standard column names: the declared columns first, then any extra columns."""
        return self._renamed(role, self.as_delivered(role))

    def purchases_until(self, cutoff: datetime) -> DataFrame:
        """Return purchases for a job that only needs rows before the cutoff. Callers must still filter by timestamp.

        If the log is partitioned by date, later partitions and the null-date partition are pruned.
        """
        role = "purchases"
        if role in self._given or not is_partitioned_by_day(
            self.spark, self.path(role)
        ):
            return self.purchases
        return self._renamed(
            role,
            self._typed(role, self._untyped(role).filter(day_partition_filter(cutoff))),
        )

    def as_delivered(self, role: str) -> DataFrame:
        """Return a table cast to its declared types, keeping the source column names and order."""
        if role not in self._opened:
            self._opened[role] = self._typed(role, self._untyped(role))
        return self._opened[role]

    def open_all(self, roles: Iterable[str]) -> dict[str, DataFrame]:
        """Load and validate tables concurrently with `as_delivered`, keyed by file stem (or role if stems collide)."""
        roles = list(roles)
        dfs = run_concurrently(
            self.spark, [partial(self.as_delivered, role) for role in roles]
        )
        stems = [
            PurePosixPath(self._file_name(role)).name.partition(".")[0]
            for role in roles
        ]
        return dict(zip(stems if len(set(stems)) == len(stems) else roles, dfs))

    def check_columns(self, roles: Iterable[str]) -> None:
        """Raise if a table is missing or lacks a required column. No rows are parsed."""
        run_concurrently(self.spark, [partial(self._untyped, role) for role in roles])

    def has(self, role: str) -> bool:
        """Return whether a table exists for the role."""
        return role in self._given or any(
            files.exists(self.spark, path) for path in self._possible_paths(role)
        )

    def path(self, role: str) -> str:
        """Return the path of a table's file or directory."""
        for path in self._possible_paths(role):
            if files.exists(self.spark, path):
                return path
        raise InputError(
            f"the {role} table was not found: there is no {path}, with or without .parquet or .csv"
        )

    def _possible_paths(self, role: str) -> list[str]:
        name = self._file_name(role)
        stem = (
            name
            if name.startswith("/") or ":/" in name
            else files.join_path(self.folder, name)
        )
        return [f"{stem}.parquet", f"{stem}.csv", stem]

    def _file_name(self, role: str) -> str:
        return getattr(self.settings.files, role)

    def _is_csv(self, role: str) -> bool:
        return (
            role not in self._given
            and ".csv" in PurePosixPath(self.path(role)).suffixes
        )

    def _untyped(self, role: str) -> DataFrame:
        if self._is_csv(role):
            # With enforceSchema=False, a file whose header differs from the others fails instead of being misread.
            reader = self.spark.read.options(
                enforceSchema=False,
                multiLine=self.settings.multiline_csv,
                **CSV_DIALECT,
            )
            df = reader.csv(self.path(role))
        else:
            df = (
                self._given[role]
                if role in self._given
                else self.spark.read.parquet(self.path(role))
            )
        require_columns(
            df,
            map(self.settings.columns.own_name, TABLE_SPECS[role].required),
            f"the {role} table",
        )
        return df

    def _renamed(self, role: str, df: DataFrame) -> DataFrame:
        source_name = self.settings.columns.own_name
        declared_cols = [
            name
            for name in TABLE_SPECS[role].schema.names
            if source_name(name) in df.columns
        ]
        reserved_names = {*declared_cols, *map(source_name, declared_cols)}
        extra_cols = [column(name) for name in df.columns if name not in reserved_names]
        return df.select(
            *(column(source_name(name)).alias(name) for name in declared_cols),
            *extra_cols,
        )

    def _typed(self, role: str, df: DataFrame) -> DataFrame:
        spec = TABLE_SPECS[role]
        types = {
            field.name: field.dataType
            for field in self.settings.columns.own_schema(spec.schema)
        }
        fields = [
            field
            for field in df.schema
            if field.name in types or spec.keeps_extra_columns
        ]
        if self._is_csv(role):
            df = df.select(
                *(
                    null_if_missing(column(field.name)).alias(field.name)
                    for field in fields
                )
            )
            types |= _infer_numeric_types(
                df, [field.name for field in fields if field.name not in types]
            )
        types = {field.name: field.dataType for field in fields} | types
        exprs = {
            field.name: cast_to_declared_type(field, types[field.name], self.settings)
            for field in fields
        }
        cols_to_parse = [
            field.name
            for field in fields
            if field.dataType == StringType() != types[field.name]
        ]
        cols_to_infer = [
            name
            for name in cols_to_parse
            if types[name] == schemas.TIME and not self.settings.time_layouts
        ]
        if not cols_to_infer:
            return (
                self._parse_once(role, df, exprs.values(), cols_to_parse)
                if cols_to_parse
                else df.select(*exprs.values())
            )

        exprs |= {
            name: VARIABLE_WIDTH_FORMATS.readings(column(name)).alias(name)
            for name in cols_to_infer
        }
        source_file = (
            F.lit(f"the {role} table")
            if role in self._given
            else F.col("_metadata.file_path")
        )
        parsed_df = self._parse_once(
            role, df, [*exprs.values(), source_file.alias(FILE_COLUMN)], cols_to_parse
        )
        return VARIABLE_WIDTH_FORMATS.settle(
            parsed_df,
            cols_to_infer,
            self._vote(role, parsed_df, cols_to_infer),
            FILE_COLUMN,
        ).drop(FILE_COLUMN)

    def _parse_once(
        self,
        role: str,
        raw_df: DataFrame,
        exprs: Iterable[Column],
        cols_to_parse: list[str],
    ) -> DataFrame:
        """Materialize the typed table, counting in the same pass the non-null values that parse to null."""
        flag_cols = {name: f"_has_text_{i}" for i, name in enumerate(cols_to_parse)}
        flagged_df = raw_df.select(
            *exprs,
            *(column(name).isNotNull().alias(flag) for name, flag in flag_cols.items()),
        )
        error_counts = [
            F.count_if(F.col(flag) & column(name).isNull()).alias(name)
            for name, flag in flag_cols.items()
        ]
        observation = Observation()
        parsed_df = materialize_columnar(
            flagged_df.observe(observation, *error_counts).drop(*flag_cols.values())
        )
        self._note_unreadable(role, observation.get)
        return parsed_df

    def _vote(
        self, role: str, parsed_df: DataFrame, timestamp_cols: list[str]
    ) -> DataFrame:
        """Infer the format of each timestamp column per file and check for ambiguous dates."""
        formats_df = materialize_columnar(
            VARIABLE_WIDTH_FORMATS.vote(parsed_df, timestamp_cols, FILE_COLUMN)
        )
        self.inferred_layouts[role] = formats_df.withColumnRenamed(FILE_COLUMN, "file")
        ambiguous_file = F.when(F.col("ambiguous"), F.col(FILE_COLUMN))
        totals_df = formats_df.groupBy("column_name").agg(
            F.sum("unreadable"), F.count(ambiguous_file), F.min(ambiguous_file)
        )
        for name, n_unparseable, n_ambiguous, example in collect_small(
            totals_df, "time columns"
        ):
            if n_ambiguous:
                message = f"day and month of {name} cannot be told apart in {n_ambiguous} file(s), such as {example}"
                if self.settings.ambiguous_dates == REFUSE:
                    raise AmbiguousDatesError(
                        f"{message}; set time_layouts, or ambiguous_dates to 'month_first'"
                    )
                logger.warning("%s; the month is taken to come first", message)
            self._note_unreadable(role, {name: n_unparseable})
        return formats_df

    def _note_unreadable(self, role: str, counts: Mapping[str, int]) -> None:
        nonzero_counts = {name: count for name, count in counts.items() if count}
        self.unreadable[role] = self.unreadable.get(role, {}) | nonzero_counts
        if nonzero_counts:
            logger.warning(
                "the %s table has unreadable cells, which count as missing: %s",
                role,
                nonzero_counts,
            )


def cast_to_declared_type(
    field: StructField, declared_type: DataType, settings: Settings
) -> Column:
    """Cast a column to its declared type, converting missing and unparseable values to null."""
    value = column(field.name)
    if field.dataType == StringType() != declared_type:
        value = parse_cell(value, declared_type, settings.time_layouts or ISO_TIME)
    elif isinstance(field.dataType, (DoubleType, FloatType)):
        value = F.nanvl(value, F.lit(None)).cast(declared_type)
    elif field.dataType == TimestampType() != declared_type:
        value = to_local_time(value, settings.time_zone).cast(declared_type)
    elif field.dataType != declared_type:
        value = value.cast(declared_type)
    return value.alias(field.name)


def _infer_numeric_types(
    raw_df: DataFrame, col_names: list[str]
) -> dict[str, DataType]:
    """Infer `DoubleType` for the undeclared CSV columns whose non-null values are all numeric."""
    if not col_names:
        return {}
    non_numeric_counts = raw_df.select(
        *(
            F.count(column(name)) - F.count(parse_cell(column(name), DoubleType()))
            for name in col_names
        )
    ).first()
    return {
        name: DoubleType()
        for name, count in zip(col_names, non_numeric_counts)
        if count == 0
    }
