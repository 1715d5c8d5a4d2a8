"""Parse CSV text into typed values. Unparseable cells become null instead of failing the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    TimestampNTZType,
)

from basketlift.functions.time_layouts import PLAIN_TIME, TimeLayout, parse_time

# Strings that represent null in exports from spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts also accept strings such as "1d" or "0x1p3", so validate cells with a regex first.
DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long quoted fields.
FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. The slower regex is only used for lines that contain a quote."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_AND_COMMA), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def null_if_missing(cell: Column) -> Column:
    """Replace any of the `MISSING_MARKERS` with null."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def parse_cell(
    cell: Column, data_type: DataType, time_layouts: Sequence[TimeLayout] = PLAIN_TIME
) -> Column:
    """Parse a cell as the given type. Strings are unchanged, except that missing-value markers become null."""
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return parse_time(cell, time_layouts).cast(data_type)
    if isinstance(data_type, DoubleType):
        number = F.when(cell.rlike(DECIMAL_NUMBER), cell.try_cast("double"))
        return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))
    if isinstance(data_type, IntegralType):
        # Tools that store nullable integers as floats write 1 as "1.0".
        digits = F.regexp_extract(cell, r"\A *+([+-]?\d++)(?:\.0*+)? *+\z", 1)
        return F.nullif(digits, F.lit("")).try_cast(data_type)
    return null_if_missing(cell)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(unquoted, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
