"""Helpers for escaping SQL identifiers and literals, and small numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return F.col(quote_identifier(name))


def sql_double(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"double('{float(value)!r}')"


def sql_text(value: str) -> str:
    """Format an arbitrary string as a SQL literal. Hex encoding avoids escaping quotes, backslashes and variables."""
    return f"string(X'{value.encode().hex()}')"


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 otherwise, never null."""
    return F.when(condition, 1).otherwise(0)


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round a monetary amount to two decimal places.

    Floating-point sums vary slightly with row order. Rounding them before comparison
    keeps thresholds and ties deterministic across runs.
    """
    return F.round(amount, 2)
