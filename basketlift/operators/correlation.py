"""Pearson correlations between columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import column
from basketlift.functions.frames import create_literal_table


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `corr` for each ordered pair (`feature_a`, `feature_b`) over the `n` rows where both are non-null.

    The correlation is null if either column is constant on those rows, a case in which Spark's `corr` would fail.
    All pairs are computed in one pass, and each task shuffles only one partial aggregate per pair.
    """
    pairs_sql = ", ".join(
        f"struct({a} AS a, {b} AS b)"
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    )
    rows = df.select(
        F.array(
            *(F.nanvl(column(name).cast("double"), F.lit(None)) for name in columns)
        ).alias("row")
    )
    # Add a null row so that every pair appears in the result, even when the input is empty.
    rows = rows.union(
        create_literal_table(df.sparkSession, [(None,)], "row array<double>")
    )
    pairwise_values = rows.selectExpr("row", f"inline(array({pairs_sql}))").selectExpr(
        "a",
        "b",
        "if(row[b] IS NULL, NULL, row[a]) AS x",
        "if(row[a] IS NULL, NULL, row[b]) AS y",
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    clamped_corr = (
        F.when(F.expr("a = b"), 1.0)
        .when(pearson > 1, 1.0)
        .when(pearson < -1, -1.0)
        .otherwise(pearson)
    )
    upper_triangle = pairwise_values.groupBy("a", "b").agg(
        F.count("x").alias("n"), F.when(both_vary, clamped_corr).alias("corr")
    )
    full_matrix = upper_triangle.selectExpr(
        "explode(array_distinct(array(array(a, b), array(b, a)))) AS pair", "n", "corr"
    )
    feature_names = F.lit(list(columns))
    return full_matrix.select(
        feature_names[F.col("pair")[0]].alias("feature_a"),
        feature_names[F.col("pair")[1]].alias("feature_b"),
        "n",
        "corr",
    )
