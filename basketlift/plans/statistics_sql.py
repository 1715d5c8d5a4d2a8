"""DuckDB SQL builders for statistics shared by several plans. Most take long-format (`feature`, `value`) rows."""

from collections.abc import Sequence

SUMMARY_AGGREGATES = """
    count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max"""

ARM_COMPARISON = """
    count(*) FILTER (treatment_flg = 1) AS n_treated, count(*) FILTER (treatment_flg = 0) AS n_control,
    avg(target) FILTER (treatment_flg = 1) AS rate_treated, avg(target) FILTER (treatment_flg = 0) AS rate_control,
    rate_treated - rate_control AS uplift"""


def stacked(
    query: str,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    as_type: str = "DOUBLE",
) -> str:
    """Build a query that unpivots `columns` into (`feature`, `value`) rows, keeping nulls."""
    structs = ", ".join(
        f"{{'feature': '{name}', 'value': {name}::{as_type}}}" for name in columns
    )
    return f"SELECT {''.join(f'{name}, ' for name in id_columns)}unnest([{structs}], recursive := true) FROM ({query})"


def unpivot_all_features_sql(
    query: str,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    as_type: str = "DOUBLE",
) -> str:
    """Unpivot like `stacked`, adding a null row per feature so that grouping lists each one even for empty input."""
    return f"{stacked(query, columns, id_columns, as_type)} UNION ALL BY NAME SELECT unnest({list(columns)}) AS feature"


def smd(column: str, filter_a: str, filter_b: str) -> str:
    """Return a SQL expression for the standardised mean difference between the rows matching two filters."""
    return f"""
    CASE
        WHEN least(count({column}) FILTER ({filter_a}), count({column}) FILTER ({filter_b})) = 0 THEN NULL
        WHEN least(count({column}) FILTER ({filter_a}), count({column}) FILTER ({filter_b})) = 1 THEN 0
        WHEN greatest(count(DISTINCT {column}) FILTER ({filter_a}), count(DISTINCT {column}) FILTER ({filter_b})) = 1 THEN 0
        ELSE (avg({column}) FILTER ({filter_a}) - avg({column}) FILTER ({filter_b}))
            / sqrt((var_samp({column}) FILTER ({filter_a}) + var_samp({column}) FILTER ({filter_b})) / 2)
    END"""


def correlations_sql(query: str, columns: Sequence[str]) -> str:
    """Build a query for Pearson correlations over pairwise complete rows."""
    structs = ", ".join(
        f"{{'feature_a': '{a}', 'feature_b': '{b}', 'n': count({a} + {b}), 'corr': nullif(corr({a}, {b}), 'NaN')}}"
        for a in columns
        for b in columns
    )
    return f"SELECT unnest([{structs}], recursive := true) FROM ({query})"


def _axes(values_query: str) -> str:
    return f"""
WITH cells AS (FROM ({values_query}) WHERE value IS NOT NULL), spreads AS (
    SELECT feature, count(*) AS total, min(value) AS low, max(value) - min(value) AS width,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM cells
    GROUP BY feature
), axes AS (
    SELECT feature, if(width = 0, low - 0.5, low) AS origin, if(width = 0, 1, width) AS extent,
        if(width = 0, 1, ceil(greatest(
            log2(total) + 1, least(2 * sqrt(total), width * cbrt(total) / nullif(2 * iqr, 0))
        )))::INT AS bins
    FROM spreads
)"""


def histograms_sql(values_query: str, group_keys: str) -> str:
    """Build a query for per-group histograms with automatic equal-width bins; bin edges are shared within a feature."""
    return f"""{_axes(values_query)}, placed AS (
    SELECT *, least(bins - 1, floor((value - origin) * bins / extent)) AS bin FROM cells JOIN axes USING (feature)
), grid AS (
    SELECT *, unnest(range(bins))::INT AS bin FROM (SELECT DISTINCT {group_keys}, origin, extent, bins FROM placed)
)
SELECT {group_keys}, bin, origin + bin * extent / bins AS bin_start, bin_start + extent / bins AS bin_end,
    coalesce(filled, 0) AS count
FROM grid LEFT JOIN (SELECT {group_keys}, bin, count(*) AS filled FROM placed GROUP BY ALL) USING ({group_keys}, bin)"""


def kernel_densities_sql(values_query: str, group_keys: str) -> str:
    """Build a query for per-group Gaussian kernel density estimates, evaluating every value at all 200 grid points."""
    return f"""{_axes(values_query)}, curves AS (
    SELECT {group_keys}, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM cells
    GROUP BY ALL
    HAVING count(DISTINCT value) > 1
), grid AS (
    SELECT *, origin + point * extent / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM curves JOIN axes USING (feature))
), estimates AS (
    SELECT {group_keys}, point, x, n * extent / bins AS scale,
        avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
    FROM grid JOIN cells USING ({group_keys})
    GROUP BY ALL
)
SELECT {group_keys}, point, x, if(estimate < 1e-100, 0, estimate) AS density, density * scale AS scaled_density
FROM estimates"""


def box_stats(values_query: str) -> str:
    """Build a query for box plot quartiles, whiskers and outlier counts per feature and arm."""
    return f"""
WITH cells AS (FROM ({values_query}) WHERE value IS NOT NULL), boxes AS (
    SELECT feature, treatment_flg, count(*) AS n,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM cells
    GROUP BY feature, treatment_flg
)
SELECT feature, treatment_flg, n, q1, median, q3,
    least(q1, min(value) FILTER (value >= low_fence)) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= high_fence)) AS whisker_high,
    count(*) FILTER (value < low_fence) AS outliers_low,
    count(*) FILTER (value > high_fence) AS outliers_high
FROM cells JOIN boxes USING (feature, treatment_flg)
GROUP BY feature, treatment_flg, n, q1, median, q3"""
