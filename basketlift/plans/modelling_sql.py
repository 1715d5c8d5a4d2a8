"""DuckDB SQL equivalents of the `plans.modelling` plans that need no training, run against the raw table views."""

from basketlift.plans.feature_reports_sql import NUMERIC_FEATURES
from basketlift.plans.features_sql import (
    CLIENT_FEATURES,
    CUTOFF,
    FEATURE_STORE,
    HISTORY,
    HISTORY_WITH_LATE_PURCHASES,
    UNFILLED_FEATURE_STORE,
)
from basketlift.plans.statistics_sql import stacked


def gender_mode_sql(table: str) -> str:
    """Build a query for the most frequent gender in each arm, breaking ties alphabetically."""
    return f"""
SELECT treatment_flg, first(gender ORDER BY copies DESC, gender) AS commonest
FROM (SELECT treatment_flg, gender, count(*) AS copies FROM {table} WHERE gender IS NOT NULL GROUP BY ALL)
GROUP BY treatment_flg"""


IMPUTER_STATISTICS = f"""
WITH train AS (FROM ({UNFILLED_FEATURE_STORE}) WHERE dataset_split = 'train' AND treatment_flg IS NOT NULL)
SELECT treatment_flg, feature, count(*) - count(value) AS n_missing, median(value) AS fill_number,
    NULL::VARCHAR AS fill_text
FROM ({stacked("FROM train", NUMERIC_FEATURES, ["treatment_flg"])})
GROUP BY treatment_flg, feature
UNION ALL
SELECT treatment_flg, 'gender', count(*) - count(gender), NULL, max(commonest)
FROM train LEFT JOIN ({gender_mode_sql("train")}) USING (treatment_flg)
GROUP BY treatment_flg"""

CARD_NUMERIC_COLUMNS = (
    "age",
    "days_since_first_issue",
    "days_since_first_redeem",
    "issue_to_redeem_days",
)

DESIGN_MATRIX = f"""
WITH cards AS (
    SELECT client_id, raw.age, raw.gender, days_since_first_issue, days_since_first_redeem, issue_to_redeem_days
    FROM loyalty_clients AS raw JOIN ({CLIENT_FEATURES}) USING (client_id)
), train AS (
    FROM uplift_train LEFT JOIN cards USING (client_id) WHERE treatment_flg IS NOT NULL
), test AS (
    FROM uplift_test LEFT JOIN cards USING (client_id)
), medians AS (
    SELECT treatment_flg, feature, median(value) AS fill
    FROM ({stacked("FROM train", CARD_NUMERIC_COLUMNS, ["treatment_flg"])})
    WHERE value IS NOT NULL
    GROUP BY ALL
), seen AS (
    SELECT DISTINCT treatment_flg, gender AS category, commonest
    FROM train JOIN ({gender_mode_sql("train")}) USING (treatment_flg)
    WHERE gender IS NOT NULL
)
SELECT treatment_flg, client_id, feature AS term, coalesce(value, fill) AS value
FROM ({stacked("FROM test", CARD_NUMERIC_COLUMNS, ["client_id"])}) JOIN medians USING (feature)
UNION ALL
SELECT treatment_flg, client_id, 'gender=' || category, (coalesce(gender, commonest) = category)::DOUBLE
FROM (SELECT client_id, gender, unnest((SELECT list(seen) FROM seen), recursive := true) FROM test)"""

SCORECARD_UPLIFT = f"""
WITH inputs AS (
    SELECT client_id, coalesce(COLUMNS(* EXCLUDE (client_id, gender)), 0)::DOUBLE
    FROM uplift_test LEFT JOIN ({CLIENT_FEATURES}) USING (client_id)
)
SELECT client_id,
    1 / (1 + exp(-(-0.9 + 0.025 * age + 0.0002 * days_since_first_issue + 0.4 * has_redeem_history
        + 0.7 * gender_is_female - 0.5 * gender_is_male))) AS p_treated,
    1 / (1 + exp(-(-0.6 + 0.01 * age + 0.0001 * days_since_first_issue + 0.45 * has_redeem_history
        + 0.05 * gender_is_female))) AS p_control,
    p_treated - p_control AS uplift_score
FROM inputs"""

_HISTORY_WITH_PRODUCTS = f"FROM ({HISTORY}) LEFT JOIN products USING (product_id)"

FAVOURITE_CATEGORIES = f"""
SELECT client_id, max(value) FILTER (feature = 'store_id') AS top_store,
    max(value) FILTER (feature = 'product_id') AS top_product, max(value) FILTER (feature = 'brand_id') AS top_brand
FROM (
    SELECT client_id, feature, value
    FROM ({stacked(_HISTORY_WITH_PRODUCTS, ["store_id", "product_id", "brand_id"], ["client_id"], "VARCHAR")})
    WHERE value IS NOT NULL
    GROUP BY client_id, feature, value
    QUALIFY row_number() OVER (PARTITION BY client_id, feature ORDER BY count(*) DESC, value) = 1
)
GROUP BY client_id"""

FEATURE_STORE_WITH_FAVOURITES = f"""
SELECT store.*, coalesce(COLUMNS('^top_'), 'missing')
FROM ({FEATURE_STORE}) AS store LEFT JOIN ({FAVOURITE_CATEGORIES}) USING (client_id)"""

FEATURE_STORE_ONE_WEEK_LATER = FEATURE_STORE.replace(
    HISTORY, HISTORY_WITH_LATE_PURCHASES
).replace(CUTOFF, f"SELECT ({CUTOFF}) + INTERVAL 7 DAY AS cutoff")

FEATURE_DRIFT = f"""
WITH clients AS MATERIALIZED (
    FROM ({FEATURE_STORE}) WHERE dataset_split = 'train'
    UNION ALL BY NAME
    FROM ({FEATURE_STORE_ONE_WEEK_LATER}) WHERE dataset_split = 'test'
), counts AS (
    SELECT feature, round_even(value * 1e6, 0) AS millionths,
        count(*) FILTER (dataset_split = 'train') AS olds, count(*) FILTER (dataset_split = 'test') AS news
    FROM ({stacked("FROM clients", NUMERIC_FEATURES, ["dataset_split"])})
    GROUP BY ALL
), ranked AS (
    SELECT *, sum(olds) OVER so_far AS olds_so_far, sum(olds) OVER overall AS all_olds,
        sum(news) OVER so_far / sum(news) OVER overall AS new_share
    FROM counts
    WINDOW overall AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY millionths)
), bins AS (
    SELECT feature, sum(olds) AS n_old, sum(news) AS n_new, max(abs(olds_so_far / all_olds - new_share)) AS gap,
        sum(news) FILTER (olds = 0 AND olds_so_far IN (0, all_olds)) AS novel
    FROM ranked
    GROUP BY feature, least(10 * (2 * olds_so_far - olds) // (2 * all_olds), 9)
    UNION ALL
    SELECT 'gender', count(*) FILTER (dataset_split = 'train') AS n_old, count(*) - n_old AS n_new, NULL,
        if(n_old = 0, n_new, 0)
    FROM clients
    GROUP BY gender
), shares AS (
    SELECT *, (n_old + 0.5) / sum(n_old + 0.5) OVER overall AS p, (n_new + 0.5) / sum(n_new + 0.5) OVER overall AS q
    FROM bins
    WINDOW overall AS (PARTITION BY feature)
)
SELECT feature, sum(n_old)::BIGINT AS n_old, sum(n_new)::BIGINT AS n_new, sum((q - p) * ln(q / p)) AS psi,
    max(gap) AS max_gap, coalesce(sum(novel), 0) / sum(n_new) AS novel_share,
    CASE WHEN psi >= 0.25 THEN 'refit' WHEN psi >= 0.1 THEN 'watch' ELSE 'stable' END AS verdict
FROM shares
GROUP BY feature"""
