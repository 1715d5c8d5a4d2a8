"""DuckDB reference queries for `plans.feature_reports`, run against views named after the raw tables."""

from basketlift.operators.feature_store import SAMPLE_FEATURES
from basketlift.operators.purchase_features import MAIN_FEATURES, purchase_feature_names
from basketlift.operators.segments import SEGMENTS
from basketlift.plans.features_sql import (
    CLIENT_FEATURES,
    FEATURE_STORE,
    UNFILLED_FEATURE_STORE,
)
from basketlift.plans.statistics_sql import (
    SUMMARY_AGGREGATES,
    box_stats,
    correlations_sql,
    kernel_densities_sql,
    unpivot_all_features_sql,
    histograms_sql,
    smd,
    stacked,
)
from basketlift.settings import DEFAULT_SETTINGS

CLIENT_NUMERIC_COLUMNS = (
    "age",
    "days_since_first_issue",
    "days_since_first_redeem",
    "has_redeem_history",
    "issue_to_redeem_days",
    "age_missing",
    "gender_is_female",
    "gender_is_male",
    "gender_is_unknown",
)
NUMERIC_FEATURES = (
    *CLIENT_NUMERIC_COLUMNS,
    *purchase_feature_names(DEFAULT_SETTINGS.windows),
)
STORE_NUMERIC_COLUMNS = ("treatment_flg", "target", *NUMERIC_FEATURES)

MAIN_FEATURE_SUMMARY = f"""
SELECT feature, {SUMMARY_AGGREGATES} FROM ({unpivot_all_features_sql(FEATURE_STORE, MAIN_FEATURES)}) GROUP BY feature"""

CLIENT_FEATURE_SUMMARY = f"""
SELECT feature, sum(copies)::BIGINT AS count, count(value) AS n_unique,
    first(value ORDER BY copies DESC, value) AS top, nullif(max(copies), 0) AS freq
FROM (
    SELECT feature, value, count(value) AS copies
    FROM ({unpivot_all_features_sql(CLIENT_FEATURES, ["client_id", "gender"], as_type="VARCHAR")})
    GROUP BY ALL
)
GROUP BY feature
UNION ALL BY NAME
SELECT feature, {SUMMARY_AGGREGATES} FROM ({unpivot_all_features_sql(CLIENT_FEATURES, CLIENT_NUMERIC_COLUMNS)}) GROUP BY feature"""

TOP_MISSING_FEATURES = f"""
WITH store AS ({UNFILLED_FEATURE_STORE})
SELECT row_number() OVER (ORDER BY count(value), feature)::INT AS position, feature,
    (SELECT count(*) FROM store) - count(value) AS missing,
    1 - count(value) / (SELECT nullif(count(*), 0) FROM store) AS missing_ratio
FROM ({unpivot_all_features_sql("FROM store", ["client_id", "dataset_split", "gender", *STORE_NUMERIC_COLUMNS], as_type="VARCHAR")})
GROUP BY feature
QUALIFY position <= 20"""

CONSTANT_FEATURES = f"WITH store AS ({FEATURE_STORE})" + " UNION ALL ".join(f"""
SELECT '{scope}' AS scope, feature, count(DISTINCT value) <= 1 AS is_constant
FROM ({unpivot_all_features_sql(f"FROM store WHERE '{scope}' IN ('all', dataset_split)", STORE_NUMERIC_COLUMNS)})
GROUP BY feature""" for scope in ("all", "train", "test"))

FEATURE_CORRELATIONS = f"SELECT * EXCLUDE (n) FROM ({correlations_sql(FEATURE_STORE, [*MAIN_FEATURES, *SEGMENTS])})"

FEATURE_SAMPLE = f"""
SELECT row_number() OVER (ORDER BY dataset_split DESC, client_id)::INT AS position,
    client_id, dataset_split, treatment_flg, target, {", ".join(SAMPLE_FEATURES)}
FROM ({FEATURE_STORE})
QUALIFY position <= 50"""

SEGMENT_COUNTS = f"""
SELECT feature AS segment, value AS flag, count(*) AS count
FROM ({stacked(FEATURE_STORE, list(SEGMENTS), as_type="INT")})
GROUP BY ALL"""

MAIN_FEATURE_VALUES = f"""
SELECT * REPLACE (round(value, 2) AS value)
FROM ({stacked(FEATURE_STORE, MAIN_FEATURES, ["dataset_split", "treatment_flg"])})"""

FEATURE_HISTOGRAMS = histograms_sql(MAIN_FEATURE_VALUES, "feature")

FEATURE_DENSITY = kernel_densities_sql(MAIN_FEATURE_VALUES, "feature")

FEATURE_BOX_STATS = box_stats(
    f"FROM ({MAIN_FEATURE_VALUES}) WHERE dataset_split = 'train'"
)

FEATURE_BALANCE = f"""
SELECT feature, avg(value) FILTER (treatment_flg = 1) AS mean_treated,
    avg(value) FILTER (treatment_flg = 0) AS mean_control,
    {smd("value", "treatment_flg = 1", "treatment_flg = 0")} AS smd, coalesce(abs(smd) > 0.1, false) AS imbalanced
FROM ({unpivot_all_features_sql(f"FROM ({FEATURE_STORE}) WHERE dataset_split = 'train'", NUMERIC_FEATURES, ["treatment_flg"])})
GROUP BY feature"""

TRAIN_TEST_BALANCE = f"""
SELECT feature, avg(value) FILTER (dataset_split = 'train') AS mean_train,
    avg(value) FILTER (dataset_split = 'test') AS mean_test,
    {smd("value", "dataset_split = 'test'", "dataset_split = 'train'")} AS smd,
    coalesce(abs(smd) > 0.1, false) AS shifted
FROM ({unpivot_all_features_sql(FEATURE_STORE, NUMERIC_FEATURES, ["dataset_split"])})
GROUP BY feature"""
