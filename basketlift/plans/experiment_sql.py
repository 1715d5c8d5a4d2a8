"""DuckDB reference queries for `plans.experiment`, run against views named after the raw tables."""

from basketlift.operators.experiment import COVARIATES
from basketlift.operators.purchase_features import MAIN_FEATURES
from basketlift.operators.segments import SEGMENTS
from basketlift.plans.feature_reports_sql import NUMERIC_FEATURES
from basketlift.plans.features_sql import (
    FEATURE_STORE,
    HISTORY,
    PURCHASE_FEATURES,
    cutoff_date_sql,
    days_between,
)
from basketlift.plans.statistics_sql import (
    ARM_COMPARISON,
    SUMMARY_AGGREGATES,
    box_stats,
    correlations_sql,
    kernel_densities_sql,
    unpivot_all_features_sql,
    histograms_sql,
    smd,
    stacked,
)

EXPERIMENT_FRAME = f"""
WITH joined AS (FROM uplift_train LEFT JOIN loyalty_clients USING (client_id))
SELECT *,
    {days_between("first_issue_date", f"({cutoff_date_sql('joined')})")} AS days_since_first_issue,
    {days_between("first_redeem_date", f"({cutoff_date_sql('joined')})")} AS days_since_first_redeem,
    (first_redeem_date IS NOT NULL)::INT AS has_redeem_history
FROM joined"""

LABELLED_CLIENTS = (
    "FROM uplift_train WHERE treatment_flg IS NOT NULL AND target IS NOT NULL"
)

TREATMENT_DISTRIBUTION = """
SELECT treatment_flg, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM uplift_train
GROUP BY treatment_flg"""

CONVERSION_BY_GROUP = """
SELECT treatment_flg, avg(target) AS conversion_rate, count(target) AS count,
    coalesce(sum(target), 0)::BIGINT AS positives
FROM uplift_train
WHERE treatment_flg IS NOT NULL
GROUP BY treatment_flg"""

OBSERVED_UPLIFT = f"SELECT {ARM_COMPARISON} FROM ({LABELLED_CLIENTS})"

COVARIATE_VALUES = unpivot_all_features_sql(
    EXPERIMENT_FRAME, COVARIATES, ["treatment_flg"]
)

COVARIATE_VALUES_BY_ARM = f"FROM ({COVARIATE_VALUES}) WHERE treatment_flg IS NOT NULL"

COVARIATE_BALANCE = f"""
SELECT feature, count(value) FILTER (treatment_flg = 1) AS n_treated,
    count(value) FILTER (treatment_flg = 0) AS n_control,
    {smd("value", "treatment_flg = 1", "treatment_flg = 0")} AS smd,
    abs(smd) AS abs_smd, coalesce(abs_smd > 0.1, false) AS imbalanced
FROM ({COVARIATE_VALUES})
GROUP BY feature"""

EXPERIMENT_SUMMARY = f"""
SELECT treatment_flg, arms.count AS n_clients, share, outcomes.count, positives, conversion_rate,
    (SELECT uplift FROM ({OBSERVED_UPLIFT})) AS observed_uplift,
    (SELECT max(abs_smd) FROM ({COVARIATE_BALANCE})) AS max_abs_smd
FROM ({TREATMENT_DISTRIBUTION}) AS arms LEFT JOIN ({CONVERSION_BY_GROUP}) AS outcomes USING (treatment_flg)"""

GENDER_BY_TREATMENT = """
SELECT treatment_flg, gender, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY treatment_flg) AS share
FROM uplift_train JOIN loyalty_clients USING (client_id)
WHERE treatment_flg IS NOT NULL AND gender IS NOT NULL
GROUP BY treatment_flg, gender"""

AGE_SUMMARY_BY_TREATMENT = f"""
SELECT treatment_flg, {SUMMARY_AGGREGATES} FROM ({COVARIATE_VALUES_BY_ARM}) WHERE feature = 'age' GROUP BY treatment_flg"""

EXPERIMENT_CORRELATIONS = correlations_sql(
    EXPERIMENT_FRAME, [*COVARIATES, "target", "treatment_flg"]
)

COVARIATE_HISTOGRAMS = histograms_sql(COVARIATE_VALUES_BY_ARM, "feature, treatment_flg")

COVARIATE_DENSITY = kernel_densities_sql(
    COVARIATE_VALUES_BY_ARM, "feature, treatment_flg"
)

COVARIATE_BOX_STATS = box_stats(COVARIATE_VALUES_BY_ARM)

LABELLED_FEATURES = (
    f"FROM ({LABELLED_CLIENTS}) LEFT JOIN ({PURCHASE_FEATURES}) USING (client_id)"
)

UPLIFT_BY_SEGMENT = f"""
SELECT feature AS segment, coalesce(value, 0) AS flag, {ARM_COMPARISON}
FROM ({stacked(LABELLED_FEATURES, list(SEGMENTS), ["treatment_flg", "target"], "INT")})
GROUP BY segment, flag"""

UPLIFT_BY_FEATURE_QUARTILE = f"""
WITH cells AS (
    SELECT * REPLACE (round(coalesce(value, 0), 2) AS value)
    FROM ({stacked(LABELLED_FEATURES, MAIN_FEATURES, ["treatment_flg", "target"])})
), quartiles AS (
    SELECT feature, quantile_cont(value, [0.25, 0.5, 0.75]) AS edges FROM cells GROUP BY feature
)
SELECT feature, 1 + (edges[1] < value)::INT + (edges[2] < value)::INT + (edges[3] < value)::INT AS quartile,
    {ARM_COMPARISON}
FROM cells JOIN quartiles USING (feature)
GROUP BY feature, quartile"""

UPLIFT_BY_HOME_STORE = f"""
WITH homes AS (
    SELECT client_id, store_id
    FROM ({HISTORY})
    WHERE store_id IS NOT NULL
    GROUP BY client_id, store_id
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, store_id) = 1
)
SELECT store_id, {ARM_COMPARISON} FROM ({LABELLED_CLIENTS}) JOIN homes USING (client_id) GROUP BY store_id"""

_SALES_MEASURES = {
    "total_trn_sum_from_iss": "sum(trn_sum_from_iss)",
    "total_quantity": "sum(product_quantity)",
    "transaction_cnt": "count(DISTINCT transaction_id)",
}

_SALES_PER_CLIENT = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, treatment_flg,
        coalesce({agg_expr} FILTER (transaction_datetime < ({cutoff_date_sql("loyalty_clients")})), 0) AS x,
        coalesce({agg_expr} FILTER (transaction_datetime >= ({cutoff_date_sql("loyalty_clients")})), 0) AS y
    FROM uplift_train LEFT JOIN purchases USING (client_id)
    WHERE treatment_flg IS NOT NULL GROUP BY client_id, treatment_flg"""
    for measure, agg_expr in _SALES_MEASURES.items()
)

SALES_UPLIFT = f"""
SELECT measure, count(*) FILTER (treated) AS n_treated, count(*) FILTER (NOT treated) AS n_control,
    avg(y) FILTER (treated) AS mean_treated, avg(y) FILTER (NOT treated) AS mean_control,
    mean_treated - mean_control AS effect, avg(z) FILTER (treated) - avg(z) FILTER (NOT treated) AS adjusted_effect,
    sqrt(var_samp(z) FILTER (treated) / n_treated + var_samp(z) FILTER (NOT treated) / n_control) AS std_error
FROM (
    SELECT measure, treatment_flg = 1 AS treated, y,
        y - x * coalesce(covar_pop(x, y) OVER everybody / nullif(var_pop(x) OVER everybody, 0), 0) AS z
    FROM ({_SALES_PER_CLIENT}) WINDOW everybody AS (PARTITION BY measure)
)
GROUP BY measure"""

STRATIFIED_ASSIGNMENT = f"""
WITH assigned AS MATERIALIZED (
    SELECT *, count(*) OVER stratum AS stratum_size, row_number() OVER (stratum ORDER BY ticket) AS position,
        ((('0x' || right(min(ticket) OVER stratum, 1))::INT + position - 1) % 2)::INT AS assigned_flg
    FROM (SELECT *, sha256('next:' || client_id) AS ticket FROM ({FEATURE_STORE}) WHERE dataset_split = 'test')
    WINDOW stratum AS (PARTITION BY gender, has_redeem_history, {", ".join(SEGMENTS)})
), balance AS (
    SELECT {smd("value", "assigned_flg = 1", "assigned_flg = 0")} AS smd
    FROM ({stacked("FROM assigned", NUMERIC_FEATURES, ["assigned_flg"])})
    GROUP BY feature
)
SELECT client_id, stratum_size, position, assigned_flg, (SELECT max(abs(smd)) FROM balance) AS max_abs_smd
FROM assigned"""
