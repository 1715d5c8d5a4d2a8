"""DuckDB SQL equivalents of `plans.features`, run against views named after the raw tables."""


def days_between(start: str, end: str) -> str:
    """Return a SQL expression for the number of elapsed 24-hour days, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def cutoff_date_sql(clients_table: str) -> str:
    """Build a query that infers the campaign cutoff date from a table of loyalty clients."""
    return f"""
SELECT coalesce(max(first_issue_date)::DATE + 1, DATE '2019-03-15')::TIMESTAMP AS cutoff FROM {clients_table}"""


def purchase_history_sql(cutoff_query: str, purchases_table: str = "purchases") -> str:
    """Build a query for purchase lines before each `cutoff` that have a client ID, adding their age in days."""
    return f"""
SELECT *, {days_between("transaction_datetime", "cutoff")} AS age
FROM {purchases_table} JOIN ({cutoff_query}) ON transaction_datetime < cutoff
WHERE client_id IS NOT NULL"""


def purchase_features_sql(
    history_query: str,
    window_days: tuple[int, ...] = (7, 30, 90),
    products_table: str = "products",
) -> str:
    """Build a query that aggregates purchase history into all per-client purchase features."""
    window_aggregates = ",".join(
        f"""
        coalesce(sum(purchase_sum) FILTER (age <= {days}), 0) AS spent_last_{days}d,
        count(DISTINCT transaction_id) FILTER (age <= {days}) AS trx_last_{days}d,
        count(DISTINCT product_id) FILTER (age <= {days}) AS unique_products_last_{days}d"""
        for days in window_days
    )
    trend_expr = "CASE WHEN round(spent_last_90d, 2) <> 0 THEN spent_last_30d / spent_last_90d END AS spend_trend_30_to_90,"
    return f"""
WITH lines AS (
    SELECT *, nullif(count(level_1) OVER (PARTITION BY client_id, level_1), 0) AS category_lines
    FROM ({history_query}) LEFT JOIN {products_table} USING (product_id)
), clients AS (
    SELECT client_id,
        count(*) AS rows_cnt,
        count(DISTINCT transaction_id) AS transaction_cnt,
        count(DISTINCT product_id) AS unique_product_cnt,
        count(DISTINCT store_id) AS unique_store_cnt,
        count(DISTINCT transaction_datetime::DATE) AS active_days,
        {days_between("min(transaction_datetime)", "max(transaction_datetime)")} AS period_days,
        min(age) AS days_since_last_purchase,
        coalesce(sum(purchase_sum), 0) AS total_spent,
        coalesce(sum(product_quantity), 0) AS total_quantity,
        total_spent / rows_cnt AS avg_spent_per_line,
        total_spent / nullif(transaction_cnt, 0) AS avg_spent_per_transaction,
        total_quantity / rows_cnt AS avg_qty_per_line,
        rows_cnt / nullif(transaction_cnt, 0) AS avg_lines_per_transaction,
        transaction_cnt / active_days AS purchase_frequency_per_active_day,
        max(category_lines) / rows_cnt AS category_top1_share,
        avg(coalesce(is_own_trademark, 0)) AS own_trademark_share,
        avg(coalesce(is_alcohol, 0)) AS alcohol_share,
        sum(coalesce(regular_points_received, 0) + coalesce(express_points_received, 0)) AS total_points_received,
        sum(coalesce(regular_points_spent, 0) + coalesce(express_points_spent, 0)) AS total_points_spent,
        coalesce(sum(trn_sum_from_iss), 0) AS total_trn_sum_from_iss,
        coalesce(sum(trn_sum_from_red), 0) AS total_trn_sum_from_red,
        unique_product_cnt / rows_cnt AS category_diversity_proxy,{window_aggregates}
    FROM lines
    GROUP BY client_id
)
SELECT *,
    CASE WHEN total_spent > -1 THEN ln(1 + total_spent) END AS log_total_spent,
    ln(1 + transaction_cnt) AS log_transaction_cnt,
    {trend_expr if {30, 90} <= set(window_days) else ""}
    (round(total_spent, 2) >= quantile_cont(round(total_spent, 2), 0.75) OVER ())::INT AS high_value_user,
    (days_since_last_purchase >= quantile_cont(days_since_last_purchase, 0.75) OVER ())::INT AS inactive_user,
    (transaction_cnt >= quantile_cont(transaction_cnt, 0.75) OVER ())::INT AS frequent_user,
    (unique_product_cnt >= quantile_cont(unique_product_cnt, 0.75) OVER ())::INT AS diverse_user
FROM clients"""


CUTOFF = cutoff_date_sql("loyalty_clients")

HISTORY = purchase_history_sql(CUTOFF)

CLIENT_FEATURES = f"""
SELECT client_id,
    coalesce(card.age, median(card.age) OVER ()) AS age,
    coalesce(card.gender, 'U') AS gender,
    {days_between("first_issue_date", f"({CUTOFF})")} AS days_since_first_issue,
    {days_between("first_redeem_date", f"({CUTOFF})")} AS days_since_first_redeem,
    (first_redeem_date IS NOT NULL)::INT AS has_redeem_history,
    {days_between("first_issue_date", "first_redeem_date")} AS issue_to_redeem_days,
    (card.age IS NULL)::INT AS age_missing,
    (coalesce(card.gender, 'U') = 'F')::INT AS gender_is_female,
    (coalesce(card.gender, 'U') = 'M')::INT AS gender_is_male,
    (coalesce(card.gender, 'U') = 'U')::INT AS gender_is_unknown
FROM loyalty_clients AS card"""

ENRICHED_PURCHASE_LINES = f"""
SELECT line.*, level_1, is_own_trademark, is_alcohol,
    transaction_datetime::DATE AS date_only,
    {days_between("transaction_datetime", "cutoff")} AS days_before_campaign,
    coalesce(regular_points_received, 0) + coalesce(express_points_received, 0) AS points_received,
    coalesce(regular_points_spent, 0) + coalesce(express_points_spent, 0) AS points_spent
FROM purchases AS line
JOIN ({CUTOFF}) ON transaction_datetime < cutoff
LEFT JOIN products ON line.product_id = products.product_id"""

PURCHASE_FEATURES = purchase_features_sql(HISTORY)

PURCHASE_TOTALS = f"""
SELECT client_id, rows_cnt, total_spent, total_quantity, total_points_received, total_points_spent,
    total_trn_sum_from_iss, total_trn_sum_from_red
FROM ({PURCHASE_FEATURES})"""

PURCHASE_ACTIVITY = f"""
SELECT client_id, transaction_cnt, unique_product_cnt, unique_store_cnt, active_days, period_days,
    days_since_last_purchase
FROM ({PURCHASE_FEATURES})"""

PRODUCT_MIX_SHARES = f"""
SELECT client_id, category_top1_share, own_trademark_share, alcohol_share FROM ({PURCHASE_FEATURES})"""

RECENT_WINDOW_FEATURES = f"""
SELECT client_id, COLUMNS('_last_[0-9]+d$'), spend_trend_30_to_90 FROM ({PURCHASE_FEATURES})"""

PURCHASE_RATIOS = f"""
SELECT client_id, COLUMNS('^avg_'), purchase_frequency_per_active_day, category_diversity_proxy, COLUMNS('^log_')
FROM ({PURCHASE_FEATURES})"""

QUANTILE_SEGMENTS = f"SELECT client_id, COLUMNS('_user$') FROM ({PURCHASE_FEATURES})"

UNFILLED_FEATURE_STORE = f"""
SELECT *
FROM (
    SELECT client_id, treatment_flg, target, 'train' AS dataset_split FROM uplift_train
    UNION ALL
    SELECT client_id, NULL, NULL, 'test' FROM uplift_test
)
LEFT JOIN ({CLIENT_FEATURES}) USING (client_id)
LEFT JOIN ({PURCHASE_FEATURES}) USING (client_id)"""

FEATURE_STORE = f"""
SELECT client_id, coalesce(treatment_flg, 0) AS treatment_flg, coalesce(target, 0) AS target, dataset_split,
    coalesce(age, 0) AS age, coalesce(gender, 'missing') AS gender,
    coalesce(COLUMNS(* EXCLUDE (client_id, treatment_flg, target, dataset_split, age, gender)), 0)
FROM ({UNFILLED_FEATURE_STORE})"""

SPLIT_CONTROL_TOTALS = f"""
SELECT dataset_split, count(client_id) AS n_rows, 52 AS n_cols,
    coalesce(sum(treatment_flg), 0)::BIGINT AS treated,
    coalesce(sum(target), 0)::BIGINT AS positives,
    count(*) FILTER (rows_cnt > 0) AS with_history,
    coalesce(sum(total_spent), 0) AS total_spent,
    avg(alcohol_share) AS mean_alcohol_share
FROM (VALUES ('train'), ('test')) AS splits (dataset_split) LEFT JOIN ({FEATURE_STORE}) USING (dataset_split)
GROUP BY dataset_split"""

WEEKLY_CUTOFFS = f"SELECT ({CUTOFF}) - to_days(7 * weeks::INT) AS cutoff FROM range(8) AS earlier (weeks)"

FEATURE_SNAPSHOTS = f"""
SELECT *,
    (round(total_spent, 2) >= quantile_cont(round(total_spent, 2), 0.75) OVER (PARTITION BY as_of))::INT
        AS high_value_user
FROM (
    SELECT cutoff AS as_of, client_id,
        coalesce(sum(purchase_sum), 0) AS total_spent,
        count(DISTINCT transaction_id) AS transaction_cnt,
        count(DISTINCT product_id) AS unique_product_cnt,
        min(age) AS days_since_last_purchase,
        coalesce(sum(purchase_sum) FILTER (age <= 30), 0) AS spent_last_30d,
        coalesce(sum(purchase_sum) FILTER (age <= 90), 0) AS spent_last_90d
    FROM ({purchase_history_sql(WEEKLY_CUTOFFS)})
    GROUP BY cutoff, client_id
)"""

HISTORY_WITH_LATE_PURCHASES = purchase_history_sql(
    CUTOFF, "(FROM purchases UNION ALL BY NAME FROM late_purchases)"
)

FEATURES_WITH_LATE_PURCHASES = f"""
SELECT *
FROM ({purchase_features_sql(HISTORY_WITH_LATE_PURCHASES)})
JOIN (
    SELECT client_id,
        CASE count(delivery_date) WHEN 0 THEN 'log' WHEN count(*) THEN 'late' ELSE 'both' END AS history_source
    FROM ({HISTORY_WITH_LATE_PURCHASES})
    GROUP BY client_id
) USING (client_id)"""

THRESHOLDS_AFTER_EACH_DELIVERY = f"""
WITH steps AS (SELECT NULL::DATE AS merged_up_to UNION SELECT delivery_date FROM late_purchases),
clients AS (
    SELECT merged_up_to, round(coalesce(sum(purchase_sum), 0), 2) AS high_value_user, min(age)::DOUBLE AS inactive_user,
        count(DISTINCT transaction_id)::DOUBLE AS frequent_user, count(DISTINCT product_id)::DOUBLE AS diverse_user
    FROM steps JOIN ({HISTORY_WITH_LATE_PURCHASES}) ON delivery_date IS NULL OR delivery_date <= merged_up_to
    GROUP BY merged_up_to, client_id
)
SELECT merged_up_to AS delivery_date, segment, count(*) AS n_clients, quantile_cont(measure, 0.75) AS threshold
FROM (UNPIVOT clients ON COLUMNS('_user$') INTO NAME segment VALUE measure)
GROUP BY ALL"""

FEATURES_EIGHT_WEEKS_EARLIER = purchase_features_sql(
    purchase_history_sql(f"SELECT ({CUTOFF}) - INTERVAL 56 DAY AS cutoff")
)
