"""DuckDB SQL equivalents of `plans.ranking`, run against views named after the raw tables."""

from basketlift.plans.statistics_sql import ARM_COMPARISON


def qini_curve_sql(scores_query: str, partition_clause: str = "") -> str:
    """Build a query that adds each row's rank, partition size `n` and Qini value using a single ordered window."""
    return f"""
SELECT *, rank / n AS population_share,
    if(cum_control = 0, 0, cum_treated_outcome - cum_control_outcome * (cum_treated / cum_control)) AS qini
FROM (
    SELECT *, count(*) OVER ({partition_clause}) AS n, row_number() OVER best_first AS rank,
        (sum(treatment_flg) OVER best_first)::BIGINT AS cum_treated,
        (sum(1 - treatment_flg) OVER best_first)::BIGINT AS cum_control,
        (sum(treatment_flg * target) OVER best_first)::BIGINT AS cum_treated_outcome,
        (sum((1 - treatment_flg) * target) OVER best_first)::BIGINT AS cum_control_outcome
    FROM ({scores_query})
    WINDOW best_first AS ({partition_clause} ORDER BY score DESC NULLS LAST, client_id ROWS UNBOUNDED PRECEDING)
)"""


def in_top_share_sql(share: str) -> str:
    """Return a SQL predicate that is true for rows ranked in the top `share`."""
    return f"rank <= greatest(1, floor(n * {share}::DOUBLE))"


def ranking_quality_sql(scores_query: str, group_column: str) -> str:
    """Build a query for the row count, uplift at 30%, AUUC (trapezoidal rule) and final Qini value per group."""
    return f"""
SELECT {group_column}, count(*) AS n,
    coalesce(avg(target) FILTER (is_top AND treatment_flg = 1), 0)
        - coalesce(avg(target) FILTER (is_top AND treatment_flg = 0), 0) AS uplift_at_30,
    coalesce(sum(trapezoid), 0) AS auuc,
    arg_max(qini, rank) AS final_qini
FROM (
    SELECT *, {in_top_share_sql("0.3")} AS is_top,
        (qini + lag(qini) OVER (PARTITION BY {group_column} ORDER BY rank)) / 2 / n AS trapezoid
    FROM ({qini_curve_sql(scores_query, f"PARTITION BY {group_column}")})
)
GROUP BY {group_column}"""


RANKED_CLIENTS = qini_curve_sql("FROM scored_clients")

QINI_CURVE = f"SELECT client_id, rank, COLUMNS('^cum_'), population_share, qini FROM ({RANKED_CLIENTS})"

AREA_UNDER_QINI_CURVE = f"""
SELECT coalesce(max(n), 0) AS n, coalesce(max(auuc), 0) AS auuc, max(final_qini) AS final_qini
FROM ({ranking_quality_sql("SELECT *, 'all' AS scope FROM scored_clients", "scope")})"""

UPLIFT_AT_K = f"""
SELECT k, count(*) AS n_top,
    count(*) FILTER (treatment_flg = 1) AS n_treated, count(*) FILTER (treatment_flg = 0) AS n_control,
    coalesce(avg(target) FILTER (treatment_flg = 1), 0) AS rate_treated,
    coalesce(avg(target) FILTER (treatment_flg = 0), 0) AS rate_control,
    rate_treated - rate_control AS uplift
FROM ({RANKED_CLIENTS}) JOIN (SELECT unnest([0.1, 0.2, 0.3, 0.5, 1.0])::DOUBLE AS k) ON {in_top_share_sql("k")}
GROUP BY k"""

UPLIFT_BY_DECILE = f"""
SELECT (10 * (rank - 1) // n + 1)::INT AS decile, avg(score) AS mean_score, {ARM_COMPARISON}
FROM ({RANKED_CLIENTS})
GROUP BY decile"""

BOTH_SCORES = """
SELECT 'score' AS ranker, client_id, treatment_flg, target, score FROM scored_clients
UNION ALL
SELECT 'rule_score', client_id, treatment_flg, target, rule_score FROM scored_clients"""

RANKER_COMPARISON = f"""
WITH tops AS (FROM ({qini_curve_sql(BOTH_SCORES, "PARTITION BY ranker")}) WHERE {in_top_share_sql("0.3")})
SELECT ranker, uplift_at_30, auuc, final_qini * (1 - 1 / (n * n)) / 2 AS random_auuc, auuc - random_auuc AS auuc_gain,
    (SELECT count(*) - count(DISTINCT client_id) FROM tops) AS shared_top
FROM ({ranking_quality_sql(BOTH_SCORES, "ranker")})"""

SCORES_WITH_GENDER = """
SELECT scored.*, if(card.client_id IS NULL, 'missing', coalesce(card.gender, 'U')) AS gender
FROM scored_clients AS scored LEFT JOIN loyalty_clients AS card ON scored.client_id = card.client_id"""

RANKING_QUALITY_BY_GENDER = f"SELECT * EXCLUDE (final_qini) FROM ({ranking_quality_sql(SCORES_WITH_GENDER, 'gender')})"

TOP_AUDIENCE = f"SELECT client_id, rank, score FROM ({RANKED_CLIENTS}) WHERE {in_top_share_sql('0.3')}"

QINI_PEAK = f"""
SELECT client_id, rank, population_share, score, qini, arg_max(qini, rank) OVER () AS final_qini
FROM ({qini_curve_sql("FROM scored_clients")}) ORDER BY qini DESC, rank LIMIT 1"""
