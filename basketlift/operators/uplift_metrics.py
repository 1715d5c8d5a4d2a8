"""Evaluation metrics for uplift scores: Qini curve, area under the curve (AUUC) and uplift at k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.errors import InputError, InvalidTreatmentError
from basketlift.functions.aggregates import (
    CONTROL,
    TREATED,
    arm_comparison_aggregates,
    value_for_arm,
)
from basketlift.functions.columns import column, or_zero
from basketlift.functions.frames import unpivot_features
from basketlift.operators.ranking import decile, is_in_top_share, rank_by_score

# The share of clients that a campaign is usually budgeted to contact.
DEFAULT_TOP_SHARE = 0.3

# The contact budgets that reports compare.
BUDGET_SHARES = (0.1, 0.2, 0.3, 0.5, 1.0)

LABELLED_CLIENT_COLUMNS = ("client_id", "treatment_flg", "target")


def arm_indicators() -> dict[str, Column]:
    """Return each client's contribution to the four cumulative sums used by the Qini curve."""
    return {
        "cum_treated": value_for_arm(TREATED, F.lit(1)),
        "cum_control": value_for_arm(CONTROL, F.lit(1)),
        "cum_treated_outcome": value_for_arm(TREATED, F.col("target")),
        "cum_control_outcome": value_for_arm(CONTROL, F.col("target")),
    }


def qini() -> Column:
    """Return cumulative incremental conversions relative to the control arm, or 0 before the first control client."""
    return or_zero(
        F.expr(
            "cum_treated_outcome - cum_control_outcome * try_divide(cum_treated, cum_control)"
        )
    )


def require_binary_treatment(scored: DataFrame) -> None:
    """Raise `InvalidTreatmentError` if a treatment flag is not 0 or 1. Parquet statistics make this check cheap."""
    arm = F.col("treatment_flg")
    invalid = scored.filter(
        arm.isNull()
        | (arm < CONTROL)
        | (arm > TREATED)
        | ((arm > CONTROL) & (arm < TREATED))
    )
    if (row := invalid.select(arm).first()) is not None:
        raise InvalidTreatmentError(
            f"the treatment flag must be 0 or 1 on every row, but one has {row[0]}"
        )


def qini_curve(
    scored: DataFrame, score_col: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Rank clients by score within each group, and add the cumulative sums, `population_share` and `qini`."""
    require_binary_treatment(scored)
    ranked = rank_by_score(
        _select_ranking_columns(scored, score_col, by),
        score_col,
        by=by,
        running=arm_indicators(),
    )
    return ranked.withColumns(
        {"population_share": F.expr("rank / population"), "qini": qini()}
    )


def curve_metrics(
    curve: DataFrame, by: Sequence[str] = (), share: float = DEFAULT_TOP_SHARE
) -> DataFrame:
    """Compute each Qini curve's size `n`, `uplift_at_k` in the top `share`, area `auuc` and last value `final_qini`.

    The area uses the trapezoidal rule from the first point to the last. It is neither normalised nor
    baseline-adjusted, so it grows with `n`. Because the points are evenly spaced, it equals their mean with both
    endpoints weighted by half.
    """
    weight = F.expr("1 - int(rank = 1) / 2 - int(rank = population) / 2")
    top_outcome = F.when(is_in_top_share(_validate_share(share)), F.col("target"))
    treated_rate, control_rate = (
        or_zero(F.avg(value_for_arm(arm, top_outcome))) for arm in (TREATED, CONTROL)
    )
    return curve.groupBy(*map(column, by)).agg(
        F.count("*").alias("n"),
        (treated_rate - control_rate).alias("uplift_at_k"),
        or_zero(F.avg(weight * F.col("qini"))).alias("auuc"),
        F.max_by("qini", "rank").alias("final_qini"),
    )


def find_curve_peak(curve: DataFrame, score_col: str = "score") -> DataFrame:
    """Return the first maximum of a Qini curve, beyond which more contacts add no net gain, and its `final_qini`."""
    point = F.struct("client_id", "rank", "population_share", column(score_col), "qini")
    peak = F.max_by(point, F.struct("qini", -F.col("rank"))).alias("peak")
    summary = curve.agg(peak, F.max_by("qini", "rank").alias("final_qini"))
    return summary.filter("peak IS NOT NULL").select("peak.*", "final_qini")


def ranking_quality(
    scored: DataFrame, score_col: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `uplift_at_30` and `auuc` for a score, overall or per group, from a single ranking."""
    metrics = curve_metrics(qini_curve(scored, score_col, by), by)
    return metrics.select(
        *map(column, by), "n", F.col("uplift_at_k").alias("uplift_at_30"), "auuc"
    )


def select_top_shares(
    scored: DataFrame, shares: Sequence[float], score_col: str = "score"
) -> DataFrame:
    """Return the top-scoring clients, with one row for each share `k` that includes them."""
    distinct_shares = F.lit(sorted(set(map(_validate_share, shares))))
    ranked = rank_by_score(_select_ranking_columns(scored, score_col), score_col)
    return ranked.withColumn("k", F.explode(distinct_shares)).filter(
        is_in_top_share(F.col("k"))
    )


def uplift_at_k(
    scored: DataFrame,
    shares: Sequence[float] = (DEFAULT_TOP_SHARE,),
    score_col: str = "score",
) -> DataFrame:
    """Compute observed uplift in each top share `k` of clients. An arm with no clients in that share has rate 0."""
    grouped_by_share = select_top_shares(scored, shares, score_col).groupBy("k")
    return grouped_by_share.agg(
        F.count("*").alias("n_top"), *arm_comparison_aggregates(absent_rate=0)
    )


def uplift_by_decile(scored: DataFrame, score_col: str = "score") -> DataFrame:
    """Compute the mean score and observed uplift per score decile, where `decile` 1 has the highest scores."""
    ranked = rank_by_score(_select_ranking_columns(scored, score_col), score_col)
    return ranked.groupBy(decile().alias("decile")).agg(
        F.avg(column(score_col)).alias("mean_score"), *arm_comparison_aggregates()
    )


def rank_audience(
    scored: DataFrame, share: float = DEFAULT_TOP_SHARE, score_col: str = "score"
) -> DataFrame:
    """Return all clients with their rank, score and a `listed` flag that marks the top `share`."""
    is_contacted = is_in_top_share(_validate_share(share))
    ranked = rank_by_score(scored.select("client_id", column(score_col)), score_col)
    return ranked.select(
        "client_id", "rank", column(score_col), is_contacted.alias("listed")
    )


def select_top_audience(
    scored: DataFrame, share: float = DEFAULT_TOP_SHARE, score_col: str = "score"
) -> DataFrame:
    """Return the clients to contact, with their rank and score. Labels are not required."""
    return rank_audience(scored, share, score_col).filter("listed").drop("listed")


def compare_rankers(scored: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compare score columns (`ranker`) by uplift metrics, gain over random targeting and overlap of top clients.

    The random baseline is the straight line from the origin to the curve's last point. `shared_top` counts the
    clients that every ranker places in its top 30%.
    """
    unpivoted = unpivot_features(
        scored, score_cols, LABELLED_CLIENT_COLUMNS
    ).withColumnRenamed("feature", "ranker")
    curves = qini_curve(unpivoted, "value", by=["ranker"])
    ranker_counts = (
        curves.filter(is_in_top_share(DEFAULT_TOP_SHARE)).groupBy("client_id").count()
    )
    random_auuc = F.expr("final_qini * (1 - 1 / pow(n, 2)) / 2")
    return curve_metrics(curves, ["ranker"]).select(
        "ranker",
        F.col("uplift_at_k").alias("uplift_at_30"),
        "auuc",
        random_auuc.alias("random_auuc"),
        (F.col("auuc") - random_auuc).alias("auuc_gain"),
        ranker_counts.agg(F.count_if(F.col("count") == len(score_cols)))
        .scalar()
        .alias("shared_top"),
    )


def _select_ranking_columns(
    scored: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    return scored.select(
        *map(column, dict.fromkeys([*by, *LABELLED_CLIENT_COLUMNS, score_col]))
    )


def _validate_share(share: float) -> float:
    if not 0 < share <= 1:
        raise InputError(
            f"a share of clients must be above 0 and at most 1, not {share}"
        )
    return float(share)
