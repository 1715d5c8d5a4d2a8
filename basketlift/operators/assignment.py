"""Stratified random assignment of clients to treated and control arms, reproducible from the seed and client IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import column
from basketlift.functions.frames import broadcast_if_small, require_columns
from basketlift.operators.ranking import rank_by_score
from basketlift.operators.segments import SEGMENTS

DEFAULT_STRATA = ("gender", "has_redeem_history", *SEGMENTS)
DEFAULT_SEED = "next:"


def assign_arms(
    clients: DataFrame, strata: Sequence[str] = DEFAULT_STRATA, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Add `stratum_size`, `position` and the arm `assigned_flg`. Arm sizes within a stratum differ by at most one.

    Rows are grouped by the `strata` columns, including nulls, and ordered within each stratum by the SHA-256 hash of
    the seed concatenated with `client_id`. The last bit of the first hash determines the first arm, and the arms then
    alternate. Ranking is distributed across tasks, so a stratum can be arbitrarily large.
    """
    require_columns(clients, ["client_id", *strata], "the clients to assign")
    ranking_cols = {
        "_stratum": F.struct(F.lit(0), *map(column, strata)),
        "_ticket": F.sha2(
            F.concat(F.lit(seed), F.col("client_id").cast("string")), 256
        ),
        "_no_score": F.lit(0.0),
    }
    ranked_df = rank_by_score(
        clients.withColumns(ranking_cols), "_no_score", key="_ticket", by=["_stratum"]
    )
    last_bit = F.conv(F.right("_ticket", F.lit(1)), 16, 10).cast("int") % 2
    first_arms_df = broadcast_if_small(
        ranked_df.filter("rank = 1").select("_stratum", last_bit.alias("_first_arm"))
    )
    return ranked_df.join(first_arms_df, "_stratum").select(
        *map(column, clients.columns),
        F.col("population").alias("stratum_size"),
        F.col("rank").alias("position"),
        F.expr("int((_first_arm + rank - 1) % 2)").alias("assigned_flg"),
    )
