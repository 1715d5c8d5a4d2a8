"""Streaming uplift scoring of incoming clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketlift.functions.columns import column
from basketlift.functions.frames import require_columns, create_literal_table
from basketlift.models.saved import AnyUpliftModel
from basketlift.operators.feature_store import fill_nulls
from basketlift.sources.files import join_path
from basketlift.sources.sinks import write_parquet
from basketlift.streaming.runner import (
    append_batch,
    look_up,
    read_appended,
    start_query,
)


class UpliftScoringStream:
    """Appends the uplift score of each incoming client id to a table.

    Features and models do not change while the stream runs, so scores for all clients are precomputed at startup.
    Each batch then reads two columns instead of every feature.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._scores = join_path(folder, "scores")
        self._prepared = join_path(folder, "prepared_scores")

    def start(
        self,
        client_stream: DataFrame,
        features: DataFrame,
        model: AnyUpliftModel,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. `features` has one row per client; unknown ids are scored as all-null rows."""
        require_columns(features, ["client_id", *model.features], "the stored features")
        inputs_df = features.select("client_id", *map(column, model.features))
        null_row_df = create_literal_table(
            self._spark,
            [[None] * len(inputs_df.columns)],
            inputs_df.schema.toNullable(),
        )
        default_score = model.transform(fill_nulls(null_row_df)).first().uplift_score
        precomputed_df = write_parquet(
            model.transform(fill_nulls(inputs_df)).select("client_id", "uplift_score"),
            self._prepared,
        )

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            scored_df = look_up(batch_df, precomputed_df).fillna(
                {"uplift_score": default_score}
            )
            append_batch(scored_df, batch_id, self._scores)

        return start_query(
            client_stream.select("client_id").dropna(), score_batch, self._scores, every
        )

    def read(self) -> DataFrame:
        """Return all scores written so far."""
        return read_appended(
            self._spark,
            self._scores,
            StructType.fromDDL("client_id string, uplift_score double"),
        )
