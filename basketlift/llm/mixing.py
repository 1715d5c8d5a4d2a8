"""Mix data sources according to target weights, using only built-in Spark functions.

Each source is first included for as many full epochs as fit its target. The remainder is filled by
Efraimidis-Spirakis weighted sampling: each document gets an exponentially distributed key divided by its quality,
and documents are selected in key order until their cumulative size reaches the budget.

To avoid sorting a whole source in one task, keys are grouped into narrow buckets, the bucket totals are accumulated,
and only the bucket that crosses the budget is sorted. This yields one cutoff per source, so texts are not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.columns import column
from basketlift.functions.frames import require_columns
from basketlift.llm.words import word_count
from basketlift.sources.scratch import materialize_columnar

LOWEST_QUALITY, HIGHEST_QUALITY = 1e-6, 1e6


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a corpus. `sources` holds each source's `source_size`, `target`, `epochs` and `cutoff`."""

    sources: DataFrame
    ticket: Column

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: float = 1.0,
        quality: Column | None = None,
        seed: int = 0,
    ) -> MixPlan:
        """Allocate `budget` times the corpus word count across sources in proportion to `weight` in `weights`.

        Each source is capped at `max_epochs` times its word count, and the excess is redistributed to the others by
        weight. Documents are sampled whole, so a source misses its target by at most half a document. `quality` is
        an expression over the documents (default: `letter_share`); the chance of being drawn next is proportional
        to it.

        A null source is treated as a separate source. Sources without a positive weight contribute nothing, and
        multiple weights for a source are summed. Null texts have zero words. A null, NaN or non-positive quality is
        clamped to `LOWEST_QUALITY`. Ties are broken by id, and duplicate rows are included or excluded together.
        Texts are not truncated, and empty input gives an empty mix.
        """
        require_columns(docs, ["doc_id", "source", "text"], "the documents")
        require_columns(weights, ["source", "weight"], "the source weights")
        if not (budget >= 0 and max_epochs >= 0):
            raise InputError(
                f"budget and max_epochs must not be negative, but are {budget} and {max_epochs}"
            )
        sampling_key = _sampling_key(
            letter_share("text") if quality is None else quality, seed
        )
        keyed_docs = materialize_columnar(
            docs.select(
                "source", word_count("text").alias("size"), sampling_key.alias("ticket")
            )
        )
        source_sizes = keyed_docs.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
        )
        targets = materialize_columnar(
            _allocate_budget(source_sizes, weights, budget, max_epochs)
        )
        sources = _join_on_source(targets, _sampling_cutoffs(keyed_docs, targets))
        return cls(
            materialize_columnar(
                sources.select("source", "source_size", "target", "epochs", "cutoff")
            ),
            sampling_key,
        )

    def allot(self, docs: DataFrame) -> DataFrame:
        """Add `size`, `source_size`, `target`, `copies` and `taken` to each row, replacing same-named columns."""
        output_columns = ["size", "source_size", "target", "copies", "taken"]
        allocated = self._with_copies(docs, docs.drop(*output_columns).columns)
        return allocated.withColumn("taken", F.col("size") * F.col("copies")).select(
            "row.*", *output_columns
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one copy of a row for each zero-based `epoch` in which it is sampled.

        Any existing `epoch` column is replaced, and all other columns pass through.
        """
        sampled = self._with_copies(docs, docs.drop("epoch").columns).filter(
            "copies > 0"
        )
        return sampled.select(
            "row.*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch")
        )

    def _with_copies(
        self, docs: DataFrame, passthrough_columns: list[str]
    ) -> DataFrame:
        row = F.struct(*map(column, passthrough_columns)).alias("row")
        keyed_docs = docs.select(
            row, "source", word_count("text").alias("size"), self.ticket.alias("ticket")
        )
        is_sampled = F.coalesce(F.col("ticket") <= F.col("cutoff"), F.lit(False))
        return _join_on_source(keyed_docs, self.sources).withColumn(
            "copies", F.coalesce("epochs", F.lit(0)) + is_sampled.cast("int")
        )


def letter_share(text: Column | str) -> Column:
    """Return the fraction of characters that are letters or whitespace, as a simple quality weight."""
    return F.try_divide(
        F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")), F.length(text)
    )


def _sampling_key(quality: Column, seed: int) -> Column:
    """Build a document's sort key within its source. It is hash-based, so reruns and task retries are deterministic."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    numeric_quality = F.nanvl(quality.cast("double"), F.lit(0))
    weight = F.least(
        F.greatest(numeric_quality, F.lit(LOWEST_QUALITY)), F.lit(HIGHEST_QUALITY)
    )
    return F.struct((-F.log(uniform) / weight).alias("key"), "doc_id")


def _allocate_budget(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets the same words per unit of weight, up to its cap.

    Sources are ordered by how soon they reach their cap. Assuming the first k are capped, the remaining budget gives
    a candidate level for the rest. A wrong k underestimates the level, so the true level is the maximum candidate.
    """
    positive_weights = weights.selectExpr(
        "source", "nanvl(double(weight), 0) AS weight"
    ).filter("weight > 0")
    weighted = _join_on_source(
        source_sizes,
        positive_weights.groupBy("source").agg(F.sum("weight").alias("weight")),
    )
    weight = F.coalesce("weight", F.lit(0))
    cap = F.col("source_size") * float(max_epochs)
    fill_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    global_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_size = F.coalesce(
        F.sum(cap).over(fill_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    uncapped_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(fill_window) + weight
    )
    level = F.when(
        weight > 0,
        F.try_divide(
            F.sum("source_size").over(global_window) * float(budget) - capped_size,
            uncapped_weight,
        ),
    )
    target = F.least(
        cap, F.coalesce(F.max("level").over(global_window), F.lit(0)) * weight
    )
    targets = weighted.withColumn("level", level).select(
        "source", "source_size", "n_docs", target.alias("target")
    )
    return targets.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )


def _sampling_cutoffs(keyed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's cutoff: the sampling key of the last document that fits the budget by more than half."""
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    # With this many buckets per doubling of the key, both bucket count and maximum bucket size grow as sqrt(n_docs).
    key_bucket = F.floor(F.log2("ticket.key") * F.ceil(F.sqrt("n_docs") / 8))
    bucketed = _join_on_source(keyed_docs, targets).filter(remainder > 0)
    bucketed = bucketed.select(
        "source",
        "ticket",
        "size",
        remainder.alias("remainder"),
        key_bucket.alias("slice"),
    )

    aggregations = F.sum("size").alias("size"), F.max("ticket").alias("ticket")
    buckets = bucketed.groupBy("source", "slice", "remainder").agg(*aggregations)
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("slice")
    ) - F.col("size")
    buckets = materialize_columnar(
        buckets.withColumn("room", F.col("remainder") - preceding_size).filter(
            "room > 0"
        )
    )

    boundary_buckets = buckets.filter("size > room").select(
        "source", F.col("slice").alias("last_slice"), "room"
    )
    candidates = _join_on_source(bucketed, boundary_buckets).filter(
        "slice = last_slice"
    )
    candidates = candidates.groupBy("source", "ticket", "room").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("ticket"))
        - F.col("size") / 2
    )
    within_budget = (
        candidates.withColumn("middle", midpoint)
        .filter("middle < room")
        .select("source", "ticket")
    )
    selected_keys = within_budget.unionByName(
        buckets.filter("size <= room").select("source", "ticket")
    )
    return selected_keys.groupBy("source").agg(F.max("ticket").alias("cutoff"))


def _join_on_source(df: DataFrame, source_stats: DataFrame) -> DataFrame:
    """Left join per-source statistics to `df`, using null-safe equality on `source`."""
    renamed_stats = source_stats.withColumnRenamed("source", "described_source")
    return df.join(renamed_stats, F.expr("source <=> described_source"), "left").drop(
        "described_source"
    )
