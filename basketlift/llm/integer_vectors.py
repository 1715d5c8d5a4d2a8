"""Quantise embeddings to integer vectors, so distances and dot products are reproducible across machines."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.frames import require_columns


class VectorStats(NamedTuple):
    """Vector count, maximum absolute component value (`peak`) and an upper bound on the L2 norm (`radius`)."""

    n_vectors: int
    peak: float
    radius: float

    @classmethod
    def of(cls, vectors: DataFrame) -> VectorStats:
        """Compute statistics for the `vector` column of a DataFrame."""
        max_abs = F.greatest(
            F.array_max("vector").cast("double"), -F.array_min("vector").cast("double")
        )
        count, *bounds = vectors.agg(
            F.count("*"), F.max(max_abs), F.max(max_abs * F.sqrt(F.size("vector")))
        ).first()
        return cls(count, *(bound or 0.0 for bound in bounds))


def quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and `vector`, computed as floor(scale * x) for each component x of `embedding`.

    Rows whose embedding is null or has a null or non-finite component are dropped. Other columns are ignored.
    """
    require_columns(embeddings, ["vec_id", "embedding"], "the embeddings")
    if not 0 < scale < math.inf:
        raise InputError(f"the scale must be a positive number, not {scale}")
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, so this comparison excludes both.
    finite = df.filter(F.forall("embedding", lambda x: F.abs(x) < math.inf))
    return finite.select(
        "vec_id",
        F.transform("embedding", lambda x: F.floor(x * float(scale))).alias("vector"),
    )


def require_64_bits(bound: float, description: str) -> None:
    """Raise `InputError` if values up to `bound` could overflow int64, to prevent silent wraparound."""
    if bound >= 2**63:
        raise InputError(
            f"{description} could reach {bound:.3g}, which 64 bits do not hold; choose a smaller scale"
        )
