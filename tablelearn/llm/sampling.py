"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows of the ``n`` values of ``key`` that come first by their hash; null keys are left out.

    Only the key column is ordered, and the ``n`` chosen keys are small enough to broadcast.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(n)
    return df.join(F.broadcast(keys), key)
