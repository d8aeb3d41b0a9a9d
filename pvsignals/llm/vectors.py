"""Checks and bounded samples of embedding columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is given, not zero, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usual_length(vectors: DataFrame) -> int:
    """The most common length of ``embedding``; 0 for an empty table."""
    found = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found["n"] if found else 0


def has_low_hash(hashed: Column, wanted: int, rows: int) -> Column:
    """Whether a 64-bit hash is among the lowest of ``rows``, so that about ``wanted`` of them are; few rows all are."""
    return hashed / 2.0**64 + 0.5 <= (wanted + 100) / max(rows, 1)


def sample_of(vectors: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` distinct vectors, the first by hash, as rows of a matrix."""
    distinct, order = vectors.select("embedding").distinct(), F.xxhash64("embedding")
    low = distinct.where(has_low_hash(order, 2 * most, distinct.count()))
    rows = low.orderBy(order, "embedding").limit(most).toArrow()["embedding"]
    return np.array(rows.to_pylist(), np.float64)
