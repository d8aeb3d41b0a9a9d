"""Whitening of embeddings: their leading components, each brought to variance 1.

The covariance matrix is never built.  Its products with a few vectors are distributed sums
over the distinct vectors, from which :mod:`.eigenpairs` finds the components.  Vectors are
rounded down to whole numbers first, so counts, means and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .eigenpairs import leading_eigenpairs

SCALE = 256
COMPONENTS = 4
#: Whole-number entries must stay below this, so that sums of squares are exact.
MOST = 2**24
#: Distinct vectors for each task of a product.
ROWS_PER_TASK = 200_000
FEWEST_TASKS = 4
#: Eigenvalues below this share of the largest count as 0.
NOTHING = 1e-12
NUMBERS = "vec_id LONG, width INT, x BINARY"
WHITENED = ("vec_id LONG, component INT, n LONG, deviation DECIMAL(38, 0), whitened DOUBLE, explained DOUBLE, "
            "identity_error DOUBLE")


@dataclass(frozen=True)
class Whitening:
    """What is known of the distinct vectors of one length."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, widths, found = [], [], []
        for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()):
            if vector is not None and None not in vector and np.isfinite(vector).all():
                x = np.floor(np.array(vector, float) * SCALE)
                if len(x) and np.abs(x).max() >= MOST:
                    raise ValueError(f"entries must be smaller than {MOST // SCALE}")
                ids.append(vec_id)
                widths.append(len(x))
                found.append(x.astype(np.int64).tobytes())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(widths, pa.int32()), pa.array(found, pa.binary())], ["vec_id", "width", "x"])


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.int64).reshape(-1, width)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x`` less the mean; whole parts are taken away first, so nothing is rounded before the division."""
    whole = np.array([total // n for total in sums], np.int64)
    return (x - whole) - np.array([total % n / n for total in sums])


def _totals(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count, sums and sum of squares of a task's rows, as text because they can be very large."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [0] * (width + 2)
        for batch in batches:
            x = _matrix(batch["x"], width)
            more = [len(x), *x.sum(0).tolist(), sum((x * x).sum(0).tolist())]
            found = [a + b for a, b in zip(found, more)]
        yield pa.record_batch([pa.array([" ".join(map(str, found))])], ["totals"])
    return totals


def _products(n: int, sums: list[int], block: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's share of the covariance matrix times a block of vectors."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(block)
        for batch in batches:
            rows = _centred(_matrix(batch["x"], len(sums)), n, sums)
            total += rows.T @ (rows @ block)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])
    return products


def _fit(vectors: DataFrame, width: int, components: int) -> Whitening:
    """Components of distinct vectors, given as rows ``x``."""
    tasks = max(FEWEST_TASKS, vectors.count() // ROWS_PER_TASK)
    vectors = vectors.repartition(tasks).persist()
    n, *sums, squares = (sum(column) for column in zip(*(map(int, row[0].split()) for row in vectors.mapInArrow(_totals(width), "totals STRING").collect())))

    def product(block: np.ndarray) -> np.ndarray:
        parts = vectors.mapInArrow(_products(n, sums, block), "total BINARY").collect()
        return sum(np.frombuffer(part[0]).reshape(block.shape) for part in parts) / n

    values, found = leading_eigenpairs(product, width, components)
    values = np.where(values > NOTHING * max(values[0], 0), values, 0.0)
    spread, error = (n * squares - sum(total * total for total in sums)) / n**2, None
    if used := int((values > 0).sum()):
        size = np.sqrt(values[:used])
        covariance = found[:, :used].T @ product(found[:, :used]) / size / size[:, None]
        error = float(np.abs(covariance - np.eye(used)).max())
    vectors.unpersist()
    return Whitening(n, sums, values, found, values / spread if spread else np.zeros(len(values)), error)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[Decimal]:
    """Exact sums over all entries of ``(n * x - sum) ** 2``."""
    near = [round(total / n) for total in sums]
    y, rest = x - np.array(near, np.int64), [total - n * whole for total, whole in zip(sums, near)]
    # n * y - rest, with ``rest`` in digits small enough for exact products
    digits = [np.array([part >> shift & mask for part in rest], np.int64) for shift, mask in ((0, 0xFFFFF), (20, 0xFFFFF), (40, -1))]
    squares, mixed, fixed = (y * y).sum(1).tolist(), [(y @ digit).tolist() for digit in digits], sum(part * part for part in rest)
    return [Decimal(n * n * square - 2 * n * (a + (b << 20) + (c << 40)) + fixed) for square, a, b, c in zip(squares, *mixed)]


def _whiten(fits: dict[int, Whitening]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.asarray(batch["width"])
            for width in np.unique(widths[widths > 0]).tolist():
                part, fit = batch.take(pa.array(np.flatnonzero(widths == width))), fits[width]
                x, many = _matrix(part["x"], width), len(fit.values)
                with np.errstate(divide="ignore", invalid="ignore"):
                    whitened = _centred(x, fit.n, fit.sums) @ fit.vectors / np.sqrt(fit.values)
                index = pa.array(np.repeat(np.arange(len(x)), many))
                deviation = pa.array(_deviations(x, fit.n, fit.sums), pa.decimal128(38, 0))
                rows = len(x) * many
                yield pa.record_batch([
                    part["vec_id"].take(index), np.tile(np.arange(1, many + 1, dtype=np.int32), len(x)), np.full(rows, fit.n), deviation.take(index),
                    pa.array(whitened.ravel(), mask=np.tile(fit.values == 0, len(x))), np.tile(fit.explained, len(x)),
                    pa.array([fit.identity_error] * rows, pa.float64())],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return whiten


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's values on the leading components of all distinct vectors, with variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns don't matter.  Entries are
    rounded down to multiples of 1/256 and given in that unit.  Returns a row for each vector
    and component (from 1, at most the vectors' length): ``n`` distinct vectors, ``deviation``
    (exact sum over all entries of ``(n * x - sum) ** 2``), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (largest entry of the whitened
    covariance matrix less the identity).

    Vectors that are null or hold null or non-finite entries are left out, and repeated vectors
    count once in the fit.  Vectors of each length are fitted by themselves.  A component
    without variance, as of a single vector, has a null ``whitened``.  Entries of 65,536 or
    more stop the job, as sums would not be exact.
    """
    numbers = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_whole_numbers, NUMBERS)
    distinct = numbers.select("width", "x").distinct().persist()
    widths = [row["width"] for row in distinct.select("width").distinct().orderBy("width").collect()]
    fits = {width: _fit(distinct.where(F.col("width") == width).select("x"), width, components) for width in widths if width}
    distinct.unpersist()
    return numbers.mapInArrow(_whiten(fits), WHITENED)


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """All ``embeddings`` on their four leading components.

    ``deviation`` is null where it exceeds a long; ``exact_deviation`` always has it.
    """
    found = whitened_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return found.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained",
                        "identity_error", F.col("deviation").alias("exact_deviation"))
