"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Codebooks are trained by Lloyd rounds on whole numbers, so results don't depend on how rows
are partitioned.  Every part keeps the exact distance to its entry.  After entries have moved,
a part whose own entry stayed compares that distance with the moved entries alone; only the
other parts look at the whole codebook again.  As entries come to rest, most comparisons go.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pvsignals.session import new_run_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Whole-number components must stay below this, so that squared distances are exact.
MOST = 2**26
STATE = "vec_id LONG, label STRING, width INT, x BINARY, code BINARY, distance BINARY"
SUMS = "width INT, part INT, entry INT, place INT, total LONG, parts LONG"
CODES = "vec_id LONG, label STRING, width INT, code STRING, error LONG"
#: Codebooks by vector length: entries' components by part, entry and place.
Books = dict[int, np.ndarray]


def _numbers(batch: pa.RecordBatch, name: str, rows: np.ndarray, kind: type) -> np.ndarray:
    """A binary column's numbers for some rows of one width, a row each."""
    return np.frombuffer(b"".join(batch[name].take(pa.array(rows)).to_pylist()), kind).reshape(len(rows), -1)


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of finite components as whole numbers, filled up with 0 to equal parts."""
    for batch in batches:
        rows, widths, found = [], [], []
        for row, vector in enumerate(batch["embedding"].to_pylist()):
            if vector is not None and None not in vector and np.isfinite(vector).all():
                x = np.floor(np.array(vector, float) * SCALE)
                if len(x) and np.abs(x).max() >= MOST:
                    raise ValueError(f"components must be smaller than {MOST // SCALE}")
                rows.append(row)
                widths.append(len(x))
                found.append(np.pad(x, (0, -len(x) % PARTS)).astype(np.int32).tobytes())
        empty = pa.array([b""] * len(rows), pa.binary())
        kept = batch.take(pa.array(rows, pa.int64()))
        yield pa.record_batch([kept["vec_id"], kept["label"], pa.array(widths, pa.int32()), pa.array(found, pa.binary()), empty, empty],
                              ["vec_id", "label", "width", "x", "code", "distance"])


def _nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First of the nearest entries of each row, and its squared distance."""
    distance = ((part[:, None] - entries) ** 2).sum(2)
    code = distance.argmin(1)
    return code, distance[np.arange(len(part)), code]


def _renewed(part: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray) -> None:
    """Bring codes and distances up to date after the ``moved`` entries have changed."""
    lost = moved[code]
    stayed = np.flatnonzero(~lost)
    if len(stayed) and moved.any():
        active = np.flatnonzero(moved)
        other, near = _nearest(part[stayed], entries[active])
        other = active[other]
        better = (near < distance[stayed]) | ((near == distance[stayed]) & (other < code[stayed]))
        code[stayed[better]], distance[stayed[better]] = other[better], near[better]
    if lost.any():
        code[lost], distance[lost] = _nearest(part[lost], entries)


def _assign(books: Books, moved: dict[int, np.ndarray] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nearest entry of every part; ``moved`` marks changed entries, or is None at the start."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths, codes, distances = np.asarray(batch["width"]), [b""] * len(batch), [b""] * len(batch)
            for width in np.unique(widths).tolist():
                rows, book = np.flatnonzero(widths == width), books[width]
                x = _numbers(batch, "x", rows, np.int32).astype(np.int64).reshape(len(rows), PARTS, -1)
                if moved is None:
                    found = [_nearest(x[:, k], book[k]) for k in range(PARTS)]
                    code, distance = (np.stack(values, 1) for values in zip(*found))
                else:
                    code = _numbers(batch, "code", rows, np.uint8).astype(np.int64)
                    distance = _numbers(batch, "distance", rows, np.int64).copy()
                    for k in range(PARTS):
                        _renewed(x[:, k], book[k], moved[width][k], code[:, k], distance[:, k])
                for row, a, b in zip(rows.tolist(), code.astype(np.uint8), distance):
                    codes[row], distances[row] = a.tobytes(), b.tobytes()
            yield pa.record_batch([*(batch[name] for name in ("vec_id", "label", "width", "x")),
                                   pa.array(codes, pa.binary()), pa.array(distances, pa.binary())],
                                  ["vec_id", "label", "width", "x", "code", "distance"])
    return assign


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums and counts of the parts at each entry, one set of rows for a task."""
    totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        widths = np.asarray(batch["width"])
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            x = _numbers(batch, "x", rows, np.int32).astype(np.int64).reshape(len(rows), PARTS, -1)
            total, parts = totals.setdefault(width, (np.zeros((PARTS, ENTRIES, x.shape[2]), np.int64), np.zeros((PARTS, ENTRIES), np.int64)))
            place = np.arange(PARTS), _numbers(batch, "code", rows, np.uint8).astype(np.int64)
            np.add.at(total, place, x)
            np.add.at(parts, place, 1)
    for width, (total, parts) in totals.items():
        part, entry, place = (axis.ravel().astype(np.int32) for axis in np.indices(total.shape))
        yield pa.record_batch([np.full(total.size, width, np.int32), part, entry, place, total.ravel(), parts[part, entry]],
                              ["width", "part", "entry", "place", "total", "parts"])


def _moved_books(state: DataFrame, books: Books) -> Books:
    """Codebooks with each used entry at the rounded-down mean of its parts."""
    found = state.mapInArrow(_sums, SUMS).groupBy("width", "part", "entry", "place").agg(F.sum("total"), F.sum("parts"))
    books = {width: book.copy() for width, book in books.items()}
    for width, part, entry, place, total, parts in found.collect():
        if parts:
            books[width][part, entry, place] = total // parts
    return books


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, Books]:
    """Codes of all vectors with finite components, and the codebooks by vector length.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns don't matter.  The
    codes come with ``vec_id``, ``label`` (as text), ``width``, ``code`` (a hex byte for each
    part) and ``error``, the squared distance to the coded vector.

    Vectors of each length have codebooks of their own, which start at the smallest ids;
    with fewer vectors than entries there are fewer entries.  A length that the parts don't
    divide is filled up with zeros.  Rows without an id come last, rows with one id in the
    order of their components.  Null vectors and vectors with a null or non-finite component
    are left out; components of 16,384 or more stop the job, as distances would not be exact.
    """
    state = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").mapInArrow(_whole_numbers, STATE).persist()
    first = Window.partitionBy("width").orderBy(F.asc_nulls_last("vec_id"), "x")
    starts = state.select("width", "x", F.row_number().over(first).alias("place")).where(F.col("place") <= ENTRIES)
    entries: dict[int, list[np.ndarray]] = {}
    for row in starts.orderBy("width", "place").collect():
        entries.setdefault(row["width"], []).append(np.frombuffer(row["x"], np.int32).astype(np.int64).reshape(PARTS, -1))
    books, moved = {width: np.stack(found, 1) for width, found in entries.items()}, None
    for left in range(rounds, -1, -1):
        # a lost executor's rows are worked out again from the vectors and the codebooks
        renewed = state.mapInArrow(_assign(books, moved), STATE).persist()
        later = _moved_books(renewed, books) if left else books
        moved = {width: (later[width] != book).any(2) for width, book in books.items()}
        if left:
            state.unpersist()
            state, books = renewed, later
    folder = new_run_dir(vectors.sparkSession, "vector_codes")
    renewed.mapInArrow(_finished, CODES).write.parquet(folder)
    state.unpersist()
    renewed.unpersist()
    return vectors.sparkSession.read.schema(CODES).parquet(folder), books


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        error = [int(np.frombuffer(distance, np.int64).sum()) for distance in batch["distance"].to_pylist()]
        yield pa.record_batch([batch["vec_id"], batch["label"], batch["width"], pa.array([code.hex() for code in batch["code"].to_pylist()], pa.string()),
                               pa.array(error, pa.int64())], ["vec_id", "label", "width", "code", "error"])


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all ``embeddings``, their errors by vector and by label, and a digest of the codebooks."""
    codes, books = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    digests = [(width, sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()) for width, book in books.items()]
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(F.broadcast(spark.createDataFrame(digests, "width INT, codebooks_sha256 STRING")), "width")
            .join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))
