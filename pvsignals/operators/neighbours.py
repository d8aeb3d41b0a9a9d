"""Near neighbours among very many points, without comparing points in bulk.

Points are sorted along a curve that passes through all of space (bits of the coordinates
interleaved), so most near points stand close to each other in that order.  Each point is
compared with the few before and after it.  Points that a fold of the curve separates meet
under another shift of the coordinates, so several shifted orders are searched.  Equal
points are neighbours in every order, however many there are, and a run of them may be cut
between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SHIFTS = 6
REACH = 24
KEYED = "shift INT, key BINARY, pid LONG, vec ARRAY<DOUBLE>"
NEAR = "pid LONG, near ARRAY<STRUCT<dist: DOUBLE, nid: LONG>>"
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def curve_keys(points: np.ndarray, lowest: np.ndarray, width: float, shift: np.ndarray) -> np.ndarray:
    """Place of each point on the curve, as bytes in order; ``shift`` is in shares of ``width``."""
    cells = np.minimum(((points - lowest) / width + shift) * 2.0**31, 2.0**32 - 1).astype(">u4")
    bits = np.unpackbits(cells.view(np.uint8).reshape(*points.shape, 4), axis=2)
    return np.packbits(bits.transpose(0, 2, 1).reshape(len(points), -1), axis=1)


def _keyed(lowest: np.ndarray, width: float, shifts: np.ndarray) -> Step:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = _matrix(batch["vec"])
                for number, shift in enumerate(shifts):
                    keys = [key.tobytes() for key in curve_keys(points, lowest, width, shift)]
                    yield pa.record_batch([pa.array([number] * len(batch), pa.int32()), pa.array(keys, pa.binary()), batch["pid"], batch["vec"]],
                                          ["shift", "key", "pid", "vec"])
    return keyed


def _nearest_along(k: int, reach: int) -> Step:
    """For sorted rows, the ``k`` nearest of the ``reach`` rows before and after each."""
    def compared(rows: tuple[np.ndarray, ...], first: int, last: int) -> pa.RecordBatch:
        shift, pid, points = rows
        distance = np.full((len(pid), 2 * reach), np.inf)
        for step in range(1, min(reach, len(pid) - 1) + 1):
            apart = np.where(shift[step:] == shift[:-step], np.sqrt(((points[step:] - points[:-step]) ** 2).sum(1)), np.inf)
            distance[:-step, step - 1] = distance[step:, reach + step - 1] = apart
        distance = distance[first:last]
        best = np.argsort(distance, axis=1, kind="stable")[:, :k]
        row = np.arange(len(best))[:, None]
        other = row + first + np.where(best < reach, best + 1, reach - best - 1)
        found = np.isfinite(distance[row, best])
        near = pa.StructArray.from_arrays([distance[row, best][found], pid[other[found]]], ["dist", "nid"])
        return pa.record_batch([pid[first:last], pa.ListArray.from_arrays(pa.array(np.cumsum([0, *found.sum(1)]), pa.int32()), near)], ["pid", "near"])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, 0
        for batch in batches:
            if not len(batch):
                continue
            rows = np.asarray(batch["shift"]), np.asarray(batch["pid"]), _matrix(batch["vec"])
            held = rows if held is None else tuple(map(np.concatenate, zip(held, rows)))
            ready = len(held[0]) - reach
            if ready > done:
                yield compared(held, done, ready)
                # the last rows before the open ones stay as their neighbours
                start = max(ready - reach, 0)
                held, done = tuple(part[start:] for part in held), ready - start
        if held is not None:
            yield compared(held, done, len(held[0]))
    return nearest


def approximate_neighbours(points: DataFrame, k: int = 5, shifts: int = SHIFTS, reach: int = REACH, seed: int = 0) -> DataFrame:
    """``k`` near neighbours of every point: ``pid, rank (0..k-1), nid, dist``.

    ``points`` has ``pid`` (unique) and ``vec`` (arrays of one length without nulls).  The
    neighbours found are near but not always the nearest; more ``shifts`` and a longer
    ``reach`` find more of them.  Work and shuffled rows grow with the number of points times
    ``shifts``.  Fails with ``k`` points or fewer.
    """
    count, length = points.agg(F.count("*"), F.max(F.size("vec"))).first()
    if count <= k:
        raise ValueError(f"need more than {k} points for {k} neighbours, got {count}")
    sides = points.agg(*(side(F.col("vec")[place]) for side in (F.min, F.max) for place in range(length))).first()
    lowest, highest = np.array(sides[:length]), np.array(sides[length:])
    random = np.random.default_rng(seed)
    keyed = points.select("pid", "vec").mapInArrow(_keyed(lowest, float((highest - lowest).max()) or 1.0, random.random((shifts, length))), KEYED)
    # the id splits long runs of equal points between tasks
    order = ["shift", "key", "pid"]
    near = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_nearest_along(k, max(reach, k)), NEAR)
    best = near.groupBy("pid").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, k).alias("near"))
    return best.select("pid", F.posexplode("near").alias("rank", "near")).select("pid", "rank", "near.nid", "near.dist")
