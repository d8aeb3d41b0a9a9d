"""Repeatable splits, folds and SMOTE oversampling as distributed DataFrame jobs.

Randomness comes from ``xxhash64`` of a seed and each row's key, so the same seed and
input give the same result however the data are partitioned.

Positions in a global order (the *dense index*) are computed without a window over the
whole table: rows are first put into ordered buckets, the bucket sizes (a small table)
give each bucket's offset, and a ``row_number`` within each bucket adds the rest.  Each
bucket is one task's worth of rows, not the whole table.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Top bits of a 64-bit hash used as ordered buckets: 2**HASH_BUCKET_BITS buckets.
HASH_BUCKET_BITS = 10


def row_hash(seed: int, cols) -> Column:
    """A 64-bit hash of the seed and the key columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(h: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Top ``bits`` bits of the unsigned hash: buckets ordered like the hash itself."""
    return F.shiftrightunsigned(h, 64 - bits)


def dense_index(df: DataFrame, bucket: str, order: list, by=(), name: str = "idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row within ``by`` in the order
    ``(bucket, *order)``.  ``bucket`` must be ordered consistently with ``order``."""
    sizes = df.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias("_n"))
    # One row per (group, bucket): small, so the running sum and broadcast are cheap.
    w = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, bucket, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*by, bucket).orderBy(*order)
    return (df.join(F.broadcast(offsets), [*by, bucket])
            .withColumn(name, (F.row_number().over(within) - 1 + F.col("_off")).cast("bigint"))
            .drop("_off"))


def hash_index(df: DataFrame, keys: list[str], seed: int, by=(), name: str = "idx") -> DataFrame:
    """Dense index in the order of ``xxhash64(seed, keys)``, ties by the keys."""
    h = row_hash(seed, keys)
    out = df.withColumn("_h", h).withColumn("_hb", hash_bucket(F.col("_h")))
    return dense_index(out, "_hb", ["_h", *keys], by, name).drop("_h", "_hb")


def holdout_split(df: DataFrame, keys: list[str], test_share: float = 0.25,
                  seed: int = 200) -> DataFrame:
    """Add ``part``: ``test`` for the first ``ceil(test_share * n)`` rows in hash order,
    ``train`` for the rest.  Unstratified, exact in size, and repeatable."""
    n = df.count()
    n_test = math.ceil(test_share * n)
    indexed = hash_index(df, keys, seed)
    return indexed.withColumn(
        "part", F.when(F.col("idx") < n_test, "test").otherwise("train")).drop("idx")


def stratified_folds(df: DataFrame, keys: list[str], label: str = "label", k: int = 5,
                     seed: int = 0) -> DataFrame:
    """Add ``fold`` 0..k-1: within each label, rows in hash order are dealt out in turn,
    so fold sizes of a label differ by at most one."""
    indexed = hash_index(df, keys, seed, by=(label,))
    return indexed.withColumn("fold", F.pmod(F.col("idx"), F.lit(k)).cast("int")).drop("idx")


# ---------------------------------------------------------------- SMOTE

def _distance(x: str, y: str) -> Column:
    sq = F.zip_with(F.col(x), F.col(y), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


def _projection(features: str) -> Column:
    """Sum of the features over sqrt(dimension): a unit-vector projection, so
    ``|p(x) - p(y)| <= ||x - y||``."""
    n = F.size(F.col(features)).cast("double")
    return F.aggregate(F.col(features), F.lit(0.0), lambda acc, v: acc + v) / F.sqrt(n)


def _projection_index(points: DataFrame, buckets: int) -> DataFrame:
    """``points`` (``pid, vec, p``) with ``idx``: position in the order of ``p``."""
    if buckets > 1:
        qd = QuantileDiscretizer(inputCol="p", outputCol="_pb", numBuckets=buckets,
                                 relativeError=0.001, handleInvalid="keep")
        binned = qd.fit(points).transform(points)
    else:
        binned = points.withColumn("_pb", F.lit(0.0))
    return dense_index(binned, "_pb", ["p", "pid"]).drop("_pb")


def _indexed_points(points: DataFrame, buckets: int | None):
    m = points.count()
    pts = points.select("pid", "vec", _projection("vec").alias("p"))
    nb = buckets or max(1, min(1024, m // 2000))
    return _projection_index(pts, nb), m


def _kth_bound(pts: DataFrame, k: int, m: int) -> DataFrame:
    """``pid, r``: an upper bound of each point's k-th neighbour distance, from its
    ``2k`` neighbours in projection order (widened by a rounding margin)."""
    near = (pts.select("pid", "vec", F.explode(F.sequence(
                F.greatest(F.col("idx") - k, F.lit(0)),
                F.least(F.col("idx") + k, F.lit(m - 1)))).alias("nidx"), "idx")
            .where(F.col("nidx") != F.col("idx")))
    other = pts.select(F.col("idx").alias("nidx"), F.col("vec").alias("nvec"))
    return (near.join(other, "nidx")
            .groupBy("pid").agg((F.sort_array(F.collect_list(_distance("vec", "nvec")))
                                 .getItem(k - 1) * (1 + 1e-9) + 1e-12).alias("r")))


def _top_k(cand: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("pid").orderBy("dist", "nid")
    return (cand.withColumn("rank", F.row_number().over(w) - 1)
            .where(F.col("rank") < k).select("pid", F.col("rank").cast("int"), "nid", "dist"))


def _candidates(pts: DataFrame, k: int) -> DataFrame:
    """The points that can be anyone's neighbour: the ``k + 1`` smallest ``pid`` of each
    distinct vector.

    A point further down its vector's list is never among anyone's ``k`` nearest: the
    ``k + 1`` before it are exactly as near and come first in ``pid`` order, and at most
    one of them is the query point itself.  Keeping only them bounds the pairs that a
    repeated vector yields, however many points share it.  Spark applies the
    ``row_number`` limit in each map task before the shuffle, so a vector held by a
    large share of the points never gathers in one task.
    """
    w = Window.partitionBy("vec").orderBy("pid")
    return (pts.withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") <= k + 1).drop("_copy"))


def _within_bound(cands: DataFrame, with_r: DataFrame) -> DataFrame:
    """Every pair ``(pid, nid)`` with ``|p(nid) - p(pid)| <= r(pid)`` and ``nid`` among
    ``cands``, with its distance, found by an equi-join on bins of the projection."""
    width = with_r.agg(F.avg("r")).first()[0] or 0.0
    width = width if width > 0 else 1.0
    left = with_r.select(
        "pid", "vec", "p", "r",
        F.explode(F.sequence(F.floor((F.col("p") - F.col("r")) / width).cast("bigint"),
                             F.floor((F.col("p") + F.col("r")) / width).cast("bigint")))
        .alias("bin"))
    right = cands.select(F.col("pid").alias("nid"), F.col("vec").alias("nvec"),
                       F.col("p").alias("np"),
                       F.floor(F.col("p") / width).cast("bigint").alias("bin"))
    return (left.join(right, "bin")
            .where((F.col("nid") != F.col("pid"))
                   & (F.abs(F.col("np") - F.col("p")) <= F.col("r")))
            .select("pid", "nid", _distance("vec", "nvec").alias("dist")))


def nearest_neighbours(points: DataFrame, k: int = 5, buckets: int | None = None,
                       only: DataFrame | None = None) -> DataFrame:
    """Exact ``k`` nearest neighbours (Euclidean, ties by ``pid``) of every point.

    ``points`` has ``pid`` (unique, orderable) and ``vec`` (array of doubles).  Returns
    ``pid, rank (0..k-1), nid, dist``.  ``only`` (a frame of ``pid``) restricts the
    points whose neighbours are found; neighbours come from all points.

    Without comparing all pairs: points are ordered by a 1-Lipschitz projection ``p``;
    the ``k`` nearest among each point's ``2k`` neighbours in that order bound its
    k-th distance ``r``; every true neighbour then lies within ``|p(y) - p(x)| <= r``,
    which is found with an equi-join on bins of ``p`` followed by the exact test.
    Only the first ``k + 1`` copies of a repeated vector are candidates (see
    :func:`_candidates`), which changes no result.
    """
    pts, m = _indexed_points(points, buckets)
    if m <= k:
        raise ValueError(f"need more than {k} points for {k} neighbours, got {m}")
    pts = pts.persist()
    bound = _kth_bound(pts, k, m)
    if only is not None:
        bound = bound.join(only.select("pid").distinct(), "pid", "left_semi")
    with_r = pts.join(bound, "pid")
    out = _top_k(_within_bound(_candidates(pts, k), with_r), k)
    # The neighbour table is small (k rows a point): keep it and release the points.
    out = out.persist()
    out.count()
    pts.unpersist()
    return out


def _unit_uniform(h: Column) -> Column:
    """Map a 64-bit hash to [0, 1) using its top 53 bits."""
    return F.shiftrightunsigned(h, 11).cast("double") / float(2 ** 53)


def smote(df: DataFrame, keys: list[str], features: str = "features", label: str = "label",
          k: int = 5, seed: int = 0, neighbours=None, name_neighbours: bool = False) -> DataFrame:
    """Oversample the minority label up to the majority count with SMOTE.

    Returns every input row with ``synthetic`` false and ``draw`` NULL, plus synthetic
    minority rows ``x + u * (y - x)``: ``x`` is a minority row picked by hash, ``y`` one of
    its ``k`` nearest minority neighbours picked by hash, and ``u`` in [0, 1) from a hash.
    A synthetic row keeps the ``keys`` of its base row ``x`` and its draw number.
    With ``name_neighbours`` it also has those of ``y``, as ``neighbour_<key>``; they are NULL
    on input rows.  ``neighbours`` may supply another neighbour finder with the signature of
    :func:`nearest_neighbours`.  Fails when the minority has ``k`` rows or fewer.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if len(counts) < 2:
        raise ValueError("SMOTE needs both labels in the input")
    minority = min(counts, key=lambda v: (counts[v], v))
    majority = max(counts, key=lambda v: (counts[v], -v))
    deficit = counts[majority] - counts[minority]
    named = {f"neighbour_{key}": key for key in keys} if name_neighbours else {}
    base = df.select(*keys, *(F.lit(None).cast(df.schema[key].dataType).alias(name) for name, key in named.items()),
                     label, F.lit(False).alias("synthetic"), F.lit(None).cast("bigint").alias("draw"), features)
    if deficit == 0:
        return base
    m = counts[minority]
    if m <= k:
        raise ValueError(f"minority label {minority} has {m} rows; SMOTE with k={k} "
                         f"needs more than {k}")
    minor = hash_index(df.where(F.col(label) == minority).select(*keys, features), keys, seed)
    minor = minor.persist()
    points = minor.select(F.col("idx").alias("pid"), F.col(features).alias("vec"))
    nn = (neighbours or nearest_neighbours)(points, k)
    i = F.col("id")
    draws = (df.sparkSession.range(deficit)
             .select(i.alias("draw"),
                     F.pmod(row_hash(seed, [i, F.lit(0)]), F.lit(m)).alias("pid"),
                     F.pmod(row_hash(seed, [i, F.lit(1)]), F.lit(k)).cast("int").alias("rank"),
                     _unit_uniform(row_hash(seed, [i, F.lit(2)])).alias("u")))
    xs = minor.select(F.col("idx").alias("pid"), *keys, F.col(features).alias("x"))
    ys = minor.select(F.col("idx").alias("nid"), *(F.col(key).alias(name) for name, key in named.items()), F.col(features).alias("y"))
    synth = (draws.join(nn.select("pid", "rank", "nid"), ["pid", "rank"])
             .join(xs, "pid").join(ys, "nid")
             .select(*keys, *named, F.lit(minority).cast(df.schema[label].dataType).alias(label),
                     F.lit(True).alias("synthetic"), "draw",
                     F.zip_with("x", "y", lambda a, b: a + F.col("u") * (b - a))
                     .alias(features)))
    return base.unionByName(synth)


def class_balance(before: DataFrame, after: DataFrame, label: str = "label",
                  labels=(0, 1)) -> DataFrame:
    """Rows per label before and after oversampling; an absent label gets 0."""
    spark = before.sparkSession
    grid = spark.createDataFrame([(s, int(v)) for s in ("before", "after") for v in labels],
                                 "stage STRING, label INT")
    counts = (before.select(F.lit("before").alias("stage"), F.col(label).cast("int").alias("label"))
              .unionByName(after.select(F.lit("after").alias("stage"),
                                        F.col(label).cast("int").alias("label")))
              .groupBy("stage", "label").agg(F.count(F.lit(1)).alias("rows")))
    return (grid.join(counts, ["stage", "label"], "left")
            .select("stage", "label", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
