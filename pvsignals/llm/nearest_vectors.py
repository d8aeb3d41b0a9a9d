"""Nearest neighbours through learned partitions.

A bounded sample is linked to its nearest neighbours and this graph is cut into parts of
equal size with few links between them.  A small classifier learns which parts a vector's
neighbours lie in.  It deals every vector to its most probable part and sends a query to
the most probable ones, as many as the sample needs for the wanted recall; there all
vectors are compared with the query by their inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pvsignals.llm.vectors import is_usable, sample_of, usual_length
from pvsignals.session import checkpointed

NEAREST, RECALL = 20, 0.97
PARTS = 16
#: Distinct vectors that the partition is learnt from at most.
SAMPLE = 6000
#: Vectors and queries that are compared in one step.
BLOCK, QUERY_BLOCK = 4096, 1024


def _nearest(queries: np.ndarray, known: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` largest inner products, the own place left out."""
    scores = queries @ known.T
    np.fill_diagonal(scores, -np.inf)
    return np.argpartition(-scores, min(count, scores.shape[1]) - 1, axis=1)[:, :count]


def balanced_parts(neighbours: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Part of each node of a neighbour graph; parts differ in size by one at most.

    The graph is halved again and again.  A half starts along the main direction of its
    vectors; then the nodes with the most links into a half are dealt to it.
    """
    count = len(neighbours)
    part = np.zeros(count, np.int64)
    groups = [np.arange(count)]
    while len(groups) < parts:
        halves = []
        for group in groups:
            centred = vectors[group] - vectors[group].mean(0)
            pull = centred @ np.linalg.svd(centred, full_matrices=False)[2][0] if len(group) > 1 else np.zeros(len(group))
            inside = np.zeros(count)
            for _ in range(rounds):
                upper = np.argsort(-pull, kind="stable")[:len(group) // 2]
                side = np.full(len(group), -1.0)
                side[upper] = 1
                inside[group] = side
                # links in both directions, and a little of the present side so that ties stay
                pull = inside[neighbours[group]].sum(1)
                back = np.zeros(count)
                np.add.at(back, neighbours[group], side[:, None])
                pull += back[group] + 0.5 * side
                inside[group] = 0
            upper = np.argsort(-pull, kind="stable")[:len(group) // 2]
            chosen = np.zeros(len(group), bool)
            chosen[upper] = True
            halves += [group[chosen], group[~chosen]]
        groups = halves
    for name, group in enumerate(groups):
        part[group] = name
    return part


class Router(NamedTuple):
    """A classifier with one hidden layer, and how many parts a query is sent to."""

    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray
    probes: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(vectors @ self.inner + self.inner_bias, 0) @ self.outer + self.outer_bias


def _train(vectors: np.ndarray, shares: np.ndarray, hidden: int = 64, steps: int = 600, rate: float = 0.005) -> Router:
    """Learn which share of a vector's neighbours lies in each part."""
    random = np.random.default_rng(5)
    weights = [random.normal(0, vectors.shape[1] ** -0.5, (vectors.shape[1], hidden)), np.zeros(hidden),
               random.normal(0, hidden ** -0.5, (hidden, shares.shape[1])), np.zeros(shares.shape[1])]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(vectors), 256)
        x, wanted = vectors[chosen], shares[chosen]
        middle = np.maximum(x @ weights[0] + weights[1], 0)
        scores = middle @ weights[2] + weights[3]
        guess = np.exp(scores - scores.max(1, keepdims=True))
        error = (guess / guess.sum(1, keepdims=True) - wanted) / len(x)
        passed = error @ weights[2].T * (middle > 0)
        for k, grad in enumerate((x.T @ passed, passed.sum(0), middle.T @ error, error.sum(0))):
            mean[k] = 0.9 * mean[k] + 0.1 * grad
            square[k] = 0.99 * square[k] + 0.01 * grad ** 2
            weights[k] -= rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-9)
    return Router(*weights, probes=shares.shape[1])


def learn_router(sample: np.ndarray, parts: int = PARTS, nearest: int = NEAREST, recall: float = RECALL) -> Router:
    """Cut the sample's neighbour graph, train the classifier and find how many parts to visit.

    A fifth of the sample is kept from training.  Its neighbours among the rest, which are
    dealt out as the index will be, say how many parts reach the wanted recall.
    """
    held = np.arange(len(sample)) % 5 == 0
    known, asked = sample[~held], sample[held]
    if len(known) < 20 * parts or not len(asked):
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1), 1)
    neighbours = _nearest(known, known, nearest)
    part = balanced_parts(neighbours, known, parts)
    shares = np.zeros((len(known), parts))
    np.add.at(shares, (np.arange(len(known))[:, None], part[neighbours]), 1 / neighbours.shape[1])
    router = _train(known, shares)
    home = router.scores(known).argmax(1)
    order = np.argsort(-router.scores(asked), axis=1)
    near = np.argsort(-(asked @ known.T), axis=1)[:, :nearest]
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(parts)[None, :], 1)
    visited = np.take_along_axis(place, home[near], 1)
    reached = [(visited < probes).mean() for probes in range(1, parts + 1)]
    return router._replace(probes=int(np.argmax(np.array(reached) >= recall)) + 1)


def _routed(vectors: DataFrame, router: Router, probes: int) -> DataFrame:
    """Each vector with the parts it is sent to, one row for each."""
    shared = vectors.sparkSession.sparkContext.broadcast(router)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = batch.column(1).flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)
                parts = np.argsort(-shared.value.scores(matrix), axis=1, kind="stable")[:, :probes]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(parts.tolist(), pa.list_(pa.int64()))],
                                                 ["vec_id", "embedding", "parts"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, embedding {vectors.schema['embedding'].dataType.simpleString()}, parts array<long>"
    return vectors.select("vec_id", "embedding").mapInArrow(route, schema).select("vec_id", "embedding", F.explode("parts").alias("part"))


def block_nearest(queries: pd.DataFrame, known: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest of a block for each query of a block.

    Equal vectors are compared once and only their smallest ids are kept, one more than
    asked for, since one may be the query itself.  Scores are summed in one order for all.
    """
    known = known.sort_values("vec_id")
    matrix = np.stack(known["embedding"]).astype(np.float64)
    _, first, copy_of = np.unique(matrix, axis=0, return_index=True, return_inverse=True)
    copy_of = copy_of.reshape(-1)
    ids = known["vec_id"].to_numpy()
    order = np.argsort(copy_of, kind="stable")
    begins = np.searchsorted(copy_of[order], np.arange(len(first) + 1))
    distinct, asked = matrix[first], np.stack(queries["embedding"]).astype(np.float64)
    rough = asked @ distinct.T
    take = min(count + 8, len(first))
    best = np.argpartition(-rough, take - 1, axis=1)[:, :take]
    rows = []
    for k, query in enumerate(queries["vec_id"]):
        exact = (distinct[best[k]] * asked[k]).sum(1)
        found = [(-score, vec_id) for score, at in zip(exact.tolist(), best[k])
                 for vec_id in ids[order[begins[at]:min(begins[at + 1], begins[at] + count + 1)]].tolist() if vec_id != query]
        rows += [(query, vec_id, -score) for score, vec_id in sorted(found)[:count]]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = NEAREST, parts: int = PARTS,
                    recall: float = RECALL, sample: int = SAMPLE) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` (vec_id, embedding) found for each query row.

    Nearness is the inner product of the original vectors in double precision; of equal
    ones the smaller vec_id comes first, and a query is not its own neighbour.  Every usable
    vector is in the index.  Vectors that are null, zero, not finite or of an unusual length
    take no part, nor do rows without an id; of repeated ids one row counts.  If there are
    fewer candidates, all that the visited parts hold are returned; small tables have one
    part, so nothing is missed there.
    """
    usable = vectors.where(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    length = usual_length(usable)
    known = checkpointed(usable.where(F.size("embedding") == length).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    learnt = sample_of(known, sample).reshape(-1, max(length, 1))
    router = learn_router(learnt, parts, nearest, recall)

    # blocks are dealt by hash, as many to a part as its size asks for
    index = _routed(known, router, 1)
    sizes = index.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = index.join(F.broadcast(sizes), "part").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    asked = _routed(known.where(is_query), router, router.probes)
    groups = F.ceil(F.lit(known.where(is_query).count()) / QUERY_BLOCK)
    sent = (asked.join(F.broadcast(sizes), "part").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("of", F.pmod(F.xxhash64("vec_id"), groups)))
    copies = dealt.withColumn("of", F.explode(F.sequence(F.lit(0).cast("long"), groups - 1)))
    keys = ["part", "block", "of"]

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return block_nearest(queries, block, nearest)

    found = (sent.select("vec_id", "embedding", *keys).groupBy(*keys)
             .cogroup(copies.select("vec_id", "embedding", *keys).groupBy(*keys))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
