"""Near copies among embeddings by learned binary codes.

Several rotations are learnt so that the signs of the rotated, centred vectors lose little
(iterative quantisation); thresholds at the medians make each bit balanced.  Codes are cut
into short keys, one hash table for each.  Vectors that share a key and differ in few bits
of all codes are then compared by cosine on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pvsignals.operators.components import components
from pvsignals.llm.vectors import is_usable, sample_of
from pvsignals.session import checkpointed

COSINE = 0.93
#: Bits of one code, and of a key at least; keys are as long as it takes for so many rows to share one.
CODE_BITS, KEY_BITS, ROWS_PER_KEY = 60, 12, 64
#: Chance of a pair right at the wanted cosine to share no key.
MISSED = 1e-4
#: Distinct vectors that the rotations are learnt from at most.
SAMPLE = 8192
#: Vectors that thresholds are set by at least.
FEWEST = 256


class Quantiser(NamedTuple):
    """One code's rotation (vector length, bits) and thresholds."""

    rotation: np.ndarray
    threshold: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as 64-bit numbers."""
        bits = vectors @ self.rotation > self.threshold
        return (bits << np.arange(bits.shape[1], dtype=np.int64)).sum(1)


class Tables(NamedTuple):
    """Hash tables of a search: ``codes`` codes, each cut into ``keys`` keys of ``bits`` bits."""

    codes: int
    keys: int
    bits: int


def search_tables(rows: int, chance: float) -> Tables:
    """Tables for so many rows of one label, where a bit differs with this chance in a wanted pair.

    Keys grow with the logarithm of the rows, so that few unlike rows share one, and tables
    are added so that wanted pairs still do.
    """
    bits = min(max(KEY_BITS, int(np.ceil(np.log2(max(rows, 1) / ROWS_PER_KEY)))), CODE_BITS)
    tables, keys = np.log(MISSED) / np.log1p(-(1 - chance) ** bits), CODE_BITS // bits
    return Tables(int(np.ceil(tables / keys)), keys, bits)


def learn_quantiser(sample: np.ndarray, bits: int, seed: int, rounds: int = 25) -> Quantiser:
    """Alternate between the codes of the rotated sample and the rotation nearest to them."""
    random = np.random.default_rng(seed)
    left, _, right = np.linalg.svd(random.normal(size=(sample.shape[1], bits)), full_matrices=False)
    rotation = left @ right
    for _ in range(rounds):
        turned = sample @ rotation
        signs = np.where(turned > np.median(turned, 0), 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ signs, full_matrices=False)
        rotation = left @ right
    return Quantiser(rotation, np.median(sample @ rotation, 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _with_codes(nodes: DataFrame, quantisers: dict[int, list[Quantiser]], codes: int) -> DataFrame:
    """Node, label and codes ``c0``, ``c1``, ... of each vector, by the quantisers for its length."""
    names = ["node", "label", *(f"c{k}" for k in range(codes))]
    shared = nodes.sparkSession.sparkContext.broadcast(quantisers)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lengths = pc.list_value_length(batch.column(2)).to_numpy()
                for length in np.unique(lengths).tolist():
                    part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                    matrix = part.column(2).flatten().to_numpy().astype(np.float64).reshape(-1, length)
                    codes = [pa.array(quantiser.codes(_unit(matrix))) for quantiser in shared.value[length]]
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *codes], names)

    kind = nodes.schema["label"].dataType.simpleString()
    schema = f"node long, label {kind}, " + ", ".join(f"{name} long" for name in names[2:])
    return nodes.select("node", "label", "embedding").mapInArrow(encode, schema)


def _candidates(coded: DataFrame, search: Tables, most_apart: int) -> DataFrame:
    """Pairs (a, b) of one label that share a key and differ in at most ``most_apart`` bits.

    A pair that shares several keys is given once, by the first table in which it meets.
    """
    names, mask = [f"c{k}" for k in range(search.codes)], (1 << search.bits) - 1
    tables = [(k, search.bits * i) for k in range(search.codes) for i in range(search.keys)]
    keys = F.array(*(F.struct(F.lit(t).alias("t"), F.shiftright(f"c{k}", low).bitwiseAND(mask).alias("key"))
                     for t, (k, low) in enumerate(tables)))
    rows = coded.select("node", "label", *names, F.explode(keys).alias("at")).select("node", "label", *names, "at.*")
    differs = [F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}")) for name in names]
    first: Column = F.lit(len(tables))
    for t, (k, low) in reversed(list(enumerate(tables))):
        first = F.when(differs[k].bitwiseAND(F.lit(mask << low)) == 0, t).otherwise(first)
    apart = sum((F.bit_count(bits) for bits in differs), F.lit(0))
    met = (F.col("x.label") == F.col("y.label")) & (F.col("x.t") == F.col("y.t")) & (F.col("x.key") == F.col("y.key"))
    return (rows.alias("x").join(rows.alias("y"), met & (F.col("x.node") < F.col("y.node")) & (apart <= most_apart)
                                 & (first == F.col("x.t")))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def _cosine(x: str, y: str) -> Column:
    def dot(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, v: s + v)
    return dot(x, y) / F.sqrt(dot(x, x) * dot(y, y))


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE, sample: int = SAMPLE) -> DataFrame:
    """Links and groups of every row (vec_id, embedding, label).

    Rows of one label are linked if their cosine in double precision is at least ``cosine``;
    nothing below it is linked.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest vec_id that links reach, and ``kept`` says whether that
    is the row itself.  The search misses a pair right at a cosine of 0.93 about once in
    ten thousand times and closer ones less.

    Equal vectors are one node with a count, so copies aren't paired.  Rows without a label
    or with a vector that is null, zero or not finite have no links, and vectors of different
    lengths aren't linked; codes are learnt for each length that occurs.
    Repeated rows are rows of their own; an empty table gives an empty result.
    """
    usable = is_usable(F.col("embedding")) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    nodes = checkpointed(rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                         .withColumn("node", F.monotonically_increasing_id()))
    # of two vectors at this cosine each bit differs with this chance
    chance = float(np.arccos(cosine) / np.pi)
    search = search_tables(nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0, chance)
    bits, quantisers = search.codes * search.keys * search.bits, {}
    for length, in nodes.select(F.size("embedding")).distinct().collect():
        known = _unit(sample_of(nodes.where(F.size("embedding") == length), sample))
        # medians of a few vectors could part near copies, so others are added in all directions
        others = np.random.default_rng(length).normal(size=(max(FEWEST - len(known), 0), length))
        known = np.concatenate([known.reshape(-1, length), _unit(others)])
        quantisers[length] = [learn_quantiser(known, search.keys * search.bits, seed) for seed in range(search.codes)]
    # six deviations are allowed
    most_apart = int(bits * chance + 6 * np.sqrt(search.codes * bits * chance * (1 - chance)))
    pairs = _candidates(checkpointed(_with_codes(nodes.withColumn("label", F.struct("label", F.size("embedding").alias("length"))), quantisers, search.codes)), search, most_apart)
    found = nodes.select("node", "embedding", "copies", "vec_id")
    x = found.withColumnsRenamed({"node": "a", "embedding": "u", "copies": "m", "vec_id": "p"})
    y = found.withColumnsRenamed({"node": "b", "embedding": "v", "copies": "n", "vec_id": "q"})
    links = checkpointed(pairs.join(x, "a").join(y, "b").where(_cosine("u", "v") >= cosine).select("a", "b", "m", "n"))
    degrees = (links.select(F.col("a").alias("node"), F.col("n").alias("others"))
               .unionByName(links.select(F.col("b").alias("node"), F.col("m").alias("others")))
               .groupBy("node").agg(F.sum("others").alias("others")))
    parts = (nodes.select("node", "label", "embedding", "copies", "vec_id").join(degrees, "node", "left")
             .join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = parts.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    described = parts.join(least, "component").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.where("usable").join(described, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among all rows of ``embeddings``."""
    return near_vector_groups(spark.read.parquet(f"{tables}/embeddings.parquet"))
