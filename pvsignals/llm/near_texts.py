"""Groups of texts whose word shingles overlap, by a join over prefix trees.

Shingles have one global order: those of many documents last, others by their hash.  Two
sets that overlap enough share a shingle among the first fifth of both, so only documents
that meet there are compared.  The sets to compare with one document are read in the order
of a prefix tree: what they share at their start is counted once, and a branch is left as
soon as the shingles that remain can't make up for those already missed.

Exact copies have one set and are one node.  For groups it is enough to know what hangs
together, so each node is first compared with the smallest it meets at a shingle; of the
others only those pairs are compared that are still in different groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pvsignals.operators.components import components
from pvsignals.llm.shingles import shingle_sets
from pvsignals.llm.word_pieces import in_portions
from pvsignals.session import checkpointed

WORDS, PERCENT = 5, 80
#: Shingles that are held back as frequent; this bounds what is broadcast (16 bytes each).
FREQUENT = 500_000
#: Shingles that a task counts at a time.
COUNTED = 2_000_000
#: 64-bit parts of the parity sketch, and of the wider one that tells long sets apart.
SKETCH, WIDE_SKETCH = 8, 128
#: Shingles that a parity sketch is made of at least; longer sets are halved by hash until they have fewer than twice as many.
SKETCHED = 256
#: A sample of two linked sets looks too different with a chance below exp(-CERTAINTY).
CERTAINTY = 28
#: Sets in one prefix tree.
PARTNERS = 4096
#: Earlier shingles by which two sets are seen to have met before.
REMEMBERED = 8
#: Ids that are broadcast at most (8 bytes each).
BROADCAST_IDS = 2_000_000


class GlobalOrder:
    """Order of shingles: the frequent ones last, by count; the rest by hash."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray):
        order = np.argsort(frequent)
        self.frequent, self.counts = frequent[order], counts[order]

    def apply(self, shingles: np.ndarray) -> np.ndarray:
        """A sorted set in global order."""
        if not len(self.frequent):
            return shingles
        at = np.minimum(np.searchsorted(self.frequent, shingles), len(self.frequent) - 1)
        counts = np.where(self.frequent[at] == shingles, self.counts[at], 0)
        return shingles[np.argsort(counts, kind="stable")]


def _node(shingles: np.ndarray) -> int:
    """Name of a set: equal for equal sets."""
    mixed = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    total = int(mixed.sum(dtype=np.uint64)) ^ int(np.bitwise_xor.reduce(shingles)) * 0x9E3779B97F4A7C15
    return (total + len(shingles)) % 2**64 - 2**63


def _sketch(shingles: np.ndarray, parts: int) -> list[int]:
    """For each of ``64 * parts`` classes of all shingles, whether the set has an odd number of them."""
    odd = np.bincount((shingles & np.uint64(64 * parts - 1)).astype(np.int64), minlength=64 * parts) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _level(size: int) -> int:
    """How often a set of this size is halved for its sketch."""
    return max((size // SKETCHED).bit_length() - 1, 0)


def _levelled_sketches(shingles: np.ndarray) -> list[int]:
    """Sketches of the set halved as often as its size asks for, and once more."""
    level = _level(len(shingles))
    chosen = shingles[shingles >> np.uint64(40) & np.uint64((1 << level) - 1) == 0]
    return _sketch(chosen, SKETCH) + _sketch(chosen[chosen >> np.uint64(40 + level) & np.uint64(1) == 0], SKETCH)


def _over_sets(docs: DataFrame, rows_of: Callable[[object, np.ndarray], Iterator[tuple]], schema: str,
               words: int) -> DataFrame:
    """Rows that ``rows_of`` makes of each document's id and shingle set."""
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.list_(pa.int64()) if "array" in part else pa.int64() for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column(0).to_pylist(), 0
            for texts in in_portions(text.as_py() for text in batch.column(1)):
                found = [row for key, shingles in zip(ids[done:done + len(texts)], shingle_sets(texts, words))
                         for row in rows_of(key, shingles)]
                done += len(texts)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(column) if isinstance(column[0], np.ndarray) and kind == pa.int64() else column, kind)
                         for column, kind in zip(zip(*found), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def frequent_shingles(docs: DataFrame, words: int, most: int = FREQUENT) -> GlobalOrder:
    """The shingles that most documents hold, as counted within tasks.

    Shingles that a task sees once among ``COUNTED`` others are left out of the count.  The result only decides the
    order, so it needn't be exact, and it never has more than ``most`` entries.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            sets.clear()
            often = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

        for batch in batches:
            for texts in in_portions(text.as_py() for text in batch.column(0)):
                sets += shingle_sets(texts, words)
                if sum(map(len, sets)) > COUNTED:
                    yield counted()
        if sets:
            yield counted()

    counted = (docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(repeated, "shingle long, n long")
               .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(most))
    table = counted.toArrow()
    return GlobalOrder(table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy())


def _may_overlap(percent: int) -> Column:
    """Whether sizes and sketches of ``x`` and ``y`` allow the overlap.

    Sets overlap by p percent only if they differ in at most (100 - p) / (100 + p) of their
    summed sizes; parts of odd count in just one of them are each a difference.  Long sets
    are sampled down to one level, at which more differences than that share are allowed
    for: a linked pair is missed less than once in a million million times.
    """
    level = F.greatest("x.level", "y.level")
    sides = [[F.when(F.col(f"{side}.level") < level, F.col(f"{side}.t{k}")).otherwise(F.col(f"{side}.s{k}")) for k in range(SKETCH)] for side in "xy"]
    apart = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(*sides)), F.lit(0))
    most = (F.col("x.size") + F.col("y.size")) * ((100 - percent) / (100 + percent)) / F.pow(F.lit(2.0), level)
    third = CERTAINTY / 3
    more = F.when(level == 0, 1e-6).otherwise(third + F.sqrt(third**2 + 2 * CERTAINTY * most))
    return (F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent) & (apart <= most + more)


class TreeOverlap:
    """Overlap of one set with others that come in the order of a prefix tree.

    ``shared[d]`` is how many of the first ``d`` shingles of the last set are in the one
    set; the next set takes over what it has in common with the last.
    """

    def __init__(self, one: np.ndarray, percent: int, step: int = 128):
        self.one, self.percent, self.step = np.sort(one), percent, step
        self.last, self.shared = np.empty(0, np.int64), np.zeros(1, np.int64)

    def linked(self, other: np.ndarray) -> bool:
        most = min(len(self.last), len(other), len(self.shared) - 1)
        differs = np.flatnonzero(self.last[:most] != other[:most])
        depth = int(differs[0]) if len(differs) else most
        # 100 * overlap >= percent * union, with union = both sizes - overlap
        needed = -(-self.percent * (len(self.one) + len(other)) // (100 + self.percent))
        shared = [self.shared[:depth + 1]]
        overlap = int(shared[0][-1])
        while depth < len(other) and overlap + min(len(other) - depth, len(self.one) - overlap) >= needed:
            part = other[depth:depth + self.step]
            at = np.minimum(np.searchsorted(self.one, part), len(self.one) - 1)
            shared.append(overlap + np.cumsum(self.one[at] == part))
            overlap, depth = int(shared[-1][-1]), depth + len(part)
        self.last, self.shared = other, np.concatenate(shared)
        return depth == len(other) and overlap >= needed


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough.

    Long sets that differ too much by their wide sketches aren't sent.  The others follow
    ``a``'s own in the order of a prefix tree.  Where there are very many they are dealt to
    several such trees.
    """
    wide = sets.select("node", "sketch", F.size("shingles").alias("size"))
    apart = F.aggregate(F.zip_with("u", "v", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    pairs = checkpointed(
        pairs.join(wide.toDF("a", "u", "m"), "a").join(wide.toDF("b", "v", "n"), "b")
        .where(apart * (100 + percent) <= (F.col("m") + F.col("n")) * (100 - percent)).select("a", "b").distinct())
    sets = sets.select("node", "shingles")
    trees = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("trees"))
    first = (trees.withColumn("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)))
             .join(sets.withColumnRenamed("node", "a"), "a").select("a", "tree", F.lit(None).cast("long").alias("b"), "shingles"))
    others = (pairs.join(trees, "a").withColumn("tree", F.pmod("b", "trees"))
              .join(sets.withColumnRenamed("node", "b"), "b").select("a", "tree", "b", "shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            kept = []
            for a, b, shingles in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                if b is None:
                    tree = TreeOverlap(shingles.values.to_numpy(), percent)
                elif tree.linked(shingles.values.to_numpy()):
                    kept.append((a, b))
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*kept)], ["a", "b"])

    in_trees = first.unionByName(others).repartition("a", "tree")
    return (in_trees.sortWithinPartitions("a", "tree", F.col("b").isNotNull(), "shingles")
            .mapInArrow(compare, "a long, b long"))


def _meetings(placed: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes in different parts that share a shingle and may overlap.

    ``placed`` has the part of each node at each of its shingles.  A pair that shares many
    shingles is given where it first meets and seldom again.
    """
    split = placed.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("shingle")
    # two nodes that share one of their last open shingles too have met there already
    before = F.collect_list("shingle").over(Window.partitionBy("node").orderBy("shingle").rowsBetween(-REMEMBERED, -1))
    open_rows = checkpointed(placed.join(split, "shingle").withColumn("before", before).join(nodes.drop("doc_id"), "node"))
    return open_rows.alias("x").join(
        open_rows.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.part") != F.col("y.part")) & _may_overlap(percent) & ~F.arrays_overlap("x.before", "y.before")
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _rows_with(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` with one of the ``ids``; few ids are sent to the texts, not the texts to them."""
    small = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, "doc_id", "left_semi")


def near_text_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, frequent: int = FREQUENT) -> DataFrame:
    """Shingle count, group and set of every document (doc_id, text).

    Two documents are linked if ``100 * overlap >= percent * union`` of their sets; a group
    is what links hold together and is named by its smallest doc_id in ``component_id``.
    A document without words is a group by itself, and so is one without an id, whose
    group is null.  ``node`` names the document's set, and ``kept`` says whether the id and
    the set are those that stand for the group: ids can repeat, so an id alone may name
    several groups.  Repeated rows stay repeated; an empty table gives an empty result;
    other columns are not read.
    """
    def described(key: int | None, shingles: np.ndarray) -> Iterator[tuple]:
        yield (key, len(shingles), _node(shingles) if len(shingles) and key is not None else None, _level(len(shingles)), *_levelled_sketches(shingles))

    sketches = ["level", *(f"{name}{k}" for name in "st" for k in range(SKETCH))]
    known = checkpointed(_over_sets(docs, described, "doc_id long, size long, node long, "
                                    + ", ".join(f"{name} long" for name in sketches), words))
    nodes = checkpointed(known.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(name).alias(name) for name in ("size", *sketches))))

    order = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, words, frequent))

    def first_part(key: int | None, shingles: np.ndarray) -> Iterator[tuple]:
        if len(shingles) and key is not None:
            count = len(shingles) - -(-percent * len(shingles) // 100) + 1
            part = order.value.apply(shingles)[:count].view(np.int64)
            yield part, np.full(count, _node(shingles))

    at_shingle = Window.partitionBy("shingle")
    met = checkpointed(_over_sets(docs, first_part, "shingle long, node long", words)
                       .withColumns({"centre": F.min("node").over(at_shingle), "top": F.max("node").over(at_shingle)})
                       .where("centre <> top").select("shingle", "node", "centre").distinct())

    def filtered(pairs: DataFrame) -> DataFrame:
        x, y = nodes.alias("x"), nodes.alias("y")
        return (pairs.join(x, F.col("a") == F.col("x.node")).join(y, (F.col("b") == F.col("y.node")) & _may_overlap(percent))
                .select("a", "b"))

    def sets_of(pairs: DataFrame) -> DataFrame:
        """Sets of the nodes in pairs, the frequent shingles first so that alike sets share their start."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("doc_id")

        def ordered(key: int | None, shingles: np.ndarray) -> Iterator[tuple]:
            if len(shingles):
                yield _node(shingles), _sketch(shingles, WIDE_SKETCH), order.value.apply(shingles)[::-1].view(np.int64)

        return checkpointed(_over_sets(_rows_with(docs, wanted), ordered, "node long, sketch array<long>, shingles array<long>", words))

    stars = checkpointed(filtered(met.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()))
    links = checkpointed(_linked(stars, sets_of(stars), percent))
    grouped = components(links).withColumnsRenamed({"node": "n", "component": "c"})
    placed = (met.join(grouped, F.col("node") == F.col("n"), "left")
              .select("shingle", "node", F.coalesce("c", "node").alias("part")))
    rest = checkpointed(_meetings(placed, nodes, percent).distinct().join(stars, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        grouped = components(links.unionByName(_linked(rest, sets_of(rest), percent))).withColumnsRenamed({"node": "n", "component": "c"})

    named = nodes.join(grouped, F.col("node") == F.col("n"), "left").select("node", "doc_id", F.coalesce("c", "node").alias("part"))
    first = named.groupBy("part").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    names = named.join(first, "part").select("node", F.col("first.doc_id").alias("component_id"), (F.col("first.node") == F.col("node")).alias("stands"))
    return (known.select("doc_id", F.col("size").alias("n_shingles"), "node").join(names, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "node",
                    F.coalesce(F.col("stands") & (F.col("doc_id") == F.col("component_id")), F.lit(True)).alias("kept")))


def _with_nodes(docs: DataFrame, words: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its id and the name of its set; 0 stands for no words."""
    packed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct(*docs.columns).alias("row"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [_node(shingles) if len(shingles) else 0 for texts in in_portions(text.as_py() for text in batch.column(1))
                     for shingles in shingle_sets(texts, words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), batch.column(2)], ["doc_id", "node", "row"])

    return packed.mapInArrow(name, packed.select("doc_id", F.lit(0).cast("long").alias("node"), "row").schema)


def one_of_each_group(docs: DataFrame, groups: DataFrame, words: int = WORDS) -> DataFrame:
    """One row of ``docs`` for each group of ``near_text_groups``, and all rows without an id.

    An id that repeats doesn't tell its rows apart, so those are chosen by their sets.
    """
    ids = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("count"), F.max("kept").alias("kept")).where("kept")
    single = _rows_with(docs, ids.where("count = 1").select("doc_id"))
    repeated = ids.where("count > 1").select("doc_id")
    chosen = groups.where("kept").join(repeated, "doc_id").select("doc_id", F.coalesce("node", F.lit(0)).alias("node")).distinct()
    of_repeated = (_with_nodes(_rows_with(docs, repeated), words).join(chosen, ["doc_id", "node"], "left_semi")
                   .dropDuplicates(["doc_id", "node"]).select("row.*"))
    return single.unionByName(of_repeated).unionByName(docs.where("doc_id is null")).select(*docs.columns)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near copies among all texts of ``documents``."""
    groups = near_text_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", "component_id")
