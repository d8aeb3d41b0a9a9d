"""Passages that an earlier document already has, found by prefix-free parsing.

Texts are parsed into phrases whose ends depend on their content alone (:mod:`.phrases`).
The distinct phrases are the dictionary, and the documents' lists of phrases are the parse.
A phrase that a document with a smaller id has too is repeated as a whole, which settles all
but the edges of copies without comparing bytes.  What is left are phrases that share a
trigger but differ: their suffixes are sorted, one section of the dictionary at a time, and
suffixes that begin with the same string belong to the first document that the parse names
for them.  Highly repetitive text so costs one dictionary entry, however often it occurs.

Tasks settle equal phrases and strings of their own documents before rows are shuffled, and
the strings of a very common trigger are dealt out one by one, so that no section grows with
the number of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pvsignals.session import new_run_dir

from .phrases import Phrases, mixed, phrases_of

LENGTH = 50
#: Phrases of one trigger from which on their strings are dealt out one by one.
COMMON = 5_000
#: Phrases whose suffixes are sorted by one task.
SECTION = 50_000
#: Phrases that a task collects before it settles those that are equal.
COLLECTED = 300_000
#: Id that rows without one are given: they come after all others.
LAST = 2**63 - 1
#: End of a run that takes in the whole phrase.
ALL = 2**31 - 1
PHRASES = "trigger LONG, phrase LONG, doc LONG, repeated BOOLEAN"
STRINGS = "section LONG, doc LONG, phrase LONG, place INT, bytes BINARY, repeated BOOLEAN"
RUNS = "doc LONG, phrase LONG, first INT, last INT"
RESULT = "doc_id LONG, repeated ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary column and where its values start and end in them."""
    _, offsets, data = column.buffers()
    return (np.frombuffer(data or b"", np.uint8),
            np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64))


def _count_within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... anew for each of ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _has_earlier(doc: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Whether a row with equal keys has a smaller document."""
    order = np.lexsort((doc, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
    first, found = np.flatnonzero(new), np.empty(len(order), bool)
    found[order] = doc[order] > doc[order][first[np.cumsum(new) - 1]]
    return found


def _of_text(phrase: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One number for a phrase of a text."""
    return mixed(phrase ^ mixed(text.astype(np.uint64)))


def _parse(length: int) -> Step:
    """Phrases of the documents; those that an earlier document of the same task has are settled."""
    def settled(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        trigger, phrase, doc = map(np.concatenate, zip(*parts))
        repeated = _has_earlier(doc, phrase, trigger)
        # settled rows are spread evenly instead of following their trigger
        trigger = np.where(repeated, _of_text(phrase, doc), trigger)
        return pa.record_batch([trigger.view(np.int64), phrase.view(np.int64), doc, repeated],
                               ["trigger", "phrase", "doc", "repeated"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            found = phrases_of(*_binary(batch["bytes"]), length)
            _, once = np.unique(_of_text(found.identity, found.text), return_index=True)
            parts.append((found.trigger[once], found.identity[once], np.asarray(batch["doc"])[found.text[once]]))
            if sum(len(part[0]) for part in parts) > COLLECTED:
                yield settled(parts)
                parts = []
        if parts:
            yield settled(parts)
    return parse


def _listed(found: Phrases, lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Each phrase with each entry for it in its text's list: places of both, and all entries."""
    entries, sizes = lists.flatten(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    wanted = _of_text(np.asarray(entries.field("phrase")).view(np.uint64), np.repeat(np.arange(len(sizes)), sizes))
    order = np.argsort(wanted)
    keys = _of_text(found.identity, found.text)
    first = np.searchsorted(wanted[order], keys)
    times = np.searchsorted(wanted[order], keys, "right") - first
    phrase = np.repeat(np.arange(len(keys)), times)
    return phrase, order[first[phrase] + _count_within(times)], entries


def _edge_strings(length: int) -> Step:
    """Bytes of each document's listed phrases; those of a common trigger are cut into their strings."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _binary(batch["bytes"])
            found = phrases_of(data, offsets, length)
            _, once = np.unique(_of_text(found.identity, found.text), return_index=True)
            found = Phrases(*(part[once] for part in found))
            phrase, entry, entries = _listed(found, batch["edges"])
            common = entries.field("common").to_numpy(zero_copy_only=False)[entry]
            times = np.where(common, found.count[phrase], 1)
            place = _count_within(times)
            phrase, common = np.repeat(phrase, times), np.repeat(common, times)
            start = offsets[found.text[phrase]] + found.first[phrase] + place
            end = start + np.where(common, 1, found.count[phrase]) + length - 1
            values = [data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())]
            doc, section = np.asarray(batch["doc"])[found.text[phrase]], found.trigger[phrase]
            single, repeated = np.flatnonzero(common), np.zeros(len(phrase), bool)
            section[single] = np.fromiter((xxhash.xxh64_intdigest(values[k]) for k in single.tolist()), np.uint64, len(single))
            repeated[single] = _has_earlier(doc[single], section[single])
            section[repeated] = _of_text(section[repeated], doc[repeated])
            for k in np.flatnonzero(repeated).tolist():
                values[k] = b""
            yield pa.record_batch([section.view(np.int64), doc, found.identity[phrase].view(np.int64), place.astype(np.int32),
                                   pa.array(values, pa.binary()), repeated],
                                  ["section", "doc", "phrase", "place", "bytes", "repeated"])
    return strings


def _repeated_suffixes(length: int) -> Step:
    """Runs of suffixes that begin like a suffix of an earlier document, for one task's sections."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if not rows:
            return
        doc, phrase, place, repeated = (rows[name].to_numpy() for name in ("doc", "phrase", "place", "repeated"))
        data, offsets = _binary(rows["bytes"].chunk(0))
        sizes = np.where(repeated, 1, np.diff(offsets) - length + 1)
        row, within = np.repeat(np.arange(len(sizes)), sizes), _count_within(sizes)
        found = repeated[row]
        open_rows = np.flatnonzero(~found)
        if len(open_rows):
            windows = np.lib.stride_tricks.sliding_window_view(data, length)
            heads = np.ascontiguousarray(windows[offsets[row[open_rows]] + within[open_rows]]).view(f"S{length}")[:, 0]
            # the sorted order is these sections' part of the suffix array
            found[open_rows] = _has_earlier(doc[row[open_rows]], heads)
        starts = np.flatnonzero(found & ~(np.append(False, found[:-1]) & (within > 0)))
        ends = np.flatnonzero(found & ~(np.append(found[1:], False) & np.append(within[1:] > 0, False)))
        owner = row[starts]
        yield pa.record_batch([doc[owner], phrase[owner], (place[owner] + within[starts]).astype(np.int32),
                               (place[owner] + within[ends]).astype(np.int32)], ["doc", "phrase", "first", "last"])
    return runs


def _cut(length: int) -> Step:
    """Repeated spans of each document and what is left without them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _binary(batch["bytes"])
            listed = np.flatnonzero(pc.fill_null(pc.list_value_length(batch["runs"]), 0).to_numpy())
            spans, kept = [[] for _ in range(len(batch))], batch["bytes"].to_pylist()
            if len(listed):
                part = batch.take(pa.array(listed))
                found = phrases_of(*_binary(part["bytes"]), length)
                phrase, entry, entries = _listed(found, part["runs"])
                first, last = (np.asarray(entries.field(name))[entry].astype(np.int64) for name in ("first", "last"))
                start = found.first[phrase] + first
                end = found.first[phrase] + np.minimum(last, found.count[phrase] - 1) + length
                bounds = np.searchsorted(found.text[phrase], np.arange(len(listed) + 1))
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    text = data[offsets[listed[k]]:offsets[listed[k] + 1]]
                    depth = np.bincount(start[a:b], minlength=len(text) + 1) - np.bincount(end[a:b], minlength=len(text) + 1)
                    covered = np.cumsum(depth)[:-1] > 0
                    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                    spans[listed[k]] = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
                    kept[listed[k]] = text[~covered].tobytes()
            yield pa.record_batch([batch["doc_id"], pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                   pa.array(kept, pa.binary())], ["doc_id", "repeated", "kept"])
    return cut


def repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document's bytes that lie in a string of ``length`` bytes which starts in an earlier document too.

    ``documents`` has ``doc_id`` (whole numbers) and ``text``; other columns don't matter.
    Returns a row per document: ``doc_id``, ``repeated`` (spans of UTF-8 bytes, in order, not
    touching) and ``kept`` (the bytes outside them).  Strings are judged on the given texts,
    so what is removed from one document still counts for later ones.

    A null text is empty, and a text shorter than ``length`` has nothing repeated.  Documents
    without an id come after all others, and documents with one id are not earlier than each
    other, so equal rows don't remove each other's text.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "repeated_passages")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
                             F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"))
    sections, equal = Window.partitionBy("trigger"), Window.partitionBy("trigger", "phrase")
    differ = [F.min(name).over(sections) < F.max(name).over(sections) for name in ("phrase", "doc")]
    (texts.mapInArrow(_parse(length), PHRASES)
     .repartition("trigger").sortWithinPartitions("trigger", "phrase")
     .select("doc", "phrase", (F.col("repeated") | (F.col("doc") > F.min("doc").over(equal))).alias("repeated"),
             (differ[0] & differ[1]).alias("edge"), (F.count("*").over(sections) > COMMON).alias("common"))
     .where("repeated or edge").write.parquet(f"{folder}/phrases"))
    phrases = spark.read.parquet(f"{folder}/phrases")
    edges = phrases.where("not repeated")
    lists = edges.groupBy("doc").agg(F.collect_set(F.struct("phrase", "common")).alias("edges"))
    runs = (texts.join(lists, "doc").mapInArrow(_edge_strings(length), STRINGS)
            .repartition(max(1, edges.count() // SECTION), "section").mapInArrow(_repeated_suffixes(length), RUNS))
    whole = phrases.where("repeated").select("doc", "phrase", F.lit(0).alias("first"), F.lit(ALL).alias("last"))
    found = whole.unionByName(runs).groupBy("doc").agg(F.collect_set(F.struct("phrase", "first", "last")).alias("runs"))
    return texts.join(found, "doc", "left").mapInArrow(_cut(length), RESULT)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each of ``documents`` an earlier one already has, and a digest of the rest."""
    removed = F.aggregate("repeated", F.lit(0).cast("long"), lambda sum_, span: sum_ + span["end"] - span["start"])
    return repeated_passages(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("repeated").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
