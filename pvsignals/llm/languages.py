"""Language identification with one Bloom filter for all languages.

Every slot of the filter is a bit mask of languages.  The masks at an n-gram's slots,
combined by "and", are the languages that know the n-gram.  A text's n-grams are counted
for each language, the counts are corrected for the filter's false positives, and the
language with the largest count is the text's.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pvsignals.llm.word_pieces import in_portions

UNKNOWN = "und"
SIZES = (2, 3, 4)
SLOTS = 1 << 20
HASHES = 2
#: Documents of each language that are learnt from, and n-grams that are kept of each.
SAMPLE_DOCUMENTS, KEPT_GRAMS = 1000, 20_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class LanguageFilter(NamedTuple):
    """``slots`` holds the masks, a row of slots for every 64 languages; ``false_rate`` the share of unknown n-grams a language seems to know."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the lower-case letter, or a blank for all else."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def gram_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the hashes of all texts and where each text's begin.

    Texts are taken with a blank before and after; n-grams without a letter hash to 0.
    """
    joined = "".join(f" {text} " for text in texts)
    chars = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")].astype(np.uint64)
    starts = np.cumsum([0, *(len(text) + 2 for text in texts)])
    hashed, letters = chars.copy(), chars != 32
    some = letters.copy()
    for size in range(2, max(SIZES) + 1):
        hashed = hashed[:-1] * FACTOR + chars[size - 1:]
        some = some[:-1] | letters[size - 1:]
        if size in SIZES:
            mixed = (hashed ^ (hashed >> np.uint64(29))) * FACTOR
            mixed[~some] = 0
            for start in starts[1:-1]:
                mixed[max(start - size + 1, 0):start] = 0
            yield mixed, starts[:-1]


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    bits = SLOTS.bit_length() - 1
    return [(hashes >> np.uint64(64 - bits * (k + 1))).astype(np.int64) & (SLOTS - 1) for k in range(HASHES)]


def learn_languages(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, grams: int = KEPT_GRAMS) -> LanguageFilter:
    """Fill the filter from labelled rows (doc_id, text, lang).

    At most ``documents`` ids of each language are learnt from, the first by a hash of
    their id, and the ``grams`` n-grams that most of them hold are kept.  Rows without a
    text or language are left out.  Common languages come first, so they win ties.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    found = (known.groupBy("lang").agg(F.count("*").alias("count"), F.approx_count_distinct("doc_id").alias("ids"))
             .orderBy(F.desc("count"), "lang").collect())
    languages = [row["lang"] for row in found]
    if not languages:
        return LanguageFilter([], np.zeros((1, SLOTS), np.uint8), np.zeros(0))
    # the ids are chosen without their texts; only hashes low enough for twice the wanted
    # number are ranked, so that a common language doesn't meet in one task
    hashed = F.xxhash64(F.col("doc_id").cast("string"))
    share = F.create_map(*(F.lit(value) for row in found for value in (row["lang"], 2.0 * documents / max(row["ids"], 1))))
    low = known.select("lang", "doc_id").where(hashed / 2.0**64 + 0.5 <= share[F.col("lang")]).distinct()
    chosen = (low.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(hashed, "doc_id")))
              .where(F.col("place") <= documents).select("lang", "doc_id"))
    sample = known.join(F.broadcast(chosen), ["lang", "doc_id"]).select("lang", "text")

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                distinct = np.unique(np.concatenate([hashes for hashes, _ in gram_hashes([text.as_py()])]))
                found = distinct[distinct != 0].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found)], ["lang", "gram"])

    counted = sample.mapInArrow(grams_of, "lang string, gram long").groupBy("lang", "gram").count()
    best = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    kept = (counted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= grams)
            .groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect())
    grams_by_language = {row["lang"]: np.array(row["grams"], np.int64).view(np.uint64) for row in kept}
    languages = [lang for lang in languages if lang in grams_by_language]
    slots = np.zeros((-(-len(languages) // 64) or 1, SLOTS), np.uint64 if len(languages) > 8 else np.uint8)
    filled = []
    for number, lang in enumerate(languages):
        word, bit = divmod(number, 64)
        for places in _slots(grams_by_language[lang]):
            slots[word, places] |= slots.dtype.type(1 << bit)
        filled.append(np.count_nonzero(slots[word] & slots.dtype.type(1 << bit)) / SLOTS)
    return LanguageFilter(languages, slots, np.array(filled) ** HASHES)


def judge(texts: list[str], learnt: LanguageFilter) -> list[tuple[str, float]]:
    """Language and score of each text; the score is the share of its n-grams that the language knows."""
    counts, totals = np.zeros((len(learnt.languages), len(texts))), np.zeros(len(texts))
    for hashes, starts in gram_hashes(texts):
        if not len(hashes):
            continue
        first, *others = _slots(hashes)
        masks = learnt.slots[:, first]
        for places in others:
            masks &= learnt.slots[:, places]
        real = hashes != 0
        masks[:, ~real] = 0
        starts = np.minimum(starts, len(hashes) - 1)
        totals += np.add.reduceat(real, starts, dtype=np.int64)
        for number in range(len(counts)):
            word, bit = divmod(number, 64)
            counts[number] += np.add.reduceat(masks[word] >> masks.dtype.type(bit) & masks.dtype.type(1), starts, dtype=np.int64)
    if not len(counts):
        return [(UNKNOWN, 0.0)] * len(texts)
    rate = learnt.false_rate[:, None]
    shares = np.clip((counts - rate * totals) / (1 - rate) / np.maximum(totals, 1), 0, 1)
    best = shares.argmax(0)
    return [(learnt.languages[k], float(share)) if total else (UNKNOWN, 0.0)
            for k, share, total in zip(best, shares.max(0), totals)]


def identify_languages(docs: DataFrame, learnt: LanguageFilter) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    nothing was learnt.  Columns of these two names are replaced; all others stay, and so
    do repeated rows.  Each row is judged by itself, so there is no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learnt)
    others = [name for name in docs.columns if name not in ("lang_pred", "score")]
    packed = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.struct(*others).alias("row"))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for texts in in_portions(text.as_py() for text in batch.column(0))
                     for row in judge(texts, shared.value)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, zip(*found))], ["row", "lang_pred", "score"])

    schema = packed.select("row").schema.add("lang_pred", "string").add("score", "double")
    return packed.mapInArrow(identify, schema).select("row.*", "lang_pred", "score")


def keep_identified(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose text is in a language that its labelled rows teach.

    Texts without a letter go, and so do those most of whose n-grams no language knows.
    Without any labelled row nothing can be judged and all rows stay.
    """
    learnt = learn_languages(docs)
    if not learnt.languages:
        return docs
    shared, place = docs.sparkSession.sparkContext.broadcast(learnt), docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lang != UNKNOWN and score >= least_score
                     for texts in in_portions(text.as_py() or "" for text in batch.column(place)) for lang, score in judge(texts, shared.value)]
            yield batch.filter(pa.array(found, pa.bool_()))

    # each text goes to Python once and only kept rows come back
    return docs.mapInArrow(kept, docs.schema)


def held_out() -> Column:
    """Whether a document is kept from learning: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every text of ``documents``, learnt from the four fifths that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    learnt = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), learnt).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
