"""Personal data in texts: strict written forms, and a trained tagger for what comes close.

Email addresses, IP addresses, card numbers and phone numbers that keep their rules are
always reported.  A character tagger learns from them how such data look and adds places
that break a rule, such as a mistyped card number.  All four kinds need a digit or an at
sign, so only windows with one are tagged; the others can't hold a span.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pvsignals.llm.span_tagger import SpanTagger, char_codes
from pvsignals.llm.spans import Span, apart_from, digest, in_order, listed
from pvsignals.llm.vectors import has_low_hash
from pvsignals.llm.word_pieces import in_portions

KINDS = ("email", "ip", "card", "phone")
#: Kinds of the spans that only the tagger finds.
LIKE = tuple(f"{kind}_like" for kind in KINDS)
WINDOW, STEP = 96, 48
#: Documents and windows that the tagger learns from at most.
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS = 3000, 6000

SIGN = re.compile("[0-9@]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from their at signs so that long words cost no more than short ones."""
    free = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            free = match.end()
            yield Span("email", start, free)


def strict_spans(text: str) -> list[Span]:
    """Places that keep the rules of their kind, leftmost and without overlap within a kind."""
    if not SIGN.search(text):
        return []
    found = list(_emails(text))
    found += [Span("ip", *match.span()) for match in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.groups())]
    for match in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
            found.append(Span("phone", *match.span()))
    return in_order(found, KINDS)


def _window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at sign."""
    starts: set[int] = set()
    for match in SIGN.finditer(text):
        last = match.start() // STEP * STEP
        starts.update(range(max(0, last - WINDOW + STEP), last + 1, STEP))
    return sorted(starts)


def _padded(codes: np.ndarray, start: int) -> np.ndarray:
    part = codes[start:start + WINDOW]
    return np.pad(part, (0, WINDOW - len(part)), constant_values=ord("\n"))


def train_tagger(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, windows: int = SAMPLE_WINDOWS,
                 steps: int = 250) -> SpanTagger | None:
    """Learn from the strict spans in windows of a bounded sample of documents.

    The sample holds the first ``documents`` by a hash of their id among those with a digit
    or an at sign.  Without any span there is nothing to learn and no tagger.
    """
    signed, order = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]")), F.xxhash64(F.col("doc_id").cast("string"))
    # only twice as many texts as wanted are sent to be ordered
    sample = signed.where(has_low_hash(order, 2 * documents, signed.count())).orderBy(order, F.xxhash64("text")).limit(documents)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                text = text.as_py()
                codes, tags = char_codes(text), np.zeros(len(text), np.int64)
                for kind, start, end in strict_spans(text):
                    if not tags[start:end].any():
                        tags[start:end] = 2 * KINDS.index(kind) + 2
                        tags[start] -= 1
                for start in _window_starts(text):
                    cut = tags[start:start + WINDOW].copy()
                    if cut[0] and cut[0] % 2 == 0:
                        cut[:np.argmax(np.append(cut, 0) != cut[0])] = 0
                    rows.append((_padded(codes, start).tolist(), np.pad(cut, (0, WINDOW - len(cut))).tolist()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["codes", "tags"])

    labelled = (sample.select("text").mapInArrow(label, "codes array<long>, tags array<long>")
                .orderBy(F.xxhash64("codes")).limit(windows).collect())
    codes, tags = (np.array([row[k] for row in labelled]).T for k in (0, 1))
    if not tags.any():
        return None
    tagger = SpanTagger(len(KINDS))
    tagger.fit(codes, tags, steps)
    return tagger


def _believable(text: str, span: Span) -> bool:
    """Whether a tagged place holds what its kind can't be without."""
    found = text[span.start:span.end]
    if span.kind == "email_like":
        return "@" in found[1:-1]
    return len(re.findall("[0-9]", found)) >= (4 if span.kind == "ip_like" else 8)


def tagged_spans(tagger: SpanTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger sees in each text.

    Scores of overlapping windows are averaged and each run of windows is then decoded as
    one sequence, so a span across a window's edge is found once and whole.
    """
    found: list[list[Span]] = [[] for _ in texts]
    windows, regions = [], []
    for k, text in enumerate(texts):
        if starts := _window_starts(text):
            codes = char_codes(text)
            for start in starts:
                if regions and regions[-1][0] == k and start < regions[-1][2]:
                    regions[-1][2] = start + WINDOW
                else:
                    regions.append([k, start, start + WINDOW, len(windows)])
                windows.append(_padded(codes, start))
    if not windows:
        return found
    scores = np.concatenate([tagger.scores(np.array(windows[at:at + 1024]).T) for at in range(0, len(windows), 1024)], 1)
    alike = defaultdict(list)
    for k, start, end, first in regions:
        joined, weight = np.zeros((end - start, tagger.tags)), np.zeros((end - start, 1))
        for i in range((end - start - WINDOW) // STEP + 1):
            joined[i * STEP:i * STEP + WINDOW] += scores[:, first + i]
            weight[i * STEP:i * STEP + WINDOW] += 1
        alike[end - start].append((k, start, joined / weight))
    for same in alike.values():
        tags = tagger.decode(np.stack([scores for _, _, scores in same], 1))
        for (k, start, _), row in zip(same, tags.T):
            for at in np.flatnonzero(row % 2 == 1):
                end = at + 1
                while end < len(row) and row[end] == row[at] + 1:
                    end += 1
                if start + end <= len(texts[k]):
                    found[k].append(Span(LIKE[row[at] // 2], int(start + at), int(start + end)))
    return found


def all_spans(texts: list[str], tagger: SpanTagger | None) -> Iterator[tuple[list[Span], list[Span]]]:
    """Strict spans of each text, and these together with the tagger's further ones."""
    seen = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
    for text, tagged in zip(texts, seen):
        strict = strict_spans(text)
        more = apart_from((span for span in tagged if _believable(text, span)), strict)
        yield strict, in_order(strict + more, KINDS + LIKE)


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """Personal data of every document (doc_id, text): counts of the strict kinds and all spans.

    ``base_sha256`` is the digest of the strict spans, ``spans`` lists them together with the
    tagger's.  Without a ``tagger`` one is trained on ``docs``.  A null or empty text has no
    spans; repeated rows stay repeated; an empty table gives an empty result; other columns
    are not read.  Each row is judged by itself, so there is no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train_tagger(docs))
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*(sum(span.kind == kind for span in strict) for kind in KINDS), digest(strict), listed(spans))
                    for texts in in_portions(text.as_py() for text in batch.column(1))
                    for strict, spans in all_spans(texts, shared.value)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                                 ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return source.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_email long, "
                                   "n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """The same rows and columns with each found place replaced by its kind, as ``<EMAIL>``.

    Null texts stay null.  ``n_chars``, if there, is set to the new length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train_tagger(docs))

    def masked(text: str, spans: list[Span]) -> str:
        parts, free = [], 0
        for kind, start, end in spans:
            if start >= free:
                parts += [text[free:start], f"<{kind.removesuffix('_like').upper()}>"]
            free = max(free, end)
        return "".join(parts) + text[free:]

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [masked(text, spans)
                     for part in in_portions(text.as_py() or "" for text in batch.column(0))
                     for text, (_, spans) in zip(part, all_spans(part, shared.value))]
            missing = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), mask=missing), batch.column(1)], ["text", "row"])

    others = [name for name in docs.columns if name != "text"]
    packed = docs.select("text", F.struct(*others).alias("row"))
    done = packed.mapInArrow(mask, packed.schema)
    columns = {name: F.col("text") if name == "text" else F.col("row").getField(name) for name in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return done.select(*(column.alias(name) for name, column in columns.items()))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every text of ``documents``."""
    return find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
