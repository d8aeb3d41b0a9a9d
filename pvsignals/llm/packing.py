"""Packing of tokenised documents into training sequences of several context sizes.

Documents are cut into full windows of the longest context.  What is left of each goes to
the shortest context that holds it.  Each context's windows are seeded by its own rests;
their gaps are filled from shorter ones, the longest that fits first, and a rest is cut
only where nothing fits.  So windows are full but for the last one of a task, and since a
full window of a shorter context needs no padding, short documents stay with few others.

Sequences of one context are dealt to steps of equal token count in turns, by falling
attention cost, so that no step holds all the costly ones.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

CONTEXTS = (128, 256, 512, 1024)
STEP_TOKENS = 16_384
#: Rests that wait in a task before windows are made of them.
WAITING = 4096
#: Pieces that leave a task in one batch, of which there are copies on both sides of the worker.
BATCH_PIECES = 256
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COLUMNS = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "offset long, context long, step_id long")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Byte tokens and ids of a byte-level vocabulary file of the tokenizers library.

    The file writes each byte as a printable character: itself where it has one, else the
    next character from 256 on.  Special tokens are left out, so their strings in a text
    are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"] for token in described["added_tokens"]}
    return {bytes(byte_of[char] for char in token): number
            for token, number in described["model"]["vocab"].items() if token not in special}


class _Rests:
    """Rests of documents by length; a bit for each length says whether any waits."""

    def __init__(self, longest: int):
        self.of_length: list[list[tuple]] = [[] for _ in range(longest + 1)]
        self.lengths, self.count = 0, 0

    def add(self, rest: tuple) -> None:
        length = len(rest[2])
        self.of_length[length].append(rest)
        self.lengths |= 1 << length
        self.count += 1

    def _take(self, length: int) -> tuple:
        rest = self.of_length[length].pop()
        if not self.of_length[length]:
            self.lengths &= ~(1 << length)
        self.count -= 1
        return rest

    def longest(self, over: int, most: int) -> tuple | None:
        """The longest rest of more than ``over`` and at most ``most`` tokens."""
        length = (self.lengths & ((1 << most + 1) - 1)).bit_length() - 1
        return self._take(length) if length > over else None

    def shortest(self, over: int) -> tuple | None:
        """The shortest rest of more than ``over`` tokens."""
        above = self.lengths >> over + 1
        return self._take(over + (above & -above).bit_length()) if above else None


class _Packer:
    """Makes the sequences of one task; pieces are (doc_id, start, ids, doc_tokens)."""

    def __init__(self, contexts: tuple[int, ...], step_tokens: int, first_id: int):
        self.contexts, self.step_tokens = sorted(contexts), step_tokens
        self.rests = _Rests(self.contexts[-1])
        self.next_sequence = self.next_step = first_id
        self.made: list[tuple[int, list[tuple]]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        window = self.contexts[-1]
        whole = len(ids) - len(ids) % window
        for start in range(0, whole, window):
            self.made.append((window, [(doc_id, start, ids[start:start + window], len(ids))]))
        if whole < len(ids):
            self.rests.add((doc_id, whole, ids[whole:].copy(), len(ids)))

    def _fill(self, window: list[tuple], gap: int) -> int:
        """Add rests until the gap is closed or none is left; returns what is open."""
        while gap:
            rest = self.rests.longest(0, gap)
            if rest is None:
                rest = self.rests.shortest(gap)
                if rest is None:
                    break
                doc_id, start, ids, total = rest
                self.rests.add((doc_id, start + gap, ids[gap:], total))
                rest = (doc_id, start, ids[:gap], total)
            window.append(rest)
            gap -= len(rest[2])
        return gap

    def make_windows(self, last: bool) -> None:
        """Turn waiting rests into full windows; the last call leaves nothing behind."""
        for shorter, context in reversed(list(zip([0, *self.contexts], self.contexts))):
            while seed := self.rests.longest(shorter, context):
                window = [seed]
                if self._fill(window, context - len(seed[2])) and not last:
                    for rest in window:
                        self.rests.add(rest)
                    return
                self.made.append((context, window))

    def rows(self) -> Iterator[tuple]:
        """Rows of the sequences made since the last call, dealt to steps."""
        for context in self.contexts:
            windows = [pieces for size, pieces in self.made if size == context]
            windows.sort(key=lambda pieces: -sum(len(piece[2]) ** 2 for piece in pieces))
            steps = -(-len(windows) * context // self.step_tokens)
            for k, pieces in enumerate(windows):
                turn, place = divmod(k, steps)
                step, offset = self.next_step + (place if turn % 2 == 0 else steps - 1 - place), 0
                for doc_id, start, ids, total in pieces:
                    yield (doc_id, start, len(ids), zlib.crc32(ids), total, self.next_sequence, offset, context, step, ids)
                    offset += len(ids)
                self.next_sequence += 1
            self.next_step += steps
        self.made = []


def _batches(rows: Iterator[tuple], names: list[str], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows of :meth:`_Packer.rows` in small batches; the ids are left out if ``names`` doesn't have them."""
    while columns := list(zip(*islice(rows, BATCH_PIECES))):
        # a batch may have null ids only, from which their type can't be told
        arrays = [pa.array(columns[0], id_type), *map(pa.array, columns[1:-1])]
        if "ids" in names:
            arrays.append(pa.array(columns[-1], pa.list_(pa.int32())))
        yield pa.RecordBatch.from_arrays(arrays, names)


def pack_documents(docs: DataFrame, vocabulary: dict[bytes, int], contexts: tuple[int, ...] = CONTEXTS,
                   end_id: int = 0, step_tokens: int = STEP_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences.

    One row per piece of a document: its place in the document (``start``, ``length``),
    the checksum of its ids as little-endian unsigned 32-bit numbers, the document's number
    of tokens, its place in a sequence (``sequence_id``, ``offset``), the sequence's context
    size and training step, and with ``with_ids`` the ids themselves.  Each document ends
    with ``end_id``.  At most one sequence of a task is not full.

    A null text is empty and gives one piece that holds only ``end_id``; so does each of
    several rows with the same id.  An empty table gives an empty result.  Columns other
    than the two are not read.  Every task packs what it reads, so there is no shuffle and
    no group that a frequent source or long document could make large.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {COLUMNS}" + ", ids array<int>" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        packer = _Packer(contexts, step_tokens, TaskContext.get().partitionId() << 33)
        id_type = pa.null()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py(), disallowed_special=())
                packer.add(doc_id, np.append(ids, np.uint32(end_id)).astype("<u4", copy=False))
                if packer.rests.count >= WAITING or len(packer.made) >= WAITING:
                    packer.make_windows(last=False)
                    yield from _batches(packer.rows(), names, id_type)
        packer.make_windows(last=True)
        yield from _batches(packer.rows(), names, id_type)

    return source.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every text of ``documents`` in sequences of at most 1024 tokens."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary)
