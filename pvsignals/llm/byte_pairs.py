"""Byte-level byte-pair encoding by dynamic programming over prefixes.

The merge order of a vocabulary gives every byte string exactly one encoding, and a
sequence of tokens is that encoding when each two neighbours are the encoding of their
own bytes.  So every prefix of a piece has exactly one valid last token.  A table of
those tokens encodes the piece, can be carried on when bytes are appended, and stays
valid up to the first changed byte when the piece is edited.
"""

from __future__ import annotations

import base64
import os
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pvsignals.llm.word_pieces import TextEncoder, in_portions, split_pattern

PAIR_MEMORY = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes single pieces with the ranks of a vocabulary that holds all 256 bytes.

    Ranks must be in merge order: a token ranks after the two parts that make it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._fits: defaultdict[int, dict[int, bool]] = defaultdict(dict)
        self._pairs = 0
        self._whole: dict[int, bool] = {}
        self._edge: dict[int, tuple[list, list]] = {}

    def merge(self, data: bytes, below: float = float("inf")) -> list[int]:
        """Encoding by definition: join the neighbours of lowest rank, leftmost first.

        Only merges of a rank under ``below`` are made.
        """
        ranks, parts = self.ranks, [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best, at = below, -1
            for i in range(len(parts) - 1):
                rank = ranks.get(parts[i] + parts[i + 1])
                if rank is not None and rank < best:
                    best, at = rank, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [ranks[part] for part in parts]

    def _halves(self, token: bytes) -> list[bytes]:
        """The parts whose merge makes a token."""
        return [self.token[rank] for rank in self.merge(token, self.ranks[token])]

    def _edges(self, rank: int) -> tuple[list[tuple[bytes, float]], list[tuple[bytes, float]]]:
        """What stands at the left and right end of a token while its bytes are merged.

        Each entry is a part and the rank of the merge that takes it up.
        """
        known = self._edge.get(rank)
        if known is None:
            sides = []
            for side in (0, -1):
                part, until, side_parts = self.token[rank], float("inf"), []
                while True:
                    side_parts.append((part, until))
                    if len(part) == 1:
                        break
                    until = self.ranks[part]
                    part = self._halves(part)[side]
                sides.append(side_parts)
            known = self._edge[rank] = (sides[0], sides[1])
        return known

    def _reachable(self, rank: int) -> bool:
        """Whether merging a token's bytes gives the token back."""
        known = self._whole.get(rank)
        if known is None:
            known = self._whole[rank] = self.merge(self.token[rank]) == [rank]
        return known

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their joint bytes are merged.

        They don't if some part at the end of the left one and some part at the start of
        the right one meet before either is taken up; of equal merges the leftmost is first.
        """
        if self._pairs >= PAIR_MEMORY:
            self._fits.clear()
            self._pairs = 0
        self._pairs += 1
        apart = self._reachable(right)
        if apart:
            for a, a_until in self._edges(left)[1]:
                for b, b_until in self._edges(right)[0]:
                    met = self.ranks.get(a + b)
                    if met is not None and met < a_until and met <= b_until:
                        apart = False
        self._fits[left][right] = apart
        return apart

    def extend(self, last: list[int], data: bytes) -> list[int]:
        """Carry the table on to all of ``data``.

        ``last[i]`` is the last token of the encoding of ``data[:i + 1]``; the entries
        given must belong to these bytes.  The list is extended in place and returned.
        """
        rank_of, fits, longest = self.ranks.get, self._fits, self.longest
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                rank = rank_of(data[start:end])
                if rank is None:
                    continue
                if start == 0:
                    if self._reachable(rank):
                        break
                    continue
                before = last[start - 1]
                known = fits[before].get(rank)
                if known or known is None and self._neighbours(before, rank):
                    break
            last.append(rank)
        return last

    def edit(self, last: list[int], old: bytes, new: bytes) -> list[int]:
        """Table of ``new`` from that of ``old``; only what follows the first change is redone."""
        same = 0
        for a, b in zip(old, new):
            if a != b:
                break
            same += 1
        return self.extend(last[:same], new)

    def read_back(self, last: list[int]) -> list[int]:
        """Token ids of the encoding that a table describes."""
        ids, end = [], len(last)
        while end:
            rank = last[end - 1]
            ids.append(rank)
            end -= len(self.token[rank])
        return ids[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece; a piece that is itself a token keeps that token."""
        rank = self.ranks.get(data)
        return [rank] if rank is not None else self.read_back(self.extend([], data))

    def pack_pieces(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Packed ids of pieces; in sorted order each goes on from the table of the one before."""
        before, last = b"", []
        for piece in pieces:
            rank = self.ranks.get(piece)
            if rank is None:
                last = self.edit(last, before, piece)
                before, ids = piece, self.read_back(last)
            else:
                ids = [rank]
            yield struct.pack(f"<{len(ids)}I", *ids)


class TextEncoding:
    """The encoding of one text that can grow or change without being redone.

    ``pieces`` holds (piece, table) pairs.  A piece depends on the text up to two
    characters past its end and three past its start, so the pieces well before a change
    stay, and splitting goes on only until it meets an old boundary after the change.
    """

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text, self.pieces = encoder, "", []
        self.replace(0, 0, text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of ``text[start:end]``."""
        text = self.text[:start] + new + self.text[end:]
        kept, at = 0, 0
        for piece, _ in self.pieces:
            if at + max(len(piece) + 2, 3) > start:
                break
            at += len(piece)
            kept += 1
        shift, old_ends, position = len(text) - len(self.text), {}, at
        for k, (piece, _) in enumerate(self.pieces[kept:], kept):
            if position >= end:
                old_ends[position + shift] = k
            position += len(piece)
        redone, old = [], self.pieces[kept:]
        while at < len(text) and at not in old_ends:
            piece = split_pattern().match(text, at)[0]
            data, table = piece.encode("utf-8", "replace"), []
            if old:
                before = old[0][0].encode("utf-8", "replace")
                table, old = self.encoder.edit(old[0][1], before, data), old[1:]
            else:
                self.encoder.extend(table, data)
            redone.append((piece, table))
            at += len(piece)
        rest = self.pieces[old_ends[at]:] if at in old_ends else []
        self.pieces, self.text = self.pieces[:kept] + redone + rest, text

    def ids(self) -> list[int]:
        encoder, out = self.encoder, []
        for piece, table in self.pieces:
            whole = encoder.ranks.get(piece.encode("utf-8", "replace"))
            out += encoder.read_back(table) if whole is None else [whole]
        return out


class Decoder:
    """Bytes of token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], summarise: Callable[[list[int], Decoder], dict],
                     schema: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and return its id with what ``summarise`` makes of the token ids.

    ``summarise(ids, decoder)`` gives a dict of the columns that ``schema`` declares, for
    example ``{"ids": ids}`` with ``"ids array<int>"``.  It runs in the pass that encodes,
    so token ids only leave Python if they are asked for.  A null text counts as empty;
    repeated rows stay repeated; an empty table gives an empty result; other columns of
    ``docs`` are not read.  There is no shuffle: each task needs its own texts and the
    vocabulary, which is broadcast and has a fixed size.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = f"{id_column} {docs.schema[id_column].dataType.simpleString()}, {schema}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(PrefixEncoder(vocabulary.value).pack_pieces)
        decoder = Decoder(vocabulary.value)
        for batch in batches:
            rows = [summarise(np.frombuffer(packed, "<u4").tolist(), decoder)
                    for texts in in_portions(text.as_py() for text in batch.column(1))
                    for packed in encoder.encode(texts)]
            if rows:
                columns = {name: pa.array([row[name] for row in rows]) for name in rows[0]}
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], [id_column, *columns])

    return source.mapInArrow(encode, schema)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded bytes of each document.

    ``ids_sha256`` is taken over the decimal ids joined by commas.
    """
    numerals = [str(rank) for rank in range(max(ranks.values()) + 1)]

    def digests(ids: list[int], decoder: Decoder) -> dict:
        listed = ",".join(map(numerals.__getitem__, ids))
        return {"n_tokens": len(ids), "ids_sha256": sha256(listed.encode()).hexdigest(),
                "decoded_sha256": sha256(decoder.decode(ids)).hexdigest()}

    return encode_documents(docs, ranks, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token digests of every text of ``documents`` under the many-language vocabulary."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return token_digests(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
