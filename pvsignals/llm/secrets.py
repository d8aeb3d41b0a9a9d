"""Secrets in texts: written forms, and encoded keys and tokens confirmed by their structure.

Three written forms are always reported: a value assigned to a telling name, an access key
id and a long hex string.  Runs of base64 or hex are reported as well if what they decode
to is built like a secret: a key whose nested lengths fill it exactly, or a signed token
whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pvsignals.llm.spans import Span, digest, in_order, listed, overlaps

WRITTEN = ("assign", "access", "hex")
CONFIRMED = ("key", "signed_token")
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_.-])([A-Za-z0-9_-]{16,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")
#: A line break, real or written as in JSON, and the indent after it.
BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
#: Lines of one encoding may be broken, as in key files.  The n of a written break isn't part of a run.
ENCODED = re.compile(rf"(?<![A-Za-z0-9+/_-])(?:(?<=\\)n)?([A-Za-z0-9+/_-]{{40,}}(?:{BREAK}[A-Za-z0-9+/]+)*={{0,2}})")
SEQUENCE, INTEGER, OCTETS, BITS, CONTEXT = 0x30, 0x02, 0x04, 0x03, 0xA0
OPEN_KEY = b"openssh-key-v1\0"


def written_secrets(text: str) -> list[Span]:
    """Spans of the three written forms, leftmost and without overlap within a form."""
    found, small = [], text.lower()
    if any(name in small for name in NAMES):
        found += [Span("assign", *match.span()) for match in ASSIGN.finditer(text) if len(match[1]) >= 6]
    if "AKIA" in text:
        found += [Span("access", *match.span()) for match in ACCESS.finditer(text) if len(match[0]) >= 20]
    found += [Span("hex", *match.span()) for match in HEX.finditer(text)]
    return in_order(found, WRITTEN)


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the tagged element at ``at``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > end:
            return None
        size, at = int.from_bytes(data[at:at + width], "big"), at + width
    return (tag, at, at + size) if at + size <= end else None


def _elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill ``data[at:end]`` exactly, or nothing if they don't."""
    found = []
    while at < end:
        element = _element(data, at, end)
        if element is None:
            return None
        found.append(element)
        at = element[2]
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key in one of the usual encodings.

    That is one sequence that fills the bytes, holds a small version number first and then
    either the eight numbers of an RSA key or, after an optional algorithm, a key in octets;
    or the open format with its length-prefixed names.
    """
    if data.startswith(OPEN_KEY):
        at = len(OPEN_KEY)
        for _ in range(3):
            size = int.from_bytes(data[at:at + 4], "big")
            at += 4 + size
        return at + 4 <= len(data)
    outer = _element(data, 0, len(data))
    if outer is None or outer[0] != SEQUENCE or outer[2] != len(data):
        return False
    inner = _elements(data, outer[1], outer[2])
    if not inner or len(inner) < 3 and [x[0] for x in inner[1:]] != [OCTETS] or inner[0][0] != INTEGER:
        return False
    if inner[0][2] - inner[0][1] != 1 or data[inner[0][1]] > 2:
        return False
    tags = [tag for tag, _, _ in inner[1:]]
    if len(tags) >= 8 and all(tag == INTEGER for tag in tags[:8]):
        return True
    if tags[0] == SEQUENCE and _elements(data, *inner[1][1:]) is None:
        return False
    octets = tags[1:2] if tags[0] == SEQUENCE else tags[:1]
    return octets == [OCTETS] and all(tag in (OCTETS, BITS) or tag >= CONTEXT for tag in tags[tags.index(OCTETS):])


def _decode(run: str) -> bytes:
    """Bytes of a base64 run in either alphabet; none if it can't be decoded."""
    run = re.sub(f"{BREAK}|=", "", run).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except binascii.Error:
        return b""


def _open_size(run: str) -> int:
    """Bytes of the key in the open format that a base64 run starts with; 0 if it has none."""
    if not run.startswith("b3BlbnNzaC1rZXktdjEA"):
        return 0
    letters = re.sub(f"{BREAK}|=", "", run)
    # one letter over is no byte
    data, at = _decode(letters[:len(letters) - (len(letters) % 4 == 1)]), len(OPEN_KEY)
    # three names, the number of keys, and the public and the private part
    for skipped in (0, 0, 0, 4, 0):
        at += skipped
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at if at <= len(data) else 0


def _sized_run(run: str) -> str:
    """A base64 run up to the line in which the key that it starts with ends.

    Lines of plain words may follow a key and look like more of it.
    """
    outer = _element(_decode(run[:12]), 0, len(run))
    size = outer[2] if outer and outer[0] == SEQUENCE else _open_size(run)
    if size:
        letters, start = -(-size * 4 // 3), 0
        for end, after in [*(line.span() for line in re.finditer(BREAK, run)), (len(run), len(run))]:
            letters -= len(run[start:end].rstrip("="))
            if letters <= 0:
                return run[:end]
            start = after
    return run


def is_signed_token(header: str, payload: str) -> bool:
    """Whether two encoded parts are the header and the claims of a signed token."""
    try:
        parts = [json.loads(_decode(part)) for part in (header, payload)]
    except (ValueError, RecursionError):
        return False
    return all(isinstance(part, dict) for part in parts) and isinstance(parts[0].get("alg"), str)


def confirmed_secrets(text: str) -> list[Span]:
    """Encoded keys and signed tokens whose structure holds."""
    found = [Span("signed_token", *match.span()) for match in SIGNED.finditer(text)
             if is_signed_token(match[1], match[2])]
    for match in ENCODED.finditer(text):
        run = re.split(BREAK, match[1], maxsplit=1)[0]
        plain = len(run) % 2 == 0 and re.fullmatch("[0-9a-fA-F]+", run)
        if not plain:
            run = _sized_run(match[1])
        span = Span("key", match.start(1), match.start(1) + len(run))
        if is_private_key(bytes.fromhex(run) if plain else _decode(run)) and not overlaps(span, found):
            found.append(span)
    return in_order(found, CONFIRMED)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document (doc_id, text): counts of the written forms and all spans.

    ``base_sha256`` is the digest of the written forms' spans, ``spans`` lists them together
    with the confirmed ones.  A null or empty text has none; repeated rows stay repeated; an
    empty table gives an empty result; other columns are not read.  Each row is judged by
    itself, so there is no shuffle.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py()
                written = written_secrets(text)
                spans = in_order(written + confirmed_secrets(text), WRITTEN + CONFIRMED)
                rows.append((*(sum(span.kind == kind for span in written) for kind in WRITTEN),
                             digest(written), listed(spans)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                                 ["doc_id", *(f"n_{kind}" for kind in WRITTEN), "base_sha256", "spans"])

    return source.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, "
                                   "n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every text of ``documents``."""
    return find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
