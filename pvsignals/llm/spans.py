"""Found places of a text and how jobs list them."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import accumulate
from typing import NamedTuple


class Span(NamedTuple):
    """Code points ``start`` up to, not including, ``end`` of a text."""

    kind: str
    start: int
    end: int


def in_order(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Spans by start, then by the place of their kind in ``kinds``."""
    return sorted(spans, key=lambda span: (span.start, kinds.index(span.kind), span.end))


def listed(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    return sha256(listed(spans).encode()).hexdigest()


def apart_from(spans: Iterable[Span], others: Sequence[Span]) -> list[Span]:
    """The spans that overlap none of ``others``, which are in order of their starts."""
    starts, ends = [span.start for span in others], [0, *accumulate((span.end for span in others), max)]
    return [span for span in spans if ends[bisect_left(starts, span.end)] <= span.start]


def overlaps(span: Span, others: Iterable[Span]) -> bool:
    return any(span.start < other.end and other.start < span.end for other in others)
