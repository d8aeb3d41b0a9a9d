"""Content-defined phrases of byte texts, for finding strings that texts share.

A rolling hash is taken of every run of ``TRIGGER`` bytes.  The least one inside a string of
``length`` bytes is the string's trigger; neighbouring strings with the same trigger form a
phrase.  So each string of a text lies in exactly one phrase, neighbouring phrases overlap by
``length - 1`` bytes, and equal strings have equal triggers wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

TRIGGER = 20
#: String starts that are hashed at a time; longer texts are cut at multiples of it.
PORTION = 1 << 20
_VALUES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D


class Phrases(NamedTuple):
    """Phrases of some texts in order, as arrays of one length."""

    text: np.ndarray      #: place of the text among those given
    first: np.ndarray     #: where the phrase's first string starts in its text
    count: np.ndarray     #: strings of the phrase
    trigger: np.ndarray   #: hash that all strings of the phrase share
    identity: np.ndarray  #: hash of the phrase's strings


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits, equal for equal ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length the hashes of all strings of so many bytes, in order."""
    powers, size = {1: _VALUES[data]}, 1
    while 2 * size <= max(lengths):
        part = powers[size]
        powers[2 * size] = part[:-size] * np.uint64(pow(_BASE, size, 2**64)) + part[size:]
        size *= 2
    found = []
    for length in lengths:
        places, done, joined = len(data) - length + 1, 0, np.zeros(len(data) - length + 1, np.uint64)
        for size in sorted(powers, reverse=True):
            if length & size:
                joined = joined * np.uint64(pow(_BASE, size, 2**64)) + powers[size][done:done + places]
                done += size
        found.append(mixed(joined))
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def _portions(offsets: np.ndarray, length: int) -> Iterator[list[tuple[int, int, int]]]:
    """Pieces (text, start, end) of texts, cut and put together to about ``PORTION`` bytes."""
    pieces, size = [], 0
    for text, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for start in range(begin, end - length + 1, PORTION):
            piece = (text, start, min(start + PORTION + length - 1, end))
            if size + piece[2] - start > PORTION and pieces:
                yield pieces
                pieces, size = [], 0
            pieces.append(piece)
            size += piece[2] - start
    if pieces:
        yield pieces


def phrases_of(data: np.ndarray, offsets: np.ndarray, length: int) -> Phrases:
    """Phrases of the texts ``data[offsets[k]:offsets[k + 1]]``; shorter texts have none.

    They depend on each text alone, not on its neighbours.
    """
    found = []
    for pieces in _portions(offsets, length):
        joined = np.concatenate([data[start:end] for _, start, end in pieces])
        sizes = np.array([end - start for _, start, end in pieces])
        triggers, strings = rolling_hashes(joined, TRIGGER, length)
        triggers = _least(triggers, length - TRIGGER + 1)
        ends = np.cumsum(sizes)
        piece = np.repeat(np.arange(len(pieces)), sizes)[:len(strings)]
        starts = np.flatnonzero(np.arange(len(strings)) + length <= ends[piece])
        new = np.ones(len(starts), bool)
        new[1:] = (triggers[starts[1:]] != triggers[starts[:-1]]) | (piece[starts[1:]] != piece[starts[:-1]])
        first = np.flatnonzero(new)
        count = np.diff(first, append=len(starts))
        place = np.arange(len(starts)) - np.repeat(first, count)
        identity = mixed(np.add.reduceat(strings[starts] * (2 * place + 1).astype(np.uint64), first))
        begin = starts[first]
        texts, origins = np.array([(text, start - offsets[text]) for text, start, _ in pieces]).T
        where = piece[begin]
        found.append(Phrases(texts[where], begin - (ends - sizes)[where] + origins[where], count, triggers[begin], identity))
    if not found:
        none = np.empty(0, np.int64)
        return Phrases(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    return Phrases(*map(np.concatenate, zip(*found)))
