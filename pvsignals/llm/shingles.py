"""Sets of word shingles as 64-bit hashes, computed for many texts at a time."""

from __future__ import annotations

import numpy as np

#: Lower-cases A-Z and maps white space (blank, tab to carriage return) to 0.
BYTES = np.arange(256, dtype=np.uint8)
BYTES[65:91] += 32
BYTES[[32, *range(9, 14)]] = 0
STEP = np.uint64(0x9E3779B97F4A7C15)
#: A number for each byte, and the multiplier of the word hash with its inverse.
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 2**64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    powers = np.ones(count, np.uint64)
    done = 1
    while done < count:
        take = min(done, count - done)
        powers[done:done + take] = powers[:take] * np.uint64(pow(base, done, 2**64))
        done += take
    return powers


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word; words are runs without white space."""
    raw = BYTES[np.frombuffer(data, np.uint8)]
    edges = np.diff((raw != 0).astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw))[starts] + (ends - starts).astype(np.uint64)), starts


def shingle_sets(texts: list[str], words: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles.

    A text with fewer words has its whole sequence as the one shingle; one without words
    has none.
    """
    encoded = [text.encode("utf-8", "replace") for text in texts]
    hashes, starts = word_hashes(b" ".join(encoded))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(data) + 1 for data in encoded)]))
    joined = hashes.copy()
    for k in range(1, min(words, len(hashes))):
        joined[:len(hashes) - k] = joined[:len(hashes) - k] * STEP + hashes[k:]
    joined = _mix(joined)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            found = np.sort(joined[first:last - words + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif last > first:
            whole = np.uint64(last - first)
            for word in hashes[first:last]:
                whole = np.uint64((int(whole) * int(STEP) + int(word)) % 2**64)
            sets.append(_mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
