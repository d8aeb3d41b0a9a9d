"""Splitting of texts into the pieces that a byte-pair vocabulary encodes separately.

The split pattern is the one of the rank files::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It is stated here for the standard ``re`` module, with the character classes written out.
No piece holds a blank followed by a visible character other than at its start, so the
blank-separated words of a text can be encoded, and remembered, one at a time.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterable
from functools import lru_cache

#: Unicode's White_Space characters.
SPACE = r"\t-\r \x85\xa0  -     　"
#: The planes beyond the first, tried apart from it: large classes within it are fast.
BEYOND = r"\U00010000-\U0010ffff"


def _ranges(kind: str, start: int, stop: int) -> str:
    """Characters of one major Unicode category as the inside of a character class."""
    found: list[list[int]] = []
    for code in range(start, stop):
        if unicodedata.category(chr(code))[0] == kind:
            if found and found[-1][1] == code - 1:
                found[-1][1] = code
            else:
                found.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in found)


@lru_cache(maxsize=2)
def split_pattern(ascii_only: bool = False) -> re.Pattern[str]:
    """The split pattern, compiled once in a process; a shorter equal one for ASCII texts."""
    if ascii_only:
        return re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                          r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
    first, last = 0x10000, sys.maxunicode + 1
    letter, number = _ranges("L", 0, first), _ranges("N", 0, first)
    far_letter, far_number = _ranges("L", first, last), _ranges("N", first, last)
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d"
        rf"| ?(?:[{letter}]+|(?=[{BEYOND}])[{far_letter}]+)+"
        rf"| ?(?:[{number}]+|(?=[{BEYOND}])[{far_number}]+)+"
        rf"| ?(?:[^{SPACE}{letter}{number}{BEYOND}]+|(?=[{BEYOND}])[^\0-￿{far_letter}{far_number}]+)+"
        rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )


def split_text(text: str) -> list[str]:
    """Pieces of a text in order; together they are the text."""
    return split_pattern(text.isascii()).findall(text)


class TextEncoder:
    """Encodes texts word by word and remembers about ``capacity`` words and pieces.

    ``encode_pieces`` maps sorted distinct pieces, as UTF-8 bytes, to their packed ids
    (little-endian unsigned 32-bit).
    """

    def __init__(self, encode_pieces: Callable[[list[bytes]], Iterable[bytes]], capacity: int = 200_000):
        self.encode_pieces, self.capacity = encode_pieces, capacity
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text.

        A run of blanks can be one piece, so a text that holds one is split as a whole.
        """
        for memory in (self.words, self.pieces):
            if len(memory) > self.capacity:
                memory.clear()
        rest = [[text] if "  " in text else text.split(" ") for text in texts]
        heads = [split_text(words.pop(0)) for words in rest]
        new = {word: [" " + word] if word.isalpha() else split_text(" " + word)
               for word in set().union(*rest).difference(self.words)}
        wanted = sorted({piece for pieces in (*new.values(), *heads) for piece in pieces}.difference(self.pieces))
        self.pieces.update(zip(wanted, self.encode_pieces([piece.encode("utf-8", "replace") for piece in wanted])))
        piece_ids, word_ids = self.pieces.__getitem__, self.words.__getitem__
        self.words.update((word, b"".join(map(piece_ids, pieces))) for word, pieces in new.items())
        return [b"".join([*map(piece_ids, head), *map(word_ids, words)]) for head, words in zip(heads, rest)]


def in_portions(texts: Iterable[str], characters: int = 200_000) -> Iterable[list[str]]:
    """Lists of whole texts of about so many characters together."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size >= characters:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion
