"""Repeated passages against brute force on small made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pvsignals.llm import phrases, repeated_passages

SCHEMA = "doc_id long, text string, trigger long, runs string"


def brute_force(rows, length):
    """Spans and rest of each document, every string looked up in a plain dictionary."""
    texts = [(2**63 if doc is None else doc, doc, (text or "").encode()) for doc, text, *_ in rows]
    first = {}
    for place, _, text in texts:
        for k in range(len(text) - length + 1):
            first[text[k:k + length]] = min(first.get(text[k:k + length], place), place)
    found = []
    for place, doc, text in texts:
        covered = [False] * len(text)
        for k in range(len(text) - length + 1):
            if first[text[k:k + length]] < place:
                covered[k:k + length] = [True] * length
        edges = [k for k in range(len(text) + 1) if (k > 0 and covered[k - 1]) != (k < len(text) and covered[k])]
        found.append((doc, list(zip(edges[::2], edges[1::2])), bytes(byte for byte, gone in zip(text, covered) if not gone)))
    return found


def outcome(documents, length):
    rows = repeated_passages.repeated_passages(documents, length).collect()
    return [(row["doc_id"], [tuple(span) for span in row["repeated"]], bytes(row["kept"])) for row in rows]


def made_up_rows():
    draw = random.Random(4)
    words = ["ab", "c", "dé", "fgh ", "i j", "日"]
    passages = ["".join(draw.choices(words, k=k)) for k in (12, 30, 60)]
    texts = ["".join(draw.choice(passages) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randint(0, 40))) for _ in range(60)]
    texts += [texts[0], texts[0], "a" * 300, "a" * 299 + "b", None, "", passages[2]]
    rows = [(k, text, 1, "x") for k, text in enumerate(texts)]
    return [*rows, rows[3], (5, "other text under one id " + passages[2], 2, None), (None, passages[2], None, None), (None, passages[2], None, None)]


@pytest.mark.parametrize("common", [repeated_passages.COMMON, 2])
def test_equal_to_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    rows = made_up_rows()
    draw = random.Random(1)
    draw.shuffle(rows)
    found = outcome(spark.createDataFrame(rows, SCHEMA).repartition(5), 50)
    assert sorted(found, key=repr) == sorted(brute_force(rows, 50), key=repr)


def test_no_documents(spark):
    assert outcome(spark.createDataFrame([], SCHEMA), 50) == []


def test_phrases_depend_on_each_text_alone(monkeypatch):
    """Also those of texts that are longer than a portion."""
    monkeypatch.setattr(phrases, "PORTION", 200)
    draw = np.random.default_rng(2)
    texts = [draw.integers(97, 101, size, np.uint8) for size in (900, 10, 0, 333, 50, 49)]
    together = phrases.phrases_of(np.concatenate(texts), np.cumsum([0, *map(len, texts)]), 50)
    alone = [phrases.phrases_of(text, np.array([0, len(text)]), 50) for text in texts]
    for name in ("first", "count", "trigger", "identity"):
        assert getattr(together, name).tolist() == [value for part in alone for value in getattr(part, name).tolist()]
    assert [int(together.count[together.text == k].sum()) for k in range(6)] == [851, 0, 0, 284, 1, 0]
