"""The whole corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from pvsignals.llm.packing import read_vocabulary


def test_stages_follow_each_other(spark, tmp_path):
    """Noise goes, one copy stays, addresses are masked, and the rest is packed once."""
    draw = random.Random(4)
    words = "the river with stone and that this from have near long road".split()
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(120)]
    texts[7] = f"{texts[7]} write to jo.{7}@mail.example.com"
    rows = [(k, text, "en", "made up", len(text)) for k, text in enumerate(texts)]
    rows += [(500, texts[3], "en", "copy", 1), (501, "12 34 -- 56", None, "noise", 1), (502, None, None, "null", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in packed} == set(range(120))
    names = {number: piece for piece, number in read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).items()}
    pieces = {}
    for row in sorted(packed, key=lambda row: row["start"]):
        pieces.setdefault(row["doc_id"], []).extend(row["ids"])
    told = {doc: b"".join(names[number] for number in ids[:-1]).decode() for doc, ids in pieces.items()}
    assert told[3] == texts[3] and told[7].endswith("write to <EMAIL>") and "@" not in told[7]
