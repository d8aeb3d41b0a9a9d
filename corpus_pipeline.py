"""From raw documents to packed training sequences.

Texts in no known language go, one text of each group of near copies stays, personal data
are masked and what is left is tokenised and packed.  Every stage takes the table that the
stage before it has kept and, but for the last, returns the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pvsignals.llm.languages import keep_identified
from pvsignals.llm.near_texts import near_text_groups, one_of_each_group
from pvsignals.llm.packing import pack_documents, read_vocabulary
from pvsignals.llm.personal_data import mask_personal_data
from pvsignals.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return keep_identified(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs, near_text_groups(docs))


def masked_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with personal data replaced by their kind."""
    return mask_personal_data(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(docs, vocabulary, with_ids=True)


STAGES = [
    ("known_languages", known_languages),
    ("distinct_texts", distinct_texts),
    ("masked_texts", masked_texts),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written and read by the next stage."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
