"""Turns raw documents into packed training sequences.

Each stage works on all that the one before kept. All but the last return the columns of the
``documents`` table; the last returns the pieces of documents that make up the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from taxrecon.llm import language, minhash, packing, quality, secrets
from taxrecon.llm.frames import read, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    return language.keep_identified(docs, language.train(docs, "doc_id", "text", "lang"), "text")


def judge_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score as poor text, by a model of the labelled ones."""
    model = quality.train(docs, "doc_id", "text", read(spark, sf_dir, "labels"), "quality")
    return quality.keep_good(docs, model, "text")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return minhash.keep_first(docs, "doc_id", "text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blanks out the credentials that look live; every document stays."""
    return secrets.redact(docs, "doc_id", "text", "source", "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents' tokens into sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, "doc_id", "text", tokenizer, with_ids=True, cached_words=100_000)


STAGES = [
    ("language", identify_language),
    ("quality", judge_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents under ``sf_dir``; stages are stored one by one."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
