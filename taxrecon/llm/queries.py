"""The text and vector jobs with their production settings, over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.llm import (
    language, minhash, neighbours, packing, pieces, quality, secrets, shards, token_files, vectors, warc,
)
from taxrecon.llm.frames import fold, read

SHARD_BYTES = 64 << 20


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, read back from the written shards of at most 64 MB of text."""
    path, column, _ = shards.write_shards(read(spark, base_dir, "documents"), "doc_id", "text", SHARD_BYTES)
    schema = f"doc_id long, n_chars long, {column} string"
    return spark.read.schema(schema).parquet(path).select("doc_id", "n_chars", column)


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of those always reported, and all spans.

    A source owns its documents, and each document is a repository of its own.
    """
    found = secrets.scan(read(spark, base_dir, "documents"), "text", "source", "doc_id", ["doc_id"])
    always = F.filter("spans", lambda s: s["kind"].isin(*secrets.KINDS))
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in secrets.KINDS],
        F.sha2(_span_list(always).cast("binary"), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of embeddings with one label and a cosine of 0.98 or more."""
    return vectors.link(read(spark, base_dir, "embeddings"), "vec_id", "embedding", "label", 0.98)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents outside fold 0 of 5."""
    docs = read(spark, base_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = read(spark, base_dir, "labels")
    model = quality.train(docs.where("NOT held_out"), "doc_id", "text", labels, "quality")
    return quality.score_quality(docs, model, "text", ["doc_id", "held_out"])


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, among all."""
    is_query = F.col("vec_id") % 100 == 0
    return neighbours.search(read(spark, base_dir, "embeddings"), "vec_id", "embedding", is_query)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document with a tenth of the merges dropped."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(read(spark, base_dir, "documents"), "doc_id", "text", model)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents outside fold 1 of 3."""
    docs = read(spark, base_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    model = language.train(docs.where("NOT held_out"), "doc_id", "text", "lang")
    return language.identify(docs, model, "text", ["doc_id", "held_out"])


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read(spark, base_dir, "documents"), "doc_id", "text", tokenizer)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from the archives written of all pages."""
    path = warc.write_archives(read(spark, base_dir, "pages"), "page_id", "url", "html")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.read_archives(spark, path).select(*columns)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of equal documents and groups of near-duplicate ones."""
    return minhash.near_duplicates(read(spark, base_dir, "documents"), "doc_id", "text")


def tokenised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token ids, as read back from the token files written of all documents."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = token_files.write_tokens(read(spark, base_dir, "documents"), "doc_id", "text", tokenizer)
    found = token_files.read_tokens(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
