"""Corpus jobs of (spark, root): read the tables under ``root`` and return the job's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (collocations, decontamination, exact_dedup, language, near_dedup, packing, personal_data,
                        quality_rules, sharding, shingle_join, token_counts, web_archive)


#: Time of capture of pages that don't state any.
CAPTURED_AT = "2026-01-01 00:00:00"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies (up to white space), and of which document."""
    return exact_dedup.mark_copies(_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats ten-word windows of the benchmark."""
    return decontamination.report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes that keep equal texts together."""
    placed = sharding.assign_shards(_table(spark, root, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def personal_data_found(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document, disguised ones included."""
    return personal_data.find_personal_data(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))


def subword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and subword tokens of every document, and which exceed 4,096 tokens."""
    return token_counts.count_tokens(_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    found = near_dedup.group_near_copies(_table(spark, root, "documents"), size=4, threshold=0.8)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def shingle_links(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sharing most of their five-word shingles."""
    return shingle_join.link_documents(_table(spark, root, "documents"), size=5, threshold=0.8)


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, root, "documents"))


def _held_out() -> Column:
    """A fixed quarter of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", _held_out().alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality, learned from three quarters of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text", _held_out().alias("held_out"))
    scored = quality_rules.score_quality(docs, _table(spark, root, "labels"), ~F.col("held_out"), "held_out")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def capture_histories(spark: SparkSession, root: str) -> DataFrame:
    """Pages stored as web archives, and what reading them back gives, ordered by URL and page id.

    The pages carry no time of capture, so all of them state the same one.
    """
    pages = _table(spark, root, "pages").select("page_id", "url", "html", F.lit(CAPTURED_AT).cast("timestamp").alias("captured_at"))
    return web_archive.archive_pages(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
