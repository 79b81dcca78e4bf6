"""Jobs over a folder of tables, one per operator of this subpackage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    decontaminate, embedding_dedup, language_model, licenses, main_text, minhash_dedup, packing, quality, secrets, shards, url_trust,
)
from tessera.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of near copies and whether it is the one to keep."""
    found = minhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a checksum of the fixed kinds, all spans."""
    return secrets.scan_digest(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url, by rule or by the trust of its host."""
    return url_trust.judge_urls(read_table(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return shards.shard_documents(read_table(spark, data_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality and the verdict on it."""
    documents = read_table(spark, data_dir, "documents")
    parts = quality.fit(documents, read_table(spark, data_dir, "labels"))
    return quality.score(documents, parts).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark text, with the stretch of words they share."""
    return decontaminate.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens in sequences of at most 1024, one row per piece."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of links, its group and whether it is the one to keep."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from the documents that are not held out."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names and how far they restrict its reuse."""
    return licenses.find_licences(read_table(spark, data_dir, "documents"))
