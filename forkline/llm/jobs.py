"""Ready-to-run corpus jobs: each takes (spark, folder of Parquet tables).

A job binds one operator of this package to a stored table with production
parameters and returns one row per document, page, vector query or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm import (
    imatch, language_model, lexical_search, license_scan, nearest, packing, repeats, sentence_pieces, simhash, token_counts,
    toxicity, url_filter,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _bucket(buckets: int):
    """Stable fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def vocabulary_file(name: str) -> str:
    """A file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 2048 tokens, with checksums."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_bucket(4) != 2)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.learn_grammar(docs, labels))
    return scored.select(
        "doc_id", (_bucket(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return url_filter.filter_urls(_table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once repeated 100-byte strings are removed."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, beside those of an edited text and of the next."""
    return imatch.edited_fingerprints(_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document, learned from nine tenths of them."""
    return language_model.score_documents(_table(spark, folder, "documents"), _bucket(10) == 0)


def encoded_words(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    return sentence_pieces.encode_documents(_table(spark, folder, "documents"), vocabulary_file("piece_bpe_32k.model"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with every benchmark item, ranked."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
