"""Clean, de-duplicate and pack a document table for language-model training.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), where the
folder holds the stored tables, and works on all documents that the step before
it kept.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm import packing, repeats, simhash, toxicity
from forkline.llm.jobs import vocabulary_file
from forkline.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity grammar rejects; null and empty texts stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_toxicity(docs, toxicity.learn_grammar(docs, labels), score_col="_toxicity")
    return scored.where(F.col("_toxicity") < 0.3).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group: that with the smallest id, if any has one."""
    return simhash.first_of_each_group(docs)


def _with_own_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``_own_id``: the id, or a hash of the text above all usual ids
    where the id is missing or belongs to several documents."""
    stored = f"{run_dir(spark, 'corpus_pipeline')}/shared_ids"
    docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(
        F.col("doc_id").alias("_shared_id")
    ).write.parquet(stored)
    # Read back, the usually very short list has a known size and is sent to the texts.
    marked = docs.join(spark.read.parquet(stored), F.col("doc_id") == F.col("_shared_id"), "left")
    hashed = F.xxhash64("text").bitwiseAND(2**62 - 1).bitwiseOR(F.lit(2**62))
    own = F.when(F.col("doc_id").isNull() | F.col("_shared_id").isNotNull(), hashed).otherwise(F.col("doc_id"))
    return marked.withColumn("_own_id", own).drop("_shared_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents left empty go.

    Characters cut in half at the edge of a passage go as well.  Documents without an
    id of their own come after all others.
    """
    cut = repeats.remove_repeats(_with_own_ids(spark, docs), id_col="_own_id")
    text = F.coalesce(repeats.readable(F.when(F.size("spans") > 0, F.col("kept"))), "text")
    changed = cut.withColumns({"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)})
    return changed.where((F.size("spans") == 0) | (F.length(F.trim("text")) > 0)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining texts into sequences of 2048 tokens; a null text is just its end mark."""
    return packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each is stored before the next reads it."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
