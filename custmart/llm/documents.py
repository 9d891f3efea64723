"""Queries that apply each operator to a folder's ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custmart.llm import (
    alignment,
    decontamination,
    licences,
    minhash,
    neighbours,
    packing,
    quality,
    resampling,
    sharding,
    suffix_tree,
    token_counts,
    toxicity,
)
from custmart.llm.labelled import fold, scored
from custmart.llm.storage import stored

# Scores from here on predict label 1.
THRESHOLD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85 % of their three-word shingles; one of each class is kept."""
    return minhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    return scored(docs, model, THRESHOLD).withColumn("held_out", fold(4, 2))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs, table(spark, folder, "labels"))
    return scored(docs, model, THRESHOLD).withColumn("held_out", fold(5, 0))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, and whether it exceeds a context of 2048 tokens."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return token_counts.token_counts(table(spark, folder, "documents"), path).withColumn(
        "over_limit", F.col("n_tokens") > 2048)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens, which are stored with their ids."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return packing.summarised(stored(packing.pack(table(spark, folder, "documents"), path), "packed"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return licences.licence_statements(table(spark, folder, "documents"))


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A uniformly random order of all documents in 16 shards of equal row counts.

    The shards are stored with whole documents; sizes and text checksums are those of the stored rows.
    """
    text = F.coalesce("text", F.lit(""))
    sharded = stored(sharding.shuffled_into_shards(table(spark, folder, "documents")), "shards")
    return sharded.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items found in documents, exactly or with a few edits."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, learnt from four fifths of them."""
    return suffix_tree.score_texts(table(spark, folder, "documents"), fold(5, 1))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter of the documents that importance resampling draws to read like the benchmark's items."""
    return resampling.resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.token_alignment(
        table(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
