"""Turn raw documents into packed training sequences.

Stages run in order; each is written as Parquet before the next one reads it,
so a lost executor or a restart costs one stage at most. All stages but the
last return documents with the columns they came with.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession

from custmart.config import fresh_folder
from custmart.llm import decontamination, minhash, packing, quality, toxicity
from custmart.llm.documents import THRESHOLD, table
from custmart.llm.labelled import filtered


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines read like good text; all of them, with a warning, if the labels do not show what good text is."""
    model = quality.fit(docs, table(spark, folder, "labels"))
    if not model.tells_apart:
        warnings.warn("no documents labelled good and bad to learn from: all documents are kept")
        return docs
    return filtered(docs, lambda data, offsets: model(data, offsets) >= THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that insult nobody; all of them, with a warning, if the labels do not show what an insult is."""
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    if not model.tells_apart:
        warnings.warn("no documents labelled toxic and not toxic to learn from: all documents are kept")
        return docs
    return filtered(docs, lambda data, offsets: model(data, offsets) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class that shares 80 % of its five-word shingles."""
    return minhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a test item."""
    return decontamination.without_leaks(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, in pieces placed in sequences of 2048."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
