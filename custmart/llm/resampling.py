"""Choose documents that read like a target, by importance resampling over hashed n-grams.

Words and pairs of neighbouring words are counted in ``BUCKETS`` hash buckets,
once over all documents and once over all target texts. A bucket's gain is the
log ratio of its shares in the two. A document's weight is its features' mean
gain, and weight plus Gumbel noise ranks documents as if they were drawn one
by one, without replacement, in proportion to their weights.

Words come from Arrow's string functions and are coded as dictionary indices;
neighbouring indices make pairs, so only distinct pairs are ever hashed. Only
``BUCKETS`` sums reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custmart.llm import buffers
from custmart.llm.storage import stored
from custmart.operators import assign_positions

BUCKETS = 10_000
# All ASCII but digits and letters lies between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Gains, weights and scores are whole thousandths.
SCALE = 1000


class Features(NamedTuple):
    """Buckets of all words and of all pairs, and the first of each text (with an end)."""

    words: np.ndarray
    first_word: np.ndarray
    pairs: np.ndarray
    first_pair: np.ndarray


def features(texts: pa.Array) -> Features:
    """The words of each text, with A-Z as a-z, and the pairs of consecutive ones."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    coded, text = pc.dictionary_encode(words.filter(real)), text.filter(real).to_numpy()
    kinds, ids = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy().astype(np.int64)
    sums = [crc32(word) for word in kinds]

    joined = text[1:] == text[:-1]
    pairs = pc.dictionary_encode(pa.array((ids[:-1] * len(kinds) + ids[1:])[joined]))
    before, after = np.divmod(pairs.dictionary.to_numpy(), max(len(kinds), 1))
    spaced = [crc32(b" ", s) for s in sums]
    pair_sums = [crc32(kinds[b], spaced[a]) for a, b in zip(before.tolist(), after.tolist())]

    def buckets(sums: list[int], indices: pa.Array) -> np.ndarray:
        return pa.array(np.array(sums, np.int64) % BUCKETS).take(indices).to_numpy()

    rows = np.arange(len(texts) + 1)
    return Features(buckets(sums, coded.indices), np.searchsorted(text, rows),
                    buckets(pair_sums, pairs.indices), np.searchsorted(text[1:][joined], rows))


def bucket_counts(df: DataFrame) -> np.ndarray:
    """How many features of all texts of ``df`` fall in each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for rows, _, _ in buffers.text_slices(batch):
                found = features(rows.column("text"))
                counts += np.bincount(found.words, minlength=BUCKETS) + np.bincount(found.pairs, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in df.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds: the log ratio of its smoothed shares, in thousandths."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(SCALE * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Rank the documents that importance resampling draws to resemble ``target`` (column text).

    Returns per row of ``docs`` (doc_id, text): doc_id, n_features, weight,
    score and rank, which is null for rows that are not drawn. Of the rows with
    ``least_words`` words, ``percent`` hundredths are drawn; equal scores go by
    doc_id. The noise depends on ``seed`` and doc_id only. Null and empty texts
    have no features and weight 0; rows without doc_id share one noise value and
    come last among equals. Repeated rows are rows of their own; other columns
    are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        found = features(rows.column("text"))
        n_words = np.diff(found.first_word)
        n = n_words + np.diff(found.first_pair)
        total = sum(buffers.sums(gains[x], first) for x, first in (found[:2], found[2:]))
        weight = np.floor_divide(total.astype(np.int64), np.maximum(n, 1))
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), *map(pa.array, (n_words, n, weight))], ["doc_id", "n_words", "n_features", "weight"])

    weighed = buffers.map_slices(docs.select("doc_id", "text"), weigh, "doc_id long, n_words long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-SCALE * F.log(-F.log((drawn.cast("double") + 0.5) / 2**32)))
    weighed = stored(weighed.withColumn("score", F.col("weight") + noise), "weighed")
    long_enough = F.col("n_words") >= least_words
    size = weighed.filter(long_enough).count() * percent // 100
    placed = assign_positions(weighed, [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()], name="rank")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= size, F.col("rank")).alias("rank"))
