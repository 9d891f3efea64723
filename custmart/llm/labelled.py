"""Labelled samples to fit classifiers on, and classifiers applied to whole tables."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custmart.llm import buffers
from custmart.llm.storage import stored

# Most labelled documents a classifier is fitted on.
SAMPLE = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    limit: int = SAMPLE) -> DataFrame:
    """(doc_id, text, label 0/1) of up to ``limit`` labelled documents outside the held-out fold.

    Documents are taken in the order of a hash of their id. A document labelled
    more than once counts as 1 if any label is 1; rows without id or label are left out.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~fold(folds, held_out))
              .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # At most ``limit`` rows of two numbers, so every executor can hold them.
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")


def fold(folds: int, held_out: int):
    """Whether a row's doc_id falls into the held-out fold; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def scored(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], threshold: float) -> DataFrame:
    """(doc_id, score, predicted) of each row; predicted is 1 from ``threshold`` on. Null texts score as empty ones do."""
    def run(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        p = score(data, offsets)
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                                          ["doc_id", "score", "predicted"])

    return buffers.map_slices(docs.select("doc_id", "text"), run, "doc_id long, score double, predicted int")


def filtered(docs: DataFrame, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text ``keep`` answers with true, with all their columns and without a shuffle.

    ``keep`` sees null texts as empty ones; kept rows come back as they were.
    """
    return buffers.map_slices(docs, lambda rows, data, offsets: rows.filter(pa.array(keep(data, offsets))), docs.schema)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
