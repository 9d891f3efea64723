"""Token counts of whole texts, without keeping any token."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from custmart.llm import buffers
from custmart.llm.encoding import PieceEncoder


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of each row of ``docs`` (doc_id, text).

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read once by the caller's
    process. Counts have no begin or end tokens; strings of special tokens
    inside a text count as that token. Null and empty texts count 0. Rows are
    encoded in batches of about equal bytes; long texts are cut before words.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = PieceEncoder(definition, len)
        for batch in batches:
            for rows, _, offsets in buffers.text_slices(batch):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(list(map(sum, lengths(texts))), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
