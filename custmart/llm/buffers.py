"""Texts as flat byte arrays, so that words are found and hashed without a Python object per word.

A batch of texts is its UTF-8 bytes in one array plus the offset at which each
text starts. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
BYTES_AT_ONCE = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# A word is any run of bytes but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.multiply.accumulate(np.full(4096, _STEP, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``limit`` text bytes: rows, bytes, offsets."""
    texts = pc.fill_null(batch.column(column), "")
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at), data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


class Words(NamedTuple):
    """Word hashes, the byte at which each word starts, and the first word of each text (with an end)."""

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SPACED) -> Words:
    """Find and hash the words of every text; A-Z count as a-z."""
    is_word = inside[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    at = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[at] = is_word[at]
    starts = np.flatnonzero(begins)
    return Words(hashes(data, is_word, starts), starts, np.searchsorted(starts, offsets))


def _power(place: np.ndarray) -> np.ndarray:
    """The factor of the byte at each place of its word."""
    if not len(place) or (longest := int(place.max())) < len(_powers):
        return _powers[place]
    blocks = np.multiply.accumulate(np.append(np.uint64(1), np.full(longest // len(_powers), _powers[-1])))
    return _powers[place % len(_powers)] * blocks[place // len(_powers)]


def hashes(data: np.ndarray, is_word: np.ndarray, starts: np.ndarray, length: int | None = None) -> np.ndarray:
    """Hash of each word, or of its first ``length`` bytes. Memory does not depend on how long words are."""
    out = np.zeros(len(starts), dtype=np.uint64)
    table = np.where(np.ones(256, bool), _BYTE[LOWER], 0)
    for lo in range(int(starts[0]) if len(starts) else len(data), len(data), BYTES_AT_ONCE):
        hi = min(lo + BYTES_AT_ONCE, len(data))
        first, last = np.searchsorted(starts, [lo + 1, hi])
        own = np.maximum(starts[first - 1:last], lo)  # the first word may have begun earlier
        place = np.arange(lo, hi) - np.repeat(starts[first - 1:last], np.diff(np.append(own, hi)))
        values = table[data[lo:hi]] * _power(place)
        values[~is_word[lo:hi]] = 0
        if length:
            values[place >= length] = 0
        out[first - 1:last] += np.add.reduceat(values, own - lo)
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """The text of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 for a text without any."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def map_slices(df: DataFrame, fn: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
               schema: str, column: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``fn`` to the texts of ``df``, a bounded run of rows at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column, limit):
                yield fn(*part)

    return df.mapInArrow(run, schema)
