"""Bitmaps of fixed size that rule most rows out before a join moves them.

A row whose bit is not set is certainly not among the members; the others may
be, which the join that follows decides. So a bitmap that fills up on a very
large corpus saves less, but never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 16 MB, whatever the corpus.
BITS = 1 << 27
# Bitmaps for tasks grow with their members up to 128 MB.
MOST_BITS = 1 << 30
# Spark's bitmap functions deal bits out to bitmaps of this many.
_EACH = 1 << 15


def marks(members: DataFrame, number: Column, size: int | None = None) -> DataFrame:
    """(bucket, bits): at most ``size / 32768`` rows of 4 KB with a bit set for each ``number`` (a 64-bit hash)."""
    place = F.pmod(number, F.lit(size or BITS)) + 1
    return members.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))


def split(df: DataFrame, number: Column, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``number`` may be in the table of ``marks``, and those whose number is certainly not."""
    place = F.pmod(number, F.lit(BITS)) + 1
    at = F.bitmap_bit_position(place)
    table = members.select(F.col("bucket").alias("__bucket"), F.col("bits").alias("__bits"))
    joined = df.withColumn("__place", at).join(F.broadcast(table), F.bitmap_bucket_number(place) == F.col("__bucket"), "left")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(F.col("__place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (F.col("__place") % 8).cast("int")) == 1, F.lit(False))
    return joined.filter(is_set).select(*df.columns), joined.filter(~is_set).select(*df.columns)


def as_array(members: DataFrame, column: str, count: int) -> np.ndarray:
    """A bitmap of the ``count`` numbers in ``column``, for tasks that look numbers up with ``may_hold``.

    It has eight bits or more for each, within ``MOST_BITS``.
    """
    size = min(max(_EACH, 1 << (8 * count).bit_length()), MOST_BITS)
    out = np.zeros(size // 8, np.uint8)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(size // 8, np.uint8)
        for batch in batches:
            place = np.sort(batch.column(0).to_numpy() & (size - 1))
            byte = place >> 3
            first = np.flatnonzero(np.diff(byte, prepend=-1))
            if len(first):
                own[byte[first]] |= np.bitwise_or.reduceat(np.left_shift(1, place & 7).astype(np.uint8), first)
        blocks = own.reshape(-1, _EACH // 8)
        used = np.flatnonzero(blocks.any(axis=1))
        for some in np.split(used, range(256, len(used), 256)):
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([blocks[i].tobytes() for i in some], pa.binary())],
                                             ["bucket", "bits"])

    marked = members.select(column).filter(F.col(column).isNotNull()).mapInArrow(mark, "bucket long, bits binary")
    for row in marked.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits")).collect():
        at = row.bucket * _EACH // 8
        out[at:at + _EACH // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def of_numbers(numbers: np.ndarray) -> np.ndarray:
    """A bitmap of numbers that are in memory, for ``may_hold``."""
    bits = np.zeros(max(_EACH, 1 << (8 * len(numbers)).bit_length()), bool)
    bits[numbers & (len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little")


def may_hold(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each number's bit is set."""
    place = numbers.astype(np.int64, copy=False) & (8 * len(bits) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
