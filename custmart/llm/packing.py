"""Pack documents into training sequences of near-equal length.

Whole windows of a long document stand alone. What is left of each document is
gathered into blocks of about ``BLOCK_WINDOWS`` windows, and each block is
divided by multiway Karmarkar-Karp differencing: the two partial partitions
with the largest imbalance are merged with opposing imbalances until one is
left. When the fullest window exceeds the capacity, the block is divided again
into one window more. A thirty-second of a block's text is cut into short
pieces first; they even out the windows, so that hardly any padding is needed.

Blocks form while a partition streams by: nothing is shuffled, memory is
bounded by a block, and a lost task is simply run again.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from custmart.llm import buffers
from custmart.llm.encoding import byte_level_encoder

BLOCK_WINDOWS = 512
FILLER_SHARE = 32
# Lengths of the short pieces, in turn.
FILLER_LENGTHS = (96, 48, 24, 12, 6, 3, 2, 1)


def divide(lengths: list[int], windows: int) -> np.ndarray:
    """The window of each item under multiway differencing."""
    partial = []
    for i, n in enumerate(lengths):
        sums = np.zeros(windows, np.int64)
        sums[0] = n
        partial.append((-n, i, sums))
    heapq.heapify(partial)
    merges = []
    while len(partial) > 1:
        _, a, left = heapq.heappop(partial)
        _, b, right = heapq.heappop(partial)
        sums = left + right[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        merges.append((a, b, order))
        heapq.heappush(partial, (-int(sums[0]), len(lengths) + len(merges) - 1, sums))
    # Walk back: where each slot of a merged partition went, its parts' slots went too.
    place = {len(lengths) + len(merges) - 1: np.arange(windows)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        at = np.empty(windows, np.int64)
        at[order] = place.pop(len(lengths) + k)
        place[a], place[b] = at, at[::-1]
    return np.array([place[i][0] for i in range(len(lengths))], np.int64)


def fill(lengths: list[int], capacity: int) -> np.ndarray:
    """The window of each item, with no window above ``capacity``; items are at most that long."""
    windows = -(-sum(lengths) // capacity)
    while True:
        at = divide(lengths, windows)
        if np.bincount(at, weights=lengths).max() <= capacity:
            return at
        windows += 1


class _Packer:
    """Turns one partition's documents into pieces with a sequence and an offset."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.rest: list[tuple] = []
        self.size = 0
        self.out: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n = len(ids) // 4
        whole = n - n % self.capacity
        for start in range(0, whole, self.capacity):
            self.out.append((doc_id, start, self.capacity, ids[4 * start:4 * (start + self.capacity)], n, self.sequence, 0))
            self.sequence += 1
        if whole < n:
            self.rest.append((doc_id, whole, n - whole, ids[4 * whole:], n))
            self.size += n - whole
        if self.size >= BLOCK_WINDOWS * self.capacity:
            self.close_block()

    def close_block(self) -> None:
        filler, items = self.size // FILLER_SHARE, []
        for doc_id, start, length, ids, n in self.rest:
            at = turn = 0
            while at < length:
                step = length - at
                if filler > 0:
                    step = min(step, FILLER_LENGTHS[turn % len(FILLER_LENGTHS)])
                    filler, turn = filler - step, turn + 1
                items.append((doc_id, start + at, step, ids[4 * at:4 * (at + step)], n))
                at += step
        if items:
            windows = fill([x[2] for x in items], self.capacity)
            ends = np.zeros(windows.max() + 1, np.int64)
            for item, w in zip(items, windows.tolist()):
                self.out.append((*item, self.sequence + w, int(ends[w])))
                ends[w] += item[2]
            self.sequence += len(ends)
        self.rest, self.size = [], 0

    def taken(self) -> pa.RecordBatch:
        out, self.out = self.out, []
        columns = list(zip(*out)) or [()] * 7
        ids = columns[3]
        columns[3] = [crc32(x) for x in ids]
        arrays = [pa.array(c, pa.int64()) for c in columns]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        arrays.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4")))
        return pa.RecordBatch.from_arrays(arrays, [*COLUMNS, "ids"])


COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``capacity`` tokens.

    A document's tokens are those of ``tokenizer_file`` (a byte-level BPE in a
    ``tokenizers`` JSON file) followed by ``end_id``, so null and empty texts have one. Returns one
    row per piece: doc_id, start (tokens of the document before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset (tokens before it in the sequence) and the ids. Every token is in exactly one piece;
    repeated rows are packed each time; other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(definition)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for rows, _, _ in buffers.text_slices(batch):
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                    packer.add(doc_id, np.append(encode(text or ""), end_id).astype("<u4").tobytes())
                yield packer.taken()
        packer.close_block()
        yield packer.taken()

    schema = ", ".join(f"{c} long" for c in COLUMNS) + ", ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def summarised(pieces: DataFrame) -> DataFrame:
    """Packed pieces without their ids, with ``ids_crc32`` computed anew from the ids that the rows hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat = ids.flatten().to_numpy().astype("<i4", copy=False)
            ends = np.cumsum([0, *ids.value_lengths().to_pylist()])
            sums = pa.array([crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([sums if c == "ids_crc32" else batch.column(c) for c in COLUMNS], list(COLUMNS))

    return pieces.mapInArrow(run, ", ".join(f"{c} long" for c in COLUMNS))
