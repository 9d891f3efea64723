"""Align the tokens of two tokenizers in the same texts and find each token's usual partner.

A text is cut wherever tokens of both sides end at the same byte, and the two
tokens that end there are linked. How often each pair is linked in the whole
corpus is counted as an external sort would do it:

1. A run is a few megabytes of text. Its distinct pairs and their counts are
   sorted by the second side's id, dealt into radix partitions and stored with
   zstd; its documents keep the positions of their pairs in the run.
2. One task per radix partition merges the sorted runs with a heap. A pair's
   counts meet there, and each run gets the sums back in its own order. As a
   side's pairs follow one another, their highest count falls out on the way.
3. Each run's documents look their pairs up in the returned sums.

What moves is a record per pair and run, however often a pair occurs, so no
token is too frequent for one task. The driver gets one number per id of the
second side's vocabulary.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import groupby, repeat
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from custmart.llm import buffers
from custmart.llm.encoding import byte_level_encoder, byte_level_encoding, parts
from custmart.llm.storage import stored

RUN_BYTES = 4 << 20
LEAST_RADIXES = 16
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = "\u2581"


class ByteSide:
    """A byte-level BPE tokenizer (``tokenizers`` JSON text)."""

    def __init__(self, definition: str):
        encoding = byte_level_encoding(definition)
        special = {encoding.encode_single_token(s) for s in encoding.special_tokens_set}
        self.tokens = [b"" if i in special else encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
        self._encode = byte_level_encoder(definition, special=False)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encode(" " + text) for text in texts]


class PieceSide:
    """A BPE tokenizer of the ``sentencepiece`` library (serialised model). It puts a space before a text itself."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(_SPACE, " ").encode()
                       for i, p in enumerate(pieces)]
        self.space = self.model.piece_to_id(_SPACE)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """No piece spans a space that follows another character, so long texts are cut there."""
        cut = [parts(text) for text in texts]
        ids = iter(self.model.encode([p[1:] if k else p for text in cut for k, p in enumerate(text)], num_threads=1))
        return [np.concatenate([np.array(next(ids) or [self.space] * (k > 0), np.int64) for k in range(len(text))]) for text in cut]


def _bytes_at(tokens: pa.Array, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The tokens of ``ids`` put together, and where each starts (with an end)."""
    taken = tokens.take(pa.array(ids, pa.int64()))
    return memoryview(taken.buffers()[2] or b"").cast("B"), np.frombuffer(taken.buffers()[1], np.int64)[:len(ids) + 1]


class Aligned:
    """The alignment of a few texts. Texts that either side doesn't spell out byte by byte have no tokens."""

    def __init__(self, a: ByteSide, b: PieceSide, texts: list[str]):
        spelt = [(" " + t).encode() if t else b"" for t in texts]
        sides = []
        for side in (a, b):
            ids = side.encode(texts)
            if not hasattr(side, "table"):
                side.table = pa.array(side.tokens, pa.large_binary())
                side.lengths = np.array([len(t) for t in side.tokens], np.int64)
            flat, first = np.concatenate([*ids, []]).astype(np.int64), np.cumsum([0, *map(len, ids)])
            data, at = _bytes_at(side.table, flat)
            at = at[first].tolist()
            sides.append((flat, first, [data[lo:hi] == text and len(text) > 0 for lo, hi, text in zip(at, at[1:], spelt)]))
        whole = np.array(sides[0][2], bool) & np.array(sides[1][2], bool)
        (self.a, self.first_a), (self.b, self.first_b) = (self._kept(flat, first, whole) for flat, first, _ in sides)
        ends_a, ends_b = np.cumsum(a.lengths[self.a]), np.cumsum(b.lengths[self.b])
        self.last_a, self.last_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)

    @staticmethod
    def _kept(flat: np.ndarray, first: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = np.diff(first)
        return flat[np.repeat(whole, n)], np.cumsum([0, *(n * whole)])

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The pair that ends each group, second side first, and the first group of each text (with an end)."""
        return (self.b[self.last_b] << 32) | self.a[self.last_a], np.cumsum([0, *self.last_a])[self.first_a]

    def groups_sha256(self, spellings: pa.Array, size_a: int, size_b: int) -> list[str]:
        """Checksum of each text's groups, written as a1,a2|b1;a3|b2,b3. ``spellings`` is from ``spellings()``."""
        before_a, before_b = (np.cumsum([0, *last])[:-1] for last in (self.last_a, self.last_b))
        groups_a, groups_b = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (self.last_a, self.last_b))
        merged = np.empty(len(self.a) + len(self.b), np.int64)
        merged[np.arange(len(self.a)) + groups_b[before_a]] = self.a + size_a * self.last_a
        merged[np.arange(len(self.b)) + groups_a[before_b + 1]] = 2 * size_a + self.b + size_b * self.last_b
        data, at = _bytes_at(spellings, merged)
        at = at[self.first_a + self.first_b].tolist()
        return [hashlib.sha256(data[lo:hi - 1]).hexdigest() if hi > lo else "" for lo, hi in zip(at, at[1:])]


def spellings(size_a: int, size_b: int) -> pa.Array:
    """Ids of both sides in decimal, each followed by what separates it from the next one."""
    return pa.array([f"{i}{mark}".encode() for size, marks in ((size_a, ",|"), (size_b, ",;"))
                     for mark in marks for i in range(size)], pa.large_binary())


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_RUNS = (f"run long, radix int, doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, "
         "links array<int>, pairs array<long>, counts array<long>")


def _runs(docs: DataFrame, byte_file: str, piece_file: str, radixes: int) -> DataFrame:
    """A row per document, and a row per run and radix partition with the run's pairs there."""
    definition, model = Path(byte_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()

    def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
        kinds = {"run": pa.int64(), "radix": pa.int32(), "doc_id": pa.int64(), **dict.fromkeys(COUNTS, pa.int64()),
                 "groups_sha256": pa.string(), "links": pa.list_(pa.int32()), "pairs": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())}
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(n, kind)) for c, kind in kinds.items()], list(kinds))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteSide(definition), PieceSide(model)
        sizes = len(a.tokens), len(b.tokens)
        written, run = spellings(*sizes), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, _, _ in buffers.text_slices(batch, limit=RUN_BYTES):
                found = Aligned(a, b, [t or "" for t in part.column("text").to_pylist()])
                links, first = found.links()
                pairs, place, counts = np.unique(links, return_inverse=True, return_counts=True)
                n_groups = pa.array(np.diff(first), pa.int64())
                yield rows(len(part), run=pa.array([run] * len(part), pa.int64()), doc_id=part.column("doc_id"),
                           n_a=pa.array(np.diff(found.first_a), pa.int64()), n_b=pa.array(np.diff(found.first_b), pa.int64()),
                           n_groups=n_groups, n_links=n_groups, groups_sha256=pa.array(found.groups_sha256(written, *sizes), pa.string()),
                           links=pa.ListArray.from_arrays(first.astype(np.int32), place.astype(np.int32)))
                radix = ((pairs.view(np.uint64) * _SPREAD >> np.uint64(32)) % np.uint64(radixes)).astype(np.int32)
                order = np.argsort(radix, kind="stable")
                used, starts = np.unique(radix[order], return_index=True)
                ends = np.append(starts, len(order)).astype(np.int32)
                yield rows(len(used), run=pa.array([run] * len(used), pa.int64()), radix=pa.array(used, pa.int32()),
                           pairs=pa.ListArray.from_arrays(ends, pairs[order]), counts=pa.ListArray.from_arrays(ends, counts[order]))
                run += 1

    return docs.select("doc_id", "text").mapInArrow(encode, _RUNS)


def _merge(runs: pa.Table) -> pa.Table:
    """Sum up each pair over all runs and give every run the sums of its pairs.

    A last row without a run has the highest sum of each id of the second side.
    """
    pairs, counts = runs.column("pairs").to_pylist(), runs.column("counts").to_pylist()
    sums, highest = [[] for _ in pairs], {}
    for pair, met in groupby(heapq.merge(*map(zip, pairs, map(repeat, range(len(pairs))), counts)), itemgetter(0)):
        met = list(met)
        total = sum(n for _, _, n in met)
        for _, run, _ in met:
            sums[run].append(total)
        if total > highest.get(pair >> 32, 0):
            highest[pair >> 32] = total
    return pa.table({"run": pa.array([*runs.column("run").to_pylist(), None], pa.int64()),
                     "pairs": pa.array([*pairs, list(highest)], pa.list_(pa.int64())),
                     "sums": pa.array([*sums, list(highest.values())], pa.list_(pa.int64()))})


def token_alignment(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): how its tokens align, and how usual its links are.

    ``byte_file`` is a byte-level BPE in ``tokenizers`` JSON (side A), which gets
    the text after a space; ``piece_file`` a ``sentencepiece`` BPE model (side B),
    which adds that space itself. Strings of special tokens are plain text.
    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose
    pair is the most frequent one of its B token in the corpus, ties included),
    count_sum (how often the pairs of all links are linked in the corpus) and
    groups_sha256. Null and empty texts, and those that a side can't spell out,
    have zeros and an empty checksum. Repeated rows count each time; other
    columns are ignored.
    """
    radixes = max(LEAST_RADIXES, docs.rdd.getNumPartitions())
    runs = stored(_runs(docs, byte_file, piece_file, radixes), "runs")
    merged = stored(runs.filter("radix is not null").select("radix", "run", "pairs", "counts").groupBy("radix").applyInArrow(
        _merge, "run long, pairs array<long>, sums array<long>"), "merged")
    tops = (merged.filter("run is null").select(F.explode(F.arrays_zip("pairs", "sums")).alias("p"))
            .groupBy("p.pairs").agg(F.max("p.sums").alias("top")).collect())
    highest = np.zeros(max((r.pairs for r in tops), default=0) + 1, np.int64)
    for r in tops:
        highest[r.pairs] = r.top

    def look_up(documents: pa.Table, returned: pa.Table) -> pa.Table:
        pairs, sums = (returned.column(c).combine_chunks().flatten().to_numpy() for c in ("pairs", "sums"))
        order = np.argsort(pairs)
        pairs, sums = pairs[order], sums[order]
        best = sums == highest[pairs >> 32]
        links = documents.column("links").combine_chunks()
        first = np.cumsum([0, *links.value_lengths().to_pylist()])
        place = links.flatten().to_numpy()
        added = {"n_best": best[place], "count_sum": sums[place]}
        return pa.table([*(documents.column(c) for c in ("doc_id", *COUNTS)),
                         *(pa.array(np.diff(np.cumsum([0, *x])[first]), pa.int64()) for x in added.values()),
                         documents.column("groups_sha256")], [c for c in names])

    names = ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"]
    documents = runs.filter("radix is null").select("run", "doc_id", *COUNTS, "groups_sha256", "links")
    return documents.groupBy("run").cogroup(merged.filter("run is not null").groupBy("run")).applyInArrow(
        look_up, ", ".join(f"{c} long" for c in names[:-1]) + ", groups_sha256 string")
