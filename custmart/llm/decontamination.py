"""Find passages of test items in documents, allowing for a few edits.

A passage within ``k`` edits of an item contains at least one of the item's
``k + 1`` pieces unchanged. One automaton finds the pieces of all items in a
single pass over a text; around each hit, Myers' bit-parallel algorithm
computes the edit distance of the whole item.

Texts are compared as words: A-Z count as a-z, and everything but letters,
digits and non-ASCII characters only separates words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custmart.llm import buffers

# Edits allowed per hundred characters of an item.
EDITS = 5
# Test items are searched for in blocks of this many characters, each in one pass over the documents.
BLOCK_CHARACTERS = 1_000_000

_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in buffers.LOWER.tolist())


def normal(text: bytes) -> str:
    """The words of a text, each between single spaces, with one character per byte."""
    words = b" ".join(text.translate(_WORD_BYTES).split(b" "))
    while b"  " in words:
        words = words.replace(b"  ", b" ")
    return f" {words.strip(b' ').decode('latin-1')} "


def distance(pattern: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Least edit distance between a pattern and any part of ``text``, and where that part ends.

    ``pattern`` has the positions of each character as bits (Myers, 1999).
    """
    last, full = 1 << (length - 1), (1 << length) - 1
    up, down, score = full, 0, length
    best = (length, 0)
    for at, c in enumerate(text, 1):
        equal = pattern.get(c, 0)
        across = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        right = down | ~(diagonal | up) & full
        left = up & diagonal
        if right & last:
            score += 1
        elif left & last:
            score -= 1
        right, left = right << 1, left << 1
        up = (left | ~(across | right)) & full
        down = right & across & full
        if score < best[0]:
            best = (score, at)
    return best


class Searcher:
    """Finds all items of one block in a text."""

    def __init__(self, items: list[tuple[int, str]]):
        places = defaultdict(list)
        self.items = {}
        for item, (item_id, text) in enumerate(items):
            bits = defaultdict(int)
            for i, c in enumerate(text):
                bits[c] |= 1 << i
            edits = len(text) * EDITS // 100
            self.items[item] = (item_id, len(text), edits, dict(bits))
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places[text[a:b]].append((item, a))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def __call__(self, text: bytes) -> list[tuple[int, int, int]]:
        """(item_id, distance, first_word) of the best passage of each item found."""
        line, tried, found = normal(text), set(), {}
        for end, (length, where) in self.pieces.iter(line):
            for item, offset in where:
                start = end + 1 - length - offset
                if (item, start) in tried or found.get(item, (1,))[0] == 0:
                    continue
                tried.add((item, start))
                item_id, size, edits, bits = self.items[item]
                low = max(0, start - edits)
                edited, to = distance(bits, size, line[low:start + size + edits])
                if edited <= edits and edited < found.get(item, (size,))[0]:
                    found[item] = (edited, max(0, low + to - size))
        return [(self.items[i][0], edited, line.count(" ", 0, at + 1) - 1) for i, (edited, at) in found.items()]


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items (item_id, text) with any words, in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        text = normal((row.text or "").encode())
        if not text.strip():
            continue
        if size + len(text) > BLOCK_CHARACTERS and block:
            yield block
            block, size = [], 0
        block.append((row.item_id, text))
        size += len(text)
    if block:
        yield block


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance, first_word): test items found in documents.

    One row per row of ``docs`` (doc_id, text) and item of ``benchmark``
    (item_id, text) with a passage within ``EDITS`` percent of the item's
    length; the closest passage counts, and first_word is about where it
    starts. Items and texts without words match nothing. Very short items allow no
    edits and match whole words only.
    """
    schema = "doc_id long, item_id long, distance int, first_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        def search(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(items)
            for batch in batches:
                for rows, data, offsets in buffers.text_slices(batch):
                    raw = data.tobytes()
                    hits = [(doc_id, *hit) for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), offsets, offsets[1:])
                            for hit in searcher(raw[a:b])]
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
                    columns = list(zip(*hits)) or [()] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                     ["doc_id", "item_id", "distance", "first_word"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no test item is found, with all their columns."""
    for items in item_blocks(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(items)
            for batch in batches:
                for rows, data, offsets in buffers.text_slices(batch):
                    raw = data.tobytes()
                    yield rows.filter(pa.array([not searcher(raw[a:b]) for a, b in zip(offsets, offsets[1:])], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
