"""Near-duplicate documents: MinHash bands propose, signatures and whole shingle sets confirm.

1. Every text becomes its set of distinct word shingles (64-bit hashes), the
   minima of ``BANDS * ROWS`` universal hash functions over the set, and one
   key per band of minima. Texts with equal sets become one node at once, so
   exact copies cost nothing later, however many they are.
2. Nodes that share a band key form candidate groups: connected components of
   links from each node to the smallest node under its key.
3. Within a group, signatures that agree too little for the threshold rule a
   pair out; the others are compared on their whole sets. Each comparison
   returns one link per node, never all pairs. Groups of more than ``BLOCK``
   texts or ``BLOCK_BYTES`` are dealt into blocks. Every block first meets one
   of them, which joins most copies of a text to one class. Only texts outside
   their group's largest class then meet all other blocks, so the work grows
   with the group, times the blocks that such texts fill.
4. Components of the confirmed links give each text its class.

At a similarity of exactly 0.85 a pair shares no band key with probability
(1 - 0.85 ** ROWS) ** BANDS, below 1e-5.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custmart.llm import bitmaps, buffers
from custmart.llm.components import connected_components
from custmart.llm.storage import stored

BANDS, ROWS = 20, 5
BLOCK = 4096
BLOCK_BYTES = 32 << 20
_NAME, _DIGEST = "__near_duplicate_name", "__near_duplicate_digest"

_rng = np.random.default_rng(7)
_MULTIPLY = _rng.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_ADD = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, with their offsets.

    A text with fewer than ``size`` words has one shingle, the whole sequence;
    without words it has none.
    """
    found = buffers.words(data, offsets)
    h, first = found.hashes, found.first
    rolled = np.zeros(len(h), np.uint64)
    for k in range(min(size, len(h))):
        rolled[:len(h) - k] += h[k:] * buffers._powers[2 * k]
    rolled = buffers.mix(rolled)
    sets = []
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= size:
            sets.append(np.unique(rolled[lo:hi - size + 1]))
        elif hi > lo:
            short = (h[lo:hi] * buffers._powers[2 * np.arange(hi - lo)]).sum(dtype=np.uint64)
            sets.append(buffers.mix(np.array([short + np.uint64(hi - lo)])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def signatures(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Upper halves of each set's hash minima, one row per (non-empty) set."""
    out = np.empty((len(at) - 1, len(_ADD)), np.uint32)
    for k, (a, b) in enumerate(zip(_MULTIPLY, _ADD)):
        out[:, k] = np.minimum.reduceat(sets * a + b, at[:-1]) >> np.uint64(32)
    return out


def _sketch(size: int):
    def sketch(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        sets, at = shingle_sets(data, offsets, size)
        n = np.diff(at)
        full = n > 0
        node = np.zeros(len(n), np.int64)
        bands = [None] * len(n)
        if full.any():
            starts = np.append(at[:-1][full], len(sets))
            total = np.add.reduceat(buffers.mix(sets + np.uint64(1)), starts[:-1])
            node[full] = buffers.mix(total + n[full].astype(np.uint64)).view(np.int64)
            minima = signatures(sets, starts).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = np.zeros(minima.shape[:2], np.uint64)
            for r in range(ROWS):
                keys = buffers.mix(keys + minima[:, :, r] + np.uint64(r))
            keys = buffers.mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            for i, k in zip(np.flatnonzero(full), keys):
                bands[i] = k
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("digest"), pa.array(n, pa.int64()), pa.array(node, mask=~full),
             pa.array(np.diff(offsets), pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "digest", "n_shingles", "node", "bytes", "bands"])

    return sketch


def _confirm(size: int, percent: int):
    """Links of one pair of blocks: each node with the smallest one it is connected to here. Nodes of one ``class`` already are."""
    least = percent / 100 - 6 * (percent * (100 - percent) / 1e4 / len(_ADD)) ** 0.5  # six deviations below

    def confirm(table: pa.Table) -> pa.Table:
        nodes, keep = np.unique(table.column("node").to_numpy(), return_index=True)
        rows = table.take(pa.array(keep)).combine_chunks().to_batches()
        parts = [shingle_sets(d, o, size) for b in rows for _, d, o in buffers.text_slices(b)]
        sets = np.concatenate([p[0] for p in parts])
        n = np.concatenate([np.diff(p[1]) for p in parts])
        at = np.concatenate([[0], np.cumsum(n)])
        marks = signatures(sets, at)
        codes = np.unique(sets, return_inverse=True)[1]
        held = np.zeros(len(codes), np.int32)
        _, smallest, known = np.unique(table.column("class").to_numpy()[keep], return_index=True, return_inverse=True)
        label = smallest[known]
        members = defaultdict(list)
        for i, c in enumerate(label.tolist()):
            members[c].append(i)
        waiting = dict.fromkeys(range(len(nodes)))
        while len(members) > 1:
            # Labels are final once all classes but the largest were compared with everything outside them.
            largest = max(members, key=lambda c: len(members[c]))
            i = next((x for x in waiting if label[x] != largest), None)
            if i is None:
                break
            del waiting[i]
            near = ((label != label[i]) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])))
            others = np.flatnonzero(near)
            others = others[(marks[others] == marks[i]).mean(axis=1) >= least]
            if not len(others):
                continue
            own = codes[at[i]:at[i + 1]]
            held[own] = 1
            common = np.add.reduceat(held[codes], at[:-1])[others]
            held[own] = 0
            for c in set(label[others[100 * common >= percent * (n[i] + n[others] - common)]]):
                into, gone = sorted((int(label[i]), int(c)))
                label[members[gone]] = into
                members[into] += members.pop(gone)
        linked = label != np.arange(len(nodes))
        return pa.table({"a": nodes[linked], "b": nodes[label[linked]]})

    return confirm


def _key(column: str) -> Column:
    """The doc_id, or the largest long where there is none, so that such rows join too."""
    return F.coalesce(column, F.lit(2**63 - 1)).alias("key")


def _blocks(texts: Column, size: Column) -> Column:
    """Blocks that hold so many texts of so many bytes in all."""
    return F.least(texts, F.ceil(F.greatest(texts / F.lit(BLOCK), size / F.lit(BLOCK_BYTES)))).cast("int")


def _links(docs: DataFrame, dealt: DataFrame, confirm: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links (a, b) between texts that meet in a pair of blocks.

    ``dealt`` has a row per node: the copy of its text to read (key, digest), its group (component), its ``class``
    so far, its ``block``, and the ``others`` that this block meets.
    """
    # Few texts have a candidate; the others stay where they are. One kind of join serves all sizes.
    wanted = bitmaps.split(docs.select(_key("doc_id"), "digest", "text"), F.col("digest"), bitmaps.marks(dealt, F.col("digest")))[0]
    texts = wanted.join(dealt.select("node", "key", "digest").hint("merge"), ["key", "digest"])
    pairs = dealt.select("node", "component", "class", "block", F.explode("others").alias("other")).select(
        "node", "component", "class", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"))
    return (pairs.join(texts, "node").select("node", "text", "class", "component", "lo", "hi")
            .groupBy("component", "lo", "hi").applyInArrow(confirm, "a long, b long"))


def _still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Groups with several classes after ``links``, dealt so that all texts outside the largest class meet all others."""
    classes = connected_components(links).withColumnRenamed("component", "class")
    members = stored(members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node")), "classes")
    sizes = members.groupBy("component", "class").agg(F.count("*").alias("texts"), F.sum("bytes").alias("bytes"))
    largest = sizes.groupBy("component").agg(F.max_by("class", F.struct("texts", "class")).alias("largest"))
    apart = F.col("class") != F.col("largest")

    def blocks(which: Column) -> Column:
        return _blocks(*[F.sum(F.when(which, F.col(c)).otherwise(0)) for c in ("texts", "bytes")])

    sides = sizes.join(largest, "component").groupBy("component", "largest").agg(
        blocks(~apart).alias("inside"), blocks(apart).alias("outside")).filter("outside > 0")
    place, last = F.xxhash64("node"), F.col("inside") + F.col("outside") - 1
    return members.join(sides, "component").withColumns({
        "block": F.when(apart, F.col("inside") + F.pmod(place, "outside")).otherwise(F.pmod(place, "inside")).cast("int"),
        "others": F.sequence(F.when(apart, 0).otherwise(F.col("inside")), last)})


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two texts are linked when their shingle sets' intersection is at least
    ``percent`` hundredths of their union; component_id is the smallest doc_id
    reachable over links. Texts that are null, empty or without words have no
    shingles, are linked with nothing and are kept. Repeated rows come back
    repeated. A row without doc_id belongs to its text's class and is kept
    only if nobody in that class has a doc_id. Other columns are ignored.
    """
    return _classes(docs, shingle_words, percent).drop("digest", "component")


def _classes(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rows of ``near_duplicates`` with their text's digest and their class's number (null without shingles)."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    sketches = stored(buffers.map_slices(
        docs, _sketch(shingle_words),
        "doc_id long, digest long, n_shingles long, node long, bytes long, bands array<long>"), "sketches")
    nodes = sketches.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct(_key("doc_id"), "digest", "bytes")).alias("copy"),
        F.first("bands").alias("bands"))
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    smallest = keyed.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1")
    groups = connected_components(keyed.join(smallest, "band").select(F.col("node").alias("a"), "b"))
    members = stored(nodes.join(groups, "node").select("node", "component", "copy.*"), "groups")

    # Each block meets the first one; a group of one block is one task's work.
    sizes = members.groupBy("component").agg(_blocks(F.count("*"), F.sum("bytes")).alias("blocks"))
    last = F.col("blocks") - 1
    dealt = members.join(sizes, "component").withColumn("class", F.col("node")).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn(
        "others", F.when(F.col("block") == 0, F.sequence(F.least(F.lit(1), last), last)).otherwise(F.array(F.lit(0))))
    confirm = _confirm(shingle_words, percent)
    links = _links(docs, dealt, confirm)
    large = sizes.filter("blocks > 1")
    if not large.isEmpty():
        links = stored(links, "links")
        apart = _still_apart(members.join(large, "component", "left_semi"), links)
        links = links.union(_links(docs, apart, confirm))
    classes = connected_components(links)

    named = (nodes.select("node", "doc_id").join(classes, "node", "left")
             .select("node", "doc_id", F.coalesce("component", "node").alias("component")))
    ids = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(ids, "component").select("node", "component", "component_id")
    return (sketches.drop("bands").join(named, "node", "left")
            .select("doc_id", "digest", "component", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, with all its columns.

    Rows that share a doc_id but not a class all stay; of rows repeated in full one does. A row without doc_id is named after its
    text, with a number above all others, so that rows with an id are preferred.
    """
    name = F.coalesce(F.col("doc_id"), F.coalesce(F.xxhash64("text"), F.lit(0)).bitwiseAND(2**62 - 1) + F.lit(2**62))
    classes = stored(_classes(docs.select(name.alias("doc_id"), "text"), shingle_words, percent), "classes")
    # As many names as documents: never a side to broadcast, whatever its estimated size.
    counted = stored(classes.filter("kept").groupBy(F.col("doc_id").alias(_NAME), F.coalesce("component", "digest"))
                     .agg(F.min("digest").alias(_DIGEST), F.count("*").alias("count")).select(_NAME, _DIGEST, "count"), "kept")
    row = [_NAME, _DIGEST]
    alone = counted.filter("count = 1").hint("merge")
    doubtful = classes.select(F.col("doc_id").alias(_NAME), F.col("digest").alias(_DIGEST)).join(alone, row, "left_anti")
    number = F.xxhash64(*row)
    # Most rows are alone in their class and stay; only texts that may not be are moved to find out.
    named = docs.withColumns({_NAME: name, _DIGEST: F.xxhash64("text")})
    doubted, sure = bitmaps.split(named, number, stored(bitmaps.marks(doubtful, number), "marks"))
    once = doubted.join(alone, row, "left_semi")
    repeated = doubted.join(counted.filter("count > 1").hint("merge"), row, "left_semi").dropDuplicates(row)
    return sure.unionByName(once).unionByName(repeated).select(*docs.columns)
