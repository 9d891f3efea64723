"""Score texts with a probabilistic suffix tree over words.

The tree's states are contexts of one word or more. A context is kept if the
words after it diverge from what the next shorter context predicts by more
than their description costs. Only where a context was kept are longer ones
looked at that end in it and in one of its steps, so the test decides how deep
the tree goes. A state's distribution
is smoothed with the shorter context's, down to the words' own frequencies;
words never seen in learning are one symbol, whose share is what discounting
takes from the seen ones. Each word is predicted by the longest state that fits.

The tree is a stored table, so it grows with the corpus: every sequence that
occurs ``LEAST`` times after a kept context is a step, at any size. A word's
probability is a product of factors that each depend on one sequence ending
there. Words are hashed once and stored. Sequences of them move in packed
buckets, by ranges of their hashes: to be counted, and to meet their factors.
Bitmaps rule most of those out that can't matter, and texts look the most
frequent ones up in memory, so no bucket gathers a hot sequence.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from custmart.llm import bitmaps, buffers
from custmart.llm.storage import free_shuffles, removed, stored

# Words that a context can have at most; natural text rarely keeps one of more than three.
LONGEST = 6
# Occurrences from which on a sequence of words is a step of the tree.
LEAST = 2
DISCOUNT = 0.5
# Words whose own frequency is known in memory, the most frequent ones; the others' are joined.
WORDS_IN_MEMORY = 1 << 20
# Sequences whose factors are known in memory.
IN_MEMORY = 1 << 21
# Sequences that one bucket holds on average; a task has one bucket in memory at a time.
IN_BUCKET = 1 << 21
# Bytes of word hashes handled at once.
RUN_BYTES = 1 << 23
# Stands for the end of a text.
_END = np.uint64(0x5851F42D4C957F2D)


class _Table(NamedTuple):
    """Hashes in order, and where those that begin with each combination of leading bits start."""

    hashes: np.ndarray
    starts: np.ndarray
    shift: np.uint64


def _table(hashes: np.ndarray) -> tuple[_Table, np.ndarray]:
    """A table to ``_find`` hashes in, and the order that it has them in."""
    hashes = hashes.view(np.uint64)
    order = np.argsort(hashes)
    bits = max(len(hashes).bit_length(), 1)
    shift = np.uint64(64 - bits)
    starts = np.searchsorted(hashes[order] >> shift, np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)
    return _Table(hashes[order], starts, shift), order


def _find(table: _Table, values: np.ndarray) -> np.ndarray:
    """Position of each value in a table, -1 where it is missing."""
    found, values = np.full(len(values), -1), values.view(np.uint64)
    at = table.starts[values >> table.shift]
    left = np.flatnonzero(at < len(table.hashes))
    at, values = at[left], values[left]
    while len(left):
        here = table.hashes[at]
        hit = here == values
        found[left[hit]] = at[hit]
        more = np.flatnonzero((here < values) & (at < len(table.hashes) - 1))
        left, at, values = left[more], at[more] + 1, values[more]
    return found


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Runs of values, each as one binary; ``first`` has where each starts, and an end."""
    ends = (first * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in column)])


def _tokens(docs: DataFrame) -> DataFrame:
    """Each text as the hashes of its words and an end, with a number for its row."""
    def hashed(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        found = buffers.words(data, offsets)
        own = np.insert(found.hashes, found.first[1:], _END)
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("held_out"),
                                           _packed(own, found.first + np.arange(len(found.first)))], ["doc_id", "held_out", "words"])

    return stored(buffers.map_slices(docs, hashed, "doc_id long, held_out boolean, words binary")
                  .withColumn("row", F.monotonically_increasing_id()), "tokens")


def _map_tokens(tokens: DataFrame, fn: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``fn`` to runs of rows, their tokens, and the first token of each row (with an end)."""
    return buffers.map_slices(tokens, lambda rows, data, offsets: fn(rows, data.view(np.uint64), offsets // 8),
                              schema, "words", RUN_BYTES)


def _joined(context: np.ndarray, shorter: np.ndarray, length: int) -> np.ndarray:
    """Hash of a sequence from those without its last and without its first token.

    The first is rotated, by other bits for each length, so no word cancels out.
    """
    turn = 13 * length % 64
    return (context << np.uint64(turn) | context >> np.uint64(64 - turn)) ^ shorter


def _sequences(own: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Of every sequence of ``length`` tokens: hashes without its last and without its first token, its own, and its text."""
    text = buffers.owners(first)
    for n in range(2, length + 1):
        context, shorter = own[:-1], own[1:]
        own = _joined(context, shorter, n)
    inside = text[length - 1:] == text[:max(len(text) - length + 1, 0)]
    return context[inside], shorter[inside], own[inside], text[length - 1:][inside]


def _bucket(sequence: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash; ``_bucket_of`` is the same for columns."""
    return ((sequence >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _bucket_of(sequence: str, buckets: int) -> Column:
    return F.shiftrightunsigned(F.shiftrightunsigned(sequence, 32) * F.lit(buckets).cast("long"), 32).cast("int")


def _runs(bucket: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end."""
    return np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))


def _dealt(key: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.Table:
    """Columns packed by the bucket of each row's ``key``."""
    bucket = _bucket(key, buckets)
    order = np.argsort(bucket)
    bucket = bucket[order]
    runs = _runs(bucket)
    return pa.table([bucket[runs[:-1]], *(_packed(values[order], runs) for values in columns.values())], ["bucket", *columns])


def _distinct(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in order, the value of ``at`` for one occurrence of each, and how often each occurs."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    runs = np.flatnonzero(np.concatenate([[True] * (len(hashes) > 0), hashes[1:] != hashes[:-1]]))
    return hashes[runs], at[order[runs]], np.diff(np.append(runs, len(hashes)))


def _counts(tokens: DataFrame, length: int, contexts: np.ndarray, grown: np.ndarray, buckets: int) -> DataFrame:
    """Sequences of ``length`` tokens that occur ``LEAST`` times, of those whose parts the two bitmaps may hold.

    They are packed by the bucket of their ``shorter`` part.
    """
    share = tokens.sparkSession.sparkContext.broadcast
    contexts, grown = share(contexts), share(grown)

    def collect(rows: pa.RecordBatch, own: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        context, shorter, own, _ = _sequences(own, first, length)
        maybe = np.flatnonzero(bitmaps.may_hold(grown.value, shorter.view(np.int64)))
        maybe = maybe[bitmaps.may_hold(contexts.value, context[maybe].view(np.int64))]
        own, maybe, n = _distinct(own[maybe], maybe)
        bucket = _bucket(own, buckets)
        runs = _runs(bucket)
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[runs[:-1]]), _packed(context[maybe], runs), _packed(shorter[maybe], runs), _packed(n.astype(np.int32), runs)],
            ["bucket", "context", "shorter", "n"])

    def count(rows: pa.Table) -> pa.Table:
        context, shorter = (_unpacked(rows.column(c), np.uint64) for c in ("context", "shorter"))
        own = _joined(context, shorter, length)
        order = np.argsort(own)
        own = own[order]
        new = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        n = np.add.reduceat(_unpacked(rows.column("n"), np.int32)[order].astype(np.int64), new)
        new, n = new[n >= LEAST], n[n >= LEAST]
        context, shorter = context[order[new]], shorter[order[new]]
        return _dealt(shorter, buckets, context=context, shorter=shorter, n=n)

    return _map_tokens(tokens, collect, "bucket int, context binary, shorter binary, n binary").groupBy("bucket").applyInArrow(
        count, "bucket int, context binary, shorter binary, n binary")


def _settled(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a stored table, without the shuffle files that it took, so that the disks hold one step's at a time."""
    table = stored(df, purpose)
    free_shuffles(df.sparkSession)
    return table


def _steps(tokens: DataFrame, known: DataFrame, length: int, total: int, buckets: int) -> DataFrame:
    """Repeated sequences of ``length`` tokens with their probability and the factor by which it changes.

    ``known`` has the repeated sequences one shorter (sequence, n, p), and whether each is ``grown``, i.e. its
    own context was kept. Both parts of a repeated sequence are repeated, so bitmaps of these rule out most
    sequences that occur once before they are counted. A context worth its description is kept: its steps
    are ``grown``, and one of them names it with the ``rest`` that it leaves to the shorter one.
    """
    size = known.agg(F.count("*").alias("all"), F.count_if("grown").alias("grown")).first()
    contexts = bitmaps.as_array(known, "sequence", size.all)
    grown = contexts if size.grown == size.all else bitmaps.as_array(known.filter("grown"), "sequence", size.grown)
    counts = _settled(_counts(tokens, length, contexts, grown, buckets), "counts")

    def expect(counted: pa.Table, grown: pa.Table) -> pa.Table:
        context, shorter, n = (_unpacked(counted.column(c), kind) for c, kind in
                               (("context", np.uint64), ("shorter", np.uint64), ("n", np.int64)))
        table, order = _table(grown.column("sequence").to_numpy())
        at = _find(table, shorter)
        hit = at >= 0
        context, expected = context[hit], grown.column("p").to_numpy()[order[at[hit]]]
        return _dealt(context, buckets, context=context, shorter=shorter[hit], n=n[hit], expected=expected)

    def weigh(steps: pa.Table, sizes: pa.Table) -> pa.Table:
        context, shorter, n, expected = (_unpacked(steps.column(c), kind) for c, kind in (
            ("context", np.uint64), ("shorter", np.uint64), ("n", np.int64), ("expected", np.float64)))
        table, order = _table(sizes.column("sequence").to_numpy())
        at = _find(table, context)
        counted = np.flatnonzero(at >= 0)
        counted = counted[np.argsort(context[counted])]
        context, shorter, size = context[counted], shorter[counted], sizes.column("n").to_numpy()[order[at[counted]]]
        n, expected = n[counted], expected[counted]
        chance = (n - DISCOUNT) / size
        first = np.flatnonzero(np.concatenate([[True] * (len(context) > 0), context[1:] != context[:-1]]))
        many = np.diff(np.append(first, len(context)))
        total_of = lambda values: np.add.reduceat(values, first) if len(first) else values
        rest = np.maximum(1 - total_of(chance), 1e-9)
        others = np.maximum(size[first] - total_of(n), 0)
        gain = total_of(n * np.log(chance / expected)) + others * np.log(rest)
        grown, rest = (np.repeat(x, many) for x in (gain > many * np.log(total) / 2, rest))
        p = np.where(grown, chance + rest * expected, expected)
        factor = np.where(grown, np.log10(p / expected) - np.log10(rest), 0)
        unnamed = ~grown
        unnamed[np.delete(np.arange(len(context)), first)] = True
        return pa.table([_joined(context, shorter, length).view(np.int64), n, p, grown, factor,
                         pa.array(context.view(np.int64), mask=unnamed), pa.array(rest, mask=unnamed)],
                        ["sequence", "n", "p", "grown", "factor", "context", "rest"])

    def by_bucket(df: DataFrame, value: str) -> GroupedData:
        return df.select("sequence", value).groupBy(_bucket_of("sequence", buckets).alias("bucket"))

    steps = _settled(
        counts.groupBy("bucket").cogroup(by_bucket(known.filter("grown"), "p"))
        .applyInArrow(expect, "bucket int, context binary, shorter binary, n binary, expected binary")
        .groupBy("bucket").cogroup(by_bucket(known, "n"))
        .applyInArrow(weigh, "sequence long, n long, p double, grown boolean, factor double, context long, rest double"), "known")
    removed(counts)
    return steps


def _kept(steps: DataFrame) -> DataFrame:
    """The contexts of ``steps`` that were kept, and ``leaves``: log10 of what each leaves to the shorter one.

    Stored, so that Spark knows how few they are and needn't shuffle all sequences to meet them.
    """
    return stored(steps.filter("context is not null").select(F.col("context").alias("sequence"), F.log10("rest").alias("leaves")), "contexts")


def _grow(tokens: DataFrame, words: DataFrame, total: int, buckets: int) -> tuple[DataFrame, list[DataFrame], int]:
    """What words leave as contexts, tables of longer sequences' factors (sequence, n, factor), and the longest one's length."""
    known, single, factors, length = words.withColumn("grown", F.lit(True)), None, [], 1
    while length <= LONGEST:
        steps = _steps(tokens, known, length + 1, total, buckets)
        contexts = _kept(steps)
        level = known.drop("context", "rest").join(contexts, "sequence", "left").fillna(0.0, ["leaves"])
        if single is None:
            single = stored(level, "words")
        else:
            factors.append(_changing(level, F.col("factor") + F.col("leaves")))
            removed(known)
        removed(contexts)
        known = steps
        deeper = not known.filter("grown").isEmpty()
        if not deeper:
            break
        length += 1
    factors.append(_changing(known, F.col("factor")))
    removed(known)
    return single, factors, length


def _changing(level: DataFrame, factor: Column) -> DataFrame:
    """The sequences that change a probability."""
    return stored(level.select("sequence", "n", factor.alias("factor")).filter("factor != 0"), "factors")


def _least(df: DataFrame, n: str, room: int) -> int:
    """The least ``n`` from which on no more than ``room`` rows have it."""
    least = np.iinfo(np.int64).max
    for row in df.groupBy(F.least(n, F.lit(IN_MEMORY)).alias("n")).count().orderBy(F.desc("n")).toLocalIterator():
        room -= row["count"]
        if room < 0:
            break
        least = row.n
    return int(least)


def _frequent(factors: DataFrame) -> tuple[_Table, np.ndarray, int]:
    """The up to ``IN_MEMORY`` most frequent sequences, their factors, and the occurrences that each has at least."""
    least = _least(factors, "n", IN_MEMORY)
    top = factors.filter(F.col("n") >= least).select("sequence", "factor").toArrow()
    table, order = _table(top.column("sequence").to_numpy())
    return table, top.column("factor").to_numpy()[order], least


def _far_factors(tokens: DataFrame, factors: DataFrame, lengths: range, near: Broadcast, buckets: int) -> DataFrame:
    """(row, factors): sum of ``factors`` of each row's sequences of some lengths; none of them is ``near``.

    A run of texts is a ``part``: what its texts get from one bucket comes back to it as one packed row.
    """
    share = tokens.sparkSession.sparkContext.broadcast
    in_tree = share(bitmaps.as_array(factors, "sequence", factors.count()))

    def collect(rows: pa.RecordBatch, own: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        found = [_in_tree(own, first, length, in_tree.value, near.value[0]) for length in lengths]
        own, text = (np.concatenate([x[i][x[2] < 0] for x in found]) for i in (0, 1))  # a near one may share a bit
        bucket = _bucket(own.view(np.uint64), buckets)
        order = np.lexsort((text, bucket))
        bucket, text = bucket[order], text[order]
        runs = _runs(bucket)
        texts = _runs(bucket.astype(np.int64) * len(rows) + text)
        at = np.searchsorted(texts, runs)
        part = np.full(len(runs) - 1, rows.column("row")[0].as_py())
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[runs[:-1]]), pa.array(part), _packed(own[order], runs),
             _packed(rows.column("row").to_numpy()[text[texts[:-1]]], at), _packed(np.diff(texts).astype(np.int32), at)],
            ["bucket", "part", "sequences", "rows", "n"])

    def look_up(occurring: pa.Table, known: pa.Table) -> pa.Table:
        sequences, n = (_unpacked(occurring.column(c), kind) for c, kind in (("sequences", np.int64), ("n", np.int32)))
        table, order = _table(known.column("sequence").to_numpy())
        factor = known.column("factor").to_numpy()
        at = _find(table, sequences)
        found = np.where(at >= 0, np.append(factor[order], 0)[at], 0)
        sums = buffers.sums(found, np.append(0, np.cumsum(n, dtype=np.int64)))
        ends = np.cumsum(pc.binary_length(occurring.column("n")).to_numpy() // 4, dtype=np.int64)
        return pa.table([occurring.column("part"), occurring.column("rows"), _packed(sums, np.append(0, ends))], ["part", "rows", "factors"])

    def add(found: pa.Table) -> pa.Table:
        rows, at = np.unique(_unpacked(found.column("rows"), np.int64), return_inverse=True)
        return pa.table([rows, np.bincount(at, _unpacked(found.column("factors"), np.float64), len(rows))], ["row", "factors"])

    known = factors.select(_bucket_of("sequence", buckets).alias("bucket"), "sequence", "factor")
    return (_map_tokens(tokens, collect, "bucket int, part long, sequences binary, rows binary, n binary").groupBy("bucket")
            .cogroup(known.groupBy("bucket")).applyInArrow(look_up, "part long, rows binary, factors binary")
            .groupBy("part").applyInArrow(add, "row long, factors double"))


def _in_tree(own: np.ndarray, first: np.ndarray, length: int, members: np.ndarray, near: _Table) -> tuple[np.ndarray, ...]:
    """Sequences of ``length`` that may be ``members`` of a bitmap: hash, text and place in the table ``near`` (-1: none)."""
    _, _, own, text = _sequences(own, first, length)
    own = own.view(np.int64)
    maybe = bitmaps.may_hold(members, own)
    own, text = own[maybe], text[maybe]
    return own, text, _find(near, own)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probabilities of all rows of ``docs`` (doc_id, text) under a tree learnt from those not ``held_out``.

    A text's tokens are its words, with A-Z as a-z, and one end. Returns per
    row: doc_id, held_out, n_tokens, n_known (tokens seen in learning),
    train_tokens, base_score (each token by its frequency plus a half) and
    score (the tree's). Null and empty texts have the end only.
    """
    tokens = _tokens(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")))

    def count(rows: pa.RecordBatch, own: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        learnt = ~rows.column("held_out").to_numpy(zero_copy_only=False)[buffers.owners(first)]
        word = own != _END
        hashes, everywhere = np.unique(own[word], return_counts=True)
        seen, n = np.unique(own[word & learnt], return_counts=True)
        in_learnt = np.zeros(len(hashes), np.int32)
        in_learnt[np.searchsorted(hashes, seen)] = n
        bucket = _bucket(hashes, buckets)
        runs = _runs(bucket)
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[runs[:-1]]), _packed(hashes, runs), _packed(in_learnt, runs), _packed(everywhere.astype(np.int32), runs)],
            ["bucket", "hash", "n", "everywhere"])

    def add(rows: pa.Table) -> pa.Table:
        hashes = _unpacked(rows.column("hash"), np.int64)
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        sums = (np.add.reduceat(_unpacked(rows.column(c), np.int32)[order].astype(np.int64), first) for c in ("n", "everywhere"))
        return pa.table([hashes[first], *sums], ["hash", "n", "everywhere"])

    size = tokens.agg(F.coalesce(F.sum(F.octet_length("words")), F.lit(0)).alias("bytes"), F.count_if(~F.col("held_out")).alias("ends")).first()
    ends, buckets = size.ends, 1 + size.bytes // 8 // IN_BUCKET
    words = stored(_map_tokens(tokens, count, "bucket int, hash binary, n binary, everywhere binary").groupBy("bucket").applyInArrow(
        add, "hash long, n long, everywhere long"), "words")
    zero = lambda c: F.coalesce(F.sum(c), F.lit(0))
    seen = words.agg(zero("n").alias("n"), F.count_if(F.col("n") > 0).alias("kinds"),
                     F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    train = seen.n + ends
    kinds = seen.kinds + (ends > 0)
    # A new word is as likely as the share that discounting each seen word leaves over.
    discount = min(max(seen.once / max(seen.once + 2 * seen.twice, 1), 0.1), 0.9)
    unseen = (discount * kinds + 0.5) / (train + 1)

    def base(n: np.ndarray) -> np.ndarray:
        return np.log10((n + 0.5) / (train + 0.5 * (kinds + 1)))

    def alone(n: np.ndarray) -> np.ndarray:
        return np.where(n > 0, np.maximum(n - discount, 0) / (train + 1), unseen)

    n = F.col("n")
    chance = F.when(n > 0, (n - discount) / (train + 1)).otherwise(unseen)
    spark = docs.sparkSession
    end = spark.range(1).select(F.lit(int(_END.view(np.int64))).alias("sequence"), F.lit(ends).cast("long").alias("n"))
    known = words.select(F.col("hash").alias("sequence"), "n").union(end).filter(n >= LEAST).withColumn("p", chance)
    single, levels, longest = _grow(tokens.filter("not held_out"), known, max(train, 2), buckets)
    factors = reduce(DataFrame.union, levels)
    counted, words = words, stored(words.join(single.select(F.col("sequence").alias("hash"), "leaves"), "hash", "left")
                                   .fillna(0.0, ["leaves"]), "words")
    removed(counted, single)
    share = spark.sparkContext.broadcast
    near = share(_frequent(factors))
    in_near = share(bitmaps.of_numbers(near.value[0].hashes.view(np.int64)))

    frequent = F.col("everywhere") >= _least(words, "everywhere", WORDS_IN_MEMORY)
    top = words.filter(frequent).toArrow()
    hashes, order = _table(top.column("hash").to_numpy())
    top_n, leaves = (top.column(c).to_numpy()[order] for c in ("n", "leaves"))
    # The last of each is for words not in memory.
    in_base, in_tree, in_learnt = (np.append(x, 0) for x in (base(top_n), np.log10(alone(top_n)) + leaves, top_n > 0))
    top = share((hashes, in_base, in_tree, in_learnt))

    def score(rows: pa.RecordBatch, own: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        more = np.zeros(len(rows))
        for length in range(2, longest + 1):
            _, text, at = _in_tree(own, first, length, in_near.value, near.value[0])
            more += np.bincount(text[at >= 0], near.value[1][at[at >= 0]], len(rows))
        word = own != _END
        h, first = own[word].view(np.int64), first - np.arange(len(first))
        hashes, in_base, in_tree, in_learnt = top.value
        at = _find(hashes, h)
        hit = at >= 0
        rare = np.concatenate([[0], np.cumsum(~hit)])[first].astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [rows.column("row"), rows.column("doc_id"), rows.column("held_out"), pa.array(np.diff(first).astype(np.int64) + 1),
             pa.array(buffers.sums(in_learnt[at], first).astype(np.int64)), pa.array(buffers.sums(in_base[at], first)),
             pa.array(buffers.sums(in_tree[at], first) + more), pa.ListArray.from_arrays(rare, h[~hit])],
            ["row", "doc_id", "held_out", "n_tokens", "known", "base", "tree", "rare"])

    texts = stored(_map_tokens(
        tokens, score,
        "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, tree double, rare array<long>"), "texts")
    far = []
    for lengths, some in ((range(2, 3), levels[:1]), (range(3, longest + 1), levels[1:])):
        if lengths and some:
            far.append(_settled(_far_factors(tokens, reduce(DataFrame.union, some).filter(n < near.value[2]), lengths, near, buckets), "far"))
    removed(tokens, *levels)
    others = (texts.select("row", F.explode("rare").alias("hash")).join(words.filter(~frequent), "hash")
              .groupBy("row").agg(
                  F.count_if(n > 0).alias("more_known"),
                  F.sum(F.log10((n + 0.5) / (train + 0.5 * (kinds + 1)))).alias("more_base"),
                  F.sum(F.log10(chance) + F.col("leaves")).alias("more_tree")))
    far = reduce(DataFrame.union, far).groupBy("row").agg(F.sum("factors").alias("factors"))
    plus = lambda a, b, c: F.col(a) + F.coalesce(b, F.lit(0)) + F.lit(c)
    return texts.drop("rare").join(others, "row", "left").join(far, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("known", "more_known", int(ends > 0)).alias("n_known"),
        F.lit(train).cast("long").alias("train_tokens"), plus("base", "more_base", float(base(ends))).alias("base_score"),
        (plus("tree", "more_tree", float(np.log10(alone(ends)))) + F.coalesce("factors", F.lit(0.0))).alias("score"))
