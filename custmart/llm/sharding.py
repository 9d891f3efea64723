"""Uniformly random order of a table in shards of exact size.

A hypergeometric communication matrix says how many rows each input partition
sends to each shard. Its counts are drawn as a uniformly random order would
give them, so shards are exactly as large as wanted and every order is equally
likely. Rows are permuted within their partition, exchanged by the matrix, and
permuted again within their shard.

Only counts pass through the driver: one number per partition and shard.
"""

from __future__ import annotations

import json
import random
from itertools import accumulate
from math import exp, log, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custmart.llm.storage import stored

# Between the seeds of two columns of random numbers. Spark adds the partition's number to a seed, so
# closer ones would give a partition's second numbers to another partition as its first.
SEEDS_APART = 1 << 40

# Rows of a shard that are put in order together.
BLOCK_ROWS = 50_000


def hypergeometric(rng: random.Random, wanted: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` rows are among ``wanted`` ones, the rest being ``others``.

    Inverts the distribution over all counts within twelve deviations of its
    mean; what lies beyond is below the precision of a double.
    """
    total = wanted + others
    least, most = max(0, drawn - others), min(drawn, wanted)
    if least == most:
        return least
    mean = drawn * wanted / total
    reach = 12 * sqrt(mean * (others / total) * max(total - drawn, 1) / max(total - 1, 1)) + 12
    low, high = max(least, int(mean - reach)), min(most, int(mean + reach))
    logs = list(accumulate(
        (log((wanted - k) * (drawn - k)) - log((k + 1) * (others - drawn + k + 1)) for k in range(low, high)), initial=0.0))
    top = max(logs)
    sums = list(accumulate(exp(x - top) for x in logs))
    at = rng.random() * sums[-1]
    return low + next(i for i, s in enumerate(sums) if s >= at)


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; shards' sums differ by one at most."""
    rng, total = random.Random(seed), sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        line, left = [], sum(room)
        for s in range(shards):
            left -= room[s]
            line.append(hypergeometric(rng, room[s], left, n))
            n -= line[-1]
            room[s] -= line[-1]
        matrix.append(line)
    return matrix


def shuffled_into_shards(df: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """All rows of ``df`` with their ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Shards' row counts differ by one at most. Equal rows are separate rows;
    columns of ``df`` named shard or slot are replaced. The random numbers are
    stored with the rows once, so that a task run again gives the same result.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    rows = stored(df.select(F.struct(*kept).alias("row"), F.rand(seed).alias("order"), F.rand(seed + SEEDS_APART).alias("again"))
                  .sortWithinPartitions("order")
                  .select("row", "again", F.monotonically_increasing_id().alias("at")), "permuted")
    # The upper bits of the number are the partition, the lower 33 the place in it.
    rows = rows.select("row", "again", F.shiftright("at", 33).alias("part"),
                       F.col("at").bitwiseAND((1 << 33) - 1).alias("place"))
    counts = sorted((r.part, r["count"]) for r in rows.groupBy("part").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    sent = json.dumps([{"part": part, "ends": list(accumulate(line))} for (part, _), line in zip(counts, matrix)])
    ends = df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(sent), "array<struct<part: long, ends: array<long>>>")))

    blocks = max(1, -(-sum(n for _, n in counts) // (shards * BLOCK_ROWS)))
    dealt = rows.join(ends, "part").select(
        "row", "part", "place", "again", F.floor(F.col("again") * blocks).alias("block"),
        F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "block").orderBy("again", "part", "place")
    return (dealt.withColumn("rank", F.row_number().over(order)).join(offsets, ["shard", "block"])
            .select("row.*", "shard", (F.col("offset") + F.col("rank") - 1).alias("slot")))
