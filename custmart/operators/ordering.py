"""Global ordering, gap-free numbering and top-n per group.

``assign_positions`` gives every row its 1-based place in a total order
without moving all rows into one partition: the rows are range-partitioned
and sorted by the order, the result is checkpointed so that the sampled
range boundaries cannot change between jobs, every partition is counted, and
each row's position is its partition's running offset plus its index inside
the partition. Only one count per partition reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custmart.config import work_root
from custmart.operators.columns import require_columns

# Distinct values that one task sums up in order.
VALUES_AT_ONCE = 100_000

_PARTITION = "__partition"
_INDEX = "__index"
_TIE = "__tie"
_TIE_SEED = 20260615


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                     start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start``, ``start + 1``, ... following ``order``, with no gaps.

    Strings in ``order`` sort ascending with nulls first; pass Columns such as
    ``F.col("x").desc_nulls_last()`` for other directions. Rows equal in every
    order column are interchangeable, so when the order covers every column
    the result does not depend on the input's partitioning or row order.
    """
    spark = df.sparkSession
    work_root(spark)
    # Rows equal in every order column may take any relative order, so a random
    # last key lets range partitioning split a large group of equal keys.
    columns = [*_order_columns(order), F.col(_TIE)]
    # Range partitioning samples its input in one job and shuffles it in the
    # next; keeping the input cached lets both read it once.
    source = df.withColumn(_TIE, F.rand(seed=_TIE_SEED)).persist(StorageLevel.MEMORY_AND_DISK)
    # Without an explicit count, adaptive execution sizes the range partitions to
    # the data; it only merges neighbouring ranges, so the order is kept.
    ranged = (source.repartitionByRange(partitions, *columns) if partitions
              else source.repartitionByRange(*columns))
    ordered = ranged.sortWithinPartitions(*columns)
    pinned = ordered.checkpoint(eager=True)
    source.unpersist()
    located = pinned.withColumns({
        _PARTITION: F.spark_partition_id(),
        _INDEX: F.monotonically_increasing_id()
        - F.shiftleft(F.spark_partition_id().cast("bigint"), 33),
    })
    sizes = sorted(tuple(r) for r in pinned.groupBy(F.spark_partition_id().alias("p")).count()
                   .collect())
    offsets, running = [], 0
    for partition, size in sizes:
        offsets.append((int(partition), running))
        running += int(size)
    if not offsets:
        return pinned.withColumn(name, F.lit(None).cast("bigint")).select(name, *df.columns)
    offset_table = spark.createDataFrame(offsets, f"{_PARTITION} int, __offset bigint")
    positioned = located.join(F.broadcast(offset_table), _PARTITION).withColumn(
        name, (F.col("__offset") + F.col(_INDEX) + F.lit(start)).cast("bigint"))
    return positioned.select(name, *df.columns)


def row_number_within(df: DataFrame, key: str, order: Sequence[Column | str],
                      name: str = "row_number") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order``; ties get distinct numbers.

    Built on ``assign_positions`` over (key, order): a row's number is its
    global position minus its key's first position, plus one. The first
    positions are a partial aggregate joined back on the key, so a key with
    a large share of the rows is never handled by one window task.
    """
    require_columns(df, [key])
    placed = assign_positions(df, [F.col(key).asc_nulls_first(), *_order_columns(order)],
                              name="__pos", start=0)
    firsts = placed.groupBy(F.col(key).alias("__key")).agg(F.min("__pos").alias("__first"))
    joined = placed.join(firsts, placed[key].eqNullSafe(firsts["__key"]), "inner")
    return joined.select(*df.columns,
                         (F.col("__pos") - F.col("__first") + 1).cast("int").alias(name))


def rows_before(df: DataFrame, column: str, order: Column, name: str) -> DataFrame:
    """For each distinct value of ``column``, the rows whose value comes strictly before it in ``order``.

    Values are counted before they are sorted, and only one sum per partition
    reaches the Spark driver.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("__rows"))
    placed = assign_positions(counts, [order], name="__pos", start=0).withColumn(
        _PARTITION, F.floor(F.col("__pos") / VALUES_AT_ONCE))
    sums = placed.groupBy(_PARTITION).agg(F.sum("__rows").alias("__sum"))
    earlier = sums.select(_PARTITION, (F.sum("__sum").over(Window.orderBy(_PARTITION)) - F.col("__sum")).alias("__offset"))
    inside = F.sum("__rows").over(Window.partitionBy(_PARTITION).orderBy("__pos")) - F.col("__rows")
    return placed.withColumn("__inside", inside).join(earlier, _PARTITION).select(
        column, (F.col("__offset") + F.col("__inside")).alias(name))


def top_n_to_columns(df: DataFrame, key: str, value: str, order: Column,
                     names: Sequence[str]) -> DataFrame:
    """Put each key's first ``len(names)`` values in ``order`` side by side.

    One row per distinct key; a missing rank gives null. The rank filter lets
    Spark cut each group to n rows before and after the shuffle, so even a
    very large group sends at most n rows per map task.
    """
    require_columns(df, [key, value])
    n = len(names)
    ranked = df.select(key, value, F.row_number().over(
        Window.partitionBy(key).orderBy(order)).alias("__rank")).where(F.col("__rank") <= n)
    return ranked.groupBy(key).agg(*[
        F.max(F.when(F.col("__rank") == i + 1, F.col(value))).alias(names[i]) for i in range(n)])


class KeyPoolTooSmall(ValueError):
    """The allocated key pool holds fewer keys than there are rows."""


def assign_from_pool(df: DataFrame, order: Sequence[Column | str], pool: DataFrame,
                     pool_key: str, name: str) -> DataFrame:
    """Key rows from an allocated pool: the i-th row in ``order`` gets the i-th smallest key.

    The pool's keys may come in any order and may have gaps; nulls and
    repeats are ignored. Fails when the pool holds fewer keys than rows.
    Both sides are numbered with ``assign_positions`` and equi-joined on
    the position, so neither is gathered in one place.
    """
    require_columns(pool, [pool_key])
    rows = assign_positions(df, order, name="__slot", start=0)
    keys = pool.select(F.col(pool_key).cast("bigint").alias("__key")).where(
        F.col("__key").isNotNull()).distinct()
    numbered_keys = assign_positions(keys, ["__key"], name="__slot", start=0)
    needed, available = rows.count(), numbered_keys.count()
    if available < needed:
        raise KeyPoolTooSmall(f"key pool holds {available} keys for {needed} rows")
    keyed = rows.join(numbered_keys, "__slot")
    return keyed.select(F.col("__key").alias(name), *df.columns)
