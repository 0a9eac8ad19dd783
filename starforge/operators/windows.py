"""Ordered operators: latest row per key, dense keys, and the next row,
previous row and position of each row within a key.

None of them sorts a whole table, or a whole key, in one task.
``latest_per_key`` is an aggregate with a partial step before the shuffle,
so a key that holds a large share of the rows is reduced on every map task
first.  ``surrogate_key``, ``next_in_order`` and ``position_in_order``
range-partition on the whole sort order, so a large key spans several
tasks, and stitch the ranges together with small tables of one row per
partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.text import fold
from starforge.session import checkpoint_root


def _descending_key(df: DataFrame, name: str) -> Column:
    """A value that sorts ascending in the order of ``name`` descending."""
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype == "date":
        return -F.unix_date(c)
    if dtype.startswith("timestamp"):
        return -F.unix_micros(c.cast("timestamp"))
    if dtype in ("tinyint", "smallint", "int", "bigint", "float", "double") or dtype.startswith("decimal"):
        return -c
    raise TypeError(f"latest_per_key orders by a date, timestamp or number, not {dtype}")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str,
                   tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the largest ``order`` value, NULLs last.

    Ties go to the smallest ``tiebreak`` columns (default: the remaining
    columns in schema order), ascending with NULLs first.  Exact repeated rows
    collapse.  Implemented as ``min(struct(...))`` per key, so a partial
    aggregate runs before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    tiebreak = list(rest if tiebreak is None else tiebreak)
    payload = [c for c in df.columns if c not in keys]
    sort_struct = F.struct(
        F.col(order).isNull().alias("__null_order"),
        _descending_key(df, order).alias("__order"),
        *[F.col(c).alias(f"__tb_{i}") for i, c in enumerate(tiebreak)],
        *[F.col(c).alias(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.min(sort_struct).alias("__best"))
    return best.select(*[F.col(k) for k in keys],
                       *[F.col(f"__best.{c}").alias(c) for c in payload]).select(df.columns)


def _pinned(df: DataFrame, num_partitions: int | None, order: Sequence[Column],
            number: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows range-partitioned by ``order``, numbered by ``number`` and checkpointed.

    Range boundaries come from sampling, and two separately planned jobs over
    the same plan may sample differently (Spark re-samples skewed input with
    a plan-dependent seed).  The per-partition counts or first rows and the
    rows themselves must agree on one partitioning, so the rows are written
    once to the shared checkpoint folder and every later step reads them.

    Sampling and writing both read ``df``.  It is kept by the executors in
    between (on disk where memory is short), so its plan runs once; parts that
    a lost executor held are computed anew.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    held_before = df.storageLevel != StorageLevel.NONE
    held = df if held_before else df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return number(held.repartitionByRange(n, *order)).checkpoint(eager=True)
    finally:
        if not held_before:
            held.unpersist()


def _sort_orders(order: Sequence[str], reverse: bool) -> list[Column]:
    if reverse:
        return [F.col(c).desc_nulls_last() for c in order]
    return [F.col(c).asc_nulls_first() for c in order]


def _ranged_by_key(df: DataFrame, key: Column, order: Sequence[str], reverse: bool,
                   num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned on ``(key, *order)`` with ``__key`` and ``__part``,
    checkpointed so every later step sees the same partitioning."""
    sort = [F.col("__key").asc_nulls_first(), *_sort_orders(order, reverse)]
    return _pinned(df.withColumn("__key", key), num_partitions, sort,
                   lambda ranged: ranged.withColumn("__part", F.spark_partition_id()))


def next_in_order(df: DataFrame, key: Column, order: Sequence[str], value: str,
                  name: str, num_partitions: int | None = None,
                  reverse: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the next row with the same ``key`` when rows
    are ordered by the ``order`` columns (ascending, NULLs first).  With
    ``reverse`` the order is descending with NULLs last, which makes the
    result the previous row's value in the ascending order.

    Equivalent to ``lead(value).over(partitionBy(key).orderBy(order))`` but
    without sending all rows of a key to one task.  Rows are range-partitioned
    on ``(key, *order)``, so a key with a huge number of rows spans several
    partitions.  Inside a partition the lead comes from a window over
    ``(partition, key)``; the last row of a partition takes its successor from
    a table holding the first row of each partition (one row per partition,
    so broadcasting it is bounded by the partition count).
    """
    sort = _sort_orders(order, reverse)
    ranged = _ranged_by_key(df, key, order, reverse, num_partitions)
    local = Window.partitionBy("__part", "__key").orderBy(*sort)
    with_local = (ranged.withColumn("__local_next", F.lead(F.col(value)).over(local))
                  .withColumn("__last", F.lead(F.lit(1)).over(local).isNull()))
    # The first row of each partition in the sort order.  Keys ascend with
    # NULL first; within a key the order ascends with NULLs first, or with
    # ``reverse`` descends with NULLs last.  min(struct) / max(struct) give
    # exactly those orders, NULL fields counting as smallest.
    fields = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      F.col(value).alias("v"))
    if not reverse:
        firsts = ranged.groupBy("__part").agg(
            F.min(F.struct(F.col("__key").isNotNull().alias("kn"), F.col("__key").alias("k"),
                           fields.alias("f"))).alias("__first"))
        firsts = firsts.select("__part", F.col("__first.k").alias("__fk"),
                               F.col("__first.f.v").alias("__fv"))
    else:
        smallest = ranged.groupBy("__part").agg(
            F.min(F.struct(F.col("__key").isNotNull().alias("kn"), F.col("__key").alias("k")))
            .getField("k").alias("__k0"))
        firsts = (ranged.join(F.broadcast(smallest), "__part")
                  .where(F.col("__key").eqNullSafe(F.col("__k0")))
                  .groupBy("__part").agg(F.first("__k0").alias("__fk"),
                                         F.max(fields).getField("v").alias("__fv")))
    by_part = Window.orderBy("__part")
    successor = firsts.select(
        "__part",
        F.lead(F.col("__fk")).over(by_part).alias("__next_key"),
        F.lead(F.col("__fv")).over(by_part).alias("__next_value"))
    joined = with_local.join(F.broadcast(successor), "__part", "left")
    crosses = F.col("__last") & F.col("__next_key").eqNullSafe(F.col("__key"))
    carried = F.when(crosses, F.col("__next_value")).otherwise(F.col("__local_next"))
    return joined.select(*[F.col(c) for c in df.columns], carried.alias(name))


def position_in_order(df: DataFrame, key: Column, order: Sequence[str], name: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row among the rows of its
    ``key`` ordered by ``order`` (ascending, NULLs first), like ``row_number``.

    Distributed like ``next_in_order``: a position is the row's position in
    its (partition, key) group plus the key's row count in earlier
    partitions.  Those counts are summed by a window that holds at most one
    row per partition for each key.
    """
    sort = _sort_orders(order, False)
    ranged = _ranged_by_key(df, key, order, False, num_partitions)
    local = ranged.withColumn("__local_pos", F.row_number().over(
        Window.partitionBy("__part", "__key").orderBy(*sort)))
    counts = ranged.groupBy("__part", "__key").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("__key").orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.col("__key").alias("__k"),
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    joined = local.join(offsets, (local["__part"] == offsets["__part"])
                        & local["__key"].eqNullSafe(offsets["__k"]))
    position = (F.col("__local_pos") + F.col("__before")).cast("int")
    return joined.select(*[F.col(c) for c in df.columns], position.alias(name))


def derive_end_date(df: DataFrame, key: str, start: str, tiebreak: Sequence[str],
                    end_name: str = "__end") -> DataFrame:
    """End each version the day before the next version of its key starts.

    Versions of one ``fold(key)`` are ordered by ``start`` then ``tiebreak``
    ascending with NULLs first; the last version stays open (NULL).

    Only the last of the versions that start together is followed by a later
    start.  So the distinct starts of a key are put in order, at most one for
    each day or time however many versions there are, and the versions look up
    theirs.  Exact repeats are counted and given back one after the other.
    """
    rest = [c for c in df.columns if c != start and c not in tiebreak]
    version = F.struct(*tiebreak, *rest)
    versions = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
                .withColumn("__key", fold(F.col(key))))
    later = Window.partitionBy("__of_key").orderBy(F.col("__of_start").asc_nulls_first())
    starts = (versions.groupBy(F.col("__key").alias("__of_key"), F.col(start).alias("__of_start"))
              .agg(F.max(version).alias("__last"))
              .withColumn("__later_start", F.lead("__of_start").over(later)))
    joined = versions.join(starts, F.col("__key").eqNullSafe(F.col("__of_key"))
                           & F.col(start).eqNullSafe(F.col("__of_start")))
    is_last = (F.col("__copy") == F.col("__copies")) & version.eqNullSafe(F.col("__last"))
    following = F.when(is_last, F.col("__later_start")).otherwise(F.col(start))
    return (joined.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
            .select(*df.columns, F.date_sub(following.cast("date"), 1).alias(end_name)))


def surrogate_key(df: DataFrame, order: Sequence[Column], name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in the global order ``order`` (dense, no gaps).

    The rows are range-partitioned on the full sort order and sorted within
    each range; a row's number is its position in its range plus the row count
    of all earlier ranges.  The table of per-range counts has one row per
    partition, so broadcasting it is bounded by the partition count, not by
    the data.  ``order`` should be a total order up to exact repeats.
    """
    ranged = _pinned(df, num_partitions, order, lambda ranged: ranged.sortWithinPartitions(*order)
                     .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = (ranged.withColumn("__part", F.shiftright(F.col("__mid"), 33))
              .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"))
    numbered = ranged.join(F.broadcast(offsets), "__part")
    key = (F.col("__offset") + F.col("__pos") + F.lit(1)).cast("bigint").alias(name)
    return numbered.select(key, *[F.col(c) for c in df.columns])
