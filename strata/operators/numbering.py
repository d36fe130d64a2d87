"""Dense row numbering and global ranks that scale past one partition.

``row_number().over(Window.orderBy(...))`` with no partition runs in a single task. These helpers
instead range-partition the rows on the ordering, pin that partitioning with a reliable
checkpoint, number rows inside each partition and add the row counts of the partitions before
it. Only one row per partition ever meets in one place, so the work spreads over the cluster
while the numbering stays dense and follows the requested order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import cut_lineage, shuffle_partitions

ColumnLike = str | Column


def _cols(order: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _range_pinned(df: DataFrame, order: Sequence[ColumnLike], partitions: int | None) -> DataFrame:
    n = partitions or shuffle_partitions(df.sparkSession)
    cols = _cols(order)
    parted = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    return cut_lineage(parted)


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnLike],
    name: str = "row_num",
    start: int = 1,
    step: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start + step, ... following ``order`` over the whole frame.

    ``order`` should be a total order when the numbers must be reproducible; rows that tie on
    it may be numbered either way.
    """
    pinned = _range_pinned(df, order, partitions)
    pid = F.spark_partition_id()
    # The checkpointed rows come back in written order, so the generated id minus the
    # partition's base is the 0-based position inside the partition.
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    with_pos = pinned.withColumn("_pid", pid).withColumn("_local", local)
    counts = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to order in one place and to broadcast.
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_pid", F.coalesce(before, F.lit(0)).alias("_offset"))
    numbered = with_pos.join(F.broadcast(offsets), "_pid")
    value = F.lit(start) + F.lit(step) * (F.col("_offset") + F.col("_local"))
    return numbered.withColumn(name, value.cast("long")).drop("_pid", "_local", "_offset")


def global_rank(
    df: DataFrame,
    value: str,
    descending: bool = False,
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """``RANK()`` over the whole frame by one column: ties share the lowest position, gaps follow.

    Rows are counted by value where they lie; only the distinct values are put in order. A value's
    position follows from the counts before it, and is joined back to the rows, where adaptive
    execution can split a hot value's partition.
    """
    key = F.col("_value").desc() if descending else F.col("_value").asc()
    values = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    pinned = _range_pinned(values, [key], partitions).withColumn("_pid", F.spark_partition_id())
    earlier = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per partition: a bounded table, safe to order in one place and to broadcast.
    sizes = pinned.groupBy("_pid").agg(F.sum("_n").alias("_n"))
    offsets = sizes.select("_pid", earlier(Window.orderBy("_pid")).alias("_offset"))
    placed = pinned.withColumn("_before", earlier(Window.partitionBy("_pid").orderBy(key))).join(F.broadcast(offsets), "_pid")
    first = placed.select("_value", (F.col("_offset") + F.col("_before") + 1).cast("int").alias(name))
    return df.join(first, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")


def ntile_global(
    df: DataFrame,
    order: Sequence[ColumnLike],
    buckets: int,
    name: str = "ntile",
    partitions: int | None = None,
) -> DataFrame:
    """``NTILE(buckets)`` over the whole frame: sizes differ by at most one, larger groups first."""
    numbered = number_rows(df, order, name="_pos", start=0, partitions=partitions)
    total = numbered.agg(F.count(F.lit(1)).alias("_total"))
    q = F.floor(F.col("_total") / buckets)
    rem = F.col("_total") - q * buckets
    big = rem * (q + 1)
    pos = F.col("_pos")
    tile = F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
        rem + F.floor((pos - big) / F.greatest(q, F.lit(1))) + 1
    )
    return (
        numbered.crossJoin(F.broadcast(total))
        .withColumn(name, tile.cast("int"))
        .drop("_pos", "_total")
    )


def dense_ids(df: DataFrame, col: str, name: str = "id", start: int = 1, buckets: int | None = None) -> DataFrame:
    """Distinct values of ``col`` (one row each) numbered ``start, start + 1, ...`` in an order
    fixed by hashing, not by value.

    Rows are spread over ``buckets`` by a hash of the value, numbered by value inside each
    bucket, and shifted by the sizes of the buckets before them - one row per bucket meets in
    one place. The hash is deterministic, so recomputing any part gives the same ids without a
    checkpoint; use it where which id goes to which value is free (surrogate keys).
    """
    n = buckets or shuffle_partitions(df.sparkSession)
    keyed = df.withColumn("_b", F.pmod(F.xxhash64(F.col(col)), F.lit(n)))
    local = F.row_number().over(Window.partitionBy("_b").orderBy(col)) - 1
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_b", F.coalesce(before, F.lit(0)).alias("_offset"))
    numbered = keyed.withColumn("_local", local).join(F.broadcast(offsets), "_b")
    return numbered.withColumn(name, (F.lit(start) + F.col("_offset") + F.col("_local")).cast("long")).drop("_b", "_local", "_offset")
