"""Relational building blocks: filters, joins, subqueries, aggregates, reshaping and set
operations, with the NULL rules of the SQL they come from.

Many are one Spark call; the functions exist where a rule differs from the obvious call
(anti-join keeps NULL keys, ``INTERSECT`` written as a join never matches NULL, a
pre-filtered left join keeps every left row, ...). Scalars computed from the data stay in
the plan (one-row aggregates joined back), never fetched to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def _keys(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


#: Rows that a task of :func:`deal` gets, about.
ROWS_A_TASK = 500_000


def deal(df: DataFrame, on: Keys, rows: int, cell: str | None = None) -> DataFrame:
    """``df``, of ``rows`` rows, dealt by ``on`` over as many partitions as keep each small.

    Spark sizes partitions by their compressed bytes, and a task that groups or sorts well compressed
    rows needs many times these. Dealt rows keep its memory the same however many there are.

    With ``cell``, ``on`` names two columns: the first picks a run of partitions, the second one of the run. The
    rows of one value then lie in about as many partitions as the square root of their number, in either column,
    not in all. The partition's number becomes the column ``cell``; group by it too, to count rows where they lie."""
    if cell is None:
        return df.repartition(rows // ROWS_A_TASK + 1, *_keys(on))
    first, second = _keys(on)
    # Runs of partitions differ more in size than single ones, so tasks get a tenth less on average.
    parts = (rows + rows // 10) // ROWS_A_TASK + 1
    run = math.ceil(math.sqrt(parts))
    place = F.pmod(F.hash(first), F.lit(parts))
    start = place - place % run
    placed = df.withColumn(cell, start + F.pmod(F.hash(second), F.least(F.lit(run), parts - start)))
    return placed.repartitionById(parts, F.col(cell))


# Projection and filtering.


def filter_expr(df: DataFrame, text: str) -> DataFrame:
    """Predicate given as Spark SQL text, e.g. ``"salary > 1000 AND hired >= DATE'2020-01-01'"``."""
    return df.where(F.expr(text))


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how="any", subset=list(subset) if subset else None)


def fill_mean(df: DataFrame, col: str) -> DataFrame:
    """Missing values take the mean of the present ones (a one-row aggregate, broadcast)."""
    mean = df.agg(F.avg(col).alias("_mean"))
    return df.crossJoin(F.broadcast(mean)).withColumn(col, F.coalesce(F.col(col), F.col("_mean"))).drop("_mean")


def case_when(branches: Sequence[tuple[Column, Column | object]], default: Column | object | None = None) -> Column:
    """``CASE``: first true branch wins; NULL conditions fall through; no default gives NULL."""
    expr = None
    for cond, value in branches:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    assert expr is not None
    return expr.otherwise(default) if default is not None else expr


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """First row per key in an explicit order (``dropDuplicates`` keeps an arbitrary one).
    A grouped ``min`` over a struct led by the order columns: partially aggregated, no sort
    of whole groups."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_f"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_f.{c}") for c in df.columns])


# Joins and subqueries.


def join(df: DataFrame, right: DataFrame, on: Keys | Column, how: str = "inner") -> DataFrame:
    """Inner, left, right, full, semi and anti joins; Spark picks the algorithm."""
    return df.join(right, on, how)


def join_bridge(df: DataFrame, bridge: DataFrame, right: DataFrame, left_on: Keys, right_on: Keys) -> DataFrame:
    """Many-to-many through a link table (users, user_roles, roles): two inner joins."""
    return df.join(bridge, left_on).join(right, right_on)


def join_left_prefiltered(df: DataFrame, right: DataFrame, on: Keys, pred: Column) -> DataFrame:
    """Filter the right side first, so every left row survives."""
    return df.join(right.where(pred), on, "left")


def join_left_postfiltered(df: DataFrame, right: DataFrame, on: Keys, pred: Column) -> DataFrame:
    """Matches passing ``pred`` plus left rows with no match at all; left rows whose matches
    all fail disappear (a WHERE after an outer join)."""
    marked = right.withColumn("_m", F.lit(True))
    return df.join(marked, on, "left").where(pred | F.col("_m").isNull()).drop("_m")


def join_match_flag(df: DataFrame, right: DataFrame, on: Keys, pred: Column, flag: str = "has_match") -> DataFrame:
    """``Yes``/``No`` for having a match that passes ``pred``; one row per match."""
    marked = right.where(pred).withColumn("_m", F.lit(True))
    return df.join(marked, on, "left").withColumn(flag, F.when(F.col("_m"), "Yes").otherwise("No")).drop("_m")


def join_not_equal(df: DataFrame, right: DataFrame, a: str, b: str) -> DataFrame:
    """Theta join on ``!=`` (nearly the full product). ``right`` is broadcast only after
    counting it; a large ``right`` makes this a nested-loop join over the product."""
    from strata.operators.warehouse import join_checked

    return join_checked(df, right, F.col(a) != F.col(b))


#: Sizes of blocks of days, as powers of two; the largest holds 11,000 years.
BLOCK_SIZES = 22


def day_blocks(lo: Column, hi: Column) -> Column:
    """The days from ``lo`` to ``hi`` as few blocks ``(size, number)`` of a power of two of days, none overlapping.

    At each size at most one block is taken from either end, so 50 years have under 30 blocks."""
    first, end = F.unix_date(lo), F.unix_date(hi) + 1

    def at(size: Column) -> Column:
        from_ = -F.call_function("shiftright", -first, size)
        to = F.call_function("shiftright", end, size)
        odd = from_.bitwiseAND(1)
        left = F.when((odd == 1) & (from_ < to), F.struct(size.alias("size"), from_.alias("number")))
        right = F.when((to.bitwiseAND(1) == 1) & (from_ + odd < to), F.struct(size.alias("size"), (to - 1).alias("number")))
        return F.array(left, right)

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1)), at)))


def join_range(
    points: DataFrame, intervals: DataFrame, point: str, lo: str, hi: str, inclusive: bool = True, on: Sequence[str] = ()
) -> DataFrame:
    """Points inside date intervals, of the same ``on`` if given, without a nested loop.

    With ``on``, the different days of each key are compared with the key's own intervals. Without, intervals
    are cut into few blocks of days, and each different day is looked up once in a block of each size. The
    points meet only the intervals that hold their day."""
    keys = list(on)
    proper = intervals.where(F.col(lo) <= F.col(hi))
    day = F.to_date(point)
    days = points.select(*keys, day.alias("_day")).where("_day IS NOT NULL").distinct()
    if keys:
        held = days.join(proper, keys).where(F.col("_day").between(F.to_date(lo), F.to_date(hi)))
    else:
        held = _held_days(days, proper, lo, hi)
    inside = (F.col(point) >= F.col(lo)) & (F.col(point) <= F.col(hi)) if inclusive else (F.col(point) > F.col(lo)) & (F.col(point) < F.col(hi))
    return points.withColumn("_day", day).join(held, [*keys, "_day"]).where(inside).drop("_day")


def _held_days(days: DataFrame, intervals: DataFrame, lo: str, hi: str) -> DataFrame:
    """Each ``_day`` with the intervals that hold it."""
    blocks = intervals.withColumn("_block", F.explode(day_blocks(F.to_date(lo), F.to_date(hi))))
    of = lambda size: F.struct(size.alias("size"), F.call_function("shiftright", F.unix_date("_day"), size).alias("number"))
    probes = days.withColumn("_block", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1)), of)))
    return probes.join(blocks, "_block").drop("_block")


def join_prefix(df: DataFrame, prefixes: DataFrame, col: str, prefix_col: str) -> DataFrame:
    """``col LIKE prefix + '%'``: an equi-join on the leading substring, one join per distinct
    prefix length (prefix lengths are few), so a row may match several prefixes."""
    lengths = [r[0] for r in prefixes.select(F.length(prefix_col)).distinct().collect()]
    out = None
    for n in lengths:
        p = prefixes.where(F.length(prefix_col) == n)
        part = df.withColumn("_p", F.substring(col, 1, n)).join(p.withColumnRenamed(prefix_col, "_p"), "_p").withColumn(prefix_col, F.col("_p")).drop("_p")
        out = part if out is None else out.unionByName(part)
    return out if out is not None else df.limit(0).withColumn(prefix_col, F.lit(None).cast("string"))


def join_self_compare(df: DataFrame, key: str, parent: str, value: str) -> DataFrame:
    """Rows whose ``value`` exceeds their parent row's (people earning more than their
    manager), as an equi-join on the parent key."""
    p = df.select(F.col(key).alias("_pk"), F.col(value).alias("_pv"))
    return df.join(p, F.col(parent) == F.col("_pk")).where(F.col(value) > F.col("_pv")).drop("_pk", "_pv")


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """All rows equal to the global maximum, ties included (scalar subquery kept in the plan)."""
    top = df.agg(F.max(col).alias("_max"))
    return df.join(F.broadcast(top), F.col(col) == F.col("_max")).drop("_max")


def previous_value(df: DataFrame, key: str, seq: str, col: str, name: str | None = None) -> DataFrame:
    """Correlated "previous version" lookup, as ``lag`` over the key in sequence order."""
    from pyspark.sql import Window

    return df.withColumn(name or f"prev_{col}", F.lag(col).over(Window.partitionBy(key).orderBy(seq)))


# Aggregation and reshaping.


def count_histogram(df: DataFrame, key: str, col: str) -> DataFrame:
    """Number of keys for each distinct count of ``col`` per key."""
    per = df.groupBy(key).agg(F.count_distinct(col).alias("n"))
    return per.groupBy("n").agg(F.count(F.lit(1)).alias("keys"))


def filter_groups(df: DataFrame, keys: Sequence[str], pred: Column, aggs: Sequence[Column]) -> DataFrame:
    """All rows of the groups whose aggregates pass ``pred``."""
    good = df.groupBy(*keys).agg(*aggs).where(pred).select(*keys)
    return df.join(good, list(keys), "left_semi")


def reduce_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum(value).alias(value))


def pivot(df: DataFrame, keys: Sequence[str], col: str, values: Sequence, agg: Column) -> DataFrame:
    """Listed values become columns (listing them avoids a pass to find them)."""
    return df.groupBy(*keys).pivot(col, list(values)).agg(agg)


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """Columns to rows, dropping NULLs as ``UNPIVOT`` does."""
    return df.unpivot(list(ids), list(cols), name, value).where(F.col(value).isNotNull())


# Set operations.


def union_distinct(df: DataFrame, other: DataFrame) -> DataFrame:
    return df.union(other).distinct()


def intersect_keys(df: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Distinct keys present in both, as a semi-join: NULL never matches."""
    k = _keys(on)
    return df.select(*k).distinct().join(other.select(*k), k, "left_semi")


def except_keys(df: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Distinct keys only on the left, as an anti-join: a NULL key survives."""
    k = _keys(on)
    return df.select(*k).distinct().join(other.select(*k), k, "left_anti")
