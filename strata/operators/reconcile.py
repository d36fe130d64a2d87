"""Differences between two tables that should hold the same rows.

Both tables are summed up by ranges of keys in a tree of digests. Equal digests mean equal rows, so
from the top down only ranges that differ are looked into, and only their rows are joined. Tables that
agree nearly everywhere cost one scan each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.quality import row_digest
from strata.operators.warehouse import join_checked
from strata.session import cut_lineage

#: Keys in the smallest range, and ranges under each one of the next level.
RANGE_KEYS = 256
FAN_OUT = 256
#: Levels above the smallest ranges.
LEVELS = 2


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def range_digests(df: DataFrame, key: str, range_keys: int = RANGE_KEYS) -> DataFrame:
    """``(range, digest)`` of the rows of each run of ``range_keys`` whole-number keys."""
    rows = df.select(F.floor(F.col(key) / range_keys).alias("range"), row_digest(df).alias("_row"))
    return rows.groupBy("range").agg(F.struct(F.count("*").alias("n"), F.bit_xor("_row.a").alias("a"), F.bit_xor("_row.b").alias("b")).alias("digest"))


def _parents(digests: DataFrame) -> DataFrame:
    both = [F.bit_xor(F.xxhash64("range", f"digest.{c}")).alias(c) for c in "ab"]
    return digests.groupBy(F.floor(F.col("range") / FAN_OUT).alias("range")).agg(F.struct(F.sum("digest.n").alias("n"), *both).alias("digest"))


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """Ranges whose digests differ, or that one side lacks; found from the top of the tree down."""
    trees = [[cut_lineage(side)] for side in (left, right)]
    for tree in trees:
        for _ in range(LEVELS):
            tree.append(_parents(tree[-1]))
    wanted = None
    for a, b in reversed(list(zip(*trees))):
        if wanted is not None:
            up = F.floor(F.col("range") / FAN_OUT) == F.col("parent")
            parents = wanted.select(F.col("range").alias("parent"))
            a, b = (join_checked(side, parents, up, "left_semi") for side in (a, b))
        both = a.join(b.withColumnRenamed("digest", "other"), "range", "full")
        wanted = both.where(~_same("digest", "other")).select("range")
    return wanted


def differing_rows(left: DataFrame, right: DataFrame, key: str, range_keys: int = RANGE_KEYS) -> DataFrame:
    """``(key, left, right)`` for each key that has different rows on both sides, or a row on one only.

    Both tables have the same columns, of which ``key`` is a whole number, never null and unique;
    ``left`` and ``right`` hold the other columns, NULL where the side lacks the key. Nulls equal each
    other."""
    rest = [c for c in left.columns if c != key]
    right = right.select(*(F.col(c).cast(left.schema[c].dataType).alias(c) for c in left.columns))
    ranges = cut_lineage(differing_ranges(range_digests(left, key, range_keys), range_digests(right, key, range_keys)))
    of = F.floor(F.col(key) / range_keys) == F.col("range")
    left, right = (join_checked(side, ranges, of, "left_semi").select(key, F.struct(*rest).alias(name)) for side, name in ((left, "left"), (right, "right")))
    return left.join(right, key, "full").where(~_same("left", "right"))
