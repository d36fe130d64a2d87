"""Validity histories: versions of a key with ``[start, end]`` dates, both ends inclusive, and a
NULL end for the open (current) version.

Per-day questions (overlaps, gaps) are answered from the interval boundaries first - a sweep
over at most two events per version - and only the answer days are expanded, so a version
spanning years is never exploded into one row per day unless those days are the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of(df: DataFrame, day: str, start: str = "start_date", end: str = "end_date", open_ended: bool = True) -> DataFrame:
    """Versions valid on ``day``; with ``open_ended=False`` open versions are left out."""
    d = F.lit(day).cast("date")
    covers_end = F.col(end) >= d
    if open_ended:
        covers_end = covers_end | F.col(end).isNull()
    return df.where((F.col(start) <= d) & covers_end)


def current(df: DataFrame, end: str = "end_date") -> DataFrame:
    return df.where(F.col(end).isNull())


def missing_at(df: DataFrame, key: str, day: str, now: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Keys with history but no version covering ``day``; an open end counts as ``now``."""
    d = F.lit(day).cast("date")
    covers = (F.col(start) <= d) & (d <= F.coalesce(F.col(end), F.lit(now).cast("date")))
    per = df.groupBy(key).agg(F.max(covers).alias("_covered"))
    return per.where(~F.col("_covered")).select(key)


def multiple_current(df: DataFrame, key: str, end: str = "end_date") -> DataFrame:
    per = df.where(F.col(end).isNull()).groupBy(key).agg(F.count(F.lit(1)).alias("open_versions"))
    return per.where(F.col("open_versions") > 1)


def overlap_days(df: DataFrame, key: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """``(key, day, versions)`` for days covered by two or more closed versions of a key.

    Each closed version adds +1 on its start day and -1 on the day after its end; a running
    sum over these boundaries gives the coverage of each segment between boundaries, and only
    segments covered twice or more are expanded to days.
    """
    closed = df.where(F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
    bounds = closed.select(key, F.col(start).alias("_d"), F.lit(1).alias("_delta")).unionByName(
        closed.select(key, F.date_add(end, 1).alias("_d"), F.lit(-1).alias("_delta"))
    )
    per_day = bounds.groupBy(key, "_d").agg(F.sum("_delta").alias("_delta"))
    w = Window.partitionBy(key).orderBy("_d")
    segments = per_day.select(
        key,
        F.col("_d").alias("_from"),
        F.sum("_delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("versions"),
        F.lead("_d").over(w).alias("_next"),
    ).where((F.col("versions") > 1) & F.col("_next").isNotNull())
    days = F.explode(F.sequence(F.col("_from"), F.date_sub("_next", 1))).alias("day")
    return segments.select(key, days, F.col("versions").cast("long").alias("versions"))


def gap_days_before_current(df: DataFrame, key: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Days strictly between each open version's start and its predecessor's end (versions in
    start order); earlier gaps are not reported and touching or overlapping versions give none."""
    w = Window.partitionBy(key).orderBy(start)
    v = df.select(key, start, end, F.lag(end).over(w).alias("_prev_end"), F.lag(start).over(w).alias("_prev_start"))
    gaps = v.where(
        F.col(end).isNull() & F.col("_prev_start").isNotNull() & F.col("_prev_end").isNotNull()
        & (F.datediff(start, "_prev_end") > 1)
    )
    days = F.explode(F.sequence(F.date_add("_prev_end", 1), F.date_sub(start, 1))).alias("day")
    return gaps.select(key, days)


def nth_version(df: DataFrame, key: str, n: int, value: str, start: str = "start_date") -> DataFrame:
    """Each key's ``n``-th version in start order with the previous version's ``value`` and the
    absolute change. Only the first ``n`` rows per key are kept by the window."""
    w = Window.partitionBy(key).orderBy(start)
    v = df.select("*", F.row_number().over(w).alias("_rn"), F.lag(value).over(w).alias("previous_" + value.split("_")[-1]))
    return v.where(F.col("_rn") == n).drop("_rn")


def month_sequence(lo: Column, hi: Column) -> Column:
    """Every month start from ``lo``'s month to ``hi``'s month, inclusive."""
    return F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH"))
