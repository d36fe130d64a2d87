"""Distinct counts over any span of days, from one stored summary for each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage

#: Size of a summary as a power of two: the standard error of a merged one is 0.8%, and it takes up to 16 KB.
SKETCH_SIZE = 14


def daily_sketches(df: DataFrame, day: str, value: str) -> DataFrame:
    """``(day, sketch)``: a summary of the distinct values of each day; summaries of days merge."""
    return df.where(F.col(day).isNotNull()).groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(value, SKETCH_SIZE).alias("sketch"))


def _merged(a: str, b: str) -> Column:
    return F.coalesce(F.hll_union(a, b), F.col(a), F.col(b))


def distinct_in_span(daily: DataFrame, first: str, last: str) -> float:
    """About how many different values the days from ``first`` to ``last`` have together."""
    held = daily.where(F.col("day").between(first, last)).agg(F.hll_union_agg("sketch").alias("sketch"))
    return float(held.select(F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))).first()[0])


def rolling_distinct(daily: DataFrame, days: int) -> DataFrame:
    """``(day, estimate)`` of the distinct values in the ``days`` that end with each day, for every day from
    the first to the last.

    Spans double until two of them, which may overlap, cover the whole one: about twice the logarithm of
    ``days`` merges for each day."""
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where("lo IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    held = cut_lineage(calendar.join(daily, "day", "left"))

    def with_earlier(spans: DataFrame, by: int) -> DataFrame:
        earlier = spans.select(F.date_add("day", by).alias("day"), F.col("sketch").alias("earlier"))
        return spans.join(earlier, "day", "left").select("day", _merged("sketch", "earlier").alias("sketch"))

    size = 1
    while 2 * size <= days:
        held, size = cut_lineage(with_earlier(held, size)), 2 * size
    if size < days:
        held = with_earlier(held, days - size)
    return held.select("day", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("estimate"))
