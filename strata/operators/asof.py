"""The latest earlier row of another kind, for every row of a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_latest_other(df: DataFrame, key: str, at: str, kind: str, tie: str, name: str = "prior") -> DataFrame:
    """Adds the struct ``name`` (``at``, ``tie``, ``kind``): of the rows of the same ``key`` with a strictly
    earlier ``at`` and another ``kind``, the one with the latest ``at``, then the highest ``tie`` and ``kind``.

    ``key``, ``at`` and ``kind`` are never null. In order of time each row carries the latest row before it and
    the latest one before that of another kind; one of the two is the answer. A key is cut into days, so a
    busy key is spread over many tasks, and the last rows of its days are carried on among themselves.
    """
    this = F.struct(*(F.col(c) for c in (at, tie, kind)))
    day = F.to_date(at)
    in_day_order = F.hour(at) * 3600 + F.minute(at) * 60 + F.date_part(F.lit("SECOND"), at)
    rows = df.withColumns({"_this": this, "_day": day, "_at": (in_day_order * 1_000_000).cast("long")})
    in_day = Window.partitionBy(key, "_day")
    ordered = in_day.orderBy(*(F.col(f"_this.{c}").asc_nulls_first() for c in (at, tie, kind)))
    kind_of = lambda row: row.getField(kind)

    # Where a run of one kind begins, the row before it is the latest of another kind for the whole run.
    rows = rows.withColumn("_before", F.lag("_this").over(ordered))
    turn = F.when(kind_of(F.col("_before")) != F.col(kind), F.col("_before"))
    rows = rows.withColumn("_other", F.last(turn, ignorenulls=True).over(ordered))

    state = F.max_by(F.struct("_this", "_other"), F.col("_this"))
    days = rows.groupBy(key, "_day").agg(state.alias("_end")).select(key, "_day", F.col("_end._this").alias("_last"), F.col("_end._other").alias("_other"))
    by_day = Window.partitionBy(key).orderBy("_day")
    yesterday = F.lag("_last").over(by_day)
    days = days.withColumn("_turn", F.coalesce("_other", F.when(kind_of(yesterday) != kind_of(F.col("_last")), yesterday)))
    days = days.withColumn("_carried", F.last("_turn", ignorenulls=True).over(by_day))
    starts = days.select(key, "_day", yesterday.alias("_old"), F.lag("_carried").over(by_day).alias("_old_other"))

    earlier = in_day.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.struct(*(F.col(f"_this.{c}").alias(c) for c in (at, tie, kind)), F.col("_other").alias("_other"))).over(earlier)
    rows = rows.withColumn("_latest", latest).drop("_before", "_other").join(starts, [key, "_day"])

    def unlike(row: Column, otherwise: Column) -> Column:
        """``row`` if it is of another kind than the current one, else ``otherwise``."""
        return F.when(kind_of(row) != F.col(kind), row).otherwise(otherwise)

    before_today = unlike(F.col("_old"), F.col("_old_other"))
    plain = F.struct(*(F.col(f"_latest.{c}").alias(c) for c in (at, tie, kind)))
    today = F.when(F.col(f"_latest.{kind}") != F.col(kind), plain).otherwise(F.col("_latest._other"))
    return rows.withColumn(name, F.coalesce(today, before_today)).select(*df.columns, name)
