"""The current state of every order, kept by incremental runs.

A run appends only the orders it saw, each as last delivered, and never rewrites older ones; readers
take the newest row of each order. An index of order keys tells which orders a run inserted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.warehouse import key_bitmaps, last_delivery, unseen_keys
from strata.session import cut_lineage, default_output_root, fresh_folder, read_table, utc_instants
from strata.sources.tables import TableStore


class OrderState:
    """Tables below one root: the rows of each run, its keys, and a log with the mark that the next run begins at."""

    ROWS, KEYS, RUNS = "state.orders", "state.order_keys", "state.runs"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def mark(self) -> datetime | None:
        """The latest ``_loaded_at`` that any finished run has taken."""
        return self.runs().agg(F.max("mark")).first()[0] if self.store.exists(self.RUNS) else None

    def runs(self) -> DataFrame:
        """A row for each finished run: its year, mark, and the orders that it inserted and updated."""
        return self.store.read(self.RUNS)

    def _finished(self, name: str) -> DataFrame:
        """Rows of finished runs; what a broken run left behind isn't read."""
        return self.store.read(name).join(F.broadcast(self.runs().select("attempt")), "attempt", "left_semi").drop("attempt")

    def merge(self, source: DataFrame, year: int) -> None:
        """Takes the rows of ``year`` that landed after the last run; without such rows nothing changes."""
        mark = self.mark()
        fresh = source.where(F.year("_loaded_at") == year)
        if mark is not None:
            fresh = fresh.where(F.col("_loaded_at") > F.lit(mark))
        latest = cut_lineage(last_delivery(fresh, "o_orderkey", "_loaded_at").withColumn("run_year", F.lit(year)))
        total, newest = latest.agg(F.count("*"), F.max("_loaded_at")).first()
        if not total:
            return
        inserted = total if mark is None else unseen_keys(latest.select("o_orderkey"), self._finished(self.KEYS), "o_orderkey").count()
        attempt = fresh_folder("", "run").strip("/")
        self.store.append(self.ROWS, latest.withColumn("attempt", F.lit(attempt)))
        self.store.append(self.KEYS, key_bitmaps(latest, "o_orderkey").withColumn("attempt", F.lit(attempt)))
        log = self.spark.range(1).select(
            F.lit(attempt).alias("attempt"), F.lit(year).alias("year"), F.lit(newest).cast("timestamp_ntz").alias("mark"),
            F.lit(inserted).cast("long").alias("inserted"), F.lit(total - inserted).cast("long").alias("updated"),
        )
        self.store.append(self.RUNS, log)

    def current(self) -> DataFrame:
        """Every order as last delivered, with the years of the runs that inserted and last replaced it."""
        rows = self._finished(self.ROWS)
        columns = [c for c in rows.columns if c not in ("o_orderkey", "run_year")]
        newest = F.max(F.struct("_loaded_at", *(c for c in columns if c != "_loaded_at"))).alias("_row")
        years = F.min("run_year").alias("inserted_year"), F.max("run_year").alias("_last")
        found = rows.groupBy("o_orderkey").agg(newest, *years)
        replaced = F.when(F.col("_last") > F.col("inserted_year"), F.col("_last")).alias("updated_year")
        return found.select("o_orderkey", *(F.col(f"_row.{c}").alias(c) for c in columns), "inserted_year", replaced)


def merge_by_year(spark: SparkSession, source: DataFrame, root: str) -> OrderState:
    """One run for each calendar year in which rows landed."""
    state = OrderState(spark, root)
    for (year,) in sorted(source.select(F.year("_loaded_at")).distinct().collect()):
        state.merge(source, year)
    return state


def run_order_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(default_output_root(spark), "order_state")
    return utc_instants(merge_by_year(spark, read_table(spark, folder, "order_source"), root).current())


# Reference SQL (DuckDB dialect).

ORDER_INCREMENTAL_MERGE_SQL = """
WITH y AS (SELECT o_orderkey, min(year(_loaded_at))::INT AS inserted_year, max(year(_loaded_at))::INT AS last FROM order_source GROUP BY 1)
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment, _loaded_at,
  inserted_year, CASE WHEN last > inserted_year THEN last END AS updated_year
FROM (SELECT DISTINCT ON (o_orderkey) * FROM order_source ORDER BY o_orderkey, _loaded_at DESC) JOIN y USING (o_orderkey)
"""
