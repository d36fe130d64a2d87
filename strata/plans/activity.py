"""How many customers are active, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.sketches import daily_sketches, rolling_distinct
from strata.session import default_output_root, fresh_folder, read_table
from strata.sources.tables import TableStore

SUMMARIES = "summaries.customers_by_day"


def rolling_active_customers(store: TableStore, orders: DataFrame, days: int = 30) -> DataFrame:
    """About how many customers ordered in the ``days`` that end with each day.

    One summary of customers is stored for each order date, and the spans are answered from these alone."""
    store.replace(SUMMARIES, daily_sketches(orders, "o_orderdate", "o_custkey"))
    return rolling_distinct(store.read(SUMMARIES), days).withColumnRenamed("estimate", "active_customers")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """For the customers who first ordered in a month, how many ordered in it and in each later month.

    A customer's orders are reduced to the months they fall in before customers are compared."""
    months = orders.select("o_custkey", F.trunc("o_orderdate", "month").alias("order_month")).distinct()
    first = F.min("order_month").over(Window.partitionBy("o_custkey")).alias("cohort_month")
    active = months.select("order_month", first).groupBy("cohort_month", "order_month").agg(F.count("*").alias("customers"))
    # In its first month every customer of a cohort orders.
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    since = F.months_between("order_month", "cohort_month").cast("int").alias("months_since")
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "order_month", since, "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


def run_rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_folder(default_output_root(spark), "active_customers"))
    return rolling_active_customers(store, read_table(spark, folder, "order_source"))


def run_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(read_table(spark, folder, "order_source"))


# Reference SQL (DuckDB dialect).

COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT o_custkey, date_trunc('month', o_orderdate)::DATE AS order_month FROM order_source),
c AS (SELECT o_custkey, min(order_month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, order_month, date_diff('month', cohort_month, order_month)::INT AS months_since, count(*) AS customers,
  any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM m JOIN c USING (o_custkey) JOIN s USING (cohort_month) GROUP BY 1, 2
"""
