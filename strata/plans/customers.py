"""Who ordered on a day, served through SQL functions that other queries can call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.routines import register_lookup, register_table_function
from strata.session import read_table


def customer_day_report(customer: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """One row for each customer and order it placed on ``day``; a customer without one has a
    single row with ``has_order`` 'No'.

    Two SQL functions stay in the session: ``find_customer(key)`` gives a customer's name, NULL
    if unknown, and ``customer_day_report(nation)`` the report's rows of one nation as a table.
    """
    spark = customer.sparkSession
    customer.createOrReplaceTempView("customers_by_key")
    register_lookup(spark, "find_customer", "customers_by_key", "c_custkey", "c_name")
    start = F.lit(day).cast("date")
    on_day = (F.col("o_orderdate") >= start.cast("timestamp_ntz")) & (F.col("o_orderdate") < F.date_add(start, 1).cast("timestamp_ntz"))
    placed = orders.where(on_day).select("o_orderkey", F.col("o_custkey").alias("c_custkey"))
    report = customer.select("c_custkey", "c_nationkey").join(placed, "c_custkey", "left").select(
        "c_custkey",
        F.expr("find_customer(c_custkey)").alias("customer_name"),
        "c_nationkey",
        F.when(F.col("o_orderkey").isNull(), "No").otherwise("Yes").alias("has_order"),
        "o_orderkey",
    )
    report.createOrReplaceTempView("customer_day_rows")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in report.schema.fields)
    register_table_function(
        spark, "customer_day_report", "nation INT", columns, "SELECT * FROM customer_day_rows WHERE c_nationkey = nation"
    )
    return report


def run_customer_day_report(spark: SparkSession, folder: str) -> DataFrame:
    return customer_day_report(read_table(spark, folder, "customer"), read_table(spark, folder, "orders"), "1997-02-12")


CUSTOMER_DAY_REPORT_SQL = """
SELECT c_custkey, c_name AS customer_name, c_nationkey, CASE WHEN o_orderkey IS NULL THEN 'No' ELSE 'Yes' END AS has_order, o_orderkey
FROM customer LEFT JOIN orders ON o_custkey = c_custkey AND CAST(o_orderdate AS DATE) = DATE '1997-02-12'
"""
