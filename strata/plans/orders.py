"""Analyses of landed order headers (``order_source``).

Landed rows repeat: an order key can arrive in several landing batches, and whole rows can be
copied. "An order" therefore means one order key with the values of its earliest delivery
(:func:`distinct_orders`), unless a job says all rows count.

One customer key holds a large share of all rows, so nothing here puts every row of a customer
in one task: per-customer results come from partially aggregated ``groupBy``s, and the one
ordered per-customer question (days since the previous order) is answered from a per
(customer, day) aggregate whose size is bounded by the calendar, not by the hot customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.quality import check_primary_key, expect_in_set
from strata.operators.warehouse import first_delivery
from strata.session import read_table

# Allowed order status and priority codes.
ORDER_STATUSES = ["F", "O", "P"]
ORDER_PRIORITIES = ["1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW"]


def distinct_orders(order_source: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order key, with the values of its earliest delivery. Name the ``columns``
    a job needs: the struct aggregate that picks the earliest delivery would otherwise keep
    every column alive and the scan could not prune any."""
    keep = ["o_orderkey", "_loaded_at", *[c for c in (columns or order_source.columns) if c not in ("o_orderkey", "_loaded_at")]]
    return first_delivery(order_source.select(*keep), "o_orderkey", "_loaded_at")


def _year_range(year: int) -> tuple[str, str]:
    # Half-open date bounds rather than YEAR(col) = y, so the filter reaches the scan.
    return f"{year}-01-01", f"{year + 1}-01-01"


def _in_year(col: str, year: int) -> F.Column:
    lo, hi = _year_range(year)
    return (F.col(col) >= F.lit(lo).cast("date")) & (F.col(col) < F.lit(hi).cast("date"))


def churned_customers(orders: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Customers with an order in ``year_a`` and none in ``year_b``; ``orders_a`` counts their
    distinct order keys in ``year_a``. One filtered scan and one aggregate."""
    in_a, in_b = _in_year("o_orderdate", year_a), _in_year("o_orderdate", year_b)
    per = orders.where(in_a | in_b).groupBy("o_custkey").agg(
        F.count_distinct(F.when(in_a, F.col("o_orderkey"))).alias("orders_a"),
        F.max(in_b).alias("_in_b"),
    )
    return per.where((F.col("orders_a") > 0) & ~F.col("_in_b")).select("o_custkey", "orders_a")


def loyal_customers(orders: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Customers with orders in both years: a key intersection, NULL keys never matching."""
    in_a, in_b = _in_year("o_orderdate", year_a), _in_year("o_orderdate", year_b)
    per = (
        orders.where((in_a | in_b) & F.col("o_custkey").isNotNull())
        .groupBy("o_custkey")
        .agg(F.max(in_a).alias("a"), F.max(in_b).alias("b"))
    )
    return per.where("a AND b").select("o_custkey")


def customer_order_histogram(orders: DataFrame) -> DataFrame:
    """How many customers placed each number of distinct orders."""
    per = orders.groupBy("o_custkey").agg(F.count_distinct("o_orderkey").alias("order_count"))
    return per.groupBy("order_count").agg(F.count(F.lit(1)).alias("customers"))


def days_between_orders(orders: DataFrame) -> DataFrame:
    """Days since the customer's previous order, ordered by date then order key.

    Orders on the same day as an earlier order of the customer are 0 days apart; the first
    order of a day is compared with the customer's previous order day. That previous day comes
    from a per (customer, day) aggregate, so no task ever holds all of one customer's orders.
    """
    o = distinct_orders(orders, ["o_custkey", "o_orderdate"]).select("o_orderkey", "o_custkey", "o_orderdate")
    days = o.groupBy("o_custkey", "o_orderdate").agg(F.min("o_orderkey").alias("_first_key"))
    prev_day = F.lag("o_orderdate").over(Window.partitionBy("o_custkey").orderBy("o_orderdate"))
    days = days.withColumn("_prev_day", prev_day)
    joined = o.join(days, ["o_custkey", "o_orderdate"])
    gap = F.when(
        F.col("o_orderkey") == F.col("_first_key"), F.datediff("o_orderdate", "_prev_day")
    ).otherwise(F.lit(0))
    return joined.select("o_orderkey", "o_custkey", "o_orderdate", gap.cast("int").alias("days_since_previous"))


def first_order_per_customer(orders: DataFrame) -> DataFrame:
    """Each customer's first order by date then key, with the customer's order count."""
    o = distinct_orders(orders, ["o_custkey", "o_orderdate", "o_totalprice"])
    per = o.groupBy("o_custkey").agg(
        F.min(F.struct("o_orderdate", "o_orderkey", "o_totalprice")).alias("_first"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return per.select(
        "o_custkey",
        F.col("_first.o_orderkey").alias("o_orderkey"),
        F.col("_first.o_orderdate").alias("o_orderdate"),
        F.col("_first.o_totalprice").alias("o_totalprice"),
        "order_count",
    )


def top_customer_orders(orders: DataFrame) -> DataFrame:
    """All orders of the customers with the most orders, ties kept."""
    o = distinct_orders(orders, ["o_custkey", "o_orderdate", "o_totalprice"])
    counts = o.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("order_count"))
    top = counts.agg(F.max("order_count").alias("order_count"))
    leaders = counts.join(F.broadcast(top), "order_count")
    return o.join(leaders, "o_custkey").select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", "order_count"
    )


def monthly_order_running_total(orders: DataFrame) -> DataFrame:
    """Orders per month (``2014/3 - March``) and the running total in calendar order."""
    o = distinct_orders(orders, ["o_orderdate"])
    per = o.groupBy(F.trunc("o_orderdate", "month").alias("_month")).agg(F.count(F.lit(1)).alias("orders"))
    # One row per calendar month: a bounded table, safe to order in one window.
    running = F.sum("orders").over(Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, 0))
    return per.select(
        F.date_format("_month", "yyyy/M - MMMM").alias("month_label"),
        "orders",
        running.cast("long").alias("running_total"),
    )


def order_status_pivot(orders: DataFrame, statuses: list[str] = ORDER_STATUSES) -> DataFrame:
    """Orders per year with one column per listed status; a status with none is NULL."""
    o = distinct_orders(orders, ["o_orderstatus", "o_orderdate"])
    counts = [F.nullif(F.count(F.when(F.col("o_orderstatus") == s, 1)), F.lit(0)).alias(s) for s in statuses]
    return o.groupBy(F.year("o_orderdate").alias("order_year")).agg(*counts)


def late_arrivals(orders: DataFrame, late_days: int = 30) -> DataFrame:
    """Per landing day: rows delivered, rows whose order date is more than ``late_days`` before
    delivery, and rows whose order key was already delivered at an earlier landing time."""
    first = orders.groupBy("o_orderkey").agg(F.min("_loaded_at").alias("_first_loaded"))
    rows = orders.select("o_orderkey", "o_orderdate", "_loaded_at").join(first, "o_orderkey", "left")
    day = F.to_date("_loaded_at")
    return rows.groupBy(day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.datediff(day, F.col("o_orderdate")) > late_days).alias("late_rows"),
        F.count_if(F.col("_loaded_at") > F.col("_first_loaded")).alias("redelivered"),
    )


def inactive_clerks(orders: DataFrame, day: str) -> DataFrame:
    """Clerks with no order dated after ``day``, with their latest order date."""
    per = orders.groupBy("o_clerk").agg(F.max("o_orderdate").alias("last_order_date"))
    return per.where(F.col("last_order_date") <= F.lit(day).cast("date"))


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: HyperLogLog++ estimate of distinct non-null values, and the exact row count.

    Each row is unpivoted to one ``(column_name, 64-bit hash)`` pair per column, and one
    sketch per column name is aggregated (partially on every executor). Keeping a single
    sketch per group, instead of one per column in one wide buffer, keeps the aggregation
    buffer small at the 1% error target.
    """
    pairs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col(f"`{c}`").isNull(), F.lit(None)).otherwise(F.xxhash64(F.col(f"`{c}`"))).alias("h"),
        )
        for c in df.columns
    ]
    long = df.select(F.inline(F.array(*pairs)))
    per = long.groupBy("column_name").agg(
        F.approx_count_distinct("h", rsd).cast("double").alias("approx_distinct"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return per


def time_component_share(*timestamps: DataFrame) -> DataFrame:
    """Share of non-null timestamps that carry a time of day. Each input is one column."""
    values = None
    for frame in timestamps:
        col = frame.select(F.col(frame.columns[0]).cast("timestamp_ntz").alias("ts"))
        values = col if values is None else values.unionByName(col)
    assert values is not None
    ts = F.col("ts")
    one = values.where(ts.isNotNull()).agg(
        F.count_if(ts != F.date_trunc("day", ts)).alias("with_time"), F.count(F.lit(1)).alias("total")
    )
    share = F.when(F.col("total") > 0, F.col("with_time") / F.col("total"))
    return one.select("with_time", "total", share.alias("share"))


# Jobs over a folder of input tables.


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_source")


def run_churned_customers(spark: SparkSession, folder: str) -> DataFrame:
    return churned_customers(_orders(spark, folder), 2022, 2023)


def run_loyal_customers(spark: SparkSession, folder: str) -> DataFrame:
    return loyal_customers(_orders(spark, folder), 2021, 2022)


def run_customer_order_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return customer_order_histogram(_orders(spark, folder))


def run_days_between_orders(spark: SparkSession, folder: str) -> DataFrame:
    return days_between_orders(_orders(spark, folder))


def run_first_order_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return first_order_per_customer(_orders(spark, folder))


def run_top_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    return top_customer_orders(_orders(spark, folder))


def run_monthly_order_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_order_running_total(_orders(spark, folder))


def run_order_status_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_pivot(_orders(spark, folder))


def run_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(_orders(spark, folder))


def run_inactive_clerks(spark: SparkSession, folder: str) -> DataFrame:
    return inactive_clerks(_orders(spark, folder), "2024-06-30")


def run_order_primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return check_primary_key(_orders(spark, folder), "o_orderkey")


def run_order_code_set_check(spark: SparkSession, folder: str) -> DataFrame:
    return expect_in_set(
        _orders(spark, folder), {"o_orderstatus": ORDER_STATUSES, "o_orderpriority": ORDER_PRIORITIES}
    )


def run_approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_profile(_orders(spark, folder))


def run_time_component_share(spark: SparkSession, folder: str) -> DataFrame:
    return time_component_share(
        _orders(spark, folder).select("_loaded_at"),
        read_table(spark, folder, "car_extract").select("created_at"),
    )


# Reference SQL (DuckDB dialect) over the input tables, registered as views by name.

DISTINCT_ORDERS_SQL = """
  (SELECT * FROM order_source
   QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY _loaded_at) = 1)
"""

CHURNED_CUSTOMERS_SQL = """
SELECT o_custkey, count(DISTINCT o_orderkey) AS orders_a
FROM order_source WHERE year(o_orderdate) = 2022
  AND o_custkey NOT IN (SELECT o_custkey FROM order_source WHERE year(o_orderdate) = 2023)
GROUP BY o_custkey
"""

LOYAL_CUSTOMERS_SQL = """
SELECT DISTINCT o_custkey FROM order_source WHERE year(o_orderdate) = 2021
INTERSECT
SELECT DISTINCT o_custkey FROM order_source WHERE year(o_orderdate) = 2022
"""

CUSTOMER_ORDER_HISTOGRAM_SQL = """
SELECT order_count, count(*) AS customers FROM
  (SELECT o_custkey, count(DISTINCT o_orderkey) AS order_count FROM order_source GROUP BY o_custkey)
GROUP BY order_count
"""

DAYS_BETWEEN_ORDERS_SQL = f"""
SELECT o_orderkey, o_custkey, o_orderdate,
  CAST(o_orderdate - lag(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey) AS INTEGER)
    AS days_since_previous
FROM {DISTINCT_ORDERS_SQL}
"""

FIRST_ORDER_PER_CUSTOMER_SQL = f"""
SELECT o_custkey, o_orderkey, o_orderdate, o_totalprice, order_count FROM (
  SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey) AS rn,
         count(*) OVER (PARTITION BY o_custkey) AS order_count
  FROM {DISTINCT_ORDERS_SQL}) WHERE rn = 1
"""

TOP_CUSTOMER_ORDERS_SQL = f"""
WITH o AS {DISTINCT_ORDERS_SQL},
c AS (SELECT o_custkey, count(*) AS order_count FROM o GROUP BY o_custkey)
SELECT o.o_orderkey, o.o_custkey, o.o_orderdate, o.o_totalprice, c.order_count
FROM o JOIN c USING (o_custkey) WHERE c.order_count = (SELECT max(order_count) FROM c)
"""

MONTHLY_ORDER_RUNNING_TOTAL_SQL = f"""
SELECT strftime(m, '%Y/%-m - %B') AS month_label, orders,
  CAST(sum(orders) OVER (ORDER BY m) AS BIGINT) AS running_total
FROM (SELECT date_trunc('month', o_orderdate) AS m, count(*) AS orders FROM {DISTINCT_ORDERS_SQL} GROUP BY 1)
"""

ORDER_STATUS_PIVOT_SQL = f"""
SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year,
  nullif(count(*) FILTER (WHERE o_orderstatus = 'F'), 0) AS "F",
  nullif(count(*) FILTER (WHERE o_orderstatus = 'O'), 0) AS "O",
  nullif(count(*) FILTER (WHERE o_orderstatus = 'P'), 0) AS "P"
FROM {DISTINCT_ORDERS_SQL} GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(s._loaded_at AS DATE) AS load_day, count(*) AS rows_loaded,
  count(*) FILTER (WHERE CAST(s._loaded_at AS DATE) - s.o_orderdate > 30) AS late_rows,
  count(*) FILTER (WHERE s._loaded_at > f.first_loaded) AS redelivered
FROM order_source s LEFT JOIN (SELECT o_orderkey, min(_loaded_at) AS first_loaded FROM order_source GROUP BY 1) f
  USING (o_orderkey)
GROUP BY 1
"""

INACTIVE_CLERKS_SQL = """
SELECT o_clerk, max(o_orderdate) AS last_order_date FROM order_source GROUP BY o_clerk
HAVING max(o_orderdate) <= DATE '2024-06-30'
"""

ORDER_PRIMARY_KEY_CHECK_SQL = """
SELECT o_orderkey, count(*) AS occurrences, count(DISTINCT order_source) AS distinct_versions
FROM order_source GROUP BY o_orderkey HAVING o_orderkey IS NULL OR count(*) > 1
"""

TIME_COMPONENT_SHARE_SQL = """
WITH v AS (SELECT _loaded_at AS ts FROM order_source UNION ALL SELECT created_at FROM car_extract)
SELECT count(*) FILTER (WHERE ts <> date_trunc('day', ts)) AS with_time, count(ts) AS total,
  (count(*) FILTER (WHERE ts <> date_trunc('day', ts)))::DOUBLE / count(ts) AS share
FROM v WHERE ts IS NOT NULL
"""

ORDER_CODE_SET_CHECK_SQL = """
SELECT 'o_orderstatus' AS column_name, count(o_orderstatus) = 0 AS success, count(o_orderstatus) AS unexpected_count,
  coalesce(list_sort(list_distinct(list(o_orderstatus))), []) AS offenders
FROM order_source WHERE o_orderstatus NOT IN ('F', 'O', 'P')
UNION ALL
SELECT 'o_orderpriority', count(o_orderpriority) = 0, count(o_orderpriority),
  coalesce(list_sort(list_distinct(list(o_orderpriority))), [])
FROM order_source WHERE o_orderpriority NOT IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW')
"""
