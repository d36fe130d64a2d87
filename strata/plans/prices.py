"""Product cost and list-price histories (``price_history``): as-of lookups, defects (several
open versions, overlaps, gaps), change counts, monthly activity and margins.

A version is a distinct row: exact copies count once unless a job says every row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import history as h
from strata.operators.numbering import ntile_global
from strata.session import read_table


def versions(prices: DataFrame) -> DataFrame:
    return prices.distinct()


def history_as_of(prices: DataFrame, day: str) -> DataFrame:
    return h.as_of(versions(prices), day).select("product_id", "start_date", "end_date", "standard_cost", "list_price")


def history_current(prices: DataFrame) -> DataFrame:
    return h.current(versions(prices)).select("product_id", "start_date", "standard_cost", "list_price")


def history_change_counts(prices: DataFrame) -> DataFrame:
    v = versions(prices).where(F.col("standard_cost").isNotNull())
    return v.groupBy("product_id").agg(F.count(F.lit(1)).alias("cost_versions"))


def history_first_change(prices: DataFrame) -> DataFrame:
    second = h.nth_version(versions(prices), "product_id", 2, "standard_cost")
    return second.select(
        "product_id", "start_date", "standard_cost",
        F.col("previous_cost"),
        F.abs(F.col("standard_cost") - F.col("previous_cost")).cast("decimal(19,4)").alias("cost_change"),
    )


def monthly_changes(prices: DataFrame) -> DataFrame:
    """Versions starting in each month (every row counts), labelled ``2014/3``."""
    return prices.groupBy(F.date_format(F.trunc("start_date", "month"), "yyyy/M").alias("month_label")).agg(
        F.count("modified_date").alias("total_rows")
    )


def monthly_gap_fill(prices: DataFrame) -> DataFrame:
    """Distinct products changed per month for every month from the first to the last change;
    months with none show NULL. The month list is bounded by the calendar."""
    month = F.trunc("start_date", "month")
    per = prices.groupBy(month.alias("month_start")).agg(F.count_distinct("product_id").alias("products"))
    span = prices.agg(F.min("start_date").alias("_lo"), F.max("start_date").alias("_hi"))
    months = span.select(F.explode(h.month_sequence(F.col("_lo"), F.col("_hi"))).alias("month_start"))
    return months.join(per, "month_start", "left").select("month_start", "products")


def latest_versions(prices: DataFrame) -> DataFrame:
    """Each product's version with the latest start date."""
    pick = F.max(F.struct("start_date", "end_date", "standard_cost", "list_price", "modified_date"))
    return prices.groupBy("product_id").agg(pick.alias("_v")).select("product_id", "_v.*")


def margin_quartiles(prices: DataFrame) -> DataFrame:
    """Margin and margin percent of each product's current prices, and its quartile by
    margin percent among products with a positive margin (sizes differ by at most one)."""
    cur = latest_versions(prices).where(F.col("list_price").isNotNull() & F.col("standard_cost").isNotNull())
    margin = (F.col("list_price") - F.col("standard_cost")).cast("decimal(19,4)")
    rows = cur.select("product_id", "list_price", "standard_cost", margin.alias("margin")).where(F.col("margin") > 0)
    rows = rows.withColumn("margin_pct", F.col("margin").cast("double") / F.col("list_price").cast("double") * 100)
    return ntile_global(rows, ["margin_pct", "product_id"], 4, name="quartile")


def price_mismatch(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose list price in the product master exceeds the list price of a current (open)
    version, with the positive difference."""
    master = products.select("product_id", F.col("list_price").alias("master_list_price"))
    cur = h.current(versions(prices)).select("product_id", "start_date", F.col("list_price").alias("current_list_price"))
    rows = cur.join(master, "product_id")
    diff = F.col("master_list_price") - F.col("current_list_price")
    return rows.where(diff > 0).select("product_id", "start_date", "master_list_price", "current_list_price", diff.alias("difference"))


def sales_outside_window(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines dated before their product's selling start or after its selling end, with the
    days outside. Exact copies of a line count once; a product without an end is still on sale."""
    rows = sales.distinct().join(products.select("product_id", "sell_start", "sell_end"), "product_id")
    before = F.col("order_date") < F.col("sell_start")
    after = F.col("order_date") > F.col("sell_end")
    return rows.where(before | after).select(
        "order_id", "line_number", "product_id", "order_date", "sell_start", "sell_end",
        F.when(before, F.datediff("sell_start", "order_date")).otherwise(F.datediff("order_date", "sell_end")).alias("days_outside"),
        F.when(before, F.lit("Sold before start date")).otherwise(F.lit("Sold after end date")).alias("reason"),
    )


# Jobs over a folder of input tables.


def _p(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_history")


def run_history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history_as_of(_p(spark, folder), "2022-06-30")


def run_history_current(spark: SparkSession, folder: str) -> DataFrame:
    return history_current(_p(spark, folder))


def run_history_missing_at(spark: SparkSession, folder: str) -> DataFrame:
    return h.missing_at(versions(_p(spark, folder)), "product_id", "2021-03-15", "2025-01-01")


def run_history_multiple_current(spark: SparkSession, folder: str) -> DataFrame:
    return h.multiple_current(versions(_p(spark, folder)), "product_id")


def run_history_overlap_days(spark: SparkSession, folder: str) -> DataFrame:
    return h.overlap_days(versions(_p(spark, folder)), "product_id")


def run_history_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    return h.gap_days_before_current(versions(_p(spark, folder)), "product_id")


def run_history_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return history_change_counts(_p(spark, folder))


def run_history_first_change(spark: SparkSession, folder: str) -> DataFrame:
    return history_first_change(_p(spark, folder))


def run_monthly_changes(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_changes(_p(spark, folder))


def run_monthly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_gap_fill(_p(spark, folder))


def run_margin_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return margin_quartiles(_p(spark, folder))


def run_history_price_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return price_mismatch(_p(spark, folder), read_table(spark, folder, "products"))


def run_sales_outside_window(spark: SparkSession, folder: str) -> DataFrame:
    return sales_outside_window(read_table(spark, folder, "product_sales"), read_table(spark, folder, "products"))


# Reference SQL (DuckDB dialect).

_V = "(SELECT DISTINCT * FROM price_history)"

HISTORY_AS_OF_SQL = f"""
SELECT product_id, start_date, end_date, standard_cost, list_price FROM {_V}
WHERE start_date <= DATE '2022-06-30' AND (end_date >= DATE '2022-06-30' OR end_date IS NULL)
"""

HISTORY_CURRENT_SQL = f"SELECT product_id, start_date, standard_cost, list_price FROM {_V} WHERE end_date IS NULL"

HISTORY_MISSING_AT_SQL = f"""
SELECT DISTINCT product_id FROM {_V} EXCEPT
SELECT product_id FROM {_V} WHERE start_date <= DATE '2021-03-15' AND DATE '2021-03-15' <= coalesce(end_date, DATE '2025-01-01')
"""

HISTORY_MULTIPLE_CURRENT_SQL = f"""
SELECT product_id, count(*) AS open_versions FROM {_V} WHERE end_date IS NULL GROUP BY 1 HAVING count(*) > 1
"""

HISTORY_OVERLAP_DAYS_SQL = f"""
SELECT product_id, CAST(d AS DATE) AS day, count(*) AS versions
FROM {_V} v, generate_series(v.start_date, v.end_date, INTERVAL 1 DAY) g(d)
WHERE v.end_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

HISTORY_GAP_DAYS_SQL = f"""
WITH v AS (SELECT product_id, start_date, end_date,
             lag(end_date) OVER (PARTITION BY product_id ORDER BY start_date) AS prev_end,
             lag(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS prev_start FROM {_V})
SELECT product_id, CAST(d AS DATE) AS day
FROM v, generate_series(v.prev_end + 1, v.start_date - 1, INTERVAL 1 DAY) g(d)
WHERE v.end_date IS NULL AND v.prev_start IS NOT NULL AND v.prev_end IS NOT NULL AND v.start_date - v.prev_end > 1
"""

HISTORY_CHANGE_COUNTS_SQL = f"SELECT product_id, count(*) AS cost_versions FROM {_V} WHERE standard_cost IS NOT NULL GROUP BY 1"

HISTORY_FIRST_CHANGE_SQL = f"""
SELECT product_id, start_date, standard_cost, previous_cost, abs(standard_cost - previous_cost) AS cost_change FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY start_date) AS rn,
         lag(standard_cost) OVER (PARTITION BY product_id ORDER BY start_date) AS previous_cost FROM {_V})
WHERE rn = 2
"""

MONTHLY_CHANGES_SQL = """
SELECT strftime(start_date, '%Y/%-m') AS month_label, count(modified_date) AS total_rows FROM price_history GROUP BY 1
"""

MONTHLY_GAP_FILL_SQL = """
WITH m AS (SELECT CAST(d AS DATE) AS month_start FROM generate_series(
             (SELECT date_trunc('month', min(start_date)) FROM price_history),
             (SELECT date_trunc('month', max(start_date)) FROM price_history), INTERVAL 1 MONTH) g(d)),
c AS (SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, count(DISTINCT product_id) AS products
      FROM price_history GROUP BY 1)
SELECT m.month_start, c.products FROM m LEFT JOIN c USING (month_start)
"""

MARGIN_QUARTILES_SQL = f"""
WITH cur AS (SELECT * FROM {_V} QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY start_date DESC) = 1),
m AS (SELECT product_id, list_price, standard_cost, CAST(list_price - standard_cost AS DECIMAL(19,4)) AS margin
      FROM cur WHERE list_price IS NOT NULL AND standard_cost IS NOT NULL AND list_price - standard_cost > 0)
SELECT product_id, list_price, standard_cost, margin, margin::DOUBLE / list_price::DOUBLE * 100 AS margin_pct,
  CAST(ntile(4) OVER (ORDER BY margin::DOUBLE / list_price::DOUBLE * 100, product_id) AS INTEGER) AS quartile
FROM m
"""

HISTORY_PRICE_MISMATCH_SQL = f"""
SELECT v.product_id, v.start_date, p.list_price AS master_list_price, v.list_price AS current_list_price,
  p.list_price - v.list_price AS difference
FROM products p, {_V} v WHERE v.product_id = p.product_id AND v.end_date IS NULL AND p.list_price > v.list_price
"""

SALES_OUTSIDE_WINDOW_SQL = """
SELECT order_id, line_number, product_id, order_date, sell_start, sell_end,
  greatest(sell_start - order_date, order_date - sell_end) AS days_outside,
  CASE WHEN order_date < sell_start THEN 'Sold before start date' ELSE 'Sold after end date' END AS reason
FROM (SELECT DISTINCT * FROM product_sales) JOIN products USING (product_id)
WHERE NOT order_date BETWEEN sell_start AND coalesce(sell_end, DATE '9999-12-31')
"""
