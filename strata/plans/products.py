"""Reports on the product master and its sales: monthly margins and product families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.reconcile import differing_rows
from strata.operators.relational import deal, join_range
from strata.session import read_table


def sales_margin_by_month(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue, cost and margin per calendar month, each line at the cost in force on its date.

    The version in force is looked up once for each product and day that has sales, so the best
    selling product's lines meet one row each. Lines without a version, quantity, price or cost
    are counted and left out of the amounts. Exact copies of lines and versions count once.
    """
    lines = sales.distinct()
    days = lines.select("product_id", "order_date").where(F.col("product_id").isNotNull()).distinct()
    versions = prices.select("product_id", "start_date", "end_date", "standard_cost").distinct()
    in_force = (F.col("start_date") <= F.col("order_date")) & (F.col("end_date").isNull() | (F.col("order_date") <= F.col("end_date")))
    costs = days.join(versions, "product_id").where(in_force)
    costs = costs.groupBy("product_id", "order_date").agg(F.max_by("standard_cost", "start_date").alias("standard_cost"))
    costed = F.col("standard_cost").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    amount = lambda price: F.sum(F.when(costed, F.col("quantity") * F.col(price))).cast("decimal(38,4)")
    months = lines.join(costs, ["product_id", "order_date"], "left").groupBy(F.trunc("order_date", "month").alias("month_start"))
    return months.agg(
        F.count_if(costed).alias("costed_lines"),
        F.count_if(~costed).alias("uncosted_lines"),
        amount("unit_price").alias("revenue"),
        amount("standard_cost").alias("cost"),
    ).withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(38,4)"))


def sales_off_list_price(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Products sold at another price than the list price in force on the day: how many lines were
    charged less and more, and what all of them gave away.

    Of overlapping versions the one that started last is in force. Lines without a price or quantity,
    and days without a list price, are left out. Exact copies of lines and versions count once. Lines are
    dealt out by product and day, so they move once, both to find copies and to meet their price."""
    lines = sales.where("unit_price IS NOT NULL AND quantity IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL")
    lines = deal(lines, ["product_id", "order_date"], sales.count()).distinct()
    versions = prices.select("product_id", "start_date", F.coalesce("end_date", F.lit("9999-12-31").cast("date")).alias("end_date"), "list_price").distinct()
    days = lines.select("product_id", "order_date").distinct()
    latest = F.max_by("list_price", F.struct("start_date", "end_date", "list_price")).alias("list_price")
    listed = join_range(days, versions, "order_date", "start_date", "end_date", on=["product_id"]).groupBy("product_id", "order_date").agg(latest)
    off = F.col("list_price") - F.col("unit_price")
    return lines.join(listed, ["product_id", "order_date"]).where(off != 0).groupBy("product_id").agg(
        F.count_if(off > 0).alias("lines_below"),
        F.count_if(off < 0).alias("lines_above"),
        F.sum(F.col("quantity") * off).cast("decimal(38,4)").alias("given_away"),
    )


def master_reconciliation(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Products that only one of the master and the price history has, or whose list price or
    selling start differ between them.

    The history's price is that of the open version that started last, its start the earliest of all."""
    open_start = F.when(F.col("end_date").isNull(), F.struct("start_date", "list_price"))
    history = prices.groupBy("product_id").agg(F.max(open_start)["list_price"].alias("price"), F.min("start_date").alias("start"))
    master = products.select("product_id", F.col("list_price").alias("price"), F.col("sell_start").alias("start"))
    found = F.when(F.col("right").isNull(), "products").when(F.col("left").isNull(), "price_history").otherwise("both")
    return differing_rows(master, history, "product_id").select(
        "product_id", found.alias("found_in"), F.col("left.price").alias("list_price"), F.col("right.price").alias("history_price"),
        F.col("left.start").alias("sell_start"), F.col("right.start").alias("first_start"),
    )


def base_product_sizes(products: DataFrame) -> DataFrame:
    """How many products have a number that begins with each base number.

    A base number is what stands before the first hyphen of some product's number. Every number
    is joined by each of its beginnings, which are as many as it has characters.
    """
    numbers = products.where(F.col("product_number").isNotNull()).groupBy("product_number").agg(F.count("*").alias("n"))
    bases = numbers.select(F.substring_index("product_number", "-", 1).alias("base_number")).distinct()
    lengths = F.explode(F.sequence(F.lit(0), F.length("product_number"))).alias("length")
    beginnings = numbers.select("product_number", "n", lengths).select(
        "n", F.substring(F.col("product_number"), F.lit(1), F.col("length")).alias("base_number")
    )
    return beginnings.join(bases, "base_number").groupBy("base_number").agg(F.sum("n").alias("total_sizes"))


def run_sales_margin_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales_margin_by_month(read_table(spark, folder, "product_sales"), read_table(spark, folder, "price_history"))


def run_sales_off_list_price(spark: SparkSession, folder: str) -> DataFrame:
    return sales_off_list_price(read_table(spark, folder, "product_sales"), read_table(spark, folder, "price_history"))


def run_master_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return master_reconciliation(read_table(spark, folder, "products"), read_table(spark, folder, "price_history"))


def run_base_product_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return base_product_sizes(read_table(spark, folder, "products"))


SALES_MARGIN_BY_MONTH_SQL = """
WITH lines AS (SELECT DISTINCT * FROM product_sales),
versions AS (SELECT DISTINCT * FROM price_history),
costed AS (
  SELECT l.*, (SELECT arg_max(struct_pack(c := v.standard_cost), v.start_date) FROM versions v WHERE v.product_id = l.product_id
               AND v.start_date <= l.order_date AND (v.end_date IS NULL OR l.order_date <= v.end_date)).c AS cost
  FROM lines l)
SELECT date_trunc('month', order_date)::DATE AS month_start,
  count(*) FILTER (WHERE cost IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL) AS costed_lines,
  count(*) FILTER (WHERE cost IS NULL OR quantity IS NULL OR unit_price IS NULL) AS uncosted_lines,
  sum(quantity * unit_price) FILTER (WHERE cost IS NOT NULL) AS revenue,
  sum(quantity * cost) FILTER (WHERE unit_price IS NOT NULL) AS cost,
  sum(quantity * unit_price - quantity * cost) AS margin
FROM costed GROUP BY 1
"""

BASE_PRODUCT_SIZES_SQL = """
WITH bases AS (SELECT DISTINCT split_part(product_number, '-', 1) AS base_number FROM products WHERE product_number IS NOT NULL)
SELECT base_number, count(*) AS total_sizes
FROM bases JOIN products ON starts_with(product_number, base_number) GROUP BY base_number
"""

SALES_OFF_LIST_PRICE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM product_sales WHERE unit_price IS NOT NULL AND quantity IS NOT NULL),
listed AS (
  SELECT l.*, v.list_price FROM lines l JOIN price_history v ON v.product_id = l.product_id
    AND l.order_date >= v.start_date AND (v.end_date IS NULL OR l.order_date <= v.end_date)
  QUALIFY row_number() OVER (PARTITION BY l.order_id, l.line_number, l.product_id, l.quantity, l.unit_price
    ORDER BY v.start_date DESC, v.end_date DESC NULLS FIRST, v.list_price DESC NULLS LAST) = 1)
SELECT product_id, count(*) FILTER (WHERE unit_price < list_price) AS lines_below,
  count(*) FILTER (WHERE unit_price > list_price) AS lines_above, sum(quantity * (list_price - unit_price)) AS given_away
FROM listed WHERE unit_price <> list_price GROUP BY 1
"""

MASTER_RECONCILIATION_SQL = """
WITH h AS (SELECT product_id, min(start_date) AS first_start FROM price_history GROUP BY 1),
o AS (SELECT product_id, list_price AS history_price FROM price_history WHERE end_date IS NULL
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY start_date DESC, list_price DESC NULLS LAST) = 1)
SELECT coalesce(p.product_id, h.product_id) AS product_id,
  CASE WHEN h.product_id IS NULL THEN 'products' WHEN p.product_id IS NULL THEN 'price_history' ELSE 'both' END AS found_in,
  p.list_price, o.history_price, p.sell_start, h.first_start
FROM products p FULL JOIN h ON p.product_id = h.product_id LEFT JOIN o ON o.product_id = h.product_id
WHERE p.product_id IS NULL OR h.product_id IS NULL
  OR p.list_price IS DISTINCT FROM o.history_price OR p.sell_start IS DISTINCT FROM h.first_start
"""
