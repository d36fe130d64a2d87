"""Sales and customer reports over the order, line, customer, part and nation tables.

Stand-ins: a line's supplier plays the salesperson, ``p_type`` the product category, the
customer's nation the territory, and ``c_custkey div 10`` a person's manager.

Joins are left to the optimizer and adaptive execution (which broadcasts a side only after
measuring it); the nation table is broadcast only after counting it. Top-k
reports are planned as ``TakeOrderedAndProject``; per-customer "first" or "top n" picks use
aggregates or a window followed directly by a rank filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.numbering import global_rank
from strata.operators.relational import deal
from strata.operators.warehouse import join_checked
from strata.operators.windows import top_k_per_group
from strata.session import read_table


def high_value_lines(lineitem: DataFrame, threshold: float = 10000) -> DataFrame:
    """Single lines whose value reaches ``threshold``, ranked by value (ties share a rank)."""
    lines = lineitem.where(F.col("l_extendedprice") >= threshold).select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice"
    )
    return global_rank(lines, "l_extendedprice", descending=True, name="rank_desc")


def part_buyers(customer: DataFrame, orders: DataFrame, lineitem: DataFrame, partkey: int) -> DataFrame:
    """Customers with at least one order holding a line of ``partkey``: two semi-joins."""
    lines = lineitem.where(F.col("l_partkey") == partkey).select(F.col("l_orderkey").alias("o_orderkey"))
    buying = orders.join(lines, "o_orderkey", "left_semi").select(F.col("o_custkey").alias("c_custkey"))
    return customer.join(buying, "c_custkey", "left_semi").select("c_custkey", "c_name")


def nation_customer_totals(customer: DataFrame, nation: DataFrame, orders: DataFrame, lineitem: DataFrame, nation_name: str) -> DataFrame:
    """Per ordering customer of a nation: total line quantity and joined row count (an order
    without lines counts once)."""
    n = nation.where(F.col("n_name") == nation_name).select(F.col("n_nationkey").alias("c_nationkey"))
    cust = join_checked(customer, n, "c_nationkey", "left_semi").select(F.col("c_custkey").alias("o_custkey"))
    o = orders.select("o_orderkey", "o_custkey").join(cust, "o_custkey", "left_semi")
    lines = lineitem.select(F.col("l_orderkey").alias("o_orderkey"), "l_quantity")
    joined = o.join(lines, "o_orderkey", "left")
    return joined.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.sum("l_quantity").alias("total_quantity"), F.count(F.lit(1)).alias("numorders")
    )


def part_order_span(part: DataFrame, orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """First and last order date per part; parts never ordered keep NULLs. Aggregating before
    the outer join keeps the join one row per part."""
    dated = lineitem.select(F.col("l_orderkey").alias("o_orderkey"), "l_partkey").join(
        orders.select("o_orderkey", "o_orderdate"), "o_orderkey"
    )
    span = dated.groupBy(F.col("l_partkey").alias("p_partkey")).agg(
        F.min("o_orderdate").alias("first_order"), F.max("o_orderdate").alias("last_order")
    )
    return part.select("p_partkey", "p_name").join(span, "p_partkey", "left")


def part_order_span_filtered(part: DataFrame, orders: DataFrame, lineitem: DataFrame, colour: str) -> DataFrame:
    """First and last order date of the parts of one colour (the first word of the name), with
    their category; parts never ordered are kept, latest order first."""
    parts = part.where(F.substring_index("p_name", " ", 1) == colour).select("p_partkey", "p_name", "p_type")
    spans = part_order_span(parts, orders, lineitem).join(parts.select("p_partkey", "p_type"), "p_partkey")
    return spans.orderBy(F.col("last_order").desc_nulls_last(), "p_partkey")


def multi_supplier_customers(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    lines = lineitem.select(F.col("l_orderkey").alias("o_orderkey"), "l_suppkey")
    joined = lines.join(orders.select("o_orderkey", "o_custkey"), "o_orderkey")
    per = joined.groupBy("o_custkey").agg(
        F.count_distinct("l_suppkey").alias("suppliers"), F.count_distinct("o_orderkey").alias("orders")
    )
    return per.where(F.col("suppliers") > 1)


ORDER_LINE_DETAIL_ORDER = [
    "c_custkey", "o_orderdate", "l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice",
]


def order_line_detail(orders: DataFrame, lineitem: DataFrame, customer: DataFrame, part: DataFrame, k: int = 100) -> DataFrame:
    """Header, line, customer and part joined; the first ``k`` rows by customer and date
    (ascending, NULLs first).

    The first ``k`` orders that have a line of a known part hold all of these rows, so only the
    keys of lines are matched with all orders, and details are fetched for ``k`` orders at most.
    """
    lined = lineitem.join(part.select(F.col("p_partkey").alias("l_partkey")), "l_partkey", "left_semi")
    first = (
        orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderdate")
        .join(customer.select(F.col("c_custkey").alias("o_custkey")), "o_custkey", "left_semi")
        .join(lined.select("l_orderkey"), "l_orderkey", "left_semi")
        .orderBy("o_custkey", "o_orderdate", "l_orderkey")
        .limit(k)
    )
    joined = (
        lineitem.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice")
        .join(F.broadcast(first), "l_orderkey")
        .join(customer.select(F.col("c_custkey").alias("o_custkey"), "c_name"), "o_custkey")
        .join(part.select(F.col("p_partkey").alias("l_partkey"), "p_name"), "l_partkey")
        .withColumnRenamed("o_custkey", "c_custkey")
    )
    top = joined.orderBy(*ORDER_LINE_DETAIL_ORDER).limit(k)
    # At most k rows remain, so numbering them in one window is bounded.
    pos = F.row_number().over(Window.orderBy(*ORDER_LINE_DETAIL_ORDER)).cast("int")
    return top.select(
        pos.alias("position"), "c_custkey", "c_name", "o_orderdate", "l_orderkey", "l_linenumber",
        "l_partkey", "p_name", "l_quantity", "l_extendedprice",
    )


def last_purchase_category(customer: DataFrame, orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Type of the dearest line on each customer's latest order date (among orders with
    lines); ties go to the lower part key, then the lower type. Customers without lined
    orders are kept with NULLs. Two aggregates, no per-customer sort."""
    lines = lineitem.select(F.col("l_orderkey").alias("o_orderkey"), "l_partkey", "l_extendedprice")
    # A line counts for the latest date even when its part is unknown.
    typed = lines.join(part.select(F.col("p_partkey").alias("l_partkey"), "p_type"), "l_partkey", "left")
    dated = typed.join(orders.select("o_orderkey", F.col("o_custkey").alias("c_custkey"), "o_orderdate"), "o_orderkey")
    dated = dated.where(F.col("o_orderdate").isNotNull())
    latest = dated.groupBy("c_custkey").agg(F.max("o_orderdate").alias("last_order_date"))
    on_day = dated.join(latest, "c_custkey").where(F.col("o_orderdate") == F.col("last_order_date"))
    # Highest price first, then lower part key and type; NULLs lose every comparison.
    pick = F.min(F.struct(
        F.col("l_extendedprice").isNull().alias("p0"), (-F.col("l_extendedprice")).alias("p1"),
        F.col("l_partkey").isNull().alias("k0"), F.col("l_partkey").alias("k1"),
        F.col("p_type").isNull().alias("t0"), F.col("p_type").alias("t1"), "l_extendedprice",
    ))
    best = on_day.groupBy("c_custkey", "last_order_date").agg(pick.alias("_b")).select(
        "c_custkey", "last_order_date", F.col("_b.t1").alias("p_type"), F.col("_b.l_extendedprice").alias("l_extendedprice")
    )
    return customer.select("c_custkey").join(best, "c_custkey", "left")


def top_categories_wide(orders: DataFrame, lineitem: DataFrame, part: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's ``n`` biggest (order, part type) spends, as columns category_1..n."""
    lines = lineitem.select(F.col("l_orderkey").alias("o_orderkey"), "l_partkey", "l_extendedprice")
    typed = lines.join(part.select(F.col("p_partkey").alias("l_partkey"), "p_type"), "l_partkey")
    # An order's lines are joined and summed in one task, whose memory grows with its orders.
    typed = deal(typed, "o_orderkey", lineitem.count()).join(orders.select("o_orderkey", "o_custkey"), "o_orderkey")
    spend = typed.groupBy("o_custkey", "o_orderkey", "p_type").agg(F.sum("l_extendedprice").alias("spend"))
    # Top n per customer, limited per input partition before the shuffle, so a customer with
    # very many orders is never sorted whole in one task.
    order = [F.col("spend").desc(), F.col("o_orderkey"), F.col("p_type")]
    ranked = top_k_per_group(spend, ["o_custkey"], order, n, name="_rn", keep_rank=True)
    cols = [F.max(F.when(F.col("_rn") == i, F.col("p_type"))).alias(f"category_{i}") for i in range(1, n + 1)]
    return ranked.groupBy("o_custkey").agg(*cols)


def top_nations_by_mean_order(orders: DataFrame, customer: DataFrame, nation: DataFrame, year: int, k: int = 3) -> DataFrame:
    lo, hi = f"{year}-01-01", f"{year + 1}-01-01"
    o = orders.where((F.col("o_orderdate") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("o_orderdate") < F.lit(hi).cast("timestamp_ntz")))
    joined = join_checked(o.select("o_custkey", "o_totalprice").join(
        customer.select(F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("n_nationkey")), "o_custkey"
    ), nation.select("n_nationkey", "n_name"), "n_nationkey")
    per = joined.groupBy("n_name").agg(F.avg("o_totalprice").alias("mean_totalprice"))
    top = per.orderBy(F.col("mean_totalprice").desc(), "n_name").limit(k)
    pos = F.row_number().over(Window.orderBy(F.col("mean_totalprice").desc(), "n_name")).cast("int")
    return top.select(pos.alias("position"), "n_name", "mean_totalprice")


def customers_outearning_manager(customer: DataFrame) -> DataFrame:
    """People earning more than their manager; manager = ``c_custkey div 10``, salary =
    ``c_acctbal``. An equi-join on the computed manager key, not a correlated subquery."""
    people = customer.select("c_custkey", F.col("c_acctbal").alias("salary"), F.expr("c_custkey div 10").alias("manager_key"))
    managers = customer.select(F.col("c_custkey").alias("manager_key"), F.col("c_acctbal").alias("manager_salary"))
    return people.join(managers, "manager_key").where(F.col("salary") > F.col("manager_salary")).select(
        "c_custkey", "salary", "manager_key", "manager_salary"
    )


def suspects_with_controls(customer: DataFrame, watch: Sequence[int], k: int = 100) -> DataFrame:
    """Watch-listed customers that exist, plus the ``k`` lowest other customer keys as controls."""
    listed = F.col("c_custkey").isin(list(watch))
    suspects = customer.where(listed).select("c_custkey", "c_name", F.lit(True).alias("is_suspect"))
    controls = customer.where(~listed).orderBy("c_custkey").limit(k).select("c_custkey", "c_name", F.lit(False).alias("is_suspect"))
    return suspects.unionByName(controls)


def late_orders_by_territory(orders: DataFrame, lineitem: DataFrame, customer: DataFrame, nation: DataFrame, due_days: int = 30) -> DataFrame:
    """Orders and late orders per territory (the customer's nation). An order is due
    ``due_days`` after its order date and ships with its last line; it is late unless it
    shipped strictly before it was due, so a missing ship date is late. A territory with no
    late order shows NULL."""
    shipped = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.max("l_shipdate").alias("ship_date"))
    o = orders.select("o_orderkey", "o_custkey", F.date_add(F.to_date("o_orderdate"), due_days).alias("due_date")).join(
        shipped, "o_orderkey", "left"
    )
    territory = join_checked(
        customer.select(F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("n_nationkey")),
        nation.select("n_nationkey", "n_name"), "n_nationkey",
    )
    rows = o.join(territory, "o_custkey")
    on_time = F.coalesce(F.to_date("ship_date") < F.col("due_date"), F.lit(False))
    return rows.groupBy("n_name").agg(
        F.count(F.lit(1)).alias("total_orders"), F.nullif(F.count_if(~on_time), F.lit(0)).alias("late_orders")
    )


# Jobs over a folder of input tables.


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _reader(spark: SparkSession, folder: str):
    def read(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    return read


def run_high_value_lines(spark: SparkSession, folder: str) -> DataFrame:
    return high_value_lines(_t(spark, folder, "lineitem"))


def run_part_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return part_buyers(_t(spark, folder, "customer"), _t(spark, folder, "orders"), _t(spark, folder, "lineitem"), 1)


def run_nation_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = _reader(spark, folder)
    return nation_customer_totals(t("customer"), t("nation"), t("orders"), t("lineitem"), "NATION_3")


def run_part_order_span(spark: SparkSession, folder: str) -> DataFrame:
    return part_order_span(_t(spark, folder, "part"), _t(spark, folder, "orders"), _t(spark, folder, "lineitem"))


def run_colour_part_order_span(spark: SparkSession, folder: str) -> DataFrame:
    return part_order_span_filtered(_t(spark, folder, "part"), _t(spark, folder, "orders"), _t(spark, folder, "lineitem"), "red")


def run_multi_supplier_customers(spark: SparkSession, folder: str) -> DataFrame:
    return multi_supplier_customers(_t(spark, folder, "orders"), _t(spark, folder, "lineitem"))


def run_order_line_detail(spark: SparkSession, folder: str) -> DataFrame:
    t = _reader(spark, folder)
    return order_line_detail(t("orders"), t("lineitem"), t("customer"), t("part"))


def run_last_purchase_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _reader(spark, folder)
    return last_purchase_category(t("customer"), t("orders"), t("lineitem"), t("part"))


def run_top_categories_wide(spark: SparkSession, folder: str) -> DataFrame:
    return top_categories_wide(_t(spark, folder, "orders"), _t(spark, folder, "lineitem"), _t(spark, folder, "part"))


def run_top_nations_by_mean_order(spark: SparkSession, folder: str) -> DataFrame:
    return top_nations_by_mean_order(_t(spark, folder, "orders"), _t(spark, folder, "customer"), _t(spark, folder, "nation"), 1997)


def run_customers_outearning_manager(spark: SparkSession, folder: str) -> DataFrame:
    return customers_outearning_manager(_t(spark, folder, "customer"))


def run_suspects_with_controls(spark: SparkSession, folder: str) -> DataFrame:
    return suspects_with_controls(_t(spark, folder, "customer"), [3, 17, 29, 101], 100)


def run_late_orders_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    t = _reader(spark, folder)
    return late_orders_by_territory(t("orders"), t("lineitem"), t("customer"), t("nation"))


# Reference SQL (DuckDB dialect).

HIGH_VALUE_LINES_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, l_extendedprice,
  CAST(rank() OVER (ORDER BY l_extendedprice DESC) AS INTEGER) AS rank_desc
FROM lineitem WHERE l_extendedprice >= 10000
"""

PART_BUYERS_SQL = """
SELECT c_custkey, c_name FROM customer WHERE c_custkey IN (
  SELECT o_custkey FROM orders WHERE o_orderkey IN (SELECT l_orderkey FROM lineitem WHERE l_partkey = 1))
"""

NATION_CUSTOMER_TOTALS_SQL = """
SELECT c.c_custkey, sum(l.l_quantity) AS total_quantity, count(*) AS numorders
FROM customer c JOIN nation n ON n.n_nationkey = c.c_nationkey AND n.n_name = 'NATION_3'
JOIN orders o ON o.o_custkey = c.c_custkey LEFT JOIN lineitem l ON l.l_orderkey = o.o_orderkey
GROUP BY c.c_custkey
"""

PART_ORDER_SPAN_SQL = """
SELECT p.p_partkey, p.p_name, min(o.o_orderdate) AS first_order, max(o.o_orderdate) AS last_order
FROM part p LEFT JOIN (lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey) ON l.l_partkey = p.p_partkey
GROUP BY p.p_partkey, p.p_name
"""

COLOUR_PART_ORDER_SPAN_SQL = """
SELECT p.p_partkey, p.p_name, min(o.o_orderdate) AS first_order, max(o.o_orderdate) AS last_order, p.p_type
FROM part p LEFT JOIN (lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey) ON l.l_partkey = p.p_partkey
WHERE split_part(p.p_name, ' ', 1) = 'red'
GROUP BY p.p_partkey, p.p_name, p.p_type
"""

MULTI_SUPPLIER_CUSTOMERS_SQL = """
SELECT o.o_custkey, count(DISTINCT l.l_suppkey) AS suppliers, count(DISTINCT o.o_orderkey) AS orders
FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey GROUP BY 1 HAVING count(DISTINCT l.l_suppkey) > 1
"""

ORDER_LINE_DETAIL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c_custkey NULLS FIRST, o_orderdate NULLS FIRST, l_orderkey NULLS FIRST, l_linenumber NULLS FIRST,
    l_partkey NULLS FIRST, l_quantity NULLS FIRST, l_extendedprice NULLS FIRST) AS INTEGER) AS position,
  c_custkey, c_name, o_orderdate, l_orderkey, l_linenumber, l_partkey, p_name, l_quantity, l_extendedprice
FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey JOIN part ON p_partkey = l_partkey
ORDER BY position LIMIT 100
"""

LAST_PURCHASE_CATEGORY_SQL = """
WITH d AS (SELECT o.o_custkey, o.o_orderdate, l.l_partkey, l.l_extendedprice, p.p_type
           FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey LEFT JOIN part p ON p.p_partkey = l.l_partkey
           WHERE o.o_orderdate IS NOT NULL),
best AS (SELECT o_custkey, o_orderdate AS last_order_date, p_type, l_extendedprice FROM d
         QUALIFY row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC, l_extendedprice DESC, l_partkey, p_type) = 1)
SELECT c.c_custkey, b.last_order_date, b.p_type, b.l_extendedprice FROM customer c LEFT JOIN best b ON b.o_custkey = c.c_custkey
"""

TOP_CATEGORIES_WIDE_SQL = """
WITH s AS (SELECT o.o_custkey, o.o_orderkey, p.p_type, sum(l.l_extendedprice) AS spend
           FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN part p ON p.p_partkey = l.l_partkey GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY spend DESC, o_orderkey, p_type) AS rn FROM s)
SELECT o_custkey, max(p_type) FILTER (WHERE rn = 1) AS category_1, max(p_type) FILTER (WHERE rn = 2) AS category_2,
  max(p_type) FILTER (WHERE rn = 3) AS category_3 FROM r GROUP BY o_custkey
"""

TOP_NATIONS_BY_MEAN_ORDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_totalprice DESC, n_name) AS INTEGER) AS position, n_name, mean_totalprice FROM (
  SELECT n.n_name, avg(o.o_totalprice) AS mean_totalprice FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey
  JOIN nation n ON n.n_nationkey = c.c_nationkey WHERE year(o.o_orderdate) = 1997 GROUP BY n.n_name)
ORDER BY position LIMIT 3
"""

CUSTOMERS_OUTEARNING_MANAGER_SQL = """
SELECT c.c_custkey, c.c_acctbal AS salary, m.c_custkey AS manager_key, m.c_acctbal AS manager_salary
FROM customer c JOIN customer m ON m.c_custkey = c.c_custkey // 10 WHERE c.c_acctbal > m.c_acctbal
"""

SUSPECTS_WITH_CONTROLS_SQL = """
SELECT c_custkey, c_name, true AS is_suspect FROM customer WHERE c_custkey IN (3, 17, 29, 101)
UNION ALL
(SELECT c_custkey, c_name, false FROM customer WHERE c_custkey NOT IN (3, 17, 29, 101) ORDER BY c_custkey LIMIT 100)
"""

LATE_ORDERS_BY_TERRITORY_SQL = """
WITH shipped AS (SELECT l_orderkey, max(l_shipdate) AS ship_date FROM lineitem GROUP BY 1),
o AS (SELECT o.o_orderkey, o.o_custkey, CAST(o.o_orderdate AS DATE) + 30 AS due_date, s.ship_date
      FROM orders o LEFT JOIN shipped s ON s.l_orderkey = o.o_orderkey)
SELECT n.n_name, count(*) AS total_orders,
  nullif(count(*) FILTER (WHERE NOT coalesce(CAST(o.ship_date AS DATE) < o.due_date, false)), 0) AS late_orders
FROM o JOIN customer c ON c.c_custkey = o.o_custkey JOIN nation n ON n.n_nationkey = c.c_nationkey
GROUP BY n.n_name
"""
