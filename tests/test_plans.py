"""Physical plans: filters reach the scan, unused columns are pruned, and per-key work over
large inputs never runs in a single partition."""

import contextlib
import io

from pyspark.sql import functions as F

from strata.plans import orders, sales
from strata.session import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_year_filters_reach_the_scan(spark, small):
    text = plan(orders.churned_customers(read_table(spark, small, "order_source"), 2022, 2023))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(o_orderdate" in text
    assert "o_comment" not in text


def test_earliest_delivery_reads_only_needed_columns(spark, small):
    text = plan(orders.days_between_orders(read_table(spark, small, "order_source")))
    assert "o_comment" not in text and "o_clerk" not in text
    assert "SinglePartition" not in text


def test_timestamp_range_pushed_and_nations_broadcast(spark, small):
    t = lambda n: read_table(spark, small, n)  # shorthand for the test's table reads
    text = plan(sales.top_nations_by_mean_order(t("orders"), t("customer"), t("nation"), 1997))
    assert "GreaterThanOrEqual(o_orderdate,1997-01-01T00:00)" in text
    assert "BroadcastExchange" in text and "BroadcastNestedLoopJoin" not in text


def test_fact_build_joins_counted_dimensions_by_broadcast(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from strata.operators.warehouse import build_dimension, build_fact, first_delivery

    orders = first_delivery(read_table(spark, small, "order_source"), "o_orderkey", "_loaded_at")
    orders = orders.withColumn("_date_name", F.date_format("o_orderdate", "yyyy-MM-dd"))
    dates = build_dimension(orders, "_date_name")
    dates.write.parquet(str(tmp_path / "dates"))
    facts = build_fact(orders, [("o_orderdate", F.col("_date_name"), spark.read.parquet(str(tmp_path / "dates")), "date_name")])
    text = plan(facts)
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_order_lines_are_dealt_to_more_tasks_as_they_grow(spark, small, monkeypatch):
    from strata.operators import relational

    t = lambda n: read_table(spark, small, n)  # shorthand for the test's table reads
    monkeypatch.setattr(relational, "ROWS_A_TASK", 500)
    dealt = f"{t('lineitem').count() // 500 + 1}), REPARTITION_BY_NUM"
    assert dealt in plan(sales.top_categories_wide(t("orders"), t("lineitem"), t("part")))


def test_days_meet_their_own_key_s_intervals_without_blocks(spark, small):
    from strata.plans import products

    text = plan(products.sales_off_list_price(read_table(spark, small, "product_sales"), read_table(spark, small, "price_history")))
    assert "Generate" not in text


def test_sales_move_once_to_meet_their_list_price(spark, small):
    import re

    from strata.plans import products

    text = plan(products.sales_off_list_price(read_table(spark, small, "product_sales"), read_table(spark, small, "price_history")))
    assert not re.search(r"hashpartitioning\([^)]*order_id", text)
    assert "REPARTITION_BY_NUM" in text


def test_pairs_of_books_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    from strata.operators import relational
    from strata.plans import library

    monkeypatch.setattr(relational, "ROWS_A_TASK", 500)
    loans = spark.createDataFrame([(user, book) for user in range(40) for book in range(10)], "user_id long, book_id long")
    books = spark.range(10).selectExpr("id AS book_id", "string(id) AS title")
    found = library.books_borrowed_together(loans, books)
    assert f"{40 * 45 // 500 + 1}), REPARTITION_BY_NUM" in plan(found)
    assert found.where("book_id = 4").select("companion_id", "shared_readers").collect() == [(0, 40), (1, 40), (2, 40)]


def test_pairs_of_one_book_meet_in_few_tasks(spark, monkeypatch):
    from strata.operators import relational
    from strata.plans import library

    monkeypatch.setattr(relational, "ROWS_A_TASK", 50)
    pairs = spark.range(100).join(spark.range(100).toDF("other"), F.expr("id < other"))
    placed = relational.deal(pairs, ["id", "other"], 4950, "cell").withColumn("task", F.spark_partition_id())
    assert placed.where("cell <> task").count() == 0 and placed.rdd.getNumPartitions() == 109
    tasks = placed.select(F.explode(F.array("id", "other")).alias("book"), "task").groupBy("book").agg(F.count_distinct("task").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] <= 22

    # Repeated loans, unknown books, and loans without a reader or a book.
    loans = [(u, b) for u in range(30) for b in range(12) if (u + b) % 3] * 2 + [(None, 1), (None, 2), (1, None), (1, 99), (2, 99)]
    books = spark.createDataFrame([*((b, f"t{b % 5}") for b in range(12)), (12, "unread"), (None, "none")], "book_id long, title string")
    found = library.books_borrowed_together(spark.createDataFrame(loans, "user_id long, book_id long"), books)
    shared = lambda a, b: sum((u + a) % 3 > 0 and (u + b) % 3 > 0 for u in range(30))
    want = []
    for a in range(12):
        best = sorted((-shared(a, b), b) for b in range(12) if b != a)[:3]
        want += [(a, i, b, f"t{b % 5}", -n) for i, (n, b) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == want
    # Both sides of the join of a reader's books read one shuffle.
    assert "ReusedExchange" in plan(found)
