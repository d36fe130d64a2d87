"""Sales and customer reports checked against reference SQL run by DuckDB on the same tables."""

import pytest

from strata.plans import sales as s
from tests.conftest import assert_matches_sql

TABLES = ["orders", "lineitem", "customer", "part", "nation"]
CASES = [
    (s.run_high_value_lines, s.HIGH_VALUE_LINES_SQL),
    (s.run_part_buyers, s.PART_BUYERS_SQL),
    (s.run_nation_customer_totals, s.NATION_CUSTOMER_TOTALS_SQL),
    (s.run_part_order_span, s.PART_ORDER_SPAN_SQL),
    (s.run_multi_supplier_customers, s.MULTI_SUPPLIER_CUSTOMERS_SQL),
    (s.run_colour_part_order_span, s.COLOUR_PART_ORDER_SPAN_SQL),
    (s.run_order_line_detail, s.ORDER_LINE_DETAIL_SQL),
    (s.run_last_purchase_category, s.LAST_PURCHASE_CATEGORY_SQL),
    (s.run_top_categories_wide, s.TOP_CATEGORIES_WIDE_SQL),
    (s.run_top_nations_by_mean_order, s.TOP_NATIONS_BY_MEAN_ORDER_SQL),
    (s.run_customers_outearning_manager, s.CUSTOMERS_OUTEARNING_MANAGER_SQL),
    (s.run_suspects_with_controls, s.SUSPECTS_WITH_CONTROLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, TABLES)


def test_late_orders_counts_equal_and_missing_ship_dates_as_late(spark):
    orders = spark.createDataFrame(
        [(1, 10, "2024-01-01"), (2, 10, "2024-01-01"), (3, 10, "2024-01-01"), (4, 20, "2024-01-01")],
        "o_orderkey long, o_custkey long, o_orderdate string",
    ).selectExpr("o_orderkey", "o_custkey", "CAST(o_orderdate AS TIMESTAMP_NTZ) AS o_orderdate")
    lines = spark.createDataFrame(
        [(1, "2024-01-05"), (2, "2024-01-31"), (4, "2024-01-02")], "l_orderkey long, l_shipdate string"
    ).selectExpr("l_orderkey", "CAST(l_shipdate AS TIMESTAMP_NTZ) AS l_shipdate")
    customer = spark.createDataFrame([(10, 0), (20, 1)], "c_custkey long, c_nationkey int")
    nation = spark.createDataFrame([(0, "A"), (1, "B")], "n_nationkey int, n_name string")
    got = {r.n_name: (r.total_orders, r.late_orders) for r in s.late_orders_by_territory(orders, lines, customer, nation).collect()}
    # Order 2 ships on its due day and order 3 never ships: both late. Territory B has none.
    assert got == {"A": (3, 2), "B": (1, None)}
