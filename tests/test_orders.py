"""Order-header analyses checked against reference SQL run by DuckDB on the same tables."""

import pytest

from strata.plans import orders as o
from tests.conftest import assert_matches_sql

CASES = [
    (o.run_churned_customers, o.CHURNED_CUSTOMERS_SQL),
    (o.run_loyal_customers, o.LOYAL_CUSTOMERS_SQL),
    (o.run_customer_order_histogram, o.CUSTOMER_ORDER_HISTOGRAM_SQL),
    (o.run_days_between_orders, o.DAYS_BETWEEN_ORDERS_SQL),
    (o.run_first_order_per_customer, o.FIRST_ORDER_PER_CUSTOMER_SQL),
    (o.run_top_customer_orders, o.TOP_CUSTOMER_ORDERS_SQL),
    (o.run_monthly_order_running_total, o.MONTHLY_ORDER_RUNNING_TOTAL_SQL),
    (o.run_order_status_pivot, o.ORDER_STATUS_PIVOT_SQL),
    (o.run_late_arrivals, o.LATE_ARRIVALS_SQL),
    (o.run_inactive_clerks, o.INACTIVE_CLERKS_SQL),
    (o.run_order_primary_key_check, o.ORDER_PRIMARY_KEY_CHECK_SQL),
    (o.run_time_component_share, o.TIME_COMPONENT_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, ["order_source", "car_extract"])


def test_approx_distinct_within_bounds(spark, small):
    from tests.conftest import duckdb_rows

    got = {r.column_name: (r.approx_distinct, r.total_rows) for r in o.run_approx_distinct_profile(spark, small).collect()}
    cols = list(got)
    exact = duckdb_rows(small, "SELECT " + ", ".join(f"count(DISTINCT {c})" for c in cols) + ", count(*) FROM order_source", ["order_source"])[0]
    for c, e in zip(cols, exact):
        est, total = got[c]
        assert total == exact[-1]
        assert abs(est - e) <= (1 if e <= 100 else 0.1 * e)


def test_code_set_check_reports_sorted_offenders(spark):
    df = spark.createDataFrame(
        [("F", "1-URGENT"), ("X", "2-HIGH"), ("x", "9-NONE"), (None, None), ("X", "5-LOW")],
        "o_orderstatus string, o_orderpriority string",
    )
    from strata.operators.quality import expect_in_set

    rows = {r.column_name: r for r in expect_in_set(df, {"o_orderstatus": o.ORDER_STATUSES, "o_orderpriority": o.ORDER_PRIORITIES}).collect()}
    assert rows["o_orderstatus"].offenders == ["X", "x"] and rows["o_orderstatus"].unexpected_count == 3
    assert rows["o_orderpriority"].offenders == ["9-NONE"] and not rows["o_orderpriority"].success
