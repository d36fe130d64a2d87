"""Product reports and extract changes against SQL that states the same result."""

import pytest

from strata.plans import extracts, products
from tests.conftest import assert_matches_sql

CASES = [
    (products.run_sales_margin_by_month, products.SALES_MARGIN_BY_MONTH_SQL, ["product_sales", "price_history"]),
    (products.run_base_product_sizes, products.BASE_PRODUCT_SIZES_SQL, ["products"]),
    (extracts.run_library_extract_changes, extracts.LIBRARY_EXTRACT_CHANGES_SQL, ["book_states", "user_states"]),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job, sql, tables", CASES)
def test_matches_sql(spark, request, which, job, sql, tables):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, tables)


def test_changes_turn_each_extract_into_the_next(spark):
    rows = [(1, 1, "a", 5), (1, 2, None, 6), (2, 1, "A", 5), (2, 3, "c", None), (3, 1, None, 5), (3, 3, "c", 7)]
    frame = spark.createDataFrame(rows, "snapshot_at int, id long, name string, n int")
    got = {(r.snapshot_at, r.record_id, r.column_name, r.change, r.old_value, r.new_value) for r in extracts.extract_changes(frame, "s", "id").collect()}
    assert got == {
        (2, 1, "name", "changed", "a", "A"), (2, 2, "n", "removed", "6", None), (2, 3, "name", "added", None, "c"),
        (3, 1, "name", "changed", "A", None), (3, 3, "n", "changed", None, "7"),
    }
