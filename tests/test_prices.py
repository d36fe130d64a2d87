"""Price-history analyses checked against reference SQL run by DuckDB on the same tables."""

import datetime as dt

import pytest

from strata.operators import history as h
from strata.plans import prices as p
from tests.conftest import assert_matches_sql

CASES = [
    (p.run_history_as_of, p.HISTORY_AS_OF_SQL),
    (p.run_history_current, p.HISTORY_CURRENT_SQL),
    (p.run_history_missing_at, p.HISTORY_MISSING_AT_SQL),
    (p.run_history_multiple_current, p.HISTORY_MULTIPLE_CURRENT_SQL),
    (p.run_history_overlap_days, p.HISTORY_OVERLAP_DAYS_SQL),
    (p.run_history_gap_days, p.HISTORY_GAP_DAYS_SQL),
    (p.run_history_change_counts, p.HISTORY_CHANGE_COUNTS_SQL),
    (p.run_history_first_change, p.HISTORY_FIRST_CHANGE_SQL),
    (p.run_monthly_changes, p.MONTHLY_CHANGES_SQL),
    (p.run_monthly_gap_fill, p.MONTHLY_GAP_FILL_SQL),
    (p.run_margin_quartiles, p.MARGIN_QUARTILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, ["price_history"])


def test_gap_days_small_case(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 10)), (1, dt.date(2024, 1, 13), None)],
        "product_id long, start_date date, end_date date",
    )
    got = [r.day for r in h.gap_days_before_current(df, "product_id").orderBy("day").collect()]
    assert got == [dt.date(2024, 1, 11), dt.date(2024, 1, 12)]


def test_overlap_days_counts_each_covering_version(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 5)), (1, dt.date(2024, 1, 4), dt.date(2024, 1, 8)),
         (1, dt.date(2024, 1, 5), dt.date(2024, 1, 5)), (1, dt.date(2024, 1, 9), None)],
        "product_id long, start_date date, end_date date",
    )
    got = {(r.day.day, r.versions) for r in h.overlap_days(df, "product_id").collect()}
    assert got == {(4, 2), (5, 3)}
