"""HR analyses checked against reference SQL run by DuckDB on the same tables."""

import pytest

from strata.plans import staff as s
from tests.conftest import assert_matches_sql

CASES = [
    (s.run_department_salary_stats, s.DEPARTMENT_SALARY_STATS_SQL),
    (s.run_department_salary_share, s.DEPARTMENT_SALARY_SHARE_SQL),
    (s.run_salary_rank_in_department, s.SALARY_RANK_IN_DEPARTMENT_SQL),
    (s.run_top_earners_per_department, s.TOP_EARNERS_PER_DEPARTMENT_SQL),
    (s.run_salary_vs_mean_label, s.SALARY_VS_MEAN_LABEL_SQL),
    (s.run_salary_moving_average, s.SALARY_MOVING_AVERAGE_SQL),
    (s.run_salary_minmax_in_department, s.SALARY_MINMAX_IN_DEPARTMENT_SQL),
    (s.run_fill_missing_salary, s.FILL_MISSING_SALARY_SQL),
    (s.run_land_staff_strings, s.LAND_STAFF_STRINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, ["staff_records"])


def test_moving_average_small_case(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-01", 100), (1, "2024-01-02", 200), (1, "2024-01-03", 300), (1, "2024-01-04", 400)],
        "id long, event_date string, salary int",
    ).selectExpr("id", "CAST(event_date AS DATE) AS event_date", "CAST(salary AS DECIMAL(12,2)) AS salary")
    got = [r.moving_avg for r in s.salary_moving_average(df).orderBy("event_date").collect()]
    assert got == [100.0, 150.0, 200.0, 300.0]


def test_label_equal_counts_as_above(spark):
    df = spark.createDataFrame([(1, 1000), (2, 2000), (3, 1500), (4, None)], "id long, salary int").selectExpr(
        "id", "DATE'2024-01-01' AS event_date", "CAST(salary AS DECIMAL(12,2)) AS salary"
    )
    got = {r.id: r.label for r in s.salary_vs_mean_label(df).collect()}
    assert got == {1: "below", 2: "above", 3: "above", 4: None}


def test_landing_keeps_nulls_and_trailing_space(spark):
    df = spark.createDataFrame(
        [(1, "Lee", None, None, None, None, None)],
        "id long, lastname string, firstname string, position string, department string, event_date date, salary decimal(12,2)",
    )
    row = s.staff_landing_rows(df).first()
    assert row.full_name == "Lee " and row.salary is None and row.position is None
