"""Lending and customer reports, source checks and the skills database."""

import datetime as dt

import pytest

from strata.plans import customers, library, skills
from strata.sources.tables import recreate_table
from tests.conftest import assert_matches_sql

CASES = [
    (library.run_books_borrowed_together, library.BOOKS_BORROWED_TOGETHER_SQL, ["lib_loans", "lib_books"]),
    (library.run_validate_library_suite, library.VALIDATE_LIBRARY_SUITE_SQL, list(library.SOURCES)),
    (customers.run_customer_day_report, customers.CUSTOMER_DAY_REPORT_SQL, ["customer", "orders"]),
    (skills.run_hr_skill_tables, skills.HR_SKILL_TABLES_SQL, ["staff_records"]),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job, sql, tables", CASES)
def test_matches_sql(spark, request, which, job, sql, tables):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, tables)


def test_report_functions_answer_in_sql(spark, small):
    report = customers.run_customer_day_report(spark, small)
    nation = report.where("c_nationkey IS NOT NULL").first().c_nationkey
    assert spark.sql(f"SELECT * FROM customer_day_report({nation})").count() == report.where(f"c_nationkey = {nation}").count() > 0
    known = report.first()
    assert spark.sql(f"SELECT find_customer({known.c_custkey})").first()[0] == known.customer_name
    assert spark.sql("SELECT find_customer(-1)").first()[0] is None


def test_skills_beyond_the_range_are_reported(spark, tmp_path):
    # Made-up staff: fifteen positions, so that the last two find no id, and one person without any.
    day = dt.date(2024, 1, 1)
    events = [(i, "A", "B", f"P{i:02}", day) for i in range(15)] + [(3, "A", "B", "P03", dt.date(2023, 1, 1)), (99, "C", "D", None, day)]
    frame = spark.createDataFrame(events, "id long, firstname string, lastname string, position string, event_date date")
    for attempt in ("first", "again"):
        got = skills.build_skill_tables(frame, "skill_test", str(tmp_path / attempt)).collect()
        assert sorted((r.employee_id, r.skill_id) for r in got) == [(i, 100 + 10 * i) for i in range(13)]
        assert {r.certified_date for r in got if r.employee_id == 3} == {dt.date(2023, 1, 1)}
        assert sorted(r.skill_name for r in spark.table("skill_test.rejected_skill").collect()) == ["P13", "P14"]
        assert spark.table("skill_test.rejected_certified").count() == 2
        titles = {r.id: r.title for r in spark.table("skill_test.employee").collect()}
        assert len(titles) == 16 and titles[99] == "None title" and titles[3] == "P03"
        assert "skill_description" in spark.table("skill_test.skill").columns


def test_a_table_that_owns_its_files_is_not_dropped(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS skill_test")
    spark.sql("CREATE TABLE IF NOT EXISTS skill_test.owner (a INT) USING parquet")
    with pytest.raises(ValueError, match="owns its files"):
        recreate_table(spark, "skill_test.owner", "a INT", str(tmp_path))


def test_nan_is_missing_and_decimals_are_no_floats(spark):
    from strata.operators.quality import Expectation, run_suite

    rows = spark.sql("SELECT * FROM VALUES (double('NaN'), 1.5BD), (null, 2.5BD), (3.0D, null), (9.0D, null) t(price, exact)")
    suite = [
        Expectation("expect_column_values_to_be_between", {"column": "price", "max_value": 5}),
        Expectation("expect_column_values_to_be_of_type", {"column": "price", "type_": "FLOAT"}),
        Expectation("expect_column_values_to_be_of_type", {"column": "exact", "type_": "FLOAT"}),
    ]
    assert [(r.success, r.unexpected_count) for r in run_suite(rows, suite).collect()] == [(False, 1), (True, None), (False, None)]
