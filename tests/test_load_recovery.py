"""Interrupted and repeated loads leave exactly the right rows."""

import base64
import json
import uuid
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from strata.operators.relational import join_range
from strata.plans.staff import fill_missing_salary, salary_vs_mean_label
from strata.plans.star import StarSchema
from strata.session import read_table
from strata.sources.tables import with_strings


def test_visible_files_of_a_broken_load_are_ignored(spark, small, tmp_path):
    orders = read_table(spark, small, "order_source")
    star = StarSchema(spark, str(tmp_path))
    star.load(orders.limit(200), "first")
    whole = StarSchema(spark, f"{tmp_path}/whole")
    whole.load(orders.limit(200), "first")
    whole.load(orders, "second")
    part = whole.facts_of_load("second").limit(10)
    part.write.parquet(f"{star.store.path(star.FACT)}/load_id=second/attempt=broken")
    star.load(orders, "second")
    star.load(orders, "second")
    assert star.facts_of_load("second").count() == whole.facts_of_load("second").count() > 10
    keys = [r.o_orderkey for r in star.facts().collect()]
    assert len(keys) == len(set(keys)) == orders.select("o_orderkey").distinct().count()


def test_means_are_rounded_once(spark):
    schema = "id long, lastname string, firstname string, position string, department string, event_date date, salary decimal(12,2)"
    rows = [(i, "a", "b", "c", "d", None, s) for i, s in enumerate([None, *map(Decimal, ["0.01"] * 99999 + ["0.00"] * 100002)])]
    staff = spark.createDataFrame(rows, schema)
    # The mean is 0.00499..., which six decimals would turn into 0.005.
    assert str(fill_missing_salary(staff).where("id = 0").first().salary) == "0.00"
    assert {str(r.salary): r.label for r in salary_vs_mean_label(staff).distinct().collect() if r.salary is not None} == {"0.01": "above", "0.00": "below"}


def test_intervals_that_end_before_they_start_match_nothing(spark):
    points = spark.sql("SELECT DATE'2024-03-05' AS day")
    spans = spark.sql("SELECT * FROM VALUES (1, DATE'2024-05-01', DATE'2024-01-31'), (2, DATE'2024-01-31', DATE'2024-03-05') AS t(id, lo, hi)")
    assert [r.id for r in join_range(points, spans, "day", "lo", "hi").collect()] == [2]


def test_doubles_as_text_keep_all_digits(spark):
    values = [1e-16, -1.25e-7, 0.001, 1.0, 1234567.5, 12345678.25, 1.5e20, -1e7, 0.0, float("nan"), 1.2345678901234567e-5]
    got = [r.x for r in with_strings(spark.createDataFrame([(v,) for v in values], "x double")).collect()]
    assert all((g is None) if v != v else (float(g) == v and "E" not in g) for g, v in zip(got, values))
