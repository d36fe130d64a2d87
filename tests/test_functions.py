"""Hand-worked cases, with nulls and ties, for functions that jobs compose."""

import base64
import datetime as dt

from pyspark.sql import functions as F

from strata.functions import arrays as A
from strata.operators import quality as Q
from strata.operators import relational as R
from strata.operators import warehouse as W
from strata.sources import files
from strata.sources.tables import TableStore


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_array_helpers(spark):
    df = spark.createDataFrame([([3, 1, 3], [1, 3, 5]), ([], [1])], "a array<int>, b array<int>")
    got = df.select(
        A.unique_sorted("a").alias("u"), A.common_sorted("a", "b").alias("c"), A.reverse("b").alias("r"),
        A.elementwise("a", "b", lambda x, y: x - y).alias("e"),
    ).collect()
    assert tuple(got[0]) == ([1, 3], [1, 3], [5, 3, 1], [2, -2, -2])
    assert tuple(got[1]) == ([], [], [1], [None])
    one = spark.range(1).select(
        A.build("identity", 2).alias("i"), A.build("range", 3).alias("r"), A.build("full", 2, 1.5).alias("f"),
        A.flatten(A.build("identity", 2)).alias("flat"), A.column_mean(A.build("identity", 2), 2).alias("mean"),
    ).first()
    assert tuple(one) == ([[1.0, 0.0], [0.0, 1.0]], [0, 1, 2], [1.5, 1.5], [1.0, 0.0, 0.0, 1.0], [0.5, 0.5])


def test_unpivot_drops_nulls(spark):
    df = spark.createDataFrame([(1, 5, None), (2, None, 0)], "id int, a int, b int")
    assert rows(R.unpivot(df, ["id"], ["a", "b"])) == [(1, "a", 5), (2, "b", 0)]


def test_identity_defaults_and_views(spark):
    base = spark.createDataFrame([(5, "x", "new")], "id long, name string, state string")
    added = spark.createDataFrame([("b",), ("a",)], "name string")
    numbered = W.assign_identity(added, ["name"], "id", seed=1, step=5, existing=base)
    assert rows(numbered.select("id", "name")) == [(10, "a"), (15, "b")]
    assert rows(W.insert_through_view(base, numbered, {"state": "new"})) == [(10, "a", "new"), (15, "b", "new"), (5, "x", "new")]
    given = spark.createDataFrame([(1, None)], "id long, state string")
    assert rows(W.apply_defaults(given, base.columns, {"state": "new"}, dict(base.dtypes))) == [(1, None, None)]


def test_declared_tests_and_column_sets(spark):
    df = spark.createDataFrame([(1, 5), (None, -1), (3, None)], "k int, v int")
    assert rows(Q.test_not_null(df, "k")) == [(None, -1)]
    assert rows(Q.check_constraint(df, F.col("v") > 0)) == [(None, -1)]
    suite = [Q.Expectation("expect_table_columns_to_match_set", {"column_set": c, "exact_match": e}) for c, e in ((["v", "k"], True), (["k"], True), (["k"], False))]
    assert [r.success for r in Q.run_suite(df, suite).collect()] == [True, False, True]


def test_published_models_and_created_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.createDataFrame([(1e-16, None)], "x double, s string")
    assert rows(files.write_all_strings(store, "raw.x", df)) == [("0.0000000000000001", None)]
    assert rows(files.materialize(spark, df, "mart.x", "table", store)) == rows(files.materialize(spark, df, "x_view", "view")) == [(1e-16, None)]
    store.create_if_missing("raw.y", df.schema)
    store.append("raw.y", df)
    store.create_if_missing("raw.y", df.schema)
    assert store.read("raw.y").count() == 1
