"""Small hand-worked cases for the general operators and functions."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.functions import arrays as A
from strata.functions import strings as S
from strata.operators import quality as Q
from strata.operators import relational as R
from strata.operators import routines
from strata.operators.numbering import global_rank, ntile_global, number_rows
from strata.operators.snapshots import Snapshot
from strata.sources import api, files
from strata.sources.html import Selector, extract_records
from strata.sources.tables import TableStore


def test_number_rows_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    got = [r.n for r in number_rows(df, ["v"], name="n", start=100, step=10).orderBy("v").collect()]
    assert got == list(range(100, 100 + 10 * 1000, 10))


def test_global_rank_shares_ties(spark):
    df = spark.createDataFrame([(5.0,), (7.0,), (7.0,), (1.0,)], "x double")
    got = sorted((r.x, r.rank) for r in global_rank(df, "x", descending=True).collect())
    assert got == [(1.0, 4), (5.0, 3), (7.0, 1), (7.0, 1)]


def test_ntile_sizes_differ_by_one_larger_first(spark):
    df = spark.range(0, 10).toDF("v")
    got = [r.q for r in ntile_global(df, ["v"], 4, name="q").orderBy("v").collect()]
    assert got == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_fill_mean_and_drop_nulls(spark):
    # Zero is a value and counts towards the mean; only NULL is filled.
    df = spark.createDataFrame([(1, 0.0), (2, None), (3, 4.5)], "i int, x double")
    assert [r.x for r in R.fill_mean(df, "x").orderBy("i").collect()] == [0.0, 2.25, 4.5]
    rows = spark.createDataFrame([(1, "", 0), (2, None, 7), (3, "c", None), (4, None, None)], "i int, s string, n int")
    assert [r.i for r in R.drop_nulls(rows).collect()] == [1]
    assert sorted(r.i for r in R.drop_nulls(rows, ["n"]).collect()) == [1, 2]


def test_set_operations_null_rules(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    b = spark.createDataFrame([(2,), (None,)], "k int")
    assert sorted(r.k for r in R.intersect_keys(a, b, "k").collect()) == [2]
    assert sorted((r.k is None, r.k) for r in R.except_keys(a, b, "k").collect()) == [(False, 1), (True, None)]


def test_left_join_filter_placement(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    right = spark.createDataFrame([(1, "x"), (2, "y")], "rk int, v string")
    pre = R.join_left_prefiltered(left, right.withColumnRenamed("rk", "k"), "k", F.col("v") == "x")
    assert pre.count() == 3
    post = R.join_left_postfiltered(left, right.withColumnRenamed("rk", "k"), "k", F.col("v") == "x")
    assert sorted(r.k for r in post.collect()) == [1, 3]


def test_range_and_prefix_joins(spark):
    pts = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 3, 1),), (dt.date(2024, 5, 1),)], "d date")
    iv = spark.createDataFrame([(1, dt.date(2024, 1, 1), dt.date(2024, 3, 1))], "id int, lo date, hi date")
    assert sorted(r.d for r in R.join_range(pts, iv, "d", "lo", "hi").collect()) == [dt.date(2024, 1, 5), dt.date(2024, 3, 1)]
    assert R.join_range(pts, iv, "d", "lo", "hi", inclusive=False).count() == 1
    codes = spark.createDataFrame([("AB-12",), ("ABC-1",), ("X",)], "code string")
    prefixes = spark.createDataFrame([("AB",), ("ABC",)], "p string")
    got = sorted((r.code, r.p) for r in R.join_prefix(codes, prefixes, "code", "p").collect())
    assert got == [("AB-12", "AB"), ("ABC-1", "AB"), ("ABC-1", "ABC")]


def test_string_functions(spark):
    df = spark.createDataFrame([("Ann", None, "a.b@x.org", "ab  ", "HL-123-X")], "a string, b string, e string, t string, code string")
    r = df.select(
        S.concat_skip_nulls("a", F.lit(" "), "b").alias("c1"),
        S.concat_null_propagating("a", "b").alias("c2"),
        S.split_part("e", "@", 1).alias("dom"),
        S.split_part("e", "@", 5).alias("none"),
        S.length_trailing_trimmed("t").alias("len"),
        S.count_char("e", ".").alias("dots"),
        S.before_first("code", "-").alias("left"),
        S.after_first("code", "-").alias("right"),
        S.after_first("a", "-").alias("no_sep"),
        S.position("code", "-").alias("pos"),
        S.starts_lower("e").alias("lower"),
    ).first()
    assert (r.c1, r.c2, r.dom, r.none, r.len, r.dots) == ("Ann ", None, "x.org", None, 2, 2)
    assert (r.left, r.right, r.no_sep, r.pos, r.lower) == ("HL", "123-X", None, 3, True)


def test_array_functions(spark):
    # Zero sits on the boundary of both conditions, and the repeated value has two positions.
    df = spark.createDataFrame([([0, 7, -1, 7], [9, 8, 7, 6, 5, 4])], "v array<int>, w array<int>")
    r = df.select(
        A.where("v", lambda x: x > 0, lambda x: x * 2, lambda x: F.lit(0)).alias("doubled"),
        A.positions("v", lambda x: x == 7).alias("pos"),
        A.reshape("w", 3, 2).alias("m"),
        A.reshape("w", 4, 2).alias("bad"),
        A.diagonal(A.reshape("w", 2, 3)).alias("diag"),
        A.column_max(A.reshape("w", 3, 2), 2).alias("cmax"),
        A.mask("v", lambda x: x <= 0).alias("low"),
    ).first()
    assert r.doubled == [0, 14, 0, 14] and r.pos == [1, 3] and r.low == [0, -1]
    assert r.m == [[9, 8], [7, 6], [5, 4]] and r.bad is None and r.diag == [9, 5] and r.cmax == [9, 8]
    stats = spark.createDataFrame([([],), (None,), ([0.0, 2.0, 2.0, -1.0],)], "v array<double>").select(
        *[c.alias(n) for n, c in A.array_stats("v").items()]
    ).collect()
    assert tuple(stats[0]) == (0, 0.0, None, None, 0, 0)
    assert tuple(stats[1]) == (None,) * 6
    assert tuple(stats[2]) == (4, 3.0, 2.0, 1, 3, 3)


def test_quality_score_small_case(spark):
    nulls = spark.createDataFrame([("a", 25.0), ("b", 50.0)], "column_name string, null_percentage double")
    dups = spark.createDataFrame([(25.0,)], "duplicate_percentage double")
    checks = spark.createDataFrame([(True,), (False,), (False,)], "success boolean")
    r = Q.quality_score(nulls, dups, checks).first()
    assert r.score == 70.0 and r.failed_checks == 2 and not r.validation_passed


def test_two_meanings_of_unique(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "k int")
    suite = [Q.Expectation("expect_column_values_to_be_unique", {"column": "k"})]
    r = Q.run_suite(df, suite).first()
    assert not r.success and r.unexpected_count == 1
    assert Q.test_unique(df, "k").count() == 0


def test_format_expectation_threshold(spark):
    def run(values):
        df = spark.createDataFrame([(v,) for v in values], "e string")
        return Q.expect_format(df, "e", r"[a-z]+@[a-z]+\.[a-z]+").first()

    assert run(["a@b.c"] * 19 + ["BAD"]).success
    assert not run(["a@b.c"] * 18 + ["BAD", "BAD"]).success
    assert not run([None, None]).success


def test_missing_column_check_is_skipped(spark):
    df = spark.createDataFrame([(1,)], "a int")
    suite = [Q.Expectation("expect_column_values_to_not_be_null", {"column": "zz"})]
    assert Q.run_suite(df, suite).count() == 0


def test_snapshot_versions_over_three_runs(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    snap = Snapshot(store, "s.books", ["id"], ["title"])
    schema = "id long, title string, year int"
    t = [F.lit(f"2024-0{i}-01 00:00:00").cast("timestamp_ntz") for i in (1, 2, 3)]
    snap.run(spark.createDataFrame([(1, "A", 1), (2, "B", 2)], schema), t[0])
    # Book 1 changes its year only (unchecked), book 2 gets a new title, book 3 appears.
    snap.run(spark.createDataFrame([(1, "A", 9), (2, "B2", 2), (3, None, 3)], schema), t[1])
    # Book 1 vanishes (nothing changes), book 3 goes from NULL to a value.
    snap.run(spark.createDataFrame([(2, "B2", 2), (3, "C", 3)], schema), t[2])
    rows = sorted((r.id, r.valid_from.month, r.title, r.year, r.valid_to.month if r.valid_to else None) for r in snap.versions().collect())
    assert rows == [(1, 1, "A", 1, None), (2, 1, "B", 2, 2), (2, 2, "B2", 2, None), (3, 2, None, 3, 3), (3, 3, "C", 3, None)]


def test_sql_routines(spark):
    spark.createDataFrame([(1, "Ann"), (2, "Bo")], "c_custkey long, c_name string").createOrReplaceTempView("routine_customers")
    routines.register_lookup(spark, "find_customer", "routine_customers", "c_custkey", "c_name")
    got = spark.sql("SELECT find_customer(2) AS a, find_customer(9) AS b").first()
    assert (got.a, got.b) == ("Bo", None)
    routines.register_table_function(
        spark, "customers_from", "k BIGINT", "c_custkey BIGINT, c_name STRING",
        "SELECT c_custkey, c_name FROM routine_customers WHERE c_custkey >= k",
    )
    assert spark.sql("SELECT * FROM customers_from(2)").count() == 1
    q = routines.stored_query(spark, "SELECT * FROM routine_customers WHERE c_custkey = :k", {"k": 1})
    assert q.first().c_name == "Ann"


def test_api_payload_shapes_and_fetch(spark):
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    bodies = spark.createDataFrame(
        [(1, json.dumps({"data": [{"id": 1, "name": "a"}, {"id": 2, "name": "b"}]})),
         (2, json.dumps([{"id": 3, "name": "c"}])),
         (3, json.dumps({"id": 4, "name": "d"})),
         (4, "not json")],
        "req long, body string",
    )
    got = sorted(tuple(r) for r in api.normalize_api_payload(bodies, "body", schema, keep=["req"]).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (2, 3, "c"), (3, 4, "d")]

    # Made-up endpoint and answers for the test; no network is used.
    def transport(url, params):
        if url.endswith("/broken"):
            return 500, "oops"
        return 200, json.dumps({"url": url, "params": params})

    reqs = spark.createDataFrame([(1, "cars", {"param_a": "1", "other": "x"}), (2, "broken", {})], "rid long, t string, r map<string,string>")
    rows = {r.rid: r for r in api.fetch_api(reqs, "http://api.invalid/v1", "t", "r", transport, ["rid"]).collect()}
    assert json.loads(rows[1].body)["params"] == {"param_a": "1"} and rows[1].status == 200
    assert rows[2].body is None and rows[2].error == "HTTP 500"


def test_html_records_skip_decoys_and_scripts():
    # Made-up page for the test: a decoy container class, markup inside a script, an entity,
    # padded text and a result missing its rating.
    page = (
        '<script>var s = "<div class=\\"s-result-item\\"><span class=\\"a-text-normal\\">X</span>";</script>'
        '<div class="s-result-item-placeholder"><span class="a-text-normal">Decoy</span></div>'
        '<div class="x s-result-item"><span class="a-text-normal">\n  Tom &amp; Jerry </span>'
        '<a class="a-size-base">Ann</a><span class="a-price-whole">9.</span><span class="a-icon-alt">4 stars</span></div>'
        '<div class="s-result-item"><span class="a-text-normal">No rating</span><a class="a-size-base">B</a>'
        '<span class="a-price-whole">1.</span></div>'
    )
    fields = [("title", Selector("span", "a-text-normal")), ("author", Selector("a", "a-size-base")),
              ("price", Selector("span", "a-price-whole")), ("rating", Selector("span", "a-icon-alt"))]
    got = extract_records(page, Selector("div", "s-result-item"), fields)
    assert got == [(0, {"title": "Tom & Jerry", "author": "Ann", "price": "9.", "rating": "4 stars"})]


def test_csv_and_json_round_trip(spark, tmp_path):
    path = tmp_path / "seed.csv"
    path.write_text('genre_id,genre_name\n1,"Sci, Fi"\n2,"Say ""hi"""\n')
    seed = files.load_seed(spark, str(path), "genre_id int, genre_name string")
    assert [tuple(r) for r in seed.orderBy("genre_id").collect()] == [(1, "Sci, Fi"), (2, 'Say "hi"')]
    jpath = tmp_path / "rows.json"
    jpath.write_text(json.dumps([{"a": 1}, {"a": 2}]))
    assert files.read_json(spark, str(jpath), "a long", array_file=True).count() == 2


def test_compound_unique_and_random_ints(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, None), (None, None)], "x int, y string")
    r = Q.run_suite(df, [Q.Expectation("expect_compound_columns_to_be_unique", {"column_list": ["x", "y"]})]).first()
    assert (r.column_name, r.unexpected_count, r.success) == ("x+y", 2, False)
    keys = spark.range(0, 50).select(A.random_ints("id", 5, 10, 20, seed=3).alias("v"))
    values = [x for r in keys.collect() for x in r.v]
    assert all(10 <= x < 20 for x in values) and len(set(values)) > 5
    again = [x for r in keys.collect() for x in r.v]
    assert values == again


def test_bridge_join_and_colour_span(spark, small):
    from strata.plans import sales
    from strata.session import read_table

    users = spark.createDataFrame([(1, "ann"), (2, "bo")], "user_id long, username string")
    links = spark.createDataFrame([(1, 10), (1, 11), (2, 11)], "user_id long, role_id long")
    roles = spark.createDataFrame([(10, "admin"), (11, "reader")], "role_id long, name string")
    got = sorted((r.username, r.name) for r in R.join_bridge(users, links, roles, "user_id", "role_id").collect())
    assert got == [("ann", "admin"), ("ann", "reader"), ("bo", "reader")]
    part = read_table(spark, small, "part")
    colour = part.first().p_name.split(" ")[0]
    spans = sales.part_order_span_filtered(part, read_table(spark, small, "orders"), read_table(spark, small, "lineitem"), colour).collect()
    assert spans and all(r.p_name.split(" ")[0] == colour for r in spans)
