"""Activity, order state, sessions, prior events and price checks against SQL, brute force and small cases."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.operators import relational as R
from strata.operators.asof import with_latest_other
from strata.operators.reconcile import differing_ranges, differing_rows, range_digests
from strata.operators.sketches import daily_sketches, distinct_in_span
from strata.plans import activity, order_state
from strata.session import read_table


def test_active_customers_are_close_to_exact(spark, small):
    got = {r.day: r.active_customers for r in activity.run_rolling_active_customers(spark, small).collect()}
    rows = duckdb.sql(f"""
        WITH d AS (SELECT unnest(generate_series(min(o_orderdate), max(o_orderdate), INTERVAL 1 DAY))::DATE AS day FROM '{small}/order_source.parquet')
        SELECT day, count(DISTINCT o_custkey) FROM d LEFT JOIN '{small}/order_source.parquet' ON o_orderdate BETWEEN day - 29 AND day GROUP BY 1""").fetchall()
    assert set(got) == {day for day, _ in rows}
    assert all(abs(got[day] - n) <= max(1, 0.05 * n) for day, n in rows)


def test_stored_summaries_answer_any_span(spark):
    orders = spark.range(60_000).select(F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 100).cast("int")).alias("day"), (F.col("id") % 7_001).alias("c"))
    daily = daily_sketches(orders, "day", "c").cache()
    for first, last in ((0, 99), (5, 5), (10, 40)):
        span = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in (first, last)]
        exact = orders.where(F.col("day").between(*span)).select("c").distinct().count()
        assert abs(distinct_in_span(daily, *map(str, span)) - exact) <= 0.05 * exact


def test_blocks_cover_intervals(spark):
    days = [dt.date(1960, 1, 1), dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(2009, 12, 31), dt.date(2010, 1, 5), dt.date(9999, 12, 31)]
    spans = spark.createDataFrame([(a, b) for a in days for b in days if a <= b], "lo date, hi date")
    for r in spans.select("lo", "hi", F.unix_date("lo").alias("a"), F.unix_date("hi").alias("b"), R.day_blocks(F.col("lo"), F.col("hi")).alias("blocks")).collect():
        held = sorted((x.number << x.size, (x.number + 1) << x.size) for x in r.blocks)
        assert held[0][0] == r.a and held[-1][1] == r.b + 1 and all(x[1] == y[0] for x, y in zip(held, held[1:]))
        assert len(held) < 40


def test_range_join_matches_all_pairs(spark):
    rng = random.Random(3)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(60))
    points = [(rng.choice("ab"), day(), i) for i in range(60)] + [("a", None, 99)]
    spans = [(rng.choice("ab"), day(), day(), i) for i in range(30)]
    left, right = spark.createDataFrame(points, "k string, d date, p int"), spark.createDataFrame(spans, "k string, lo date, hi date, s int")
    for inclusive in (True, False):
        want = sorted((p, s) for k, d, p in points for j, lo, hi, s in spans if k == j and d and (lo <= d <= hi if inclusive else lo < d < hi))
        assert sorted((r.p, r.s) for r in R.join_range(left, right, "d", "lo", "hi", inclusive, on=["k"]).collect()) == want


def test_left_rows_whose_matches_fail_disappear(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    right = spark.createDataFrame([(1, None, 5), (2, "x", 50)], "id int, note string, n int")
    assert sorted(r.id for r in R.join_left_postfiltered(left, right, "id", F.col("n") > 10).collect()) == [2, 3]


def test_only_differing_ranges_are_joined(spark):
    rows = spark.range(-300_000, 300_000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"), F.lit(None).cast("string").alias("w"))
    changed = rows.where("k != 5000").withColumn("v", F.when(F.col("k") == -77, 9).otherwise(F.col("v"))).union(spark.sql("SELECT 900000L, 1L, 'new'"))
    got = {r.k: (r.left and r.left.v, r.right and r.right.v) for r in differing_rows(rows, changed, "k").collect()}
    assert got == {5000: (5000 % 7, None), -77: (0, 9), 900000: (None, 1)}
    assert sorted(r["range"] for r in differing_ranges(range_digests(rows, "k"), range_digests(changed, "k")).collect()) == [-1, 5000 // 256, 900000 // 256]


def test_latest_row_of_another_kind(spark):
    rng = random.Random(9)
    # Made-up events: few times and kinds, so that ties and long runs of one kind are common, over several days.
    rows = [(rng.randrange(3), dt.datetime(2024, 1, rng.choice([1, 2, 5, 6]), rng.randrange(3), 0, rng.randrange(2), rng.randrange(2)), rng.choice("aaab"), i) for i in range(150)]
    table = spark.createDataFrame(rows, "u int, at timestamp_ntz, kind string, i int")
    for r in with_latest_other(table, "u", "at", "kind", "i").collect():
        earlier = [(at, i, kind) for u, at, kind, i in rows if u == r.u and at < r["at"] and kind != r.kind]
        assert (r.prior and tuple(r.prior)) == max(earlier, default=None)


def test_repeated_and_broken_runs_change_nothing(spark, small, tmp_path):
    source = read_table(spark, small, "order_source")
    state = order_state.merge_by_year(spark, source, str(tmp_path))
    before = sorted(map(str, state.current().collect()))
    runs = state.runs().orderBy("year").collect()
    state.merge(source, runs[-1].year)
    state.store.append(state.ROWS, state.store.read(state.ROWS).limit(5).withColumns({"attempt": F.lit("broken"), "run_year": F.lit(2030)}))
    assert sorted(map(str, state.current().collect())) == before and state.runs().count() == len(runs)
    assert sum(r.inserted for r in runs) == len(before) and runs[0].updated == 0 < sum(r.updated for r in runs)
