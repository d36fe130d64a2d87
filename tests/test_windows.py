"""Window operators on small hand-built rows, and randomized checks of the distributed
numbering and ordering helpers against plain single-machine computations."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.operators.numbering import global_rank, ntile_global
from tests.conftest import normalized

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=80), st.integers(1, 6))
def test_global_rank_and_ntile_equal_single_window(spark, values, buckets):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    ranked = global_rank(df, "v", descending=True, partitions=3)
    want = df.withColumn("rank", F.rank().over(Window.orderBy(F.col("v").desc())))
    assert normalized(ranked.collect()) == normalized(want.collect())
    tiles = ntile_global(df, ["v", "id"], buckets, name="t", partitions=3)
    want_tiles = df.withColumn("t", F.ntile(buckets).over(Window.orderBy("v", "id")))
    assert normalized(tiles.collect()) == normalized(want_tiles.collect())


@SLOW
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 10)), min_size=1, max_size=25))
def test_overlap_days_equal_day_by_day_count(spark, spans):
    base = dt.date(2024, 1, 1)
    rows = [(1, base + dt.timedelta(days=s), base + dt.timedelta(days=s + n)) for s, n in spans]
    df = spark.createDataFrame(rows, "product_id long, start_date date, end_date date")
    counts: dict = {}
    for _, lo, hi in rows:
        d = lo
        while d <= hi:
            counts[d] = counts.get(d, 0) + 1
            d += dt.timedelta(days=1)
    want = sorted((d, n) for d, n in counts.items() if n > 1)
    got = sorted((r.day, r.versions) for r in H.overlap_days(df, "product_id").collect())
    assert got == want


@SLOW
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(1, 4), st.sampled_from(["a", "b", None]), st.integers(0, 2)),
                min_size=1, max_size=40))
def test_snapshot_replay_equals_brute_force(spark, rows):
    from strata.operators.snapshots import replay_versions

    # One row per (run, key): later duplicates of the same key in a run are dropped.
    extracts = {}
    for key, run, title, other in rows:
        extracts.setdefault((run, key), (title, other))
    data = [(dt.datetime(2024, 1, run), key, title, other) for (run, key), (title, other) in extracts.items()]
    current, versions = {}, []
    for at, key, title, other in sorted(data, key=lambda r: (r[0], r[1])):
        if key in current and current[key]["title"] == title:
            continue
        if key in current:
            current[key]["valid_to"] = at
            versions.append(current[key])
        current[key] = {"key": key, "title": title, "other": other, "valid_from": at, "valid_to": None}
    versions.extend(current.values())
    want = [(v["key"], v["title"], v["other"], v["valid_from"], v["valid_to"]) for v in versions]
    df = spark.createDataFrame(data, "at timestamp_ntz, key long, title string, other long")
    got = replay_versions(df, "at", ["key"], ["title"]).select("key", "title", "other", "valid_from", "valid_to")
    assert normalized(got.collect()) == normalized(want)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 20), st.sampled_from(["x", "y", None])), min_size=1, max_size=50))
def test_first_delivery_and_dense_ids(spark, rows):
    from strata.operators.numbering import dense_ids
    from strata.operators.warehouse import first_delivery

    data = [(k, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m), v) for k, m, v in rows]
    df = spark.createDataFrame(data, "k long, at timestamp_ntz, v string")
    got = {r.k: (r.at, r.v) for r in first_delivery(df, "k", "at").collect()}
    for k in {r[0] for r in data}:
        earliest = min(r[1] for r in data if r[0] == k)
        candidates = {r[2] for r in data if r[0] == k and r[1] == earliest}
        assert got[k][0] == earliest and got[k][1] in candidates
    names = df.select("v").where("v IS NOT NULL").distinct()
    ids = [r.id for r in dense_ids(names, "v", buckets=3).collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
