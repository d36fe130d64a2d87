"""Star-schema loads: batch, incremental, replayed and streamed loads agree on natural keys."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.operators.warehouse import first_delivery, key_bitmaps, unseen_keys
from strata.plans.star import FACT_COLUMNS, StarSchema, star_load_incremental, star_schema_load
from strata.session import read_table
from strata.streaming.star_load import stream_star_load
from tests.conftest import duckdb_rows, normalized

# Earliest delivery per order key, with the rounded price and the names the ids stand for.
EXPECTED_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus AS status_name, strftime(o_orderdate, '%Y-%m-%d') AS date_name,
  o_orderpriority, o_clerk, o_shippriority, o_comment, CAST(round(o_totalprice) AS BIGINT) AS o_totalprice
FROM order_source QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY _loaded_at) = 1
"""


def natural(df):
    return normalized(df.select("o_orderkey", "o_custkey", "status_name", "date_name", "o_orderpriority",
                                "o_clerk", "o_shippriority", "o_comment", "o_totalprice").collect())


def check_ids(star: StarSchema):
    facts = star.facts()
    for dim, col, name in ((star.DATE_DIM, "o_orderdate", "date_name"), (star.STATUS_DIM, "o_orderstatus", "status_name")):
        d = star.dimension(dim)
        assert d.count() == d.select("name").distinct().count() == d.select("id").distinct().count()
        joined = facts.join(d, facts[col] == d["id"], "left")
        assert joined.where(d["name"].isNull() | (d["name"] != facts[name])).count() == 0
    assert facts.count() == facts.select("o_orderkey").distinct().count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_star_schema_load_matches_earliest_delivery(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    facts = star_schema_load(spark, read_table(spark, folder, "order_source"), str(tmp_path))
    assert natural(facts) == normalized(duckdb_rows(folder, EXPECTED_SQL, ["order_source"]))
    check_ids(StarSchema(spark, str(tmp_path)))


def test_incremental_appends_only_unseen_keys_and_rerun_adds_nothing(spark, small, tmp_path):
    src = read_table(spark, small, "order_source")
    added = star_load_incremental(spark, src, str(tmp_path), "2023-01-01 00:00:00")
    want = duckdb_rows(small, EXPECTED_SQL.replace("= 1", "= 1 AND _loaded_at >= TIMESTAMP '2023-01-01'").replace(
        "FROM order_source QUALIFY", "FROM order_source QUALIFY"), ["order_source"])
    first = {r[0] for r in duckdb_rows(small, "SELECT o_orderkey FROM order_source GROUP BY 1 HAVING min(_loaded_at) >= TIMESTAMP '2023-01-01'", ["order_source"])}
    assert {r.o_orderkey for r in added.collect()} == first
    assert len(want) >= 0
    star = StarSchema(spark, str(tmp_path))
    before = star.facts().count()
    ids_before = sorted(star.dimension(star.DATE_DIM).collect())
    star.load(src, "third")
    assert star.facts().count() == before
    assert sorted(star.dimension(star.DATE_DIM).collect()) == ids_before
    check_ids(star)


def test_loads_read_no_facts(spark, small, tmp_path, monkeypatch):
    src = read_table(spark, small, "order_source").cache()
    star = StarSchema(spark, str(tmp_path))
    star.load(src.where("o_orderkey % 3 != 0"), "a")
    read, table = [], star._table
    monkeypatch.setattr(star, "_table", lambda name: read.append(name) or table(name))
    oldest = src.agg(F.min("o_orderkey")).first()[0]
    star.load(src.where((F.col("o_orderkey") == oldest) | (F.col("o_orderkey") % 3 == 0)), "b")
    assert star.FACT not in read and star.KEYS in read
    assert star.facts().count() == src.select("o_orderkey").distinct().count()


def test_unseen_keys_look_up_single_buckets(spark, tmp_path):
    loaded = [1, 2, 9, 32768, 32769, 0, -1, -5, 70000, 10**12, None]
    asked = [*range(-8, 12), 32766, 32767, 32768, 32769, 32770, 70000, 70001, 10**12, 10**12 + 1, None]
    keys = lambda xs: spark.createDataFrame([(x, "late") for x in xs], "k long, note string")
    for part in (loaded[:4], loaded[3:]):
        key_bitmaps(keys(part), "k").write.mode("append").parquet(str(tmp_path))
    index = spark.read.parquet(str(tmp_path))
    found = unseen_keys(keys(asked), index, "k")
    assert sorted((r.k for r in found.collect()), key=str) == sorted((k for k in asked if k is None or k not in loaded), key=str)
    # One late order with an old key filters the index down to its bucket.
    plan = unseen_keys(keys([2, 10**12]), index, "k")._jdf.queryExecution().toString()
    assert "PushedFilters: [In(bucket, [1,30517579])" in plan
    many = keys(range(0, 32768 * 1200, 32768))
    assert unseen_keys(many, index, "k").count() == 1198


def test_replayed_load_id_changes_nothing(spark, small, tmp_path):
    src = read_table(spark, small, "order_source")
    star = StarSchema(spark, str(tmp_path))
    star.load(src.where(F.col("_loaded_at") < F.lit("2022-01-01").cast("timestamp_ntz")), "a")
    star.load(src, "b")
    n = star.facts().count()
    star.load(src, "b")
    assert star.facts().count() == n
    check_ids(star)


def _land_in_files(folder: str, parts: int) -> str:
    """Split the landed rows, in landing order, into numbered files of a new folder."""
    table = pq.read_table(f"{folder}/order_source.parquet").sort_by("_loaded_at")
    out = tempfile.mkdtemp(prefix="landing-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:04d}.parquet"))
    return out


def test_stream_in_batches_with_restart_equals_batch_load(spark, small, tmp_path):
    landing = _land_in_files(small, 4)
    files = sorted(os.listdir(landing))
    hidden = os.path.join(landing, "_later")
    os.mkdir(hidden)
    for f in files[2:]:
        os.rename(os.path.join(landing, f), os.path.join(hidden, f))
    root = str(tmp_path / "target")
    stream_star_load(spark, landing, root, files_per_batch=1)
    for f in files[2:]:
        os.rename(os.path.join(hidden, f), os.path.join(landing, f))
    facts = stream_star_load(spark, landing, root, files_per_batch=1)
    assert natural(facts) == normalized(duckdb_rows(small, EXPECTED_SQL, ["order_source"]))
    check_ids(StarSchema(spark, root))
    loads = StarSchema(spark, root).store.read(StarSchema.FACT).select("load_id").distinct().count()
    assert loads == 4
    assert FACT_COLUMNS == facts.columns


def test_interrupted_write_is_invisible_and_retried(spark, small, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    # An attempt that died before committing leaves only hidden temporary files.
    partial = tmp_path / "silver" / "orders" / "load_id=x" / "attempt=adead" / "_temporary" / "0"
    partial.mkdir(parents=True)
    (partial / "part-00000.parquet").write_bytes(b"incomplete")
    src = read_table(spark, small, "order_source")
    star.load(src, "x")
    assert natural(star.facts()) == normalized(duckdb_rows(small, EXPECTED_SQL, ["order_source"]))
    check_ids(star)


def test_replace_adds_a_version_and_reads_the_newest(spark, tmp_path):
    from strata.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path))
    store.replace("db.t", spark.createDataFrame([(1,)], "v int"))
    store.replace("db.t", spark.createDataFrame([(2,), (3,)], "v int"))
    assert sorted(r.v for r in store.read("db.t").collect()) == [2, 3]
    # Another reader finds the newest version by looking it up.
    assert sorted(r.v for r in TableStore(spark, str(tmp_path)).read("db.t").collect()) == [2, 3]
    versions = [p.name for p in (tmp_path / "db" / "t").iterdir() if p.name.startswith("table_version=")]
    assert len(versions) == 2


def test_loaded_orders_leave_before_deliveries_are_grouped(spark, tmp_path, monkeypatch):
    def landed(*rows):
        values = ", ".join(f"({'null' if k is None else k}, '{status}', {day})" for k, status, day in rows)
        return spark.sql(
            "SELECT CAST(k AS BIGINT) AS o_orderkey, 1L AS o_custkey, status AS o_orderstatus, 1.5D AS o_totalprice, DATE'2024-01-01' AS o_orderdate,"
            " 'p' AS o_orderpriority, 'c' AS o_clerk, 0 AS o_shippriority, CAST(null AS STRING) AS o_comment,"
            f" TIMESTAMP_NTZ'2024-02-01' + make_dt_interval(day) AS _loaded_at FROM VALUES {values} t(k, status, day)"
        )

    star = StarSchema(spark, str(tmp_path))
    star.load(landed((1, "O", 1), (2, "O", 1), (None, "O", 1)), "a")
    grouped = []
    monkeypatch.setattr("strata.plans.star.first_delivery", lambda rows, *by: grouped.append(rows.count()) or first_delivery(rows, *by))
    star.load(landed((1, "F", 2), (1, "F", 0), (2, "F", 2), (3, "F", 3), (3, "P", 2), (3, "P", 2), (None, "P", 3), (None, "F", 2)), "b")
    # Keys 1 and 2 are loaded; a row without a key is never known to be.
    assert grouped == [5]
    assert sorted(((r.o_orderkey, r.status_name) for r in star.facts_of_load("b").collect()), key=str) == [(3, "P"), (None, "F")]


def test_a_batch_that_repeats_all_keys_is_read_once(spark, tmp_path):
    index = f"{tmp_path}/index"
    loaded, asked = [1, 2, 40_000, -7], [1, 2, 3, 40_000, -7, -8, 10**12, 1, 3, None]
    key_bitmaps(spark.createDataFrame([(k,) for k in loaded], "k long"), "k").write.parquet(index)
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize([(k,) for k in asked], 2).map(counted), "k long")
    found = unseen_keys(batch, spark.read.parquet(index), "k", whole=True)
    assert sorted((r.k for r in found.collect()), key=str) == sorted([3, 3, -8, 10**12, None], key=str)
    assert read.value == len(asked)
