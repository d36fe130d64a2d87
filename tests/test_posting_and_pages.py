"""The posting procedure and the paged data source, and strict reading of JSON and HTML."""

import base64

import pytest
from pyspark.sql import functions as F
from strata.plans import orders, posting, skills
from strata.sources.html import Selector, extract_records
from strata.sources.paged_api import REQUESTS, RESPONSES, extract_pages, paged_api
from strata.sources.tables import TableStore
from strata.session import read_table
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["small", "odd"])
def test_posting_matches_sql_and_posts_nothing_twice(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    sales, products = (read_table(spark, folder, t) for t in ("product_sales", "products"))
    posting.create_posting_tables(spark, "posting_test", str(tmp_path))
    log = posting.post_sales(sales, products, "posting_test", str(tmp_path))
    assert_matches_sql(log.drop("error"), folder, posting.PRODUCT_SALES_POSTING_SQL, ["product_sales", "products"])
    count = lambda: [spark.table(f"posting_test.{t}").count() for t in posting.TABLES]
    before = count()
    totals = log.agg(F.sum(F.when(F.col("posted"), F.col("valid_lines"))), F.sum(F.col("lines") - F.col("valid_lines")), F.count("*")).first()
    assert before == [x or 0 for x in totals]
    posting.post_sales(sales, products, "posting_test", str(tmp_path))
    assert count() == before


def test_pages_are_read_in_parts(spark, tmp_path):
    # Made-up responses: one page fails, one breaks off the connection, one is empty.
    def transport(url, params):
        page = int(params["page"])
        if page == 3:
            raise OSError("connection lost")
        return (500, "oops") if page == 2 else (200, '{"data": []}' if page == 4 else f'{{"data": [{{"id": {page}}}, {{"id": null}}]}}')

    spark.dataSource.register(paged_api(transport))
    assert spark.read.format("paged_api").options(url="x", pages=7, pages_a_task=2).load().rdd.getNumPartitions() == 4
    store = TableStore(spark, str(tmp_path))
    rows = extract_pages(spark, store, transport, "x", 7, spark.range(0).schema)
    assert sorted((r.page, r.id or 0) for r in rows.collect()) == sorted((p, i) for p in (1, 5, 6, 7) for i in (p, 0))
    assert {r.page: r.error for r in store.read(REQUESTS).where("error IS NOT NULL").collect()} == {2: "HTTP 500", 3: "connection lost"}


def test_many_pages_take_few_tasks(spark, tmp_path):
    # Made-up responses: every seventh page fails, and every page has one record, some of them empty.
    def transport(url, params):
        page = int(params["page"])
        return (503, "") if page % 7 == 0 else (200, f'{{"data": [{{"id": {page if page % 5 else "null"}}}]}}')

    def extracted(pages):
        store = TableStore(spark, f"{tmp_path}/{pages}")
        rows = extract_pages(spark, store, transport, "x", pages, spark.range(0).schema)
        answered = [p for p in range(1, pages + 1) if p % 7]
        assert sorted((r.page, r.id) for r in rows.collect()) == [(p, p if p % 5 else None) for p in answered]
        requests = {r.page: (r.status, r.size_bytes, r.error) for r in store.read(REQUESTS).collect()}
        assert requests == {p: (200, len(transport("x", {"page": p})[1]), None) if p % 7 else (503, 0, "HTTP 503") for p in range(1, pages + 1)}
        return store.read(RESPONSES).select(F.input_file_name()).distinct().count()

    # Each task writes a file.
    cores = spark.sparkContext.defaultParallelism
    assert extracted(0) == 0 and extracted(45) == 3
    assert extracted(200 * cores) == 4 * cores


def test_containers_may_hold_containers():
    html = '<div class="c"><p class="t">one</p><div class="c"><p class="t">two</p><i class="u">x</i></div></div><div class="c"><div class="c t"><i class="u">y</i></div></div>'
    fields = [("t", Selector("p", "t")), ("u", Selector("i", "u"))]
    assert extract_records(html, Selector("div", "c"), fields) == [(0, {"t": "one", "u": "x"}), (1, {"t": "two", "u": "x"})]


def test_rows_without_keys_count(spark, tmp_path):
    landed = spark.sql("SELECT CAST(k AS BIGINT) AS o_orderkey, DATE'2024-01-01' AS o_orderdate, TIMESTAMP_NTZ'2024-03-01 05:00:00' AS _loaded_at FROM VALUES (1), (null), (null) t(k)")
    assert [tuple(r)[1:] for r in orders.late_arrivals(landed).collect()] == [(3, 3, 0)]
    staff = spark.sql("SELECT CAST(i AS BIGINT) AS id, 'a' AS lastname, 'b' AS firstname, p AS position, DATE'2024-01-01' AS event_date FROM VALUES (null, 'Clerk'), (1, 'Driver') t(i, p)")
    assert [tuple(r)[:3] for r in skills.build_skill_tables(staff, "skills_test", str(tmp_path)).collect()] == [(1, 110, "Driver")]


def test_runs_without_changes_are_recorded(spark, tmp_path):
    from strata.operators.snapshots import snapshot_replay

    extracts = spark.sql("SELECT TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(d) AS at, 1 AS id, v FROM VALUES (0, 'a'), (1, 'a'), (2, 'b') t(d, v)")
    store = TableStore(spark, str(tmp_path))
    assert snapshot_replay(store, "s.t", extracts, "at", ["id"], ["v"]).count() == 2
    assert [r.changes for r in store.read("s.t_log").orderBy("run_at").collect()] == [1, 0, 2]


def test_ids_of_listings_go_on(spark, small, tmp_path):
    from strata.plans.listings import load_listing

    pages, store = read_table(spark, small, "listing_pages"), TableStore(spark, str(tmp_path))
    for _ in range(2):
        ids = [r.id for r in load_listing(store, pages, n=5).select("id").collect()]
    assert sorted(ids) == list(range(1, 11))


def test_csv_files_can_be_split(spark, tmp_path):
    from strata.sources.files import read_csv

    (tmp_path / "a.csv").write_text("i,note\n" + "\n".join(f'{i},"x, ""{i}"""' for i in range(200_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1 << 20)
    try:
        rows = read_csv(spark, str(tmp_path / "a.csv"), "i int, note string")
        assert rows.rdd.getNumPartitions() > 1 and rows.where("note = concat('x, \"', i, '\"')").count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
