"""Book-shop listing pages: records per search result, and the daily load of the first fifty
distinct titles with a serial id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import default_output_root, fresh_folder, read_table
from strata.sources.html import Selector, html_records
from strata.sources.tables import TableStore

# Result containers and the four fields read from each (tag and class token).
CONTAINER = Selector("div", "s-result-item")
FIELDS = [
    ("title", Selector("span", "a-text-normal")),
    ("author", Selector("a", "a-size-base")),
    ("price", Selector("span", "a-price-whole")),
    ("rating", Selector("span", "a-icon-alt")),
]


def listing_records(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return html_records(pages, "html", keep or ["page_id"], CONTAINER, FIELDS)


def first_distinct_titles(records: DataFrame, n: int = 50) -> DataFrame:
    """The first record of each title in page order (fetch time, page id, position), then the
    first ``n`` of those numbered 1..n. De-duplication is a grouped ``min``, the cut a top-k."""
    order = ["fetched_at", "page_id", "position"]
    firsts = records.groupBy(F.trim("title").alias("title")).agg(
        F.min(F.struct(*order, "author", "price", "rating")).alias("_r")
    ).select("title", "_r.*")
    top = firsts.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one window is bounded.
    ids = F.row_number().over(Window.orderBy(*order)).cast("long")
    return top.select(ids.alias("id"), "title", F.col("author").alias("authors"), "price", "rating")


def load_listing(store: TableStore, pages: DataFrame, table: str = "shop.books", n: int = 50) -> DataFrame:
    """Append the day's first ``n`` distinct titles to the books table, creating it if
    missing; an empty day fails instead of writing nothing. Ids go on after those of earlier days."""
    records = listing_records(pages, ["page_id", "fetched_at"])
    last = store.read(table).agg(F.max("id")).first()[0] if store.exists(table) else 0
    # At most n rows: kept in memory so the pages are parsed once for the check and the write.
    rows = first_distinct_titles(records, n).withColumn("id", F.col("id") + (last or 0)).persist()
    try:
        if rows.limit(1).count() == 0:
            raise ValueError("no listing records to load")
        store.append(table, rows)
    finally:
        rows.unpersist()
    return store.read(table)


def run_listing_records(spark: SparkSession, folder: str) -> DataFrame:
    return listing_records(read_table(spark, folder, "listing_pages"))


def run_listing_scrape_load(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_folder(default_output_root(spark), "listing"))
    return load_listing(store, read_table(spark, folder, "listing_pages"))
