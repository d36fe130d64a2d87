"""Cars extraction, profiling, lineage load and monitoring, checked with pandas."""

import math

import pandas as pd
import pyarrow.parquet as pq
import pytest
from strata.plans import listings
from strata.sources.html import extract_records


def test_listing_load_keeps_first_fifty_distinct_titles(spark, small):
    pages = pd.read_parquet(f"{small}/listing_pages.parquet").sort_values(["fetched_at", "page_id"])
    seen, want = set(), []
    for page in pages.to_dict("records"):
        for _, rec in extract_records(page["html"], listings.CONTAINER, listings.FIELDS):
            title = rec["title"].strip()
            if title not in seen:
                seen.add(title)
                want.append((title, rec["author"], rec["price"], rec["rating"]))
    got = listings.run_listing_scrape_load(spark, small).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, min(50, len(want)) + 1))
    assert [(r.title, r.authors, r.price, r.rating) for r in got] == want[:50]
