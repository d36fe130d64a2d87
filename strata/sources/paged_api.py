"""A paged web API as a Spark data source: one request for each page, many pages at a time.

The transport is injected, as for :mod:`strata.sources.api`. A request that fails gives a row with its
error, and the others go on.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from strata.sources.api import Transport, normalize_api_payload
from strata.sources.tables import TableStore

# Executors run these functions without this package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pages that one task requests, at least and at most. Each task costs a Python worker some CPU of its own, so
#: there are no more small tasks than keep all cores busy.
PAGES_A_TASK, MOST_PAGES_A_TASK = 20, 100

#: Pages whose responses a task holds at once.
PAGES_A_BATCH = 20

RESPONSE = pa.schema({"page": pa.int32(), "status": pa.int32(), "size_bytes": pa.int64(), "error": pa.string(), "body": pa.string()})

RESPONSES, REQUESTS = "api.responses", "api.requests"


class Pages(InputPartition):
    """The pages from ``first`` to ``last``."""

    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class PageReader(DataSourceReader):
    def __init__(self, transport: Transport, url: str, pages: int, together: int):
        self.transport, self.url, self.pages, self.together = transport, url, pages, together

    def partitions(self) -> list[Pages]:
        return [Pages(first, min(first + self.together - 1, self.pages)) for first in range(1, self.pages + 1, self.together)] or [Pages(1, 0)]

    def read(self, partition: Pages) -> Iterator[pa.RecordBatch]:
        for first in range(partition.first, partition.last + 1, PAGES_A_BATCH):
            pages = range(first, min(first + PAGES_A_BATCH, partition.last + 1))
            columns = zip(*(self.response(page) for page in pages))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, RESPONSE.types)], schema=RESPONSE)

    def response(self, page: int) -> tuple:
        try:
            status, body = self.transport(self.url, {"page": str(page)})
            error = None if 200 <= status < 300 else f"HTTP {status}"
        except Exception as exc:
            status, body, error = None, "", str(exc)
        return page, status, len(body.encode()), error, None if error else body


def paged_api(transport: Transport) -> type[DataSource]:
    """The data source ``paged_api``, with options ``url``, ``pages`` and ``pages_a_task``."""

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return "page int, status int, size_bytes bigint, error string, body string"

        def reader(self, schema: StructType) -> DataSourceReader:
            return PageReader(transport, self.options["url"], int(self.options["pages"]), int(self.options.get("pages_a_task", PAGES_A_TASK)))

    return PagedApi


def extract_pages(spark: SparkSession, store: TableStore, transport: Transport, url: str, pages: int, record: StructType) -> DataFrame:
    """Rows of all answered pages, typed by ``record``, with their ``page``.

    Every page is requested once and its response stored; the table of requests lists their status, size
    and error."""
    spark.dataSource.register(paged_api(transport))
    share = pages // (4 * spark.sparkContext.defaultParallelism)
    together = min(max(share, PAGES_A_TASK), MOST_PAGES_A_TASK)
    store.replace(RESPONSES, spark.read.format("paged_api").options(url=url, pages=pages, pages_a_task=together).load())
    responses = store.read(RESPONSES)
    store.replace(REQUESTS, responses.drop("body"))
    return normalize_api_payload(responses.where("error IS NULL"), "body", record, keep=["page"])
