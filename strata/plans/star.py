"""Order star schema: a date dimension, a status dimension and an order fact keyed by their ids.

The same insert-only step serves the first load, every later incremental load and each
micro-batch of the streaming load:

1. drop keys the fact table already holds (never update a loaded order), which an index of one bit
   for each key tells without reading the facts;
2. keep each remaining order key's earliest delivery within the batch;
3. add dimension rows for unseen dates and statuses, numbered after the largest id;
4. swap date and status for dimension ids and append the facts.

Each step's output lands in its own ``load_id=<id>`` partition of the target tables, dimensions
before facts, in a folder of this attempt. One row in the table of commits, written last, makes the whole
load count: readers see only attempts named there. Whatever an interrupted load leaves behind is
never read, its retry neither loses nor repeats rows, and no existing file is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from strata.operators.warehouse import build_fact, first_delivery, key_bitmaps, new_dimension_rows, unseen_keys
from strata.session import default_output_root, fresh_folder, read_table
from strata.sources.tables import TableStore

FACT_COLUMNS = [
    "o_orderkey",
    "o_custkey",
    "o_orderstatus",
    "o_orderdate",
    "o_orderpriority",
    "o_clerk",
    "o_shippriority",
    "o_comment",
    "o_totalprice",
    "status_name",
    "date_name",
]

DIMENSION_SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType())])
KEY_SCHEMA = StructType([StructField("bucket", LongType()), StructField("bits", BinaryType())])


class StarSchema:
    """The tables of the order star under one root folder."""

    DATE_DIM = "silver.time_dim"
    STATUS_DIM = "silver.orderstatus_dim"
    FACT = "silver.orders"
    KEYS = "silver.order_keys"
    COMMITS = "silver.commits"
    COMMIT_SCHEMA = "load_id string, attempt string"

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)
        self.spark = spark

    def _commits(self) -> DataFrame | None:
        """Loads that count; None before the first one."""
        try:
            return self.spark.read.schema(self.COMMIT_SCHEMA).parquet(self.store.path(self.COMMITS))
        except AnalysisException:
            return None

    def _schema(self, name: str) -> StructType:
        # The layout is this class's own, so the schema is given instead of inferred.
        return {self.FACT: self._fact_schema(), self.KEYS: KEY_SCHEMA}.get(name, DIMENSION_SCHEMA)

    def _table(self, name: str) -> DataFrame:
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], StructType([*self._schema(name).fields, StructField("load_id", StringType())]))
        schema = StructType([*self._schema(name).fields, StructField("load_id", StringType()), StructField("attempt", StringType())])
        rows = self.spark.read.schema(schema).parquet(self.store.path(name))
        return rows.join(commits, ["load_id", "attempt"], "left_semi").drop("attempt")

    def dimension(self, name: str) -> DataFrame:
        return self._table(name).drop("load_id")

    def facts(self) -> DataFrame:
        return self._table(self.FACT).drop("load_id")

    def facts_of_load(self, load_id: str) -> DataFrame:
        return self._table(self.FACT).where(F.col("load_id") == load_id).select(*FACT_COLUMNS)

    def _fact_schema(self) -> StructType:
        return StructType(
            [
                StructField("o_orderkey", LongType()),
                StructField("o_custkey", LongType()),
                StructField("o_orderstatus", LongType()),
                StructField("o_orderdate", LongType()),
                StructField("o_orderpriority", StringType()),
                StructField("o_clerk", StringType()),
                StructField("o_shippriority", IntegerType()),
                StructField("o_comment", StringType()),
                StructField("o_totalprice", LongType()),
                StructField("status_name", StringType()),
                StructField("date_name", StringType()),
            ]
        )

    def load(self, batch: DataFrame, load_id: str, whole: bool = False) -> None:
        """Insert-only load of one batch of landed order rows under ``load_id``; a load that counts already stays.

        ``whole`` tells that the batch repeats all rows loaded before, so that it needs the whole index of keys."""
        commits = self._commits()
        if commits is not None and not commits.where(F.col("load_id") == load_id).isEmpty():
            return
        attempt = "a" + uuid.uuid4().hex[:12]

        def written(name: str, rows: DataFrame) -> DataFrame:
            path = f"{self.store.path(name)}/load_id={load_id}/attempt={attempt}"
            rows.write.mode("errorifexists").parquet(path)
            return self.spark.read.schema(self._schema(name)).parquet(path)

        # Whether a key is loaded doesn't depend on which delivery is picked, so loaded orders go before the shuffle.
        unseen = batch if commits is None else unseen_keys(batch, self.dimension(self.KEYS), "o_orderkey", whole)
        fresh = first_delivery(unseen, "o_orderkey", "_loaded_at").withColumn(
            "_date_name", F.date_format("o_orderdate", "yyyy-MM-dd")
        )
        fresh = fresh.persist()
        try:
            names = {}
            for dim, source in ((self.DATE_DIM, "_date_name"), (self.STATUS_DIM, "o_orderstatus")):
                existing = None if commits is None else self.dimension(dim)
                added = written(dim, new_dimension_rows(fresh.select(F.col(source).alias("name")), existing))
                names[dim] = added if existing is None else existing.unionByName(added)
            facts = build_fact(
                fresh,
                [
                    ("o_orderdate", F.col("_date_name"), names[self.DATE_DIM], "date_name"),
                    ("o_orderstatus", F.col("o_orderstatus"), names[self.STATUS_DIM], "status_name"),
                ],
            ).withColumn("o_totalprice", F.round("o_totalprice", 0).cast("long"))
            written(self.FACT, facts.select(*FACT_COLUMNS))
            written(self.KEYS, key_bitmaps(fresh, "o_orderkey"))
        finally:
            fresh.unpersist()
        commit = self.spark.range(1).select(F.lit(load_id).alias("load_id"), F.lit(attempt).alias("attempt"))
        commit.coalesce(1).write.mode("append").parquet(self.store.path(self.COMMITS))


def star_schema_load(spark: SparkSession, order_source: DataFrame, root: str) -> DataFrame:
    """First load of the star from all landed order rows; returns the fact table as written."""
    star = StarSchema(spark, root)
    star.load(order_source, "initial")
    return star.facts().select(*FACT_COLUMNS)


def star_load_incremental(
    spark: SparkSession, order_source: DataFrame, root: str, cutoff: str
) -> DataFrame:
    """Load rows landed before ``cutoff``, then everything; return what the second load appended."""
    star = StarSchema(spark, root)
    earlier = order_source.where(F.col("_loaded_at") < F.lit(cutoff).cast("timestamp_ntz"))
    star.load(earlier, "first")
    star.load(order_source, "second", whole=True)
    return star.facts_of_load("second")


def run_star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(default_output_root(spark), "star_schema_load")
    return star_schema_load(spark, read_table(spark, folder, "order_source"), root)


def run_star_load_incremental(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(default_output_root(spark), "star_load_incremental")
    return star_load_incremental(
        spark, read_table(spark, folder, "order_source"), root, "2023-01-01 00:00:00"
    )
