"""Readers and writers: CSV, JSON, seeds, JDBC databases, landing tables and published models.

Readers return lazy ``DataFrame``s; schemas are explicit when given, inferred only on request
(inference costs an extra pass). JDBC reads are split over a numeric column so several
executors read ranges in parallel, and ``where`` filters reach the database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.tables import TableStore, with_strings


def literal_table(spark: SparkSession, rows: list, schema: StructType | str | None = None) -> DataFrame:
    """A small table from in-program rows; types are inferred when no schema is given."""
    return spark.createDataFrame(rows, schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = False) -> DataFrame:
    """CSV with a header row; quoted fields may hold the separator and escaped quotes.

    With ``multi_line`` they may hold line breaks too; each file is then read by one task."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None, array_file: bool = False) -> DataFrame:
    """JSON lines, or whole files holding one array or object (``array_file=True``)."""
    reader = spark.read.option("multiLine", array_file)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def load_seed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A small CSV lookup list as a typed table."""
    return read_csv(spark, path, schema, multi_line=True)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
) -> DataFrame:
    """A table or ``(SELECT ...) q`` subquery from a JDBC database, read in ``partitions``
    ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table_or_query, properties=props)


def write_jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                      column_types: str | None = None) -> int:
    """Append to a database table, creating it if missing; empty input is an error. Returns
    the number of rows written (counted by an observation of the write, not a second pass)."""
    if df.limit(1).count() == 0:
        raise ValueError(f"nothing to write to {table}")
    written = Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))
    return written.get["rows"]


def write_all_strings(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    """Replace a landing table with every value as text (NULL stays NULL)."""
    store.replace(table, with_strings(df))
    return store.read(table)


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str, store: TableStore | None = None) -> DataFrame:
    """Publish a model: a ``view`` (temporary view, recomputed by readers) or a ``table``
    (stored under ``store``). Returns what readers will see."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        if store is None:
            raise ValueError("a table needs a store")
        store.replace(name, df)
        return store.read(name)
    raise ValueError(f"unknown materialization {kind!r}")
