"""Path-addressed Parquet tables: create if missing, append, replace and versioned writes.

No table format with in-place ``MERGE``/``DELETE`` is assumed; a changed table is computed as a
``DataFrame`` and written to a new location (a new version), never over a path it reads, and
no write removes existing files: replacing a table adds a newer version that readers pick.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class TableStore:
    """Tables stored as Parquet folders under one root, addressed as ``database.table``.

    ``database`` maps to a sub-folder, the way environments (``data_dev``, ``data_prod``) or
    layers (``bronze``, ``silver``, ``mart``) are kept apart.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    VERSION = "table_version"

    def read(self, name: str) -> DataFrame:
        """The table; for a replaced table, its newest version only (for a table this store
        replaced itself, the version it wrote)."""
        if name in self._written:
            return self.spark.read.parquet(f"{self.path(name)}/{self.VERSION}={self._written[name]}")
        df = self.spark.read.parquet(self.path(name))
        if self.VERSION not in df.columns:
            return df
        latest = df.agg(F.max(self.VERSION)).first()[0]
        return self.spark.read.parquet(f"{self.path(name)}/{self.VERSION}={latest}")

    def create_if_missing(self, name: str, schema: StructType) -> None:
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; the first append creates the table, with its schema even when there
        are no rows."""
        df.write.mode("append").parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the table's contents: write them as a new version, named so versions sort
        by write time; :meth:`read` returns the newest. Earlier versions are kept."""
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.path(name)}/{self.VERSION}={stamp}")
        # This store wrote the newest version itself, so reading it needs no lookup.
        self._written[name] = stamp

    # Numbered versions: each write is a new ``version=N`` folder, never written twice.
    def write_version(self, name: str, df: DataFrame, version: int) -> None:
        df.write.mode("errorifexists").parquet(f"{self.path(name)}/version={version}")

    def read_version(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(name)}/version={version}")

    def read_all_versions(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def recreate_table(spark: SparkSession, name: str, columns: str, path: str) -> None:
    """Forget the catalog table ``name`` if there is one, and create it anew over ``path``.

    The old table's files stay where they are; a table that owns its files is refused, because
    dropping it would remove them.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} owns its files, which dropping it would remove")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")


def insert_columns(rows: DataFrame, name: str) -> None:
    """Insert ``rows`` by column name; the table's other columns take their defaults."""
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    rows.sparkSession.sql(f"INSERT INTO {name} ({columns}) SELECT * FROM {{rows}}", rows=rows)


def _without_exponent(text: Column) -> Column:
    """A floating number's shortest text, such as ``-1.25E-7``, written out in full."""
    part = lambda group: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", group)
    power = part(4).try_cast("int")
    digits = F.concat(part(2), F.regexp_replace(part(3), r"^0$", ""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    rest = F.substring(padded, power + 2, F.length(padded))
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(power.isNull(), text).when(power < 0, F.concat(part(1), small)).otherwise(F.concat(part(1), large))


def with_strings(df: DataFrame) -> DataFrame:
    """Every column cast to text; decimals keep their scale and no float uses exponent form."""
    out = []
    for field in df.schema.fields:
        name = field.name
        kind = field.dataType.typeName()
        col = F.col(name)
        if kind in ("double", "float"):
            col = F.when(F.isnan(col), F.lit(None)).otherwise(_without_exponent(col.cast("string")))
        elif kind == "date":
            col = F.date_format(col, "yyyy-MM-dd")
        out.append(col.cast("string").alias(name))
    return df.select(*out)
