"""Session-level helpers: reading input tables, the checkpoint folder and output locations.

Every job in this library takes the folder that holds its input tables (one Parquet dataset per
table, ``<folder>/<name>.parquet``) and, when it writes, a root folder for its output tables.
Nothing here names a concrete data folder; callers pass paths in.
"""

from __future__ import annotations

import os
import re
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``.

    Column pruning and filter pushdown reach the scan because the result is a plain lazy
    ``DataFrame``; callers select and filter after reading.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints, as the session configures it.

    On a cluster this must be a folder every executor can reach (``spark.checkpoint.dir``).
    The library never invents a machine-local folder; it fails loudly when none is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the reliable checkpoint folder and return the re-read frame.

    Used where a later step must see exactly the same partitioning of the same rows twice
    (for example numbering rows by range partition), and to survive executor loss without
    recomputing a long lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def default_output_root(spark: SparkSession) -> str:
    """Root under which jobs write their tables when the caller names none: the warehouse folder.

    Spark's default warehouse, ``spark-warehouse``, lies in the folder of one machine where the session
    began. On a cluster that sets no other, tables go beside the checkpoints instead, to the folder
    that all executors share.
    """
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    place = urlsplit(root)
    unset = place.scheme in ("", "file") and os.path.basename(place.path) == "spark-warehouse"
    if unset and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return checkpoint_dir(spark).rstrip("/")
    return root


def fresh_folder(root: str, label: str) -> str:
    """A new, unique sub-folder name under ``root`` for one run of a job."""
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle parallelism, used to size range partitioning and salting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def utc_instants(df: DataFrame) -> DataFrame:
    """Zone-less timestamp columns that hold UTC wall-clock times, as timestamps (instants).

    Apply it to a job's output, after its filters: a conversion on the scan side would keep
    timestamp filters from reaching the Parquet reader.
    """
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    out = []
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        if f.dataType.typeName() == "timestamp_ntz":
            col = F.convert_timezone(F.lit("UTC"), F.lit(zone), col).cast("timestamp")
        out.append(col.alias(f.name))
    return df.select(*out)
