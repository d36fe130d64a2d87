"""Continuous star load with Structured Streaming.

Landed order files are read as a file stream in arrival order. Each micro-batch runs the
insert-only star step (:class:`strata.plans.star.StarSchema`) under the batch id: unseen
dates and statuses are added to the dimensions first, then orders not yet in the fact table
are appended. The stream's checkpoint records which files were consumed; the target tables
are the only other state. A batch replayed after a failure recomputes the same rows under the
same batch id and skips partitions it already committed, so restarts neither lose nor repeat
orders, and dimension ids, once given, never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans.star import FACT_COLUMNS, StarSchema
from strata.session import default_output_root, fresh_folder


def start_star_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the stream over the landed Parquet files at ``source``.

    ``available_now`` consumes what has landed and stops (scheduled runs, tests); otherwise a
    micro-batch starts every ``interval``.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    star = StarSchema(spark, root)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        star.load(batch, f"b{batch_id:012d}")

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_star_load(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream until everything landed is consumed; return the fact table."""
    query = start_star_stream(spark, source, root, f"{root}/_checkpoints/star", files_per_batch)
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure
    return StarSchema(spark, root).facts().select(*FACT_COLUMNS)


def run_stream_star_load(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(default_output_root(spark), "stream_star_load")
    # A file stream reads a folder or a glob; the glob picks the one landed table out of the
    # shared input folder.
    return stream_star_load(spark, f"{folder.rstrip('/')}/{{order_source.parquet}}", root)
