"""Exact deduplication: digests of whole texts, merged as a tree of sorted runs.

Each partition of the input first sorts its documents by digest into a run: one row for each
digest with the id that stays and the number of copies. Runs then meet in rounds; in each round
``FAN_IN`` neighbouring runs merge, in order of digest, into one that is spread over the cluster.
Copies of a text melt away where they lie, so a text that fills a third of the corpus crosses the
network as one row for each run.

The id that stays is carried as a struct, for which Spark aggregates sorted rows instead of
hashing them: memory stays bounded, however many different texts a task meets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import keep_documents
from strata.llm.words import lower_ascii
from strata.session import cut_lineage, read_table

#: Runs that merge into one in each round, and runs at the start; the number of rounds follows.
FAN_IN = 8
RUNS = 64

#: What must agree for texts to count as equal: a 256-bit digest, checked by the length and by a
#: 64-bit hash of another family.
IDENTITY = ["sha", "n_bytes", "hash"]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its group of equal texts and the document that stays.

    Texts are equal when they are identical after lower-casing A-Z; a null text equals an empty
    one. Of each group the row with the largest id stays; null ids come before all others, and
    rows that repeat an id all carry that id's decision. Other columns are ignored.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    text = lower_ascii(F.col(text_col))
    digests = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("sha"),
            F.octet_length("text").alias("n_bytes"),
            F.xxhash64("text").alias("hash"),
        )
    )
    runs = (
        digests.withColumn("run", F.spark_partition_id() % RUNS)
        .groupBy("run", *IDENTITY)
        .agg(F.max(F.struct("doc_id")).alias("keep"), F.count("*").alias("group_size"))
    )
    left = RUNS
    while left > 1:
        left = -(-left // FAN_IN)
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("run", *IDENTITY)
            .agg(F.max("keep").alias("keep"), F.sum("group_size").alias("group_size"))
        )
    kept = runs.select(*IDENTITY, F.col("keep.doc_id").alias("keep_id"), "group_size")
    return digests.join(kept, IDENTITY).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact duplicates: of each group of equal texts one row stays."""
    kept = exact_duplicates(docs, id_col, text_col).filter("kept").select("doc_id", "text_sha256")
    return keep_documents(docs, kept, F.sha2(lower_ascii(F.col(text_col)), 256), id_col, once=True)


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all ``documents``, with the row of each that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


#: The same groups, for comparison.
EXACT_DUPLICATES_SQL = """
WITH d AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
