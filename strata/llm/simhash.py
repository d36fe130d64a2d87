"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints of 64 bits that differ in at most three places agree in one half but for one bit at
most. Each fingerprint is therefore stored under both halves, and looked up under each half and
under the half with one bit set that it lacks; of two halves that differ in one bit, one lacks it.
Fetched fingerprints are compared in full. Equal fingerprints are reduced to one before the
search, so copies cost nothing, and the links are between different fingerprints only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import connected_components
from strata.llm.rows import keep_documents, text_key
from strata.llm.words import lower_words
from strata.operators.warehouse import join_checked
from strata.session import cut_lineage, read_table

#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints with one half in common from which on that half is split.
CROWDED = 1_000
#: Seed of the shingles' 64-bit hash.
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; a text without words has zero.

    A bit is set when it is set in over half the hashes of the text's shingles, repeats included.
    A text shorter than a shingle is one shingle.
    """
    words = lower_words(text)
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i : i + last] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_key, fp)`` of every document."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(found, pa.int64())], ["doc_id", "text_key", "fp"])

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).cast("binary").alias("text")
    )
    return texts.mapInArrow(of, "doc_id long, text_key long, fp long")


def near_fingerprints(distinct: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``(a, b)`` of the different fingerprints in the column ``fp`` with at most three bits between them.

    Each pair is found once: under the upper half if that half differs in one bit at most, else
    under the lower. Halves that more than ``crowded`` fingerprints share are split by the bytes of the
    other half. Three bits reach three of its four bytes at most, so near fingerprints share one, and
    they are compared under the first one that they share.
    """
    upper = F.shiftrightunsigned("fp", 32)
    lower = F.col("fp").bitwiseAND(2**32 - 1)
    keys = F.array(upper, lower + 2**32)
    stored = distinct.select(F.col("fp").alias("b"), F.explode(keys).alias("key"))
    flips = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    ball = F.transform(F.filter(F.concat(flips, F.array(F.lit(0).cast("long"))), lambda x: F.col("half").bitwiseAND(x) == 0), lambda x: F.col("half") + x)
    probes = distinct.select(F.col("fp").alias("a"), F.explode(keys).alias("half")).select(
        "a", F.col("half").alias("own"), F.explode(ball).alias("key")
    )
    # There are few crowded halves, for each has many fingerprints of its own.
    full = cut_lineage(stored.groupBy("key").count().filter(F.col("count") > crowded).select("key", F.lit(True).alias("full")))

    def parted(side: DataFrame, fp: str) -> DataFrame:
        other = F.when(F.col("key") < 2**32, F.col(fp)).otherwise(F.shiftrightunsigned(fp, 32)).bitwiseAND(2**32 - 1)
        bytes_ = F.array(*(F.shiftright(other, 8 * i).bitwiseAND(255) + 256 * i for i in range(4)))
        whole = F.array(F.lit(-1).cast("long"))
        return join_checked(side, full, "key", "left").withColumn("part", F.explode(F.when(F.col("full"), bytes_).otherwise(whole))).drop("full")

    bits = F.col("a").bitwiseXOR(F.col("b"))
    upper_between = F.bit_count(F.shiftrightunsigned(bits, 32))
    once = ((F.col("own") != F.col("key")) | (F.col("a") < F.col("b"))) & ((F.col("key") < 2**32) | (upper_between > 1))
    apart = F.when(F.col("key") < 2**32, bits).otherwise(F.shiftrightunsigned(bits, 32))
    equal = [F.shiftright(apart, 8 * i).bitwiseAND(255) == 0 for i in range(4)]
    first = F.when(equal[0], 0).when(equal[1], 1).when(equal[2], 2).otherwise(3)
    once = once & ((F.col("part") < 0) | (F.shiftright("part", 8) == first))
    return parted(probes, "a").join(parted(stored, "b"), ["key", "part"]).filter((F.bit_count(bits) <= MAX_BITS) & once).select("a", "b")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row for each document with its fingerprint and the group that links of up to three bits form.

    Texts without words have fingerprint zero and link like any other; a null text has no words.
    ``component_id`` is the smallest id in the group, null ids aside. Rows that repeat an id stay.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``component``, which
    names the group even where all its ids are null, and ``text_key``, which tells rows with the
    same id apart.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_fingerprints(distinct.select("fp")))
    grouped = distinct.join(linked, F.col("fp") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fp"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of = grouped.join(names, "component").select("fp", "component_id", "component")
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return marked.join(of, "fp").select("doc_id", fingerprint, "component_id", "component", "text_key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    A null id comes after all others; of rows that repeat the smallest id one stays.
    """
    groups = simhash_groups(docs, id_col, text_col)
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    kept = groups.groupBy("component").agg(smallest).select("first.doc_id", "first.text_key")
    return keep_documents(docs, kept, text_key(F.col(text_col)), id_col, once=True)


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` by SimHash."""
    return simhash_groups(read_table(spark, folder, "documents"))
