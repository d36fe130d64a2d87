"""Mixing sources to target weights, by a random order whose prefix sums are cut at each budget.

Every document gets a random key from a hash of its id and text, the same in every run. Keys cut each
source into ranges of a bounded number of rows; sums over ranges and sums inside a range together
give the number of words before each document, so no source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.rows import free_name, quoted, text_key
from strata.llm.words import word_count
from strata.session import cut_lineage, read_table

#: Weights of the sources in code-point order, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words, and the most that a source may give, in its own size.
TOTAL_SHARE = 1.5
MOST_EPOCHS = 2
#: Documents in one range of keys, about, and the length of a key.
RANGE_ROWS = 5_000
KEY_BITS = 62


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, most_epochs=MOST_EPOCHS) -> DataFrame:
    """One row for each source with its ``target`` in words; ``sizes`` has ``source`` and ``size``.

    Shares follow the weights; a source whose share exceeds ``most_epochs`` times its size gets
    that much, and the rest is shared anew. Sources reach their limit in order of limit to
    weight, so one pass in that order finds them all.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limited = totals.withColumn("weight", weight.cast("double")).withColumn(
        "limit", F.col("source_size") * F.lit(float(most_epochs))
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    below, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    room = F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("limit").over(below), F.lit(0.0))
    per_weight = room / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0.0)))
    leveled = limited.withColumn("level", per_weight).withColumn("turn", F.row_number().over(order))
    # The level of the first source that stays under its limit holds for all from there on.
    free = F.min(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("turn", "level")))
    target = F.least("limit", F.coalesce(free.over(everything)["level"] * F.col("weight"), F.col("limit")))
    return leveled.select("source", "source_size", "n_docs", target.alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row for each document with the words that the mix takes from it.

    ``taken`` counts repeats: a source whose target exceeds its size is taken whole, then again
    from the start of its random order. The document at the cut is taken in part, so that each
    source gives its target to the word. Documents without words take part with zero. Null
    sources form one source; equal rows lie side by side in the order.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``text_key``, which
    tells rows with the same id apart.
    """
    sized = cut_lineage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            text_key(F.col(text_col)).alias("text_key"),
        )
    )
    targets = source_targets(sized).withColumnRenamed("source", "of")
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n_docs") / RANGE_ROWS))).cast("int")
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text_key", F.lit("mix")), 64 - KEY_BITS)
    keyed = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("key", key)
        .withColumn("range", F.call_function("shiftrightunsigned", F.col("key"), KEY_BITS - bits))
        .drop("of")
    )
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))
    )
    budget = F.round("target").cast("long")
    epochs = F.floor(budget / F.greatest("source_size", F.lit(1))).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("inside")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "text_key")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    Texts stay whole: a document that would be taken in part is taken once more if at least half of it
    is, and else not, whichever is nearer to the target. Documents without words stay once. A null
    text has no words, rows that repeat an id and text are taken alike, and an empty table gives an
    empty mix.
    """
    own, of, like, n, copy = (free_name(docs, x) for x in ("_own", "_of", "_like", "_times", "_copy"))
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    takes = mix_sources(docs, id_col, text_col, source_col).groupBy(F.col("doc_id").alias(of), F.col("text_key").alias(like)).agg(F.max(times).alias(n))
    same = F.col(id_col).eqNullSafe(F.col(of)) & (F.col(own) == F.col(like))
    keyed = docs.withColumn(own, text_key(F.col(text_col)))
    copies = keyed.join(takes.filter(F.col(n) > 0).hint("shuffle_hash"), same).withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(n))))
    return copies.select(*map(quoted, docs.columns))


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all ``documents`` by weighted source takes from each."""
    return mix_sources(read_table(spark, folder, "documents"))
