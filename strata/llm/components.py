"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node in the two columns of ``links``; the smallest node names it.

    Each round hangs the larger neighbours of every node, then the node and its smaller
    neighbours, on the smallest of them, until the links form one star for each component. A round
    handles each link a fixed number of times, rounds grow with the logarithm of a path's length,
    and the minimum of a large star is pre-aggregated where its links lie. Nodes may not be null.

    A round refers to its links four times, so they are stored before the first one: what finds them is
    planned and run once.
    """
    a, b = (F.col(c) for c in links.columns)
    links = cut_lineage(links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        both = links.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        links = _hung(both, F.col("v") > F.col("u"))
        links = cut_lineage(_hung(links, F.lit(True)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _hung(links: DataFrame, moved) -> DataFrame:
    """Links from the ``moved`` neighbours of each ``u``, and from ``u``, to the smallest of them all."""
    least = links.groupBy(F.col("u").alias("of")).agg(F.min(F.least("u", "v")).alias("least"))
    ends = F.array_compact(F.array(F.when(moved, F.col("v")), F.col("u")))
    hung = links.join(least, F.col("u") == F.col("of")).select(F.explode(ends).alias("u"), F.col("least").alias("v"))
    return hung.filter(F.col("u") != F.col("v")).distinct()
