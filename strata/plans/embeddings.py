"""Vector and matrix statistics over embedding rows, all with built-in array functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import arrays as A
from strata.session import read_table


def vector_stats(df: DataFrame, col: str = "embedding", key: str = "vec_id") -> DataFrame:
    stats = A.array_stats(col)
    return df.select(key, *[c.alias(n) for n, c in stats.items()])


def matrix_reduce(df: DataFrame, col: str = "embedding", key: str = "vec_id", n: int = 8, scale: float = 100) -> DataFrame:
    """Each ``n*n``-element vector as an integer ``n`` x ``n`` matrix (``round(x * scale)``,
    halves away from zero, filled row by row), reduced by column and row, with its diagonal
    and each column divided by its maximum. Vectors of another size are left out."""
    ints = F.transform(F.col(col), lambda x: F.round(x.cast("double") * scale).cast("int"))
    m = A.reshape(ints, n, n)
    rows = df.where(F.size(col) == n * n).select(key, m.alias("_m"))
    col_max = A.column_max("_m", n)
    return rows.select(
        key,
        col_max.alias("col_max"),
        A.row_mean("_m").alias("row_mean"),
        A.diagonal("_m").alias("diagonal"),
        A.scale_columns("_m", col_max).alias("col_scaled"),
    )


def run_embedding_vector_stats(spark: SparkSession, folder: str) -> DataFrame:
    return vector_stats(read_table(spark, folder, "embeddings"))


def run_embedding_matrix_reduce(spark: SparkSession, folder: str) -> DataFrame:
    return matrix_reduce(read_table(spark, folder, "embeddings"))


# Reference SQL (DuckDB dialect).

EMBEDDING_VECTOR_STATS_SQL = """
SELECT vec_id, CAST(len(embedding) AS INTEGER) AS size,
  CASE WHEN embedding IS NULL THEN NULL ELSE coalesce(list_sum(list_transform(embedding, lambda x: x::DOUBLE)), 0) END AS total,
  list_max(embedding) AS max_value,
  CAST(list_position(embedding, list_max(embedding)) - 1 AS INTEGER) AS argmax,
  CAST(len(list_filter(embedding, lambda x: x <> 0)) AS INTEGER) AS nonzero,
  CAST(len(list_distinct(embedding)) AS INTEGER) AS distinct_values
FROM embeddings
"""

EMBEDDING_MATRIX_REDUCE_SQL = """
WITH m AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(round(CAST(x AS DOUBLE) * 100) AS INTEGER)) AS v
  FROM embeddings WHERE len(embedding) = 64),
mm AS (SELECT vec_id, list_transform(range(8), lambda i: v[i * 8 + 1 : i * 8 + 8]) AS r FROM m),
c AS (SELECT vec_id, r, list_transform(range(8), lambda j: list_max(list_transform(r, lambda row: row[j + 1]))) AS col_max FROM mm)
SELECT vec_id, col_max,
  list_transform(r, lambda row: list_sum(row) / len(row)) AS row_mean,
  list_transform(range(8), lambda i: r[i + 1][i + 1]) AS diagonal,
  list_transform(r, lambda row: list_transform(range(8), lambda j: CASE WHEN col_max[j + 1] = 0 THEN NULL ELSE row[j + 1] / col_max[j + 1] END)) AS col_scaled
FROM c
"""
