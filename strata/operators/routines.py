"""SQL routines: scalar lookup functions, table functions, stored queries and per-value
functions supplied by callers.

SQL functions are registered as session-temporary SQL UDFs, which Catalyst inlines into the
calling plan (a lookup becomes a join, not a per-row call). Callers' Python functions run as
Arrow-batched pandas UDFs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def register_lookup(spark: SparkSession, name: str, view: str, key: str, value: str, key_type: str = "BIGINT", value_type: str = "STRING") -> None:
    """``name(k)`` returns ``value`` of the row of ``view`` whose ``key`` equals ``k``, or NULL."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(k {key_type}) RETURNS {value_type} "
        f"RETURN SELECT max({value}) FROM {view} WHERE {key} = k"
    )


def register_table_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """An inline table function, e.g. ``params='min_total DOUBLE'``,
    ``returns='o_orderkey BIGINT, o_totalprice DOUBLE'`` and a SELECT ``body`` using the
    parameters; callers can filter and join its result like a table."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS TABLE ({returns}) RETURN {body}")


def stored_query(spark: SparkSession, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """A stored query with named parameters (``:name`` markers bound from ``args``)."""
    return spark.sql(text, args=dict(args or {}))


def scaled_positive(col: Column | str, factor: int = 10) -> Column:
    """``int(x * factor)`` for positive values, else 0, as a column expression."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, (c * factor).cast("int")).otherwise(F.lit(0))
