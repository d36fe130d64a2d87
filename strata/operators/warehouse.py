"""Star-schema building blocks: latest or earliest delivery per key, dimensions with surrogate
ids, facts keyed by those ids, and incremental (insert-only) loads.

All of these are relational compositions; the only global step, numbering new dimension names,
goes through :func:`strata.operators.numbering.dense_ids`, which never gathers the rows in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.numbering import dense_ids, number_rows

# A side is broadcast only when its measured size is at or below this many bytes; larger sides
# fall back to a shuffled join.
BROADCAST_BYTES = 64 << 20

# Up to this many buckets of keys are looked up by a filter that reaches the index's scan.
FILTERED_BUCKETS = 1_000


def first_delivery(df: DataFrame, key: str | Sequence[str], by: str) -> DataFrame:
    """One row per key: the row with the smallest ``by`` (ties are copies of each other).

    A grouped ``min`` over a struct whose first field is ``by`` is partially aggregated on
    the map side, so a key delivered many times never meets all its copies in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != by]
    picked = df.groupBy(*keys).agg(F.min(F.struct(by, *rest)).alias("_first"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_first.{c}") for c in df.columns])


def last_delivery(df: DataFrame, key: str | Sequence[str], by: str) -> DataFrame:
    """One row per key: the row with the largest ``by``."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != by]
    picked = df.groupBy(*keys).agg(F.max(F.struct(by, *rest)).alias("_last"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_last.{c}") for c in df.columns])


def row_bytes(df: DataFrame) -> Column:
    """Bytes that a row takes in memory, about: 8 for each column, and what text and binary values hold."""
    size = F.lit(8 * len(df.columns))
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        kind = field.dataType.typeName()
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(col), F.lit(0))
        elif kind in ("array", "map", "struct"):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0))
    return size


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join, broadcasting ``small`` only after measuring it; beyond ``max_bytes`` it is shuffled.

    ``small`` should be cheap to read (a written table or a short aggregate).
    """
    if (small.agg(F.sum(row_bytes(small))).first()[0] or 0) <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def new_dimension_rows(
    names: DataFrame, existing: DataFrame | None, name_col: str = "name", id_col: str = "id"
) -> DataFrame:
    """Rows ``(id, name)`` for names not yet in ``existing``, numbered after its largest id.

    Ids already given never change; with no existing rows numbering starts at 1.
    """
    distinct = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    if existing is not None:
        distinct = distinct.join(existing.select("name"), "name", "left_anti")
        top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_top"))
    else:
        top = names.sparkSession.range(1).select(F.lit(0).cast("long").alias("_top"))
    numbered = dense_ids(distinct, "name", name="_n")
    return numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_n")).alias(id_col), "name"
    )


def build_dimension(values: DataFrame, name_col: str) -> DataFrame:
    """Distinct values of ``name_col`` as ``(id, name)``; ``name`` is text even for dates."""
    names = values.select(F.col(name_col).cast("string").alias("name"))
    return new_dimension_rows(names, None)


def round_half_away(col: Column | str, scale: int = 0) -> Column:
    """Round halves away from zero (``F.round`` does so); explicit so no cast truncates first."""
    return F.round(F.col(col) if isinstance(col, str) else col, scale)


def build_fact(
    rows: DataFrame,
    dimensions: Sequence[tuple[str, Column, DataFrame, str]],
) -> DataFrame:
    """Swap natural values for surrogate ids.

    ``dimensions`` holds ``(column, name_expression, dimension_table, name_alias)``: the fact's
    ``column`` is replaced by the id of the dimension row whose name equals
    ``name_expression``; the matched name is kept as ``name_alias``. Inner joins, so a fact
    whose value is missing from a dimension is dropped.
    """
    out = rows
    for column, name_expr, dim, alias in dimensions:
        keyed = out.withColumn(alias, name_expr)
        lookup = dim.select(F.col("id").alias(f"_{column}_id"), F.col("name").alias(alias))
        out = join_checked(keyed, lookup, alias).withColumn(column, F.col(f"_{column}_id")).drop(
            f"_{column}_id"
        )
    return out


def key_bitmaps(rows: DataFrame, key: str) -> DataFrame:
    """An index of whole-number keys: ``(bucket, bits)`` with a bit for each of a bucket's 32,768 keys."""
    place = F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits")
    return rows.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(key).alias("bucket")).agg(place)


def unseen_keys(batch: DataFrame, loaded: DataFrame, key: str, whole: bool = False) -> DataFrame:
    """Rows of ``batch`` whose key isn't in ``loaded``, :func:`key_bitmaps` of any number of loads: the
    insert-only half of a merge.

    Only buckets that the batch has keys in are read, so a late row with an old key costs one bucket. For a
    batch known to repeat all loaded keys, ``whole`` spares the passes over it that find these buckets. A null
    key is never in the index.
    """
    if not whole:
        wanted = batch.select(F.bitmap_bucket_number(key).alias("bucket")).distinct()
        few = [r.bucket for r in wanted.limit(FILTERED_BUCKETS + 1).collect()]
        loaded = loaded.where(F.col("bucket").isin(few)) if len(few) <= FILTERED_BUCKETS else loaded.join(wanted, "bucket", "left_semi")
    held = loaded.groupBy(F.col("bucket").alias("_bucket")).agg(F.bitmap_or_agg("bits").alias("_bits"))
    place = F.bitmap_bit_position(key)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    seen = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return join_checked(batch, held, F.bitmap_bucket_number(key) == F.col("_bucket"), "left").where(~seen).drop("_bucket", "_bits")


def assign_identity(df: DataFrame, order: Sequence[str], name: str = "id", seed: int = 1, step: int = 1,
                    existing: DataFrame | None = None) -> DataFrame:
    """Identity values ``seed + step * i`` in ``order``, continuing after the largest value
    already in ``existing`` (an ``IDENTITY(seed, step)`` or serial column). Numbering is
    distributed (see :func:`strata.operators.numbering.number_rows`)."""
    if existing is None:
        return number_rows(df, list(order), name=name, start=seed, step=step)
    top = existing.agg(F.max(name).alias("_top"))
    numbered = number_rows(df, list(order), name="_i", start=0)
    start = F.coalesce(F.col("_top") + F.lit(step), F.lit(seed))
    return numbered.crossJoin(F.broadcast(top)).withColumn(name, (start + F.col("_i") * step).cast("long")).drop("_i", "_top")


def apply_defaults(rows: DataFrame, table_columns: Sequence[str], defaults: dict[str, object], types: dict[str, str]) -> DataFrame:
    """Fill columns omitted from an insert with their defaults (NULL without one); a column
    given explicitly keeps its value, even NULL."""
    out = []
    for c in table_columns:
        if c in rows.columns:
            out.append(F.col(c).cast(types[c]).alias(c))
        else:
            out.append(F.lit(defaults.get(c)).cast(types[c]).alias(c))
    return rows.select(*out)


def insert_through_view(base: DataFrame, rows: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Rows inserted through a projection of ``base`` land in ``base``: missing columns take
    their defaults. Returns the base table's next contents (write it as a new version)."""
    types = {f.name: f.dataType.simpleString() for f in base.schema.fields}
    return base.unionByName(apply_defaults(rows, base.columns, defaults, types))
