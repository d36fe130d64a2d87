"""Carrying decisions about documents back to the documents themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir, fresh_folder


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a variation of it that no column of ``df`` uses (case aside)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_key(text: Column) -> Column:
    """Tells rows apart whose ids are equal or null; a null text has the key of an empty one."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def keep_documents(docs: DataFrame, keep: DataFrame, key: Column, id_col: str = "doc_id", once: bool = False) -> DataFrame:
    """The documents whose id and ``key`` are a row of ``keep``, which has these two columns.

    ``key`` is computed from a document's text, so each row has its own decision even where ids
    repeat or are null. With ``once``, one of the rows that agree in both stays. The rows of
    ``keep`` are hashed within each partition, so the long text rows are dealt out once.
    """
    own, of, like, row = (free_name(docs, x) for x in ("_own", "_of", "_like", "_row"))
    wanted = keep.select(*(F.col(c).alias(name) for c, name in zip(keep.columns, (of, like)))).distinct()
    found = docs.withColumn(own, key).join(
        wanted.hint("shuffle_hash"), F.col(id_col).eqNullSafe(F.col(of)) & (F.col(own) == F.col(like)), "left_semi"
    )
    if once:
        same = Window.partitionBy(id_col, own).orderBy(F.lit(1))
        found = found.withColumn(row, F.row_number().over(same)).filter(F.col(row) == 1)
    return found.select(*map(quoted, docs.columns))


def quoted(name: str) -> str:
    """A column name as a reference that may hold dots."""
    return "`" + name.replace("`", "``") + "`"


def stored(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder, and read again.

    Takes less room than a checkpoint, and a scan of it reads only the columns it needs, and only the
    files of the wanted values of ``by``.
    """
    path = fresh_folder(checkpoint_dir(df.sparkSession), label)
    df.write.partitionBy(*[by] * (by is not None)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
