"""Array and matrix column functions: one vector (``array<T>``) or matrix (``array<array<T>>``)
per row, computed with Spark's built-in higher-order functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def element(col: Column | str, i: int | Column) -> Column:
    """Element by 0-based index; NULL when out of range."""
    return F.get(_c(col), i)


def array_sum(col: Column | str) -> Column:
    """Sum as double, NULL elements skipped; NULL for a NULL array, 0 for an empty one."""
    return F.aggregate(_c(col), F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))


def array_stats(col: Column | str) -> dict[str, Column]:
    """Size, sum, maximum, position of the first maximum, non-zero and distinct counts."""
    a = _c(col)
    top = F.array_max(a)
    return {
        "size": F.size(a).cast("int"),
        "total": array_sum(a),
        "max_value": top,
        "argmax": (F.array_position(a, top) - 1).cast("int"),
        "nonzero": F.size(F.filter(a, lambda x: x != 0)).cast("int"),
        "distinct_values": F.size(F.array_distinct(F.filter(a, lambda x: x.isNotNull()))).cast("int"),
    }


def mask(col: Column | str, pred) -> Column:
    """Keep the elements that pass ``pred`` (a function of one element Column)."""
    return F.filter(_c(col), pred)


def where(col: Column | str, pred, if_true, if_false) -> Column:
    """Element-wise choice, like NumPy's ``where``."""
    return F.transform(_c(col), lambda x: F.when(pred(x), if_true(x)).otherwise(if_false(x)))


def elementwise(a: Column | str, b: Column | str, op) -> Column:
    return F.zip_with(_c(a), _c(b), op)


def positions(col: Column | str, pred) -> Column:
    """0-based indices of the elements that pass ``pred``."""
    idx = F.transform(_c(col), lambda x, i: F.when(pred(x), i))
    return F.filter(idx, lambda i: i.isNotNull())


def unique_sorted(col: Column | str) -> Column:
    return F.array_sort(F.array_distinct(_c(col)))


def common_sorted(a: Column | str, b: Column | str) -> Column:
    return F.array_sort(F.array_intersect(_c(a), _c(b)))


def reshape(col: Column | str, rows: int, cols: int) -> Column:
    """Row-major reshape of a flat array into ``rows`` x ``cols``; NULL unless sizes agree."""
    a = _c(col)
    m = F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda r: F.slice(a, r * cols + 1, cols))
    return F.when(F.size(a) == rows * cols, m)


def flatten(col: Column | str) -> Column:
    return F.flatten(_c(col))


def diagonal(m: Column | str) -> Column:
    return F.transform(_c(m), lambda row, i: F.get(row, i))


def column_max(m: Column | str, cols: int) -> Column:
    mat = _c(m)
    return F.transform(F.sequence(F.lit(0), F.lit(cols - 1)), lambda j: F.array_max(F.transform(mat, lambda row: F.get(row, j))))


def row_mean(m: Column | str) -> Column:
    return F.transform(_c(m), lambda row: array_sum(row) / F.size(row))


def scale_columns(m: Column | str, by: Column) -> Column:
    """Divide each element by its column's entry of ``by``; NULL where that entry is 0."""
    return F.transform(_c(m), lambda row: F.transform(row, lambda x, j: F.try_divide(x.cast("double"), F.get(by, j).cast("double"))))


def reverse(col: Column | str) -> Column:
    return F.reverse(_c(col))


def column_mean(m: Column | str, cols: int) -> Column:
    mat = _c(m)
    return F.transform(F.sequence(F.lit(0), F.lit(cols - 1)), lambda j: array_sum(F.transform(mat, lambda row: F.get(row, j))) / F.size(mat))


def random_ints(key: Column | str, n: int, low: int, high: int, seed: int = 0) -> Column:
    """``n`` pseudo-random integers in ``[low, high)`` derived from a row key and a seed, so a
    rerun or a recomputed partition gives the same values."""
    k = _c(key)
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: (F.pmod(F.xxhash64(k, i, F.lit(seed)), F.lit(high - low)) + low).cast("int"),
    )


def build(kind: str, n: int, value: float = 0.0) -> Column:
    """Literal vectors: ``zeros``/``full`` of length n, ``range`` 0..n-1, ``identity`` n x n."""
    if kind == "zeros":
        return F.array_repeat(F.lit(0.0), n)
    if kind == "full":
        return F.array_repeat(F.lit(value), n)
    if kind == "range":
        return F.sequence(F.lit(0), F.lit(n - 1))
    if kind == "identity":
        idx = F.sequence(F.lit(0), F.lit(n - 1))
        return F.transform(idx, lambda i: F.transform(idx, lambda j: F.when(i == j, F.lit(1.0)).otherwise(F.lit(0.0))))
    raise ValueError(kind)
