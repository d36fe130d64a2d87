"""String column functions with the semantics of the SQL dialects the jobs were written in.

All are built-in Spark expressions (JVM-side, code-generated).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def concat_skip_nulls(*parts: Column | str) -> Column:
    """``CONCAT`` that reads NULL as empty text (Spark's ``concat`` gives NULL)."""
    return F.concat_ws("", *[F.coalesce(_c(p), F.lit("")) for p in parts])


def concat_null_propagating(*parts: Column | str) -> Column:
    """``a + b`` on text: NULL when any part is NULL."""
    return F.concat(*[_c(p) for p in parts])


def length_trailing_trimmed(col: Column | str) -> Column:
    """``LEN``: character count ignoring trailing spaces."""
    return F.length(F.rtrim(_c(col)))


def count_char(col: Column | str, needle: str) -> Column:
    """Occurrences of ``needle``: length minus the length without it, divided by its length."""
    c = _c(col)
    return ((F.length(c) - F.length(F.replace(c, F.lit(needle), F.lit("")))) / len(needle)).cast("int")


def starts_lower(col: Column | str) -> Column:
    """First character is an ASCII lower-case letter (codes 97..122)."""
    return F.ascii(_c(col)).between(97, 122)


def upper(col: Column | str) -> Column:
    return F.upper(_c(col))


def contains_regex(col: Column | str, pattern: str) -> Column:
    """Case-sensitive regular-expression search anywhere in the text."""
    return _c(col).rlike(pattern)


def like(col: Column | str, pattern: str) -> Column:
    return _c(col).like(pattern)


def position(col: Column | str, needle: str) -> Column:
    """``CHARINDEX``: 1-based position of the first occurrence, 0 if absent."""
    return F.instr(_c(col), needle)


def regex_position(col: Column | str, pattern: str) -> Column:
    """``PATINDEX``: 1-based position of the first regex match, 0 if none."""
    return F.regexp_instr(_c(col), F.lit(pattern))


def before_first(col: Column | str, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(_c(col), sep, 1)


def after_first(col: Column | str, sep: str) -> Column:
    """Text after the first ``sep``; NULL when there is none."""
    c = _c(col)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substr(c, pos + F.lit(len(sep))))


def split_part(col: Column | str, sep: str, i: int) -> Column:
    """The ``i``-th (0-based) piece of a split on a literal separator; NULL if absent."""
    return F.get(F.split(_c(col), _quote_regex(sep)), i)


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
