"""Data-quality profiles, expectations, scores and declared data tests.

Profiles and checks are computed as aggregates: every row-level count of a suite is fused into
one ``agg`` pass (partial aggregation on each executor, one tiny row at the end); only
uniqueness needs its own shuffle. Results are small ``DataFrame``s, never collected table rows.

Two meanings of "unique" are kept apart on purpose:

* :func:`expect_unique` (an expectation) counts a second NULL as a repeat;
* :func:`test_unique` (a declared data test) ignores NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Type names accepted by the type expectation, with their aliases (compared case-insensitively).
TYPE_ALIASES = {
    "string": "string",
    "str": "string",
    "int": "int",
    "integer": "int",
    "float": "float",
    "double": "float",
    "bool": "bool",
    "boolean": "bool",
    "datetime": "timestamp",
    "timestamp": "timestamp",
}


def _is_float(dt: DataType) -> bool:
    return isinstance(dt, (FloatType, DoubleType))


def _missing(df: DataFrame, name: str) -> Column:
    col = F.col(f"`{name}`")
    dt = df.schema[name].dataType
    return col.isNull() | F.isnan(col) if _is_float(dt) else col.isNull()


def _pct(part: Column, total: Column) -> Column:
    return F.when(total > 0, F.round(F.lit(100.0) * part / total, 2)).otherwise(F.lit(0.0))


def profile_nulls(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per column: ``null_count`` (NaN counts as missing), ``null_percentage`` (2 dp),
    ``has_nulls`` and ``total_rows``. One pass over the data; with ``by`` one profile per
    group (for example per extraction request) in the same pass."""
    return _null_profile(_grouped(df, by).agg(*_null_counts(df, by)), df, by)


def _null_counts(df: DataFrame, by: Sequence[str] = ()) -> list[Column]:
    counts = [F.count_if(_missing(df, c)).alias(f"n{i}") for i, c in enumerate(c for c in df.columns if c not in by)]
    return [F.count(F.lit(1)).alias("total_rows"), *counts]


def _null_profile(one: DataFrame, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    cols = [c for c in df.columns if c not in by]
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)]
    rows = one.select(*by, "total_rows", F.inline(F.array(*pairs)))
    return rows.select(
        *by,
        "column_name",
        "null_count",
        _pct(F.col("null_count"), F.col("total_rows")).alias("null_percentage"),
        (F.col("null_count") > 0).alias("has_nulls"),
        "total_rows",
    )


def _grouped(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by) if by else df.groupBy()


def row_digest(df: DataFrame) -> Column:
    """128 bits that tell whole rows apart (NULL equals NULL, NaN equals NaN), so that rows can be
    compared without moving their text."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    # Hash functions skip nulls, so which columns are null is hashed as well.
    nulls = F.concat(F.lit(""), *(F.when(c.isNull(), "1").otherwise("0") for c in cols))
    return F.struct(F.xxhash64(*cols, nulls).alias("a"), F.xxhash64(F.lit("second"), nulls, *reversed(cols)).alias("b"))


def profile_duplicates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Whole-row copies beyond the first of each set (NULL equals NULL, NaN equals NaN)."""
    groups = df.select(*by, row_digest(df).alias("_row")).groupBy(*by, "_row").agg(F.count(F.lit(1)).alias("_n"))
    one = _grouped(groups, by).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return duplicate_profile(one, by)


def duplicate_profile(one: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The duplicate profile from the numbers of all and of distinct rows, ``total_rows`` and ``_distinct``."""
    dup = F.col("total_rows") - F.col("_distinct")
    return one.select(
        *by,
        "total_rows",
        dup.alias("duplicate_rows"),
        _pct(dup, F.col("total_rows")).alias("duplicate_percentage"),
        F.col("_distinct").alias("unique_rows"),
        (dup > 0).alias("has_duplicates"),
    )


def type_class(dt: DataType) -> str:
    if isinstance(dt, NumericType):
        return "numeric"
    if isinstance(dt, StringType):
        return "string"
    if isinstance(dt, (DateType, TimestampType, TimestampNTZType)):
        return "datetime"
    return "other"


def simple_type_name(dt: DataType) -> str:
    """Spark's simple type name, reporting zone-less timestamps as ``timestamp``."""
    if isinstance(dt, TimestampNTZType):
        return "timestamp"
    return dt.simpleString()


# Bytes per non-null value of fixed-width types.
FIXED_WIDTHS = {
    "bigint": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8,
    "int": 4, "float": 4, "date": 4,
    "smallint": 2, "tinyint": 1, "boolean": 1,
}


def _byte_width(df: DataFrame, name: str) -> Column | None:
    dt = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(dt, StringType):
        return F.coalesce(F.sum(F.octet_length(col)), F.lit(0))
    if isinstance(dt, DecimalType):
        return F.count(col) * F.lit(8 if dt.precision <= 18 else 16)
    width = FIXED_WIDTHS.get(dt.simpleString())
    if width is None:
        return None
    return F.count(col) * F.lit(width)


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column in table order: type, type class, row count and the table's data size.

    Size counts UTF-8 bytes of text and each type's fixed width for other non-null values
    (8 for long, double and timestamp, 4 for int); nulls count 0.
    """
    widths = [w for w in (_byte_width(df, c) for c in df.columns) if w is not None]
    size = sum(widths[1:], widths[0]) if widths else F.lit(0)
    one = df.agg(F.count(F.lit(1)).alias("total_rows"), size.cast("long").alias("data_bytes"))
    meta = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(simple_type_name(f.dataType)).alias("data_type"),
            F.lit(type_class(f.dataType)).alias("type_class"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return one.select("total_rows", "data_bytes", F.inline(F.array(*meta))).select(
        "position", "column_name", "data_type", "type_class", "total_rows", "data_bytes"
    )


@dataclass(frozen=True)
class Expectation:
    """One configured check, in the suite file's own vocabulary."""

    expectation_type: str
    kwargs: Mapping[str, Any]


def parse_suite(suite: object, table: str | None = None) -> list[Expectation]:
    """Accept a suite as a list of ``{expectation_type, kwargs}`` entries, as a dict with an
    ``expectations`` list, or as a dict keyed by table name holding either form."""
    if isinstance(suite, Mapping) and table is not None and table in suite:
        suite = suite[table]
    if isinstance(suite, Mapping) and "expectations" in suite:
        suite = suite["expectations"]
    if not suite:
        return []
    return [Expectation(e["expectation_type"], dict(e.get("kwargs", {}))) for e in suite]


def _type_matches(dt: DataType, expected: str) -> bool:
    want = TYPE_ALIASES.get(expected.lower(), expected.lower())
    if want == "string":
        return isinstance(dt, StringType)
    if want == "int":
        return isinstance(dt, IntegralType)
    if want == "float":
        return _is_float(dt)
    if want == "bool":
        return dt.typeName() == "boolean"
    if want == "timestamp":
        return isinstance(dt, (TimestampType, TimestampNTZType))
    return dt.simpleString().lower() == want


CHECK_COLUMNS = "check_type string, column_name string, success boolean, element_count bigint, unexpected_count bigint"


def run_suite(df: DataFrame, expectations: Iterable[Expectation], by: Sequence[str] = ()) -> DataFrame:
    """Evaluate the suite; one row per check that ran (per group of ``by``).

    Columns: ``check_type, column_name, success, element_count, unexpected_count``. A check on
    a missing column is skipped. Counting checks fail when ``unexpected_count > 0``; schema
    checks (column list, type) carry a NULL ``unexpected_count``. Format checks count non-null
    values and pass as in :func:`expect_format`.
    """
    aggs, rows = _suite_counts(df, expectations, by)
    if not rows:
        return _no_checks(df, by)
    return _grouped(df, by).agg(*aggs).select(*by, F.inline(F.array(*rows)))


def measurements(df: DataFrame, expectations: Iterable[Expectation]) -> DataFrame:
    """All that null profile and suite count, in one row and one pass: see :func:`measured_profile`."""
    return df.agg(*measured_counts(df, expectations)[0])


def measured_counts(df: DataFrame, expectations: Iterable[Expectation]) -> tuple[list[Column], dict[str, list[str]]]:
    """The aggregates of :func:`measurements`, and the columns that those which count repeated keys are about.

    All others add up over parts of a table."""
    keys: dict[str, list[str]] = {}
    return [*_null_counts(df), *_suite_counts(df, expectations, keys=keys)[0]], keys


def measured_profile(one: DataFrame, df: DataFrame, expectations: Iterable[Expectation], by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The results of :func:`profile_nulls` and :func:`run_suite` from the :func:`measurements` of ``df``,
    or from a row of them for each group of ``by``."""
    rows = _suite_counts(df, expectations)[1]
    checks = one.select(*by, F.inline(F.array(*rows))) if rows else one.where(F.lit(False)).select(*by, *_check_columns())
    return _null_profile(one, df, by), checks


def _check_columns() -> list[Column]:
    return [F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in CHECK_COLUMNS.split(", "))]


def _no_checks(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    keys = "".join(f"{b} {df.schema[b].dataType.simpleString()}, " for b in by)
    return df.sparkSession.createDataFrame([], keys + CHECK_COLUMNS)


def _suite_counts(
    df: DataFrame, expectations: Iterable[Expectation], by: Sequence[str] = (), keys: dict[str, list[str]] | None = None
) -> tuple[list[Column], list[Column]]:
    """The aggregates that a suite needs, and a struct for each check made from them.

    ``keys``, if given, gets the columns of each aggregate that counts repeated keys."""
    table_columns = [c for c in df.columns if c not in by]
    cols = set(table_columns)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    rows: list[Column] = []

    def counted(check: str, column: str | None, unexpected: Column) -> None:
        alias = f"_u{len(aggs)}"
        aggs.append(unexpected.alias(alias))
        rows.append(
            F.struct(
                F.lit(check).alias("check_type"),
                F.lit(column).cast("string").alias("column_name"),
                (F.col(alias) == 0).alias("success"),
                F.col("_rows").alias("element_count"),
                F.col(alias).cast("long").alias("unexpected_count"),
            )
        )

    def repeated(check: str, columns: list[str]) -> None:
        if keys is not None:
            keys[f"_u{len(aggs)}"] = columns
        key = F.struct(*[F.col(f"`{c}`") for c in columns])
        counted(check, "+".join(columns), F.count(F.lit(1)) - F.count_distinct(key))

    def matching(check: str, column: str, elements: Column, unexpected: Column, mostly: float) -> None:
        total, bad = f"_e{len(aggs)}", f"_u{len(aggs)}"
        aggs.extend([elements.alias(total), unexpected.alias(bad)])
        rows.append(
            F.struct(
                F.lit(check).alias("check_type"),
                F.lit(column).cast("string").alias("column_name"),
                _mostly_expected(F.col(total), F.col(bad), mostly).alias("success"),
                F.col(total).alias("element_count"),
                F.col(bad).alias("unexpected_count"),
            )
        )

    def fixed(check: str, column: str | None, ok: bool) -> None:
        rows.append(
            F.struct(
                F.lit(check).alias("check_type"),
                F.lit(column).cast("string").alias("column_name"),
                F.lit(ok).alias("success"),
                F.col("_rows").alias("element_count"),
                F.lit(None).cast("long").alias("unexpected_count"),
            )
        )

    for e in expectations:
        kw = e.kwargs
        kind = e.expectation_type
        if kind == "expect_table_columns_to_match_ordered_list":
            fixed(kind, None, table_columns == list(kw["column_list"]))
        elif kind == "expect_compound_columns_to_be_unique":
            group = list(kw["column_list"])
            if not set(group) <= cols:
                continue
            repeated(kind, group)
        elif kind in ("expect_table_columns_to_match_set", "expect_columns_to_match_set"):
            wanted = set(kw["column_set"])
            ok = wanted == cols if kw.get("exact_match") else wanted <= cols
            fixed(kind, None, ok)
        elif kw.get("column") not in cols:
            continue
        elif kind == "expect_column_values_to_be_unique":
            repeated(kind, [kw["column"]])
        elif kind == "expect_column_values_to_not_be_null":
            counted(kind, kw["column"], F.count_if(_missing(df, kw["column"])))
        elif kind == "expect_column_values_to_be_between":
            name = kw["column"]
            if not isinstance(df.schema[name].dataType, NumericType):
                continue
            # NaN is a missing value, so it passes as NULL does.
            c = F.when(~_missing(df, name), F.col(f"`{name}`"))
            bad = F.lit(False)
            if kw.get("min_value") is not None:
                bad = bad | (c < F.lit(kw["min_value"]))
            if kw.get("max_value") is not None:
                bad = bad | (c > F.lit(kw["max_value"]))
            counted(kind, name, F.count_if(F.coalesce(bad, F.lit(False))))
        elif kind == "expect_column_values_to_be_in_set":
            c = F.col(f"`{kw['column']}`")
            values = list(kw["value_set"])
            counted(kind, kw["column"], F.count_if(c.isNotNull() & ~c.isin(values)))
        elif kind in ("expect_column_values_to_match_regex", "expect_column_values_to_match_string_format"):
            c = F.col(f"`{kw['column']}`").cast("string")
            pattern = f"^(?:{kw['regex']})"
            matching(kind, kw["column"], F.count(c), F.count_if(~c.rlike(pattern)), kw.get("mostly", MOSTLY))
        elif kind == "expect_column_values_to_be_of_type":
            dt = df.schema[kw["column"]].dataType
            fixed(kind, kw["column"], _type_matches(dt, str(kw["type_"])))
        else:
            raise ValueError(f"unknown expectation type {kind!r}")

    return aggs, rows


def expectation_summary(checks: DataFrame, nulls: DataFrame) -> DataFrame:
    """Run-level summary: checks evaluated, passed and failed, success percent, columns with
    nulls, total rows and the sum of unexpected counts."""
    c = checks.agg(
        F.count(F.lit(1)).cast("int").alias("evaluated"),
        F.count_if("success").cast("int").alias("passed"),
        F.count_if(~F.col("success")).cast("int").alias("failed"),
        F.coalesce(F.sum("unexpected_count"), F.lit(0)).cast("long").alias("unexpected_total"),
    )
    n = nulls.agg(
        F.count_if("has_nulls").cast("int").alias("null_columns"),
        F.max("total_rows").alias("total_rows"),
    )
    pct = F.when(F.col("evaluated") > 0, F.lit(100.0) * F.col("passed") / F.col("evaluated")).otherwise(0.0)
    return c.crossJoin(n).select(
        "evaluated",
        "passed",
        "failed",
        pct.alias("success_percent"),
        "null_columns",
        "total_rows",
        "unexpected_total",
    )


def quality_score(nulls: DataFrame, duplicates: DataFrame, checks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``round(max(0, 100 - 0.1 * sum(null%) - 0.5 * duplicate% - 5 * failed checks), 2)``,
    from the already rounded percentages; validation passes only with no failed check.
    With ``by``, one score per group; a group without checks has none failed."""
    n = _grouped(nulls, by).agg(F.coalesce(F.sum("null_percentage"), F.lit(0.0)).alias("null_pct_sum"))
    d = duplicates.select(*by, "duplicate_percentage")
    f = _grouped(checks, by).agg(F.count_if(~F.col("success")).cast("int").alias("failed_checks"))
    if by:
        joined = n.join(d, list(by), "left").join(f, list(by), "left")
    else:
        joined = n.crossJoin(d).crossJoin(f)
    joined = joined.withColumn("failed_checks", F.coalesce("failed_checks", F.lit(0)))
    raw = F.lit(100.0) - 0.1 * F.col("null_pct_sum") - 0.5 * F.col("duplicate_percentage") - 5 * F.col("failed_checks")
    return joined.select(
        *by,
        "null_pct_sum",
        "duplicate_percentage",
        "failed_checks",
        F.round(F.greatest(F.lit(0.0), raw), 2).alias("score"),
        (F.col("failed_checks") == 0).alias("validation_passed"),
    )


#: Share of non-null values that must match a format.
MOSTLY = 0.95


def _mostly_expected(elements: Column, unexpected: Column, mostly: float) -> Column:
    return (elements > 0) & (elements - unexpected >= F.lit(mostly) * elements)


def unexpected_percent() -> Column:
    """Share of a check's elements that are unexpected: 0 without elements, NULL without a count."""
    share = 100.0 * F.col("unexpected_count") / F.col("element_count")
    return F.when(F.col("unexpected_count").isNotNull(), F.when(F.col("element_count") > 0, share).otherwise(0.0))


def expect_format(df: DataFrame, column: str, pattern: str, mostly: float = MOSTLY) -> DataFrame:
    """Start-anchored regex expectation over non-null values; passes when matches reach
    ``mostly`` of them, fails when there are none."""
    c = F.col(f"`{column}`").cast("string")
    one = df.agg(
        F.count(c).alias("element_count"),
        F.count_if(c.isNotNull() & ~c.rlike(f"^(?:{pattern})")).alias("unexpected_count"),
    )
    return one.select(
        "element_count",
        "unexpected_count",
        unexpected_percent().alias("unexpected_percent"),
        _mostly_expected(F.col("element_count"), F.col("unexpected_count"), mostly).alias("success"),
    )


def expect_in_set(df: DataFrame, allowed: Mapping[str, Sequence[str]]) -> DataFrame:
    """Allowed-value checks: per column, success, the offending row count and the sorted
    distinct offending values. NULL passes. The offender list is built by a grouped
    aggregate, so it holds distinct values only."""
    parts = []
    for column, values in allowed.items():
        c = F.col(f"`{column}`")
        bad = df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("n"))
        summary = bad.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("unexpected_count"),
            F.coalesce(F.array_sort(F.collect_list(F.col("v").cast("string"))), F.array().cast("array<string>")).alias("offenders"),
        )
        parts.append(
            summary.select(
                F.lit(column).alias("column_name"),
                (F.col("unexpected_count") == 0).alias("success"),
                "unexpected_count",
                "offenders",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL: a declared ``not_null`` test fails with these rows."""
    return df.where(F.col(f"`{column}`").isNull())


def test_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that occur more than once, NULL ignored, with their count."""
    c = F.col(f"`{column}`")
    return df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row count and number of
    distinct whole rows among them."""
    k = F.col(f"`{key}`")
    rows = df.select(k, row_digest(df).alias("_row")).groupBy(k, "_row").agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(k).agg(
        F.sum("_n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_key.where(k.isNull() | (F.col("occurrences") > 1))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no parent row; NULL keys pass."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_constraint(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL result passes, as a CHECK constraint does."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def test_is_recent(df: DataFrame, column: str, as_of: str, years: int = 5) -> DataFrame:
    """Rows strictly older than ``years`` before ``as_of``."""
    limit = F.add_months(F.lit(as_of).cast("date"), -12 * years).cast("timestamp_ntz")
    return df.where(F.col(column) < limit)
