"""Changes between successive full extracts of a source, field by field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import read_table, utc_instants


def extract_changes(states: DataFrame, source: str, key: str, at: str = "snapshot_at") -> DataFrame:
    """One row for each field that an extract adds, removes or changes against the one before it.

    Each value is compared with the one that the same record and field had in the extract before,
    by grouping both under the later extract; no record is sorted or held as a whole. Values are
    text, timestamps with six fraction digits.
    """
    fields = [f for f in states.schema.fields if f.name not in (key, at)]
    texts = [
        F.date_format(f.name, "yyyy-MM-dd HH:mm:ss.SSSSSS") if f.dataType.typeName().startswith("timestamp") else F.col(f.name).cast("string")
        for f in fields
    ]
    values = F.explode(F.array(*(F.struct(F.lit(f.name).alias("column_name"), t.alias("value")) for f, t in zip(fields, texts))))
    # One row for each extract, so one task orders them.
    times = states.select(at).distinct()
    times = times.withColumn("_next", F.lead(at).over(Window.orderBy(at))).withColumn("_first", F.min(at).over(Window.partitionBy()))
    rows = states.distinct().join(times, at).select(at, "_next", "_first", F.col(key).alias("record_id"), values.alias("_v"))
    sides = F.explode(F.array(
        F.struct(F.when(F.col(at) > F.col("_first"), F.col(at)).alias("at"), F.lit(True).alias("new")),
        F.struct(F.col("_next").alias("at"), F.lit(False).alias("new")),
    ))
    both = rows.select("record_id", "_v.*", sides.alias("_s")).where(F.col("_s.at").isNotNull())
    new = F.col("_s.new")
    compared = both.groupBy(F.col("_s.at").alias(at), "record_id", "column_name").agg(
        F.max(F.when(~new, F.col("value"))).alias("old_value"),
        F.max(F.when(new, F.col("value"))).alias("new_value"),
        F.bool_or(~new).alias("_before"),
        F.bool_or(new).alias("_after"),
    )
    change = F.when(~F.col("_before"), "added").when(~F.col("_after"), "removed").otherwise("changed")
    differing = compared.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return differing.select(F.lit(source).alias("source"), at, "record_id", "column_name", change.alias("change"), "old_value", "new_value")


def run_library_extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    books = extract_changes(read_table(spark, folder, "book_states"), "books", "book_id")
    users = extract_changes(read_table(spark, folder, "user_states"), "users", "user_id")
    return utc_instants(books.unionByName(users))


def _changes_sql(source: str, table: str, key: str, fields: dict[str, str]) -> str:
    each = " UNION ALL ".join(f"SELECT snapshot_at, {key} AS id, '{f}' AS f, {t} AS v FROM {table}" for f, t in fields.items())
    return f"""
SELECT '{source}' AS source, coalesce(n.snapshot_at, o.later) AS snapshot_at, coalesce(n.id, o.id) AS record_id,
  coalesce(n.f, o.f) AS column_name, CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.v AS old_value, n.v AS new_value
FROM (SELECT DISTINCT * FROM ({each}) WHERE snapshot_at > (SELECT min(snapshot_at) FROM {table})) n
FULL JOIN (SELECT DISTINCT e.*, t.later FROM ({each}) e JOIN (
  SELECT snapshot_at, lead(snapshot_at) OVER (ORDER BY snapshot_at) AS later FROM (SELECT DISTINCT snapshot_at FROM {table})) t
  USING (snapshot_at) WHERE t.later IS NOT NULL) o ON o.later = n.snapshot_at AND o.id = n.id AND o.f = n.f
WHERE o.v IS DISTINCT FROM n.v"""


LIBRARY_EXTRACT_CHANGES_SQL = " UNION ALL ".join([
    _changes_sql("books", "book_states", "book_id", {
        "title": "title", "author_id": "author_id::VARCHAR", "published_year": "published_year::VARCHAR"}),
    _changes_sql("users", "user_states", "user_id", {
        "full_name": "full_name", "email": "email", "created_at": "strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')"}),
])
