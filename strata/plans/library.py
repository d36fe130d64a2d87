"""Library (e-lending) models: staging views, marts, snapshots, data tests and analyses.

Staging models are views over the four sources with their columns unchanged; marts are stored
tables built from them; snapshots keep type-2 history of books and users; declared tests
return the failing rows. Functions take ``DataFrame``s, jobs take a folder of input tables and
an output root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows
from strata.operators.quality import check_foreign_key, expect_format, parse_suite, run_suite, test_is_recent, unexpected_percent
from strata.operators.relational import deal
from strata.operators.snapshots import Snapshot, snapshot_replay
from strata.operators.windows import top_k_per_group
from strata.session import default_output_root, fresh_folder, read_table, utc_instants
from strata.sources.tables import TableStore

# Source table -> (staging model, key column) for the four library sources.
SOURCES = {
    "lib_authors": ("stg_authors__source", "author_id"),
    "lib_books": ("stg_books__source", "book_id"),
    "lib_users": ("stg_users__source", "user_id"),
    "lib_loans": ("stg_loans__source", "loan_id"),
}

STAGED_COLUMNS = {
    "lib_authors": ["author_id", "full_name", "country"],
    "lib_books": ["book_id", "title", "author_id", "published_year"],
    "lib_users": ["user_id", "full_name", "email", "created_at"],
    "lib_loans": ["loan_id", "user_id", "book_id", "loan_date", "return_date"],
}

# Start-anchored pattern for user e-mail addresses.
EMAIL_PATTERN = r"[a-z0-9._]+@[a-z0-9.-]+\.[a-z]+"


def stage(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Publish a source's fixed projection as its staging view and return the view."""
    view, _ = SOURCES[source]
    read_table(spark, folder, source).select(*STAGED_COLUMNS[source]).createOrReplaceTempView(view)
    return spark.table(view)


def dim_books(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Every book with its author's name; books without a known author keep a NULL name."""
    names = authors.select("author_id", F.col("full_name").alias("author_name"))
    return books.join(names, "author_id", "left").select("book_id", "title", "author_name", "published_year")


def book_usage(loans: DataFrame) -> DataFrame:
    """Loan rows per book id; books never lent are absent."""
    return loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("total_loans"))


def key_tests(sources: dict[str, DataFrame]) -> DataFrame:
    """``not_null`` and ``unique`` on each source's key; only failures are returned.

    not_null gives one row per model with NULL keys (key_value NULL); unique ignores NULLs
    and gives each repeated key with its row count. One aggregate per source covers both.
    """
    out = None
    for source, df in sources.items():
        _, key = SOURCES[source]
        per_key = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        failing = per_key.where(F.col("key_value").isNull() | (F.col("occurrences") > 1)).select(
            F.lit(source).alias("model"),
            F.when(F.col("key_value").isNull(), F.lit("not_null")).otherwise(F.lit("unique")).alias("test"),
            F.col("key_value").cast("long").alias("key_value"),
            "occurrences",
        )
        out = failing if out is None else out.unionByName(failing)
    assert out is not None
    return out


def overdue_loans(loans: DataFrame, days: int = 14) -> DataFrame:
    """Loans returned more than ``days`` after lending; unreturned loans are left out."""
    return loans.where(F.col("return_date") > F.date_add("loan_date", days))


def popular_books(loans: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-lent titles; books sharing a title are counted together."""
    per_book = loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("_n"))
    lent = per_book.join(books.select("book_id", "title"), "book_id")
    per_title = lent.groupBy("title").agg(F.sum("_n").alias("total_loans"))
    return per_title.orderBy(F.col("total_loans").desc(), F.col("title").asc_nulls_last()).limit(k)


def foreign_key_checks(loans: DataFrame, books: DataFrame, users: DataFrame, authors: DataFrame) -> DataFrame:
    """Child rows naming a missing parent: loans -> books, loans -> users, books -> authors."""
    checks = [
        ("lib_loans", "book_id", "loan_id", loans, books, "book_id"),
        ("lib_loans", "user_id", "loan_id", loans, users, "user_id"),
        ("lib_books", "author_id", "book_id", books, authors, "author_id"),
    ]
    out = None
    for child_table, column, id_col, child, parent, parent_col in checks:
        bad = check_foreign_key(child.select(id_col, column), column, parent, parent_col).select(
            F.lit(child_table).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.col(id_col).alias("child_id"),
            F.col(column).alias("missing_key"),
        )
        out = bad if out is None else out.unionByName(bad)
    assert out is not None
    return out


def email_domains(users: DataFrame) -> DataFrame:
    """Users per e-mail domain: the text after the first ``@``, as stored."""
    at = F.instr("email", "@")
    domain = F.expr("substr(email, instr(email, '@') + 1)")
    return users.where(at > 0).groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("users"))


def duplicate_names(users: DataFrame) -> DataFrame:
    """Full names held by two or more users, with the count and the highest user id."""
    per = users.where(F.col("full_name").isNotNull()).groupBy("full_name").agg(
        F.count(F.lit(1)).alias("users"), F.max("user_id").alias("max_user_id")
    )
    return per.where("users > 1").withColumn("exactly_two", F.col("users") == 2)


def bad_returns(loans: DataFrame) -> DataFrame:
    return loans.where(F.col("return_date") < F.col("loan_date"))


def alert_if_exists(rows: DataFrame, subject: str, message: str, raised_at: str) -> DataFrame:
    """One alert row when ``rows`` is non-empty, none otherwise. Nothing is sent; the caller
    appends the row to an alerts table. ``limit(1)`` stops the scan at the first hit."""
    return rows.limit(1).select(
        F.lit(subject).alias("subject"),
        F.lit(message).alias("message"),
        F.lit(raised_at).cast("timestamp").alias("raised_at"),
    )


def delete_with_audit(
    store: TableStore, table: str, rows: DataFrame, predicate: F.Column, key: str, audit_table: str
) -> DataFrame:
    """Delete the rows where ``predicate`` holds (NULL deletes nothing): every deleted row's key
    is appended to the audit table as text, with audit ids continuing after the existing ones,
    and then the survivors are written as the table's new contents, so that no row goes
    unaudited. Returns this run's audit rows."""
    hit = F.coalesce(predicate, F.lit(False))
    deleted = rows.where(hit).select(F.col(key).cast("string").alias("row_id"), F.col(key).alias("_k"))
    top = 0
    if store.exists(audit_table):
        top_row = store.read(audit_table).agg(F.max("audit_id")).first()
        top = int(top_row[0]) if top_row and top_row[0] is not None else 0
    audit = number_rows(deleted, ["_k", "row_id"], name="audit_id", start=top + 1).select("audit_id", "row_id")
    store.append(audit_table, audit)
    store.replace(table, rows.where(~hit))
    return store.read(audit_table).where(F.col("audit_id") > top)


def library_build(spark: SparkSession, folder: str, store: TableStore, run_at: str) -> DataFrame:
    """Stage the four sources as views, store the marts, take the first snapshots and run the
    key tests (their failures are stored, they do not stop the build). One row per model with
    how it is materialized and its row count."""
    staged = {s: stage(spark, folder, s) for s in SOURCES}
    marts = {
        "dim_authors": staged["lib_authors"],
        "dim_users": staged["lib_users"],
        "fact_loans": staged["lib_loans"],
        "dim_books": dim_books(staged["lib_books"], staged["lib_authors"]),
        "fact_book_usage": book_usage(staged["lib_loans"]),
    }
    for name, df in marts.items():
        store.replace(f"mart.{name}", df)
    at = F.lit(run_at).cast("timestamp")
    for name, source, check in (
        ("books_snapshots", "lib_books", ["title", "author_id"]),
        ("users_snapshots", "lib_users", ["full_name", "email"]),
    ):
        Snapshot(store, f"snapshots.{name}", [SOURCES[source][1]], check).run(staged[source], at)
    store.replace("tests.key_test_failures", key_tests(staged))

    counts = []
    for source, (view, _) in SOURCES.items():
        counts.append((view, "view", spark.table(view)))
    for name in marts:
        counts.append((name, "table", store.read(f"mart.{name}")))
    for name in ("books_snapshots", "users_snapshots"):
        counts.append((name, "snapshot", Snapshot(store, f"snapshots.{name}", [], []).store.read_version(f"snapshots.{name}_current", 1)))
    out = None
    for model, kind, df in counts:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(model).alias("model"), F.lit(kind).alias("materialized"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    assert out is not None
    return out


# Checks of the sources before a build, by table, as a suite file would hold them.
SOURCE_SUITE = {
    "lib_authors": [{"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "full_name"}}],
    "lib_books": [
        {"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "author_id"}},
        {"expectation_type": "expect_column_values_to_be_of_type", "kwargs": {"column": "author_id", "type_": "integer"}},
        {"expectation_type": "expect_column_values_to_be_between", "kwargs": {"column": "published_year", "max_value": 2024}},
    ],
    "lib_users": [
        {"expectation_type": "expect_columns_to_match_set", "kwargs": {"column_set": STAGED_COLUMNS["lib_users"], "exact_match": True}},
        {"expectation_type": "expect_column_values_to_be_unique", "kwargs": {"column": "email"}},
        {"expectation_type": "expect_column_values_to_match_string_format", "kwargs": {"column": "email", "regex": EMAIL_PATTERN}},
    ],
    "lib_loans": [{"expectation_type": "expect_compound_columns_to_be_unique", "kwargs": {"column_list": ["user_id", "book_id", "loan_date"]}}],
}


def validate_sources(tables: dict[str, DataFrame], suite: dict = SOURCE_SUITE) -> DataFrame:
    """One row per check of a suite keyed by table, with the share of unexpected values. A failed
    check stops no other; a check on a missing column is left out."""
    parts = [
        run_suite(df, parse_suite(suite, table)).select(F.lit(table).alias("table_name"), "*", unexpected_percent().alias("unexpected_percent"))
        for table, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def books_borrowed_together(loans: DataFrame, books: DataFrame, k: int = 3) -> DataFrame:
    """For each book, the ``k`` other books that share most readers with it.

    A reader counts once for a book, however often it was lent to them. Each pair of a reader's
    books is formed once, and the other direction is added after counting. Readers share few pairs,
    so pairs are dealt out before they are counted, to tasks whose number grows with them. Each task passes on
    the best ``k`` of a book only, so the pairs of one book are kept to few tasks.
    """
    known = books.select("book_id", "title")
    read = loans.select("user_id", "book_id").distinct().join(known.select("book_id"), "book_id", "left_semi")
    n_pairs = read.groupBy("user_id").count().agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] or 0
    same_reader = F.expr("a.user_id = b.user_id AND a.book_id < b.book_id")
    pairs = read.alias("a").join(read.alias("b"), same_reader).select("a.book_id", F.col("b.book_id").alias("companion_id"))
    shared = deal(pairs, ["book_id", "companion_id"], n_pairs, "_cell").groupBy("_cell", "book_id", "companion_id").agg(
        F.count(F.lit(1)).alias("shared_readers")
    )
    directions = F.array(
        F.struct("book_id", "companion_id"), F.struct(F.col("companion_id").alias("book_id"), F.col("book_id").alias("companion_id"))
    )
    both = shared.select("shared_readers", F.inline(directions))
    top = top_k_per_group(both, ["book_id"], [F.col("shared_readers").desc(), "companion_id"], k, "position", keep_rank=True)
    titles = known.select(F.col("book_id").alias("companion_id"), F.col("title").alias("companion_title"))
    return top.join(titles, "companion_id").select("book_id", "position", "companion_id", "companion_title", "shared_readers")


# Jobs over a folder of input tables.


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _reader(spark: SparkSession, folder: str):
    def read(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    return read


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_folder(default_output_root(spark), label))


def run_validate_library_suite(spark: SparkSession, folder: str) -> DataFrame:
    return validate_sources({s: _t(spark, folder, s) for s in SOURCES})


def run_books_borrowed_together(spark: SparkSession, folder: str) -> DataFrame:
    return books_borrowed_together(_t(spark, folder, "lib_loans"), _t(spark, folder, "lib_books"))


def run_mart_dim_books(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "mart_dim_books")
    store.replace("mart.dim_books", dim_books(stage(spark, folder, "lib_books"), stage(spark, folder, "lib_authors")))
    return store.read("mart.dim_books")


def run_mart_book_usage(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "mart_book_usage")
    store.replace("mart.fact_book_usage", book_usage(stage(spark, folder, "lib_loans")))
    return store.read("mart.fact_book_usage")


def run_mart_fact_loans(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "mart_fact_loans")
    store.replace("mart.fact_loans", stage(spark, folder, "lib_loans"))
    return store.read("mart.fact_loans")


def run_library_key_tests(spark: SparkSession, folder: str) -> DataFrame:
    return key_tests({s: _t(spark, folder, s) for s in SOURCES})


def run_library_build(spark: SparkSession, folder: str) -> DataFrame:
    return library_build(spark, folder, _store(spark, "library_build"), "2025-01-01 00:00:00")


def run_overdue_loans(spark: SparkSession, folder: str) -> DataFrame:
    return overdue_loans(_t(spark, folder, "lib_loans"))


def run_popular_books(spark: SparkSession, folder: str) -> DataFrame:
    return popular_books(_t(spark, folder, "lib_loans"), _t(spark, folder, "lib_books"))


def run_loan_foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _reader(spark, folder)
    return foreign_key_checks(t("lib_loans"), t("lib_books"), t("lib_users"), t("lib_authors"))


def run_email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    return email_domains(_t(spark, folder, "lib_users"))


def run_email_format_check(spark: SparkSession, folder: str) -> DataFrame:
    return expect_format(_t(spark, folder, "lib_users"), "email", EMAIL_PATTERN)


def run_duplicate_user_names(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_names(_t(spark, folder, "lib_users"))


def run_recent_users_test(spark: SparkSession, folder: str) -> DataFrame:
    return utc_instants(test_is_recent(_t(spark, folder, "lib_users"), "created_at", "2025-01-01", years=5))


def run_alert_on_bad_returns(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "alerts")
    alert = alert_if_exists(
        bad_returns(_t(spark, folder, "lib_loans")),
        "Loan data alert",
        "Loans returned before lending date",
        "2025-01-01 00:00:00",
    )
    store.append("alerts", alert)
    return store.read("alerts")


def run_delete_loans_with_audit(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "delete_loans")
    loans = _t(spark, folder, "lib_loans")
    return delete_with_audit(
        store, "library.lib_loans", loans, F.col("return_date") < F.col("loan_date"), "loan_id", "library.audit"
    )


def run_books_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return utc_instants(snapshot_replay(
        _store(spark, "books_snapshot"), "snapshots.books", _t(spark, folder, "book_states"),
        "snapshot_at", ["book_id"], ["title", "author_id"],
    ))


def run_users_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return utc_instants(snapshot_replay(
        _store(spark, "users_snapshot"), "snapshots.users", _t(spark, folder, "user_states"),
        "snapshot_at", ["user_id"], ["full_name", "email"],
    ))


# Reference SQL (DuckDB dialect).

MART_DIM_BOOKS_SQL = """
SELECT b.book_id, b.title, a.full_name AS author_name, b.published_year
FROM lib_books b LEFT JOIN lib_authors a ON a.author_id = b.author_id
"""

MART_BOOK_USAGE_SQL = "SELECT book_id, count(*) AS total_loans FROM lib_loans GROUP BY book_id"

MART_FACT_LOANS_SQL = "SELECT loan_id, user_id, book_id, loan_date, return_date FROM lib_loans"

LIBRARY_KEY_TESTS_SQL = """
SELECT * FROM (
  SELECT 'lib_authors' AS model, CASE WHEN author_id IS NULL THEN 'not_null' ELSE 'unique' END AS test,
         author_id AS key_value, count(*) AS occurrences FROM lib_authors GROUP BY author_id
  UNION ALL
  SELECT 'lib_books', CASE WHEN book_id IS NULL THEN 'not_null' ELSE 'unique' END, book_id, count(*) FROM lib_books GROUP BY book_id
  UNION ALL
  SELECT 'lib_users', CASE WHEN user_id IS NULL THEN 'not_null' ELSE 'unique' END, user_id, count(*) FROM lib_users GROUP BY user_id
  UNION ALL
  SELECT 'lib_loans', CASE WHEN loan_id IS NULL THEN 'not_null' ELSE 'unique' END, loan_id, count(*) FROM lib_loans GROUP BY loan_id
) WHERE key_value IS NULL OR occurrences > 1
"""

OVERDUE_LOANS_SQL = "SELECT * FROM lib_loans WHERE return_date > loan_date + INTERVAL 14 DAY"

LOAN_FOREIGN_KEY_CHECK_SQL = """
SELECT 'lib_loans' AS child_table, 'book_id' AS child_column, loan_id AS child_id, book_id AS missing_key
FROM lib_loans WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM lib_books WHERE book_id IS NOT NULL)
UNION ALL
SELECT 'lib_loans', 'user_id', loan_id, user_id
FROM lib_loans WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM lib_users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'lib_books', 'author_id', book_id, author_id
FROM lib_books WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM lib_authors WHERE author_id IS NOT NULL)
"""

EMAIL_DOMAIN_COUNTS_SQL = """
SELECT substr(email, strpos(email, '@') + 1) AS domain, count(*) AS users
FROM lib_users WHERE strpos(email, '@') > 0 GROUP BY 1
"""

EMAIL_FORMAT_CHECK_SQL = r"""
SELECT count(email) AS element_count,
  count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_matches(email, '^(?:[a-z0-9._]+@[a-z0-9.-]+\.[a-z]+)')) AS unexpected_count,
  CASE WHEN count(email) > 0 THEN 100.0 * count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_matches(email, '^(?:[a-z0-9._]+@[a-z0-9.-]+\.[a-z]+)')) / count(email) ELSE 0 END AS unexpected_percent,
  count(email) > 0 AND count(*) FILTER (WHERE regexp_matches(email, '^(?:[a-z0-9._]+@[a-z0-9.-]+\.[a-z]+)')) >= 0.95 * count(email) AS success
FROM lib_users
"""

DUPLICATE_USER_NAMES_SQL = """
SELECT full_name, count(*) AS users, max(user_id) AS max_user_id, count(*) = 2 AS exactly_two
FROM lib_users WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(*) > 1
"""

RECENT_USERS_TEST_SQL = "SELECT * FROM lib_users WHERE created_at < TIMESTAMP '2020-01-01 00:00:00'"

ALERT_ON_BAD_RETURNS_SQL = """
SELECT 'Loan data alert' AS subject, 'Loans returned before lending date' AS message,
  TIMESTAMP '2025-01-01 00:00:00' AS raised_at
WHERE EXISTS (SELECT 1 FROM lib_loans WHERE return_date < loan_date)
"""

BOOKS_SNAPSHOT_SQL = """
WITH marked AS (
  SELECT *, lag(snapshot_at) OVER w AS prev_at, lag(title) OVER w AS prev_title, lag(author_id) OVER w AS prev_author
  FROM book_states WINDOW w AS (PARTITION BY book_id ORDER BY snapshot_at)),
opened AS (
  SELECT * FROM marked
  WHERE prev_at IS NULL OR title IS DISTINCT FROM prev_title OR author_id IS DISTINCT FROM prev_author)
SELECT book_id, title, author_id, published_year, snapshot_at AS valid_from,
  lead(snapshot_at) OVER (PARTITION BY book_id ORDER BY snapshot_at) AS valid_to
FROM opened
"""

USERS_SNAPSHOT_SQL = """
WITH marked AS (
  SELECT *, lag(snapshot_at) OVER w AS prev_at, lag(full_name) OVER w AS prev_name, lag(email) OVER w AS prev_email
  FROM user_states WINDOW w AS (PARTITION BY user_id ORDER BY snapshot_at)),
opened AS (
  SELECT * FROM marked
  WHERE prev_at IS NULL OR full_name IS DISTINCT FROM prev_name OR email IS DISTINCT FROM prev_email)
SELECT user_id, full_name, email, created_at, snapshot_at AS valid_from,
  lead(snapshot_at) OVER (PARTITION BY user_id ORDER BY snapshot_at) AS valid_to
FROM opened
"""

LIBRARY_BUILD_SQL = """
SELECT 'stg_authors__source' AS model, 'view' AS materialized, count(*) AS row_count FROM lib_authors
UNION ALL SELECT 'stg_books__source', 'view', count(*) FROM lib_books
UNION ALL SELECT 'stg_users__source', 'view', count(*) FROM lib_users
UNION ALL SELECT 'stg_loans__source', 'view', count(*) FROM lib_loans
UNION ALL SELECT 'dim_authors', 'table', count(*) FROM lib_authors
UNION ALL SELECT 'dim_users', 'table', count(*) FROM lib_users
UNION ALL SELECT 'fact_loans', 'table', count(*) FROM lib_loans
UNION ALL SELECT 'dim_books', 'table', count(*) FROM lib_books
UNION ALL SELECT 'fact_book_usage', 'table', count(DISTINCT book_id) + max(CASE WHEN book_id IS NULL THEN 1 ELSE 0 END) FROM lib_loans
UNION ALL SELECT 'books_snapshots', 'snapshot', count(*) FROM lib_books
UNION ALL SELECT 'users_snapshots', 'snapshot', count(*) FROM lib_users
"""

DELETE_LOANS_WITH_AUDIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY loan_id) AS BIGINT) AS audit_id, CAST(loan_id AS VARCHAR) AS row_id
FROM lib_loans WHERE return_date < loan_date
"""

POPULAR_BOOKS_SQL = """
SELECT b.title, count(*) AS total_loans
FROM lib_loans l JOIN lib_books b ON b.book_id = l.book_id
GROUP BY b.title ORDER BY total_loans DESC, b.title ASC NULLS LAST LIMIT 10
"""

VALIDATE_LIBRARY_SUITE_SQL = r"""
WITH checks(table_name, check_type, column_name, passes, element_count, unexpected_count) AS (
  SELECT 'lib_authors', 'expect_column_values_to_not_be_null', 'full_name', NULL, count(*), count(*) - count(full_name) FROM lib_authors
  UNION ALL SELECT 'lib_books', 'expect_column_values_to_not_be_null', 'author_id', NULL, count(*), count(*) - count(author_id) FROM lib_books
  UNION ALL SELECT 'lib_books', 'expect_column_values_to_be_of_type', 'author_id', true, count(*), NULL FROM lib_books
  UNION ALL SELECT 'lib_books', 'expect_column_values_to_be_between', 'published_year', NULL, count(*), count(*) FILTER (WHERE published_year > 2024) FROM lib_books
  UNION ALL SELECT 'lib_users', 'expect_columns_to_match_set', NULL, true, count(*), NULL FROM lib_users
  UNION ALL SELECT 'lib_users', 'expect_column_values_to_be_unique', 'email', NULL, count(*),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT email FROM lib_users)) FROM lib_users
  UNION ALL SELECT 'lib_users', 'expect_column_values_to_match_string_format', 'email',
    count(email) > 0 AND count(*) FILTER (WHERE regexp_matches(email, '^[a-z0-9._]+@[a-z0-9.-]+\.[a-z]+')) >= 0.95 * count(email),
    count(email), count(*) FILTER (WHERE NOT regexp_matches(email, '^[a-z0-9._]+@[a-z0-9.-]+\.[a-z]+')) FROM lib_users
  UNION ALL SELECT 'lib_loans', 'expect_compound_columns_to_be_unique', 'user_id+book_id+loan_date', NULL, count(*),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, book_id, loan_date FROM lib_loans)) FROM lib_loans)
SELECT table_name, check_type, column_name, coalesce(passes, unexpected_count = 0) AS success, element_count, unexpected_count,
  CASE WHEN unexpected_count IS NULL THEN NULL WHEN element_count = 0 THEN 0 ELSE 100.0 * unexpected_count / element_count END AS unexpected_percent
FROM checks
"""

BOOKS_BORROWED_TOGETHER_SQL = """
WITH r AS (SELECT DISTINCT user_id, book_id FROM lib_loans WHERE book_id IN (SELECT book_id FROM lib_books))
SELECT a.book_id, CAST(row_number() OVER (PARTITION BY a.book_id ORDER BY count(*) DESC, b.book_id) AS INTEGER) AS position,
  b.book_id AS companion_id, any_value(t.title) AS companion_title, count(*) AS shared_readers
FROM r a JOIN r b ON a.user_id = b.user_id AND a.book_id <> b.book_id JOIN lib_books t ON t.book_id = b.book_id
GROUP BY a.book_id, b.book_id QUALIFY position <= 3
"""
