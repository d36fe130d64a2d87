"""Library models and analyses: reference SQL, brute-force snapshots and builds."""

import pandas as pd
import pytest

from strata.plans import library as lib
from tests.conftest import assert_matches_sql, normalized

TABLES = ["lib_authors", "lib_books", "lib_users", "lib_loans"]
CASES = [
    (lib.run_mart_dim_books, lib.MART_DIM_BOOKS_SQL),
    (lib.run_mart_book_usage, lib.MART_BOOK_USAGE_SQL),
    (lib.run_mart_fact_loans, lib.MART_FACT_LOANS_SQL),
    (lib.run_library_key_tests, lib.LIBRARY_KEY_TESTS_SQL),
    (lib.run_overdue_loans, lib.OVERDUE_LOANS_SQL),
    (lib.run_loan_foreign_key_check, lib.LOAN_FOREIGN_KEY_CHECK_SQL),
    (lib.run_email_domain_counts, lib.EMAIL_DOMAIN_COUNTS_SQL),
    (lib.run_email_format_check, lib.EMAIL_FORMAT_CHECK_SQL),
    (lib.run_duplicate_user_names, lib.DUPLICATE_USER_NAMES_SQL),
    (lib.run_recent_users_test, lib.RECENT_USERS_TEST_SQL),
    (lib.run_alert_on_bad_returns, lib.ALERT_ON_BAD_RETURNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, TABLES)


def brute_force_snapshot(states: pd.DataFrame, key: str, checked: list[str]) -> list[tuple]:
    """Type-2 versions computed row by row in Python, run after run."""
    current: dict = {}
    versions = []
    cols = [c for c in states.columns if c != "snapshot_at"]
    for at in sorted(states["snapshot_at"].unique()):
        extract = states[states["snapshot_at"] == at]
        for rec in extract.to_dict("records"):
            k = rec[key]
            values = {c: (None if pd.isna(rec[c]) else rec[c]) for c in cols}
            if k in current:
                open_v = current[k]
                if all(open_v[c] == values[c] for c in checked):
                    continue
                open_v["valid_to"] = at
                versions.append(open_v)
            current[k] = {**values, "valid_from": at, "valid_to": None}
    versions.extend(current.values())
    return [tuple(v[c] for c in cols + ["valid_from", "valid_to"]) for v in versions]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_books_and_users_snapshots_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    for job, table, key, checked in (
        (lib.run_books_snapshot, "book_states", "book_id", ["title", "author_id"]),
        (lib.run_users_snapshot, "user_states", "user_id", ["full_name", "email"]),
    ):
        states = pd.read_parquet(f"{folder}/{table}.parquet")
        want = brute_force_snapshot(states, key, checked)
        got = job(spark, folder)
        cols = [c for c in states.columns if c != "snapshot_at"] + ["valid_from", "valid_to"]
        rows = got.select(*cols).collect()
        assert normalized(rows) == normalized(want)
        current = got.where("valid_to IS NULL").groupBy(key).count().where("count > 1").count()
        assert current == 0


def test_library_build_reports_every_model(spark, small):
    rows = {r.model: (r.materialized, r.row_count) for r in lib.run_library_build(spark, small).collect()}
    assert set(rows) == {
        "stg_authors__source", "stg_books__source", "stg_users__source", "stg_loans__source",
        "dim_authors", "dim_users", "fact_loans", "dim_books", "fact_book_usage", "books_snapshots", "users_snapshots",
    }
    books = pd.read_parquet(f"{small}/lib_books.parquet")
    assert rows["dim_books"] == ("table", len(books)) and rows["books_snapshots"] == ("snapshot", len(books))
    assert rows["stg_loans__source"][0] == "view"


def test_delete_with_audit_counts_every_deleted_row(spark, odd):
    loans = pd.read_parquet(f"{odd}/lib_loans.parquet")
    bad = loans[loans["return_date"] < loans["loan_date"]]
    audit = lib.run_delete_loans_with_audit(spark, odd).collect()
    assert sorted(r.row_id for r in audit) == sorted(str(x) for x in bad["loan_id"])
    ids = [r.audit_id for r in audit]
    assert len(set(ids)) == len(ids) and min(ids) > 0


def test_popular_books_no_omitted_title_beats_a_returned_one(spark, small):
    got = lib.run_popular_books(spark, small).collect()
    loans = pd.read_parquet(f"{small}/lib_loans.parquet")
    books = pd.read_parquet(f"{small}/lib_books.parquet")
    counts = loans.merge(books, on="book_id").groupby("title", dropna=False).size()
    assert len(got) == min(10, len(counts))
    lowest = min(r.total_loans for r in got)
    returned = {r.title for r in got}
    assert all(n <= lowest for t, n in counts.items() if t not in returned)


def test_replay_equals_run_by_run_snapshots(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    from strata.operators.snapshots import Snapshot, replay_versions, snapshot_as_of, snapshot_changes
    from strata.session import read_table
    from strata.sources.tables import TableStore

    states = read_table(spark, odd, "user_states")
    times = [r[0] for r in states.select("snapshot_at").distinct().orderBy("snapshot_at").collect()]
    snap = Snapshot(TableStore(spark, str(tmp_path)), "s.users", ["user_id"], ["full_name", "email"])
    changes = snapshot_changes(replay_versions(states, "snapshot_at", ["user_id"], ["full_name", "email"]))
    for t in times[:3]:
        at = F.lit(t).cast("timestamp_ntz")
        snap.run(states.where(F.col("snapshot_at") == at).drop("snapshot_at"), at)
        want = snap.versions()
        got = snapshot_as_of(changes, at)
        assert normalized(got.select(*want.columns).collect()) == normalized(want.collect())
