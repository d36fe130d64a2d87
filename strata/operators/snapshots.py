"""Type-2 snapshots: keep every version of a keyed row, with the time range it was current.

A snapshot run compares one full extract with the currently open versions:

* a key not yet in the snapshot opens a version;
* a key whose open version differs in a checked column (exact, NULL equal to NULL) closes it
  at the run time and opens a new one carrying the extract's values;
* other changes, and keys missing from the extract, change nothing.

Versions are half-open ``[valid_from, valid_to)``; ``valid_to`` is NULL while current. Closed
versions never change again, so they are appended to a history table, and only the open
versions are rewritten - each run as a new table version - keeping a run's cost in
proportion to the open set and the extract, not to the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.tables import TableStore


def _same(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"e.{c}").eqNullSafe(F.col(f"o.{c}"))
    return cond


def snapshot_step(
    open_versions: DataFrame | None,
    extract: DataFrame,
    key: Sequence[str],
    check_cols: Sequence[str],
    run_at: Column,
) -> tuple[DataFrame, DataFrame]:
    """One run. Returns ``(open_after_run, closed_by_run)``; both carry the extract's columns
    plus ``valid_from`` and ``valid_to``. Both inputs carry a non-null ``_present`` column,
    which tells after the full outer join which side a key came from."""
    value_cols = [c for c in extract.columns if c not in key]
    if open_versions is None:
        opened = extract.select(*extract.columns, run_at.alias("valid_from"), F.lit(None).cast(_type_name(run_at, extract)).alias("valid_to"))
        empty = opened.limit(0)
        return opened, empty
    e = extract.alias("e")
    o = open_versions.alias("o")
    joined = e.join(o, list(key), "full_outer")
    in_e = F.col("e._present").isNotNull()
    in_o = F.col("o._present").isNotNull()
    changed = in_e & in_o & ~_same(check_cols)
    e_cols = [F.col(k) for k in key] + [F.col(f"e.{c}").alias(c) for c in value_cols]
    o_cols = [F.col(k) for k in key] + [F.col(f"o.{c}").alias(c) for c in value_cols]
    j = joined.withColumn("_changed", changed).withColumn("_in_e", in_e).withColumn("_in_o", in_o)
    kept = j.where(F.col("_in_o") & ~F.col("_changed")).select(*o_cols, F.col("o.valid_from"), F.col("o.valid_to"))
    opened = j.where(F.col("_in_e") & (~F.col("_in_o") | F.col("_changed"))).select(
        *e_cols, run_at.alias("valid_from"), F.lit(None).cast(kept.schema["valid_to"].dataType).alias("valid_to")
    )
    closed = j.where(F.col("_changed")).select(*o_cols, F.col("o.valid_from"), run_at.cast(kept.schema["valid_to"].dataType).alias("valid_to"))
    return kept.unionByName(opened), closed


def _type_name(run_at: Column, frame: DataFrame) -> str:
    return frame.select(run_at.alias("_t")).schema["_t"].dataType.simpleString()


class Snapshot:
    """A type-2 snapshot stored as ``<name>_history`` (closed versions, appended) and
    ``<name>_current`` (open versions, one table version per run)."""

    def __init__(self, store: TableStore, name: str, key: Sequence[str], check_cols: Sequence[str]):
        self.store = store
        self.name = name
        self.key = list(key)
        self.check_cols = list(check_cols)
        self.runs = 0

    def run(self, extract: DataFrame, run_at: Column) -> None:
        marked = extract.withColumn("_present", F.lit(True))
        current = None
        if self.runs:
            current = self.store.read_version(f"{self.name}_current", self.runs).withColumn("_present", F.lit(True))
        opened, closed = snapshot_step(current, marked, self.key, self.check_cols, run_at)
        self.runs += 1
        self.store.write_version(f"{self.name}_current", opened.drop("_present"), self.runs)
        # The first run closes nothing; its empty append creates the history table.
        self.store.append(f"{self.name}_history", closed.drop("_present"))

    def versions(self) -> DataFrame:
        current = self.store.read_version(f"{self.name}_current", self.runs)
        history = self.store.read(f"{self.name}_history")
        return history.unionByName(current)


def replay_versions(extracts: DataFrame, time_col: str, key: Sequence[str], check_cols: Sequence[str]) -> DataFrame:
    """Every version the run-by-run snapshot would hold after the last extract, computed in
    one pass instead of one join per run.

    Per key, the extract rows are ordered by time; a row opens a version when the key is new
    or a checked column differs (NULL equal to NULL) from the key's previous extract row.
    That previous row always carries the values of the key's open version: it either matched
    it or opened it. A version ends when the key's next version opens. Each key's rows meet in
    one task, and there are at most as many as there are extracts.
    """
    w = Window.partitionBy(*key).orderBy(time_col)
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(F.lit(1)).over(w).isNull()
    opened = extracts.withColumn("_opens", first | ~same).where("_opens")
    wv = Window.partitionBy(*key).orderBy(time_col)
    cols = [c for c in extracts.columns if c != time_col]
    return opened.select(
        *cols,
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(wv).alias("valid_to"),
    )


def snapshot_changes(versions: DataFrame) -> DataFrame:
    """What each run changed, with its time in ``_run_at``: a version it opened, without
    ``valid_to``, or one it closed."""
    still_open = F.lit(None).cast(versions.schema["valid_to"].dataType)
    opened = F.struct(F.col("valid_from").alias("_run_at"), still_open.alias("valid_to"))
    closed = F.struct(F.col("valid_to").alias("_run_at"), F.col("valid_to"))
    others = [c for c in versions.columns if c != "valid_to"]
    return versions.select(*others, F.inline(F.array(opened, closed))).where(F.col("_run_at").isNotNull())


def snapshot_as_of(changes: DataFrame, run_at: Column | None = None) -> DataFrame:
    """The snapshot as the run at ``run_at`` left it, or the last run."""
    made = changes if run_at is None else changes.where(F.col("_run_at") <= run_at)
    return made.groupBy(*[c for c in changes.columns if c not in ("valid_to", "_run_at")]).agg(F.max("valid_to").alias("valid_to"))


def snapshot_replay(
    store: TableStore, name: str, extracts: DataFrame, time_col: str, key: Sequence[str], check_cols: Sequence[str]
) -> DataFrame:
    """Replay successive extracts and return the final versions. Each run adds a table version, a
    ``_run_at`` partition with its changes alone, so storage grows with changes and
    :func:`snapshot_as_of` reads the snapshot of any run. The table ``<name>_log`` lists all runs with the
    number of their changes, those without any included."""
    changes = snapshot_changes(replay_versions(extracts, time_col, key, check_cols))
    changes.write.mode("append").partitionBy("_run_at").parquet(store.path(f"{name}_runs"))
    written = store.read(f"{name}_runs")
    runs = extracts.select(F.col(time_col).alias("run_at")).distinct()
    made = written.groupBy(F.col("_run_at").cast(extracts.schema[time_col].dataType).alias("run_at")).agg(F.count("*").alias("changes"))
    store.append(f"{name}_log", runs.join(made, "run_at", "left").fillna(0, ["changes"]))
    return snapshot_as_of(written)
