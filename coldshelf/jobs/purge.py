"""Delete rows from hot tables outside an archive run: verified archived rows and duplicates from repeated restores."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from coldshelf.functions.dates import as_utc
from coldshelf.functions.sql_text import named
from coldshelf.jobs.journal import Listener, Run, open_run
from coldshelf.operators.catalog import IS_LIVE, stamp
from coldshelf.operators.slices import EntrySlices, replicate_rows, from_sliced_rows
from coldshelf.operators.verification import (
    IS_VALID,
    archived_rows,
    compare_with_hot,
    open_entries,
    reconcile_hot,
)
from coldshelf.schemas import TABLE, RowKind
from coldshelf.session import run_concurrently
from coldshelf.sources.hot import HotDatabase, HotRows
from coldshelf.sources.store import ArchiveRoot
from coldshelf.sources.versioned import DATA_FILE_COLUMN

ROWS_REMOVED = "rows_removed"


def _read_hot_snapshot(run: Run, database: HotDatabase) -> HotRows:
    """Read the hot rows at the run's initial snapshot, so that it deletes exactly the rows it verified."""
    return database.rows_at(run.remember("snapshot", database.snapshot))


def _remove_rows(
    run: Run,
    database: HotDatabase,
    entries_df: DataFrame,
    transform: Callable[[EntrySlices, RowKind, DataFrame], DataFrame],
) -> None:
    """Rewrite the data files containing the entries' slices. ``transform`` must drop exactly ``rows_removed`` rows."""
    expected_counts = dict(
        entries_df.filter("rows_removed > 0")
        .groupBy("kind")
        .sum("rows_removed")
        .collect()
    )
    slices = EntrySlices(entries_df)
    hot_rows = _read_hot_snapshot(run, database)

    def rewrite(kind: RowKind) -> None:
        table = database.tables[kind]
        file_rows = (
            slices.rows_inside(hot_rows[kind], kind, DATA_FILE_COLUMN)
            .select(DATA_FILE_COLUMN)
            .distinct()
            .collect()
        )
        files = dict.fromkeys(uri for (uri,) in file_rows)
        table.rewrite(
            files,
            partial(transform, slices, kind),
            run.tag("removed"),
            expected_counts[kind.name],
        )

    run_concurrently(
        database.spark,
        [
            partial(rewrite, kind)
            for kind in database.kinds
            if kind.name in expected_counts
        ],
    )
    run.reached(ROWS_REMOVED)


def purge_verified(
    database: HotDatabase,
    root: ArchiveRoot,
    as_of: datetime,
    *,
    listener: Listener | None = None,
) -> DataFrame:
    """Delete slices that were archived but never purged, if their hot rows exactly match the archive.

    Returns the purged entries with ``rows_removed``. Each hot table is updated in a single commit, so an
    interrupted run never leaves a slice partially deleted.
    """

    def verify_entries() -> DataFrame:
        entries_df = root.catalog.read().filter(
            f"{IS_LIVE} AND purged_at IS NULL AND restored_at IS NULL"
        )
        reconciled_df = reconcile_hot(
            entries_df, root.store(), database.kinds, _read_hot_snapshot(run, database)
        )
        return reconciled_df.filter("ok").selectExpr(
            *entries_df.columns, "kind", "found_rows AS rows_removed"
        )

    with open_run(
        root,
        "purge",
        {"database": database.folder.location, "as_of": as_utc(as_of)},
        listener,
    ) as run:
        verified_df = run.step("verified", verify_entries)
        _remove_rows(
            run,
            database,
            verified_df,
            lambda slices, kind, df: slices.rows_outside(df, kind),
        )
        root.catalog.update(
            lambda catalog: stamp(catalog, verified_df, "purged_at", as_of),
            run.tag("purged"),
            verified_df,
        )
        return verified_df


def repair_double_restores(
    database: HotDatabase, root: ArchiveRoot, *, listener: Listener | None = None
) -> DataFrame:
    """Deduplicate restored slices that contain multiple full copies of their archive, keeping one copy.

    Duplicates within the archive and hot rows that are not in it are preserved. Returns the repaired entries with
    ``copies``, ``rows_before`` and ``rows_removed``. The archives and the catalog are not changed.
    """

    def find_duplicate_restores() -> DataFrame:
        entries_df = root.catalog.read().filter(
            f"{IS_LIVE} AND restored_at IS NOT NULL AND content_rows > 0"
        )
        archives = open_entries(entries_df, root.store(), database.kinds)
        comparison_df = compare_with_hot(
            entries_df, archives, _read_hot_snapshot(run, database)
        )
        return comparison_df.filter(f"{IS_VALID} AND copies > 1").selectExpr(
            *entries_df.columns,
            "status",
            "kind",
            "copies",
            "found_rows AS rows_before",
            "content_rows * (copies - 1) AS rows_removed",
        )

    def drop_extra_copies(
        slices: EntrySlices, kind: RowKind, df: DataFrame
    ) -> DataFrame:
        row_key = [*TABLE, "payload"]
        hot_df = slices.rows_inside(df, kind).selectExpr(*row_key, "1L AS weight")
        excess_df = archived_rows(
            duplicated_df, root.store(), kind, [*TABLE, "copies"]
        ).selectExpr(*row_key, "1 - copies")
        net_counts_df = (
            hot_df.union(excess_df).groupBy(*row_key).agg(*named(times="sum(weight)"))
        )
        return slices.rows_outside(df, kind).unionByName(
            from_sliced_rows(replicate_rows(net_counts_df, "times", row_key))
        )

    with open_run(
        root, "repair", {"database": database.folder.location}, listener
    ) as run:
        duplicated_df = run.step("doubled", find_duplicate_restores)
        _remove_rows(run, database, duplicated_df, drop_extra_copies)
        return duplicated_df
