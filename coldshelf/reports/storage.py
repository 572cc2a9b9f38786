"""Reports that reconcile the catalog with the store, check that archives are restorable and list reclaimable files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from coldshelf.functions.names import is_safe_relative_path
from coldshelf.functions.sql_text import literal, named
from coldshelf.joins import create_local_df, union_all
from coldshelf.operators.catalog import IS_LIVE
from coldshelf.operators.ordering import with_running_total
from coldshelf.operators.policies import Policies
from coldshelf.operators.verification import check_entries
from coldshelf.schemas import BIGINT, STRING, RowKind, struct
from coldshelf.session import get_task_count
from coldshelf.sources import file_tasks
from coldshelf.sources.dated_layout import with_path_slice
from coldshelf.sources.folders import Folder, path_of
from coldshelf.sources.hot import HotDatabase
from coldshelf.sources.scratch import stage
from coldshelf.sources.store import ArchiveRoot, ArchiveFileStore
from coldshelf.sources.table_family import TableGroup
from coldshelf.sources.tasks import map_rows
from coldshelf.sources.versioned import VersionedTable


def audit_storage(
    catalog: DataFrame, store: ArchiveFileStore, policies: Policies
) -> DataFrame:
    """Return one ``finding`` per path where the catalog and the store are inconsistent, without opening any file."""
    references = catalog.groupBy("file_name").agg(
        *named(
            entry_id="min(id)",
            live=f"bool_or({IS_LIVE})",
            ownerless=f"bool_or({IS_LIVE} AND NOT {policies.known})",
        )
    )
    paths = references.join(store.sizes(), "file_name", "full").withColumnRenamed(
        "file_name", "file_path"
    )
    finding_expr = """CASE WHEN size_bytes IS NULL THEN IF(live, 'missing_file', NULL)
        WHEN NOT live THEN 'leftover_file'
        WHEN entry_id IS NULL THEN IF(content_date IS NULL, 'foreign_file', 'orphan_file')
        WHEN size_bytes = 0 THEN 'empty_file' WHEN ownerless THEN 'no_policy' END"""
    findings = with_path_slice(paths).selectExpr(
        "file_path", f"{finding_expr} AS finding", "entry_id", "size_bytes"
    )
    return findings.filter("finding IS NOT NULL")


def verify_archive_sample(
    catalog: DataFrame,
    store: ArchiveFileStore,
    kinds: Sequence[RowKind],
    sample_one_in: int,
    seed: int,
) -> DataFrame:
    """Verify a random sample of ``1 / sample_one_in`` of each policy's ``live_slices``, rounded up.

    Entries are ranked by a seeded hash of their id, so the sample is independent of both the catalog's
    row order and the files.
    """
    live_entries = catalog.filter(IS_LIVE).selectExpr(
        "id", "data_id", "file_name", "content_rows", f"xxhash64({seed}L, id) AS lot"
    )
    ranked = with_running_total(live_entries, "data_id", ["lot", "id"], "1")
    sampled = (
        ranked.filter(f"before * {sample_one_in} < total")
        .selectExpr(*live_entries.columns, "total AS live_slices")
        .drop("lot")
    )
    return check_entries(stage(sampled, "drill"), store, kinds)


def _get_file_sizes(paths: DataFrame, folder: Folder) -> DataFrame:
    """Return the size and location of each ``file_path`` that exists under ``folder``. Lookups run on the executors."""
    repartitioned = paths.repartition(get_task_count(paths.sparkSession), "file_path")
    file_sizes = map_rows(
        repartitioned,
        partial(file_tasks.measure, folder),
        struct(file_path=STRING, size_bytes=BIGINT),
    )
    return file_sizes.selectExpr(
        "*", f"concat({literal(folder.location + '/')}, file_path) AS location"
    )


def _list_retired_files(table: VersionedTable | TableGroup) -> DataFrame:
    """List retired files, with paths relative to the table's folder or, for external files, their file system root."""
    table_location = table.folder.location
    paths_by_base = {table_location: []}
    for file in table.retired_files():
        base = (
            table_location
            if file.startswith(f"{table_location}/")
            else file.removesuffix(path_of(file))
        )
        paths_by_base.setdefault(base, []).append([file.removeprefix(f"{base}/")])
    dfs_by_base = {
        base: create_local_df(table.spark, rows, struct(file_path=STRING))
        for base, rows in paths_by_base.items()
    }
    return union_all(
        _get_file_sizes(df, Folder(base)) for base, df in dfs_by_base.items()
    )


def reclaimable(root: ArchiveRoot, database: HotDatabase | None = None) -> DataFrame:
    """List the files that the archive or hot database no longer needs, with their ``role`` and ``size_bytes``.

    The library never deletes files from storage. Use this list for external cleanup between runs, for example
    as a bulk-delete manifest of each ``location``. It includes previously cataloged archives that no live entry
    references, bundles where this applies to every day, and the Parquet files of earlier table versions, which contain
    purged rows. A packed archive has no location of its own: the next expiry run retires the Parquet file that
    contains it. Files that were only linked are externally owned and are not listed.
    """
    catalog = root.catalog.read()
    files = root.store().files
    stale_names = (
        catalog.filter(f"NOT {IS_LIVE}")
        .select("file_name")
        .union(root.superseded.read())
    )
    unreferenced_names = stale_names.join(
        catalog.filter(IS_LIVE), "file_name", "left_anti"
    )
    unreferenced_files = files.join(unreferenced_names, "file_name", "left_semi")
    packed_files = unreferenced_files.filter("file_data IS NOT NULL").selectExpr(
        "file_path", "size_bytes", "string(NULL) AS location"
    )
    candidate_paths = (
        unreferenced_files.filter("file_data IS NULL")
        .select("file_path")
        .union(root.unlisted.read())
        .distinct()
    )
    unused_paths = candidate_paths.join(
        files.join(unreferenced_names, "file_name", "left_anti"),
        "file_path",
        "left_anti",
    )
    files_by_role = {
        "archive": packed_files.unionByName(
            _get_file_sizes(
                unused_paths.filter(is_safe_relative_path("file_path")), root.folder
            )
        ),
        "old_store_version": _list_retired_files(root.catalog).union(
            _list_retired_files(root.files)
        ),
    }
    if database is not None:
        tables = *database.tables.values(), database.listing, database.columns
        files_by_role["old_hot_version"] = union_all(map(_list_retired_files, tables))
    return union_all(
        df.selectExpr(f"'{role}' AS role", "*") for role, df in files_by_role.items()
    )
