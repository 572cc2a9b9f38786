"""Streaming job that verifies archive files as they land in the store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coldshelf.functions.sql_text import named
from coldshelf.operators.catalog import IS_LIVE
from coldshelf.schemas import BIGINT, STRING, RowKind, struct
from coldshelf.sources.archive_reader import check_files
from coldshelf.sources.dated_layout import filter_dated_files, with_path_slice
from coldshelf.sources.folders import Folder
from coldshelf.sources.store import ArchiveFileStore
from coldshelf.sources.versioned import VersionedTable
from coldshelf.streaming.batches import Checkpoint

VERDICTS_SCHEMA = struct(
    file_path=STRING,
    verdict=STRING,
    read_rows=BIGINT,
    text_bytes=BIGINT,
    problem=STRING,
)


def verify_archive_files(
    store: ArchiveFileStore, catalog: DataFrame, kinds: Sequence[RowKind]
) -> DataFrame:
    """Classify each file as ``not_archive``, ``unreadable``, ``uncatalogued``, ``count_mismatch`` or ``ok``."""
    entries_by_file = catalog.filter(IS_LIVE).groupBy(*named(file_path="file_name"))
    verdict_expr = """CASE WHEN problem IS NOT NULL THEN 'unreadable' WHEN fewest IS NULL THEN 'uncatalogued'
        WHEN fewest <> read_rows OR most <> read_rows THEN 'count_mismatch' ELSE 'ok' END"""
    archives = (
        check_files(filter_dated_files(store), kinds, ["file_path"])
        .join(
            entries_by_file.agg(
                *named(fewest="min(content_rows)", most="max(content_rows)")
            ),
            "file_path",
            "left",
        )
        .selectExpr("*", f"{verdict_expr} AS verdict")
    )
    other_files = (
        with_path_slice(store.files)
        .filter("content_date IS NULL")
        .selectExpr("*", "'not_archive' AS verdict")
    )
    return archives.to(VERDICTS_SCHEMA).union(other_files.to(VERDICTS_SCHEMA))


def verify_arrivals(
    files: DataFrame,
    checkpoint: Checkpoint,
    catalog: DataFrame,
    kinds: Sequence[RowKind],
    table: VersionedTable,
    folder: Folder | None = None,
) -> StreamingQuery:
    """Append one ``VERDICTS_SCHEMA`` row per incoming ``schemas.FILES`` row. Standalone files are under ``folder``."""
    return checkpoint.for_each_batch(
        files,
        lambda batch_df, tag: table.append(
            verify_archive_files(ArchiveFileStore(batch_df, folder), catalog, kinds),
            tag,
        ),
    )
