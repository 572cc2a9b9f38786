"""The dated layout of existing export trees: one file per slice at ``<schema>/<YYYYMMDD>/<table>.backup.gz``."""

from __future__ import annotations

import gzip

from pyspark.sql import DataFrame, SparkSession

from coldshelf.functions import archive_text
from coldshelf.functions.names import DATED_PATH_EXPR, parse_dated_path
from coldshelf.functions.sql_text import literal, named
from coldshelf.schemas import FILES, SLICE, RowKind
from coldshelf.sources import file_tasks
from coldshelf.sources.archive_writer import (
    WriteWorkload,
    bundle_files,
    list_child_entries,
    repartition_slices,
)
from coldshelf.sources.folders import Folder
from coldshelf.sources.scratch import stage
from coldshelf.sources.store import ArchiveFileStore

_LAYOUT_DEPTH = 3


def with_path_slice(files_df: DataFrame) -> DataFrame:
    """Add slice columns parsed from ``file_path``. ``content_date`` is null if the path does not match the dated layout."""
    return files_df.selectExpr("*", *parse_dated_path("file_path"))


def filter_dated_files(store: ArchiveFileStore) -> ArchiveFileStore:
    """Return the files whose paths match the dated layout, with their slice columns. File contents are not read."""
    return store.narrowed(
        with_path_slice(store.files).filter("content_date IS NOT NULL")
    )


def list_tree(spark: SparkSession, location: str | Folder) -> ArchiveFileStore:
    """List the files in a filesystem directory tree, down to the depth of the dated layout.

    Each level is listed on executors, so a tree of millions of files never passes through a single process.
    """
    folder = Folder.at(spark, location)
    entries_df = spark.sql("SELECT '' AS file_path, true AS is_folder")
    for _ in range(_LAYOUT_DEPTH):
        entries_df = list_child_entries(entries_df, folder)
    return ArchiveFileStore(
        stage(entries_df.filter("NOT is_folder").drop("is_folder"), "tree"), folder
    )


def _csv_line_expr(text_exprs: list[str]) -> str:
    fields = ", ".join(map(archive_text.to_field, text_exprs))
    return f"concat(concat_ws('{archive_text.SEPARATOR}', {fields}), '\\n')"


def write_tree(
    rows_df: DataFrame, kind: RowKind, location: str | Folder
) -> ArchiveFileStore:
    """Write rows with slice keys to an empty folder in the dated layout, and return the written files.

    Rows with a null date, or a name that is not a valid path segment, are skipped. A gzip file can contain multiple
    members, so a large slice is compressed in parallel and a single task only concatenates the members.
    """
    spark = rows_df.sparkSession
    target = Folder.at(spark, location)
    if target.children():
        raise FileExistsError(f"{target.location} is not empty")
    header = spark.sql(
        f"SELECT {_csv_line_expr([literal(name) for name in kind.payload.names])}"
    ).first()[0]
    valid_df = rows_df.filter(
        """content_date IS NOT NULL AND schemaname NOT IN ('', '.', '..') AND tblname <> ''
        AND NOT contains(schemaname, '/') AND NOT contains(tblname, '/')"""
    )
    slices_df = stage(
        valid_df.groupBy(*SLICE).agg(*named(due_rows="count(*)")), "slices"
    )
    gzip_members_df = (
        repartition_slices(
            slices_df,
            WriteWorkload.of(valid_df, slices_df),
            kind,
            target_path=DATED_PATH_EXPR,
        )
        .select(
            "target_path",
            *named(
                line=_csv_line_expr([f"text_{n}" for n in range(len(kind.payload))])
            ),
        )
        .sortWithinPartitions("target_path")
        .mapInArrow(file_tasks.deflate, "target_path string, file_data binary")
    )
    member_files_df = gzip_members_df.selectExpr(
        "*", *(f"NULL AS {name}" for name in FILES.names if name != "file_data")
    )
    written_df = bundle_files(
        member_files_df, None, target, preamble=gzip.compress(header.encode(), mtime=0)
    )
    file_aggs = named(
        size_bytes="max(file_offset + size_bytes)", modified_at="max(modified_at)"
    )
    return ArchiveFileStore(
        stage(written_df.groupBy("file_path").agg(*file_aggs).to(FILES), "exported"),
        target,
    )
