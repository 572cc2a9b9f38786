"""Detect and recluster hot files that make purges expensive, such as linked files or those from many small loads."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame

from coldshelf.functions.sql_text import identifier, literal, named
from coldshelf.joins import union_all
from coldshelf.schemas import RowKind
from coldshelf.session import run_concurrently
from coldshelf.sources.hot import HotDatabase
from coldshelf.sources.scratch import stage
from coldshelf.sources.versioned import DATA_FILE_COLUMN, VersionedTable

_DAY_KEY = ["schemaname", "content_date"]

# A clustered day shares two files with adjacent days. Allow twice that, so late-arriving rows do not trigger a rewrite.
_MAX_FILES_PER_DAY = 4


def _shares(df: DataFrame, kind: RowKind) -> DataFrame:
    """Count the rows per file, schema and day (``own_rows``) and the remaining rows in that file (``other_rows``)."""
    day = named(content_date=f"CAST({identifier(kind.date_column)} AS date)")
    row_counts = df.groupBy(DATA_FILE_COLUMN, "schemaname", *day).agg(
        *named(own_rows="count(*)")
    )
    return row_counts.selectExpr(
        "*",
        f"sum(own_rows) OVER (PARTITION BY {DATA_FILE_COLUMN}) - own_rows AS other_rows",
    )


def _aggregate_purge_costs(row_counts: DataFrame) -> DataFrame:
    aggregates = named(
        own_rows="sum(own_rows)", files="count(*)", rewritten_rows="sum(other_rows)"
    )
    return (
        row_counts.filter("content_date IS NOT NULL")
        .groupBy(*_DAY_KEY)
        .agg(*aggregates)
    )


def compute_purge_costs(database: HotDatabase) -> DataFrame:
    """Return ``own_rows``, ``files`` and the ``rewritten_rows`` a purge would cost, per hot table, schema and day."""
    return union_all(
        _aggregate_purge_costs(_shares(table.read_with_files(), kind)).selectExpr(
            f"{literal(kind.name)} AS kind", "*"
        )
        for kind, table in database.tables.items()
    )


def recluster(database: HotDatabase) -> dict[str, int]:
    """Range-partition only the files of poorly clustered days. Return the number of files rewritten per hot table.

    The data is unchanged, and loads and purges can run concurrently. Spark catalog tables keep their own partitioning.
    """

    def recluster_table(kind: RowKind, table: VersionedTable) -> int:
        row_counts = stage(_shares(table.read_with_files(), kind), "shares")
        fragmented_days = _aggregate_purge_costs(row_counts).filter(
            f"rewritten_rows > {_MAX_FILES_PER_DAY * table.clustering.file_rows}"
        )
        files = [
            uri
            for (uri,) in row_counts.join(fragmented_days, _DAY_KEY, "left_semi")
            .select(DATA_FILE_COLUMN)
            .distinct()
            .collect()
        ]
        table.rewrite(
            dict.fromkeys(files),
            lambda df: df,
            f"clustered-{uuid.uuid4().hex}",
            expect_removed=0,
        )
        return len(files)

    tables = {
        kind: table
        for kind, table in database.tables.items()
        if isinstance(table, VersionedTable)
    }
    file_counts = run_concurrently(
        database.spark, [partial(recluster_table, *pair) for pair in tables.items()]
    )
    return {kind.name: count for kind, count in zip(tables, file_counts)}
