"""Streaming jobs that archive hot rows on arrival and detect late-arriving rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coldshelf.functions.sql_text import identifier, named
from coldshelf.jobs.append import NO_POLICY, append_slices
from coldshelf.jobs.journal import Run, open_run
from coldshelf.joins import broadcast_if_small
from coldshelf.operators.catalog import IS_LIVE
from coldshelf.operators.slices import to_sliced_rows
from coldshelf.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    SLICE,
    STRING,
    TIMESTAMP,
    RowKind,
    struct,
)
from coldshelf.sources.scratch import held
from coldshelf.sources.store import ArchiveRoot
from coldshelf.sources.versioned import VersionedTable
from coldshelf.streaming.batches import Checkpoint

LATE_SLICES_SCHEMA = struct(
    schemaname=STRING,
    tblname=STRING,
    content_date=DATE,
    late_rows=BIGINT,
    first_loaded_at=TIMESTAMP,
    last_loaded_at=TIMESTAMP,
    archive_live=BOOLEAN,
)


def get_undated_rows_table(root: ArchiveRoot, kind: RowKind) -> VersionedTable:
    """Return the quarantine table for incoming rows with a null date."""
    return VersionedTable(
        root.spark, root.folder / "_quarantine" / kind.name, kind.schema
    )


def archive_stream(
    rows: DataFrame,
    checkpoint: Checkpoint,
    root: ArchiveRoot,
    kind: RowKind,
    clock: Callable[[], datetime],
    data_id: int = NO_POLICY,
) -> StreamingQuery:
    """Archive each incoming row to its slice and update the catalog. Nothing is purged.

    There is no watermark, so a row that is months late is still added to its slice. ``clock`` supplies ``archived_at``.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if root.catalog.has(tag) and Run.latest(root).finished:
            return
        with open_run(root, "archive-batch", {"batch": tag}) as run:
            get_undated_rows_table(root, kind).append(
                batch_df.filter(f"{identifier(kind.date_column)} IS NULL"), tag
            )
            append_slices(
                run,
                to_sliced_rows(batch_df, kind).filter("content_date IS NOT NULL"),
                kind,
                clock(),
                data_id,
                tag,
            )

    return checkpoint.for_each_batch(rows, process_batch)


def watch_late_rows(
    rows: DataFrame,
    checkpoint: Checkpoint,
    catalog: DataFrame,
    kind: RowKind,
    arrival: str,
    table: VersionedTable,
) -> StreamingQuery:
    """Maintain a ``LATE_SLICES_SCHEMA`` table of slices with rows whose ``arrival`` is later than ``archived_at``."""
    entries = catalog.selectExpr(*SLICE, "archived_at", f"{IS_LIVE} AS archive_live")
    merge_aggs = named(
        late_rows="sum(late_rows)",
        first_loaded_at="min(first_loaded_at)",
        last_loaded_at="max(last_loaded_at)",
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if table.has(tag):
            return
        arrivals = to_sliced_rows(batch_df, kind).selectExpr(
            *SLICE, f"payload.{identifier(arrival)} AS loaded_at"
        )
        # Shuffle only the catalog entries this batch needs. Within a batch, Spark splits skewed slices in the join.
        batch_entries = entries.join(
            broadcast_if_small(arrivals.select(*SLICE).distinct()), SLICE, "left_semi"
        )
        late_rows = arrivals.join(batch_entries, SLICE).filter(
            "loaded_at > archived_at"
        )
        batch_aggs = named(
            late_rows="count(*)",
            first_loaded_at="min(loaded_at)",
            last_loaded_at="max(loaded_at)",
        )
        keys = [*SLICE, "archive_live"]
        with held(late_rows.groupBy(*keys).agg(*batch_aggs)) as updates:
            table.update(
                lambda existing: existing.unionByName(updates)
                .groupBy(*keys)
                .agg(*merge_aggs),
                tag,
                updates,
            )

    return checkpoint.for_each_batch(rows, process_batch)
