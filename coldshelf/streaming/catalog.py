"""Streaming job that updates the catalog from workers' change reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coldshelf.jobs.journal import open_run
from coldshelf.operators.changes import (
    apply_changes,
    merge_summaries,
    get_rejected_changes,
    summarize_changes,
)
from coldshelf.schemas import CATALOG_CHANGES, SLICE, STRING, struct
from coldshelf.sources.store import ArchiveRoot
from coldshelf.sources.versioned import VersionedTable
from coldshelf.streaming.batches import Checkpoint


def get_rejected_reports_table(root: ArchiveRoot) -> VersionedTable:
    """Return the quarantine table for reports that could not be applied, with the reason in ``rejection``."""
    schema = StructType([*CATALOG_CHANGES, *struct(rejection=STRING)])
    return VersionedTable(
        root.spark, root.folder / "_quarantine" / "catalog_changes", schema
    )


def follow_changes(
    changes: DataFrame, checkpoint: Checkpoint, root: ArchiveRoot
) -> StreamingQuery:
    """Apply change reports as they arrive, with no watermark. Each batch rewrites only the affected catalog months.

    Reports can arrive out of order, so the stream stores the reports that determine each slice's state and
    reapplies them whenever a batch affects that slice. Entries inserted by the stream itself are rebuilt from
    scratch, since even their earliest report may have changed.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        def summarize_batch() -> DataFrame:
            summary = summarize_changes(batch_df)
            is_new_expr = "id IS NULL AND first_archived IS NOT NULL AS is_new"
            return summary.join(root.catalog.read(), SLICE, "left").selectExpr(
                *summary.columns, is_new_expr
            )

        def reapply_changes(catalog: DataFrame) -> DataFrame:
            affected_slices = state_table.read().join(updates, SLICE, "left_semi")
            return apply_changes(
                catalog.join(affected_slices.filter("is_new"), SLICE, "left_anti"),
                affected_slices,
            )

        with open_run(root, "change-batch", {"batch": tag}) as run:
            get_rejected_reports_table(root).append(get_rejected_changes(batch_df), tag)
            updates = run.step("summary", summarize_batch)
            state_table = VersionedTable(
                root.spark,
                checkpoint.folder / "deciding",
                updates.schema,
                "content_date",
            )
            state_table.update(
                lambda df: merge_summaries(df.union(updates), is_new="bool_or(is_new)"),
                tag,
                updates,
            )
            root.catalog.update(reapply_changes, tag, months_of=updates)

    return checkpoint.for_each_batch(changes, process_batch)
