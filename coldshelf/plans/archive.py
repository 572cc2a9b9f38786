"""Plan the action an archive run takes for each due slice."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from coldshelf.functions.dates import as_utc
from coldshelf.functions.sql_text import literal, named
from coldshelf.joins import broadcast_if_small
from coldshelf.operators.aging import DueRows
from coldshelf.operators.catalog import with_catalog_entry
from coldshelf.operators.policies import Policies
from coldshelf.operators.verification import compare_entries, open_entries
from coldshelf.schemas import READ_AS, SLICE, RowKind
from coldshelf.sources.archive_writer import slice_folder_expr
from coldshelf.sources.scratch import stage
from coldshelf.sources.store import ArchiveFileStore

WRITING_ACTIONS = ("new", "replace", "merge")
WRITES_ARCHIVE = f"action IN {WRITING_ACTIONS}"


def plan_archive(
    due_slices: DataFrame,
    tables: Sequence[DueRows],
    catalog: DataFrame,
    store: ArchiveFileStore,
    policies: Policies,
    today: date,
    file_kinds: Sequence[RowKind] | None = None,
) -> DataFrame:
    """Add an ``action`` to each due slice, along with metadata from its active catalog entry.

    - ``purge``: its policy does not retain archives.
    - ``held``: it was restored recently and stays hot for now.
    - ``new``: it has no active entry.
    - ``replace``: it was restored, so edits to the hot rows take precedence; or the hot rows contain the whole archive.
    - ``merge``: it was already purged, so the hot rows are late-arriving and are merged with the archived rows.
    - ``conflict``: its archive is invalid, or has rows that left the hot table without a purge. Needs manual review.

    Archives are read only for slices whose action cannot be determined from the catalog alone.
    """
    catalog_action_expr = f"""CASE WHEN NOT {policies.setting("keeps_archive")} THEN 'purge' WHEN held THEN 'held'
        WHEN entry IS NULL OR entry.deleted_at IS NOT NULL THEN 'new'
        WHEN entry.restored_at IS NOT NULL THEN 'replace' END"""
    draft_plan = with_catalog_entry(due_slices, catalog, policies, today).selectExpr(
        *due_slices.columns,
        f"{catalog_action_expr} AS action",
        "entry.file_name AS old_file_name",
        "IF(entry.deleted_at IS NULL, entry.content_rows, NULL) AS catalog_rows",
        "entry.id",
        "entry.purged_at",
    )
    staged_plan = stage(draft_plan, "draft-plan")
    base_columns = [*due_slices.columns, "old_file_name", "catalog_rows"]

    unresolved = staged_plan.filter("action IS NULL")
    aggregates = named(
        slices="count(*)", first="min(content_date)", last="max(content_date)"
    )
    groups = unresolved.groupBy("kind", "data_id").agg(*aggregates).collect()
    if not groups:
        return staged_plan.selectExpr(
            *base_columns,
            "action",
            "CAST(NULL AS decimal(38,0)) AS old_fingerprint",
            "0L AS echo_rows",
        )
    keys = broadcast_if_small(
        unresolved.selectExpr(*SLICE, "data_id", "id"),
        sum(group.slices for group in groups),
    )
    due_rows = {
        table.kind: table.between(date_ranges).within(keys)
        for table in tables
        if (
            date_ranges := {
                group.data_id: (group.first, group.last)
                for group in groups
                if group.kind == table.kind.name
            }
        )
    }
    entries = unresolved.selectExpr(
        *SLICE,
        "id",
        "old_file_name AS file_name",
        "catalog_rows AS content_rows",
        f"kind AS {READ_AS}",
    )
    archives = open_entries(
        entries, store, file_kinds or [table.kind for table in tables]
    )
    comparison = compare_entries(entries, archives, due_rows).selectExpr(
        *SLICE,
        "status",
        "same_rows = read_rows AS included",
        "IF(echo_rows > 0, purged_fingerprint, fingerprint) AS old_fingerprint",
        "echo_rows",
    )
    content_action_expr = """CASE WHEN status <> 'ok' THEN 'conflict' WHEN included THEN 'replace'
        WHEN purged_at IS NOT NULL THEN 'merge' ELSE 'conflict' END"""
    joined = staged_plan.join(comparison, SLICE, "left")
    return joined.selectExpr(
        *base_columns,
        f"coalesce(action, {content_action_expr}) AS action",
        "old_fingerprint",
        "echo_rows",
    )


def with_manifest(
    slices: DataFrame, policies: Policies, as_of: datetime, parent_path_expr: str
) -> DataFrame:
    """Add catalog entry metadata to due slices, with archive paths under ``parent_path_expr``."""
    return policies.attach(
        slices, blsingle_tbl_arch="whole_table", date_column="date_clmn"
    ).selectExpr(
        "*",
        f"nullif({policies.setting('restore_template')}, '') AS restore_template",
        f"{slice_folder_expr(parent_path_expr)} AS file_name",
        f"{literal(as_utc(as_of))} AS archived_at",
    )
