"""Catalog-only jobs: record changes reported by workers, register an export tree, and rebuild from files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from coldshelf.functions.digests import fingerprint
from coldshelf.functions.sql_text import named
from coldshelf.jobs.journal import open_run
from coldshelf.operators.catalog import NEW_ENTRY_ID
from coldshelf.operators.changes import (
    apply_changes,
    get_rejected_changes,
    summarize_changes,
)
from coldshelf.operators.policies import Policies, explode_by_policy
from coldshelf.operators.templates import FULL_NAME, ORDERED_NAMES
from coldshelf.schemas import SLICE, TABLE, RowKind
from coldshelf.sources.archive_reader import check_files
from coldshelf.sources.dated_layout import filter_dated_files, list_tree
from coldshelf.sources.store import ArchiveRoot


def record_changes(root: ArchiveRoot, changes: DataFrame) -> DataFrame:
    """Apply changes to the catalog in a single commit. Rejected changes are quarantined and returned.

    If interrupted, call it again with the same changes; other changes are refused until then.
    """
    (checksum,) = changes.selectExpr(
        fingerprint("xxhash64(to_json(struct(*)))")
    ).first()
    with open_run(root, "changes", {"fingerprint": checksum}) as run:
        rejected = run.step("quarantine", lambda: get_rejected_changes(changes))
        summary = summarize_changes(changes)
        root.catalog.update(
            lambda catalog: apply_changes(catalog, summary),
            run.tag("changed"),
            months_of=changes,
        )
        return rejected


def register_export_tree(root: ArchiveRoot, entries: DataFrame | None = None) -> None:
    """Initialize an archive from the export tree in the root's folder, without moving any files.

    ``entries`` is the tree's existing catalog, if any; otherwise use ``rebuild_catalog``. It may contain quoted
    table names and absolute paths. If it has no ``purged_at`` column, rows are assumed to have been purged on export.
    """
    with open_run(root, "adopt", {}):
        root.files.append(
            filter_dated_files(list_tree(root.spark, root.folder)).files, "adopted"
        )
        if entries is not None:
            normalized_columns = {
                "tblname": expr("""replace(tblname, '"', '')"""),
                "file_name": expr("substring_index(file_name, '/', -3)"),
                "purged_at": col(
                    "purged_at" if "purged_at" in entries.columns else "archived_at"
                ),
            }
            root.catalog.append(entries.withColumns(normalized_columns), "adopted")


def _templates_by_header(column_metadata: DataFrame) -> DataFrame:
    """Return the first template, by name, for each schema and ordered list of column names."""
    return (
        column_metadata.filter("startswith(table_name, '_')")
        .groupBy("table_schema", "table_name")
        .agg(*named(header=ORDERED_NAMES))
        .groupBy(*named(schemaname="table_schema"), "header")
        .agg(*named(restore_template=f"min({FULL_NAME})"))
    )


def rebuild_catalog(
    root: ArchiveRoot,
    kinds: Sequence[RowKind],
    policies: Policies,
    column_metadata: DataFrame,
) -> DataFrame:
    """Create a catalog entry for each readable file in the dated layout whose slice has none.

    The entry uses the first archiving policy that matches the table name, and the template whose columns
    match the file header. Whether the rows were purged is unknown, so they are assumed to have been purged when
    the file was written. This is safe because restore and archive runs both check the hot table for them.

    Returns the files that need manual review, with a ``problem``: either a read error or ``no_policy``.
    """

    def infer_file_metadata() -> DataFrame:
        checked_files = run.step(
            "checked",
            lambda: check_files(
                filter_dated_files(root.store()),
                kinds,
                ["file_name", "modified_at", *SLICE],
            ),
        )
        predicates = {
            policy: policies.matches(policy)
            for policy in policies
            if policy.keeps_archive
        }
        table_policies = (
            explode_by_policy(checked_files.select(*TABLE), predicates)
            .groupBy(*TABLE)
            .agg(*named(data_id="min(data_id)"))
        )
        files_with_policy = checked_files.join(
            policies.attach(table_policies, blsingle_tbl_arch="whole_table"),
            TABLE,
            "left",
        )
        return files_with_policy.join(
            _templates_by_header(column_metadata), ["schemaname", "header"], "left"
        )

    with open_run(root, "rebuild", {"policies": policies.to_json()}) as run:
        files = run.step("described", infer_file_metadata)
        uncataloged_files = files.filter("problem IS NULL").join(
            root.catalog.read(), SLICE, "left_anti"
        )
        entries = uncataloged_files.select(
            "*",
            *named(
                id=NEW_ENTRY_ID,
                content_rows="read_rows",
                archived_at="modified_at",
                purged_at="modified_at",
            ),
        )
        root.catalog.append(entries, run.tag("rebuilt"))
        flagged_files = files.filter("problem IS NOT NULL OR data_id IS NULL")
        return flagged_files.selectExpr(
            "file_name", "coalesce(problem, 'no_policy') AS problem"
        )
