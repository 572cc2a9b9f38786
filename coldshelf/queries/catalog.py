"""Archive catalog queries, and updates applied to working copies of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldshelf.jobs.catalog import rebuild_catalog, record_changes
from coldshelf.operators import catalog
from coldshelf.operators.changes import summarize_changes
from coldshelf.queries.billing import (
    AS_OF,
    EXPORTED_KINDS,
    RESTORE_THROUGH,
    BillingDataset,
)
from coldshelf.schemas import SLICE, TABLE

_BASE_ENTRY_COLUMNS = [
    *SLICE,
    "data_id",
    "blsingle_tbl_arch",
    "file_name",
    "content_rows",
    "archived_at",
]

ENTRY_COLUMNS = [
    *_BASE_ENTRY_COLUMNS,
    "restored_at",
    "deleted_at",
    "restore_template",
    "purged_at",
]


def _apply_changes_of_kind(billing: BillingDataset, change_kind: str) -> DataFrame:
    """Return a copy of the catalog with all changes of one kind applied and matching entries flagged ``stamped``."""
    root = billing.root_copy()
    changes = billing.table("catalog_changes").filter(f"change_kind = '{change_kind}'")
    record_changes(root, changes)
    changed_slices = summarize_changes(changes).selectExpr(*SLICE, "true AS stamped")
    return (
        root.catalog.read()
        .join(changed_slices, SLICE, "left")
        .fillna(False, ["stamped"])
    )


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the change records for newly archived slices into the catalog. Return the full catalog."""
    return _apply_changes_of_kind(BillingDataset(spark, folder), "archived").selectExpr(
        *ENTRY_COLUMNS
    )


def catalog_mark_restored(spark: SparkSession, folder: str) -> DataFrame:
    """Set ``restored_at`` on slices reported as restored. Return each entry with the end of its hold period."""
    billing = BillingDataset(spark, folder)
    held_through_expr = f"{catalog.held_through(billing.policies)} AS held_through"
    return _apply_changes_of_kind(billing, "restored").selectExpr(
        "id", *SLICE, "stamped", "restored_at", held_through_expr
    )


def catalog_mark_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Soft-delete the entries of archives reported as deleted. Return all entries, including tombstones."""
    entries = _apply_changes_of_kind(BillingDataset(spark, folder), "deleted")
    return entries.select("id", *SLICE, "content_rows", "stamped", "deleted_at")


def catalog_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the catalog from scratch using the archive files. Return the rebuilt entries."""
    billing = BillingDataset(spark, folder)
    root = billing.empty_root()
    root.files.link(billing.location("archive_files"), "given")
    rebuild_catalog(root, EXPORTED_KINDS, billing.policies, billing.columns)
    return root.catalog.read().select(*_BASE_ENTRY_COLUMNS, "restore_template")


def restore_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries needed to restore data through September 2023, with each policy's current template."""
    billing = BillingDataset(spark, folder)
    return catalog.select_entries_to_restore(
        billing.catalog, billing.policies, RESTORE_THROUGH
    ).selectExpr(
        "id",
        "data_id",
        "file_name",
        *TABLE,
        "blsingle_tbl_arch",
        "content_date",
        "content_rows",
        "restore_template",
        "current_template",
    )


def expired_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live archives that are past their policy's retention period."""
    billing = BillingDataset(spark, folder)
    expired = catalog.get_expired_entries(billing.catalog, billing.policies, AS_OF)
    return expired.selectExpr(
        "id", "data_id", *SLICE, "file_name", "content_rows", "expires_at"
    )


def catalog_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List all archived slices in each policy's schema."""
    billing = BillingDataset(spark, folder)
    return catalog.match_entries_by_policy_schema(
        billing.catalog, billing.policies
    ).selectExpr(
        "policy_id",
        "id",
        "data_id",
        *TABLE,
        "blsingle_tbl_arch",
        "content_date",
        "content_rows",
        "archived_at",
        "restored_at",
        "deleted_at",
    )
