"""Query catalog entries and compute catalog updates."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coldshelf.functions.dates import as_utc
from coldshelf.functions.sql_text import literal, struct_of
from coldshelf.operators.policies import Policies, explode_by_policy
from coldshelf.schemas import CATALOG, SLICE

IS_LIVE = "deleted_at IS NULL"
"""Matches entries whose archive has not expired."""

SHOULD_BE_HOT = "(purged_at IS NULL OR restored_at IS NOT NULL)"
"""Matches entries whose rows were never purged from their source table, or have been restored."""

NEW_ENTRY_ID = "shiftrightunsigned(xxhash64(schemaname, tblname, content_date), 2) | shiftleft(1L, 62)"
"""Surrogate key for a slice's first entry. It is hash-based, needs no sequence, and lies above sequential ids."""

_PRESERVED_ON_UPDATE = ["id", "data_id", "blsingle_tbl_arch"]


def upsert(catalog: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the catalog with one new archive upserted per slice of ``manifest``.

    An existing slice keeps its id, policy and whole-table flag. All other columns describe the new archive, so
    manifest values overwrite them, including nulls, and columns it lacks, such as status timestamps, are cleared.
    """
    update_columns = [
        name
        for name in CATALOG.names
        if name in manifest.columns and name not in [*SLICE, "id"]
    ]
    merged = catalog.join(
        manifest.selectExpr(*SLICE, f"{struct_of(update_columns)} AS new"),
        SLICE,
        "full",
    )

    def build_merge_expr(name: str) -> str:
        if name in SLICE:
            return name
        if name in _PRESERVED_ON_UPDATE:
            return f"IF(id IS NULL, {NEW_ENTRY_ID if name == 'id' else f'new.{name}'}, {name})"
        return f"IF(new IS NULL, {name}, {f'new.{name}' if name in update_columns else 'NULL'})"

    return merged.selectExpr(
        *(f"{build_merge_expr(name)} AS {name}" for name in CATALOG.names)
    )


def set_column(
    catalog: DataFrame, slices: DataFrame, column: str, value: str
) -> DataFrame:
    """Set ``column`` on the entries matching ``slices``. ``value`` is a SQL expression evaluated on ``slices``."""
    updates = slices.selectExpr(*SLICE, f"{value} AS _value")
    updated = catalog.join(updates, SLICE, "left").withColumn(
        column, expr(f"coalesce(_value, {column})")
    )
    return updated.selectExpr(*catalog.columns)


def stamp(
    catalog: DataFrame, slices: DataFrame, column: str, at: datetime
) -> DataFrame:
    """Set ``restored_at``, ``deleted_at`` or ``purged_at`` on the entries matching ``slices``."""
    return set_column(catalog, slices, column, literal(as_utc(at)))


def held_through(policies: Policies, prefix: str = "") -> str:
    """Build an expression for the last day a restored slice is held from re-archiving. ``prefix`` qualifies columns."""
    return f"date_add(CAST({prefix}restored_at AS date), {policies.setting('keep_restore_days', prefix + 'data_id')})"


def with_catalog_entry(
    due_slices: DataFrame, catalog: DataFrame, policies: Policies, today: date
) -> DataFrame:
    """Add each due slice's catalog ``entry``, live or not, and a ``held`` flag.

    Holds do not apply to policies that keep no archive.
    """
    entry_columns = [
        "id",
        "data_id",
        "file_name",
        "content_rows",
        "restored_at",
        "deleted_at",
        "purged_at",
    ]
    is_held = f"({policies.setting('keeps_archive')} AND {held_through(policies, 'entry.')} >= {literal(today)}) IS TRUE"
    entries = catalog.selectExpr(*SLICE, f"{struct_of(entry_columns)} AS entry")
    return due_slices.join(entries, SLICE, "left").selectExpr("*", f"{is_held} AS held")


def select_entries_to_restore(
    catalog: DataFrame,
    policies: Policies,
    end_date: date | None = None,
    policy_id: int | None = None,
    entity: str | None = None,
) -> DataFrame:
    """Return the live entries of existing policies through ``end_date``, with their policy's ``current_template``."""
    entries = catalog.filter(f"{IS_LIVE} AND {policies.known}")
    if end_date is not None:
        entries = entries.filter(f"content_date <= {literal(end_date)}")
    if policy_id is not None:
        entries = entries.filter(f"data_id = {literal(policy_id)}")
    if entity is not None:
        entries = entries.filter(
            f"IF(blsingle_tbl_arch, 'table', 'record') = {literal(entity)}"
        )
    return policies.attach(entries, current_template="restore_template")


def get_expiring_entries(catalog: DataFrame, policies: Policies) -> DataFrame:
    """Return the live entries whose owning policy has a finite retention period, with their ``expiry_date``."""
    expiring = policies.attach(catalog.filter(IS_LIVE), "keep_arch_days").filter(
        "keep_arch_days > 0"
    )
    retention_days = (
        f"least(keep_arch_days, datediff({literal(date.max)}, content_date))"
    )
    return expiring.selectExpr(
        *catalog.columns, f"date_add(content_date, {retention_days}) AS expiry_date"
    )


def get_expired_entries(
    catalog: DataFrame, policies: Policies, as_of: datetime
) -> DataFrame:
    """Return the live entries whose ``expires_at`` is strictly before ``as_of``."""
    expiring = get_expiring_entries(catalog, policies).selectExpr(
        "*", "CAST(expiry_date AS timestamp) AS expires_at"
    )
    return expiring.filter(f"expires_at < {literal(as_utc(as_of))}").drop("expiry_date")


def match_entries_by_policy_schema(catalog: DataFrame, policies: Policies) -> DataFrame:
    """Return each entry once per policy with the same schema, adding ``policy_id``."""
    return explode_by_policy(catalog, dict.fromkeys(policies, "true"), "policy_id")


def list_entries(
    catalog: DataFrame, policies: Policies, policy_id: int | None = None
) -> DataFrame:
    """Return the whole catalog, or only the entries in the given policy's schema."""
    if policy_id is None:
        return catalog
    matched = match_entries_by_policy_schema(catalog, policies)
    return matched.filter(f"policy_id = {literal(policy_id)}").selectExpr(
        *catalog.columns
    )
