"""Reports that query hot and archived rows together without restoring any data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from coldshelf.functions.digests import row_digest
from coldshelf.functions.sql_text import identifier, literal, named
from coldshelf.operators.catalog import IS_LIVE, SHOULD_BE_HOT, held_through
from coldshelf.operators.policies import Policies
from coldshelf.operators.slices import EntrySlices
from coldshelf.operators.verification import (
    IS_VALID,
    compare_with_hot,
    open_entries,
    read_entries,
)
from coldshelf.schemas import SLICE, RowKind
from coldshelf.sources.hot import HotRows
from coldshelf.sources.store import ArchiveFileStore


def union_hot_and_archived(
    hot: DataFrame,
    kind: RowKind,
    catalog: DataFrame,
    store: ArchiveFileStore,
    columns: Sequence[str],
) -> DataFrame:
    """Return the given payload columns of all hot and archived rows, with ``hot_rows`` and ``archived_rows`` weights.

    Archived rows are deduplicated against hot rows: a row in both, for example after a restore that was never
    recorded in the catalog, counts as hot only. Hot rows outside archived slices are not shuffled.
    """
    entries = catalog.filter(f"{IS_LIVE} AND NOT {SHOULD_BE_HOT}")
    dedup_keys = [
        "id",
        f"{row_digest('payload', kind)} AS digest",
        f"{row_digest('payload', kind, 1)} AS second_digest",
    ]
    projection_expr = f"struct({', '.join(f'payload.{identifier(name)}' for name in columns)}) AS wanted"
    archived = read_entries(entries, store, kind, keep=["id"]).rows
    archived_only = (
        archived.selectExpr(*dedup_keys, projection_expr, "1 AS weight")
        .union(
            EntrySlices(entries)
            .rows_inside(hot, kind)
            .selectExpr(*dedup_keys, projection_expr, "-1")
        )
        .groupBy("id", "digest", "second_digest", "wanted")
        .agg(*named(archived_rows="sum(weight)"))
        .filter("archived_rows > 0")
    )
    all_hot = hot.selectExpr(
        *map(identifier, columns), "1L AS hot_rows", "0L AS archived_rows"
    )
    return all_hot.union(archived_only.selectExpr("wanted.*", "0L", "archived_rows"))


def diff_restored_slices(
    catalog: DataFrame,
    store: ArchiveFileStore,
    hot: HotRows,
    policies: Policies,
    today: date,
) -> DataFrame:
    """Compare each restored slice with its archive and report when its hold ends.

    An updated row counts as one added and one removed. When the hold ends, the hot rows replace the archive.
    """
    restored = catalog.filter(f"{IS_LIVE} AND restored_at IS NOT NULL")
    comparison = compare_with_hot(
        restored, open_entries(restored, store, list(hot)), hot
    ).filter(IS_VALID)
    return comparison.selectExpr(
        *SLICE,
        "same_rows",
        "found_rows - same_rows AS added_rows",
        "read_rows - same_rows AS removed_rows",
        f"{held_through(policies)} AS held_through",
        f"({held_through(policies)} >= {literal(today)}) IS TRUE AS held",
    )
