"""Convert archives to typed Parquet tables for analysis, without restoring them."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame

from coldshelf.functions.sql_text import identifier, literal, named
from coldshelf.joins import broadcast_if_small
from coldshelf.operators.catalog import select_entries_to_restore
from coldshelf.operators.policies import Policies
from coldshelf.operators.templates import (
    ORDERED_COLUMNS,
    get_current_templates,
    nullify_unshared_columns,
    with_shared_columns,
)
from coldshelf.operators.verification import read_entries
from coldshelf.schemas import SLICE, TABLE, RowKind
from coldshelf.session import run_concurrently
from coldshelf.sources.archive_reader import ParsedFiles
from coldshelf.sources.dated_layout import filter_dated_files
from coldshelf.sources.folders import Folder
from coldshelf.sources.scratch import stage, store_at
from coldshelf.sources.store import ArchiveFileStore


class ImportResult(NamedTuple):
    """The typed ``rows`` with their slice keys, and the ``quarantine`` of unreadable files with their ``problem``."""

    rows: DataFrame
    quarantine: DataFrame


class UpgradeResult(NamedTuple):
    """All upgraded ``rows`` as payloads, and the ``tables`` written from them, keyed by template name."""

    rows: DataFrame
    tables: dict[str, DataFrame]


def import_dated_tree(
    store: ArchiveFileStore, kind: RowKind, other_kinds: list[RowKind], target: Folder
) -> ImportResult:
    """Load the readable files of one kind from the dated layout, deriving the table and date from each path.

    Each file is loaded in full or not at all. Readable files of ``other_kinds`` are skipped, not quarantined.
    """
    kinds = [kind, *other_kinds]
    parsed = ParsedFiles.of(
        filter_dated_files(store), kinds, ["file_name", *SLICE], [kind]
    ).stored()
    unreadable = (
        parsed.verdicts(kinds, ["file_name"])
        .filter("problem IS NOT NULL")
        .select("file_name", "problem")
    )
    quarantine = store_at(unreadable, target / "quarantine")
    readable = parsed.joined(
        broadcast_if_small(quarantine.select("file_name")), ["file_name"], "left_anti"
    )
    return ImportResult(
        store_at(readable.rows(kind).select(*SLICE, "payload.*"), target / "rows"),
        quarantine,
    )


def upgrade_old_archives(
    catalog: DataFrame,
    store: ArchiveFileStore,
    column_metadata: DataFrame,
    policies: Policies,
    kind: RowKind,
    target: Folder,
) -> UpgradeResult:
    """Convert valid archives written with an older template to tables that use their policy's current template.

    Columns are matched by name. A column keeps its value if it exists in both templates, and is null otherwise.
    """
    outdated = select_entries_to_restore(catalog, policies).filter(
        "blsingle_tbl_arch AND restore_template <> current_template"
    )
    entries = stage(
        with_shared_columns(outdated, column_metadata, policies).filter(
            "shared IS NOT NULL"
        ),
        "outdated",
    )
    archived_rows = read_entries(
        entries, store, kind, keep=[*TABLE, "current_template", "shared"]
    ).rows
    upgraded_rows = stage(nullify_unshared_columns(archived_rows, kind), "upgraded")

    def write_table(template: str, columns: list) -> DataFrame:
        source_exprs = {
            name: f"payload.{identifier(name)}" for name in kind.payload.names
        }
        casts = [
            f"CAST({source_exprs.get(name, 'NULL')} AS {type_}) AS {identifier(name)}"
            for _, name, type_ in columns
        ]
        table = upgraded_rows.filter(
            f"current_template = {literal(template)}"
        ).selectExpr(*TABLE, *casts)
        return store_at(table, target / f"template-{quote(template, safe='')}")

    # At most one row per policy is collected to the driver.
    used_templates = get_current_templates(column_metadata, policies).join(
        entries.selectExpr("current_template AS template"), "template", "left_semi"
    )
    templates = dict(
        used_templates.groupBy("template")
        .agg(*named(declared=ORDERED_COLUMNS))
        .collect()
    )
    tables = run_concurrently(
        upgraded_rows.sparkSession,
        [partial(write_table, *pair) for pair in templates.items()],
    )
    return UpgradeResult(upgraded_rows, dict(zip(templates, tables)))
