"""Validate archives against the catalog and reconcile them with hot rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from coldshelf.functions.digests import fingerprint, row_digest
from coldshelf.functions.sql_text import literal, named
from coldshelf.joins import broadcast_if_small, is_broadcastable, union_all
from coldshelf.operators.slices import EntrySlices
from coldshelf.schemas import READ_AS, SLICE, RowKind
from coldshelf.sources.archive_reader import (
    ParsedFiles,
    check_files,
    build_verdict_aggregates,
    read_rows,
)
from coldshelf.sources.hot import HotRows
from coldshelf.sources.scratch import stage
from coldshelf.sources.store import ArchiveFileStore

IS_VALID = "status = 'ok'"
"""The entry's archive exists, is readable and has the row count recorded in the catalog."""

HAS_APPENDED_DUPLICATES = "((appended AND echo_rows > 0) IS TRUE)"
"""The file was appended to its archive after the purge, and its rows are known to also exist in the hot table."""

STATUS = """CASE WHEN problem = 'missing' OR problem IS NULL AND read_rows IS NULL THEN 'missing'
    WHEN problem IS NOT NULL THEN 'unreadable' WHEN read_rows <> content_rows THEN 'count_mismatch'
    ELSE 'ok' END AS status"""


def _get_entry_files(entries: DataFrame, store: ArchiveFileStore) -> ArchiveFileStore:
    return store.named_by(
        entries.select("id", "file_name", *{READ_AS}.intersection(entries.columns))
    )


def check_entries(
    entries: DataFrame,
    store: ArchiveFileStore,
    kinds: Sequence[RowKind],
    fingerprints: bool = False,
) -> DataFrame:
    """Read the entries' archives and add ``status``, along with the underlying ``check_files`` results."""
    check_results = check_files(
        _get_entry_files(entries, store), kinds, ["id"], fingerprints
    )
    return entries.join(check_results, "id", "left").selectExpr("*", STATUS)


def archived_rows(
    checked_entries: DataFrame,
    store: ArchiveFileStore,
    kind: RowKind,
    keep: Sequence[str] = SLICE,
) -> DataFrame:
    """Read the ``payload`` rows of the valid entries of one kind. Each archive is read in full or skipped."""
    valid_entries = checked_entries.filter(IS_VALID).filter(
        checked_entries["kind"] == kind.name
    )
    return read_rows(
        store.named_by(valid_entries.select("file_name", *keep)), kind, keep
    )


class ArchivedRows(NamedTuple):
    """The ``rows`` read from archives, and the ``skipped`` entries that yielded none, each with a ``reason``."""

    rows: DataFrame
    skipped: DataFrame


def read_entries(
    entries: DataFrame,
    store: ArchiveFileStore,
    kind: RowKind,
    other_kinds: Sequence[RowKind] = (),
    keep: Sequence[str] = SLICE,
) -> ArchivedRows:
    """Read the valid entries of one kind, opening each file once. ``other_kinds`` are not reported as unreadable."""
    kinds = [kind, *other_kinds]
    passthrough_columns = list(dict.fromkeys(["id", *keep]))
    parsed = ParsedFiles.of(
        store.named_by(entries.select("file_name", *passthrough_columns)),
        kinds,
        passthrough_columns,
        [kind],
    ).stored()
    checked_entries = entries.join(
        parsed.verdicts(kinds, ["id"]), "id", "left"
    ).selectExpr("*", STATUS)
    reason = f"""CASE WHEN NOT {IS_VALID} THEN coalesce(problem, status)
        WHEN kind <> {literal(kind.name)} THEN 'other_kind' WHEN read_rows = 0 THEN 'header_only' END"""
    skipped = stage(
        checked_entries.selectExpr(*entries.columns, f"{reason} AS reason").filter(
            "reason IS NOT NULL"
        ),
        "skipped",
    )
    valid_files = parsed.joined(
        broadcast_if_small(skipped.select("id")), ["id"], "left_anti"
    )
    return ArchivedRows(valid_files.rows(kind).select(*keep, "payload"), skipped)


def open_entries(
    entries: DataFrame, store: ArchiveFileStore, kinds: Sequence[RowKind]
) -> ParsedFiles:
    """Parse all records in the entries' archives, tagging each block with its entry ``id``."""
    return ParsedFiles.of(
        _get_entry_files(entries, store), kinds, ["id", "appended"], kinds
    )


def compare_entries(
    entries: DataFrame,
    archives: ParsedFiles,
    reference_rows: Mapping[RowKind, DataFrame],
) -> DataFrame:
    """Validate the entries' parsed archives and compare them with reference rows as multisets, in a single pass.

    ``reference_rows`` holds payloads tagged with their entry ``id``. In addition to the archive's ``status``,
    ``problem``, ``kind``, ``read_rows`` and ``fingerprint``, each entry gets:

    - ``found_rows``: the number of reference rows;
    - ``same_rows``: the number of reference rows that match an archived row one-to-one;
    - ``copies``: the number of complete copies of the archive in the reference rows;
    - ``echo_rows``: the number of rows appended after a purge if all are in the reference rows, otherwise 0;
    - ``purged_fingerprint``: the archive's fingerprint excluding rows appended after a purge.

    Rows are matched on a 128-bit digest. Grouping by digest distributes a skewed slice across all tasks, and
    duplicate rows are combined map-side before the shuffle.
    """
    group_keys = ["id", "kind", "problem", "digest", "second_digest"]
    count_exprs = (
        "int(isnotnull(digest)) AS archived",
        "int(isnotnull(digest) AND appended IS TRUE) AS late",
        "0 AS found",
    )
    combined = archives.records(digests=True).selectExpr(
        *group_keys, "records", *count_exprs
    )
    for kind, rows in reference_rows.items():
        digests = row_digest("payload", kind), row_digest("payload", kind, seed=1)
        combined = combined.union(
            rows.selectExpr(
                "id", literal(kind.name), "NULL", *digests, "NULL", "0", "0", "1"
            )
        )
    aggregates = named(
        **build_verdict_aggregates(archives.kinds),
        found_rows="sum(found)",
        same_rows="sum(least(archived, found))",
        copies="min(IF(archived > 0, found DIV archived, NULL))",
        fingerprint=fingerprint("digest", times="archived"),
        echo_rows="IF(bool_and(found >= late), sum(late), 0)",
        purged_fingerprint=fingerprint("digest", times="(archived - late)"),
    )
    counts = combined.groupBy(*group_keys).agg(
        *named(**{n: f"sum({n})" for n in ("records", "archived", "late", "found")})
    )
    check_results = counts.groupBy("id").agg(*aggregates)
    return (
        entries.join(check_results, "id", "left")
        .fillna(0, ["found_rows", "same_rows"])
        .selectExpr("*", STATUS)
    )


def compare_with_hot(
    entries: DataFrame, archives: ParsedFiles, hot: HotRows
) -> DataFrame:
    """Run ``compare_entries`` against all hot rows in each entry's slice."""
    slices = EntrySlices(entries)
    return compare_entries(
        entries,
        archives,
        {kind: slices.rows_inside(rows, kind) for kind, rows in hot.items()},
    )


def compute_hot_overlap(
    entries: DataFrame, archives: ParsedFiles, hot: HotRows
) -> DataFrame:
    """Add the check results, ``same_rows`` and ``echo_rows`` of ``compare_with_hot``, given materialized archives.

    Most archived slices have no hot rows. Their archives are validated without shuffling their records.
    """
    columns = [
        *entries.columns,
        "status",
        "problem",
        "kind",
        "read_rows",
        "same_rows",
        "echo_rows",
    ]
    slices = EntrySlices(entries)
    slice_rows = {kind: slices.rows_inside(rows, kind) for kind, rows in hot.items()}
    hot_ids = stage(
        union_all(rows.select("id") for rows in slice_rows.values()).distinct(),
        "occupied",
    )
    if not is_broadcastable(hot_id_count := hot_ids.count()):
        return compare_entries(entries, archives, slice_rows).select(*columns)
    hot_ids = broadcast_if_small(hot_ids, hot_id_count)
    check_results = archives.joined(hot_ids, ["id"], "left_anti").verdicts(
        archives.kinds, ["id"]
    )
    check_results = check_results.selectExpr("*", "0L AS same_rows", "0L AS echo_rows")
    unmatched = (
        entries.join(hot_ids, "id", "left_anti")
        .join(check_results, "id", "left")
        .selectExpr("*", STATUS)
        .select(*columns)
    )
    if not hot_id_count:
        return unmatched
    matched = compare_entries(
        entries.join(hot_ids, "id", "left_semi"),
        archives.joined(hot_ids, ["id"], "left_semi"),
        slice_rows,
    )
    return unmatched.union(matched.select(*columns))


def reconcile_hot(
    entries: DataFrame, store: ArchiveFileStore, kinds: Sequence[RowKind], hot: HotRows
) -> DataFrame:
    """Reconcile hot and archived rows before a purge: ``count_ok`` if row counts match, ``ok`` if contents do too."""
    return compare_with_hot(
        entries, open_entries(entries, store, kinds), hot
    ).selectExpr(
        "*",
        "found_rows = content_rows AS count_ok",
        f"{IS_VALID} AND found_rows = content_rows AND same_rows = content_rows AS ok",
    )
