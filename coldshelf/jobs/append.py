"""Archive arbitrary dated rows without a policy, and read them back using their stored column types."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coldshelf.functions.dates import as_utc
from coldshelf.functions.digests import fingerprint, row_digest
from coldshelf.functions.sql_text import identifier, literal, named, struct_of
from coldshelf.jobs.export import column_types, export_slices, list_parts, verify_parts
from coldshelf.jobs.journal import Run, open_run
from coldshelf.operators.catalog import IS_LIVE, upsert
from coldshelf.operators.slices import replicate_rows
from coldshelf.schemas import SLICE, RowKind, struct
from coldshelf.sources.archive_reader import ParsedFiles, read_rows
from coldshelf.sources.archive_writer import WriteWorkload, slice_folder_expr
from coldshelf.sources.store import ArchiveRoot

NO_POLICY = 0
"""The ``data_id`` of catalog entries without a policy. These entries never expire."""


class VerificationError(RuntimeError):
    """Raised when written slices do not match their source rows on read-back."""


def append_slices(
    run: Run, rows_df: DataFrame, kind: RowKind, as_of: datetime, data_id: int, tag: str
) -> None:
    """Atomically append sliced rows to the archive in a catalog version tagged ``tag``.

    A slice with a live archive gets new part files without rewriting existing ones, so cost depends only on the
    new rows, however often late data arrives. A purged slice stays purged and can still be restored.
    """
    root = run.root

    def compute_slice_stats() -> DataFrame:
        aggregates = named(
            due_rows="count(*)",
            content_fingerprint=fingerprint(row_digest("payload", kind)),
        )
        live_df = root.catalog.read().filter(IS_LIVE)
        purged_at = "IF(restored_at IS NULL, purged_at, NULL) AS purged_at"
        existing_df = live_df.selectExpr(
            *SLICE, "file_name AS old_file_name", "content_rows AS old_rows", purged_at
        )
        stats_df = (
            rows_df.groupBy(*SLICE).agg(*aggregates).join(existing_df, SLICE, "left")
        )
        return stats_df.selectExpr(
            "*", f"{data_id}L AS data_id", f"{literal(kind.name)} AS kind"
        )

    slices_df = run.step("census", compute_slice_stats)
    workload = WriteWorkload.of(rows_df, slices_df)
    if not workload.slices:
        return
    parent_dir = export_slices(run, slices_df, {kind: workload})
    written_df = slices_df.selectExpr(
        "*", f"{slice_folder_expr(parent_dir)} AS file_name", "due_rows AS content_rows"
    )
    parts = list_parts(run, written_df)
    verification_df = verify_parts(run, written_df, parts, [kind])
    if (
        failure := verification_df.filter("problem IS NOT NULL")
        .select(*SLICE, "problem")
        .first()
    ):
        raise VerificationError(f"run {run.name}: {failure.asDict()}")

    archive_name = "coalesce(old_file_name, file_name)"
    name_mapping_df = verification_df.selectExpr(
        "file_name", f"{archive_name} AS part_of", "purged_at IS NOT NULL AS appended"
    )
    root.files.append(
        parts.files.drop("part_of", "appended").join(name_mapping_df, "file_name"), tag
    )
    manifest_df = verification_df.selectExpr(
        *SLICE,
        "data_id",
        "purged_at",
        "false AS blsingle_tbl_arch",
        f"{archive_name} AS file_name",
        "content_rows + coalesce(old_rows, 0) AS content_rows",
        f"{literal(as_utc(as_of))} AS archived_at",
        f"{literal(kind.date_column)} AS date_column",
        f"{column_types([kind])} AS column_types",
    )
    root.catalog.update(
        lambda catalog_df: upsert(catalog_df, manifest_df), tag, months_of=manifest_df
    )


def _exclude_archived_rows(run: Run, rows_df: DataFrame, kind: RowKind) -> DataFrame:
    """Remove rows already in their slice's live archive, with ``EXCEPT ALL`` semantics for duplicates."""
    join_keys = [*SLICE, "digest", "second_digest"]

    def get_unarchived_rows() -> DataFrame:
        entries_df = (
            run.root.catalog.read()
            .filter(IS_LIVE)
            .join(rows_df.select(*SLICE).distinct(), SLICE, "left_semi")
        )
        files = run.root.store().named_by(entries_df.select("file_name", *SLICE))
        records_df = ParsedFiles.of(files, [kind], SLICE, [kind]).records(digests=True)
        archived_counts_df = records_df.groupBy(*join_keys).agg(
            *named(archived="count(*)")
        )
        digests = named(
            digest=row_digest("payload", kind),
            second_digest=row_digest("payload", kind, seed=1),
        )
        input_counts_df = rows_df.groupBy(*SLICE, *digests).agg(
            *named(payload="first(payload)", given="count(*)")
        )
        diff_df = input_counts_df.join(
            archived_counts_df, join_keys, "left"
        ).selectExpr("*", "given - coalesce(archived, 0) AS times")
        return replicate_rows(diff_df, "times", [*SLICE, "payload"])

    return (
        run.step("unarchived", get_unarchived_rows)
        if run.root.catalog.current().files
        else rows_df
    )


def archive_table(
    root: ArchiveRoot,
    rows_df: DataFrame,
    schemaname: str,
    tblname: str,
    date_column: str,
    as_of: datetime,
    data_id: int = NO_POLICY,
) -> None:
    """Archive all columns of a plain table's rows that have a non-null date, without modifying the table.

    Days that are already archived keep their rows and receive only the missing ones, so the call is idempotent.
    If it is interrupted, call it again to resume.
    """
    kind = RowKind(
        "rows",
        rows_df.columns[0],
        date_column,
        struct(**{c.name: c.dataType for c in rows_df.schema}),
    )
    sliced_df = rows_df.filter(f"{identifier(date_column)} IS NOT NULL").selectExpr(
        f"{literal(schemaname)} AS schemaname",
        f"{literal(tblname)} AS tblname",
        f"CAST({identifier(date_column)} AS date) AS content_date",
        f"{struct_of(rows_df.columns)} AS payload",
    )
    with open_run(
        root, "append", {"table": [schemaname, tblname], "as_of": as_utc(as_of)}
    ) as run:
        append_slices(
            run,
            _exclude_archived_rows(run, sliced_df, kind),
            kind,
            as_of,
            data_id,
            run.tag("appended"),
        )
    if run.resumed:
        # Run again, since the interrupted run may have started with different input rows.
        archive_table(root, rows_df, schemaname, tblname, date_column, as_of, data_id)


def read_table(
    root: ArchiveRoot, schemaname: str, tblname: str, if_none: StructType | None = None
) -> DataFrame:
    """Read a table's live archives using the column types stored in the catalog. No hot table is needed.

    If the schema evolved, each day is read with its own schema and missing columns are null. A table without
    archives raises ``LookupError``, unless ``if_none`` provides the schema for an empty result.
    """
    table_filter = (
        f"schemaname = {literal(schemaname)} AND tblname = {literal(tblname)}"
    )
    entries_df = (
        root.catalog.read()
        .filter(f"{IS_LIVE} AND {table_filter}")
        .selectExpr("*", "to_json(column_types) AS layout")
    )
    layouts = dict(entries_df.select("layout", "column_types").distinct().collect())
    if not layouts and if_none is not None:
        return root.spark.createDataFrame([], if_none)
    if not layouts or None in layouts:
        raise LookupError(
            f"{schemaname}.{tblname} has no archives, or some without stored column types"
        )

    def read_layout(layout: str) -> DataFrame:
        column_defs = (
            f"{identifier(name)} {data_type}" for name, data_type in layouts[layout]
        )
        payload_schema = StructType.fromDDL(", ".join(column_defs))
        files = root.store().named_by(
            entries_df.filter(f"layout = {literal(layout)}").select("file_name")
        )
        return read_rows(
            files, RowKind("rows", payload_schema.names[0], "", payload_schema), []
        ).select("payload.*")

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_layout, sorted(layouts)),
    )
