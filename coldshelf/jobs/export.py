"""Steps shared by all archive jobs: write slices, verify them by reading them back, and catalog those that pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from coldshelf.functions.sql_text import case_when, literal, type_name
from coldshelf.jobs.journal import Run
from coldshelf.operators.catalog import NEW_ENTRY_ID, upsert
from coldshelf.operators.verification import HAS_APPENDED_DUPLICATES, check_entries
from coldshelf.schemas import READ_AS, SLICE, RowKind
from coldshelf.session import run_concurrently
from coldshelf.sources.archive_writer import (
    WriteWorkload,
    copy_files,
    write_slices,
    list_written_parts,
)
from coldshelf.sources.store import ArchiveFileStore


def column_types(kinds: Sequence[RowKind]) -> str:
    """Build a SQL expression for the column names and types of each slice's ``kind``, as stored in the catalog."""

    def build_schema_expr(kind: RowKind) -> str:
        pairs = (
            (literal(column.name), literal(type_name(column.dataType)))
            for column in kind.payload
        )
        columns = (
            f"named_struct('column_name', {name}, 'data_type', {data_type})"
            for name, data_type in pairs
        )
        return f"array({', '.join(columns)})"

    return case_when("kind", {kind.name: build_schema_expr(kind) for kind in kinds})


def export_slices(
    run: Run, slices: DataFrame, workloads: Mapping[RowKind, WriteWorkload]
) -> str:
    """Write ``slices`` to a new folder under the root, and return a SQL expression for each slice's parent path.

    Each attempt writes to a separate folder, which is only recorded once the write completes.
    """

    def write() -> str:
        target = (run.root.folder / "slices").fresh(run.name)

        def write_kind(kind: RowKind, workload: WriteWorkload) -> None:
            kind_slices = slices.filter(f"kind = {literal(kind.name)}").selectExpr(
                *SLICE, "data_id", "due_rows"
            )
            write_slices(kind_slices, workload, kind, target / kind.name)

        run_concurrently(
            run.root.spark,
            [
                partial(write_kind, kind, workload)
                for kind, workload in workloads.items()
            ],
        )
        return run.root.folder.relative(target)

    return f"concat({literal(run.remember('exported', write))}, '/', kind)"


def list_parts(
    run: Run, written_slices: DataFrame, merged_slices: DataFrame | None = None
) -> ArchiveFileStore:
    """List the part files in the folders of ``written_slices``.

    For ``merged_slices``, the previous archive (``old_file_name``) is copied in as an additional part. The copy is
    byte for byte, so it keeps its own header and any columns that the table no longer has.
    """
    root = run.root

    def list_and_copy_parts() -> DataFrame:
        parts = list_written_parts(written_slices, root.folder)
        if merged_slices is None:
            return parts
        name_mapping = merged_slices.selectExpr(
            "old_file_name AS file_name", "file_name AS heir", "echo_rows"
        )
        old_archives = root.store().named_by(name_mapping)
        path_expr = """concat(heir, '/earlier-', md5(concat_ws('@', file_path, file_offset)),
            IF(endswith(file_path, '.csv.gz'), '.csv.gz', '.gz'))"""
        files_to_copy = old_archives.files.filter(
            f"NOT {HAS_APPENDED_DUPLICATES}"
        ).selectExpr(
            "* EXCEPT (part_of, appended)",
            "heir AS part_of",
            "false AS appended",
            f"{path_expr} AS target_path",
        )
        return parts.unionByName(
            copy_files(old_archives.narrowed(files_to_copy), root.folder).drop("sha256")
        )

    return ArchiveFileStore(run.step("parts", list_and_copy_parts), root.folder)


def verify_parts(
    run: Run,
    written_slices: DataFrame,
    parts: ArchiveFileStore,
    kinds: Sequence[RowKind],
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Read all parts back and add ``read_rows`` and ``problem`` to each written slice.

    ``problem`` is null only if the files match ``content_rows`` and ``content_fingerprint``. On success, the slice's
    ``old_file_name`` is marked as superseded; on failure, the newly written files are. Slices with the same values in
    ``group_columns`` fail together.
    """

    def verify() -> DataFrame:
        entries = written_slices.withColumnRenamed("kind", READ_AS).selectExpr(
            "*", f"{NEW_ENTRY_ID} AS id"
        )
        problem_expr = """CASE WHEN status <> 'ok' THEN status
            WHEN fingerprint <> content_fingerprint THEN 'values_differ' END"""
        if group_columns:
            failure_count = (
                f"count({problem_expr}) OVER (PARTITION BY {', '.join(group_columns)})"
            )
            problem_expr = f"coalesce({problem_expr}, IF({failure_count} > 0, 'other_part_failed', NULL))"
        return (
            check_entries(entries, parts, kinds, fingerprints=True)
            .selectExpr(
                *entries.columns, "kind", "read_rows", f"{problem_expr} AS problem"
            )
            .selectExpr(
                "*", "IF(problem IS NULL, old_file_name, file_name) AS superseded_name"
            )
        )

    return run.step("receipts", verify)


def register_parts(run: Run) -> None:
    """Add the run's parts to the store, and record the files they supersede for the expiry job."""
    run.root.files.link(run.location_of("parts"), run.tag("parts"))
    run.root.superseded.link(run.location_of("receipts"), run.tag("superseded"))


def commit_slices(
    run: Run, verification_results: DataFrame, kinds: Sequence[RowKind]
) -> None:
    """Commit the verified slices: register their files first, then upsert their catalog entries."""
    register_parts(run)
    verified = verification_results.filter("problem IS NULL").selectExpr(
        "*", f"{column_types(kinds)} AS column_types"
    )
    run.root.catalog.update(
        lambda catalog: upsert(catalog, verified),
        run.tag("archived"),
        months_of=verified,
    )
