"""Archive store maintenance: migrate to another root, compact small files and split large files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from coldshelf.functions.dates import truncate_to_month
from coldshelf.functions.names import TABLE_FOLDER_EXPR, is_safe_relative_path
from coldshelf.functions.sql_text import literal, named
from coldshelf.jobs.export import register_parts, verify_parts
from coldshelf.jobs.journal import Listener, Run, open_run
from coldshelf.operators.catalog import IS_LIVE, set_column
from coldshelf.operators.verification import IS_VALID, check_entries
from coldshelf.schemas import SLICE, RowKind
from coldshelf.sources.archive_writer import (
    bundle_files,
    compute_checksums,
    copy_files,
    slice_folder_expr,
    split_files,
)
from coldshelf.sources.store import ArchiveRoot, ArchiveFileStore

FILES_COPIED = "files_copied"

BUNDLE_TEXT_BYTES = 4 << 30
"""A month whose uncompressed size exceeds this threshold is bundled into multiple volumes."""

PART_BYTES = 16 << 20
"""The file size above which a file is split, and the approximate uncompressed size of each part."""


def move_archives(
    source: ArchiveRoot, target: ArchiveRoot, *, listener: Listener | None = None
) -> DataFrame:
    """Copy live archives byte for byte to an empty root, preserving their paths. ``source`` is not modified.

    The new catalog contains the tombstones and the live entries whose copies match the source SHA-256 when read back.
    Returns all live entries with ``copied``, ``copied_bytes`` and ``copy_sha256``. For a multipart archive, the latter
    is the hash of its sorted part digests. A resumed run skips files that were already fully written.
    """
    if target.catalog.current().files and not target.catalog.has("moved"):
        raise FileExistsError(f"{target.folder.location} already has a catalog")

    def copy_live_files() -> DataFrame:
        store = source.store()
        live_files = store.files.join(entries.filter(IS_LIVE), "file_name", "left_semi")
        files_to_copy = live_files.filter(
            is_safe_relative_path("file_path")
        ).selectExpr("*", "file_path AS target_path")
        return copy_files(store.narrowed(files_to_copy), target.folder)

    def verify_copies() -> DataFrame:
        join_keys = ["file_path", "coalesce(file_offset, 0) AS position"]
        actual = compute_checksums(copies).selectExpr(
            *join_keys, "size_bytes AS read_bytes", "sha256 AS read_sha256"
        )
        joined = copies.files.selectExpr(*join_keys, "file_name", "sha256").join(
            actual, ["file_path", "position"]
        )
        multipart_checksum = (
            "sha2(array_join(sort_array(collect_list(read_sha256)), ''), 256)"
        )
        copy_aggs = named(
            copied="bool_and(read_sha256 <=> sha256)",
            copied_bytes="sum(read_bytes)",
            copy_sha256=f"IF(count(*) = 1, min(read_sha256), {multipart_checksum})",
            parts="count(*)",
        )
        expected = (
            source.store().files.groupBy("file_name").agg(*named(parts="count(*)"))
        )
        return (
            joined.groupBy("file_name")
            .agg(*copy_aggs)
            .filter("copied")
            .join(expected, expected.columns)
            .drop("parts")
        )

    with open_run(target, "move", {"source": source.folder.location}, listener) as run:
        entries = source.catalog.read(
            run.remember("source-catalog", lambda: source.catalog.current().files)
        )
        copies = ArchiveFileStore(run.step("copies", copy_live_files), target.folder)
        run.reached(FILES_COPIED)
        verified = run.step("verified", verify_copies)
        copy_results = entries.join(verified, "file_name", "left").fillna(
            False, ["copied"]
        )
        target.files.append(
            copies.files.join(verified, "file_name", "left_semi"), "moved"
        )
        target.catalog.append(copy_results.filter(f"copied OR NOT {IS_LIVE}"), "moved")
        return copy_results.filter(IS_LIVE)


def _summarize_valid_archives(
    entries: DataFrame, root: ArchiveRoot, kinds: Sequence[RowKind], *extra_exprs: str
) -> DataFrame:
    """Return the valid entries with the row kind, row count and fingerprint that a rewritten archive must match."""
    valid_entries = check_entries(
        entries, root.store(), kinds, fingerprints=True
    ).filter(IS_VALID)
    summary_columns = (
        "kind",
        "content_rows",
        "fingerprint AS content_fingerprint",
        "file_name AS old_file_name",
    )
    return valid_entries.selectExpr(*SLICE, *summary_columns, *extra_exprs)


def _replace_files(
    run: Run,
    slices: DataFrame,
    write_files: Callable[[], DataFrame],
    kinds: Sequence[RowKind],
    tag_name: str,
) -> DataFrame:
    """Write new files for the slices, and update the catalog entries whose new files pass read-back verification."""
    parts = ArchiveFileStore(run.step("parts", write_files), run.root.folder)
    run.reached(FILES_COPIED)
    verified = verify_parts(run, slices, parts, kinds).filter("problem IS NULL")
    register_parts(run)
    update_file_names = partial(
        set_column, slices=verified, column="file_name", value="file_name"
    )
    run.root.catalog.update(update_file_names, run.tag(tag_name), months_of=verified)
    return verified


def compact_archives(
    root: ArchiveRoot, kinds: Sequence[RowKind], *, listener: Listener | None = None
) -> DataFrame:
    """Compact valid daily archives into one bundle per table and month, and return the updated entries.

    A bundle concatenates the daily gzip files, and the store records the offset of each. Each day therefore keeps its
    own header and columns and can be read independently. An entry points to its bundle only after read-back
    verification. The daily files are then left for the expiry job to clean up.
    """

    def select_slices() -> DataFrame:
        unbundled = root.catalog.read().filter(
            f"{IS_LIVE} AND NOT startswith(file_name, 'bundles/')"
        )
        month_bytes = f"sum(text_bytes) OVER (PARTITION BY schemaname, tblname, {truncate_to_month('content_date')})"
        bundle = f"concat({literal(f'bundles/{run.name}/')}, date_format(content_date, 'yyyyMM/'), {TABLE_FOLDER_EXPR})"
        volume_count = f"ceil({month_bytes} / {BUNDLE_TEXT_BYTES}) AS volumes"
        valid_entries = _summarize_valid_archives(
            unbundled, root, kinds, f"{bundle} AS bundle", volume_count
        )
        return valid_entries.selectExpr(
            "*", "concat(bundle, '/', date_format(content_date, 'dd')) AS file_name"
        )

    def write_bundles() -> DataFrame:
        mapping = slices.selectExpr(
            "old_file_name AS file_name", "file_name AS heir", "bundle", "volumes"
        )
        target_path = "concat(bundle, '-', pmod(xxhash64(file_path), volumes), '.bundle.gz') AS target_path"
        files = (
            root.store()
            .named_by(mapping)
            .files.drop("part_of")
            .selectExpr("*", "heir AS part_of", target_path)
        )
        return bundle_files(
            files,
            root.folder,
            root.folder,
            order=["part_of", "file_path", "file_offset"],
        )

    with open_run(root, "compact", {}, listener) as run:
        slices = run.step("slices", select_slices)
        return _replace_files(run, slices, write_bundles, kinds, "bundled")


def split_archives(
    root: ArchiveRoot,
    kinds: Sequence[RowKind],
    part_bytes: int = PART_BYTES,
    *,
    listener: Listener | None = None,
) -> DataFrame:
    """Split valid archives that were imported as large gzip files into parts, and return the updated entries.

    Gzip is not splittable, so a single task decompresses each file and bottlenecks every restore and verification.
    Parts can be read in parallel. They preserve the header and records byte for byte, including columns since dropped
    from the table. An entry points to its parts only after read-back verification. The original files are then left
    for the expiry job to clean up.
    """

    def select_slices() -> DataFrame:
        large_files = root.store().files.filter(
            f"size_bytes > {part_bytes:d} AND NOT endswith(file_path, '.csv.gz')"
        )
        entries = (
            root.catalog.read()
            .filter(IS_LIVE)
            .join(large_files, "file_name", "left_semi")
        )
        return _summarize_valid_archives(
            entries,
            root,
            kinds,
            f"{slice_folder_expr(literal(f'parts/{run.name}'))} AS file_name",
        )

    def write_parts() -> DataFrame:
        source = root.store().named_by(
            slices.selectExpr("old_file_name AS file_name", "file_name AS heir")
        )
        return split_files(
            source.narrowed(
                source.files.selectExpr("* EXCEPT (part_of)", "heir AS part_of")
            ),
            part_bytes,
        )

    with open_run(root, "split", {"part_bytes": part_bytes}, listener) as run:
        slices = run.step("slices", select_slices)
        return _replace_files(run, slices, write_parts, kinds, "split")
