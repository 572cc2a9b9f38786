"""Write archives: slices as folders of gzip CSV part files, and byte-for-byte copies of existing files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, xxhash64
from pyspark.sql.types import StructType

from coldshelf.functions import archive_text
from coldshelf.functions.digests import row_digest
from coldshelf.functions.names import TABLE_FOLDER_EXPR
from coldshelf.functions.sql_text import identifier, named
from coldshelf.joins import broadcast_if_small
from coldshelf.schemas import (
    BIGINT,
    BINARY,
    BOOLEAN,
    FILES,
    SLICE,
    STRING,
    RowKind,
    struct,
)
from coldshelf.session import get_task_count
from coldshelf.sources import file_tasks
from coldshelf.sources.archive_reader import repartition_by_address, repartition_files
from coldshelf.sources.folders import NO_CHECKSUM_FILES, Folder
from coldshelf.sources.store import ArchiveFileStore
from coldshelf.sources.tasks import map_rows

MAX_PART_ROWS = 2_000_000
MIN_PART_ROWS = 10_000

_CHECKSUM_SCHEMA = StructType([*FILES, *struct(sha256=STRING)])
_LISTING_SCHEMA = StructType([*FILES, *struct(is_folder=BOOLEAN)])

_PIECE_COLUMNS = ["target_path", "part_of", "appended"]
_TEXT_BLOCK_SCHEMA = struct(stem=STRING, block=BIGINT, text_bytes=BIGINT, text=BINARY)

_PARTITION_EXPRS = {
    "archive_month": "int(date_format(content_date, 'yyyyMM'))",
    "archive_slice": f"concat({TABLE_FOLDER_EXPR}, date_format(content_date, '-yyyyMMdd'))",
}


class WriteWorkload(NamedTuple):
    """The number of ``slices`` and ``rows`` to write. ``rows_of`` joins each row's ``payload`` to its slice."""

    rows_of: Callable[[DataFrame], DataFrame]
    slices: int
    rows: int

    @classmethod
    def of(cls, rows_df: DataFrame, slices: DataFrame) -> WriteWorkload:
        """Build a workload from rows with slice keys and the per-slice row counts in ``slices``."""
        totals = slices.selectExpr("count(*)", "coalesce(sum(due_rows), 0)").first()
        return cls(lambda targets_df: rows_df.join(targets_df, SLICE), *totals)


def slice_folder_expr(parent_expr: str) -> str:
    """Build a SQL expression for a slice's ``write_slices`` output folder, under the path given by ``parent_expr``."""
    path_segments = ", ".join(
        f"'/{name}=', {value}" for name, value in _PARTITION_EXPRS.items()
    )
    return f"concat({parent_expr}, {path_segments})"


def repartition_slices(
    slices: DataFrame, workload: WriteWorkload, kind: RowKind, **slice_exprs: str
) -> DataFrame:
    """Repartition the rows of ``slices`` in one shuffle, returning ``slice_exprs`` and serialized ``text_<n>`` columns.

    Each slice is salted according to its ``due_rows``, so a large slice spans many partitions while a small one
    stays in a single partition. Within a partition, rows with equal ``slice_exprs`` values are adjacent.
    """
    default_partitions = get_task_count(slices.sparkSession)
    num_partitions = max(default_partitions, workload.rows // MAX_PART_ROWS)
    rows_per_part = min(
        max(workload.rows // (8 * default_partitions), MIN_PART_ROWS), MAX_PART_ROWS
    )
    assignment_columns = named(
        first_task="bigint(hash(schemaname, tblname, content_date))",
        parts=f"ceil(due_rows / {rows_per_part})",
    )
    assigned_df = slices.select(
        "*", *named(**slice_exprs), *assignment_columns
    ).withColumn("sort_key", xxhash64(*slice_exprs))
    targets_df = broadcast_if_small(assigned_df, workload.slices)
    # The partition ID spreads duplicate rows across tasks. Like the digest, it is stable across task retries.
    salt = f"IF(parts = 1, 0, pmod({row_digest('payload', kind)} % parts + spark_partition_id(), parts))"
    text_exprs = [
        archive_text.to_text(f"payload.{identifier(column.name)}", column.dataType)
        for column in kind.payload
    ]
    return (
        workload.rows_of(targets_df)
        .selectExpr(
            *slice_exprs,
            "sort_key",
            "payload",
            f"int(pmod(first_task + {salt}, {num_partitions})) AS task",
        )
        .repartitionById(num_partitions, "task")
        .sortWithinPartitions("sort_key")
        .selectExpr(
            *slice_exprs, *(f"{expr} AS text_{n}" for n, expr in enumerate(text_exprs))
        )
    )


def write_slices(
    slices: DataFrame, workload: WriteWorkload, kind: RowKind, target: Folder
) -> None:
    """Write each slice as gzip CSV part files to its own subfolder of a new folder.

    Spark serializes the records, and tasks compress them directly to their final paths. Spark's built-in writer spends
    far longer on each folder than on a small slice's rows, and its driver then moves the folders sequentially.
    """
    field_exprs = (
        archive_text.to_field(f"text_{n}", column.dataType)
        for n, column in enumerate(kind.payload)
    )
    line_expr = f"binary(concat(concat_ws('{archive_text.SEPARATOR}', {', '.join(field_exprs)}), '\\n')) AS line"
    lines_df = repartition_slices(
        slices, workload, kind, folder=f"substr({slice_folder_expr("''")}, 2)"
    ).selectExpr("folder", line_expr)
    write_parts = partial(
        file_tasks.write_parts,
        target,
        archive_text.header_line(kind.payload.names),
        2 * MAX_PART_ROWS,
    )
    lines_df.mapInArrow(write_parts, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def list_child_entries(entries_df: DataFrame, root: Folder) -> DataFrame:
    """List the contents of the folders in ``entries_df`` (``file_path``, ``is_folder``) on executors. No file is opened."""
    repartitioned_df = entries_df.repartition(
        get_task_count(entries_df.sparkSession), "file_path"
    )
    return map_rows(
        repartitioned_df, partial(file_tasks.list_children, root), _LISTING_SCHEMA
    )


def list_written_parts(slices: DataFrame, root: Folder) -> DataFrame:
    """Return a ``schemas.FILES`` row for each part file in the slices' folders."""
    folders_df = slices.selectExpr(
        "file_name AS file_path", "file_name AS part_of", "true AS is_folder"
    )
    return (
        list_child_entries(folders_df, root)
        .filter("startswith(file_path, concat(part_of, '/part-'))")
        .drop("is_folder")
    )


def _concatenated(
    partitioned_df: DataFrame,
    source: Folder | None,
    target: Folder,
    preamble: bytes = b"",
) -> DataFrame:
    copied_df = map_rows(
        partitioned_df,
        partial(file_tasks.concatenate, source, target, preamble),
        _CHECKSUM_SCHEMA,
    )
    return copied_df.filter(isnotnull("sha256"))


def copy_files(store: ArchiveFileStore, target: Folder) -> DataFrame:
    """Copy a root's files to their ``target_path`` without shuffling bytes. Only parts of one bundle may share a path.

    The copy runs whenever the result is evaluated, so materialize it once. The result has one ``schemas.FILES`` row
    per input file, with its original ``part_of`` and the ``sha256`` of the bytes read from the source.
    """
    return _concatenated(
        repartition_by_address(store, _PIECE_COLUMNS, together=["target_path"]),
        store.folder,
        target,
    )


def bundle_files(
    files_df: DataFrame,
    source: Folder | None,
    target: Folder,
    order: Sequence[str] = (),
    preamble: bytes = b"",
) -> DataFrame:
    """Like ``copy_files``, but shuffle files that share a ``target_path`` to one task and concatenate them by ``order``."""
    repartitioned_df = (
        files_df.repartition(get_task_count(files_df.sparkSession), "target_path")
        .sortWithinPartitions("target_path", *order)
        .select(*_PIECE_COLUMNS, *file_tasks.BYTE_SOURCE_COLUMNS)
    )
    return _concatenated(repartitioned_df, source, target, preamble)


def split_files(store: ArchiveFileStore, part_bytes: int) -> DataFrame:
    """Split files into parts in their ``part_of`` folder, each with the header and about ``part_bytes`` of whole records.

    One task must decompress each file, but its parts are compressed and written in parallel. The result has the same
    form as that of ``copy_files``.
    """
    source_hash = "md5(concat_ws('@', file_path, file_offset))"
    stems_df = store.files.selectExpr(
        "*", f"concat(part_of, IF(appended, '/late-', '/part-'), {source_hash}) AS stem"
    )
    decompress = partial(file_tasks.inflate, store.folder, block_bytes=part_bytes)
    parts_df = (
        map_rows(
            repartition_files(store.narrowed(stems_df), ["stem"]),
            decompress,
            _TEXT_BLOCK_SCHEMA,
        )
        .filter("text IS NOT NULL")
        .selectExpr(
            "format_string('%s-%016d.csv.gz', stem, nvl(block, text_bytes)) AS target_path",
            "text AS line",
        )
        .repartition(get_task_count(stems_df.sparkSession), "target_path")
        .mapInArrow(file_tasks.deflate, "target_path string, file_data binary")
    )
    metadata_columns = named(
        part_of="regexp_replace(target_path, '/[^/]+$', '')",
        appended="target_path RLIKE '/late-[^/]+$'",
        file_offset="bigint(NULL)",
    )
    return _concatenated(parts_df.select("*", *metadata_columns), None, store.folder)


def compute_checksums(store: ArchiveFileStore) -> DataFrame:
    """Read each file and return its ``schemas.FILES`` row with the computed ``size_bytes`` and ``sha256``."""
    files_df = store.files.select(*FILES.names).repartition(
        get_task_count(store.files.sparkSession), "file_path"
    )
    return map_rows(
        files_df, partial(file_tasks.checksum, store.folder), _CHECKSUM_SCHEMA
    )
