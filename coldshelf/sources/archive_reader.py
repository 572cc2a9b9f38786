"""Read archives by column name with declared types, tolerating corrupt files.

Spark's CSV reader cannot distinguish a quoted ``"NULL"`` from the null marker, read a file stored in a table, or report
which of many files is corrupt. Spark therefore selects and distributes the files, and tasks parse them with Arrow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from coldshelf.functions.archive_text import from_text, get_text_pattern
from coldshelf.functions.digests import fingerprint, row_digest
from coldshelf.functions.sql_text import (
    any_of,
    case_when,
    first_by_priority,
    identifier,
    literal,
    named,
)
from coldshelf.schemas import BIGINT, BINARY, FILES, READ_AS, STRING, RowKind, struct
from coldshelf.session import get_task_count
from coldshelf.sources import file_tasks
from coldshelf.sources.scratch import stage
from coldshelf.sources.store import ArchiveFileStore
from coldshelf.sources.tasks import map_rows

_BLOCK_SCHEMA = struct(
    block=BIGINT,
    piece=ArrayType(BIGINT),
    text=BINARY,
    text_bytes=BIGINT,
    problem=STRING,
)
_FINDINGS_SCHEMA = struct(
    kind=STRING,
    header=ArrayType(STRING),
    records=BIGINT,
    text_bytes=BIGINT,
    problem=STRING,
)

# Types that Arrow parses directly. Other types are read as text and converted by Spark.
_PRIMITIVE_TYPES = (
    StringType,
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

# Part files written by the archive job are bounded in size. Any other file can hold a whole slice of any size.
_IS_OVERSIZED = (
    f"size_bytes > {file_tasks.BLOCK_BYTES} AND NOT endswith(file_path, '.csv.gz')"
)


def _get_text_encoded_columns(kind: RowKind) -> list[str]:
    return [
        column.name
        for column in kind.payload
        if not isinstance(column.dataType, _PRIMITIVE_TYPES)
    ]


def _build_read_schema(kind: RowKind) -> StructType:
    return struct(
        **{
            c.name: STRING if c.name in _get_text_encoded_columns(kind) else c.dataType
            for c in kind.payload
        }
    )


def _payload(record_expr: str, kind: RowKind) -> str:
    """Build a SQL expression that converts a parsed record's text-encoded columns to their declared types."""
    if not _get_text_encoded_columns(kind):
        return record_expr
    fields = [
        (column, f"{record_expr}.{identifier(column.name)}") for column in kind.payload
    ]
    struct_args = (
        f"{literal(c.name)}, {from_text(v, c.dataType) if c.name in _get_text_encoded_columns(kind) else v}"
        for c, v in fields
    )
    return f"named_struct({', '.join(struct_args)})"


def _misfit(record_expr: str, payload_expr: str, kind: RowKind) -> str:
    """Build a SQL predicate that is true if any of a record's text-encoded columns failed type conversion."""
    return any_of(
        f"{record_expr}.{c} IS NOT NULL AND {payload_expr}.{c} IS NULL"
        for c in map(identifier, _get_text_encoded_columns(kind))
    )


def build_task_layouts(
    kinds: Sequence[RowKind], output_kinds: Sequence[RowKind]
) -> tuple[list[file_tasks.RecordLayout], StructType]:
    """Return a record layout for each kind, and the task output schema for validation results and records."""
    rows_columns = {kind: f"rows_{n}" for n, kind in enumerate(output_kinds)}

    def build_layout(kind: RowKind) -> file_tasks.RecordLayout:
        read_schema = _build_read_schema(kind)
        text_patterns = {
            column.name: get_text_pattern(column.dataType) for column in read_schema
        }
        return file_tasks.RecordLayout(
            kind.name,
            kind.id_column,
            to_arrow_schema(read_schema),
            text_patterns,
            rows_columns.get(kind),
        )

    records_schema = struct(
        **{
            column: ArrayType(_build_read_schema(kind))
            for kind, column in rows_columns.items()
        }
    )
    return list(map(build_layout, kinds)), StructType(
        [*_FINDINGS_SCHEMA, *records_schema]
    )


def _columns_with_null_file_data(keep_columns: Sequence[str]) -> list[str]:
    names = dict.fromkeys([*keep_columns, *file_tasks.BYTE_SOURCE_COLUMNS])
    return [
        name if name != "file_data" else "binary(NULL) AS file_data" for name in names
    ]


def repartition_by_address(
    store: ArchiveFileStore, keep_columns: Sequence[str], together: Sequence[str]
) -> DataFrame:
    """Repartition packed files by ``packed_at`` and loose files by ``together``, sorted so equal keys are adjacent."""
    num_partitions = get_task_count(store.files.sparkSession)
    # Each Parquet split is read by one task, unless the store is too small to keep all tasks busy that way.
    salt = f"packed_at.row % {max(4 * num_partitions // max(store.holders(), 1), 1)}"
    partition_key = f"nvl2(packed_at, hash(packed_at.holder, packed_at.split, {salt}), hash({', '.join(together)}))"
    addresses_df = store.files.selectExpr(
        *_columns_with_null_file_data(keep_columns), "packed_at"
    )
    return addresses_df.repartition(
        num_partitions, *named(place=partition_key)
    ).sortWithinPartitions("packed_at", *together, "file_offset")


def repartition_files(
    store: ArchiveFileStore, keep_columns: Sequence[str]
) -> DataFrame:
    """Repartition files by path and address without shuffling their contents.

    Packed files without an address are read in the task that scanned them.
    """
    if "packed_at" in store.files.columns:
        return repartition_by_address(
            store, keep_columns, together=["file_path", "file_offset"]
        )
    files_df = store.files.selectExpr(
        *dict.fromkeys([*keep_columns, *file_tasks.BYTE_SOURCE_COLUMNS])
    )
    loose_df = files_df.where("file_data IS NULL").selectExpr(
        *_columns_with_null_file_data(keep_columns)
    )
    repartitioned_df = loose_df.repartition(
        get_task_count(files_df.sparkSession), "file_path", "file_offset", *keep_columns
    )
    return repartitioned_df.union(files_df.where("file_data IS NOT NULL"))


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed archive files. ``blocks`` holds validation rows, and rows with the records of ``kinds[n]`` in ``rows_<n>``.

    Every row includes the ``keep`` columns of its file. After ``stored`` materializes the blocks, the files can be
    validated and their rows read without reopening them.
    """

    blocks: DataFrame
    kinds: Sequence[RowKind]
    keep: Sequence[str]

    @classmethod
    def of(
        cls,
        store: ArchiveFileStore,
        kinds: Sequence[RowKind],
        keep_columns: Sequence[str],
        output_kinds: Sequence[RowKind],
    ) -> ParsedFiles:
        """Validate the files against all ``kinds``, and return the records of those in ``output_kinds``.

        An oversized file with a gzip member index is decompressed in parallel, and its text is never shuffled.
        Without an index, one task decompresses it and the blocks are repartitioned, since later steps cost far more.
        """
        output_kinds = [
            kind
            for kind in kinds
            if kind in output_kinds or _get_text_encoded_columns(kind)
        ]
        layouts, task_schema = build_task_layouts(kinds, output_kinds)
        passthrough_columns = [
            *keep_columns,
            *{READ_AS}.intersection(store.files.columns).difference(keep_columns),
        ]
        files_df = repartition_files(store, passthrough_columns)
        passthrough_fields = [files_df.schema[name] for name in passthrough_columns]
        output_schema = StructType(
            [*passthrough_fields[: len(keep_columns)], *task_schema]
        )
        decompress = partial(file_tasks.inflate, store.folder)
        parse = partial(file_tasks.parse, layouts)

        def decompress_and_parse(rows: Iterator[dict]) -> Iterator[dict]:
            return parse(decompress(rows))

        if not store.may_have(_IS_OVERSIZED):
            return cls(
                map_rows(files_df, decompress_and_parse, output_schema),
                output_kinds,
                keep_columns,
            )
        regular_blocks_df = map_rows(
            files_df.where(f"NOT ({_IS_OVERSIZED})"),
            decompress_and_parse,
            output_schema,
        )
        source_fields = [
            FILES[name]
            for name in file_tasks.BYTE_SOURCE_COLUMNS
            if name not in passthrough_columns
        ]
        split_into_blocks = partial(file_tasks.cut, store.folder)
        decompress_pieces = partial(file_tasks.inflate_pieces, store.folder)
        blocks_df = map_rows(
            files_df.where(_IS_OVERSIZED),
            split_into_blocks,
            StructType([*passthrough_fields, *source_fields, *_BLOCK_SCHEMA]),
        )
        blocks_df = blocks_df.repartition(
            get_task_count(files_df.sparkSession), *keep_columns, "block"
        )
        return cls(
            regular_blocks_df.union(
                map_rows(
                    blocks_df,
                    lambda rows: parse(decompress_pieces(rows)),
                    output_schema,
                )
            ),
            output_kinds,
            keep_columns,
        )

    def stored(self) -> ParsedFiles:
        return replace(self, blocks=stage(self.blocks, "parsed"))

    def joined(
        self, metadata_df: DataFrame, on: Sequence[str], how: str
    ) -> ParsedFiles:
        """Join the blocks with file metadata, adding any new columns to ``keep``."""
        joined_df = self.blocks.join(metadata_df, list(on), how)
        return replace(
            self,
            blocks=joined_df,
            keep=[*self.keep, *joined_df.columns[len(self.blocks.columns) :]],
        )

    def rows(self, kind: RowKind) -> DataFrame:
        """Return each record of ``kind`` as a typed ``payload``. A block with a read error fails the query."""
        error_expr = "raise_error(concat('archive file no longer readable: ', problem))"
        checked_rows_expr = (
            f"IF(problem IS NULL, rows_{self.kinds.index(kind)}, {error_expr})"
        )
        records_df = self.blocks.selectExpr(
            *self.keep, f"explode({checked_rows_expr}) AS record"
        )
        return records_df.selectExpr(
            *self.keep, f"{_payload('record', kind)} AS payload"
        )

    def conversions(self, kind: RowKind) -> DataFrame:
        """Return each parsed ``record`` of ``kind``, its typed ``payload``, and a ``misfit`` flag for failed conversions."""
        records_df = self.blocks.selectExpr(
            *self.keep, f"explode(rows_{self.kinds.index(kind)}) AS record"
        )
        converted_df = records_df.selectExpr(
            "*", f"{_payload('record', kind)} AS payload"
        )
        return converted_df.selectExpr(
            "*", f"{_misfit('record', 'payload', kind)} AS misfit"
        )

    def records(self, digests: bool, *extra_exprs: str) -> DataFrame:
        """Return file and block validation results: ``kind``, ``header``, ``records``, ``text_bytes``, ``problem``.

        If ``digests`` is true, also return one row per record, with two independent digests of its values.
        ``extra_exprs`` can refer to the record as ``row_<n>``.
        """
        kinds_to_explode = {
            n: kind
            for n, kind in enumerate(self.kinds)
            if digests or _get_text_encoded_columns(kind)
        }
        df = self.blocks
        for n in kinds_to_explode:
            df = df.selectExpr("*", f"explode_outer(rows_{n}) AS record_{n}")
        df = df.selectExpr(
            "*",
            *(
                f"{_payload(f'record_{n}', kind)} AS row_{n}"
                for n, kind in kinds_to_explode.items()
            ),
        )
        conversion_failed = any_of(
            _misfit(f"record_{n}", f"row_{n}", kind)
            for n, kind in kinds_to_explode.items()
        )

        def build_digest_expr(seed: int) -> str:
            digest_by_kind = {
                k.name: f"nvl2(record_{n}, {row_digest(f'row_{n}', k, seed)}, NULL)"
                for n, k in kinds_to_explode.items()
            }
            return case_when("kind", digest_by_kind, "CAST(NULL AS bigint)")

        return df.selectExpr(
            *self.keep,
            "kind",
            "header",
            "records",
            "text_bytes",
            f"IF({conversion_failed}, 'bad_value', problem) AS problem",
            f"{build_digest_expr(0)} AS digest",
            f"{build_digest_expr(1)} AS second_digest",
            *extra_exprs,
        )

    def verdicts(
        self,
        kinds: Sequence[RowKind],
        group_columns: Sequence[str],
        fingerprints: bool = False,
    ) -> DataFrame:
        """Apply ``build_verdict_aggregates`` per file group, adding ``header``, ``text_bytes`` and optionally ``fingerprint``."""
        partial_aggs = {"records": "sum(records)", "text_bytes": "sum(text_bytes)"}
        extra_aggs = {
            "header": "min(header)",
            "text_bytes": "IF(count(problem) = 0, sum(text_bytes), NULL)",
        }
        if fingerprints:
            partial_aggs["fingerprint"], extra_aggs["fingerprint"] = (
                fingerprint("digest"),
                "coalesce(sum(fingerprint), 0)",
            )
        # Spark uses sort-based aggregation for arrays, so pre-aggregate with plain sums to reduce the rows to sort.
        totals_df = (
            self.records(fingerprints)
            .groupBy(*group_columns, "kind", "header", "problem")
            .agg(*named(**partial_aggs))
        )
        return totals_df.groupBy(*group_columns).agg(
            *named(**build_verdict_aggregates(kinds), **extra_aggs)
        )


def read_rows(
    store: ArchiveFileStore, kind: RowKind, keep_columns: Sequence[str]
) -> DataFrame:
    """Read each record of ``kind`` as a typed ``payload``, along with its file's ``keep_columns``.

    Columns missing from a file are null, and extra columns are ignored. Use this on files that have already been
    validated: a file that has since been corrupted or deleted fails the query.
    """
    return ParsedFiles.of(store, [kind], keep_columns, [kind]).rows(kind)


def build_verdict_aggregates(kinds: Sequence[RowKind]) -> dict[str, str]:
    """Build file group aggregates over ``ParsedFiles.records``. ``read_rows`` is null unless all files are readable."""
    return {
        "problem": first_by_priority("problem", file_tasks.READ_ERROR_CODES),
        "kind": first_by_priority("kind", [kind.name for kind in kinds]),
        "read_rows": "IF(count(problem) = 0, sum(records), NULL)",
    }


def check_files(
    store: ArchiveFileStore,
    kinds: Sequence[RowKind],
    group_columns: Sequence[str],
    fingerprints: bool = False,
) -> DataFrame:
    """Validate every field of every record, and return ``ParsedFiles.verdicts`` for each group of files."""
    return ParsedFiles.of(
        store, kinds, group_columns, kinds if fingerprints else []
    ).verdicts(kinds, group_columns, fingerprints)
