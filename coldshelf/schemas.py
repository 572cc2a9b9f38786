"""Key columns and schemas of the control tables, and the row structure of hot tables."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()

TABLE = ["schemaname", "tblname"]
"""Key columns of a source table."""

SLICE = [*TABLE, "content_date"]
"""Key columns of a slice: the rows of one source table for one UTC day."""

READ_AS = "read_as"
"""Optional column on entries and files that selects the row structure to read with when a header matches several."""


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def schema_from_json(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))


POLICIES = struct(
    id=BIGINT,
    schemaname=STRING,
    tblname_pattern=STRING,
    arch_data_after=INT,
    arch_interval_name=STRING,
    keep_arch_days=INT,
    entity=STRING,
    condition_fmt=STRING,
    date_clmn=STRING,
    tblname_date_fmt_sbstr=STRING,
    tblname_date_fmt_todate=STRING,
    restore_template=STRING,
    keep_restore_days=INT,
)

SCHEDULES = struct(
    data_id=BIGINT,
    enabled=BOOLEAN,
    check_interval=STRING,
    check_interval_days=ArrayType(INT),
    work_start=BIGINT,
    work_stop=BIGINT,
)

RESTORE_REQUESTS = struct(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    type_archive=BIGINT,
    restore_to_this_date=DATE,
)

LISTING = struct(schemaname=STRING, tablename=STRING)

COLUMNS = struct(
    table_schema=STRING,
    table_name=STRING,
    column_name=STRING,
    ordinal_position=INT,
    data_type=STRING,
)

CATALOG = struct(
    id=BIGINT,
    data_id=BIGINT,
    schemaname=STRING,
    tblname=STRING,
    blsingle_tbl_arch=BOOLEAN,
    file_name=STRING,
    content_date=DATE,
    content_rows=BIGINT,
    archived_at=TIMESTAMP,
    restored_at=TIMESTAMP,
    deleted_at=TIMESTAMP,
    restore_template=STRING,
    purged_at=TIMESTAMP,
    date_column=STRING,
    column_types=ArrayType(struct(column_name=STRING, data_type=STRING)),
)
"""One entry per archived slice. The last two columns are null in imported entries."""

CATALOG_CHANGES = struct(
    change_id=BIGINT,
    changed_at=TIMESTAMP,
    change_kind=STRING,
    schemaname=STRING,
    tblname=STRING,
    content_date=DATE,
    data_id=BIGINT,
    blsingle_tbl_arch=BOOLEAN,
    file_name=STRING,
    content_rows=BIGINT,
    restore_template=STRING,
)

FILES = struct(
    file_path=STRING,
    size_bytes=BIGINT,
    modified_at=TIMESTAMP,
    file_data=BINARY,
    part_of=STRING,
    file_offset=BIGINT,
    appended=BOOLEAN,
)
"""Schema of an archive store's files table.

A file's bytes are either packed inline in ``file_data`` or stored under the root at ``file_path``, starting at
``file_offset`` if that path is a bundle. An entry's ``file_name`` references either a single file by its path
or all files with that name in ``part_of``. A part is ``appended`` if it was added after its slice was purged,
which means its own rows were not purged.
"""


@dataclass(frozen=True)
class RowKind:
    """A row structure shared by many source tables, such as calls or prices.

    An archive matches this kind only if its header contains ``id_column``. If several kinds match, the one with
    the closest columns is used. ``date_column`` determines a row's date unless a policy specifies another column.
    """

    name: str
    id_column: str
    date_column: str
    payload: StructType = field(compare=False)

    @property
    def schema(self) -> StructType:
        """The hot table's schema: the source table key columns followed by the payload columns."""
        return StructType([*struct(schemaname=STRING, tblname=STRING), *self.payload])

    @property
    def date_columns(self) -> list[str]:
        """The names of the payload's date and timestamp columns."""
        temporal_types = (DateType, TimestampType, TimestampNTZType)
        return [
            column.name
            for column in self.payload
            if isinstance(column.dataType, temporal_types)
        ]
