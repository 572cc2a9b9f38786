"""Test helpers for a small synthetic sales database and its archive root."""

import gzip
import uuid
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldshelf import schemas
from coldshelf.jobs.archive import run_archive
from coldshelf.operators.policies import Policy
from coldshelf.schemas import BIGINT, DATE, STRING, TIMESTAMP, RowKind, struct
from tests.comparing import rows_of

NOW = datetime(2024, 2, 1)
SALES = RowKind(
    "sales",
    "sale_id",
    "sold_at",
    struct(sale_id=BIGINT, sold_at=TIMESTAMP, paid_on=DATE, note=STRING),
)
HEADER = "sale_id;sold_at;paid_on;note\n"


def january(day):
    return date(2024, 1, day)


def make_sale(number, day, note=None, table="till", paid_on=None):
    return (
        "shop",
        table,
        number,
        day and datetime(2024, 1, day, 12, 0, 0, 250),
        paid_on,
        note,
    )


def record_policy(number=1, **settings):
    """Build a record-level policy that by default archives sales dated before 15 January."""
    defaults = {
        "tblname_pattern": "^till",
        "arch_data_after": 17,
        "condition_fmt": "true",
        "date_clmn": "sold_at",
    }
    return Policy(number, "shop", **{"entity": "record", **defaults, **settings})


def make_table_policy(number=2, **settings):
    """Build a table-level policy that by default archives tables whose names contain a date before 15 January."""
    name_settings = {
        "tblname_pattern": "^day",
        "tblname_date_fmt_sbstr": r"\d{8}",
        "tblname_date_fmt_todate": "YYYYMMDD",
    }
    defaults = {
        "entity": "table",
        "condition_fmt": None,
        "restore_template": "shop._sales",
    }
    return record_policy(number, **{**name_settings, **defaults, **settings})


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Dicts may omit columns, and naive timestamps are treated as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def packed(path, data):
    """Build a row for the archive store's file table, gzip-compressing ``data`` if it is a string."""
    data = gzip.compress(data.encode()) if isinstance(data, str) else data
    return {
        "file_path": path,
        "size_bytes": len(data),
        "modified_at": NOW,
        "file_data": data,
    }


def collect_by_day(slices, *columns):
    """Collect the given columns of a slices DataFrame into a dict keyed by day of month."""
    rows = rows_of(slices, "day(content_date)", *columns)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def listing(spark, *tables):
    return create_df(spark, schemas.LISTING, [("shop", table) for table in tables])
