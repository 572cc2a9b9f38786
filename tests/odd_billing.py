"""Small synthetic billing tables, sampled from a few edge-case values so that corner cases occur often.

The data includes duplicate rows, nulls in most columns, overlapping and invalid policies, every catalog entry
state, and some deliberately corrupted archive files.
"""

import gzip
import random
from dataclasses import asdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    StringType,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from coldshelf.operators.policies import Policy
from coldshelf.queries.billing import CALLS, LOGS, RATES, SCHEMAS

ARCHIVED_DAYS = [
    date(2023, 7, 30),
    date(2023, 7, 31),
    date(2023, 8, 1),
    date(2023, 9, 30),
    date(2023, 10, 1),
]
LATER_DAYS = [
    date(2023, 12, 30),
    date(2024, 1, 31),
    date(2024, 2, 28),
    date(2024, 2, 29),
    date(2024, 8, 30),
    None,
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(seconds=60.5),
    timedelta(seconds=61),
    timedelta(days=1, microseconds=-1),
]
EDGE_CASE_STRINGS = [
    "",
    "NULL",
    '"NULL"',
    " x ",
    "a;b",
    "a\r\nb",
    "tail\\",
    "nul\0",
    "ö",
    "closed",
    "closed",
]
MICROSECONDS_PER_HOUR = 3_600_000_000

INVOICE_TABLES_SQL = """SELECT direction || '_' || CAST(carrier_id AS STRING) || '_' || CAST(invoice_id AS STRING)
    || '_calls' AS tblname FROM carrier_invoices WHERE invoice_date < :cutoff"""
POLICIES = [
    Policy(
        2,
        "it's",
        "^Day",
        6,
        "MONTH",
        380,
        "table",
        None,
        "started_at",
        r"\d{8}",
        "YYYYMMDD",
        "it's._new",
        10,
    ),
    Policy(10, "it's", "n7$", 100, "DAY", -1, "record", "NOT answered", "started_at"),
    Policy(
        3,
        "bill_out",
        "^$",
        6,
        "MONTH",
        0,
        "table",
        INVOICE_TABLES_SQL,
        "started_at",
        None,
        None,
        "bill_out._new",
        0,
    ),
    Policy(
        4,
        "tariff",
        "ffer",
        183,
        "DAY",
        336,
        "record",
        "rate_state <> ''",
        "valid_until",
        None,
        None,
        "",
        11,
    ),
    Policy(
        5, "tariff", "Promo", 1, "DAY", 0, "record", "no_such_column > 0", "valid_until"
    ),
    Policy(
        6,
        "oplog",
        "Trace",
        1,
        "YEAR",
        -5,
        "table",
        None,
        "logged_at",
        r"_(\d+\.\d+)",
        "MM.YYYY",
    ),
    Policy(
        7,
        "oplog",
        "Audit",
        0,
        "YEAR",
        30,
        "table",
        None,
        "logged_at",
        r"\d+",
        "YYYY",
        "oplog._lost",
    ),
    Policy(8, "oplog", "(", 1, "WEEK", 0, "view"),
    Policy(
        9, "bill_out", ".", 1, "DAY", 0, "table", "SELECT tblname FROM nowhere", "note"
    ),
]
SCHEDULES = [
    (2, True, "WEEK", [6, 6, None], 23 * MICROSECONDS_PER_HOUR, 0),
    (4, True, "MONTH", [-1, 30], 0, 0),
    (6, True, "WEEK", [], MICROSECONDS_PER_HOUR, None),
    (3, False, "WEEK", [6], 0, MICROSECONDS_PER_HOUR),
    (7, True, "YEAR", [0, 7], 0, 24 * MICROSECONDS_PER_HOUR - 1),
    (99, True, "MONTH", [], 0, MICROSECONDS_PER_HOUR),
]
SOURCE_TABLES = {
    ("it's", "Day20230730_n7"): CALLS,
    ("it's", "Day20230801 ö%*"): CALLS,
    ("it's", "Day20230230_n7"): CALLS,
    ("bill_out", "out_1_1_calls"): CALLS,
    ("bill_out", "out_1_1_redo"): CALLS,
    ("bill_out", "out_2_2_calls"): CALLS,
    ("tariff", "Offer1"): RATES,
    ("tariff", "offer1"): RATES,
    ("tariff", "Promo.2"): RATES,
    ("oplog", "Trace_07.2023"): LOGS,
    ("oplog", "Trace_08.2023"): LOGS,
    ("oplog", "Audit2023"): LOGS,
}
DROPPED_TABLES = {
    ("it's", "Day20230731"): CALLS,
    ("bill_out", "out_2_2_redo"): CALLS,
    ("tariff", "Offer9"): RATES,
}
OWNERS = {"it's": 2, "bill_out": 3, "tariff": 4}
INVOICES = [
    (1, 1, "out", date(2023, 9, 1), "disputed", Decimal("1.50")),
    (2, 2, "out", date(2024, 1, 15), "disputed", None),
    (3, None, "out", date(2023, 9, 1), "disputed", None),
    (4, 1, "in", None, "Disputed", None),
]


def get_legacy_columns(kind):
    return [*reversed(kind.payload.names[:2]), "circuit", *kind.payload.names[3:]]


def format_field(value):
    if isinstance(value, bool):
        return "t" if value else "f"
    if isinstance(value, datetime):
        return f"{value + timedelta(hours=5, minutes=30)}+05:30"
    if isinstance(value, str) and (value == "NULL" or set(value) & set(';"\r\n')):
        return '"' + value.replace('"', '""') + '"'
    return "NULL" if value is None else str(value)


class EdgeCaseBillingData:
    def __init__(self, seed):
        self.chance = random.Random(seed)
        self.tables = {name: [] for name in SCHEMAS}
        self.tables.update(
            retention_policies=list(map(asdict, POLICIES)), run_schedules=SCHEDULES
        )
        self.tables.update(carrier_invoices=INVOICES)
        self.add_metadata()
        for table, kind in (SOURCE_TABLES | DROPPED_TABLES).items():
            for day in ARCHIVED_DAYS + LATER_DAYS:
                rows = self.payloads(kind, day)
                if day in ARCHIVED_DAYS and kind is not LOGS:
                    archived = self.add_archive(table, kind, day)
                    rows = self.pick(
                        [],
                        [],
                        rows,
                        rows,
                        archived,
                        archived,
                        archived[1:],
                        archived * 2,
                        archived * 3 + rows,
                    )
                if table in SOURCE_TABLES:
                    self.tables[kind.name] += [
                        {"schemaname": table[0], "tblname": table[1], **row}
                        for row in rows
                    ]
        self.add_events()

    def pick(self, *values):
        return self.chance.choice(values)

    def instant(self, day):
        return day and datetime(day.year, day.month, day.day) + self.pick(*TIME_OFFSETS)

    def value(self, data_type):
        if self.chance.random() < 0.2:
            return None
        if isinstance(data_type, ArrayType):
            return [self.value(data_type.elementType) for _ in range(self.pick(0, 2))]
        if isinstance(data_type, StructType):
            return {field.name: self.value(field.dataType) for field in data_type}
        values_by_type = {
            StringType: EDGE_CASE_STRINGS,
            DecimalType: [Decimal("-0.25"), Decimal("99999999.999999"), Decimal(0)],
            DoubleType: [float("nan"), 0.1],
            BooleanType: [True, False],
            BinaryType: [b"", b"\0;"],
            DateType: LATER_DAYS,
            TimestampType: [self.instant(day) for day in LATER_DAYS],
        }
        return self.pick(*values_by_type.get(type(data_type), [1, 2]))

    def payloads(self, kind, day):
        rows = []
        for _ in range(self.pick(0, 1, 3, 5)):
            row = {column.name: self.value(column.dataType) for column in kind.payload}
            row |= {
                kind.id_column: self.pick(-1, 1, 2),
                kind.date_column: day if kind is RATES else self.instant(day),
            }
            rows += [row] * self.pick(1, 1, 2)
        return rows

    def add_metadata(self):
        table_defs = {
            table: (kind, kind.payload.names) for table, kind in SOURCE_TABLES.items()
        }
        table_defs["it's", "Day20230101"] = CALLS, get_legacy_columns(CALLS)
        for schema in ("it's", "bill_out"):
            table_defs[schema, "_new"] = CALLS, CALLS.payload.names
            table_defs[schema, "_old"] = CALLS, get_legacy_columns(CALLS)
        self.tables["table_listing"] = [
            *table_defs,
            ("it's", "Day20230102"),
            next(iter(table_defs)),
        ]
        for table, (kind, column_names) in table_defs.items():
            types = {
                column.name: column.dataType.simpleString() for column in kind.payload
            }
            self.tables["table_columns"] += [
                (*table, c, 2 * i, types.get(c, "string"))
                for i, c in enumerate(column_names)
            ]

    def add_archive(self, table, kind, day):
        """Add a catalog entry and its file (either may be invalid or missing) and return the archived rows."""
        template, header = self.pick(
            *[("_new", kind.payload.names)] * 3, ("_old", get_legacy_columns(kind))
        )
        rows = [
            {name: row[name] if name in header else None for name in row}
            for row in self.payloads(kind, day)
        ]
        lines = [
            header,
            *([format_field(row.get(name, "c1")) for name in header] for row in rows),
        ]
        csv_bytes = "".join(";".join(line) + "\n" for line in lines).encode()
        valid_gzip = gzip.compress(csv_bytes, mtime=0)
        data = self.pick(
            *[valid_gzip] * 25,
            None,
            b"",
            valid_gzip[:-3],
            gzip.compress(csv_bytes + b'1;"open\n', mtime=0),
        )
        path = f"{table[0]}/{day:%Y%m%d}/{table[1]}.backup.gz"
        archived_at = self.instant(date(2024, 2, 28))
        if data is not None:
            self.tables["archive_files"].append(
                (path + self.pick(*[""] * 30, ".1"), len(data), archived_at, data)
            )
        entry = {
            "id": len(self.tables["archive_catalog"]),
            "data_id": self.pick(*[OWNERS[table[0]]] * 15, 0, 10),
            "schemaname": table[0],
            "tblname": table[1],
            "blsingle_tbl_arch": kind is CALLS,
            "file_name": path,
            "content_date": day,
            "content_rows": len(rows) + self.pick(*[0] * 25, 40),
            "archived_at": archived_at,
            "restored_at": self.instant(
                self.pick(*[None] * 6, date(2024, 8, 20), date(2024, 8, 21))
            ),
            "deleted_at": self.instant(
                self.pick(*[None] * 20, date(2020, 1, 1), date(2024, 9, 1))
            ),
            "restore_template": self.pick(*[f"{table[0]}.{template}"] * 15, None, ""),
            "purged_at": self.pick(*[archived_at] * 3, None),
        }
        self.tables["archive_catalog"] += self.pick(*[[entry]] * 20, [])
        return rows

    def add_events(self):
        for change_id in range(60):
            (schema, table), day = self.pick(*list(SOURCE_TABLES)[:3]), self.pick(
                *ARCHIVED_DAYS[3:], *LATER_DAYS[:3]
            )
            kind = self.pick("archived", "archived", "restored", "deleted", "Deleted")
            slice_key = schema, self.pick(table, f'"{table}"'), day
            attributes = (
                self.pick(2, 10, None),
                self.pick(True, False),
                f"v{change_id}",
                change_id,
                self.pick("", None, "t"),
            )
            change = (
                change_id,
                self.instant(date(2024, 9, 1)),
                kind,
                *slice_key,
                *attributes,
            )
            self.tables["catalog_changes"] += [change] * self.pick(1, 2)
        for request_id in range(9):
            filters = self.pick(None, 0, 2, 3, 4, 77), self.pick(None, *ARCHIVED_DAYS)
            self.tables["restore_requests"].append(
                (request_id, self.instant(date(2024, 9, 1)), *filters)
            )

    def write(self, output_dir):
        for name, rows in self.tables.items():
            schema = to_arrow_schema(SCHEMAS[name])
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
            )
        events = [
            (self.instant(date(2024, 1, self.pick(14, 15))), self.value(DoubleType()))
            for _ in range(20)
        ]
        timestamps, values = zip(*events, (None, 1.0))
        columns = {"event_id": [1] * len(timestamps), "ts": timestamps, "value": values}
        pq.write_table(pa.table(columns), output_dir / "events.parquet")
        order_dates = [
            date(1996, 6, 15),
            date(1996, 6, 16),
            date(1998, 2, 27),
            date(1998, 2, 28),
        ]
        orders = {
            "o_orderkey": range(5),
            "o_orderdate": [*map(self.instant, order_dates), None],
        }
        pq.write_table(pa.table(orders), output_dir / "orders.parquet")
        line_items = {
            "l_orderkey": [0, 0, 1, 3, 4, 9],
            "l_tax": [0.1, 0.1, float("nan"), None, -0.0, 1e300],
        }
        pq.write_table(pa.table(line_items), output_dir / "lineitem.parquet")
        return str(output_dir)
