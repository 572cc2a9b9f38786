"""Schemas of the billing tables, and helpers to create working copies that jobs can modify."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DecimalType, DoubleType

from coldshelf import schemas
from coldshelf.functions.dates import truncate_to_month
from coldshelf.operators.aging import DueRows, apply_policies, due_slices
from coldshelf.operators.policies import Policies
from coldshelf.operators.selection import work_list
from coldshelf.schemas import (
    BIGINT,
    BINARY,
    BOOLEAN,
    DATE,
    INT,
    STRING,
    TABLE,
    TIMESTAMP,
    RowKind,
    struct,
)
from coldshelf.session import configure_session, run_concurrently
from coldshelf.sources.folders import Folder
from coldshelf.sources.hot import HotDatabase, HotRows
from coldshelf.sources.named_tables import InPlaceDatabase
from coldshelf.sources.scratch import create_scratch_folder
from coldshelf.sources.store import PACKED_AT, ArchiveRoot, ArchiveFileStore

AS_OF = datetime(2024, 8, 31, tzinfo=timezone.utc)
"""Snapshot timestamp of the billing tables."""

TODAY = AS_OF.date()
RESTORE_THROUGH = date(2023, 9, 30)
HALF_YEAR = (6, "MONTH")

_MONEY = DecimalType(14, 6)

CALLS = RowKind(
    "call_records",
    id_column="call_id",
    date_column="started_at",
    payload=struct(
        call_id=BIGINT,
        started_at=TIMESTAMP,
        carrier_id=BIGINT,
        caller=STRING,
        callee=STRING,
        duration_s=INT,
        charge=_MONEY,
        answered=BOOLEAN,
        note=STRING,
        loaded_at=TIMESTAMP,
    ),
)
RATES = RowKind(
    "rate_records",
    id_column="rate_id",
    date_column="valid_until",
    payload=struct(
        rate_id=BIGINT,
        carrier_id=BIGINT,
        dial_prefix=STRING,
        destination=STRING,
        price=_MONEY,
        rate_state=STRING,
        valid_from=DATE,
        valid_until=DATE,
    ),
)
LOGS = RowKind(
    "log_records",
    id_column="log_id",
    date_column="logged_at",
    payload=struct(
        log_id=BIGINT,
        logged_at=TIMESTAMP,
        log_key=STRING,
        severity=STRING,
        message=STRING,
        log_tags=ArrayType(STRING),
        detail=struct(code=INT, elapsed=DoubleType(), retry_at=TIMESTAMP),
        frame=BINARY,
    ),
)
KINDS = (CALLS, RATES, LOGS)

EXPORTED_KINDS = (CALLS, RATES)
"""Row kinds that the existing archive files can contain."""

AMOUNT = {CALLS: "charge", RATES: "price"}

INVOICES = struct(
    invoice_id=BIGINT,
    carrier_id=BIGINT,
    direction=STRING,
    invoice_date=DATE,
    invoice_state=STRING,
    amount=DecimalType(14, 2),
)

SCHEMAS = {
    **{kind.name: kind.schema for kind in KINDS},
    "retention_policies": schemas.POLICIES,
    "run_schedules": schemas.SCHEDULES,
    "restore_requests": schemas.RESTORE_REQUESTS,
    "table_listing": schemas.LISTING,
    "table_columns": schemas.COLUMNS,
    "carrier_invoices": INVOICES,
    "archive_catalog": schemas.CATALOG,
    "archive_files": schemas.FILES,
    "catalog_changes": schemas.CATALOG_CHANGES,
}


def money_sum(amount_expr: str) -> str:
    """Build a SQL expression that sums a monetary amount, defaulting to 0 for empty or all-null input."""
    return f"CAST(coalesce(sum({amount_expr}), 0) AS decimal(24,6))"


def record_columns(kind: RowKind, prefix: str = "") -> list[str]:
    """Return a hot table's columns in standard order: ID, source table, then the remaining payload columns."""
    id_column, *other_columns = (prefix + name for name in kind.payload.names)
    return [id_column, *TABLE, *other_columns]


class BillingDataset:
    """A directory containing one Parquet table per name in ``SCHEMAS``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = Folder.at(spark, folder)

    def location(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.location(name).location)

    def hot(self, kinds: Sequence[RowKind] = KINDS) -> HotRows:
        return {kind: self.table(kind.name) for kind in kinds}

    @cached_property
    def policies(self) -> Policies:
        return Policies.from_table(self.table("retention_policies"))

    @cached_property
    def listing(self) -> DataFrame:
        return self.table("table_listing")

    @cached_property
    def columns(self) -> DataFrame:
        return self.table("table_columns")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("archive_catalog")

    @cached_property
    def store(self) -> ArchiveFileStore:
        return ArchiveFileStore(self.table("archive_files").selectExpr("*", PACKED_AT))

    @cached_property
    def business_tables(self) -> dict[str, DataFrame]:
        return {"carrier_invoices": self.table("carrier_invoices")}

    def work_on(self, run_date: date) -> DataFrame:
        return work_list(self.listing, self.policies, run_date, self.business_tables)

    @cached_property
    def work(self) -> DataFrame:
        return self.work_on(TODAY)

    @cached_property
    def due_rows(self) -> list[DueRows]:
        return apply_policies(self.hot(), self.policies, TODAY)

    @cached_property
    def due(self) -> DataFrame:
        return due_slices(self.due_rows, self.work)

    def database_copy(
        self, kinds: Sequence[RowKind] = KINDS, location: str | None = None
    ) -> HotDatabase:
        """Create a working copy of the hot database that shares the input files (copy-on-write)."""
        target = location or create_scratch_folder(self.spark, "database")
        database = HotDatabase.create(self.spark, target, kinds, self.business_tables)
        hot_tables = {kind.name: table for kind, table in database.tables.items()}
        for name, table in {
            **hot_tables,
            "table_listing": database.listing,
            "table_columns": database.columns,
        }.items():
            table.link(self.location(name), "given")
        return database

    @contextmanager
    def monthly_tables(self) -> Iterator[tuple[InPlaceDatabase, dict[RowKind, str]]]:
        """Copy the hot tables to Spark tables partitioned by ``partition_month``, and unregister them on exit."""
        folder = create_scratch_folder(self.spark, "tables")
        table_names = {kind: f"{kind.name}_{uuid.uuid4().hex[:12]}" for kind in KINDS}

        def write_partitioned_table(kind: RowKind) -> None:
            rows = self.table(kind.name).selectExpr(
                "*", f"{truncate_to_month(kind.date_column)} AS partition_month"
            )
            writer = rows.hint("rebalance", "partition_month").write.partitionBy(
                "partition_month"
            )
            writer.saveAsTable(
                table_names[kind], "parquet", path=(folder / kind.name).location
            )

        try:
            run_concurrently(
                self.spark, [partial(write_partitioned_table, kind) for kind in KINDS]
            )
            date_columns = {
                name: kind.date_column for kind, name in table_names.items()
            }
            database = InPlaceDatabase(
                self.spark, folder / "database", date_columns, self.business_tables
            )
            database.listing.link(self.location("table_listing"), "given")
            yield database, table_names
        finally:
            for name in table_names.values():
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def empty_root(self) -> ArchiveRoot:
        return ArchiveRoot(self.spark, create_scratch_folder(self.spark, "archive"))

    def root_copy(self, location: str | None = None) -> ArchiveRoot:
        """Create a working copy of the catalog and file store that shares the input files (copy-on-write)."""
        root = ArchiveRoot(self.spark, location) if location else self.empty_root()
        root.catalog.link(self.location("archive_catalog"), "given")
        root.files.link(self.location("archive_files"), "given")
        return root
