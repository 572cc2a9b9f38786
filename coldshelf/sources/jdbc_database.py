"""Discover the tables of a live database from its metadata and read them through Spark's JDBC source.

Tables with the same schema are read in a single job. A table with few rows in the requested date range takes one task;
only larger tables are first split into balanced ranges. The number of Spark jobs therefore scales with the number of
large tables rather than the total table count.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldshelf.functions.sql_text import identifier, literal, type_name
from coldshelf.joins import create_local_df, union_all
from coldshelf.schemas import COLUMNS, DATE, TABLE, RowKind, struct
from coldshelf.session import configure_session, run_concurrently
from coldshelf.sources.hot import HotRows
from coldshelf.sources.jdbc import (
    Connection,
    JdbcTable,
    is_working_table,
    get_sql_state_or_raise,
)
from coldshelf.sources.jdbc_ranges import RangePartitionPlanner, compute_rows_per_task

TableKey = tuple[str, str]

TableKinds = Mapping[TableKey, RowKind | None]
"""Maps each table to its row kind, or to None if it is unreadable or has no date or timestamp column."""

EMPTY_ROW_KIND = RowKind("none", "day", "day", struct(day=DATE))
"""Placeholder that gives query plans a schema when there are no tables to read."""

# SQLSTATE prefixes for a rejected DROP: dependent objects (PostgreSQL), access violation, dependent objects (Derby).
_DROP_ERROR_SQL_STATES = ("2B", "42", "X0Y")

# Without a fetch size, some JDBC drivers load a task's entire result set into memory.
_DEFAULT_PROPERTIES = {"fetchsize": "1000"}


class DateRangeScan(NamedTuple):
    """A table scan from ``first`` to ``last`` inclusive, filtered by a ``condition`` in the database's SQL dialect."""

    schemaname: str
    tblname: str
    date_column: str
    first: date
    last: date
    condition: str = "1 = 1"

    @property
    def key(self) -> TableKey:
        return self.schemaname, self.tblname


class Scan(NamedTuple):
    """A scan result: the matching ``rows``, and the tables that are ``unreadable`` or lack the given date column."""

    rows: HotRows
    unreadable: list[TableKey]


class _ScanExtent(NamedTuple):
    """A date range scan trimmed to start on its first non-empty day, along with the range's row count."""

    span: DateRangeScan
    kind: RowKind
    ranges: RangePartitionPlanner
    rows: int


def _kind(schema: StructType) -> RowKind | None:
    """Derive the row kind for a schema. Its name is stable across processes because journals reference it."""
    payload = struct(**{column.name: column.dataType for column in schema})
    kind = RowKind(
        f"shape_{hashlib.sha256(payload.json().encode()).hexdigest()[:12]}",
        payload.names[0],
        "",
        payload,
    )
    if not kind.date_columns or any(name.lower() in TABLE for name in payload.names):
        return None
    return replace(kind, date_column=kind.date_columns[0])


def distinct_row_kinds(table_kinds: TableKinds) -> list[RowKind]:
    return list(dict.fromkeys(filter(None, table_kinds.values()))) or [EMPTY_ROW_KIND]


def build_column_metadata(spark: SparkSession, table_kinds: TableKinds) -> DataFrame:
    columns = (
        (*key, column.name, position, type_name(column.dataType))
        for key, kind in table_kinds.items()
        for position, column in enumerate(kind.payload if kind else (), 1)
    )
    return create_local_df(spark, columns, COLUMNS)


def _balanced_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames pairwise. Chaining thousands of unions would make Spark reanalyse the growing plan each time."""
    while len(dfs) > 1:
        dfs = [union_all(pair) for pair in batched(dfs, 2)]
    return dfs[0]


class JdbcDatabase:
    """A JDBC database with schemas, transactional DDL and UTC sessions. Identifiers are used exactly as stored.

    ``properties`` are Spark JDBC options. ``task_rows`` sets the target rows per task, which is otherwise derived from
    the cluster size. ``business_tables`` are DataFrames that policy queries can reference by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        business_tables: Mapping[str, DataFrame] | None = None,
        task_rows: int | None = None,
    ):
        self.spark = configure_session(spark)
        self.task_rows = task_rows
        self.business_tables = dict(business_tables or {})
        self.any_table = JdbcTable(
            url, "unnamed", _DEFAULT_PROPERTIES | dict(properties or {})
        )

    @property
    def identity(self) -> str:
        """A hash that identifies the database in a journal. Excludes URL parameters, which may contain a password."""
        return hashlib.sha256(
            self.any_table.url.replace(";", "?").partition("?")[0].encode()
        ).hexdigest()[:16]

    def connect(self) -> AbstractContextManager[Connection]:
        return self.any_table.connect(self.spark)

    def table(self, schema_name: str, table_name: str) -> JdbcTable:
        quote = partial(self.any_table.quoted, self.spark)
        return replace(
            self.any_table, table=f"{quote(schema_name)}.{quote(table_name)}"
        )

    def tables(self, schemas: Iterable[str]) -> list[TableKey]:
        """List the tables in the given schemas, excluding views and working tables created by runs."""
        with self.connect() as connection:
            keys = [
                (schema_name, name)
                for schema_name in sorted(schemas)
                for name in connection.tables(schema_name)
            ]
        return [key for key in keys if not is_working_table(key[1])]

    def kinds_of(self, tables: Collection[TableKey]) -> TableKinds:
        def get_row_kind(key: TableKey) -> RowKind | None:
            try:
                return _kind(self.table(*key).read(self.spark).schema)
            except Py4JJavaError as error:
                get_sql_state_or_raise(error, "42")
                return None

        tables = sorted(tables)
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [partial(get_row_kind, key) for key in tables]
                ),
            )
        )

    def scan(self, scans: Sequence[DateRangeScan]) -> Scan:
        """Build lazy DataFrames that read the data at execution time. Overlapping scans return each row only once."""
        kinds = self.kinds_of({scan.key for scan in scans})
        readable = [
            scan
            for scan in scans
            if kinds[scan.key] and scan.date_column in kinds[scan.key].date_columns
        ]
        extents = run_concurrently(
            self.spark,
            [partial(self._measure, scan, kinds[scan.key]) for scan in readable],
        )
        task_rows = self.task_rows or compute_rows_per_task(
            self.spark, sum(extent.rows for extent in extents)
        )
        dfs_by_kind = defaultdict(list)
        prior_filters = defaultdict(list)
        for scan, kind, planner, rows in (extent for extent in extents if extent.rows):
            filters = [
                scan.condition,
                *(
                    f"CASE WHEN {prior} THEN 1 ELSE 0 END = 0"
                    for prior in prior_filters[scan.key]
                ),
            ]
            predicates = [
                " AND ".join([range_filter, *filters])
                for range_filter in planner.span_parts(
                    scan.first, scan.last, rows, task_rows
                )
            ]
            prior_filters[scan.key].append(
                f"{planner.span(scan.first, scan.last)} AND {scan.condition}"
            )
            dfs_by_kind[kind].append(self._read(scan.key, kind, predicates))
        rows = {kind: _balanced_union(dfs) for kind, dfs in dfs_by_kind.items()}
        unreadable = sorted({scan.key for scan in set(scans).difference(readable)})
        return Scan(
            rows
            or {EMPTY_ROW_KIND: create_local_df(self.spark, [], EMPTY_ROW_KIND.schema)},
            unreadable,
        )

    def _measure(self, scan: DateRangeScan, kind: RowKind) -> _ScanExtent:
        table = self.table(*scan.key)
        planner = RangePartitionPlanner(self.spark, table, scan.date_column)
        column = table.quoted(self.spark, scan.date_column)
        with self.connect() as connection, connection.transaction():
            range_filter = planner.span(scan.first, scan.last)
            row_count, earliest = connection.first(
                f"SELECT COUNT(*), MIN({column}) FROM {table.table} WHERE {range_filter}"
            )
        start_date = (
            max(scan.first, date.fromisoformat(earliest[:10]))
            if earliest
            else scan.first
        )
        return _ScanExtent(
            scan._replace(first=start_date), kind, planner, int(row_count)
        )

    def _read(
        self, key: TableKey, kind: RowKind, predicates: Sequence[str]
    ) -> DataFrame:
        key_exprs = (f"{literal(value)} AS {name}" for name, value in zip(TABLE, key))
        # Cast away per-table CHAR and VARCHAR lengths, or Spark would pad values from other tables to match.
        types = {
            identifier(column.name): type_name(column.dataType)
            for column in kind.payload
        }
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in types.items()
        )
        return (
            self.table(*key)
            .read(self.spark, predicates)
            .selectExpr(*key_exprs, *cast_exprs)
        )

    def drop_if_empty(self, connection: Connection, key: TableKey) -> bool:
        """Drop a table if empty, locking it against concurrent inserts. Return False if the drop is rejected."""
        table = self.table(*key).table
        try:
            with connection.transaction():
                # Check before locking so that tables already holding rows are never locked.
                if not connection.finds(f"SELECT 1 FROM {table}"):
                    connection.execute(f"LOCK TABLE {table} IN EXCLUSIVE MODE")
                    if not connection.finds(f"SELECT 1 FROM {table}"):
                        connection.execute(f"DROP TABLE {table}")
        except Py4JJavaError as error:
            return not get_sql_state_or_raise(error, *_DROP_ERROR_SQL_STATES)
        return True
