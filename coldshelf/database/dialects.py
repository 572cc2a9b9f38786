"""Database-specific logic for connecting, listing columns and serializing values as archive text."""

from __future__ import annotations

import importlib
import os
import sqlite3
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    TimestampType,
)

LEDGER_TABLE = "coldshelf_ledger"
"""Per-schema table that records every committed change, making task retries idempotent."""

STATEMENT_TIMEOUT_SECONDS = 300
"""Timeout for statement execution and lock waits, so that one table cannot block a run."""


def quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class Dialect(ABC):
    """Base class for SQL dialects. Instances are serialized to executors, so they hold settings but no connection."""

    placeholder: str

    shards = 1
    """Number of shards per schema. A table is assigned to shard ``crc32(lower(name)) % shards``."""

    single_writer = False
    """Whether a transaction blocks all other writers to the same shard."""

    @abstractmethod
    def connect(self, schema: str) -> Any:
        """Open a DB-API connection to the schema, using UTC and implicit transactions."""

    def connect_shard(self, schema: str, shard: int) -> Any:
        """Open a connection to one shard, with the same settings as ``connect``."""
        return self.connect(schema)

    @abstractmethod
    def table(self, schema: str, name: str) -> str: ...

    @abstractmethod
    def list_columns(self, cursor: Any, schema: str) -> None:
        """Execute a query for the table name, column name, position and type of all columns in a schema."""

    @abstractmethod
    def day_of(self, column: str) -> str:
        """Return a SQL expression that formats a date or timestamp column as ``YYYY-MM-DD``."""

    @abstractmethod
    def date_constant(self, day: date) -> str: ...

    @abstractmethod
    def lock(self, cursor: Any, table: str) -> None:
        """Lock a table against other writers until the current transaction ends."""

    @abstractmethod
    def clone(
        self, cursor: Any, table: str, template: str, columns: Sequence[tuple[str, str]]
    ) -> None:
        """Create a table, if missing, from a template with the given columns, within the current transaction."""

    @abstractmethod
    def checksum(self, select_list: str) -> str:
        """Return a SQL expression for an unsigned 32-bit hash of a row's serialized values."""

    @abstractmethod
    def delete(
        self, cursor: Any, from_clause: str, select_list: str
    ) -> tuple[int, int | None]:
        """Run ``DELETE FROM <from_clause>`` and return the deleted rows' count and the sum of their checksums."""

    @abstractmethod
    def insert(
        self, cursor: Any, target: str, rows: Sequence[Sequence[str | None]]
    ) -> None:
        """Bulk insert serialized rows into ``target``, a table name followed by a column list."""

    def streaming_cursor(self, connection: Any) -> Any:
        """Return a cursor that streams rows instead of buffering the full result set."""
        return connection.cursor()

    def as_text(self, column: str, data_type: DataType) -> str:
        """Return a SQL expression that casts a column to archive text. Arrays and structs must be stored as JSON."""
        if isinstance(data_type, BooleanType):
            return f"CASE WHEN {column} THEN 't' WHEN NOT {column} THEN 'f' END"
        return f"CAST({column} AS text)"


@dataclass(frozen=True)
class Postgres(Dialect):
    """PostgreSQL dialect using psycopg 3, for example ``Postgres(partial(psycopg.connect, url))``."""

    open_connection: Callable[[], Any]
    statement_seconds: float = STATEMENT_TIMEOUT_SECONDS
    placeholder = "%s"

    def connect(self, schema: str) -> Any:
        connection = self.open_connection()
        timeout_ms = round(self.statement_seconds * 1000)
        connection.cursor().execute(
            f"SET TIME ZONE 'UTC'; SET DateStyle = 'ISO'; SET statement_timeout = {timeout_ms}"
        )
        connection.commit()
        return connection

    def table(self, schema: str, name: str) -> str:
        return f"{quoted(schema)}.{quoted(name)}"

    def list_columns(self, cursor: Any, schema: str) -> None:
        cursor.execute(
            """SELECT c.relname, a.attname, a.attnum, format_type(a.atttypid, a.atttypmod)
            FROM pg_attribute AS a
            JOIN pg_class AS c ON c.oid = a.attrelid JOIN pg_namespace AS n ON n.oid = c.relnamespace
            WHERE n.nspname = %s AND c.relkind IN ('r', 'p') AND a.attnum > 0 AND NOT a.attisdropped""",
            [schema],
        )

    def day_of(self, column: str) -> str:
        return f"to_char({column}, 'YYYY-MM-DD')"

    def date_constant(self, day: date) -> str:
        return f"DATE '{day}'"

    def lock(self, cursor: Any, table: str) -> None:
        cursor.execute(f"LOCK TABLE {table} IN EXCLUSIVE MODE")

    def clone(
        self, cursor: Any, table: str, template: str, columns: Sequence[tuple[str, str]]
    ) -> None:
        # Concurrent transactions cannot see each other's uncommitted tables, so serialize them with an advisory lock.
        cursor.execute(f"SELECT pg_advisory_xact_lock({zlib.crc32(table.encode())})")
        cursor.execute(
            f"CREATE TABLE IF NOT EXISTS {table} (LIKE {self.table(*template.split('.', 1))} INCLUDING ALL)"
        )

    def checksum(self, select_list: str) -> str:
        return f"('x' || left(md5(ROW({select_list})::text), 8))::bit(32)::bigint"

    def delete(
        self, cursor: Any, from_clause: str, select_list: str
    ) -> tuple[int, int | None]:
        delete_sql = f"DELETE FROM {from_clause} RETURNING {self.checksum(select_list)} AS checksum"
        cursor.execute(
            f"WITH deleted AS ({delete_sql}) SELECT count(*), sum(checksum) FROM deleted"
        )
        return cursor.fetchone()

    def insert(
        self, cursor: Any, target: str, rows: Sequence[Sequence[str | None]]
    ) -> None:
        with cursor.copy(f"COPY {target} FROM STDIN") as stream:
            for row in rows:
                stream.write_row(row)

    def streaming_cursor(self, connection: Any) -> Any:
        return connection.cursor("coldshelf_rows")

    def as_text(self, column: str, data_type: DataType) -> str:
        column_expr = (
            f"CAST({column} AS timestamptz)"
            if isinstance(data_type, TimestampType)
            else column
        )
        return super().as_text(column_expr, data_type)


@dataclass(frozen=True)
class Sqlite(Dialect):
    """SQLite dialect with one file per schema in a folder mounted on all executors. No server is required.

    Dates and timestamps are stored as archive text in UTC, which sorts chronologically. The timeout applies to
    lock waits.

    SQLite scans all table definitions in a file to create or drop a table, and allows one writer per file. Large
    schemas should therefore be split across files with ``shards``. Row conditions then cannot reference other tables.
    """

    folder: str
    statement_seconds: float = STATEMENT_TIMEOUT_SECONDS
    shards: int = 1
    placeholder = "?"
    single_writer = True

    def connect(self, schema: str) -> Any:
        return self.connect_shard(schema, 0)

    def connect_shard(self, schema: str, shard: int) -> Any:
        path = (
            f"{self.folder}/{quote(schema, safe='')}{f'@{shard}' if shard else ''}.db"
        )
        connection = sqlite3.connect(
            path, timeout=self.statement_seconds, isolation_level="IMMEDIATE"
        )
        connection.create_function("crc32", 1, zlib.crc32, deterministic=True)
        return connection

    def table(self, schema: str, name: str) -> str:
        return quoted(name)

    def list_columns(self, cursor: Any, schema: str) -> None:
        cursor.execute(
            """SELECT t.name, c.name, c.cid + 1, c.type
            FROM sqlite_master AS t JOIN pragma_table_info(t.name) AS c WHERE t.type = 'table'"""
        )

    def day_of(self, column: str) -> str:
        return f"substr({column}, 1, 10)"

    def date_constant(self, day: date) -> str:
        return f"'{day}'"

    def lock(self, cursor: Any, table: str) -> None:
        """No-op: a transaction locks the whole database file on its first write."""

    def clone(
        self, cursor: Any, table: str, template: str, columns: Sequence[tuple[str, str]]
    ) -> None:
        column_defs = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in columns
        )
        cursor.execute(f"CREATE TABLE IF NOT EXISTS {table} ({column_defs})")

    def checksum(self, select_list: str) -> str:
        return f"crc32(CAST(json_array({select_list}) AS blob))"

    def delete(
        self, cursor: Any, from_clause: str, select_list: str
    ) -> tuple[int, int | None]:
        totals = cursor.execute(
            f"SELECT count(*), sum({self.checksum(select_list)}) FROM {from_clause}"
        ).fetchone()
        cursor.execute(f"DELETE FROM {from_clause}")
        return totals

    def insert(
        self, cursor: Any, target: str, rows: Sequence[Sequence[str | None]]
    ) -> None:
        cursor.executemany(
            f"INSERT INTO {target} VALUES ({', '.join('?' * len(rows[0]))})", rows
        )

    def as_text(self, column: str, data_type: DataType) -> str:
        if isinstance(data_type, DecimalType):
            is_exact = f"typeof({column}) = 'real' AND round({column}, {data_type.scale}) = {column}"
            return f"CASE WHEN {is_exact} THEN printf('%.{data_type.scale}f', {column}) ELSE CAST({column} AS text) END"
        if isinstance(data_type, DoubleType):
            return f"CASE typeof({column}) WHEN 'real' THEN quote({column}) ELSE CAST({column} AS text) END"
        return super().as_text(column, data_type)


def dialect_from_url(url: str) -> Dialect | None:
    """Return the dialect for ``postgresql://...`` (requires psycopg) or ``sqlite:FOLDER``, or None for other URLs."""
    scheme, _, path = url.partition(":")
    if scheme == "postgresql":
        return Postgres(partial(importlib.import_module("psycopg").connect, url))
    return Sqlite(os.path.abspath(path)) if scheme == "sqlite" else None
