"""Access to database tables through Spark's JDBC data source."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

# java.sql constants: two isolation levels, and the RESTRICT and NO ACTION foreign key delete rules.
_REPEATABLE_READ, _SERIALIZABLE = 4, 8
_NON_CASCADING_DELETE_RULES = {"1", "3"}

REJECTION_SQL_STATES = ("22", "23", "42")
"""SQLSTATE classes specific to one table or slice: data exception, constraint violation, name or access rule error."""

_TABLE_TYPES = ("TABLE", "PARTITIONED TABLE")


def get_sql_state_or_raise(error: Py4JJavaError, *state_classes: str) -> str:
    """Return the error's SQLSTATE if it belongs to one of ``state_classes``. Otherwise, re-raise the error."""
    cause = error.java_exception
    sql_state = cause.getSQLState() if "getSQLState" in dir(cause) else None
    if not (sql_state or "").startswith(state_classes):
        raise error
    return sql_state


class RowCountMismatchError(Exception):
    """Raised when a statement affects an unexpected number of rows."""


class Connection:
    """JDBC connection wrapper for running statements inside the database and reading its metadata."""

    def __init__(self, connection):
        self._connection = connection
        connection.setAutoCommit(False)

    def repeat_reads(self) -> None:
        """Set the isolation level to REPEATABLE READ, falling back to SERIALIZABLE.

        This prevents a transaction from deleting a row that was concurrently modified after it read that row.
        """
        is_supported = self._connection.getMetaData().supportsTransactionIsolationLevel(
            _REPEATABLE_READ
        )
        self._connection.setTransactionIsolation(
            _REPEATABLE_READ if is_supported else _SERIALIZABLE
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self._connection.rollback()
            raise
        self._connection.commit()

    @contextmanager
    def savepoint(self) -> Iterator[None]:
        """Set a savepoint and roll back to it on error, leaving the rest of the transaction intact."""
        savepoint = self._connection.setSavepoint()
        try:
            yield
        except Exception:
            self._connection.rollback(savepoint)
            raise

    def execute(self, sql: str, expected_rows: int | None = None) -> int:
        """Execute a statement and return the affected row count, checking it against ``expected_rows`` if given."""
        with closing(self._connection.createStatement()) as statement:
            affected_rows = statement.executeLargeUpdate(sql)
        if expected_rows not in (None, affected_rows):
            raise RowCountMismatchError(
                f"{affected_rows} rows instead of {expected_rows}"
            )
        return affected_rows

    def first(self, query: str) -> list[str | None] | None:
        """Return the first row of a query as strings, or None if the result is empty."""
        with closing(self._connection.createStatement()) as statement:
            statement.setMaxRows(1)
            result_set = statement.executeQuery(query)
            return next(
                _iter_string_rows(
                    result_set, range(1, result_set.getMetaData().getColumnCount() + 1)
                ),
                None,
            )

    def finds(self, query: str) -> bool:
        return self.first(query) is not None

    def has_table(self, table: str) -> bool:
        """Return whether a table can be queried. Like the metadata calls, this runs in its own transaction."""
        try:
            with self.transaction():
                self.first(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            return not get_sql_state_or_raise(error, "42")
        return True

    def tables(self, schema_name: str) -> list[str]:
        """List the tables in a schema, excluding views."""
        with self.transaction():
            rows = self._connection.getMetaData().getTables(
                None, schema_name, "%", None
            )
            rows = list(
                _iter_string_rows(rows, ["TABLE_SCHEM", "TABLE_NAME", "TABLE_TYPE"])
            )
        return [
            name
            for schema, name, table_type in rows
            if schema == schema_name and table_type in _TABLE_TYPES
        ]

    def cascades(self, schema_name: str, table_name: str) -> bool:
        """Return whether deleting from a table also deletes or updates other rows through a foreign key."""
        with self.transaction():
            keys = self._connection.getMetaData().getExportedKeys(
                None, schema_name, table_name
            )
            return (
                not {rule for (rule,) in _iter_string_rows(keys, ["DELETE_RULE"])}
                <= _NON_CASCADING_DELETE_RULES
            )


def _iter_string_rows(
    result_set, columns: Sequence[int | str]
) -> Iterator[list[str | None]]:
    while result_set.next():
        yield [result_set.getString(column) for column in columns]


class CheckpointTable:
    """A working table that records each completed slice in the same transaction that processes it."""

    def __init__(self, connection: Connection, name: str):
        self._connection = connection
        self.table = f"{name}_done"

    def create(self) -> None:
        self._connection.execute(
            f"CREATE TABLE {self.table} (slice_number DECIMAL(19) PRIMARY KEY)"
        )

    def __contains__(self, number: int) -> bool:
        return self._connection.finds(
            f"SELECT 1 FROM {self.table} WHERE slice_number = {number:d}"
        )

    def add(self, number: int) -> None:
        self._connection.execute(f"INSERT INTO {self.table} VALUES ({number:d})")

    def discard(self, *other_working_tables: str) -> None:
        """Drop this table and the given working tables. Call only after the result has been persisted elsewhere."""
        for table in filter(
            self._connection.has_table, [*other_working_tables, self.table]
        ):
            with self._connection.transaction():
                self._connection.execute(f"DROP TABLE {table}")


def working_name() -> str:
    """Generate a unique name prefix for one run's working tables."""
    return f"coldshelf_{uuid.uuid4().hex[:10]}"


def is_working_table(table_name: str) -> bool:
    return bool(re.fullmatch("coldshelf_[0-9a-f]{10}_(rows|done)", table_name.lower()))


@dataclass(frozen=True)
class JdbcTable:
    """A database table. ``properties`` are Spark's JDBC options, such as the user and the fetch size.

    The database session time zone must be UTC.
    """

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict)

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def quoted(self, spark: SparkSession, name: str) -> str:
        return self._dialect(spark).quoteIdentifier(name)

    def read(
        self, spark: SparkSession, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table, with one partition and one query per predicate."""
        return spark.read.jdbc(
            self.url,
            self.table,
            predicates=predicates,
            properties=dict(self.properties),
        )

    def ask(self, spark: SparkSession, query: str) -> list[Row]:
        """Push an aggregate query down to the database and collect the result, which should be small."""
        return spark.read.jdbc(
            self.url, f"({query}) answer", properties=dict(self.properties)
        ).collect()

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[Connection]:
        """Open a connection with the same JDBC driver and credentials that Spark's tasks use."""
        jvm = spark._jvm
        settings = jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, self.table, settings
        )
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            yield Connection(connection)
