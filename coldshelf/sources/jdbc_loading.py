"""Load slices into a database table in parallel, keeping each slice's load atomic and idempotent.

Spark's JDBC writer commits per task, so a retried task writes duplicates. Rows are therefore written to a staging
table along with their row numbers. One transaction per slice then inserts the deduplicated rows into the target,
validates the row count, and records a checkpoint that prevents the slice from being loaded again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from coldshelf.sources.jdbc import (
    REJECTION_SQL_STATES,
    Connection,
    JdbcTable,
    CheckpointTable,
    RowCountMismatchError,
    get_sql_state_or_raise,
)

SLICE_NUMBER = "_slice"
ROW_NUMBER = "_row"
_COPY = "_copy"


class SliceLoad(NamedTuple):
    """A staged slice. It may target another ``table`` with the same columns, created from ``template`` if missing."""

    number: int
    rows: int
    table: str | None = None
    template: str | None = None


class StagedLoad:
    """A load into the target's ``columns``. ``name`` prefixes the staging and checkpoint tables and must be unique."""

    def __init__(
        self, spark: SparkSession, target: JdbcTable, columns: Iterable[str], name: str
    ):
        self._spark, self._target = spark, target
        self._staging = replace(target, table=f"{name}_rows")
        self._name = name
        self._columns = ", ".join(target.quoted(spark, column) for column in columns)
        self._keys = [
            target.quoted(spark, column) for column in (SLICE_NUMBER, ROW_NUMBER, _COPY)
        ]

    def stage(self, df: DataFrame) -> None:
        """Append rows with a ``SLICE_NUMBER`` and a persisted ``ROW_NUMBER`` to the staging table. Safe to retry."""
        # Unlike rand(), which is seeded, Math.random gives different values on each task attempt.
        tagged_df = df.selectExpr(
            "*", f"double(reflect('java.lang.Math', 'random')) AS {_COPY}"
        )
        tagged_df.write.jdbc(
            self._staging.url,
            self._staging.table,
            "append",
            dict(self._staging.properties),
        )

    def publish(self, slices: Iterable[tuple]) -> dict[int, str]:
        """Insert each slice, given as a ``SliceLoad``, into its table. Return the rollback reasons by slice number."""
        with self._target.connect(self._spark) as connection:
            checkpoints = CheckpointTable(connection, self._name)
            staging = self._staging.table
            if not connection.has_table(checkpoints.table):
                with connection.transaction():
                    checkpoints.create()
                    connection.execute(
                        f"CREATE INDEX {staging}_key ON {staging} ({', '.join(self._keys)})"
                    )
            loads = (SliceLoad(*fields) for fields in slices)
            results = (
                (load.number, self._move(connection, checkpoints, load))
                for load in loads
            )
            return {slice_number: error for slice_number, error in results if error}

    def _move(
        self, connection: Connection, checkpoints: CheckpointTable, load: SliceLoad
    ) -> str | None:
        table, staging, (slice_col, row_col, copy_col) = (
            load.table or self._target.table,
            self._staging.table,
            self._keys,
        )
        duplicate_condition = f"b.{slice_col} = a.{slice_col} AND b.{row_col} = a.{row_col} AND b.{copy_col} < a.{copy_col}"
        insert_sql = f"""INSERT INTO {table} ({self._columns}) SELECT {self._columns} FROM {staging} a
            WHERE a.{slice_col} = {load.number:d} AND NOT EXISTS (SELECT 1 FROM {staging} b WHERE {duplicate_condition})"""
        should_create_table = load.template and not connection.has_table(table)
        try:
            with connection.transaction():
                if load.number not in checkpoints:
                    checkpoints.add(load.number)
                    if should_create_table:
                        connection.execute(self._clone(table, load.template))
                    connection.execute(insert_sql, load.rows)
        except RowCountMismatchError:
            return "count_mismatch"
        except Py4JJavaError as error:
            return f"rejected: {get_sql_state_or_raise(error, *REJECTION_SQL_STATES)}"
        return None

    def _clone(self, table: str, template: str) -> str:
        """Build DDL that copies the template's column names, order and types, plus keys and indexes on PostgreSQL."""
        if self._target.url.startswith("jdbc:postgresql:"):
            return f"CREATE TABLE {table} (LIKE {template} INCLUDING ALL)"
        return f"CREATE TABLE {table} AS SELECT * FROM {template} WITH NO DATA"

    def discard(self) -> None:
        """Drop the staging and checkpoint tables. Call this only after the load result is persisted elsewhere."""
        with self._target.connect(self._spark) as connection:
            CheckpointTable(connection, self._name).discard(self._staging.table)
