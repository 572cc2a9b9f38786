"""Archive a live database through Spark's JDBC source: find, export, verify, delete and drop.

Rows older than the cutoff are copied once, in parallel, and all later steps use that copy. Deletion needs care because
the database is still in use. Each transaction first reads the rows it will delete, which pins them at its isolation
level. Spark then re-reads them in parallel with the same predicate as the ``DELETE``. A slice is deleted only if its
fingerprint still matches its archive and the row count is as expected, so rows inserted or updated since the copy are
never lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import date, datetime
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row

from coldshelf.functions.digests import fingerprint, row_digest
from coldshelf.functions.sql_text import (
    bind_cutoff,
    case_when,
    identifier,
    literal,
    named,
    struct_of,
)
from coldshelf.jobs.archive import Archiver, ArchiveReport, ArchiveRequest
from coldshelf.jobs.journal import Listener, Run, open_run
from coldshelf.joins import broadcast_if_small, create_local_df, union_all
from coldshelf.operators.policies import Policies
from coldshelf.schemas import BIGINT, LISTING, SLICE, STRING, TABLE, RowKind, struct
from coldshelf.session import run_concurrently
from coldshelf.sources.hot import HotRows
from coldshelf.sources.jdbc import (
    REJECTION_SQL_STATES,
    Connection,
    CheckpointTable,
    RowCountMismatchError,
    get_sql_state_or_raise,
    working_name,
)
from coldshelf.sources.jdbc_database import JdbcDatabase, TableKey, DateRangeScan
from coldshelf.sources.jdbc_ranges import RangePartitionPlanner
from coldshelf.sources.store import ArchiveRoot
from coldshelf.sources.versioned import DATA_FILE_COLUMN

ROWS_COPIED = "rows_copied"
ROWS_PINNED = "rows_pinned"
BATCH_DELETED = "batch_deleted"

BATCH_SLICES = 1000
BATCH_ROWS = 10_000_000
"""Maximum slices and rows deleted per transaction. A larger slice gets its own transaction."""

_SERIALIZATION_FAILURE = "40001"

_CONCURRENTLY_MODIFIED = "changed_meanwhile"
_TABLE_NAME_SCHEMA = struct(schemaname=STRING, tblname=STRING)


def _batch_slices(slices: Iterable[Row]) -> Iterator[list[Row]]:
    batch, row_count = [], 0
    for saved in slices:
        if batch and (
            len(batch) == BATCH_SLICES or row_count + saved.due_rows > BATCH_ROWS
        ):
            yield batch
            batch, row_count = [], 0
        batch.append(saved)
        row_count += saved.due_rows
    if batch:
        yield batch


class _SliceDeleter:
    """Deletes numbered slices over one connection and records the reason for each skipped slice in ``problems``."""

    def __init__(
        self,
        database: JdbcDatabase,
        connection: Connection,
        checkpoint: CheckpointTable,
        archiver: Archiver,
    ):
        self.database = database
        self.connection = connection
        self.receipts = checkpoint
        self.run = archiver.run
        self.today = archiver.request.today
        self.policies = {policy.id: policy for policy in archiver.policies}
        self.problems: dict[int, str] = {}

    def delete(self, batch: Sequence[Row]) -> None:
        slices_by_table = defaultdict(list)
        with self.connection.transaction():
            for saved in (
                saved for saved in batch if saved.number not in self.receipts
            ):
                slices_by_table[saved.schemaname, saved.tblname].append(saved)
        for key, kind in self.database.kinds_of(slices_by_table).items():
            if kind is None or kind.name != slices_by_table[key][0].kind:
                self._spare(slices_by_table.pop(key), _CONCURRENTLY_MODIFIED)
            elif self.connection.cascades(*key):
                self._spare(slices_by_table.pop(key), "cascading_delete")
        with self.connection.transaction():
            spans = map(self._span, slices_by_table.values())
            pinned = {
                span: planner
                for span in spans
                if (planner := self._pin(span, slices_by_table[span.key]))
            }
            self.run.reached(ROWS_PINNED)
            fingerprints = self._fingerprints(
                [
                    span
                    for span in pinned
                    if slices_by_table[span.key][0].action != "purge"
                ]
            )
            for span, planner in pinned.items():
                for saved in slices_by_table[span.key]:
                    day = saved.content_date
                    if (
                        saved.action == "purge"
                        or fingerprints.get((*span.key, day)) == saved.due_fingerprint
                    ):
                        self._delete(
                            saved, f"{planner.span(day, day)} AND {span.condition}"
                        )
                    else:
                        self._spare([saved], _CONCURRENTLY_MODIFIED)
        self.run.reached(BATCH_DELETED)

    def _spare(self, slices: Iterable[Row], reason: str) -> None:
        self.problems.update((saved.number, reason) for saved in slices)

    def _span(self, slices: Sequence[Row]) -> DateRangeScan:
        """Build a scan of one table's due rows over the date range of ``slices``, which must be sorted."""
        first = slices[0]
        policy = self.policies[slices[0].data_id]
        span = DateRangeScan(
            first.schemaname,
            first.tblname,
            policy.date_clmn,
            first.content_date,
            slices[-1].content_date,
        )
        if policy.whole_table:
            return span
        return span._replace(
            condition=bind_cutoff(
                policy.condition_fmt, f"{{d '{policy.cutoff(self.today)}'}}"
            )
        )

    def _pin(
        self, span: DateRangeScan, slices: Sequence[Row]
    ) -> RangePartitionPlanner | None:
        table = self.database.table(*span.key)
        planner = RangePartitionPlanner(self.database.spark, table, span.date_column)
        predicate = f"{planner.span(span.first, span.last)} AND {span.condition}"
        try:
            with self.connection.savepoint():
                self.connection.first(
                    f"SELECT COUNT(*) FROM {table.table} WHERE {predicate}"
                )
        except Py4JJavaError as error:
            self._spare(
                slices,
                f"rejected: {get_sql_state_or_raise(error, *REJECTION_SQL_STATES)}",
            )
            return None
        return planner

    def _fingerprints(self, spans: Sequence[DateRangeScan]) -> dict[tuple, object]:
        """Compute the current fingerprint of each day in ``spans``. Only fingerprints are collected to the driver."""
        if not spans:
            return {}
        date_columns = [(*span.key, span.date_column) for span in spans]
        date_columns = create_local_df(
            self.database.spark,
            date_columns,
            struct(schemaname=STRING, tblname=STRING, dated_by=STRING),
        )

        def compute_fingerprints(kind: RowKind, df: DataFrame) -> DataFrame:
            date_expr = case_when(
                "dated_by",
                {
                    name: f"date(payload.{identifier(name)})"
                    for name in kind.date_columns
                },
            )
            return (
                df.selectExpr(*TABLE, f"{struct_of(kind.payload.names)} AS payload")
                .join(broadcast_if_small(date_columns, len(spans)), TABLE)
                .selectExpr(
                    *TABLE,
                    f"{date_expr} AS content_date",
                    f"{row_digest('payload', kind)} AS digest",
                )
                .groupBy(*SLICE)
                .agg(*named(found=fingerprint("digest")))
            )

        fingerprints_df = union_all(
            compute_fingerprints(*pair)
            for pair in self.database.scan(spans).rows.items()
        )
        return {
            tuple(key): slice_fingerprint
            for *key, slice_fingerprint in fingerprints_df.collect()
        }

    def _delete(self, saved: Row, due: str) -> None:
        table = self.database.table(saved.schemaname, saved.tblname).table
        try:
            with self.connection.savepoint():
                self.connection.execute(
                    f"DELETE FROM {table} WHERE {due}", saved.due_rows
                )
                self.receipts.add(saved.number)
        except RowCountMismatchError:
            self._spare([saved], _CONCURRENTLY_MODIFIED)
        except Py4JJavaError as error:
            state = get_sql_state_or_raise(
                error, _SERIALIZATION_FAILURE, *REJECTION_SQL_STATES
            )
            self._spare(
                [saved],
                (
                    _CONCURRENTLY_MODIFIED
                    if state == _SERIALIZATION_FAILURE
                    else f"rejected: {state}"
                ),
            )


class JdbcArchiver(Archiver):
    """Archives a ``JdbcDatabase``. Only row counts and fingerprints are collected to the driver, never row data."""

    def __init__(self, database: JdbcDatabase, run: Run, request: ArchiveRequest):
        super().__init__(run, request)
        self.database = database
        self.spark = database.spark
        self._left_alone: list[DataFrame] = []

    def select_tables(self) -> DataFrame:
        tables = self.database.tables(
            {policy.schemaname for policy in self.request.running}
        )
        return self.request.work_list(
            create_local_df(self.spark, tables, LISTING), self.database.business_tables
        )

    @cached_property
    def _copy(self) -> dict:
        """Checkpoint rows older than the cutoff, one journal step per row kind, so every attempt sees the same data."""

        def copy_rows() -> dict:
            date_ranges_df = self.work.selectExpr(
                *TABLE, "date_clmn", literal(date.min), "cutoff - 1"
            )
            scan = self.database.scan(
                [DateRangeScan(*span) for span in date_ranges_df.collect()]
            )
            steps = {f"rows-{kind.name}": kind for kind in scan.rows}
            write_tasks = (
                partial(self.run.step, step, partial(scan.rows.get, kind))
                for step, kind in steps.items()
            )
            run_concurrently(self.spark, write_tasks)
            kinds = {
                step: (kind.name, kind.id_column, kind.date_column)
                for step, kind in steps.items()
            }
            return {"steps": kinds, "unreadable": scan.unreadable}

        manifest = self.run.remember("copied", copy_rows)
        self.run.reached(ROWS_COPIED)
        return manifest

    def hot_rows(self) -> HotRows:
        copies = (
            (self.run.result_of(step), kind_args)
            for step, kind_args in self._copy["steps"].items()
        )
        return {
            RowKind(*kind_args, df.drop(*TABLE).schema): df.selectExpr(
                "*", f"'' AS {DATA_FILE_COLUMN}"
            )
            for df, kind_args in copies
        }

    def skipped(self) -> DataFrame:
        """Extend the skipped report with tables that could not be read or dropped and slices that were not deleted."""
        unreadable_df = self._report(self._copy["unreadable"], "unsupported_table")
        return union_all([super().skipped(), unreadable_df, *self._left_alone])

    def _report(self, tables: Iterable[TableKey], reason: str) -> DataFrame:
        affected_df = self.work.join(
            create_local_df(self.spark, tables, _TABLE_NAME_SCHEMA), TABLE, "left_semi"
        )
        return affected_df.selectExpr(
            *TABLE, "date(NULL) AS content_date", "data_id", f"'{reason}' AS reason"
        )

    def delete(self, saved: DataFrame) -> DataFrame:
        select_exprs = "*", "monotonically_increasing_id() AS number"
        slices = self.run.step(
            "saved", lambda: saved.orderBy(*SLICE).selectExpr(*select_exprs)
        )
        if slices.isEmpty():
            return saved
        with self.database.connect() as connection:
            connection.repeat_reads()
            checkpoint = CheckpointTable(
                connection, self.run.remember("working-tables", working_name)
            )
            failures = self.run.remember(
                "deleted", partial(self._delete_all, connection, checkpoint, slices)
            )
            checkpoint.discard()
        failures = create_local_df(
            self.spark, failures, struct(number=BIGINT, reason=STRING)
        )
        self._left_alone.append(
            slices.join(failures, "number").select(*SLICE, "data_id", "reason")
        )
        return slices.join(failures, "number", "left_anti").drop("number")

    def _delete_all(
        self, connection: Connection, checkpoint: CheckpointTable, slices: DataFrame
    ) -> list[tuple[int, str]]:
        if not connection.has_table(checkpoint.table):
            with connection.transaction():
                checkpoint.create()
        deleter = _SliceDeleter(self.database, connection, checkpoint, self)
        for batch in _batch_slices(slices.orderBy("number").toLocalIterator()):
            deleter.delete(batch)
        return list(deleter.problems.items())

    def drop_emptied(self, candidates: DataFrame) -> DataFrame:
        def drop_empty_tables() -> list[list[TableKey]]:
            candidate_keys = set(map(tuple, candidates.collect())).difference(
                map(tuple, self._copy["unreadable"])
            )
            list_tables = partial(
                self.database.tables, {schemaname for schemaname, _ in candidate_keys}
            )
            with self.database.connect() as connection:
                existing_keys = sorted(candidate_keys.intersection(list_tables()))
                not_dropped = [
                    key
                    for key in existing_keys
                    if not self.database.drop_if_empty(connection, key)
                ]
            return [sorted(candidate_keys.difference(list_tables())), not_dropped]

        dropped, not_dropped = self.run.remember("dropped", drop_empty_tables)
        self._left_alone.append(self._report(not_dropped, "not_dropped"))
        return create_local_df(self.spark, dropped, _TABLE_NAME_SCHEMA)


def archive_jdbc_database(
    database: JdbcDatabase,
    root: ArchiveRoot,
    policies: Policies,
    as_of: datetime,
    *,
    purge: bool = False,
    policy_ids: Collection[int] | None = None,
    entity: str | None = None,
    only_actions: Collection[str] | None = None,
    listener: Listener | None = None,
) -> ArchiveReport:
    """Archive like ``jobs.archive.run_archive``, but delete rows and drop tables in a live database.

    A record policy's condition must be valid in both Spark and the database. A slice is retained and listed in the
    report's ``skipped`` if it was modified concurrently or the two engines disagree on it (``changed_meanwhile``), if
    the database ``rejected`` the delete, or if the delete would cascade to unarchived rows (``cascading_delete``).
    Triggers are not detected. The user needs permission to create one checkpoint table, which is dropped at the end.
    """
    request = ArchiveRequest(policies, as_of, purge, policy_ids, entity, only_actions)
    arguments = {"database": database.identity, **request.to_json()}
    locked_ids = [policy.id for policy in request.running]
    with open_run(
        root, "archive-jdbc-database", arguments, listener, locked_ids
    ) as run:
        return JdbcArchiver(database, run, request).carry_out()
