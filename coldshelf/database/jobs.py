"""Archive and restore jobs for a live database, using one transaction per slice."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coldshelf.database import statements
from coldshelf.database.discovery import (
    extend_kinds_for_archives,
    extend_kinds_for_tables,
)
from coldshelf.database.source import (
    CHECKSUM,
    DAY,
    MISFIT,
    SqlDatabase,
    insert_params_expr,
    tables_from_columns,
)
from coldshelf.functions.dates import as_utc
from coldshelf.functions.sql_text import bind_cutoff, case_when, literal, named
from coldshelf.jobs.archive import Archiver, ArchiveReport, ArchiveRequest
from coldshelf.jobs.journal import Listener, Run, open_run
from coldshelf.jobs.restore import ROWS_TO_LOAD, Restorer, RestoreReport
from coldshelf.joins import broadcast_if_small, union_all
from coldshelf.operators.catalog import select_entries_to_restore
from coldshelf.operators.policies import Policies
from coldshelf.operators.templates import ORDERED_COLUMNS
from coldshelf.plans.restore import LOADED, Structure
from coldshelf.schemas import SLICE, TABLE, RowKind
from coldshelf.session import run_concurrently
from coldshelf.sources.hot import HotRows
from coldshelf.sources.store import ArchiveRoot
from coldshelf.sources.versioned import DATA_FILE_COLUMN


def _snapshot_declared_columns(
    database: SqlDatabase, run: Run, policies: Policies
) -> DataFrame:
    """Return column metadata for the policy and template schemas, checkpointed on the run's first read."""
    template_schemas = [
        policy.restore_template.split(".")[0]
        for policy in policies
        if policy.restore_template
    ]
    return run.step(
        "columns",
        lambda: database.columns(
            [*(policy.schemaname for policy in policies), *template_schemas]
        ),
    )


def _with_ledger_key(
    database: SqlDatabase, run: Run, operation: str, df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Add each transaction's idempotency key as ``ledger_key`` and ensure each schema has a ledger table."""
    schemas_df = df.select("schemaname").distinct()
    run.step(
        f"{operation}-ledgers",
        lambda: database.change(statements.open_ledgers, schemas_df, ["schemaname"]),
    )
    token = run.remember("token", lambda: uuid.uuid4().hex)
    return df.selectExpr(
        "*",
        f"concat_ws('/', '{token}', '{operation}', {', '.join(key_cols)}) AS ledger_key",
    )


def _with_rollback_reasons(slices: DataFrame, results_df: DataFrame) -> DataFrame:
    """Add each slice's rollback reason as ``refusal``, which overrides ``problem`` when set."""
    reasons_df = results_df.selectExpr(*SLICE, "problem AS refusal")
    return slices.join(reasons_df, SLICE, "left").withColumn(
        "problem", expr("coalesce(refusal, problem)")
    )


class SqlArchiver(Archiver):
    """Archiver for a ``SqlDatabase``. Rows older than the cutoff are extracted once and staged in the run's folder."""

    def __init__(self, database: SqlDatabase, run: Run, request: ArchiveRequest):
        super().__init__(run, request)
        self._columns = _snapshot_declared_columns(database, run, self.policies)
        tables_df = tables_from_columns(self._columns)
        self._selected = run.step(
            "selected", lambda: request.work_list(tables_df, database.business_tables)
        )
        self.database = extend_kinds_for_tables(database, self._columns, self._selected)
        self._answers: DataFrame | None = None

    def carry_out(self) -> ArchiveReport:
        report = super().carry_out()
        if self._answers is None:
            return report
        return replace(
            report,
            slices=_with_rollback_reasons(report.slices, self._answers).drop("refusal"),
        )

    def select_tables(self) -> DataFrame:
        return self._selected.join(self.database.describe(self._columns), TABLE)

    @cached_property
    def _days(self) -> DataFrame:
        # A table that still matches no row kind after schema inference has no usable date column.
        tables_df = self.work.selectExpr(
            "*", "IF(fits, date_clmn, NULL) AS date_column"
        )
        return self.run.step("days", lambda: self.database.count_days(tables_df))

    @cached_property
    def _extract(self) -> DataFrame:
        return self.run.step("extract", lambda: self.database.read_days(self._days))

    @cached_property
    def _typed(self) -> HotRows:
        typed_dfs = self.database.typed(self._extract)
        steps = [
            partial(self.run.step, f"typed-{kind.name}", partial(typed_dfs.get, kind))
            for kind in typed_dfs
        ]
        return dict(zip(typed_dfs, run_concurrently(self.database.spark, steps)))

    @cached_property
    def _unread(self) -> DataFrame:
        """Tables and slices that could not be fully read, with the failure ``reason``."""
        failure_dfs = [
            df.filter("problem IS NOT NULL").select(*SLICE, "problem")
            for df in (self._days, self._extract)
        ]
        bad_value_exprs = *TABLE, f"{DAY} AS content_date", "'bad_value' AS problem"
        failure_dfs += [
            df.filter(MISFIT).selectExpr(*bad_value_exprs)
            for df in self._typed.values()
        ]
        return self.run.step(
            "unread",
            lambda: union_all(failure_dfs)
            .groupBy(*SLICE)
            .agg(*named(reason="min(problem)")),
        )

    def skipped(self) -> DataFrame:
        return (
            super()
            .skipped()
            .unionByName(self._unread.join(self.work.select(*TABLE, "data_id"), TABLE))
        )

    def hot_rows(self) -> HotRows:
        failed_df = broadcast_if_small(
            self._unread.selectExpr(*TABLE, f"content_date AS {DAY}")
        )
        return {
            kind: df.join(failed_df, failed_df.columns, "left_anti").selectExpr(
                "*", f"'' AS {DATA_FILE_COLUMN}"
            )
            for kind, df in self._typed.items()
        }

    def delete(self, archived_df: DataFrame) -> DataFrame:
        def execute_deletes() -> DataFrame:
            conditions = {
                policy.id: literal(
                    bind_cutoff(
                        policy.condition_fmt,
                        self.database.dialect.date_constant(cutoff),
                    )
                )
                for policy in self.policies
                if policy.selects_records
                and (cutoff := policy.cutoff(self.request.today))
            }
            condition = case_when("data_id", conditions, literal("1 = 1"))
            candidates_df = union_all(
                table.candidates(checksum=CHECKSUM) for table in self.tables
            )
            checksums_df = candidates_df.groupBy(*SLICE, "data_id").agg(
                *named(checksum="sum(checksum)")
            )
            slices_df = (
                _with_ledger_key(self.database, self.run, "delete", archived_df, SLICE)
                .join(checksums_df, [*SLICE, "data_id"])
                .join(self._days.select(*SLICE, "date_column", "select_list"), SLICE)
                .selectExpr("*", f"{condition} AS condition")
            )
            return self.database.change(statements.delete_slices, slices_df, SLICE)

        self._answers = self.run.step("deleted", execute_deletes)
        return archived_df.join(
            self._answers.filter("problem IS NULL"), SLICE, "left_semi"
        )

    def drop_emptied(self, candidates_df: DataFrame) -> DataFrame:
        def execute_drops() -> DataFrame:
            tables_df = _with_ledger_key(
                self.database, self.run, "drop", candidates_df, TABLE
            )
            return self.database.change(statements.drop_empty_tables, tables_df, TABLE)

        return (
            self.run.step("dropped", execute_drops)
            .filter("problem IS NULL")
            .select(*TABLE)
        )


class SqlRestorer(Restorer):
    """Restorer for a ``SqlDatabase``. Slices whose transaction is rolled back get the outcome ``failed``."""

    def __init__(
        self, database: SqlDatabase, run: Run, policies: Policies, structure: Structure
    ):
        super().__init__(run, database.kinds, policies, structure)
        self.database = database

    def metadata(self) -> tuple[DataFrame, DataFrame]:
        columns_df = _snapshot_declared_columns(self.database, self.run, self.policies)
        return tables_from_columns(columns_df), columns_df

    def hot_rows(self, validated_df: DataFrame) -> HotRows:
        def extract_rows() -> DataFrame:
            default_expr = case_when(
                "kind", {kind.name: literal(kind.date_column) for kind in self.kinds}
            )
            eligible_df = validated_df.filter("refusal IS NULL").select(
                *SLICE, "date_column"
            )
            tables_df = (
                eligible_df.join(self.database.describe(self.metadata()[1]), TABLE)
                .groupBy(
                    *TABLE,
                    "kind",
                    "names",
                    "select_list",
                    *named(date_column=f"coalesce(date_column, {default_expr})"),
                )
                .agg(*named(cutoff="max(content_date) + 1"))
            )
            days_df = self.run.step("days", lambda: self.database.count_days(tables_df))
            raw_df = self.database.read_days(
                days_df.join(eligible_df, SLICE, "left_semi")
            )
            # A colon in `problem` marks a database error. Rows without a valid date belong to no slice and are ignored.
            failed_df = eligible_df.join(
                days_df.filter("contains(problem, ':')").select(*TABLE, "problem"),
                TABLE,
            )
            return raw_df.union(failed_df.to(raw_df.schema))

        return self.database.typed(self.run.step("extract", extract_rows))

    def _unchecked(self) -> DataFrame:
        """Return slices whose hot rows could not be read. Loading these could create duplicates."""
        failed_df = self.run.result_of("extract").filter("problem IS NOT NULL")
        return failed_df.groupBy(*SLICE).agg(*named(unchecked="min(problem)"))

    def load(
        self,
        plan_df: DataFrame,
        new_columns_df: DataFrame,
        get_rows: Callable[[RowKind], DataFrame],
    ) -> DataFrame:
        def serialize_rows(kind: RowKind) -> DataFrame:
            return get_rows(kind).selectExpr(
                *SLICE, "true AS is_row", f"{insert_params_expr(kind)} AS texts"
            )

        def execute_loads() -> DataFrame:
            clones_df = new_columns_df.groupBy(*TABLE, "template").agg(
                *named(columns=ORDERED_COLUMNS)
            )
            metadata_exprs = (
                "ledger_key",
                f"{ROWS_TO_LOAD} AS content_rows",
                f"{self.database.payload_names()} AS names",
            )
            slices_df = (
                _with_ledger_key(
                    self.database, self.run, "load", plan_df.filter(LOADED), SLICE
                )
                .selectExpr(*SLICE, "false AS is_row", *metadata_exprs)
                .join(clones_df, TABLE, "left")
                .join(self._unchecked(), SLICE, "left")
            )
            load_df = slices_df.unionByName(
                union_all(map(serialize_rows, self.kinds)), allowMissingColumns=True
            )
            return self.database.change(
                statements.load_slices, load_df, SLICE, order=["is_row"]
            )

        results_df = _with_rollback_reasons(
            plan_df, self.run.step("loaded", execute_loads)
        )
        return results_df.withColumn(
            "outcome", expr("nvl2(refusal, 'failed', outcome)")
        ).drop("refusal")


def archive_database(
    database: SqlDatabase,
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
    """Archive from a live database. See ``jobs.archive.run_archive``.

    Each slice is deleted in a transaction that rolls back unless the count and checksum of the deleted rows
    match the archived rows; the rollback reason is reported in ``problem``. Row conditions must be valid SQL in
    both Spark and the database. Tables that match no declared row kind are archived with an inferred schema.
    Unreadable tables and slices with a value that is invalid for its type keep their rows and are ``skipped``.
    """
    request = ArchiveRequest(policies, as_of, purge, policy_ids, entity, only_actions)
    arguments = {"database": type(database.dialect).__name__, **request.to_json()}
    with open_run(
        root,
        "archive-database",
        arguments,
        listener,
        [policy.id for policy in request.running],
    ) as run:
        return SqlArchiver(database, run, request).carry_out()


def restore_database(
    database: SqlDatabase,
    root: ArchiveRoot,
    policies: Policies,
    through: date | None,
    as_of: datetime,
    *,
    policy_id: int | None = None,
    entity: str | None = None,
    structure: Structure = Structure.TEMPLATE,
    listener: Listener | None = None,
) -> RestoreReport:
    """Restore to a live database, recreating dropped tables from its templates. See ``jobs.restore.run_restore``."""
    if structure == Structure.STORED:
        raise ValueError(
            "tables in a live database can only be re-created from a template"
        )
    as_of = as_utc(as_of)
    arguments = {
        "database": type(database.dialect).__name__,
        "policies": policies.to_json(),
        "through": through,
        "as_of": as_of,
        "policy_id": policy_id,
        "entity": entity,
        "structure": structure,
    }
    with open_run(root, "restore-database", arguments, listener) as run:
        entries_df = select_entries_to_restore(
            root.catalog.read(), policies, through, policy_id, entity
        )
        restorer = SqlRestorer(
            extend_kinds_for_archives(database, entries_df), run, policies, structure
        )
        return restorer.carry_out(
            entries_df.selectExpr("*", f"{literal(as_of)} AS as_of")
        )
