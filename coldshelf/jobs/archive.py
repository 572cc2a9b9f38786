"""The archive job: export due slices, verify and catalog them, and only then purge them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property, partial
from itertools import count

from pyspark.sql import DataFrame

from coldshelf.functions.dates import as_utc
from coldshelf.functions.sql_text import array_literal, literal, named, is_in
from coldshelf.jobs.export import commit_slices, export_slices, list_parts, verify_parts
from coldshelf.jobs.journal import Listener, Run, open_run
from coldshelf.joins import broadcast_if_small, union_all
from coldshelf.operators.aging import (
    DueRows,
    apply_policies,
    run_skipping_failed_conditions,
    aggregate_due_rows,
)
from coldshelf.operators.catalog import stamp
from coldshelf.operators.policies import Policies, Policy
from coldshelf.operators.selection import work_list
from coldshelf.operators.slices import count_rows_per_table, with_totals
from coldshelf.plans.archive import (
    WRITES_ARCHIVE,
    WRITING_ACTIONS,
    plan_archive,
    with_manifest,
)
from coldshelf.schemas import SLICE, TABLE
from coldshelf.session import run_concurrently
from coldshelf.sources.archive_writer import WriteWorkload
from coldshelf.sources.hot import HotDatabase, HotRows
from coldshelf.sources.store import ArchiveRoot
from coldshelf.sources.versioned import DATA_FILE_COLUMN, ConcurrentModificationError

FILES_WRITTEN = "files_written"
CATALOGUED = "catalogued"
ROWS_PURGED = "rows_purged"


@dataclass(frozen=True)
class ArchiveReport:
    """The result of an archive run.

    ``work`` is the work list and ``dropped`` lists the dropped tables. ``slices`` has one row per due
    slice: its ``action``, ``due_rows``, the ``archived_rows`` read back from its new archive, its
    ``purged_rows``, and the ``problem`` if that archive failed verification. ``skipped`` lists the tables that could
    not be scanned or dropped, with the ``reason``, and with a ``content_date`` if only one day is affected.
    """

    work: DataFrame
    slices: DataFrame
    dropped: DataFrame
    skipped: DataFrame

    def tables(self, hot_rows: HotRows) -> DataFrame:
        """Return the work list with per-table totals, ``remaining_rows`` in ``hot_rows``, and a ``dropped`` flag."""
        totals = self.slices.groupBy(*TABLE).agg(
            *named(
                archived_rows="sum(IF(archived_rows > 0, due_rows, 0))",
                purged_slices="count_if(purged_rows > 0)",
                purged_rows="sum(purged_rows)",
            )
        )
        remaining_counts = count_rows_per_table(hot_rows).withColumnRenamed(
            "hot_rows", "remaining_rows"
        )
        summary = with_totals(
            with_totals(self.work, totals, TABLE), remaining_counts, TABLE
        )
        return summary.join(
            self.dropped.selectExpr("*", "true AS dropped"), TABLE, "left"
        ).fillna(False, ["dropped"])


def _aggregate_by_slice(due_stats: DataFrame) -> DataFrame:
    aggregates = named(due_rows="sum(due_rows)", due_fingerprint="sum(fingerprint)")
    return due_stats.groupBy(*SLICE, "data_id", "kind").agg(*aggregates)


@dataclass(frozen=True)
class ArchiveRequest:
    """The parameters of an archive run. See ``run_archive``."""

    policies: Policies
    as_of: datetime
    purge: bool = False
    policy_ids: Collection[int] | None = None
    entity: str | None = None
    only_actions: Collection[str] | None = None

    @property
    def today(self) -> date:
        return as_utc(self.as_of).date()

    @property
    def running(self) -> list[Policy]:
        return self.policies.among(self.policy_ids, self.entity)

    @property
    def actions(self) -> list[str]:
        # Merging without purging would cause the late-arriving rows to be merged again on the next run.
        allowed_actions = (
            [*WRITING_ACTIONS, "purge"] if self.purge else ["new", "replace"]
        )
        return [
            action
            for action in allowed_actions
            if self.only_actions is None or action in self.only_actions
        ]

    @property
    def drops_tables(self) -> bool:
        return (
            self.purge
            and self.only_actions is None
            and any(policy.whole_table for policy in self.running)
        )

    def to_json(self) -> dict:
        return {
            **vars(self),
            "policies": self.policies.to_json(),
            "as_of": as_utc(self.as_of),
            "policy_ids": None if self.policy_ids is None else sorted(self.policy_ids),
            "only_actions": (
                None if self.only_actions is None else sorted(self.only_actions)
            ),
        }

    def work_list(
        self, listing: DataFrame, business_tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        return work_list(
            listing,
            self.policies,
            self.today,
            business_tables,
            self.policy_ids,
            self.entity,
        )


class Archiver(ABC):
    """Base class for archive runs. Subclasses implement the four steps that access the hot database.

    Regardless of how many tables and days are due, the hot rows are scanned once to count, once to export and once
    to purge.
    """

    all_or_none: Sequence[str] = ()
    """Grouping columns for atomic archiving: either all slices in a group are archived or none are."""

    def __init__(self, run: Run, request: ArchiveRequest):
        self.run = run
        self.request = request
        self.policies = request.policies

    def carry_out(self) -> ArchiveReport:
        plan = self.run.step("plan", self._plan)
        selected_slices = plan.filter(is_in("action", self.request.actions))
        verification_results = self._save(selected_slices.filter(WRITES_ARCHIVE))
        purged = plan.limit(0)
        dropped = self.work.select(*TABLE).limit(0)
        if self.request.purge:
            purge_columns = [
                *SLICE,
                "data_id",
                "kind",
                "action",
                "due_rows",
                "due_fingerprint",
            ]
            purge_only = selected_slices.filter("action = 'purge'")
            verified = verification_results.filter("problem IS NULL")
            purged = self.delete(
                purge_only.selectExpr(*purge_columns).union(
                    verified.selectExpr(*purge_columns)
                )
            )
            self.run.reached(ROWS_PURGED)
            _, dropped = run_concurrently(
                self.run.root.spark,
                [partial(self._record_purge, purged), self._retire_tables],
            )
        written = verification_results.selectExpr(
            *SLICE, "IF(problem IS NULL, read_rows, 0) AS archived_rows", "problem"
        )
        slices = (
            plan.selectExpr(*SLICE, "data_id", "action", "due_rows")
            .join(written, SLICE, "left")
            .join(purged.selectExpr(*SLICE, "due_rows AS purged_rows"), SLICE, "left")
            .fillna(0, ["archived_rows", "purged_rows"])
        )
        return ArchiveReport(self.work, slices, dropped, self.skipped())

    def skipped(self) -> DataFrame:
        """Return the tables skipped because their policy's condition raised an error on their rows."""
        skipped_keys = array_literal(self.run.remember("census-spared", list))
        failed_tables = self.work.filter(
            f"array_contains({skipped_keys}, concat(data_id, '/', tblname))"
        )
        return failed_tables.selectExpr(
            *TABLE,
            "date(NULL) AS content_date",
            "data_id",
            "'condition_failed' AS reason",
        )

    @abstractmethod
    def select_tables(self) -> DataFrame:
        """Return the request's work list."""

    @abstractmethod
    def hot_rows(self) -> HotRows:
        """Return at least the aged rows of the work list's tables, with their source file in ``DATA_FILE_COLUMN``."""

    @abstractmethod
    def delete(self, candidate_slices: DataFrame) -> DataFrame:
        """Delete and return the candidate slices whose due rows still match the rows recorded for them."""

    @abstractmethod
    def drop_emptied(self, candidates: DataFrame) -> DataFrame:
        """Drop and return the candidate tables that are now empty."""

    @cached_property
    def work(self) -> DataFrame:
        return self.run.step("work", self.select_tables)

    @cached_property
    def tables(self) -> list[DueRows]:
        tables = apply_policies(self.hot_rows(), self.policies, self.request.today)
        return [
            table.limited_to({policy.id for policy in self.request.running})
            for table in tables
        ]

    def census(self, step_name: str, tables: Sequence[DueRows]) -> DataFrame:
        """Compute the count and fingerprint of the due rows per slice and data file."""

        def compute_stats(valid_tables: Sequence[DueRows]) -> DataFrame:
            rules = [rule for table in valid_tables for rule in table.rules]
            if skipped_keys := [
                f"{rule.policy.id}/{name}" for rule in rules for name in rule.spared
            ]:
                self.run.remember(f"{step_name}-spared", lambda: skipped_keys)
            return self.run.step(
                step_name,
                lambda: aggregate_due_rows(valid_tables, self.work, DATA_FILE_COLUMN),
            )

        return run_skipping_failed_conditions(tables, compute_stats)

    def _plan(self) -> DataFrame:
        root = self.run.root
        due = _aggregate_by_slice(self.census("census", self.tables))
        plan = plan_archive(
            due,
            self.tables,
            root.catalog.read(),
            root.store(),
            self.policies,
            self.request.today,
        )
        if not self.all_or_none:
            return plan
        blocking_action = f"min(IF({WRITES_ARCHIVE}, NULL, action)) OVER (PARTITION BY {', '.join(self.all_or_none)})"
        return plan.selectExpr(
            "* EXCEPT (action)", f"coalesce({blocking_action}, action) AS action"
        )

    def _save(self, slices: DataFrame) -> DataFrame:
        """Write, verify and catalog the slices, and return them with ``read_rows`` and ``problem``."""
        aggregates = named(
            slices="count(*)", rows="sum(due_rows)", merges="count_if(action = 'merge')"
        )
        kind_stats = (
            slices.groupBy("kind")
            .agg(*aggregates, *named(policy_ids="collect_set(data_id)"))
            .collect()
        )
        if not kind_stats:
            return slices.selectExpr(
                "*", "0L AS read_rows", "CAST(NULL AS string) AS problem"
            )
        workloads = {
            table.kind: WriteWorkload(
                table.limited_to(stats.policy_ids).within, stats.slices, stats.rows
            )
            for table in self.tables
            for stats in kind_stats
            if stats.kind == table.kind.name
        }
        manifest = with_manifest(
            slices,
            self.policies,
            self.request.as_of,
            export_slices(self.run, slices, workloads),
        )
        written_slices = manifest.selectExpr(
            "*",
            "due_rows + IF(action = 'merge', catalog_rows - echo_rows, 0) AS content_rows",
            "due_fingerprint + IF(action = 'merge', old_fingerprint, 0) AS content_fingerprint",
        )
        merged_slices = (
            written_slices.filter("action = 'merge'")
            if any(stats.merges for stats in kind_stats)
            else None
        )
        parts = list_parts(self.run, written_slices, merged_slices)
        self.run.reached(FILES_WRITTEN)
        verification_results = verify_parts(
            self.run, written_slices, parts, list(workloads), self.all_or_none
        )
        commit_slices(self.run, verification_results, list(workloads))
        self.run.reached(CATALOGUED)
        return verification_results

    def _record_purge(self, purged_slices: DataFrame) -> None:
        archived_slices = purged_slices.filter(WRITES_ARCHIVE)
        set_purged_at = partial(
            stamp, slices=archived_slices, column="purged_at", at=self.request.as_of
        )
        self.run.root.catalog.update(
            set_purged_at, self.run.tag("purged"), months_of=archived_slices
        )

    def _retire_tables(self) -> DataFrame:
        candidates = self.work.filter("entity = 'table'").select(*TABLE)
        return (
            self.drop_emptied(candidates)
            if self.request.drops_tables
            else candidates.limit(0)
        )


class ParquetArchiver(Archiver):
    """Archiver for a ``HotDatabase``. A purge rewrites only the files that contain purged rows."""

    def __init__(self, database: HotDatabase, run: Run, request: ArchiveRequest):
        super().__init__(run, request)
        self.database = database
        self._undropped: list[DataFrame] = []

    def select_tables(self) -> DataFrame:
        return self.request.work_list(
            self.database.listed(), self.database.business_tables
        )

    def hot_rows(self) -> HotRows:
        date_bounds = f"{literal(date.min)} AS first_day", "cutoff - 1 AS last_day"
        aged_ranges = self.work.selectExpr(
            *TABLE, "date_clmn AS date_column", *date_bounds
        )
        return self.database.rows_at(
            self.run.remember("snapshot", partial(self.database.snapshot, aged_ranges))
        )

    def skipped(self) -> DataFrame:
        """Return the skipped tables, including unreadable tables and empty ones that could not be dropped."""

        def build_report(tables: DataFrame, reason: str) -> DataFrame:
            affected = self.work.join(tables, TABLE, "left_semi")
            return affected.selectExpr(
                *TABLE, "date(NULL) AS content_date", "data_id", f"'{reason}' AS reason"
            )

        undropped = (build_report(tables, "not_dropped") for tables in self._undropped)
        return union_all(
            [
                super().skipped(),
                build_report(self.database.unreadable(), "unsupported_table"),
                *undropped,
            ]
        )

    def delete(self, candidate_slices: DataFrame) -> DataFrame:
        """Delete the slices whose due rows match the count and fingerprint used to verify their archive.

        Rows added since the run's snapshot are left for the next run to merge, and purges by other policies do not
        conflict. If a table was modified concurrently, its rows are recounted.
        """
        purge_tasks = [
            partial(self._purge, table, candidate_slices)
            for table in self.tables
            if table.rules
        ]
        return union_all(
            run_concurrently(self.database.spark, purge_tasks) or [candidate_slices]
        )

    def _purge(self, table: DueRows, slices: DataFrame) -> DataFrame:
        slices = slices.filter(f"kind = {literal(table.kind.name)}")
        due_stats = self.census("census", self.tables)
        to_purge = slices
        for attempt in count():
            step_suffix = f"{table.kind.name}-{attempt}"
            if self.run.remember(
                f"purged-{step_suffix}",
                partial(self._rewrite, table, due_stats, to_purge),
            ):
                return to_purge
            refreshed_table = replace(
                table, rows=self.database.tables[table.kind].read_with_files()
            )
            due_stats = self.census(f"recount-{step_suffix}", [refreshed_table])
            to_purge = slices.join(
                _aggregate_by_slice(due_stats),
                [*SLICE, "data_id", "due_rows", "due_fingerprint"],
                "left_semi",
            )

    def _rewrite(self, table: DueRows, due_stats: DataFrame, slices: DataFrame) -> bool:
        """Remove the slices from the files listed for them in ``due_stats``. Return False if the stats are stale."""
        file_stats = (
            due_stats.join(slices, [*SLICE, "kind"], "left_semi")
            .groupBy(DATA_FILE_COLUMN)
            .agg(
                *named(
                    slices="count(*)",
                    rows="sum(due_rows)",
                    policy_ids="collect_set(data_id)",
                )
            )
            .collect()
        )
        slice_keys = broadcast_if_small(
            slices, sum(stats.slices for stats in file_stats)
        )
        due_rows = table.limited_to(
            {policy_id for stats in file_stats for policy_id in stats.policy_ids}
        )
        try:
            self.database.tables[table.kind].rewrite(
                {stats[DATA_FILE_COLUMN]: stats.rows for stats in file_stats},
                lambda df: replace(due_rows, rows=df).without(slice_keys),
                self.run.tag("purged"),
                expect_removed=sum(stats.rows for stats in file_stats),
            )
        except ConcurrentModificationError:
            return False
        return True

    def drop_emptied(self, candidates: DataFrame) -> DataFrame:
        schema_names = [
            policy.schemaname for policy in self.request.running if policy.whole_table
        ]

        def find_empty_tables() -> DataFrame:
            date_bounds = (
                "string(NULL) AS date_column",
                "date(NULL) AS first_day",
                "date(NULL) AS last_day",
            )
            non_empty_tables = count_rows_per_table(
                self.database.rows(candidates.selectExpr("*", *date_bounds))
            )
            readable_tables = candidates.join(
                self.database.unreadable(), TABLE, "left_anti"
            )
            return readable_tables.join(
                non_empty_tables.filter(is_in("schemaname", schema_names)),
                TABLE,
                "left_anti",
            )

        empty_tables = self.run.step("dropped", find_empty_tables)
        if empty_tables.isEmpty():
            return empty_tables
        dropped = self.database.drop_tables(empty_tables, self.run.tag("dropped"))
        self._undropped.append(empty_tables.join(dropped, TABLE, "left_anti"))
        return dropped


def run_archive(
    database: HotDatabase,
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
    """Archive the data due on the UTC date of ``as_of``, or resume an interrupted run with the same arguments.

    Nothing is deleted unless ``purge`` is set. ``policy_ids``, ``entity`` and ``only_actions`` limit the scope of the
    run; no table is dropped if ``only_actions`` is set. Policies whose SQL fails and slices that fail a check are
    skipped without failing the run. Runs for different policies can execute concurrently.
    """
    request = ArchiveRequest(policies, as_of, purge, policy_ids, entity, only_actions)
    arguments = {"database": database.folder.location, **request.to_json()}
    locked_policy_ids = (
        [policy.id for policy in request.running]
        if database.takes_parallel_runs
        else None
    )
    with open_run(root, "archive", arguments, listener, locked_policy_ids) as run:
        return ParquetArchiver(database, run, request).carry_out()


def archive_concurrently(
    database: HotDatabase,
    root: ArchiveRoot,
    policies: Policies,
    as_of: datetime,
    policy_ids: Sequence[int],
    *,
    purge: bool = False,
    listener: Listener | None = None,
) -> dict[int, ArchiveReport]:
    """Start a separate, concurrent run for each policy, so that a slow policy does not block the others.

    If a run fails, the others finish before its error is raised, so only the failed run needs to be resumed.
    """
    job = partial(
        run_archive, database, root, policies, as_of, purge=purge, listener=listener
    )
    tasks = [partial(job, policy_ids=[policy_id]) for policy_id in policy_ids]
    return dict(zip(policy_ids, run_concurrently(root.spark, tasks)))
