"""Archive and restore parent rows together with their child rows, such as orders and their line items.

A child row inherits its parent's date, which is archived in the extra column ``linked_day``. The standard archive and
restore runs then apply, with one additional rule: each day is moved in all of the tables or in none. Child rows are
purged first and restored last, so even an interrupted run never leaves them orphaned.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from coldshelf.functions.dates import as_utc
from coldshelf.functions.sql_text import identifier, literal, named
from coldshelf.jobs.archive import Archiver, ArchiveReport, ArchiveRequest
from coldshelf.jobs.journal import Listener, Run, open_run
from coldshelf.jobs.restore import ROWS_TO_LOAD, TABLE_LOADED, Restorer, RestoreReport
from coldshelf.joins import broadcast_if_small, is_broadcastable, create_local_df
from coldshelf.operators.catalog import select_entries_to_restore
from coldshelf.operators.policies import Policies, Policy
from coldshelf.operators.selection import normalize_listing
from coldshelf.plans.restore import LOADED, STAMPED, Structure
from coldshelf.schemas import (
    COLUMNS,
    DATE,
    LISTING,
    READ_AS,
    SLICE,
    STRING,
    TABLE,
    RowKind,
    struct,
)
from coldshelf.sources.folders import path_of
from coldshelf.sources.hot import HotRows, Snapshot
from coldshelf.sources.scratch import stage
from coldshelf.sources.store import ArchiveRoot
from coldshelf.sources.versioned import DATA_FILE_COLUMN, VersionedTable

LINKED_DAY = "linked_day"
TABLE_PURGED = "table_purged"


class DateResolver(NamedTuple):
    """A transform that adds ``LINKED_DAY`` to a table's rows. ``shuffles`` is true if it requires a shuffle."""

    add_day: Callable[[DataFrame], DataFrame]
    shuffles: bool = False

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.add_day(rows)


@dataclass(frozen=True)
class LinkedTables:
    """Related ``tables`` keyed by name, all dated by the ``date_column`` of the ``parent`` table.

    ``links`` holds each child table's join keys, mapping its columns to the parent's. A row is due when its date is
    older than ``age``, such as ``(6, "MONTH")``. Orphaned child rows have no date and are never due. If several parent
    rows share a key, their child rows take the latest date. Catalog entries use ``data_id`` as their policy id, so a
    policy with that id can expire them.
    """

    schemaname: str
    tables: Mapping[str, VersionedTable]
    parent: str
    date_column: str
    links: Mapping[str, Mapping[str, str]]
    age: tuple[int, str]
    data_id: int = 0
    keep_restore_days: int | None = None

    def __post_init__(self) -> None:
        if self.tables.keys() != {self.parent, *self.links} or not all(
            self.links.values()
        ):
            raise ValueError("every table but the parent needs linking columns")

    @cached_property
    def kinds(self) -> list[RowKind]:
        """The row kind of each table, starting with the parent."""
        schemas = {
            name: self.tables[name].schema.toNullable()
            for name in [self.parent, *self.links]
        }
        day_schema = struct(**{LINKED_DAY: DATE})
        return [
            RowKind(
                name, schema.names[0], LINKED_DAY, StructType([*schema, *day_schema])
            )
            for name, schema in schemas.items()
        ]

    @cached_property
    def policies(self) -> Policies:
        options = {
            "entity": "record",
            "condition_fmt": "true",
            "keep_restore_days": self.keep_restore_days,
        }
        policy = Policy(
            self.data_id,
            self.schemaname,
            "",
            *self.age,
            date_clmn=LINKED_DAY,
            **options,
        )
        return Policies(self.tables[self.parent].spark, [policy])

    @property
    def listing(self) -> DataFrame:
        return create_local_df(
            self.policies.spark,
            [(self.schemaname, name) for name in self.tables],
            LISTING,
        )

    @property
    def locations(self) -> dict[str, str]:
        return {name: table.folder.location for name, table in self.tables.items()}

    def snapshot(self) -> Snapshot:
        return {name: table.current().files for name, table in self.tables.items()}

    def dating(
        self, snapshot: Snapshot, day_filter: str = "true"
    ) -> dict[str, DateResolver]:
        """Build a resolver per table that adds ``LINKED_DAY``. Child rows only get dates matching ``day_filter``."""
        day_expr = f"CAST({identifier(self.date_column)} AS date)"
        parent_df = self.tables[self.parent].read(snapshot[self.parent])

        def build_child_resolver(join_keys: Mapping[str, str]) -> DateResolver:
            grouped = parent_df.groupBy(
                *named(
                    **{
                        child_col: identifier(parent_col)
                        for child_col, parent_col in join_keys.items()
                    }
                )
            )
            days_df = grouped.agg(
                *named(
                    **{
                        LINKED_DAY: f"IF(count({day_expr}) = count(*), max({day_expr}), NULL)"
                    }
                )
            ).filter(day_filter)
            days_df = stage(days_df, "days")
            count = days_df.count()
            lookup_df = broadcast_if_small(days_df, count)
            return DateResolver(
                lambda rows: rows.join(lookup_df, list(join_keys), "left"),
                shuffles=not is_broadcastable(count),
            )

        child_resolvers = {
            name: build_child_resolver(join_keys)
            for name, join_keys in self.links.items()
        }
        return {
            self.parent: DateResolver(
                lambda rows: rows.selectExpr("*", f"{day_expr} AS {LINKED_DAY}")
            ),
            **child_resolvers,
        }

    def rows(
        self,
        snapshot: Snapshot | None = None,
        resolvers: Mapping[str, Callable] | None = None,
    ) -> HotRows:
        """Return each table's rows with their source table, ``LINKED_DAY`` and ``DATA_FILE_COLUMN``."""
        snapshot = snapshot or self.snapshot()
        resolvers = resolvers or self.dating(snapshot)
        rows_by_kind = {}
        for kind in self.kinds:
            key_exprs = (
                f"{literal(self.schemaname)} AS schemaname",
                f"{literal(kind.name)} AS tblname",
            )
            table_df = self.tables[kind.name].read_with_files(snapshot[kind.name])
            rows_by_kind[kind] = resolvers[kind.name](table_df).selectExpr(
                *key_exprs, "*"
            )
        return rows_by_kind


class _LinkedArchiver(Archiver):
    all_or_none = ["content_date"]

    def __init__(self, linked: LinkedTables, run: Run, request: ArchiveRequest):
        super().__init__(run, request)
        self.linked = linked
        self.snapshot = run.remember("snapshot", linked.snapshot)
        [policy] = request.running
        self.dating = linked.dating(
            self.snapshot, f"{LINKED_DAY} < {literal(policy.cutoff(request.today))}"
        )

    def select_tables(self) -> DataFrame:
        return self.request.work_list(self.linked.listing, {})

    @cached_property
    def _dated(self) -> dict[str, DataFrame]:
        """Each table's rows with ``LINKED_DAY``. Shuffled results are staged for reuse by census, export and purge."""
        dated_dfs = {
            kind.name: df
            for kind, df in self.linked.rows(self.snapshot, self.dating).items()
        }
        return {
            name: stage(df, "dated") if self.dating[name].shuffles else df
            for name, df in dated_dfs.items()
        }

    def hot_rows(self) -> HotRows:
        return {kind: self._dated[kind.name] for kind in self.linked.kinds}

    def delete(self, saved: DataFrame) -> DataFrame:
        days_df = broadcast_if_small(
            saved.selectExpr(f"content_date AS {LINKED_DAY}").distinct()
        )
        stats_df = self.census("census", self.tables).join(saved, SLICE, "left_semi")

        def exclude_archived_rows(
            name: str, uris: Collection[str], rows: DataFrame
        ) -> DataFrame:
            # The staged rows can be reused only if no other writer has since deleted rows from these files.
            current_paths = set(map(path_of, self.linked.tables[name].current().files))
            if self.dating[name].shuffles and current_paths.issuperset(
                path_of(unquote(uri)) for uri in uris
            ):
                files_df = create_local_df(
                    self.policies.spark, zip(uris), struct(**{DATA_FILE_COLUMN: STRING})
                )
                dated_df = self._dated[name].join(
                    broadcast_if_small(files_df, len(uris)),
                    DATA_FILE_COLUMN,
                    "left_semi",
                )
            else:
                dated_df = self.dating[name](rows)
            return dated_df.join(days_df, LINKED_DAY, "left_anti")

        for name in reversed(self.dating):
            delete_counts = dict(
                stats_df.filter(f"tblname = {literal(name)}")
                .groupBy(DATA_FILE_COLUMN)
                .sum("due_rows")
                .collect()
            )
            table = self.linked.tables[name]
            table.rewrite(
                delete_counts,
                partial(exclude_archived_rows, name, delete_counts),
                self.run.tag("purged"),
                sum(delete_counts.values()),
            )
            self.run.reached(TABLE_PURGED)
        return saved

    def drop_emptied(self, candidates: DataFrame) -> DataFrame:
        return candidates.limit(0)


class _LinkedRestorer(Restorer):
    def __init__(self, linked: LinkedTables, run: Run):
        super().__init__(run, linked.kinds, linked.policies, Structure.STORED)
        self.linked = linked

    def metadata(self) -> tuple[DataFrame, DataFrame]:
        return self.linked.listing, create_local_df(self.policies.spark, [], COLUMNS)

    def hot_rows(self, screened_df: DataFrame) -> HotRows:
        first, last = (
            screened_df.filter("refusal IS NULL")
            .selectExpr("min(content_date)", "max(content_date)")
            .first()
        )
        snapshot = self.linked.snapshot()
        day_filter = f"{LINKED_DAY} BETWEEN {literal(first)} AND {literal(last)}"
        return self.linked.rows(snapshot, self.linked.dating(snapshot, day_filter))

    def load(
        self,
        plan: DataFrame,
        new_columns: DataFrame,
        read_rows: Callable[[RowKind], DataFrame],
    ) -> DataFrame:
        is_day_complete = f"bool_and({STAMPED} OR outcome = 'already_hot') OVER (PARTITION BY content_date)"
        plan = plan.withColumn(
            "outcome",
            expr(
                f"IF({STAMPED} AND NOT {is_day_complete}, 'other_part_failed', outcome)"
            ),
        )
        row_counts = dict(
            plan.filter(LOADED)
            .groupBy("kind")
            .agg(*named(rows=f"sum({ROWS_TO_LOAD})"))
            .collect()
        )
        days_df = broadcast_if_small(
            plan.filter(LOADED).select("content_date").distinct()
        )
        for kind in self.kinds:
            if kind.name in row_counts:
                rows = (
                    read_rows(kind)
                    .join(days_df, "content_date", "left_semi")
                    .select("payload.*")
                )
                self.linked.tables[kind.name].append(
                    rows, self.run.tag("loaded"), row_counts[kind.name]
                )
                self.run.reached(TABLE_LOADED)
        return plan


def archive_linked(
    linked: LinkedTables,
    root: ArchiveRoot,
    as_of: datetime,
    *,
    purge: bool = False,
    listener: Listener | None = None,
) -> ArchiveReport:
    """Archive linked tables, like ``jobs.archive.run_archive``. Call again to resume an interrupted run.

    A day that is on hold, has a conflict or fails verification in one table is not catalogued or purged in any table.
    """
    request = ArchiveRequest(linked.policies, as_of, purge)
    with open_run(
        root,
        "archive-linked",
        {"tables": linked.locations, **request.to_json()},
        listener,
    ) as run:
        return _LinkedArchiver(linked, run, request).carry_out()


def restore_linked(
    linked: LinkedTables,
    root: ArchiveRoot,
    through: date | None,
    as_of: datetime,
    *,
    listener: Listener | None = None,
) -> RestoreReport:
    """Restore linked tables, like ``jobs.restore.run_restore``. Call again to resume an interrupted run.

    If a day cannot be restored in one table, it is skipped in the others with the outcome ``other_part_failed``.
    """
    as_of = as_utc(as_of)
    arguments = {"tables": linked.locations, "through": through, "as_of": as_of}
    with open_run(root, "restore-linked", arguments, listener) as run:
        entries_df = select_entries_to_restore(
            root.catalog.read(), linked.policies, through
        )
        linked_entries_df = entries_df.join(
            normalize_listing(linked.listing), TABLE, "left_semi"
        )
        extra_columns = f"{literal(as_of)} AS as_of", f"tblname AS {READ_AS}"
        return _LinkedRestorer(linked, run).carry_out(
            linked_entries_df.selectExpr("*", *extra_columns)
        )
