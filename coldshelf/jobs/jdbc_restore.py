"""Restore archives into database tables through Spark's JDBC source, re-creating dropped tables."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, expr, lit

from coldshelf.functions.dates import as_utc
from coldshelf.functions.sql_text import literal, named
from coldshelf.jobs.journal import Listener, Run, open_run
from coldshelf.jobs.restore import ROWS_TO_LOAD, Restorer, RestoreReport
from coldshelf.joins import create_local_df
from coldshelf.operators.catalog import select_entries_to_restore
from coldshelf.operators.policies import Policies
from coldshelf.plans.restore import LOADED, Structure
from coldshelf.schemas import (
    BIGINT,
    COLUMNS,
    LISTING,
    READ_AS,
    STRING,
    TABLE,
    RowKind,
    struct,
)
from coldshelf.session import get_task_count
from coldshelf.sources.hot import HotRows
from coldshelf.sources.jdbc import JdbcTable, working_name
from coldshelf.sources.jdbc_database import (
    JdbcDatabase,
    TableKey,
    DateRangeScan,
    TableKinds,
    build_column_metadata,
    distinct_row_kinds,
)
from coldshelf.sources.jdbc_loading import (
    ROW_NUMBER,
    SLICE_NUMBER,
    SliceLoad,
    StagedLoad,
)
from coldshelf.sources.slice_scan import scan_days
from coldshelf.sources.store import ArchiveRoot

ROWS_STAGED = "rows_staged"
SLICES_PUBLISHED = "slices_published"


class JdbcRestorer(Restorer):
    """Restores through one staging table per row kind, regardless of how many tables share that kind.

    A slice that the database rolls back has the outcome ``failed``.
    """

    target: JdbcTable
    """Any table in the database. Its connection settings are used for all tables."""

    @abstractmethod
    def slice_load(self, entry: Row) -> SliceLoad:
        """Describe where to load the ``rows`` of a planned entry."""

    def load(
        self,
        plan: DataFrame,
        new_columns: DataFrame,
        read_rows: Callable[[RowKind], DataFrame],
    ) -> DataFrame:
        slices, failures = plan.filter(LOADED), []
        required_kinds = {
            name for (name,) in slices.select("kind").distinct().collect()
        }
        for kind in (kind for kind in self.kinds if kind.name in required_kinds):
            failures += self._load_kind(
                kind, slices.filter(f"kind = {literal(kind.name)}"), read_rows(kind)
            )
        if missing_kinds := required_kinds.difference(kind.name for kind in self.kinds):
            raise LookupError(
                f"the tables of {', '.join(missing_kinds)} were altered since the run began; abandon it"
            )
        failures = create_local_df(
            plan.sparkSession, failures, struct(id=BIGINT, failure=STRING)
        )
        updates = {
            "outcome": expr("nvl2(failure, 'failed', outcome)"),
            "problem": coalesce("failure", "problem"),
        }
        return plan.join(failures, "id", "left").withColumns(updates).drop("failure")

    def _load_kind(
        self, kind: RowKind, slices: DataFrame, df: DataFrame
    ) -> list[tuple[int, str]]:
        run, spark = self.run, df.sparkSession
        loader = StagedLoad(
            spark,
            self.target,
            kind.payload.names,
            run.remember(f"working-{kind.name}", working_name),
        )

        def number_rows() -> DataFrame:
            id_exprs = (
                f"id AS {SLICE_NUMBER}",
                f"monotonically_increasing_id() AS {ROW_NUMBER}",
            )
            return df.selectExpr("payload.*", *id_exprs)

        def stage_rows() -> None:
            loader.stage(
                run.step(f"numbered-{kind.name}", number_rows).repartition(
                    get_task_count(spark), ROW_NUMBER
                )
            )
            run.reached(ROWS_STAGED)

        def publish_slices() -> list[tuple[int, str]]:
            entries_df = slices.selectExpr(
                "id", f"{ROWS_TO_LOAD} AS rows", *TABLE, "listed", "current_template"
            )
            errors = loader.publish(map(self.slice_load, entries_df.toLocalIterator()))
            run.reached(SLICES_PUBLISHED)
            return list(errors.items())

        run.remember(f"staged-{kind.name}", stage_rows)
        failures = run.remember(f"published-{kind.name}", publish_slices)
        loader.discard()
        return failures


class _TableRestorer(JdbcRestorer):
    """Loads one source table into an existing table of any name."""

    def __init__(
        self,
        target: JdbcTable,
        source_table: TableKey,
        kind: RowKind,
        run: Run,
        policies: Policies,
    ):
        super().__init__(run, [kind], policies, Structure.STORED)
        self.target = target
        self.source_table = source_table
        self.kind = kind
        self.spark = run.root.spark

    def metadata(self) -> tuple[DataFrame, DataFrame]:
        return create_local_df(
            self.spark, [self.source_table], LISTING
        ), create_local_df(self.spark, [], COLUMNS)

    def hot_rows(self, screened_df: DataFrame) -> HotRows:
        days = [
            day
            for (day,) in screened_df.filter("refusal IS NULL")
            .select("content_date")
            .collect()
        ]
        key_exprs = (
            f"{literal(value)} AS {name}"
            for name, value in zip(TABLE, self.source_table)
        )
        return {
            self.kind: scan_days(
                self.spark, self.target, self.kind.date_column, days
            ).selectExpr(*key_exprs, "*")
        }

    def slice_load(self, entry: Row) -> SliceLoad:
        return SliceLoad(entry.id, entry.rows)


class _DatabaseRestorer(JdbcRestorer):
    """Loads each source table under its own name. ``tables`` holds the existing source tables and the templates."""

    def __init__(
        self,
        database: JdbcDatabase,
        tables: TableKinds,
        run: Run,
        policies: Policies,
        structure: Structure,
    ):
        super().__init__(run, distinct_row_kinds(tables), policies, structure)
        self.database = database
        self.tables = tables
        self.target = database.any_table
        self.spark = database.spark

    def metadata(self) -> tuple[DataFrame, DataFrame]:
        return create_local_df(self.spark, self.tables, LISTING), build_column_metadata(
            self.spark, self.tables
        )

    def screen(
        self, entries_df: DataFrame, listing_df: DataFrame, columns_df: DataFrame
    ) -> DataFrame:
        """Validate entries and add the row kind of each one's table or template, rejecting entries that have none."""
        kinds = [
            (*key, ".".join(key), kind.name)
            for key, kind in self.tables.items()
            if kind
        ]
        kinds = create_local_df(
            self.spark,
            kinds,
            struct(**dict.fromkeys([*TABLE, "current_template", "_kind"], STRING)),
        )
        screened_df = super().screen(entries_df, listing_df, columns_df)
        return (
            screened_df.join(kinds.selectExpr(*TABLE, "_kind AS _now"), TABLE, "left")
            .join(
                kinds.selectExpr("current_template", "_kind AS _later"),
                "current_template",
                "left",
            )
            .selectExpr(*screened_df.columns, f"IF(listed, _now, _later) AS {READ_AS}")
            .withColumn(
                "refusal", expr(f"nvl(refusal, nvl2({READ_AS}, NULL, 'no_table'))")
            )
        )

    def hot_rows(self, screened_df: DataFrame) -> HotRows:
        date_bounds = named(first="min(content_date)", last="max(content_date)")
        spans_df = (
            screened_df.filter("refusal IS NULL AND listed")
            .groupBy(*TABLE, "date_column")
            .agg(*date_bounds)
        )
        return self.database.scan(
            [DateRangeScan(*span) for span in spans_df.collect()]
        ).rows

    def slice_load(self, entry: Row) -> SliceLoad:
        template = (
            None
            if entry.listed
            else self.database.table(*entry.current_template.split(".", 1)).table
        )
        return SliceLoad(
            entry.id,
            entry.rows,
            self.database.table(entry.schemaname, entry.tblname).table,
            template,
        )


def restore_jdbc_database(
    database: JdbcDatabase,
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
    """Restore archives into the tables of a database, like ``jobs.restore.run_restore``.

    A dropped table is cloned from its template in the same transaction as its first slice, so it is never re-created
    empty. Stored column types are Spark types and cannot replace a template here.
    """
    if Structure(structure) is Structure.STORED:
        raise ValueError("a database table can be re-created only from a template")
    as_of = as_utc(as_of)
    selection = {
        "through": through,
        "as_of": as_of,
        "policy_id": policy_id,
        "entity": entity,
        "structure": structure,
    }
    arguments = {
        "database": database.identity,
        "policies": policies.to_json(),
        **selection,
    }
    with open_run(root, "restore-jdbc-database", arguments, listener) as run:
        entries_df = select_entries_to_restore(
            root.catalog.read(), policies, through, policy_id, entity
        )
        date_exprs = {
            "date_column": f"nvl(date_column, {policies.setting('date_clmn')})",
            "as_of": literal(as_of),
        }
        entries_df = entries_df.withColumns(
            {name: expr(value) for name, value in date_exprs.items()}
        )
        table_keys = set()
        for *key, old, current in (
            entries_df.select(*TABLE, "restore_template", "current_template")
            .distinct()
            .collect()
        ):
            table_keys |= {
                tuple(key),
                *(
                    tuple(template.split(".", 1))
                    for template in (old, current)
                    if template
                ),
            }
        tables = database.kinds_of(
            table_keys.intersection(database.tables({key[0] for key in table_keys}))
        )
        return _DatabaseRestorer(database, tables, run, policies, structure).carry_out(
            entries_df
        )


def restore_to_jdbc(
    target: JdbcTable,
    root: ArchiveRoot,
    policies: Policies,
    schemaname: str,
    tblname: str,
    through: date | None,
    as_of: datetime,
    *,
    listener: Listener | None = None,
) -> RestoreReport:
    """Restore one source table into the database table ``target``, like ``jobs.restore.run_restore``.

    Archives are read with the target's column names and types, so no template is needed. Even a single slice is loaded
    in parallel. The user needs permission to create the load's two working tables, which are dropped at the end. Call
    again to resume an interrupted run.
    """
    as_of = as_utc(as_of)
    arguments = {
        "target": target.table,
        "table": [schemaname, tblname],
        "through": through,
        "as_of": as_of,
    }
    entries_df = select_entries_to_restore(root.catalog.read(), policies, through)
    entries_df = entries_df.filter(
        f"schemaname = {literal(schemaname)} AND tblname = {literal(tblname)}"
    )
    payload_schema = struct(
        **{column.name: column.dataType for column in target.read(root.spark).schema}
    )
    date_columns = entries_df.selectExpr(
        f"collect_set(nvl(date_column, {policies.setting('date_clmn')}))"
    ).first()[0]
    kind = RowKind(
        "rows", payload_schema.names[0], "".join(date_columns), payload_schema
    )
    if len(date_columns) != 1 or kind.date_column not in kind.date_columns:
        raise LookupError(
            f"{schemaname}.{tblname} has no archives that one date column of {target.table} dates"
        )
    with open_run(root, "restore-jdbc", arguments, listener) as run:
        current_df = select_entries_to_restore(
            root.catalog.read(), policies, through
        ).join(entries_df.select("id"), "id")
        to_restore_df = current_df.withColumns(
            {"blsingle_tbl_arch": lit(False), "as_of": expr(literal(as_of))}
        )
        return _TableRestorer(
            target, (schemaname, tblname), kind, run, policies
        ).carry_out(to_restore_df)
