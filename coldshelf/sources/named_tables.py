"""Hot database backed by regular Spark catalog tables, which are modified in place.

Tables and their columns are discovered from the catalog. Tables with the same layout form a ``TableGroup``, so the
number of jobs does not depend on the number of tables. Emptied tables are dropped from the catalog and recreated on
restore. Changes are visible to any reader that queries a table by name.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import date
from functools import cache, partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from coldshelf.functions.sql_text import identifier, literal, named
from coldshelf.joins import create_local_df
from coldshelf.schemas import (
    COLUMNS,
    DATE,
    LISTING,
    READ_AS,
    STRING,
    TABLE,
    RowKind,
    struct,
)
from coldshelf.session import run_concurrently
from coldshelf.sources.folders import Folder
from coldshelf.sources.hot import HotDatabase, HotRows, Snapshot
from coldshelf.sources.metastore import (
    VALID_NAME,
    Metastore,
    Partition,
    TableLayout,
    Table,
)
from coldshelf.sources.table_family import TableGroup, attach_file_listings
from coldshelf.sources.versioned import DATA_FILE_COLUMN

_TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")
_ISO_DATE_PATTERN = re.compile(r"\d{4}-\d\d-\d\d(?=$| [\d:.]+$)")


class _TableGroupSpec(NamedTuple):
    shape: TableLayout
    date_column: str
    holder: list[str] | None = None
    partition_days: dict[str, str] | None = None

    @property
    def name(self) -> str:
        """Deterministic group name. It must be stable across processes because journals reference it."""
        return f"family_{hashlib.sha256(json.dumps(self, sort_keys=True).encode()).hexdigest()[:12]}"

    @property
    def kind(self) -> RowKind:
        date_fields = struct(**dict.fromkeys(sorted(self.partition_days or ()), DATE))
        payload = StructType(
            [
                *(column for column in self.shape.schema if column.name not in TABLE),
                *date_fields,
            ]
        )
        return RowKind(self.name, payload.names[0], self.date_column, payload)


# Placeholder that gives query plans a schema when there are no tables.
_EMPTY_GROUP_SPEC = _TableGroupSpec(
    TableLayout("parquet", {}, [["day", "date"]], []), "day"
)


def _partition_may_overlap(
    values: Mapping[str, str | None], column: str | None, start: date, end: date
) -> bool:
    """Return whether a partition with these values may contain rows with ``column`` in the inclusive date range."""
    value = values.get(column, "")
    date_match = _ISO_DATE_PATTERN.match(value or "")
    return (
        start.isoformat() <= date_match[0] <= end.isoformat()
        if date_match
        else value is not None
    )


def _filter_valid_date_expressions(
    spark: SparkSession, days: Mapping[str, str], columns: Iterable[tuple[str, str]]
) -> dict[str, str]:
    """Return the expressions in ``days`` that resolve to a date using only the given columns."""
    select_list = ", ".join(
        f"CAST(NULL AS {data_type}) AS {identifier(name)}"
        for name, data_type in columns
    )
    valid_exprs = {}
    for name, date_expr in sorted(days.items()) if select_list else ():
        with suppress(AnalysisException):
            if (
                spark.sql(f"SELECT {date_expr} FROM (SELECT {select_list})")
                .schema[0]
                .dataType
                == DATE
            ):
                valid_exprs[name] = date_expr
    return valid_exprs


class CatalogDatabase(HotDatabase):
    """Exposes every table in the given schemas (e.g. ``Policies.schemas``) as a source table of the same name.

    Jobs write new partitions to ``location``, so it holds live table data and should be on the same storage as the
    tables. Parquet and ORC tables with a date or timestamp column can be archived, and their bucketing is preserved;
    other tables are listed and reported but not modified. For a managed table, rows are removed but the table and its
    partitions are kept, because dropping them would delete its directory. The catalog stores names in lowercase; use
    ``Policies.ignoring_case`` to match them.

    Many tables encode their date only in string or numeric partition values. ``partition_days`` defines derived date
    columns that policies can use, e.g. ``{"dt_day": "try_to_date(dt, 'yyyyMMdd')"}``. A table gets each derived column
    that can be computed from its partition columns, unless it already has a column of that name. A partition with a
    null date is never due for archiving.

    Each table belongs to one policy, so archive runs for different policies can run concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Folder,
        schemas: Iterable[str],
        business_tables: Mapping[str, DataFrame] | None = None,
        partition_days: Mapping[str, str] | None = None,
    ):
        self._metastore = Metastore(spark)
        self._schemas = sorted({name.lower() for name in schemas})
        self._days_from = cache(
            partial(_filter_valid_date_expressions, spark, partition_days or {})
        )
        super().__init__(spark, location, business_tables)

    def _found(self) -> list[Table]:
        return [
            table for name in self._schemas for table in self._metastore.tables(name)
        ]

    def _partition_days(self, layout: TableLayout) -> dict[str, str]:
        date_exprs = self._days_from(
            tuple(
                tuple(column)
                for column in layout.columns
                if column[0] in layout.partitioning
            )
        )
        existing_names = {name.lower() for name, _ in layout.columns}
        return {
            name: date_expr
            for name, date_expr in date_exprs.items()
            if name.lower() not in existing_names
        }

    def _columns(self, layout: TableLayout) -> list[list[str]]:
        return [
            *layout.columns,
            *([name, "date"] for name in self._partition_days(layout)),
        ]

    def _family_of(self, table: Table) -> _TableGroupSpec | None:
        temporal_columns = [
            name
            for name, data_type in self._columns(table.shape)
            if data_type in _TEMPORAL_TYPES
        ]
        if (
            not table.plain
            or not temporal_columns
            or any(name.lower() in TABLE for name, _ in table.shape.columns)
        ):
            return None
        return _TableGroupSpec(
            table.shape,
            temporal_columns[0],
            partition_days=self._partition_days(table.shape),
        )

    def _members(self, spec: _TableGroupSpec) -> list[Table]:
        return [table for table in self._found() if self._family_of(table) == spec]

    def _source_tables(self) -> list[tuple[Table, str | None]]:
        """Return each table with its group name, if any, excluding container tables (``holder``)."""
        table_specs = ((table, self._family_of(table)) for table in self._found())
        return [
            (table, spec and spec.name)
            for table, spec in table_specs
            if not (spec and spec.holder)
        ]

    def _dropped(self) -> dict[tuple[str, str], _TableGroupSpec]:
        """Return the group spec recorded for each table in its last drop plan."""
        plans = (
            self.folder.read_json(f"drops/{file.base_name}")["value"]
            for file in self.folder.data_files("drops")
        )
        return {
            tuple(key): _TableGroupSpec(TableLayout(*layout), *rest)
            for plan in plans
            for key, _, (layout, *rest) in plan
        }

    def _open_tables(self) -> dict[RowKind, TableGroup]:
        # Keep a group after its last table is dropped, so an interrupted run can resume and its archives stay readable.
        specs = [
            *filter(None, map(self._family_of, self._found())),
            *self._dropped().values(),
        ] or [_EMPTY_GROUP_SPEC]
        groups = {}
        for name, spec in sorted({spec.name: spec for spec in specs}.items()):
            kind = spec.kind
            list_members = partial(self._members, spec)
            folder = self.folder / name
            groups[kind] = TableGroup(
                self._metastore,
                kind,
                spec.shape,
                list_members,
                folder,
                spec.holder,
                spec.partition_days,
            )
        return groups

    def _frame(self, rows: Iterable[Iterable], *columns: str) -> DataFrame:
        return create_local_df(
            self.spark, rows, struct(**dict.fromkeys(columns, STRING))
        )

    def _kinds_by_table(self) -> dict[tuple[str, str], str | None]:
        """Map each table to its row kind name, or None if it is unsupported or its layout postdates this instance."""
        known_kinds = {kind.name for kind in self.kinds}
        return {
            table.key: name if name in known_kinds else None
            for table, name in self._source_tables()
        }

    def listed(self) -> DataFrame:
        return self._frame(self._kinds_by_table(), *LISTING.names).union(
            super().listed()
        )

    def declared(self) -> DataFrame:
        columns = (
            (*table.key, name, position, data_type)
            for table, _ in self._source_tables()
            for position, (name, data_type) in enumerate(self._columns(table.shape), 1)
        )
        return create_local_df(self.spark, columns, COLUMNS).union(super().declared())

    def unreadable(self) -> DataFrame:
        return self._frame(
            (key for key, kind in self._kinds_by_table().items() if kind is None),
            *TABLE,
        )

    def rows(self, scope: DataFrame | None = None) -> HotRows:
        return {
            kind: df.drop(DATA_FILE_COLUMN)
            for kind, df in self.rows_at(self.snapshot(scope)).items()
        }

    def snapshot(self, scope: DataFrame | None = None) -> Snapshot:
        """List partitions and their files, pruning tables and partitions that fall outside ``scope``."""
        date_ranges = None if scope is None else self._spans(scope)

        def prune_partitions(group: TableGroup) -> Iterable[Partition]:
            partitions = group.partitions(None if group.holder else date_ranges)
            for partition, values in zip(partitions, group.labels(partitions)):
                key = None if group.holder else partition.table
                if date_ranges is None or any(
                    _partition_may_overlap(values, *bounds)
                    for bounds in date_ranges.get(key, ())
                ):
                    yield partition

        return {
            kind.name: attach_file_listings(self.spark, list(prune_partitions(group)))
            for kind, group in self.tables.items()
        }

    def _spans(self, scope: DataFrame) -> dict[tuple[str, str] | None, list[tuple]]:
        """Return date ranges by catalog table. Ranges for source tables inside container tables are keyed by None."""
        catalog_tables_df = self._frame(self._kinds_by_table(), *TABLE).selectExpr(
            "*", "array(*) AS own"
        )
        bound_exprs = named(first="min(first_day)", last="max(last_day)")
        date_ranges = defaultdict(list)
        for key, *bounds in (
            scope.join(catalog_tables_df, TABLE, "left")
            .groupBy("own", "date_column")
            .agg(*bound_exprs)
            .collect()
        ):
            date_ranges[key and tuple(key)].append(bounds)
        return date_ranges

    def rows_at(self, snapshot: Snapshot) -> HotRows:
        return {
            kind: group.read_with_files(
                [Partition(*entry) for entry in snapshot.get(kind.name, [])]
            )
            for kind, group in self.tables.items()
        }

    def with_targets(self, entries_df: DataFrame, by_template: bool) -> DataFrame:
        """Add the table group that each entry's table is in or would be created in, rejecting entries without one."""
        kinds = self._kinds_by_table()
        if by_template:
            fallback_df = self._frame(
                ((".".join(key), kind) for key, kind in kinds.items()),
                "current_template",
                "_later",
            )
        else:
            fallback_df = self._frame(
                ((*key, spec.name) for key, spec in self._dropped().items()),
                *TABLE,
                "_later",
            )
        current_df = self._frame(
            ((*key, kind) for key, kind in kinds.items()), *TABLE, "_now"
        )
        has_valid_name = " AND ".join(
            f"{name} RLIKE {literal(VALID_NAME)}" for name in TABLE
        )
        target_expr = f"CASE WHEN NOT {self._is_own} THEN NULL WHEN listed THEN _now WHEN {has_valid_name} THEN _later END"
        reason_expr = f"IF(blsingle_tbl_arch AND NOT listed AND {has_valid_name}, 'no_template', 'no_table')"
        return (
            entries_df.join(current_df, TABLE, "left")
            .join(fallback_df, fallback_df.columns[:-1], "left")
            .selectExpr(*entries_df.columns, f"{target_expr} AS {READ_AS}")
            .withColumn(
                "refusal",
                expr(
                    f"nvl(refusal, IF({self._is_own} AND {READ_AS} IS NULL, {reason_expr}, NULL))"
                ),
            )
        )

    @property
    def _is_own(self) -> str:
        """SQL predicate for whether a source table is, or would be created as, a catalog table."""
        return "true"

    def drop_tables(self, tables_df: DataFrame, tag: str) -> DataFrame:
        """Drop the given tables if they are external, still empty and not used by a view. Return the dropped tables."""

        def plan_drops() -> list:
            requested = set(
                map(tuple, tables_df.filter(self._is_own).select(*TABLE).collect())
            )
            readable = {
                key
                for key, kind in self._kinds_by_table().items()
                if kind and key in requested
            }
            unreferenced = readable - self._metastore.read_by_views(readable)
            return [
                (t.key, t.uri, self._family_of(t))
                for t in self._found()
                if t.key in unreferenced and t.external
            ]

        planned_drops = {
            tuple(key): uri
            for key, uri, _ in self.folder.remember(f"drops/{tag}", plan_drops)
        }
        for group in self.tables.values():
            candidates = {
                table.key: table
                for table in group.members()
                if planned_drops.get(table.key) == table.uri
            }
            partitions = attach_file_listings(self.spark, group.partitions(candidates))
            non_empty = {
                partition.table
                for partition, count in zip(partitions, group.row_counts(partitions))
                if count
            }
            run_concurrently(
                self.spark,
                [
                    partial(self._metastore.drop, candidates[key])
                    for key in candidates.keys() - non_empty
                ],
            )
        return self._frame(planned_drops.keys() - self._kinds_by_table(), *TABLE)

    def create_tables(self, columns: DataFrame, tag: str) -> None:
        """Create each table from its ``template``, falling back to the layout it had when it was dropped."""
        template_expr = "template" if "template" in columns.columns else "string(NULL)"
        dropped_specs = self._dropped()
        tables_folder = self.folder / "tables"

        def create_table(schemaname: str, tblname: str, template: str | None) -> None:
            key = schemaname, tblname
            self._metastore.create(
                key,
                template or dropped_specs[key].shape,
                (tables_folder / schemaname).fresh(f"table-{tblname}"),
            )

        missing_tables = (
            columns.filter(self._is_own)
            .selectExpr(*TABLE, template_expr)
            .distinct()
            .collect()
        )
        run_concurrently(
            self.spark, [partial(create_table, *table) for table in missing_tables]
        )


class InPlaceDatabase(CatalogDatabase):
    """A ``CatalogDatabase`` limited to explicitly named tables, each mapped to its date column.

    A table with ``schemaname`` and ``tblname`` columns is a container table (``holder``) that stores multiple source
    tables. As in a ``HotDatabase``, those source tables exist only in the ``listing``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Folder,
        date_columns: Mapping[str, str],
        business_tables: Mapping[str, DataFrame] | None = None,
    ):
        self._date_columns = {}
        for name, date_column in date_columns.items():
            if "/" in name:
                raise ValueError(
                    f"{name} is a folder, from which rows can go only by erasing files. Create an external table on it "
                    "and give its name, or link it into a HotDatabase."
                )
            *_, schemaname, tblname = spark.catalog.currentDatabase(), *name.replace(
                "`", ""
            ).lower().split(".")
            self._date_columns[schemaname, tblname] = date_column
        super().__init__(
            spark,
            location,
            (schemaname for schemaname, _ in self._date_columns),
            business_tables,
        )
        usable = {
            table.key for table in self._found() if self._family_of(table)
        } | self._dropped().keys()
        if unusable := sorted(map(".".join, self._date_columns.keys() - usable)):
            raise ValueError(
                f"no plain Parquet or ORC table with the given date column: {', '.join(unusable)}"
            )

    def _found(self) -> list[Table]:
        return [
            table
            for key in self._date_columns
            for table in self._metastore.tables(*key)
        ]

    def _family_of(self, table: Table) -> _TableGroupSpec | None:
        column_types = dict(table.shape.columns)
        date_column = self._date_columns[table.key]
        if not table.plain or column_types.get(date_column) not in _TEMPORAL_TYPES:
            return None
        return _TableGroupSpec(
            table.shape,
            date_column,
            list(table.key) if column_types.keys() >= set(TABLE) else None,
        )

    @property
    def takes_parallel_runs(self) -> bool:
        """False if there is a container table, because its source tables share partitions across policies."""
        return not any(group.holder for group in self.tables.values())

    @property
    def _is_own(self) -> str:
        container_keys = [
            tuple(group.holder) for group in self.tables.values() if group.holder
        ]
        key_exprs = [
            f"array({', '.join(map(literal, key))})"
            for key in self._date_columns
            if key not in container_keys
        ]
        return (
            f"(array(schemaname, tblname) IN ({', '.join(key_exprs)}))"
            if key_exprs
            else "false"
        )

    def drop_tables(self, tables_df: DataFrame, tag: str) -> DataFrame:
        dropped_from_listing_df = HotDatabase.drop_tables(
            self, tables_df.filter(f"NOT {self._is_own}"), tag
        )
        return super().drop_tables(tables_df, tag).unionByName(dropped_from_listing_df)

    def create_tables(self, columns: DataFrame, tag: str) -> None:
        HotDatabase.create_tables(self, columns.filter(f"NOT {self._is_own}"), tag)
        super().create_tables(columns, tag)
