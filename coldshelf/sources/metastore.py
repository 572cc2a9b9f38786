"""Read table and partition metadata from Spark's catalog and update it with DDL statements.

Nothing in this module triggers a Spark job or deletes a file. Dropping a managed table or one of its partitions would
delete its directory, so only external tables and their partitions are ever dropped.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from coldshelf.functions.sql_text import identifier, literal, type_name
from coldshelf.schemas import schema_from_json
from coldshelf.sources.folders import Folder

VALID_NAME = r"\A[a-z0-9_]+\z"
"""Matches schema and table names that the catalog stores unchanged."""

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGING_PREFIX = "coldshelf_working_"
_TABLE_IN_PLAN = re.compile(r"SubqueryAlias spark_catalog\.`?(\w+)`?\.`?(\w+)")

# Hive SerDe classes for the formats that Spark can also read and write natively.
_HIVE_FORMATS = {
    "org.apache.hadoop.hive.ql.io.parquet.serde.ParquetHiveSerDe": "parquet",
    "org.apache.hadoop.hive.ql.io.orc.OrcSerde": "orc",
}


def _format_clause(keywords: str, items: Iterable[str]) -> str:
    joined = ", ".join(items)
    return joined and f" {keywords} ({joined})"


class TableLayout(NamedTuple):
    """The schema and storage settings that tables must share to be read in one scan and updated in one write.

    ``columns`` holds (name, type) pairs. ``buckets`` holds the bucket ``count``, the bucketing columns (``by``) and the
    sort columns (``sorted_by``). ``hive`` marks a table created with ``STORED AS``.
    """

    format: str
    options: dict[str, str]
    columns: list[list[str]]
    partitioning: list[str]
    buckets: dict | None = None
    hive: bool = False

    @property
    def column_list(self) -> str:
        return ", ".join(
            f"{identifier(name)} {data_type}" for name, data_type in self.columns
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.column_list)

    @property
    def option_clause(self) -> str:
        options = (
            f"{literal(name)} = {literal(value)}"
            for name, value in self.options.items()
        )
        return _format_clause("TBLPROPERTIES" if self.hive else "OPTIONS", options)

    @property
    def definition(self) -> str:
        """The DDL that follows the table name in ``CREATE TABLE``."""
        ddl = f"({self.column_list}) {'STORED AS' if self.hive else 'USING'} {self.format}{self.option_clause}"
        ddl += _format_clause("PARTITIONED BY", map(identifier, self.partitioning))
        if self.buckets:
            ddl += _format_clause("CLUSTERED BY", map(identifier, self.buckets["by"]))
            ddl += _format_clause(
                "SORTED BY", map(identifier, self.buckets["sorted_by"])
            )
            ddl += f" INTO {self.buckets['count']} BUCKETS"
        return ddl


class Table(NamedTuple):
    """Catalog metadata for a table.

    A ``plain`` table is Parquet or ORC without Hive bucketing or transactions, and the catalog tracks any partitions.
    """

    schemaname: str
    tblname: str
    uri: str | None
    shape: TableLayout
    plain: bool
    external: bool

    @property
    def key(self) -> tuple[str, str]:
        return self.schemaname, self.tblname


class Partition(NamedTuple):
    """A partition directory, with its ``values`` as stored in the catalog. An unpartitioned table is one partition."""

    schemaname: str
    tblname: str
    values: Sequence[str | None]
    uri: str | None = None
    files: Sequence[str] = ()

    @property
    def table(self) -> tuple[str, str]:
        return self.schemaname, self.tblname

    @property
    def location(self) -> str | None:
        return self.uri and unquote(self.uri)

    @property
    def file_locations(self) -> list[str]:
        return [f"{self.location}/{name}" for name in self.files]


def qualified_table_name(schema_name: str, table_name: str) -> str:
    return f"{identifier(schema_name)}.{identifier(table_name)}"


def _iter_scala_collection(collection) -> Iterator:
    iterator = collection.iterator()
    return (iterator.next() for _ in range(collection.size()))


def _normalize_uri(location: str | None) -> str | None:
    """Normalize a directory URI to match the file paths reported by a scan."""
    return location and re.sub(r"^(\w+):///", r"\1:/", location).rstrip("/")


def _is_property_enabled(table, name: str) -> bool:
    value = table.properties().get(name)
    return value.isDefined() and value.get().lower() == "true"


def _get_bucket_spec(table) -> dict | None:
    spec = table.bucketSpec()
    if spec.isEmpty():
        return None
    bucket_columns = list(_iter_scala_collection(spec.get().bucketColumnNames()))
    sort_columns = list(_iter_scala_collection(spec.get().sortColumnNames()))
    return {
        "count": spec.get().numBuckets(),
        "by": bucket_columns,
        "sorted_by": sort_columns,
    }


def _get_file_format(table) -> tuple[str, dict[str, str], bool]:
    """Return ``(format, options, is_hive)``. Hive tables store the format as a SerDe and options as table properties."""
    provider = table.provider()
    storage = table.storage()
    file_format = provider.get().lower() if provider.isDefined() else ""
    if is_hive := file_format == "hive" and storage.serde().isDefined():
        file_format = _HIVE_FORMATS.get(storage.serde().get(), file_format)
    properties = {
        pair._1().lower(): pair._2()
        for pair in _iter_scala_collection((table if is_hive else storage).properties())
    }
    option_keys = (
        key
        for key in sorted(properties)
        if (key.startswith(f"{file_format}.") if is_hive else key != "path")
    )
    return file_format, {key: properties[key] for key in option_keys}, is_hive


class Metastore:
    """Wraps the session catalog. Reads use its JVM API because SQL returns only one partition location at a time."""

    def __init__(self, spark: SparkSession):
        if spark.catalog.currentCatalog() != "spark_catalog":
            raise ValueError("the session catalog must be the current one")
        self.spark = spark
        self._catalog = spark._jsparkSession.sessionState().catalog()
        self._text_types = (
            spark._jvm.org.apache.spark.sql.catalyst.util.CharVarcharUtils
        )
        self._last_seen: dict[str, tuple[object, Table]] = {}
        self._last_listed: dict[tuple[str, str], tuple[object, list[Table]]] = {}

    def tables(self, schema_name: str, pattern: str = "*") -> list[Table]:
        """List the tables and views in a schema. Return an empty list if the schema does not exist."""
        if not self._catalog.databaseExists(schema_name):
            return []
        jvm_tables = self._catalog.getTablesByName(
            self._catalog.listTables(schema_name, pattern, False)
        )
        cached_jvm_tables, tables = self._last_listed.get(
            (schema_name, pattern), (None, [])
        )
        if not jvm_tables.equals(cached_jvm_tables):
            tables = list(map(self._recognized, _iter_scala_collection(jvm_tables)))
            self._last_listed[schema_name, pattern] = jvm_tables, tables
        return [
            table for table in tables if not table.tblname.startswith(_STAGING_PREFIX)
        ]

    def _recognized(self, table) -> Table:
        """Return cached table metadata. Rebuild it only if the table changed, since that takes dozens of JVM calls."""
        name = table.qualifiedName()
        if name not in self._last_seen or not table.equals(self._last_seen[name][0]):
            self._last_seen[name] = table, self._described(table)
        return self._last_seen[name][1]

    def _described(self, table) -> Table:
        table_id, (file_format, options, is_hive) = (
            table.identifier(),
            _get_file_format(table),
        )
        schema = schema_from_json(
            self._text_types.replaceCharVarcharWithStringInSchema(table.schema()).json()
        )
        columns = [[column.name, type_name(column.dataType)] for column in schema]
        layout = TableLayout(
            file_format,
            options,
            columns,
            list(_iter_scala_collection(table.partitionColumnNames())),
            _get_bucket_spec(table),
            is_hive,
        )
        partitions_tracked = (
            not layout.partitioning or table.tracksPartitionsInCatalog()
        )
        needs_hive = is_hive and (
            layout.buckets or _is_property_enabled(table, "transactional")
        )
        is_plain = (
            layout.format in ("parquet", "orc")
            and not needs_hive
            and partitions_tracked
        )
        is_external = (
            table.tableType().name() == "EXTERNAL"
            and not _is_property_enabled(table, "external.table.purge")
        )
        location = table.storage().locationUri()
        uri = (
            _normalize_uri(location.get().toString()) if location.isDefined() else None
        )
        return Table(
            table_id.database().get(),
            table_id.table(),
            uri,
            layout,
            is_plain,
            is_external,
        )

    def read_by_views(
        self, tables: Collection[tuple[str, str]]
    ) -> set[tuple[str, str]]:
        """Return the given tables that a persistent view in any schema depends on. Invalid views are ignored."""
        table_names = {table_name for _, table_name in tables}
        external_catalog = self._catalog.externalCatalog()
        dependencies = set()
        for schema_name in _iter_scala_collection(external_catalog.listDatabases()):
            for view in _iter_scala_collection(
                external_catalog.listViews(schema_name, "*")
            ):
                view_sql = external_catalog.getTable(schema_name, view).viewText().get()
                if table_names.intersection(re.findall(r"\w+", view_sql.lower())):
                    dependencies.update(
                        self._sources_of(qualified_table_name(schema_name, view))
                    )
        return dependencies.intersection(tables)

    def _sources_of(self, view: str) -> list[tuple[str, str]]:
        try:
            self.spark.table(view)
        except AnalysisException:
            return []
        [(plan,)] = self.spark.sql(f"EXPLAIN EXTENDED TABLE {view}").collect()
        return [
            (schema_name.lower(), table_name.lower())
            for schema_name, table_name in _TABLE_IN_PLAN.findall(plan)
        ]

    def partitions(self, table: Table) -> list[Partition]:
        """List a table's partitions. Return an empty list if a partitioned table was dropped concurrently."""
        if not table.shape.partitioning:
            return [Partition(*table.key, [], table.uri)]

        def parse_partition(partition: dict) -> Partition:
            values = (partition["spec"][name] for name in table.shape.partitioning)
            values = [None if value == _NULL_PARTITION else value for value in values]
            return Partition(
                *table.key, values, _normalize_uri(partition["storage"]["locationUri"])
            )

        try:
            jvm_partitions = self._catalog.externalCatalog().listPartitions(
                *table.key, self._no_filter
            )
        except AnalysisException:
            if self.spark.catalog.tableExists(qualified_table_name(*table.key)):
                raise
            return []
        return list(
            map(
                parse_partition,
                json.loads(self._json_writer.writeValueAsString(jvm_partitions)),
            )
        )

    @cached_property
    def _json_writer(self):
        """A JSON serializer for fetching all of a table's partitions from the JVM in one call."""
        jackson = self.spark._jvm.com.fasterxml.jackson
        return jackson.databind.ObjectMapper().registerModule(
            jackson.module.scala.DefaultScalaModule()
        )

    @cached_property
    def _no_filter(self):
        return self.spark._jvm.scala.Option.empty()

    @cached_property
    def _verbatim(self) -> SparkSession:
        """A session that skips partition type validation, so a value such as ``month=01`` is not cast to 1."""
        session = self.spark.newSession()
        session.conf.set("spark.sql.legacy.skipTypeValidationOnAlterPartition", "true")
        return session

    def _alter(self, table: Table, clauses: Iterable[str]) -> None:
        for clause in clauses:
            self._verbatim.sql(
                f"ALTER TABLE {qualified_table_name(*table.key)} {clause}"
            )
        self.spark.catalog.refreshTable(qualified_table_name(*table.key))

    def point(
        self, table: Table, targets: Sequence[tuple[Partition, Folder | None]]
    ) -> None:
        """Update partition locations, adding partitions that have no ``uri`` yet and dropping those with no target."""
        drop_specs, add_specs, clauses = [], [], []
        for partition, target in targets:
            pairs = zip(
                map(identifier, table.shape.partitioning),
                map(literal, partition.values),
            )
            spec = (
                f"PARTITION ({', '.join(map(' = '.join, pairs))})"
                if partition.values
                else ""
            )
            if target is None:
                drop_specs.append(spec)
            elif partition.uri is None:
                add_specs.append(f"{spec} LOCATION {literal(target.location)}")
            else:
                clauses.append(f"{spec} SET LOCATION {literal(target.location)}")
        if drop_specs:
            self._require_external(table)
            clauses.append(f"DROP {', '.join(drop_specs)}")
        self._alter(
            table, [*clauses, f"ADD {' '.join(add_specs)}"] if add_specs else clauses
        )

    def drop(self, table: Table) -> None:
        self._require_external(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_table_name(*table.key)}")

    @staticmethod
    def _require_external(table: Table) -> None:
        if not table.external:
            raise PermissionError(
                f"dropping from the managed table {'.'.join(table.key)} would erase its files"
            )

    def create(
        self, key: Sequence[str], template: str | TableLayout, folder: Folder
    ) -> None:
        """Create an external table in an empty directory if missing. ``template`` is a ``schema.table`` or a layout."""
        definition = (
            self._like(*template.split(".", 1))
            if isinstance(template, str)
            else template.definition
        )
        folder.make()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_table_name(*key)} {definition} LOCATION {literal(folder.location)}"
        )

    def _like(self, schema_name: str, table_name: str) -> str:
        """Build a ``LIKE`` clause with a Hive table's file format properties, which ``LIKE`` alone would not copy."""
        options = (
            table.shape.option_clause
            for table in self.tables(schema_name, table_name)
            if table.shape.hive
        )
        return f"LIKE {qualified_table_name(schema_name, table_name)}{''.join(options)}"

    @contextmanager
    def working_table(
        self, schema_name: str, layout: TableLayout, folder: Folder
    ) -> Iterator[str]:
        """Yield the name of an external staging table, then drop the table and keep its files.

        Staging tables are excluded from table listings, so jobs never treat them as source tables.
        """
        key = schema_name, _STAGING_PREFIX + uuid.uuid4().hex
        self.create(key, layout, folder)
        try:
            yield qualified_table_name(*key)
        finally:
            self.spark.sql(f"DROP TABLE {qualified_table_name(*key)}")
