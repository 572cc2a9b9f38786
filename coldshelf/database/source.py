"""Access a live database through DataFrames: list tables and columns, and read rows by day."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, StructType

from coldshelf.database import statements
from coldshelf.database.dialects import Dialect, quoted
from coldshelf.database.statements import SHARD_COLUMN, PartitionHandler
from coldshelf.functions import archive_text
from coldshelf.functions.sql_text import (
    any_of,
    array_literal,
    case_when,
    identifier,
    literal,
    named,
    is_in,
)
from coldshelf.schemas import BIGINT, COLUMNS, SLICE, STRING, TABLE, RowKind, struct
from coldshelf.session import configure_session
from coldshelf.sources.hot import HotRows
from coldshelf.sources.tasks import map_rows

ROWS_PER_RANGE = 200_000
"""Days above this row count are split across tasks: by time range, or by checksum for date-only columns."""

CHECKSUM = "_checksum"
DAY = "_day"
MISFIT = "_misfit"

_READ_SPEC_COLUMNS = ["kind", "date_column", "select_list"]


def tables_from_columns(columns_df: DataFrame) -> DataFrame:
    """Return the distinct tables in the column metadata."""
    return columns_df.selectExpr(
        "table_schema AS schemaname", "table_name AS tablename"
    ).distinct()


def insert_params_expr(kind: RowKind) -> str:
    """Build an array of string INSERT parameters from ``payload``. Booleans become 1 and 0 for portability."""
    values = [
        (f"payload.{identifier(column.name)}", column.dataType)
        for column in kind.payload
    ]
    text_exprs = (
        (
            f"string(int({value}))"
            if isinstance(data_type, BooleanType)
            else archive_text.to_text(value, data_type)
        )
        for value, data_type in values
    )
    return f"array({', '.join(text_exprs)})"


class SqlDatabase:
    """A database with tables of the given row kinds, accessed by at most ``connections`` concurrent tasks.

    ``business_tables`` are the DataFrames that policy queries can reference, such as JDBC reads of this database.
    """

    def __init__(
        self,
        spark: SparkSession,
        dialect: Dialect,
        kinds: Sequence[RowKind],
        business_tables: Mapping[str, DataFrame] | None = None,
        connections: int = 8,
    ):
        self.spark = configure_session(spark)
        self.dialect = dialect
        self.kinds = list(kinds)
        self.business_tables = dict(business_tables or {})
        self.connections = connections

    def with_kinds(self, extra_kinds: Sequence[RowKind]) -> SqlDatabase:
        return SqlDatabase(
            self.spark,
            self.dialect,
            [*self.kinds, *extra_kinds],
            self.business_tables,
            self.connections,
        )

    def send(
        self,
        handler: PartitionHandler,
        items_df: DataFrame,
        keys: Sequence[str],
        result_schema: StructType,
        order: Sequence[str] = (),
        whole_shards: bool = False,
    ) -> DataFrame:
        """Partition ``items_df`` across connections by ``keys`` and lazily apply ``handler``.

        With ``whole_shards``, each shard is handled by one connection. Items without a table key go to every shard.
        """
        num_shards = self.dialect.shards
        shard_keys = ["schemaname", SHARD_COLUMN]
        shard = (
            f"crc32(lower(tblname)) % {num_shards}"
            if "tblname" in keys
            else f"explode(sequence(0, {num_shards - 1}))"
        )
        partitioned_df = (
            items_df.selectExpr("*", f"{shard} AS {SHARD_COLUMN}")
            .repartition(self.connections, *(shard_keys if whole_shards else keys))
            .sortWithinPartitions(SHARD_COLUMN, *keys, *order)
        )
        return map_rows(
            partitioned_df,
            partial(statements.per_schema, self.dialect, handler),
            result_schema,
            statements.items_of,
        )

    def change(
        self,
        handler: PartitionHandler,
        items_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Call ``send`` with a write handler, returning each item's keys and any ``problem`` that rolled it back.

        Single-writer shards get one connection each. Extra writers would only block and reload the shard's schema
        after every DDL change.
        """
        result_schema = StructType(
            [*items_df.select(*keys).schema, *struct(problem=STRING)]
        )
        return self.send(
            handler,
            items_df,
            keys,
            result_schema,
            order,
            whole_shards=self.dialect.single_writer,
        )

    def columns(self, schemas: Iterable[str]) -> DataFrame:
        """Return column metadata for all tables in the given schemas, with native database type names."""
        schemas_df = self.spark.sql(
            f"SELECT explode({array_literal(sorted(set(schemas)))}) AS schemaname"
        )
        return self.send(
            statements.list_columns,
            schemas_df,
            ["schemaname"],
            COLUMNS,
            whole_shards=True,
        )

    def describe(self, columns_df: DataFrame) -> DataFrame:
        """Return each table's column ``names``, closest ``kind``, payload ``select_list`` and ``fits`` flag.

        ``fits`` is false if the table has columns missing from its kind, since their values would be lost.
        """

        def candidate_expr(index: int, kind: RowKind) -> str:
            kind_columns = array_literal(kind.payload.names)
            diff_count = f"size(array_union(names, {kind_columns})) - size(array_intersect(names, {kind_columns}))"
            sort_key = f"struct({diff_count} AS differences, {index} AS place, {literal(kind.name)} AS kind)"
            return f"IF(array_contains(names, {literal(kind.id_column)}), {sort_key}, NULL)"

        closest_kind = f"array_min(array({', '.join(starmap(candidate_expr, enumerate(self.kinds)))})).kind"

        def select_list_expr(kind: RowKind) -> str:
            text_exprs = {
                literal(c.name): literal(
                    self.dialect.as_text(quoted(c.name), c.dataType)
                )
                for c in kind.payload
            }
            projections = (
                f"IF(array_contains(names, {name}), {expr}, 'NULL')"
                for name, expr in text_exprs.items()
            )
            return f"concat_ws(', ', {', '.join(projections)})"

        return (
            columns_df.groupBy(*named(schemaname="table_schema", tblname="table_name"))
            .agg(*named(names="collect_list(column_name)"))
            .selectExpr("*", f"{closest_kind} AS kind")
            .selectExpr(
                "*",
                f"{case_when('kind', {kind.name: select_list_expr(kind) for kind in self.kinds})} AS select_list",
                f"(array_size(array_except(names, {self.payload_names()})) = 0) IS TRUE AS fits",
            )
        )

    def payload_names(self) -> str:
        """Build an expression that maps a row's ``kind`` to its payload column names."""
        return case_when(
            "kind",
            {kind.name: array_literal(kind.payload.names) for kind in self.kinds},
        )

    def count_days(self, tables_df: DataFrame) -> DataFrame:
        """Count each described table's ``rows`` per day of its ``date_column``, before its ``cutoff``.

        The aggregation is pushed down to the database. An unreadable table yields one row with ``problem`` set.
        """
        is_date_column = case_when(
            "kind",
            {kind.name: is_in("date_column", kind.date_columns) for kind in self.kinds},
        )
        has_date_column = (
            f"(array_contains(names, date_column) AND {is_date_column}) IS TRUE"
        )
        dated_df = tables_df.filter(has_date_column).select(
            *TABLE, *_READ_SPEC_COLUMNS, "cutoff"
        )
        result_schema = StructType(
            [
                *dated_df.drop("cutoff").schema,
                *struct(day=STRING, rows=BIGINT, problem=STRING),
            ]
        )
        undated_df = (
            tables_df.filter(f"NOT {has_date_column}")
            .selectExpr(*TABLE, "'no_date_column' AS problem")
            .to(result_schema)
        )
        daily_counts_df = self.send(
            statements.count_days, dated_df, TABLE, result_schema
        ).union(undated_df)
        return daily_counts_df.selectExpr(
            "* EXCEPT (day)", "try_cast(day AS date) AS content_date"
        ).withColumn(
            "problem", F.expr("coalesce(problem, nvl2(content_date, NULL, 'bad_date'))")
        )

    def read_days(self, daily_counts_df: DataFrame) -> DataFrame:
        """Read the counted days' rows as ``texts``, with slice keys and ``kind``. Read errors go in ``problem``."""
        has_time_by_kind = {
            kind.name: is_in(
                "date_column",
                [c.name for c in kind.payload if not isinstance(c.dataType, DateType)],
            )
            for kind in self.kinds
        }

        def bound_expr(range_index: str) -> str:
            timestamp = f"timestampadd(SECOND, ({range_index}) * 86400 DIV ranges, CAST(content_date AS timestamp))"
            return f"replace(CAST({timestamp} AS string), ' 00:00:00', '')"

        num_splits = f"ceil(rows / {ROWS_PER_RANGE})"
        has_time = case_when("kind", has_time_by_kind)
        bounds = (
            f"{bound_expr('n DIV shares')} AS start",
            f"{bound_expr('n DIV shares + 1')} AS end",
        )
        ranges_df = (
            daily_counts_df.filter("content_date IS NOT NULL")
            .selectExpr("*", f"IF({has_time}, least({num_splits}, 86400), 1) AS ranges")
            .selectExpr(
                "*",
                f"IF({has_time}, 1, least({num_splits}, {self.connections})) AS shares",
            )
            .selectExpr("*", "explode(sequence(0, ranges * shares - 1)) AS n")
            .selectExpr(
                *SLICE, *_READ_SPEC_COLUMNS, *bounds, "shares", "n % shares AS share"
            )
        )
        chunk_type = ArrayType(struct(texts=ArrayType(STRING)))
        result_schema = StructType(
            [
                *ranges_df.select(*SLICE, "kind").schema,
                *struct(chunk=chunk_type, problem=STRING),
            ]
        )
        chunks_df = self.send(
            statements.read_ranges, ranges_df, [*TABLE, "start", "share"], result_schema
        )
        return chunks_df.selectExpr("* EXCEPT (chunk)", "inline_outer(chunk)")

    def typed(self, raw_df: DataFrame) -> HotRows:
        """Parse text rows into hot tables with ``CHECKSUM``, ``DAY`` and a ``MISFIT`` flag for unparsable values."""

        def parse_rows(kind: RowKind) -> DataFrame:
            columns = [
                (f"_texts[{i}]", identifier(c.name), c.dataType)
                for i, c in enumerate(kind.payload)
            ]
            value_exprs = [
                f"{archive_text.from_text(text, type_)} AS {name}"
                for text, name, type_ in columns
            ]
            parse_failed = any_of(
                f"{text} IS NOT NULL AND {name} IS NULL" for text, name, _ in columns
            )
            return (
                raw_df.filter(f"kind = {literal(kind.name)} AND problem IS NULL")
                .selectExpr(*TABLE, f"content_date AS {DAY}", "texts AS _texts")
                .selectExpr(
                    "*", f"bigint(element_at(_texts, -1)) AS {CHECKSUM}", *value_exprs
                )
                .selectExpr("* EXCEPT (_texts)", f"{parse_failed} AS {MISFIT}")
            )

        return {kind: parse_rows(kind) for kind in self.kinds}
