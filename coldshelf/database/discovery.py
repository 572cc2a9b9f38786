"""Infer row schemas from a live database so they do not have to be declared manually."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, DoubleType, StructType

from coldshelf.database.source import SqlDatabase
from coldshelf.functions.sql_text import identifier, literal, named
from coldshelf.operators.policies import Policies, explode_by_policy
from coldshelf.operators.templates import ORDERED_COLUMNS
from coldshelf.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    STRING,
    TABLE,
    TIMESTAMP,
    RowKind,
    struct,
)

# Maps SQL type name patterns to Spark types that represent them losslessly.
_SPARK_TYPES = {
    r"(small|big)?int(eger|[248])?": BIGINT,
    r"real|float[48]?|double( precision)?": DoubleType(),
    r"bool(ean)?": BOOLEAN,
    r"date": DATE,
    r"datetime|timestamp[^\[]*": TIMESTAMP,
}
_MAX_DECIMAL_PRECISION = 38


def to_spark_type(sql_type: str) -> DataType:
    """Map a SQL type to a Spark type. Unmapped types use the database's own text format, which it can reload."""
    type_name = sql_type.lower()
    decimal_match = re.fullmatch(r"(?:numeric|decimal)\((\d+), ?(\d+)\)", type_name)
    if decimal_match and int(decimal_match[1]) <= _MAX_DECIMAL_PRECISION:
        return DecimalType(int(decimal_match[1]), int(decimal_match[2]))
    return next(
        (
            data_type
            for pattern, data_type in _SPARK_TYPES.items()
            if re.fullmatch(pattern, type_name)
        ),
        STRING,
    )


def _kind(column_types: dict[str, DataType], date_column: str) -> RowKind:
    payload = struct(**column_types)
    name = f"rows_{hashlib.sha256(payload.json().encode()).hexdigest()[:12]}"
    return RowKind(name, payload.names[0], date_column, payload)


def _group_columns_by_table(df: DataFrame) -> DataFrame:
    return df.groupBy(*named(schemaname="table_schema", tblname="table_name")).agg(
        *named(columns=ORDERED_COLUMNS)
    )


def _infer_kinds(
    tables_df: DataFrame, declared_kinds: Sequence[RowKind]
) -> list[RowKind]:
    """Infer a row kind per distinct set of ``columns``, preferring types declared by the table's closest ``kind``."""
    schemas_df = (
        tables_df.filter("array_contains(columns.column_name, date_clmn)")
        .groupBy(*named(names="columns.column_name", types="columns.data_type"))
        .agg(*named(date_column="min_by(date_clmn, data_id)", closest="min(kind)"))
    )
    declared_types = {
        (kind.name, field.name): field.dataType
        for kind in declared_kinds
        for field in kind.payload
    }
    # Archive headers only store column names, so tables that differ only in column types share a row kind.
    # Columns with conflicting types fall back to string.
    payloads: dict[frozenset, dict[str, DataType]] = {}
    date_columns = {}
    for names, types, date_column, closest_kind in sorted(schemas_df.collect()):
        date_columns.setdefault(frozenset(names), date_column)
        payload = payloads.setdefault(frozenset(names), {})
        for name, sql_type in zip(names, types):
            data_type = declared_types.get(
                (closest_kind, name), to_spark_type(sql_type)
            )
            payload[name] = (
                data_type if payload.get(name, data_type) == data_type else STRING
            )
    kinds = (_kind(payload, date_columns[names]) for names, payload in payloads.items())
    return [kind for kind in kinds if kind.date_column in kind.date_columns]


def discover_kinds(database: SqlDatabase, policies: Policies) -> list[RowKind]:
    """Infer one row kind for each distinct set of columns among the policies' tables and templates.

    A table is included if its name matches a policy's pattern and it has that policy's date column.
    """
    tables_df = _group_columns_by_table(
        database.columns(policy.schemaname for policy in policies)
    )
    predicates = {
        policy: f"{policies.matches(policy)} OR concat(schemaname, '.', tblname) = {literal(policy.restore_template)}"
        for policy in policies
    }
    return _infer_kinds(
        policies.attach(
            explode_by_policy(tables_df, predicates), "date_clmn"
        ).selectExpr("*", "'' AS kind"),
        [],
    )


def extend_kinds_for_tables(
    database: SqlDatabase, columns_df: DataFrame, work_df: DataFrame
) -> SqlDatabase:
    """Return the database with row kinds added for work list tables that match no existing kind."""
    unmatched_df = (
        database.describe(columns_df)
        .filter("NOT fits")
        .join(work_df, TABLE)
        .join(_group_columns_by_table(columns_df), TABLE)
    )
    return database.with_kinds(_infer_kinds(unmatched_df, database.kinds))


def extend_kinds_for_archives(
    database: SqlDatabase, entries_df: DataFrame
) -> SqlDatabase:
    """Return the database with row kinds added for catalog entries whose stored columns match no existing kind."""
    schemas_df = (
        entries_df.filter("column_types IS NOT NULL")
        .groupBy("column_types")
        .agg(*named(day="min(date_column)"))
    )
    for columns, date_column in sorted(schemas_df.collect()):
        payload = StructType.fromDDL(
            ", ".join(f"{identifier(name)} {data_type}" for name, data_type in columns)
        )
        if not any(
            set(payload.names) <= set(kind.payload.names) for kind in database.kinds
        ):
            database = database.with_kinds(
                [_kind({field.name: field.dataType for field in payload}, date_column)]
            )
    return database
