"""Templates: tables whose column definitions are used to re-create dropped tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coldshelf.functions.sql_text import any_of, identifier, literal, named, is_in
from coldshelf.joins import broadcast_if_small
from coldshelf.operators.policies import Policies
from coldshelf.schemas import RowKind

FULL_NAME = "concat(table_schema, '.', table_name)"
"""The schema-qualified name of a table in the column metadata, as referenced by policies and entries."""

ORDERED_COLUMNS = (
    "sort_array(collect_list(struct(ordinal_position, column_name, data_type)))"
)
"""Collects a table's columns, sorted by position and name. Databases allow at most a few thousand per table."""

ORDERED_NAMES = f"{ORDERED_COLUMNS}.column_name"


def _get_template_names(policies: Policies) -> list[str]:
    return sorted(
        {policy.restore_template for policy in policies if policy.restore_template}
    )


def get_current_templates(column_metadata: DataFrame, policies: Policies) -> DataFrame:
    """Return the column metadata of the templates referenced by policies, with the qualified name as ``template``."""
    return column_metadata.selectExpr("*", f"{FULL_NAME} AS template").filter(
        is_in("template", _get_template_names(policies))
    )


def find_shared_columns(column_metadata: DataFrame, policies: Policies) -> DataFrame:
    """Return the column names ``shared`` by each current template and each table in its schema, in template order."""
    templates = (
        get_current_templates(column_metadata, policies)
        .groupBy(expr("template AS current_template"), "table_schema")
        .agg(*named(wanted=ORDERED_NAMES))
    )
    has_template = (
        f"startswith({literal(name)}, concat(table_schema, '.'))"
        for name in _get_template_names(policies)
    )
    tables = (
        column_metadata.filter(any_of(has_template))
        .groupBy("table_schema", "table_name")
        .agg(*named(present="collect_list(column_name)"))
    )
    return tables.join(
        broadcast_if_small(templates, len(policies)), "table_schema"
    ).selectExpr(
        "current_template",
        "table_schema",
        "table_name",
        "filter(wanted, name -> array_contains(present, name)) AS shared",
    )


def with_shared_columns(
    entries: DataFrame, column_metadata: DataFrame, policies: Policies
) -> DataFrame:
    """Add the column names ``shared`` by each entry's template and ``current_template``; null if either is unknown."""
    pairs = entries.select("restore_template", "current_template").distinct()
    table_columns = column_metadata.selectExpr(
        f"{FULL_NAME} AS restore_template", "column_name"
    )
    old_columns = (
        table_columns.join(pairs, "restore_template")
        .groupBy(*pairs.columns)
        .agg(*named(old="collect_list(column_name)"))
    )
    new_columns = get_current_templates(column_metadata, policies).groupBy(
        expr("template AS current_template")
    )
    shared_columns = old_columns.join(
        new_columns.agg(*named(new=ORDERED_NAMES)), "current_template"
    ).selectExpr(
        *pairs.columns, "filter(new, name -> array_contains(old, name)) AS shared"
    )
    return entries.join(shared_columns, pairs.columns, "left")


def nullify_unshared_columns(df: DataFrame, kind: RowKind) -> DataFrame:
    """Set payload fields to null unless they are in the row's ``shared`` list."""
    field_exprs = [
        f"{literal(name)}, IF(array_contains(shared, {literal(name)}), payload.{identifier(name)}, NULL)"
        for name in kind.payload.names
    ]
    return df.withColumn(
        "payload", expr(f"named_struct({', '.join(field_exprs)})")
    ).drop("shared")
