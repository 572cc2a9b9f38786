"""Helpers for safely building Spark SQL expressions from settings and schemas."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# Match quoted text and comments first so that markers inside them are not replaced.
_CUTOFF_MARKER = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(?<!:)(:cutoff)\b""",
    re.DOTALL,
)


def identifier(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | date | datetime | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def array_literal(values: Iterable[str | int], element_type: str = "string") -> str:
    """Format Python values as an array literal that keeps its element type even when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<{element_type}>)"


def type_name(data_type: DataType) -> str:
    """Return a type's DDL string, quoting field names where needed to keep it parsable."""
    if isinstance(data_type, ArrayType):
        return f"array<{type_name(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_name(data_type.keyType)},{type_name(data_type.valueType)}>"
    if isinstance(data_type, StructType):
        names = [
            name if name.isascii() and name.isidentifier() else identifier(name)
            for name in data_type.names
        ]
        fields = [
            f"{name}:{type_name(field.dataType)}"
            for name, field in zip(names, data_type)
        ]
        return f"struct<{','.join(fields)}>"
    return data_type.simpleString()


def case_when(expr: str, cases: Mapping[object, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that looks up the value of ``expr`` in ``cases``."""
    if not cases:
        return otherwise
    branches = " ".join(
        f"WHEN {literal(value)} THEN {result}" for value, result in cases.items()
    )
    return f"CASE {expr} {branches} ELSE {otherwise} END"


def any_of(predicates: Iterable[str]) -> str:
    """Combine predicates with OR. The result is false if there are none."""
    return (
        "("
        + (" OR ".join(f"({predicate})" for predicate in predicates) or "false")
        + ")"
    )


def is_in(expr: str, values: Iterable[object]) -> str:
    """Build an IN predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(literal(value) for value in values)
    return f"{expr} IN ({in_list})" if in_list else "false"


def first_by_priority(column: str, values: Sequence[str]) -> str:
    """Build an aggregate for the first of ``values`` found in ``column``. Unlike string ``min``, it needs no sort."""
    priority = case_when(column, {value: str(i) for i, value in enumerate(values)})
    return case_when(
        f"min({priority})", {i: literal(value) for i, value in enumerate(values)}
    )


def in_date_range(column: str, start_date: date | None, end_date: date | None) -> str:
    """Build an inclusive date range filter on a date or timestamp column that supports predicate pushdown."""
    return f"{identifier(column)} >= {literal(start_date)} AND {identifier(column)} < date_add({literal(end_date)}, 1)"


def struct_of(names: Iterable[str]) -> str:
    """Build a struct expression from the named columns."""
    return f"struct({', '.join(map(identifier, names))})"


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keywords, for ``agg`` and ``select``."""
    return [
        F.expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]


def bind_cutoff(sql: str, cutoff: str) -> str:
    """Replace each ``:cutoff`` in a policy's SQL with the ``cutoff`` literal and parenthesize the result."""
    bound_sql = _CUTOFF_MARKER.sub(lambda match: cutoff if match[1] else match[0], sql)
    return f"({bound_sql.rstrip().rstrip(';')}\n)"
