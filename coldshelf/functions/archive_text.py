"""Archive text: the CSV dialect of all archives, old and new.

It is what PostgreSQL's ``COPY ... CSV HEADER DELIMITER ';' NULL 'NULL'`` writes and loads. Unquoted
``NULL`` is null, quoted ``"NULL"`` is that text, and an empty field is the empty string. Lists, maps
and structs are stored as JSON.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from coldshelf.functions.sql_text import any_of, literal, type_name

SEPARATOR = ";"
NULL_MARKER = "NULL"

_DATE_PATTERN = r"[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-][0-9]{2}(?::[0-9]{2}){0,2}"
_NESTED_TYPES = (ArrayType, MapType, StructType)
_UNQUOTED_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
    BinaryType,
)


def _with_string_leaves(data_type: DataType) -> DataType:
    """A nested type with strings as leaves, which JSON keeps exactly. Bytes become base64 by themselves."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), _with_string_leaves(data_type.valueType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    return data_type if isinstance(data_type, BinaryType) else StringType()


def to_text(value: str, data_type: DataType) -> str:
    """A value's text, before quoting; null for null."""
    if isinstance(data_type, BooleanType):
        return f"CASE WHEN {value} THEN 't' WHEN NOT {value} THEN 'f' END"
    if isinstance(data_type, TimestampType):
        return f"concat(CAST({value} AS string), '+00')"
    if isinstance(data_type, BinaryType):
        return rf"concat('\\x', hex({value}))"
    if isinstance(data_type, _NESTED_TYPES):
        return f"to_json(CAST({value} AS {type_name(_with_string_leaves(data_type))}))"
    # Unlike CAST outside ANSI mode, this never gives a decimal an exponent.
    return f"try_cast({value} AS string)"


def get_text_pattern(data_type: DataType) -> str | None:
    """The pattern of a type's texts, for Java and Python alike; None if any text may do."""
    if isinstance(data_type, IntegralType):
        return "-?[0-9]+"
    if isinstance(data_type, DecimalType):
        return rf"-?[0-9]+(?:\.[0-9]{{0,{data_type.scale}}}0*)?"
    return {
        BooleanType: "[tf]",
        DateType: _DATE_PATTERN,
        TimestampNTZType: _DATE_PATTERN + _TIME_PATTERN,
        TimestampType: _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN,
        BinaryType: r"\\x(?:[0-9a-fA-F]{2})*+",
        StructType: r"\{.*\}",
    }.get(type(data_type))


def from_text(text: str, data_type: DataType) -> str:
    """The value that a text stands for; null if there is none, or if a cast would have to round or guess."""
    if isinstance(data_type, BinaryType):
        value = f"unhex(substr({text}, 3))"
    elif isinstance(data_type, _NESTED_TYPES):
        value = (
            f"from_json({text}, {literal(type_name(_with_string_leaves(data_type)))})"
        )
    else:
        value = text
    # A map key cannot become null, so keys other than text leave only the cast that fails on a bad value.
    cast = "CAST" if re.search("map<(?!string,)", type_name(data_type)) else "try_cast"
    value = f"{cast}({value} AS {type_name(data_type)})"
    spelling = get_text_pattern(data_type)
    whole = literal(rf"(?s)\A{spelling}\z")
    return f"CASE WHEN {text} RLIKE {whole} THEN {value} END" if spelling else value


def to_field(text: str, data_type: DataType | None = None) -> str:
    """A text as it stands in a record: quoted exactly where it must be, which for some types is never."""
    if isinstance(data_type, _UNQUOTED_TYPES):
        return f"coalesce({text}, '{NULL_MARKER}')"
    # Unlike a regular expression, these searches need not decode the text.
    special = any_of(
        f"contains({text}, {literal(character)})" for character in f'{SEPARATOR}"\r\n'
    )
    return f"""CASE WHEN {text} IS NULL THEN '{NULL_MARKER}'
        WHEN {text} = '{NULL_MARKER}' OR {special} THEN concat('"', replace({text}, '"', '""'), '"')
        ELSE {text} END"""


def header_line(names: Iterable[str]) -> bytes:
    """The first line of an archive with these columns."""
    fields = (
        '"' + name.replace('"', '""') + '"' if re.search('[;"\r\n]', name) else name
        for name in names
    )
    return f"{SEPARATOR.join(fields)}\n".encode()
