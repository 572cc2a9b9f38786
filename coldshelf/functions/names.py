"""Helpers for parsing dates in table names and for building and parsing slice storage paths."""

from __future__ import annotations

import re
from dataclasses import dataclass

from coldshelf.functions.sql_text import literal

# Number of digits in each date field of a name format.
_FIELD_DIGITS = {"YYYY": 4, "MM": 2, "DD": 2}

# The dated layout of existing export trees: <schema>/<YYYYMMDD>/<table>.backup.gz
DATED_SUFFIX = ".backup.gz"
_DATED_PATH_PATTERN = rf"\A([^/]+)/([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})/([^/]+){re.escape(DATED_SUFFIX)}\z"

DATED_PATH_EXPR = f"concat(schemaname, '/', date_format(content_date, 'yyyyMMdd'), '/', tblname, '{DATED_SUFFIX}')"
"""SQL expression for a slice's path in the dated layout."""

TABLE_FOLDER_EXPR = """concat(
    left(regexp_replace(concat(schemaname, '-', tblname), '[^A-Za-z0-9_-]', '_'), 128), '-',
    hex(xxhash64(schemaname, tblname)))"""
"""SQL expression for a readable, filesystem-safe folder name that is unique per source table."""


def _try_make_date(year: str, month: str, day: str) -> str:
    return f"try_cast(concat(nullif(nullif({year}, ''), '0000'), '-', {month}, '-', {day}) AS date)"


@dataclass(frozen=True)
class NameFormat:
    """A date format used in table names, such as ``YYYYMMDD`` or ``YYYY_MM``."""

    pattern: str
    fields: tuple[str, ...]

    @classmethod
    def parse(cls, date_format: str | None) -> NameFormat | None:
        """Parse a format string. Return None if it lacks ``YYYY``, repeats a field or contains other letters."""
        tokens = re.findall("YYYY|MM|DD|.", date_format or "", re.DOTALL)
        fields = tuple(token for token in tokens if token.isalpha())
        if "YYYY" not in fields or len(_FIELD_DIGITS.keys() & fields) < len(fields):
            return None
        patterns = [
            (
                f"([0-9]{{{_FIELD_DIGITS[token]}}})"
                if token in fields
                else re.escape(token)
            )
            for token in tokens
        ]
        return cls(rf"\A{''.join(patterns)}\z", fields)

    @property
    def has_day(self) -> bool:
        return "DD" in self.fields

    def read(self, text: str) -> str:
        """Build an expression that parses all of ``text`` as a date, or yields null. Month and day default to 1."""

        def extract_field(field: str) -> str:
            if field not in self.fields:
                return "'01'"
            return f"regexp_extract({text}, {literal(self.pattern)}, {self.fields.index(field) + 1})"

        return _try_make_date(
            extract_field("YYYY"), extract_field("MM"), extract_field("DD")
        )


def parse_dated_path(path: str) -> list[str]:
    """Build expressions that extract slice keys from a dated path. ``content_date`` is null for any other path."""
    schema, year, month, day, table = (
        f"regexp_extract({path}, {literal(_DATED_PATH_PATTERN)}, {i})"
        for i in range(1, 6)
    )
    return [
        f"{schema} AS schemaname",
        f"{table} AS tblname",
        f"{_try_make_date(year, month, day)} AS content_date",
    ]


def is_safe_relative_path(path: str) -> str:
    """Build a predicate that matches relative paths without empty, ``.`` or ``..`` segments."""
    return rf"NOT concat('/', {path}, '/') RLIKE '/\\.{{0,2}}/|\\x00'"
