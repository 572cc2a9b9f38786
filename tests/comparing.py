"""Helpers for exact, order-independent comparison of results as multisets of rows."""

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb


def plain(value):
    """Normalize a value to a hashable form, with timestamps as naive UTC and NaNs comparing equal."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return "NaN" if isinstance(value, float) and value != value else value


def rows_of(df, *columns):
    """Collect a DataFrame as normalized tuples, optionally selecting SQL expressions first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return [
        plain(row) for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(actual, expected):
    actual = Counter(map(plain, actual))
    expected = Counter(map(plain, expected))
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not extra + missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def assert_matches_sql(df, query, folder):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    expected = connection.sql(query)
    assert df.columns == expected.columns
    assert_same_rows(rows_of(df), expected.fetchall())
