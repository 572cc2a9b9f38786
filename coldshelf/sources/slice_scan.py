"""Read selected days from a DataFrame, JDBC table, Parquet path or catalog table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from coldshelf.functions.sql_text import any_of, in_date_range
from coldshelf.session import configure_session
from coldshelf.sources.jdbc import JdbcTable
from coldshelf.sources.jdbc_ranges import RangePartitionPlanner

_ONE_DAY = timedelta(days=1)


def _spans(days: Iterable[date]) -> list[tuple[date, date]]:
    """Merge consecutive days into inclusive ``(start, end)`` date ranges."""
    date_ranges: list[tuple[date, date]] = []
    for day in sorted(set(days)):
        start = (
            date_ranges.pop()[0]
            if date_ranges and date_ranges[-1][1] + _ONE_DAY == day
            else day
        )
        date_ranges.append((start, day))
    return date_ranges


def filter_by_days(df: DataFrame, date_column: str, days: Iterable[date]) -> DataFrame:
    """Return the rows whose ``date_column`` falls on one of the given UTC days."""
    return df.filter(
        any_of(in_date_range(date_column, *date_range) for date_range in _spans(days))
    )


def scan_days(
    spark: SparkSession,
    source: DataFrame | JdbcTable | str,
    date_column: str,
    days: Iterable[date],
    task_rows: int | None = None,
    tiebreaker_column: str | None = None,
) -> DataFrame:
    """Read all columns for the given days. A string ``source`` is a Parquet path if it has a slash, else a table name.

    A JDBC table is read in range partitions of about ``task_rows`` rows, so a large day is split across tasks. The
    integer ``tiebreaker_column`` splits rows with identical timestamps. See ``RangePartitionPlanner`` for the defaults.
    """
    configure_session(spark)
    if isinstance(source, JdbcTable):
        predicates = RangePartitionPlanner(
            spark, source, date_column, tiebreaker_column
        ).predicates(days, task_rows)
        return source.read(spark, predicates or ["1 = 0"])
    if isinstance(source, str):
        source = spark.read.parquet(source) if "/" in source else spark.table(source)
    return filter_by_days(source, date_column, days)
