"""Split a JDBC table's date ranges into balanced partitions, using histograms computed in the database.

Rows are skewed over time, so equal time intervals would produce uneven tasks. Each large day is therefore counted in
bins, and oversized bins are subdivided and counted again. When a single time value has too many rows, as with any large
day in a date column, an integer column is used as a tiebreaker. The counts only determine the split points: the ranges
between them cover each day without gaps or overlaps, regardless of concurrent inserts and deletes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from itertools import batched, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import DateType, IntegralType

from coldshelf.session import run_concurrently, get_task_count
from coldshelf.sources.jdbc import JdbcTable

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000

_FAN_OUT = 32
_BINS_PER_TASK = 8
_BINS_PER_QUERY = 256
_MICROSECONDS_PER_DAY = 86_400_000_000


class _SplitColumn(NamedTuple):
    """A column with integer-encoded values. ``spell`` formats them as SQL literals, and ``hold`` filters the rows."""

    column: str
    spell: Callable[[int], str] = str
    hold: str = "1 = 1"

    def between(self, low: int, high: int) -> str:
        return (
            f"{self.column} >= {self.spell(low)} AND {self.column} < {self.spell(high)}"
        )

    def cell_number(self, lower_bounds: Sequence[int], offset: int = 0) -> str:
        """Build a CASE expression that finds a row's bin index by binary search over ``lower_bounds``."""
        if len(lower_bounds) == 1:
            return str(offset)
        mid = len(lower_bounds) // 2
        left = self.cell_number(lower_bounds[:mid], offset)
        right = self.cell_number(lower_bounds[mid:], offset + mid)
        return f"CASE WHEN {self.column} < {self.spell(lower_bounds[mid])} THEN {left} ELSE {right} END"


class _HistogramBin(NamedTuple):
    low: int
    high: int
    rows: int = 0

    def finer(self) -> list[_HistogramBin]:
        step = -((self.low - self.high) // _FAN_OUT)
        return [
            _HistogramBin(low, min(low + step, self.high))
            for low in range(self.low, self.high, step)
        ]


class _SplitPoint(NamedTuple):
    """A partition boundary before ``instant``, or within it before the rows whose tiebreaker is at least ``tie``."""

    instant: int
    tie: int | None = None


def _format_date_literal(days: int) -> str:
    return f"{{d '{date.min + timedelta(days)}'}}"


def _format_timestamp_literal(microseconds: int) -> str:
    return f"{{ts '{datetime.min + timedelta(microseconds=microseconds)}'}}"


def compute_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the number of rows each task should read to keep the whole cluster busy."""
    return min(
        max(total_rows // get_task_count(spark), MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK
    )


class RangePartitionPlanner:
    """Plans a table's JDBC partition predicates. ``tiebreaker_column`` defaults to its first integer column."""

    def __init__(
        self,
        spark: SparkSession,
        source: JdbcTable,
        date_column: str,
        tiebreaker_column: str | None = None,
    ):
        self._spark, self._source = spark, source
        self.schema = schema = source.read(spark).schema
        is_date = isinstance(schema[date_column].dataType, DateType)
        self._day_length = 1 if is_date else _MICROSECONDS_PER_DAY
        self._time = _SplitColumn(
            source.quoted(spark, date_column),
            _format_date_literal if is_date else _format_timestamp_literal,
        )
        tiebreaker_column = tiebreaker_column or next(
            (c.name for c in schema if isinstance(c.dataType, IntegralType)), None
        )
        self._tie = tiebreaker_column and source.quoted(spark, tiebreaker_column)

    def predicates(
        self, days: Iterable[date], rows_per_task: int | None = None
    ) -> list[str]:
        """Return at least one predicate per day. ``rows_per_task`` defaults to a size that keeps the cluster busy."""
        days = self._counted(
            self._time, [self._days(day, day) for day in sorted(set(days))]
        )
        rows_per_task = rows_per_task or compute_rows_per_task(
            self._spark, sum(day.rows for day in days)
        )
        candidates = self._histogram(
            [day for day in days if day.rows > rows_per_task],
            max(rows_per_task // _BINS_PER_TASK, 1),
        )
        candidates_by_day = groupby(
            candidates,
            lambda candidate: candidate[0].instant
            // self._day_length
            * self._day_length,
        )
        splits = {
            start: _select_quantile_splits(list(candidates), rows_per_task)
            for start, candidates in candidates_by_day
        }
        ranges = (
            bounds
            for day in days
            for bounds in pairwise(
                [_SplitPoint(day.low), *splits.get(day.low, []), _SplitPoint(day.high)]
            )
        )
        return [self._predicate(*bounds) for bounds in ranges]

    def span(self, start_date: date, end_date: date) -> str:
        """Return a single predicate covering ``start_date`` to ``end_date`` inclusive."""
        return self._time.between(*self._days(start_date, end_date)[:2])

    def span_parts(
        self, start_date: date, end_date: date, estimated_rows: int, rows_per_task: int
    ) -> list[str]:
        """Return balanced partition predicates for a date range, combining small days and splitting large ones."""
        full_range, splits = (
            self._days(start_date, end_date)._replace(rows=estimated_rows),
            [],
        )
        if estimated_rows > rows_per_task:
            splits = _select_quantile_splits(
                list(
                    self._histogram(
                        [full_range], max(rows_per_task // _BINS_PER_TASK, 1)
                    )
                ),
                rows_per_task,
            )
        return [
            self._predicate(*bounds)
            for bounds in pairwise(
                [_SplitPoint(full_range.low), *splits, _SplitPoint(full_range.high)]
            )
        ]

    def _days(self, start_date: date, end_date: date) -> _HistogramBin:
        return _HistogramBin(
            (start_date - date.min).days * self._day_length,
            ((end_date - date.min).days + 1) * self._day_length,
        )

    def _counted(
        self, split_column: _SplitColumn, bins: Sequence[_HistogramBin]
    ) -> list[_HistogramBin]:
        """Add row counts to sorted bins. The aggregation is pushed down, so only the counts leave the database."""

        def count_batch(batch: Sequence[_HistogramBin]) -> list[_HistogramBin]:
            edges = sorted({bin_.low for bin_ in batch} ^ {bin_.high for bin_ in batch})
            range_filter = " OR ".join(
                split_column.between(*bounds) for bounds in batched(edges, 2)
            )
            bin_index_expr = split_column.cell_number([bin_.low for bin_ in batch])
            subquery = f"SELECT {bin_index_expr} AS cell FROM {self._source.table} WHERE {split_column.hold} AND ({range_filter})"
            counts = dict(
                self._source.ask(
                    self._spark,
                    f"SELECT cell, COUNT(*) AS n FROM ({subquery}) r GROUP BY cell",
                )
            )
            return [
                bin_._replace(rows=int(counts.get(index, 0)))
                for index, bin_ in enumerate(batch)
            ]

        queries = [
            partial(count_batch, batch) for batch in batched(bins, _BINS_PER_QUERY)
        ]
        return [
            bin_ for batch in run_concurrently(self._spark, queries) for bin_ in batch
        ]

    def _refined(
        self, split_column: _SplitColumn, bins: Iterable[_HistogramBin], max_rows: int
    ) -> list[_HistogramBin]:
        """Subdivide bins until each has at most ``max_rows`` rows or covers a single value."""
        bins = set(bins)
        while oversized := sorted(
            bin_ for bin_ in bins if bin_.rows > max_rows and bin_.high - bin_.low > 1
        ):
            sub_bins = self._counted(
                split_column,
                [sub_bin for bin_ in oversized for sub_bin in bin_.finer()],
            )
            bins = bins.difference(oversized).union(
                bin_ for bin_ in sub_bins if bin_.rows
            )
        return sorted(bins)

    def _histogram(
        self, days: Sequence[_HistogramBin], max_rows: int
    ) -> Iterator[tuple[_SplitPoint, int]]:
        """Yield candidate split points in order, each with the row count up to the next one."""
        for bin_ in self._refined(self._time, days, max_rows):
            tie_bins = (
                self._ties(bin_, max_rows) if bin_.rows > max_rows and self._tie else []
            )
            yield _SplitPoint(bin_.low), max(
                bin_.rows - sum(tie_bin.rows for tie_bin in tie_bins), 0
            )
            yield from (
                (_SplitPoint(bin_.low, tie_bin.low), tie_bin.rows)
                for tie_bin in tie_bins
            )

    def _ties(self, time_bin: _HistogramBin, max_rows: int) -> list[_HistogramBin]:
        split_column = _SplitColumn(
            self._tie, hold=self._time.between(time_bin.low, time_bin.high)
        )
        bounds_query = f"SELECT MIN({self._tie}) AS lo, MAX({self._tie}) AS hi FROM {self._source.table} WHERE {split_column.hold}"
        [(low, high)] = self._source.ask(self._spark, bounds_query)
        return (
            []
            if low is None
            else self._refined(
                split_column,
                [_HistogramBin(int(low), int(high) + 1, time_bin.rows)],
                max_rows,
            )
        )

    def _predicate(self, start: _SplitPoint, stop: _SplitPoint) -> str:
        """Build an index-friendly time range predicate with optional tiebreaker bounds. Null tiebreakers sort first."""
        time = self._time
        filters = [
            self._time.between(start.instant, stop.instant + (stop.tie is not None))
        ]
        if start.tie is not None:
            filters.append(
                f"({time.column} >= {time.spell(start.instant + 1)} OR {self._tie} >= {start.tie})"
            )
        if stop.tie is not None:
            before_stop = f"{time.column} < {time.spell(stop.instant)}"
            filters.append(
                f"({before_stop} OR {self._tie} IS NULL OR {self._tie} < {stop.tie})"
            )
        return " AND ".join(filters)


def _select_quantile_splits(
    candidates: Sequence[tuple[_SplitPoint, int]], rows_per_task: int
) -> list[_SplitPoint]:
    """Return the candidate split points closest to the quantiles of the row distribution."""
    total_rows = sum(row_count for _, row_count in candidates)
    num_partitions = math.ceil(total_rows / rows_per_task)
    splits = []
    cumulative_rows = 0
    current_partition = 0
    for split_point, row_count in candidates:
        partition = (
            (2 * cumulative_rows + row_count) * num_partitions // (2 * total_rows)
        )
        if cumulative_rows and row_count and partition > current_partition:
            splits.append(split_point)
        cumulative_rows = cumulative_rows + row_count
        current_partition = partition if row_count else current_partition
    return splits
