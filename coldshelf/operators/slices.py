"""Policy-independent operations on hot rows at slice and table level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from coldshelf.functions.sql_text import (
    identifier,
    literal,
    named,
    struct_of,
    in_date_range,
)
from coldshelf.joins import broadcast_if_small, union_all
from coldshelf.schemas import SLICE, TABLE, RowKind
from coldshelf.sources.hot import HotRows

_COPIES_PER_TASK_ROW = 10_000


def to_sliced_rows(rows: DataFrame, kind: RowKind) -> DataFrame:
    """Project a hot table to slice key columns and a ``payload`` struct, which avoids column name collisions."""
    content_date_expr = f"CAST({identifier(kind.date_column)} AS date) AS content_date"
    return rows.selectExpr(
        *TABLE, content_date_expr, f"{struct_of(kind.payload.names)} AS payload"
    )


def from_sliced_rows(rows: DataFrame) -> DataFrame:
    """Flatten sliced rows back to the hot table's schema."""
    return rows.selectExpr(*TABLE, "payload.*")


class EntrySlices:
    """The slice keys of a set of catalog entries, prepared for joining with hot rows.

    An entry's content date refers to the ``date_column`` it was archived by, or to the hot table's default if null.
    """

    def __init__(self, entries: DataFrame):
        entry_count, self._first, self._last, self._date_columns = entries.selectExpr(
            "count(*)",
            "min(content_date)",
            "max(content_date)",
            "collect_set(date_column)",
        ).first()
        keys = entries.selectExpr(
            f"{struct_of([*SLICE, 'id', 'date_column'])} AS _entry"
        )
        self._keys = broadcast_if_small(keys, entry_count)

    def _memberships(self, kind: RowKind) -> dict[str, Column]:
        return {
            date_column: expr(
                f"""schemaname = _entry.schemaname AND tblname = _entry.tblname
                AND CAST({identifier(date_column)} AS date) = _entry.content_date
                AND coalesce(_entry.date_column, {literal(kind.date_column)}) = {literal(date_column)}"""
            )
            for date_column in kind.date_columns
            if date_column == kind.date_column or date_column in self._date_columns
        }

    def rows_inside(
        self, rows: DataFrame, kind: RowKind, *extra_exprs: str
    ) -> DataFrame:
        """Return the hot rows in these slices, each as a ``payload`` with its table key and entry ``id``.

        Most hot rows are newer than the archived dates, so the scan is limited to the entries' date range.
        """
        matched = union_all(
            rows.filter(in_date_range(date_column, self._first, self._last)).join(
                self._keys, join_condition
            )
            for date_column, join_condition in self._memberships(kind).items()
        )
        return matched.selectExpr(
            *TABLE,
            "_entry.id",
            f"{struct_of(kind.payload.names)} AS payload",
            *extra_exprs,
        )

    def rows_outside(self, rows: DataFrame, kind: RowKind) -> DataFrame:
        """Return the hot rows that are not in any of these slices."""
        for join_condition in self._memberships(kind).values():
            rows = rows.join(self._keys, join_condition, "left_anti")
        return rows


def replicate_rows(
    rows: DataFrame, count_column: str, columns: Sequence[str]
) -> DataFrame:
    """Repeat each row by the value in ``count_column``. Large counts are split across tasks to avoid skew."""
    chunk_size = _COPIES_PER_TASK_ROW
    return (
        rows.filter(f"{count_column} > 0")
        .selectExpr(
            *columns,
            count_column,
            f"explode(sequence(0, {count_column} - 1, {chunk_size})) AS _done",
        )
        .hint("rebalance", *columns, "_done")
        .selectExpr(
            *columns,
            f"explode(sequence(1, least({count_column} - _done, {chunk_size}))) AS _copy",
        )
        .drop("_copy")
    )


def count_rows_per_slice(hot: HotRows) -> DataFrame:
    """Count ``hot_rows`` per slice. Rows with a null date belong to no slice and are excluded."""
    rows = union_all(
        to_sliced_rows(rows, kind).drop("payload") for kind, rows in hot.items()
    )
    return (
        rows.filter("content_date IS NOT NULL")
        .groupBy(*SLICE)
        .agg(*named(hot_rows="count(*)"))
    )


def count_rows_per_table(hot: HotRows) -> DataFrame:
    """Count ``hot_rows`` per non-empty source table."""
    return (
        union_all(rows.select(*TABLE) for rows in hot.values())
        .groupBy(*TABLE)
        .agg(*named(hot_rows="count(*)"))
    )


def with_totals(rows: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """Left join the aggregates in ``totals`` to ``rows`` on ``keys``, filling missing values with 0."""
    measures = [name for name in totals.columns if name not in keys]
    measure_exprs = [f"coalesce({name}, 0) AS {name}" for name in measures]
    return rows.join(totals, keys, "left").selectExpr(*rows.columns, *measure_exprs)
