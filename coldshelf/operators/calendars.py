"""Match row timestamps against weekly and monthly schedules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from coldshelf.functions.sql_text import (
    any_of,
    case_when,
    identifier,
    literal,
    named,
    is_in,
)
from coldshelf.joins import collect_settings
from coldshelf.operators.policies import Policies, explode_by_policy
from coldshelf.schemas import SCHEDULES
from coldshelf.session import configure_session

DAY_MICROS = 86_400_000_000
LAST_OF_MONTH = -1

# The worst case is a schedule for the 31st: from the first of a short month to the end of the next.
_MAX_WAIT_DAYS = 61


@dataclass(frozen=True)
class Schedule:
    """A policy's run schedule. Times are microseconds since midnight UTC."""

    data_id: int
    enabled: bool
    check_interval: str
    check_interval_days: Sequence[int | None]
    work_start: int
    work_stop: int | None = None

    def _numbers(self, min_day: int, max_day: int) -> list[int]:
        return sorted(
            {
                n
                for n in self.check_interval_days
                if n is not None and min_day <= n <= max_day
            }
        )

    def _names_day_of_month(self, day_expr: str) -> str:
        month_end = (
            [f"{day_expr} = last_day({day_expr})"]
            if LAST_OF_MONTH in self.check_interval_days
            else []
        )
        return any_of(
            [is_in(f"dayofmonth({day_expr})", self._numbers(1, 31)), *month_end]
        )

    def opens_window_on(self, day_expr: str) -> str:
        """Build a predicate for days a window opens. Except for ``MONTH``, days run from 1 (Monday) to 7 (Sunday)."""
        if self.check_interval == "MONTH":
            return self._names_day_of_month(day_expr)
        return is_in(f"weekday({day_expr}) + 1", self._numbers(1, 7))

    def has_slot_on(self, day_expr: str) -> str:
        """Build a predicate for days a run starts. Sunday is 0 or 7; an empty list or seven weekdays means daily."""
        num_days = len(self.check_interval_days)
        if self.check_interval == "MONTH":
            return self._names_day_of_month(day_expr) if num_days else "true"
        if self.check_interval != "WEEK":
            return "false"
        return (
            "true"
            if num_days in (0, 7)
            else is_in(
                f"dayofweek({day_expr}) - 1", [n % 7 for n in self._numbers(0, 7)]
            )
        )

    @property
    def problems(self) -> list[str]:
        """Validation error codes for settings that are ignored or prevent this schedule from ever running."""
        valid_days = {"WEEK": range(8), "MONTH": [LAST_OF_MONTH, *range(1, 32)]}.get(
            self.check_interval
        )
        checks = {
            "bad_interval": valid_days is None,
            "bad_day": valid_days is not None
            and any(day not in valid_days for day in self.check_interval_days),
            "bad_time": not 0 <= self.work_start < DAY_MICROS,
        }
        return [code for code, failed in checks.items() if failed]


def collect_enabled_schedules(table: DataFrame) -> list[Schedule]:
    return [
        Schedule(*row)
        for row in collect_settings(
            table.filter("enabled").selectExpr(*SCHEDULES.names)
        )
    ]


def _latest_day_expr(micros: str, time_of_day: str) -> str:
    """Build an expression for the latest date whose ``time_of_day`` is at or before the timestamp ``micros``."""
    return f"CAST(timestamp_micros({micros} - {time_of_day}) AS date)"


def match_schedule_windows(
    df: DataFrame, time_column: str, schedules: Iterable[Schedule]
) -> DataFrame:
    """Return each row once per schedule whose window contains it, adding ``data_id`` and ``window_day``.

    Both bounds are inclusive. A window that crosses midnight belongs to the day on which it began. The
    schedules are inlined as literals in one projection, so this is a single scan without a join.
    """
    configure_session(df.sparkSession)
    micros = f"unix_micros(CAST({identifier(time_column)} AS timestamp))"
    match_exprs = []
    for schedule in schedules:
        if schedule.work_stop is None:
            continue
        start = schedule.work_start
        stop = schedule.work_stop
        duration = stop - start + (DAY_MICROS if stop < start else 0)
        day_expr = _latest_day_expr(micros, f"({start})")
        in_window = f"pmod({micros} - ({start}), {DAY_MICROS}) <= {duration} AND {schedule.opens_window_on(day_expr)}"
        match_exprs.append(
            f"IF({in_window}, struct({schedule.data_id}L AS data_id, {day_expr} AS window_day), NULL)"
        )
    windows = f"CAST(array({', '.join(match_exprs)}) AS array<struct<data_id:bigint,window_day:date>>)"
    return (
        df.selectExpr("*", f"explode({windows}) AS _window")
        .filter("_window IS NOT NULL")
        .selectExpr("* EXCEPT (_window)", "_window.*")
    )


def count_backlog_per_slot(
    df: DataFrame, time_column: str, schedules: Iterable[Schedule], policies: Policies
) -> DataFrame:
    """Count ``backlog_rows`` per policy and ``slot``, assigning each row in the policy's schema to the next slot.

    Rows are pre-aggregated by day, so the slot lookup runs once per policy and day rather than per row.
    """
    by_id = {schedule.data_id: schedule for schedule in schedules}
    start = case_when(
        "data_id",
        {data_id: f"{schedule.work_start}L" for data_id, schedule in by_id.items()},
        "0L",
    )
    has_slot = case_when(
        "data_id",
        {data_id: schedule.has_slot_on("d") for data_id, schedule in by_id.items()},
        "false",
    )
    timestamps = df.selectExpr(
        "schemaname",
        f"unix_micros(CAST({identifier(time_column)} AS timestamp)) AS micros",
    )
    next_slot_day = f"slice(filter(sequence(earliest, earliest + {_MAX_WAIT_DAYS}), d -> {has_slot}), 1, 1)"
    return (
        explode_by_policy(
            timestamps.filter("micros IS NOT NULL"),
            {policy: "true" for policy in policies if policy.id in by_id},
        )
        .groupBy("data_id", *named(earliest=f"{_latest_day_expr('micros', start)} + 1"))
        .agg(*named(waiting="count(*)"))
        .selectExpr("*", f"explode({next_slot_day}) AS slot_day")
        .groupBy(
            "data_id",
            *named(
                slot=f"timestamp_micros(unix_date(slot_day) * {DAY_MICROS} + {start})"
            ),
        )
        .agg(*named(backlog_rows="sum(waiting)"))
    )


def get_scheduled_policy_ids(
    spark: SparkSession, schedules: Iterable[Schedule], day: date
) -> set[int]:
    """Return the ids of the policies scheduled to run at any time on ``day``."""
    id_exprs = [
        f"IF({s.has_slot_on(literal(day - timedelta(days=s.work_start // DAY_MICROS)))}, {s.data_id}L, NULL)"
        for s in schedules
    ]
    return set(spark.sql(f"SELECT array({', '.join(id_exprs)})").first()[0]) - {None}
