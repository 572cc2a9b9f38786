"""Queries that apply schedules and throttling to calls and log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldshelf.joins import union_all
from coldshelf.operators.calendars import (
    count_backlog_per_slot,
    collect_enabled_schedules,
    match_schedule_windows,
)
from coldshelf.operators.throttle import throttle
from coldshelf.queries.billing import CALLS, LOGS, BillingDataset
from coldshelf.schemas import TABLE

LOG_THROTTLE = {
    "key": "log_key",
    "time": "logged_at",
    "tiebreak": "log_id",
    "period": 60,
}


def calendar_window_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calls that started within a policy's maintenance window, one row per call and matching policy."""
    billing = BillingDataset(spark, folder)
    calls = billing.table(CALLS.name).selectExpr("call_id", *TABLE, "started_at")
    matched_calls = match_schedule_windows(
        calls, "started_at", collect_enabled_schedules(billing.table("run_schedules"))
    )
    return matched_calls.selectExpr("data_id", *calls.columns, "window_day")


def next_slot_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the backlog of calls and log lines before each scheduled run of each policy."""
    billing = BillingDataset(spark, folder)
    events = union_all(
        df.selectExpr("schemaname", f"{kind.date_column} AS happened_at")
        for kind, df in billing.hot([CALLS, LOGS]).items()
    )
    return count_backlog_per_slot(
        events,
        "happened_at",
        collect_enabled_schedules(billing.table("run_schedules")),
        billing.policies,
    )


def event_throttle(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle log lines per key with a one-minute cooldown and return the emitted lines with suppressed counts."""
    return throttle(BillingDataset(spark, folder).table(LOGS.name), **LOG_THROTTLE)
