"""Entry points for the daily scheduled run and for backfilling missed dates."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from coldshelf.functions.sql_text import literal, named, is_in
from coldshelf.jobs.archive import run_archive
from coldshelf.jobs.by_database import Database, get_archive_job
from coldshelf.jobs.expire import run_expiry
from coldshelf.jobs.recovery import resume
from coldshelf.joins import union_all
from coldshelf.operators.calendars import Schedule, get_scheduled_policy_ids
from coldshelf.operators.catalog import IS_LIVE
from coldshelf.operators.policies import Policies
from coldshelf.operators.slices import with_totals
from coldshelf.reports.policies import setting_problems
from coldshelf.sources.hot import HotDatabase
from coldshelf.sources.store import ArchiveRoot

log = logging.getLogger(__name__)


def run_scheduled(
    database: Database,
    root: ArchiveRoot,
    policies: Policies,
    schedules: Sequence[Schedule],
    run_date: date,
    *,
    purge: bool = False,
) -> DataFrame:
    """Archive data for the policies scheduled on ``run_date``, then expire old archives for all policies.

    Returns one row per policy with ``ran``, ``archived_slices``, ``purged_rows`` and ``expired_slices``.
    Invalid policies and schedules are logged and do not block the others. Any interrupted run is resumed first.
    """
    for policy in policies:
        if problems := setting_problems(policy, policies):
            log.warning("policy %s: %s", policy.id, ", ".join(problems))
    for schedule in schedules:
        if schedule.problems:
            log.warning(
                "schedule of policy %s: %s",
                schedule.data_id,
                ", ".join(schedule.problems),
            )
    for resumed_run in resume(root, database):
        log.warning("finished the stopped run %s first", resumed_run.name)
    as_of = datetime.combine(run_date, time())
    scheduled_ids = get_scheduled_policy_ids(root.spark, schedules, run_date)
    archived = get_archive_job(database)(
        database, root, policies, as_of, purge=purge, policy_ids=scheduled_ids
    ).slices
    expired = run_expiry(root, policies, as_of).expired

    report = policies.ids().selectExpr(
        "data_id", f"{is_in('data_id', sorted(scheduled_ids))} AS ran"
    )
    archive_aggs = named(
        archived_slices="count_if(archived_rows > 0)", purged_rows="sum(purged_rows)"
    )
    report = with_totals(
        report, archived.groupBy("data_id").agg(*archive_aggs), ["data_id"]
    )
    return with_totals(
        report,
        expired.groupBy("data_id").agg(*named(expired_slices="count(*)")),
        ["data_id"],
    )


def run_backfill(
    database: HotDatabase,
    root: ArchiveRoot,
    policies: Policies,
    run_dates: Iterable[date],
) -> DataFrame:
    """Archive, purge and expire for each date in order, starting from the state persisted by the previous date.

    Returns one row per ``run_date`` with the archived, purged, dropped and expired counts, and the number of rows
    remaining in the hot database and in live archives.
    """
    metric_dfs: dict[str, list[DataFrame]] = {}
    for run_date in sorted(run_dates):
        as_of = datetime.combine(run_date, time())
        archived = run_archive(database, root, policies, as_of, purge=True)
        expired = run_expiry(root, policies, as_of).expired
        metrics = {
            "archived_slices": (archived.slices, "IF(archived_rows > 0, 1, 0)"),
            "purged_rows": (archived.slices, "purged_rows"),
            "dropped_tables": (archived.dropped, "1"),
            "expired_slices": (expired, "1"),
            "hot_rows": (
                union_all(df.select("schemaname") for df in database.rows().values()),
                "1",
            ),
            "stored_rows": (root.catalog.read().filter(IS_LIVE), "content_rows"),
        }
        for name, (df, value_expr) in metrics.items():
            total_expr = f"coalesce(sum({value_expr}), 0) AS amount"
            metric_dfs.setdefault(name, []).append(
                df.selectExpr(
                    f"{literal(run_date)} AS run_date",
                    f"'{name}' AS measure",
                    total_expr,
                )
            )
    totals = union_all(metric_df for dfs in metric_dfs.values() for metric_df in dfs)
    return totals.groupBy("run_date").pivot("measure", list(metric_dfs)).sum("amount")
