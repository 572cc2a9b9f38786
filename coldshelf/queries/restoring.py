"""Restore jobs that run on working copies of the billing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldshelf.functions.sql_text import named
from coldshelf.jobs import restore
from coldshelf.jobs.archive import run_archive
from coldshelf.jobs.drills import run_with_injected_failures
from coldshelf.jobs.journal import Listener
from coldshelf.jobs.purge import repair_double_restores
from coldshelf.joins import union_all
from coldshelf.operators.slices import (
    count_rows_per_slice,
    count_rows_per_table,
    to_sliced_rows,
    with_totals,
)
from coldshelf.operators.templates import ORDERED_NAMES
from coldshelf.plans.requests import estimate_request_sizes
from coldshelf.plans.restore import LOADED, Structure
from coldshelf.queries.billing import (
    AMOUNT,
    AS_OF,
    CALLS,
    EXPORTED_KINDS,
    RESTORE_THROUGH,
    TODAY,
    BillingDataset,
    money_sum,
    record_columns,
)
from coldshelf.schemas import SLICE, TABLE
from coldshelf.sources.hot import HotDatabase
from coldshelf.sources.store import ArchiveRoot


def _get_hot_amounts(database: HotDatabase) -> DataFrame:
    """Return the slice key and amount (charge or price) of every hot row."""
    return union_all(
        to_sliced_rows(rows, kind).selectExpr(
            *SLICE, f"payload.{AMOUNT[kind]} AS amount"
        )
        for kind, rows in database.rows().items()
    )


def restore_job(spark: SparkSession, folder: str) -> DataFrame:
    """Restore all data through September 2023. Return the outcome for each selected entry."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy(EXPORTED_KINDS)
    root = billing.root_copy()
    report = restore.run_restore(
        database, root, billing.policies, RESTORE_THROUGH, AS_OF
    )
    outcomes = report.slices.select(*SLICE, "outcome", "loaded_rows")
    outcomes_with_counts = with_totals(
        outcomes, count_rows_per_slice(database.rows()), SLICE
    )
    return outcomes_with_counts.join(
        root.catalog.read().select(*SLICE, "restored_at"), SLICE
    )


def restore_job_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt the restore during and after loading, resume it, then rerun it. Return totals per hot slice."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy(EXPORTED_KINDS)
    root = billing.root_copy()

    def run_attempt(listener: Listener | None) -> restore.RestoreReport:
        reopened = HotDatabase(spark, database.folder), ArchiveRoot(spark, root.folder)
        return restore.run_restore(
            *reopened, billing.policies, RESTORE_THROUGH, AS_OF, listener=listener
        )

    run_with_injected_failures(run_attempt, [restore.TABLE_LOADED, restore.ALL_LOADED])
    run_attempt(None)
    return (
        _get_hot_amounts(database)
        .filter("content_date IS NOT NULL")
        .groupBy(*SLICE)
        .agg(*named(hot_rows="count(*)", amount_sum=money_sum("amount")))
        .join(root.catalog.read().select(*SLICE, "restored_at"), SLICE, "left")
    )


def restore_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append slices archived under row-level policies to their source tables. Return totals per table."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy(EXPORTED_KINDS)
    before = count_rows_per_table(database.rows()).withColumnRenamed(
        "hot_rows", "rows_before"
    )
    report = restore.run_restore(
        database, billing.root_copy(), billing.policies, TODAY, AS_OF, entity="record"
    )
    count_aggs = named(
        slices_loaded=f"count_if({LOADED})", slices_skipped=f"count_if(NOT {LOADED})"
    )
    after = (
        _get_hot_amounts(database)
        .groupBy(*TABLE)
        .agg(*named(rows_after="count(*)", amount_after=money_sum("amount")))
    )
    return with_totals(
        with_totals(report.slices.groupBy(*TABLE).agg(*count_aggs), before, TABLE),
        after,
        TABLE,
    )


def restore_from_template(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate dropped tables from their template and load their archives. Return totals per table."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy(EXPORTED_KINDS)
    report = restore.run_restore(
        database, billing.root_copy(), billing.policies, TODAY, AS_OF, entity="table"
    )
    count_aggs = {
        "slices_loaded": f"count_if({LOADED})",
        "slices_refused": "count_if(outcome = 'no_template')",
        "slices_skipped": "count_if(outcome NOT IN ('restored', 'no_template'))",
        "rows_loaded": "sum(loaded_rows)",
    }
    created_tables = report.created.groupBy(*TABLE).agg(
        *named(column_list=f"array_join({ORDERED_NAMES}, ',')")
    )
    tables = (
        report.slices.groupBy(*TABLE)
        .agg(*named(**count_aggs))
        .join(created_tables, TABLE, "left")
    )
    return tables.selectExpr(
        *TABLE, "column_list IS NOT NULL AS created", "column_list", *count_aggs
    )


def disputed_invoice_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Restore only the call tables of disputed invoices. Return each invoice's amount and total call charges."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy([CALLS])
    disputed_invoices = billing.table("carrier_invoices").filter(
        "invoice_state = 'disputed'"
    )
    table_prefix = "concat(direction, '_', carrier_id, '_', invoice_id)"
    tables = disputed_invoices.selectExpr(
        "invoice_id",
        "concat('bill_', direction) AS schemaname",
        f"explode(array(concat({table_prefix}, '_calls'), concat({table_prefix}, '_redo'))) AS tblname",
    )
    report = restore.run_restore(
        database, billing.root_copy(), billing.policies, None, AS_OF, tables=tables
    )
    outcome_aggs = named(
        slices_restored=f"count_if({LOADED})",
        slices_failed="count_if(outcome NOT IN ('restored', 'present', 'already_hot'))",
    )
    call_totals = (
        _get_hot_amounts(database)
        .groupBy(*TABLE)
        .agg(*named(calls="count(*)", charges="sum(amount)"))
    )
    call_aggs = named(hot_rows="sum(calls)", charge_sum=money_sum("charges"))
    invoices = disputed_invoices.select("invoice_id", "amount")
    for facts, aggs in ((report.slices, outcome_aggs), (call_totals, call_aggs)):
        invoices = with_totals(
            invoices,
            facts.join(tables, TABLE).groupBy("invoice_id").agg(*aggs),
            ["invoice_id"],
        )
    return invoices


def archive_restore_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive, purge and restore the calls. Return the hot table with restored rows flagged ``was_archived``."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy([CALLS])
    root = billing.empty_root()
    calls = database.tables[CALLS]
    policy_ids = [policy.id for policy in billing.policies if policy.keeps_archive]
    run_archive(
        database, root, billing.policies, AS_OF, purge=True, policy_ids=policy_ids
    )
    post_purge_version = calls.current()
    restore.run_restore(
        database, root, billing.policies, None, AS_OF, structure=Structure.STORED
    )
    retained_rows = calls.read(post_purge_version.files).selectExpr(
        *record_columns(CALLS), "false AS was_archived"
    )
    return retained_rows.union(
        calls.read_added(since=post_purge_version).selectExpr(
            *record_columns(CALLS), "true"
        )
    )


def double_restore_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate copies of slices that were restored more than once. Return row counts per repaired slice."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy(EXPORTED_KINDS)
    repaired = repair_double_restores(database, billing.root_copy())
    counts_after = count_rows_per_slice(database.rows()).withColumnRenamed(
        "hot_rows", "rows_after"
    )
    return with_totals(
        repaired.select(*SLICE, "copies", "rows_before", "rows_removed"),
        counts_after,
        SLICE,
    )


def restore_request_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of slices, rows, bytes and new tables for each pending restore request."""
    billing = BillingDataset(spark, folder)
    requests = billing.table("restore_requests")
    return estimate_request_sizes(
        requests, billing.catalog, billing.store, billing.listing, billing.policies
    )
