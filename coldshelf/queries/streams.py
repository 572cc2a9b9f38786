"""Streaming queries that replay a billing table in micro-batches, restarting the stream between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coldshelf.functions.sql_text import named
from coldshelf.plans.restore import LOADED
from coldshelf.queries.billing import (
    AS_OF,
    CALLS,
    EXPORTED_KINDS,
    LOGS,
    BillingDataset,
    money_sum,
)
from coldshelf.queries.catalog import ENTRY_COLUMNS
from coldshelf.queries.timing import LOG_THROTTLE
from coldshelf.schemas import SLICE
from coldshelf.sources.archive_reader import read_rows
from coldshelf.sources.scratch import create_scratch_folder
from coldshelf.sources.versioned import VersionedTable
from coldshelf.streaming.archiving import (
    LATE_SLICES_SCHEMA,
    archive_stream,
    watch_late_rows,
)
from coldshelf.streaming.batches import replay
from coldshelf.streaming.catalog import follow_changes
from coldshelf.streaming.restoring import serve_requests, get_served_requests_table
from coldshelf.streaming.throttle import throttle_stream
from coldshelf.streaming.verifying import VERDICTS_SCHEMA, verify_arrivals


def event_throttle_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle a stream of log lines in event-time order and return the emitted lines."""
    logs = (
        BillingDataset(spark, folder)
        .table(LOGS.name)
        .select("log_key", "logged_at", "log_id")
    )
    output_table = VersionedTable(
        spark, create_scratch_folder(spark, "throttled"), logs.schema
    )
    replay(
        logs,
        "unix_micros(logged_at)",
        partial(throttle_stream, passed=output_table, **LOG_THROTTLE),
    )
    return output_table.read()


def incremental_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archive calls in arrival order, redelivering one batch.

    Return each slice's catalog row count alongside metrics computed by reading its archive back.
    """
    billing = BillingDataset(spark, folder)
    root = billing.empty_root()
    start_query = partial(archive_stream, root=root, kind=CALLS, clock=lambda: AS_OF)
    replay(
        billing.table(CALLS.name), "unix_micros(loaded_at)", start_query, redeliver=1
    )
    entry_columns = [*SLICE, "content_rows"]
    rows = read_rows(
        root.store().named_by(root.catalog.read().select("file_name", *entry_columns)),
        CALLS,
        entry_columns,
    )
    metrics = named(
        read_rows="count(*)",
        charge_sum=money_sum("payload.charge"),
        last_at="max(payload.started_at)",
    )
    return rows.groupBy(*entry_columns).agg(*metrics)


def catalog_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the workers' change events in arrival order and return the final catalog."""
    billing = BillingDataset(spark, folder)
    root = billing.root_copy()
    replay(
        billing.table("catalog_changes"),
        "change_id",
        partial(follow_changes, root=root),
    )
    return root.catalog.read().selectExpr(*ENTRY_COLUMNS)


def restore_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process restore requests in event-time order and return each restored slice with the request that restored it."""
    billing = BillingDataset(spark, folder)
    root = billing.root_copy()
    database = billing.database_copy(EXPORTED_KINDS)
    start_query = partial(
        serve_requests, database=database, root=root, policies=billing.policies
    )
    replay(billing.table("restore_requests"), "unix_micros(requested_at)", start_query)
    restored = get_served_requests_table(root).read().filter(LOADED)
    return restored.selectExpr(
        *SLICE, "request_id", "as_of AS restored_at", "loaded_rows"
    )


def archive_verify_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Verify archive files in arrival order and return the verification result for each file."""
    billing = BillingDataset(spark, folder)
    results_table = VersionedTable(
        spark, create_scratch_folder(spark, "verdicts"), VERDICTS_SCHEMA
    )
    start_query = partial(
        verify_arrivals,
        catalog=billing.catalog,
        kinds=EXPORTED_KINDS,
        table=results_table,
    )
    replay(billing.table("archive_files"), "unix_micros(modified_at)", start_query)
    return results_table.read().drop("problem")


def late_row_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Detect late-arriving calls and return the slices that received rows after being archived."""
    billing = BillingDataset(spark, folder)
    late_slices = VersionedTable(
        spark,
        create_scratch_folder(spark, "late-slices"),
        LATE_SLICES_SCHEMA,
        by_month_of="content_date",
    )
    start_query = partial(
        watch_late_rows,
        catalog=billing.catalog,
        kind=CALLS,
        arrival="loaded_at",
        table=late_slices,
    )
    replay(billing.table(CALLS.name), "unix_micros(loaded_at)", start_query)
    return late_slices.read()
