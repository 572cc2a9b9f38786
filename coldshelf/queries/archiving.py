"""Archive and expiry jobs that run on working copies of the billing tables."""

from __future__ import annotations

import threading
from dataclasses import replace
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from coldshelf.functions.dates import truncate_to_month
from coldshelf.functions.sql_text import first_by_priority, literal, named
from coldshelf.jobs import archive, expire
from coldshelf.jobs.clustering import compute_purge_costs, recluster
from coldshelf.jobs.drills import run_with_injected_failures
from coldshelf.jobs.erasure import erase_values
from coldshelf.jobs.journal import Listener
from coldshelf.jobs.linked import (
    LINKED_DAY,
    LinkedTables,
    archive_linked,
    restore_linked,
)
from coldshelf.jobs.purge import purge_verified
from coldshelf.jobs.restore import run_restore
from coldshelf.jobs.scheduled import run_backfill, run_scheduled
from coldshelf.jobs.storage import compact_archives
from coldshelf.joins import broadcast_if_small, union_all
from coldshelf.operators.calendars import collect_enabled_schedules
from coldshelf.operators.catalog import IS_LIVE
from coldshelf.operators.selection import normalize_listing
from coldshelf.operators.slices import (
    count_rows_per_slice,
    count_rows_per_table,
    with_totals,
)
from coldshelf.operators.verification import check_entries
from coldshelf.plans.restore import Structure
from coldshelf.queries.billing import (
    AS_OF,
    CALLS,
    HALF_YEAR,
    KINDS,
    RATES,
    TODAY,
    BillingDataset,
    money_sum,
    record_columns,
)
from coldshelf.reports.storage import reclaimable
from coldshelf.schemas import SLICE, TABLE
from coldshelf.sources.archive_reader import read_rows
from coldshelf.sources.clustering import FILE_ROWS
from coldshelf.sources.hot import HotDatabase
from coldshelf.sources.scratch import create_scratch_folder, stage, store_at
from coldshelf.sources.store import ArchiveRoot
from coldshelf.sources.versioned import VersionedTable

MONTH_ENDS = [date(2024, 6, 30), date(2024, 7, 31), date(2024, 8, 31)]
MID_JANUARY = date(2024, 1, 15)
ORDERS_AS_OF = datetime(1998, 8, 31)
ORDERS_WANTED_THROUGH = date(1996, 6, 15)


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export, verify, catalog and purge under all policies. Return the outcome for each due slice."""
    billing = BillingDataset(spark, folder)
    report = archive.run_archive(
        billing.database_copy(),
        billing.root_copy(),
        billing.policies,
        AS_OF,
        purge=True,
    )
    return report.slices.select(
        *SLICE, "data_id", "action", "due_rows", "archived_rows", "purged_rows"
    )


def archive_job_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and resume the archive job after each stage. Return the final catalog with hot row counts."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy()
    root = billing.root_copy()

    def run_attempt(listener: Listener | None) -> archive.ArchiveReport:
        reopened = HotDatabase(
            spark, database.folder, billing.business_tables
        ), ArchiveRoot(spark, root.folder)
        return archive.run_archive(
            *reopened, billing.policies, AS_OF, purge=True, listener=listener
        )

    run_with_injected_failures(
        run_attempt, [archive.FILES_WRITTEN, archive.CATALOGUED, archive.ROWS_PURGED]
    )
    timestamp_columns = ["archived_at", "restored_at", "deleted_at", "purged_at"]
    entries = root.catalog.read().select(
        *SLICE, "data_id", "content_rows", *timestamp_columns
    )
    return with_totals(entries, count_rows_per_slice(database.rows()), SLICE)


def archive_copy_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export and catalog the due slices without purging. Return archived and hot row counts per written slice."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy()
    root = billing.root_copy()
    written_slices = archive.run_archive(
        database, root, billing.policies, AS_OF
    ).slices.filter("archived_rows > 0")
    entries = written_slices.join(root.catalog.read(), SLICE).selectExpr(
        *SLICE,
        "content_rows",
        "archived_rows AS read_rows",
        "archived_at",
        "purged_at IS NOT NULL AS purged",
    )
    return with_totals(entries, count_rows_per_slice(database.rows()), SLICE)


def archive_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the row-level policies to the rate tables. Return the rate records remaining in hot storage."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy([RATES])
    archive.run_archive(
        database,
        billing.root_copy(),
        billing.policies,
        AS_OF,
        purge=True,
        entity="record",
    )
    return database.tables[RATES].read().select(*record_columns(RATES))


def retire_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Archive tables under table-level policies and drop those left empty. Return the outcome for each table."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy()
    report = archive.run_archive(
        database,
        billing.root_copy(),
        billing.policies,
        AS_OF,
        purge=True,
        entity="table",
    )
    return report.tables(database.rows()).selectExpr(
        *TABLE,
        "data_id",
        "archived_rows",
        "purged_rows AS removed_rows",
        "remaining_rows",
        "dropped",
    )


def purge_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the policies that purge without archiving. Return purged and remaining row counts per table."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy()
    policy_ids = [policy.id for policy in billing.policies if not policy.keeps_archive]
    report = archive.run_archive(
        database,
        billing.empty_root(),
        billing.policies,
        AS_OF,
        purge=True,
        policy_ids=policy_ids,
    )
    return report.tables(database.rows()).select(
        *TABLE,
        "data_id",
        "entity",
        "purged_slices",
        "purged_rows",
        "remaining_rows",
        "dropped",
    )


def late_row_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving calls into their day's existing archive. Return the rows of the merged archives."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy([CALLS])
    root = billing.root_copy()
    report = archive.run_archive(
        database, root, billing.policies, AS_OF, purge=True, only_actions=["merge"]
    )
    merged_entries = root.catalog.read().join(
        report.slices.filter("archived_rows > 0"), SLICE, "left_semi"
    )
    rows = read_rows(
        root.store().named_by(merged_entries.select("file_name", *TABLE)), CALLS, TABLE
    )
    return rows.select(*record_columns(CALLS, "payload."))


def purge_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Purge call slices that were archived copy-only and still match their archive. Return totals per table."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy([CALLS])
    purged_slices = purge_verified(database, billing.root_copy(), AS_OF).filter(
        "rows_removed > 0"
    )
    removed_totals = purged_slices.groupBy(*TABLE).agg(
        *named(slices_removed="count(*)", rows_removed="sum(rows_removed)")
    )
    calls = database.tables[CALLS].read()
    remaining_totals = calls.groupBy(*TABLE).agg(
        *named(rows_left="count(*)", charge_left=money_sum("charge"))
    )
    return removed_totals.join(remaining_totals, TABLE, "full").fillna(0)


def hot_file_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the calls into 50 or more files. Return how many rows each day's purge rewrites, before and after."""
    billing = BillingDataset(spark, folder)
    rows_per_file = min(billing.table(CALLS.name).count() // 50 + 1, FILE_ROWS)
    database = HotDatabase.create(
        spark,
        create_scratch_folder(spark, "database"),
        [CALLS],
        file_rows=rows_per_file,
    )
    database.tables[CALLS].link(billing.location(CALLS.name), "given")
    join_keys = ["schemaname", "content_date"]
    before = compute_purge_costs(database).selectExpr(
        *join_keys, "rewritten_rows AS rewritten_before"
    )
    recluster(database)
    after = compute_purge_costs(database).selectExpr(
        *join_keys, "own_rows AS hot_rows", "rewritten_rows AS rewritten_after"
    )
    return before.join(after, join_keys).select(
        *join_keys, "hot_rows", "rewritten_before", "rewritten_after"
    )


def scheduled_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job: archive under today's scheduled policies, then run expiry. Return totals per policy."""
    billing = BillingDataset(spark, folder)
    schedules = collect_enabled_schedules(billing.table("run_schedules"))
    return run_scheduled(
        billing.database_copy(),
        billing.root_copy(),
        billing.policies,
        schedules,
        TODAY,
        purge=True,
    )


def successive_archive_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an empty archive by running archive and expiry at three month ends. Return totals per run."""
    billing = BillingDataset(spark, folder)
    return run_backfill(
        billing.database_copy(), billing.empty_root(), billing.policies, MONTH_ENDS
    )


def archive_in_place_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and restore month-partitioned Spark tables in place. Return row counts per partition at each step."""
    billing = BillingDataset(spark, folder)
    root = billing.empty_root()

    def count_rows_per_file(count_column: str) -> DataFrame:
        file_hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
        rows = union_all(
            spark.table(name).selectExpr(
                f"'{kind.name}' AS hot_table", "partition_month", file_hash_expr
            )
            for kind, name in table_names.items()
        )
        return stage(
            rows.groupBy(*rows.columns).agg(*named(**{count_column: "count(*)"})),
            "tally",
        )

    with billing.monthly_tables() as (database, table_names):
        step_counts = [count_rows_per_file("rows_before")]
        archive.run_archive(database, root, billing.policies, AS_OF, purge=True)
        step_counts.append(count_rows_per_file("rows_after_archive"))
        run_restore(
            database,
            root,
            billing.policies,
            MID_JANUARY,
            AS_OF,
            structure=Structure.STORED,
        )
        step_counts.append(count_rows_per_file("rows_after_restore"))
    count_aggs = named(
        **{
            count_column: f"sum({count_column})"
            for *_, count_column in (df.columns for df in step_counts)
        }
    )
    all_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), step_counts
    ).fillna(0)
    file_counts = all_counts.groupBy("hot_table", "partition_month", "file").agg(
        *count_aggs
    )
    untouched_agg = named(
        untouched="bool_and(rows_before = rows_after_archive AND rows_before = rows_after_restore)"
    )
    return file_counts.groupBy("hot_table", "partition_month").agg(
        *count_aggs, *untouched_agg
    )


def concurrent_policy_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run one job per policy concurrently while appending this month's calls. Return final totals per policy."""
    billing = BillingDataset(spark, folder)
    database = billing.database_copy()
    root = billing.root_copy()
    work = stage(billing.work, "work")
    calls = database.tables[CALLS]
    incoming_calls = _extract_recent_calls(billing, calls, work)
    active_policies = work.select("data_id").distinct()
    once_lock = threading.Lock()

    def append_calls_once(_milestone: str) -> None:
        if once_lock.acquire(blocking=False):
            calls.append(incoming_calls, "arrived")

    policy_ids = [policy_id for (policy_id,) in active_policies.collect()]
    reports = archive.archive_concurrently(
        database,
        root,
        billing.policies,
        AS_OF,
        policy_ids,
        purge=True,
        listener=append_calls_once,
    )
    calls.append(incoming_calls, "arrived")

    archived_slices = [
        report.slices.filter("archived_rows > 0").select(*SLICE)
        for report in reports.values()
    ]
    entries = root.catalog.read().join(
        union_all([billing.catalog.select(*SLICE).limit(0), *archived_slices]),
        SLICE,
        "left_semi",
    )
    archived_totals = entries.groupBy(*TABLE).agg(
        *named(slices="count(*)", rows="sum(content_rows)")
    )
    listed_tables = (
        normalize_listing(database.listing.read())
        .distinct()
        .selectExpr("*", "1 AS listed")
    )
    tables = reduce(
        partial(with_totals, keys=TABLE),
        [work, archived_totals, count_rows_per_table(database.rows()), listed_tables],
    )
    aggs = named(
        archived_slices="sum(slices)",
        archived_rows="sum(rows)",
        hot_rows="sum(hot_rows)",
    )
    return tables.groupBy("data_id").agg(
        *aggs, *named(dropped_tables="sum(1 - listed)")
    )


def _extract_recent_calls(
    billing: BillingDataset, calls: VersionedTable, work: DataFrame
) -> DataFrame:
    """Remove and return calls loaded this month that are not yet due, from tables under row-level policies."""
    due_calls = next(table for table in billing.due_rows if table.kind == CALLS)
    is_recent = f"loaded_at >= {literal(TODAY.replace(day=1))}"
    recent_calls = due_calls.rows.filter(is_recent).join(
        work.filter("entity = 'record'"), TABLE, "left_semi"
    )
    extracted_calls = stage(
        replace(due_calls, rows=recent_calls).without(billing.due), "withheld"
    )
    affected_tables = broadcast_if_small(
        extracted_calls.selectExpr(*TABLE, "true AS loses").distinct()
    )

    def remove_extracted_calls(rows: DataFrame) -> DataFrame:
        flagged = rows.join(affected_tables, TABLE, "left").selectExpr(
            "*", f"(loses AND {is_recent}) IS TRUE AS concerned"
        )
        candidates, unaffected = (
            flagged.filter(predicate).select(*rows.columns)
            for predicate in ("concerned", "NOT concerned")
        )
        return unaffected.union(
            stage(candidates.exceptAll(extracted_calls.select(*rows.columns)), "recent")
        )

    calls.update(remove_extracted_calls, "withheld")
    return extracted_calls


def reclaimable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run archive, compaction and expiry, then write the list of reclaimable files.

    Return the reclaimable files referenced by the input catalog, with the step that freed each one.
    """
    billing = BillingDataset(spark, folder)
    database = billing.database_copy()
    root = billing.root_copy()
    catalog_by_step = {"earlier": root.catalog.read()}
    archive.run_archive(database, root, billing.policies, AS_OF, purge=True)
    catalog_by_step["archive"] = root.catalog.read()
    compact_archives(root, KINDS)
    catalog_by_step["compaction"] = root.catalog.read()
    expire.mark_expired(root, billing.policies, AS_OF)
    catalog_by_step["expiry"] = root.catalog.read()

    reclaimable_archives = store_at(
        reclaimable(root, database), root.folder / "reclaimable"
    ).filter("role = 'archive'")
    file_references = billing.catalog.groupBy("file_name").agg(
        *named(entry_id="min(id)")
    )
    input_files = reclaimable_archives.selectExpr(
        "file_path AS file_name", "size_bytes"
    ).join(file_references, "file_name")
    unreferenced = union_all(
        input_files.join(catalog.filter(IS_LIVE), "file_name", "left_anti").selectExpr(
            "*", f"'{step}' AS after"
        )
        for step, catalog in catalog_by_step.items()
    )
    freed_files = unreferenced.groupBy(*input_files.columns).agg(
        *named(freed_by=first_by_priority("after", list(catalog_by_step)))
    )
    return freed_files.selectExpr(
        "file_name AS file_path", "size_bytes", "freed_by", "entry_id"
    )


def linked_tables_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive orders older than six months with their line items, then restore the oldest.

    Return archived and hot row counts per order month.
    """
    billing = BillingDataset(spark, folder)
    root, tables = billing.empty_root(), {}
    for name in ("orders", "lineitem"):
        tables[name] = VersionedTable(
            spark, create_scratch_folder(spark, name), billing.table(name).schema
        )
        tables[name].link(billing.location(name), "given")
    foreign_keys = {"lineitem": {"l_orderkey": "o_orderkey"}}
    linked = LinkedTables(
        "sales", tables, "orders", "o_orderdate", foreign_keys, HALF_YEAR
    )
    archive_linked(linked, root, ORDERS_AS_OF, purge=True)
    restore_linked(linked, root, ORDERS_WANTED_THROUGH, ORDERS_AS_OF)

    checked_entries = check_entries(root.catalog.read(), root.store(), linked.kinds)
    hot_rows = union_all(
        rows.selectExpr("tblname", LINKED_DAY, "0", "1")
        for rows in linked.rows().values()
    )
    row_counts = checked_entries.selectExpr(
        "tblname", "content_date", "read_rows AS archived", "0 AS hot"
    ).union(hot_rows)
    aggs = {
        f"{tier}_{label}": f"sum(IF(tblname = '{name}', {tier}, 0))"
        for tier in ("archived", "hot")
        for label, name in zip(("orders", "lines"), tables)
    }
    return row_counts.groupBy(
        *named(order_month=truncate_to_month("content_date"))
    ).agg(*named(**aggs))


def number_erasure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Erase all calls from or to phone numbers that received a refund.

    Return removed and remaining row counts per table, for both hot and archived data.
    """
    billing = BillingDataset(spark, folder)
    database = billing.database_copy([CALLS, RATES])
    root = billing.root_copy()
    refunded_numbers = billing.table(CALLS.name).filter("charge < 0").select("caller")
    report = erase_values(database, root, CALLS, ["caller", "callee"], refunded_numbers)

    scanned_entries = root.catalog.read().join(
        report.entries.select("id", "matches"), "id"
    )
    aggs = named(
        slices_rewritten="count_if(matches > 0)", archived_removed="sum(matches)"
    )
    checked_entries = check_entries(scanned_entries, root.store(), [CALLS])
    archived_totals = checked_entries.groupBy(*TABLE).agg(
        *aggs, *named(archived_left="sum(read_rows)")
    )
    hot_remaining = (
        database.tables[CALLS].read().groupBy(*TABLE).agg(*named(hot_left="count(*)"))
    )
    hot_removed = report.hot.withColumnRenamed("removed_rows", "hot_removed")
    return (
        hot_removed.join(hot_remaining, TABLE, "full")
        .join(archived_totals, TABLE, "full")
        .fillna(0)
    )


def expire_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expire archives past their retention period. Return each entry's final state and whether its file exists."""
    billing = BillingDataset(spark, folder)
    root = billing.root_copy()
    expired = expire.run_expiry(root, billing.policies, AS_OF).expired
    return (
        root.catalog.read()
        .join(expired.selectExpr("id", "true AS expired_now"), "id", "left")
        .join(
            root.store().sizes().selectExpr("file_name", "true AS file_present"),
            "file_name",
            "left",
        )
        .select("id", *SLICE, "data_id", "expired_now", "deleted_at", "file_present")
        .fillna(False)
    )


def expire_job_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and resume the expiry job before and during file deletion. Return the remaining files."""
    billing = BillingDataset(spark, folder)
    root = billing.root_copy()

    def run_attempt(listener: Listener | None) -> expire.ExpiryReport:
        reopened = ArchiveRoot(spark, root.folder)
        return expire.run_expiry(
            reopened, billing.policies, AS_OF, leftovers_first=True, listener=listener
        )

    run_with_injected_failures(
        run_attempt, [expire.TOMBSTONED, expire.LEFTOVERS_REMOVED]
    )
    live_files = (
        root.catalog.read()
        .filter(IS_LIVE)
        .selectExpr("file_name", "true AS live")
        .distinct()
    )
    return (
        root.store()
        .files.join(live_files, "file_name", "left")
        .select("file_path", "size_bytes", "live")
        .fillna(False)
    )
