"""Queries that write, read, convert and move archive files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coldshelf.functions.dates import truncate_to_month
from coldshelf.functions.digests import row_digest
from coldshelf.functions.sql_text import named
from coldshelf.jobs.append import NO_POLICY, append_slices, archive_table, read_table
from coldshelf.jobs.convert import import_dated_tree, upgrade_old_archives
from coldshelf.jobs.journal import open_run
from coldshelf.jobs.salvage import salvage_archives
from coldshelf.jobs.storage import compact_archives, move_archives, split_archives
from coldshelf.joins import union_all
from coldshelf.operators.aging import filter_aged_rows
from coldshelf.operators.catalog import IS_LIVE
from coldshelf.operators.slices import to_sliced_rows, with_totals
from coldshelf.operators.verification import read_entries
from coldshelf.queries.billing import (
    AMOUNT,
    AS_OF,
    CALLS,
    EXPORTED_KINDS,
    HALF_YEAR,
    LOGS,
    RATES,
    TODAY,
    BillingDataset,
    money_sum,
    record_columns,
)
from coldshelf.schemas import SLICE, TABLE, RowKind
from coldshelf.sources.archive_reader import check_files, read_rows
from coldshelf.sources.dated_layout import filter_dated_files, write_tree
from coldshelf.sources.scratch import create_scratch_folder
from coldshelf.sources.store import ArchiveRoot

EVENTS_AS_OF = datetime(2024, 2, 1)
EVENTS_AGE = (17, "DAY")


def _get_half_year_old_rows(billing: BillingDataset, kind: RowKind) -> DataFrame:
    return to_sliced_rows(
        filter_aged_rows(billing.table(kind.name), kind.date_column, *HALF_YEAR, TODAY),
        kind,
    )


def archive_and_verify_events(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the aged rows of a plain event table and reconcile each day's archive with the source on all columns."""
    billing = BillingDataset(spark, folder)
    root = billing.empty_root()
    aged_events = filter_aged_rows(
        billing.table("events"), "ts", *EVENTS_AGE, EVENTS_AS_OF.date()
    )
    archive_table(root, aged_events, "logs", "events", "ts", EVENTS_AS_OF)
    kind = RowKind("events", "event_id", "ts", aged_events.schema)
    combined_events = aged_events.selectExpr(
        "struct(*) AS event", "1 AS source", "0 AS archived"
    ).union(
        read_table(root, "logs", "events", if_none=aged_events.schema).selectExpr(
            "struct(*)", "0", "1"
        )
    )
    digests = named(
        digest=row_digest("event", kind),
        second_digest=row_digest("event", kind, seed=1),
    )
    daily_checks = (
        combined_events.groupBy(*named(ts="CAST(event.ts AS timestamp_ntz)"), *digests)
        .agg(*named(source="sum(source)", archived="sum(archived)"))
        .groupBy(*named(content_date="CAST(ts AS date)"))
        .agg(
            *named(
                read_rows="sum(archived)",
                first_ts="min(IF(archived > 0, ts, NULL))",
                last_ts="max(IF(archived > 0, ts, NULL))",
                ok="bool_and(source = archived)",
            )
        )
    )
    return (
        root.catalog.read()
        .selectExpr("content_date", "content_rows AS declared_rows")
        .join(daily_checks, "content_date")
    )


def archive_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write calls older than six months as gzip CSV slices. Read them back and return statistics per slice."""
    billing = BillingDataset(spark, folder)
    root = billing.empty_root()
    with open_run(root, "append", {"kind": CALLS.name, "as_of": AS_OF}) as run:
        append_slices(
            run,
            _get_half_year_old_rows(billing, CALLS),
            CALLS,
            AS_OF,
            NO_POLICY,
            run.tag("appended"),
        )
    written_files = root.store().named_by(
        root.catalog.read().select("file_name", *SLICE)
    )
    aggs = named(
        content_rows="count(*)",
        first_at="min(payload.started_at)",
        last_at="max(payload.started_at)",
        charge_sum=money_sum("payload.charge"),
        null_notes="count_if(payload.note IS NULL)",
        note_bytes="coalesce(sum(octet_length(payload.note)), 0)",
    )
    return read_rows(written_files, CALLS, SLICE).groupBy(*SLICE).agg(*aggs)


def archive_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read all live, valid rate archives as typed rows."""
    billing = BillingDataset(spark, folder)
    rows = read_entries(
        billing.catalog.filter(IS_LIVE), billing.store, RATES, [CALLS]
    ).rows
    return rows.select(*record_columns(RATES, "payload."), "content_date")


def dated_archive_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the readable call files from the dated layout into a typed table and return it."""
    imported = import_dated_tree(
        BillingDataset(spark, folder).store,
        CALLS,
        [RATES],
        create_scratch_folder(spark, "import"),
    )
    return imported.rows.select(*record_columns(CALLS), "content_date")


def dated_archive_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export rates that expired over six months ago in the dated layout. Return read-back statistics per file."""
    files = write_tree(
        _get_half_year_old_rows(BillingDataset(spark, folder), RATES),
        RATES,
        create_scratch_folder(spark, "export"),
    )
    return check_files(files, [RATES], ["file_path"]).selectExpr(
        "file_path", "read_rows AS content_rows", "text_bytes"
    )


def archive_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the store's files that follow the dated layout, with the slice key parsed from each path."""
    return filter_dated_files(BillingDataset(spark, folder).store).files.select(
        "file_path", *SLICE, "size_bytes", "modified_at"
    )


def common_column_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate call archives written with an older template to the current schema. Return the upgraded rows."""
    billing = BillingDataset(spark, folder)
    target = create_scratch_folder(spark, "upgrade")
    upgraded = upgrade_old_archives(
        billing.catalog, billing.store, billing.columns, billing.policies, CALLS, target
    )
    return upgraded.rows.select(*record_columns(CALLS, "payload."))


def nested_values_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive logs with array, struct and binary columns. Read them back and return the flattened values."""
    billing = BillingDataset(spark, folder)
    root = billing.empty_root()
    logs = billing.table(LOGS.name)
    archive_table(root, logs, "oplog", LOGS.name, LOGS.date_column, AS_OF)
    return read_table(root, "oplog", LOGS.name, if_none=logs.schema).selectExpr(
        "log_id",
        "logged_at",
        "message",
        "array_size(log_tags) AS tag_count",
        "array_join(log_tags, '|', '<null>') AS tags_text",
        "detail IS NOT NULL AS has_detail",
        "detail.*",
        "hex(frame) AS frame_hex",
    )


def archive_storage_move(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the live archives to a new root. Return each live entry with the size and SHA-256 of its copy."""
    billing = BillingDataset(spark, folder)
    moved_entries = move_archives(billing.root_copy(), billing.empty_root())
    return moved_entries.select(
        "id", "file_name", "copied", "copied_bytes", "copy_sha256"
    )


def _read_archive_totals(
    root: ArchiveRoot, entries: DataFrame, by: list[str]
) -> DataFrame:
    """Read the entries' archives and return the row count and total amount, grouped by the ``by`` columns."""

    def read_amounts(kind: RowKind) -> DataFrame:
        files = root.store().named_by(
            entries.filter(entries["kind"] == kind.name).select("file_name", *by)
        )
        return read_rows(files, kind, by).selectExpr(
            *by, f"payload.{AMOUNT[kind]} AS amount"
        )

    aggs = named(content_rows="count(*)", amount_sum=money_sum("amount"))
    return union_all(map(read_amounts, EXPORTED_KINDS)).groupBy(*by).agg(*aggs)


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact daily archives by table and month. Return each group's slice count, date range and read-back totals."""
    root = BillingDataset(spark, folder).root_copy()
    group_keys = [*TABLE, "content_month"]
    compacted = compact_archives(root, EXPORTED_KINDS).selectExpr(
        "*", f"{truncate_to_month('content_date')} AS content_month"
    )
    aggs = named(
        slices="count(*)", first_date="min(content_date)", last_date="max(content_date)"
    )
    return with_totals(
        compacted.groupBy(*group_keys).agg(*aggs),
        _read_archive_totals(root, compacted, group_keys),
        group_keys,
    )


def oversized_archive_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split archives larger than twice the mean file size. Return the part count and read-back totals for each."""
    root = BillingDataset(spark, folder).root_copy()
    (mean_bytes,) = (
        root.store()
        .files.selectExpr("nvl(sum(size_bytes), 0) DIV greatest(count(*), 1)")
        .first()
    )
    split_entries = split_archives(
        root, EXPORTED_KINDS, part_bytes=max(2 * mean_bytes, 1)
    )
    part_counts = (
        root.store()
        .named_by(split_entries.select("file_name", *SLICE))
        .files.groupBy(*SLICE)
        .agg(*named(parts="count(*)"))
    )
    return with_totals(
        part_counts, _read_archive_totals(root, split_entries, SLICE), SLICE
    )


def archive_salvage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recover intact records from corrupt archives. Return salvaged and missing row counts per entry."""
    billing = BillingDataset(spark, folder)
    result = salvage_archives(
        billing.catalog,
        billing.store,
        EXPORTED_KINDS,
        create_scratch_folder(spark, "salvage"),
    )
    salvaged = union_all(
        rows.selectExpr("id", f"payload.{AMOUNT[kind]} AS amount")
        for kind, rows in result.rows.items()
    )
    totals = salvaged.groupBy("id").agg(
        *named(salvaged_rows="count(*)", amount_sum=money_sum("amount"))
    )
    missing_rows_expr = "greatest(content_rows - salvaged_rows, 0) AS missing_rows"
    damaged_entries = with_totals(result.damaged, totals, ["id"])
    return damaged_entries.selectExpr(
        "id", *SLICE, "gzip_ok", "salvaged_rows", missing_rows_expr, "amount_sum"
    )
