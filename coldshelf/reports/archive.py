"""Reports on archive contents, computed from the catalog and file sizes only.

Windows are partitioned by table or policy with one row per day, so partition size is bounded by the number of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from coldshelf.functions.dates import truncate_to_month
from coldshelf.functions.sql_text import literal, named
from coldshelf.operators.catalog import IS_LIVE, get_expiring_entries
from coldshelf.operators.policies import Policies
from coldshelf.schemas import SLICE, TABLE
from coldshelf.sources.store import ArchiveFileStore

_TABLE_WINDOW = "PARTITION BY schemaname, tblname"


def compute_table_statistics(catalog: DataFrame, store: ArchiveFileStore) -> DataFrame:
    """Return each table's live archive date range, row count and size, plus its first archive and last deletion times."""
    live_filter = f"FILTER (WHERE {IS_LIVE})"
    metrics = named(
        live_slices=f"count(*) {live_filter}",
        deleted_slices="count(deleted_at)",
        content_min_date=f"min(content_date) {live_filter}",
        content_max_date=f"max(content_date) {live_filter}",
        content_rows=f"coalesce(sum(content_rows) {live_filter}, 0)",
        file_size=f"coalesce(sum(size_bytes) {live_filter}, 0)",
        missing_files=f"count_if({IS_LIVE} AND size_bytes IS NULL)",
        first_archived_at="min(archived_at)",
        last_deleted_at="max(deleted_at)",
    )
    return (
        catalog.join(store.sizes(), "file_name", "left").groupBy(*TABLE).agg(*metrics)
    )


def find_archived_date_ranges(catalog: DataFrame) -> DataFrame:
    """Return each table's contiguous ranges of archived dates, with the ``gap_days`` since the previous range."""
    # Gaps and islands: date minus rank is constant across consecutive dates, so it identifies the range.
    range_id_expr = f"date_sub(content_date, dense_rank() OVER ({_TABLE_WINDOW} ORDER BY content_date)) AS run"
    gap_expr = f"datediff(first_date, lag(last_date) OVER ({_TABLE_WINDOW} ORDER BY first_date)) - 1 AS gap_days"
    metrics = named(
        first_date="min(content_date)",
        last_date="max(content_date)",
        slices="count(*)",
        content_rows="sum(content_rows)",
    )
    date_ranges = (
        catalog.filter(IS_LIVE)
        .selectExpr("*", range_id_expr)
        .groupBy(*TABLE, "run")
        .agg(*metrics)
    )
    return date_ranges.selectExpr("* EXCEPT (run)", gap_expr)


def build_growth_timeline(catalog: DataFrame, end_date: date) -> DataFrame:
    """Return daily counts of rows added, removed and stored per policy, from its first archive through ``end_date``."""
    events = catalog.selectExpr(
        "data_id",
        """stack(2, true, date(archived_at), content_rows, 0L, false, date(deleted_at), 0L, content_rows)
            AS (archives, report_date, rows_added, rows_removed)""",
    )
    daily_changes = (
        events.filter(f"report_date <= {literal(end_date)}")
        .groupBy("data_id", "report_date")
        .agg(
            *named(
                rows_added="sum(rows_added)",
                rows_removed="sum(rows_removed)",
                archives="bool_or(archives)",
            )
        )
    )
    policy_window = "OVER (PARTITION BY data_id ORDER BY report_date)"
    intervals = daily_changes.selectExpr(
        "*",
        f"sum(rows_added - rows_removed) {policy_window} AS rows_stored",
        f"bool_or(archives) {policy_window} AS begun",
        f"coalesce(lead(report_date) {policy_window} - 1, {literal(end_date)}) AS quiet_through",
    )
    return (
        intervals.filter("begun")
        .selectExpr("*", "explode(sequence(report_date, quiet_through)) AS day")
        .selectExpr(
            "data_id",
            "day AS report_date",
            "IF(day = report_date, rows_added, 0) AS rows_added",
            "IF(day = report_date, rows_removed, 0) AS rows_removed",
            "rows_stored",
        )
    )


def forecast_expiry(
    catalog: DataFrame, store: ArchiveFileStore, policies: Policies, today: date
) -> DataFrame:
    """Forecast expiring archives and the bytes they free, per policy and upcoming month."""
    expiring_entries = get_expiring_entries(catalog, policies).filter(
        f"expiry_date >= {literal(today)}"
    )
    metrics = named(
        slices="count(*)",
        source_tables="count(DISTINCT schemaname, tblname)",
        content_rows="sum(content_rows)",
        freed_bytes="coalesce(sum(size_bytes), 0)",
    )
    return (
        expiring_entries.join(store.sizes(), "file_name", "left")
        .groupBy("data_id", *named(expiry_month=truncate_to_month("expiry_date")))
        .agg(*metrics)
        .selectExpr(
            "*",
            "sum(freed_bytes) OVER (PARTITION BY data_id ORDER BY expiry_month) AS freed_bytes_total",
        )
    )


def find_volume_outliers(
    catalog: DataFrame, factor: int = 5, min_slices: int = 5
) -> DataFrame:
    """Find slices whose row count is more than ``factor`` times above or below their table's median.

    These suggest overwritten or duplicated exports.
    """
    deviation_expr = f"""CASE WHEN double(content_rows) * {factor} < median_rows THEN 'low'
        WHEN content_rows > median_rows * {factor} THEN 'high' END"""
    return (
        catalog.filter(IS_LIVE)
        .selectExpr(
            *SLICE,
            "content_rows",
            f"median(content_rows) OVER ({_TABLE_WINDOW}) AS median_rows",
            f"count(*) OVER ({_TABLE_WINDOW}) AS slices",
        )
        .filter(f"slices >= {min_slices}")
        .selectExpr("* EXCEPT (slices)", f"{deviation_expr} AS deviation")
        .filter("deviation IS NOT NULL")
    )
