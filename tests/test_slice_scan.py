from collections import Counter
from datetime import datetime

import pytest

from coldshelf.queries.billing import CALLS, BillingDataset
from coldshelf.sources.jdbc import JdbcTable
from coldshelf.sources.slice_scan import scan_days
from tests.comparing import assert_same_rows, rows_of
from tests.shop import create_df, january

DAYS = [january(5), january(2), january(3), january(2), january(20)]
IN_RANGE_TIMESTAMPS = [
    datetime(2024, 1, 2),
    datetime(2024, 1, 2),
    datetime(2024, 1, 3, 23, 59, 59, 999999),
    datetime(2024, 1, 5, 7),
]
OUT_OF_RANGE_TIMESTAMPS = [
    datetime(2024, 1, 1, 23, 59, 59, 999999),
    datetime(2024, 1, 4),
    None,
]


@pytest.fixture
def rows(spark):
    return create_df(
        spark,
        "at timestamp, day date",
        [
            (ts, ts and ts.date())
            for ts in IN_RANGE_TIMESTAMPS + OUT_OF_RANGE_TIMESTAMPS
        ],
    )


def assert_scans_requested_days(spark, source):
    for column in ("at", "day"):
        assert_same_rows(
            rows_of(scan_days(spark, source, column, DAYS), "at"),
            [(ts,) for ts in IN_RANGE_TIMESTAMPS],
        )
    assert scan_days(spark, source, "at", []).isEmpty()


def test_parquet_scan_pushes_down_date_filters(spark, rows, tmp_path, capsys):
    rows.write.parquet(str(tmp_path / "rows"))
    assert_scans_requested_days(spark, str(tmp_path / "rows"))
    scan_days(spark, str(tmp_path / "rows"), "at", DAYS).explain("formatted")
    assert "PushedFilters: [Or(Or(And(GreaterThanOrEqual(at" in capsys.readouterr().out


def test_scans_named_table(spark, rows):
    rows.createOrReplaceTempView("scanned_rows")
    assert_scans_requested_days(spark, "scanned_rows")


def test_jdbc_scan_uses_one_partition_per_low_volume_day(spark, rows):
    table = JdbcTable("jdbc:derby:memory:scans;create=true", "scanned")
    rows.coalesce(1).write.jdbc(table.url, table.table)
    assert_scans_requested_days(spark, table)
    assert scan_days(spark, table, "at", DAYS).rdd.getNumPartitions() == 4


def get_partition_sizes(df):
    return sorted(Counter(rows_of(df, "spark_partition_id()")).values())


def test_peak_carrier_day_is_read_in_balanced_partitions(spark, tables_folder):
    calls_df = BillingDataset(spark, tables_folder).table(CALLS.name)
    daily_counts_df = (
        calls_df.selectExpr("carrier_id", "date(started_at) AS day")
        .dropna()
        .groupBy("carrier_id", "day")
        .count()
    )
    carrier_id, day, row_count = daily_counts_df.orderBy(
        daily_counts_df["count"].desc()
    ).first()
    calls_df = calls_df.filter(f"carrier_id = {carrier_id}")
    table = JdbcTable("jdbc:derby:memory:scans;create=true", "calls")
    calls_df.coalesce(1).write.jdbc(table.url, table.table)

    scanned_df = scan_days(
        spark, table, "started_at", [day], task_rows=row_count // 6 + 1
    )
    assert_same_rows(
        rows_of(scanned_df), rows_of(scan_days(spark, calls_df, "started_at", [day]))
    )
    sizes = get_partition_sizes(scanned_df)
    assert len(sizes) == 6 and sizes[-1] <= 1.3 * sizes[0]


@pytest.mark.parametrize("column", ["at", "day"])
def test_tied_timestamps_are_partitioned_by_id_without_losing_rows(spark, column):
    tied_rows = [
        (i**3 if i % 20 else None, datetime(2024, 1, 2, 9, 0, 0, 5)) for i in range(300)
    ]
    spread_rows = [(-i, datetime(2024, 1, 2, i // 5, i % 60)) for i in range(100)]
    table = JdbcTable("jdbc:derby:memory:scans;create=true", f"tied_{column}")

    def insert(records):
        df = create_df(spark, "n long, at timestamp", records).selectExpr(
            "*", "date(at) AS day"
        )
        df.coalesce(1).write.jdbc(table.url, table.table, "append")

    insert(tied_rows + spread_rows)
    scanned_df = scan_days(spark, table, column, [january(2)], task_rows=100)
    sizes = get_partition_sizes(scanned_df)
    assert len(sizes) == 4 and sizes[-1] <= 1.3 * sizes[0]
    late_rows = [
        (row_id, ts)
        for row_id in (-(2**63), 2**63 - 1, None)
        for ts in (tied_rows[0][1], datetime(2024, 1, 2, 23))
    ]
    insert(late_rows)
    assert_same_rows(
        rows_of(scanned_df, "n", "at"), tied_rows + spread_rows + late_rows
    )
