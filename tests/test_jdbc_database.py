"""Tests for the archive and restore lifecycle over Spark JDBC, using embedded Derby and synthetic sales data."""

import json
import uuid
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from coldshelf.cli import main
from coldshelf.jobs import jdbc_archive
from coldshelf.jobs.archive import CATALOGUED, ROWS_PURGED
from coldshelf.jobs.drills import (
    FailureInjector,
    InjectedFailure,
    run_with_injected_failures,
)
from coldshelf.jobs.jdbc_archive import (
    BATCH_DELETED,
    ROWS_PINNED,
    archive_jdbc_database,
)
from coldshelf.jobs.jdbc_restore import SLICES_PUBLISHED, restore_jdbc_database
from coldshelf.operators.policies import Policies, Policy
from coldshelf.queries.billing import CALLS, BillingDataset
from coldshelf.sources.jdbc_database import JdbcDatabase, DateRangeScan
from coldshelf.sources.store import ArchiveRoot
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.shop import NOW, january

COLUMNS = "n BIGINT, sold_at TIMESTAMP, note VARCHAR(20)"
MAY = date(2023, 5, 1)

# Due for archiving: monthly tables dated before 2024, and rows in the till tables dated before 15 January.
MONTHLY_POLICY_OPTIONS = {
    "tblname_date_fmt_sbstr": r"\d{6}",
    "tblname_date_fmt_todate": "YYYYMM",
    "restore_template": "SHOP.SHAPE",
}
RECORD_POLICY_OPTIONS = {
    "arch_data_after": 17,
    "entity": "record",
    "date_clmn": "SOLD_AT",
}
POLICIES = [
    Policy(
        1, "SHOP", "^AUDIT_", 1, "MONTH", date_clmn="SOLD_AT", **MONTHLY_POLICY_OPTIONS
    ),
    Policy(
        2,
        "SHOP",
        "^TILL",
        condition_fmt="note IS NULL OR note <> 'keep'",
        **RECORD_POLICY_OPTIONS,
    ),
    Policy(
        3,
        "SHOP",
        "^TRACE",
        keep_arch_days=-1,
        condition_fmt="CAST(sold_at AS DATE) < :cutoff",
        **RECORD_POLICY_OPTIONS,
    ),
    Policy(
        4, "SHOP", "^SPARK_ONLY", condition_fmt="note <=> NULL", **RECORD_POLICY_OPTIONS
    ),
]


def make_sale(sale_id, day, note=None):
    return (
        sale_id,
        day and datetime(day.year, day.month, day.day, 23, 59, 59, 999999),
        note,
    )


class LiveDatabaseHarness:
    def __init__(self, spark, path):
        self.url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        self.spark, self.database = spark, JdbcDatabase(spark, self.url)
        self.root = ArchiveRoot(spark, str(path / "archive"))
        self.policies = Policies(spark, POLICIES)

    def execute(self, statement):
        with self.database.connect() as connection, connection.transaction():
            connection.execute(statement)

    def create(self, name, *rows, columns=COLUMNS):
        self.execute(f"CREATE TABLE shop.{name} ({columns})")
        self.insert(name, *rows)

    def insert(self, name, *rows):
        for sale_id, *other_values in rows:
            values = ", ".join(
                "NULL" if value is None else f"'{value}'" for value in other_values
            )
            self.execute(f"INSERT INTO shop.{name} VALUES ({sale_id}, {values})")

    def names(self):
        return {name for _, name in self.database.tables(["SHOP"])}

    def rows(self, name):
        return rows_of(self.database.table("SHOP", name).read(self.spark))

    def archive(self, listener=None):
        return archive_jdbc_database(
            self.database, self.root, self.policies, NOW, purge=True, listener=listener
        )

    def restore(self, listener=None):
        return restore_jdbc_database(
            self.database, self.root, self.policies, None, NOW, listener=listener
        )


@pytest.fixture
def live(spark, tmp_path):
    return LiveDatabaseHarness(spark, tmp_path)


def test_tables_are_discovered_purged_dropped_and_restored_despite_failures(
    live, monkeypatch
):
    monkeypatch.setattr(jdbc_archive, "BATCH_SLICES", 3)
    audit_rows = [
        make_sale(1, MAY, "NULL"),
        make_sale(1, MAY, "NULL"),
        make_sale(2, MAY, ' a;"b"\n'),
        make_sale(3, MAY, ""),
    ]
    due_rows = [make_sale(4, january(1)), make_sale(5, january(14), "x")]
    retained_rows = [
        make_sale(6, january(1), "keep"),
        make_sale(7, january(15)),
        make_sale(8, None),
    ]
    live.create(
        "audit_202301",
        make_sale(9, MAY, "abc"),
        make_sale(10, None),
        columns=COLUMNS.replace("VARCHAR(20)", "CHAR(3)"),
    )
    live.create('"AUDIT_202305 b"', *audit_rows)
    live.create("audit_202306")
    live.create("audit_202401", make_sale(11, MAY))
    live.create("till", *due_rows, *retained_rows)
    live.create("trace", *due_rows, retained_rows[1])
    live.create(
        "shape", columns="sold_at TIMESTAMP, added INT, n DECIMAL(9), note VARCHAR(20)"
    )
    initial_tables = live.names()

    report = run_with_injected_failures(live.archive, [BATCH_DELETED, ROWS_PURGED])
    assert rows_of(report.skipped) == []
    assert sorted(rows_of(report.dropped, "tblname")) == [
        ("AUDIT_202305 b",),
        ("AUDIT_202306",),
    ]
    assert initial_tables - live.names() == {"AUDIT_202305 b", "AUDIT_202306"}
    assert rows_of(report.slices, "sum(archived_rows)", "sum(purged_rows)") == [(7, 9)]
    assert_same_rows(live.rows("TILL"), retained_rows)
    assert (live.rows("TRACE"), live.rows("AUDIT_202301")) == (
        [retained_rows[1]],
        [make_sale(10, None)],
    )

    restore_report = run_with_injected_failures(live.restore, [SLICES_PUBLISHED])
    assert set(rows_of(restore_report.slices, "outcome")) == {("restored",)}
    assert set(rows_of(restore_report.created, "tblname")) == {("AUDIT_202305 b",)}
    assert_same_rows(
        live.rows("AUDIT_202305 b"),
        [(sold_at, None, sale_id, note) for sale_id, sold_at, note in audit_rows],
    )
    assert_same_rows(
        live.rows("TILL") + live.rows("AUDIT_202301"),
        [*due_rows, *retained_rows, make_sale(9, MAY, "abc"), make_sale(10, None)],
    )
    assert set(rows_of(live.root.catalog.read(), "purged_at", "restored_at")) == {
        (NOW, NOW)
    }
    with live.database.connect() as connection:
        assert connection.tables("APP") == []


def test_purge_skips_modified_or_referenced_rows(live):
    for name in (
        "till_edited",
        "till_late",
        "till_pinned",
        "spark_only",
        "audit_202301",
    ):
        live.create(name, make_sale(1, MAY))
    for name, delete_rule in [
        ("till_cascading", "CASCADE"),
        ("till_restricted", "RESTRICT"),
    ]:
        live.create(name, make_sale(1, MAY), columns=f"{COLUMNS}, PRIMARY KEY (n)")
        foreign_key = f"FOREIGN KEY (n) REFERENCES shop.{name} ON DELETE {delete_rule}"
        live.create(
            f"detail_{delete_rule}",
            make_sale(1, None),
            columns=f"{COLUMNS}, {foreign_key}",
        )
    live.create("audit_202302", columns="n INT")
    live.execute("CREATE VIEW shop.audit_202303 AS SELECT * FROM shop.audit_202301")
    live.execute(
        "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '1')"
    )
    initial_tables = live.names()

    def simulate_concurrent_writes(milestone):
        if milestone == CATALOGUED:
            live.execute("UPDATE shop.till_edited SET note = 'edited'")
            live.insert("till_late", make_sale(2, MAY))
        elif milestone == ROWS_PINNED:
            with pytest.raises(Py4JJavaError, match="lock could not be obtained"):
                live.execute("UPDATE shop.till_pinned SET note = 'too late'")

    report = live.archive(simulate_concurrent_writes)
    assert dict(rows_of(report.skipped, "tblname", "reason")) == {
        "TILL_EDITED": "changed_meanwhile",
        "TILL_LATE": "changed_meanwhile",
        "TILL_CASCADING": "cascading_delete",
        "TILL_RESTRICTED": "rejected: 23503",
        "SPARK_ONLY": "rejected: 42X01",
        "AUDIT_202301": "not_dropped",
        "AUDIT_202302": "unsupported_table",
    }
    assert live.names() == initial_tables and report.dropped.isEmpty()
    assert {name for name in initial_tables if not live.rows(name)} == {
        "TILL_PINNED",
        "AUDIT_202301",
        "AUDIT_202302",
    }
    purged_df = live.root.catalog.read().filter("purged_at IS NOT NULL")
    assert sorted(rows_of(purged_df, "tblname")) == [
        ("AUDIT_202301",),
        ("TILL_PINNED",),
    ]


def test_small_tables_share_one_job_and_overlapping_ranges_do_not_duplicate_rows(live):
    rows = [make_sale(sale_id, january(2)) for sale_id in range(50)]
    for row in rows:
        live.create(f"t{row[0]}", row, make_sale(0, january(20)))
    scans = [
        DateRangeScan(*table_key, "SOLD_AT", date.min, january(15))
        for table_key in live.database.tables(["SHOP", "SH_P"])
    ]
    sc = live.spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "scan")
    [scanned_df] = live.database.scan(
        [*scans, scans[0]._replace(first=january(2))]
    ).rows.values()
    actual = rows_of(scanned_df.drop("schemaname", "tblname"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(actual, rows)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1


def test_largest_carrier_is_read_in_balanced_partitions(live, tables_folder):
    calls_df = (
        BillingDataset(live.spark, tables_folder)
        .table(CALLS.name)
        .select("call_id", "started_at", "carrier_id", "charge")
    )
    carrier_counts_df = calls_df.groupBy("carrier_id").count().dropna()
    carrier_id, row_count = carrier_counts_df.orderBy(
        carrier_counts_df["count"].desc()
    ).first()
    calls_df.filter(f"carrier_id = {carrier_id}").coalesce(1).write.jdbc(
        live.url, "calls"
    )

    database = JdbcDatabase(live.spark, live.url, task_rows=row_count // 8)
    [scanned_df] = database.scan(
        [DateRangeScan("APP", "CALLS", "started_at", date.min, date(2024, 7, 31))]
    ).rows.values()
    predicate = f"carrier_id = {carrier_id} AND started_at < DATE '2024-08-01'"
    expected_sql = (
        f"SELECT {', '.join(calls_df.columns)} FROM call_records WHERE {predicate}"
    )
    assert_matches_sql(
        scanned_df.select(*calls_df.columns), expected_sql, tables_folder
    )
    sizes = [
        size
        for _, size in rows_of(
            scanned_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    ]
    assert len(sizes) > 4 and max(sizes) <= 1.3 * min(sizes)


def test_cli_resumes_and_restores(live, tmp_path):
    live.create("till", make_sale(1, january(1)), make_sale(2, january(20)))
    with pytest.raises(InjectedFailure):
        live.archive(FailureInjector(ROWS_PINNED))
    (tmp_path / "policies.json").write_text(json.dumps(live.policies.to_json()))
    common_args = [
        f"--database={live.url}",
        f"--policies={tmp_path}/policies.json",
        f"--root={tmp_path}/archive",
    ]
    main(["resume", *common_args])
    assert live.rows("TILL") == [make_sale(2, january(20))]
    assert live.archive().slices.isEmpty()
    main(["validate", *common_args[:2]])
    main(["verify", *common_args, f"--output={tmp_path}/unsound"])
    assert live.spark.read.parquet(f"{tmp_path}/unsound").isEmpty()
    main(["restore", *common_args, "--through=2024-01-31", "--as-of=2024-02-01"])
    assert_same_rows(
        live.rows("TILL"), [make_sale(1, january(1)), make_sale(2, january(20))]
    )
