"""Tests for the cost of purging files written by an earlier purge, using synthetic sales data."""

import threading

from pyarrow import parquet
from coldshelf.session import configured, run_concurrently
from coldshelf.sources.folders import path_of
from coldshelf.sources.versioned import VersionedTable
from tests.comparing import rows_of
from tests.shop import SALES, create_df, make_sale

TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"


def test_written_files_have_timestamp_stats_for_data_skipping_regardless_of_session_conf(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(TIMESTAMP_TYPE_CONF, "INT96")
    table = VersionedTable(session, str(tmp_path / "sales"), SALES.schema, "sold_at")
    table.append(
        create_df(session, SALES.schema, [make_sale(1, 2), make_sale(2, 5)]).coalesce(
            1
        ),
        "loaded",
    )
    [file] = table.current().files
    sold_at_metadata = (
        parquet.read_metadata(path_of(file))
        .row_group(0)
        .column(SALES.schema.names.index("sold_at"))
    )
    assert (
        sold_at_metadata.statistics.min.day,
        sold_at_metadata.statistics.max.day,
    ) == (2, 5)
    assert session.conf.get(TIMESTAMP_TYPE_CONF) == "INT96"


def test_concurrent_writers_restore_session_conf(spark):
    original_conf = spark.conf.get(TIMESTAMP_TYPE_CONF)
    barrier = threading.Barrier(4, timeout=60)

    def read_overridden_conf():
        with configured(spark, {TIMESTAMP_TYPE_CONF: "TIMESTAMP_MILLIS"}):
            barrier.wait()
            return spark.conf.get(TIMESTAMP_TYPE_CONF)

    assert (
        run_concurrently(spark, [read_overridden_conf] * 4) == ["TIMESTAMP_MILLIS"] * 4
    )
    assert spark.conf.get(TIMESTAMP_TYPE_CONF) == original_conf
