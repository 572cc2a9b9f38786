"""Tests for restoring into an embedded Derby database, using synthetic sales data."""

import uuid

import pytest
from coldshelf.sources.jdbc import JdbcTable
from coldshelf.sources.jdbc_loading import ROW_NUMBER, SLICE_NUMBER, StagedLoad
from tests.comparing import rows_of


@pytest.fixture
def till(spark):
    table = JdbcTable(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", "till")
    columns = '"sale_id" BIGINT CHECK ("sale_id" >= 0), "sold_at" TIMESTAMP, "paid_on" DATE, "note" VARCHAR(20)'
    with table.connect(spark) as connection, connection.transaction():
        connection.execute(f"CREATE TABLE till ({columns})")
        connection.execute(
            "INSERT INTO till VALUES (4, '2024-01-04 12:00:00.00025', NULL, NULL)"
        )
    return table


def test_slice_with_row_count_mismatch_is_not_loaded(spark, till):
    load = StagedLoad(spark, till, ["sale_id"], "trial")
    df = spark.range(10, 19).selectExpr(
        "id AS sale_id", f"id % 3 AS {SLICE_NUMBER}", f"id AS {ROW_NUMBER}"
    )
    load.stage(df)
    load.stage(df.filter("sale_id = 10"))
    assert load.publish([(0, 3), (1, 4), (2, 2)]) == {
        1: "count_mismatch",
        2: "count_mismatch",
    }
    assert sorted(rows_of(till.read(spark), "sale_id")) == [(4,), (12,), (15,), (18,)]
