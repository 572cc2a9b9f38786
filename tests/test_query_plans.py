"""Physical plan checks that catch performance regressions small datasets would not reveal."""

import re

import pytest

from coldshelf import joins
from coldshelf.operators.aging import aggregate_due_rows
from coldshelf.operators.verification import check_entries
from coldshelf.queries import all_queries
from coldshelf.queries.billing import EXPORTED_KINDS, BillingDataset
from coldshelf.sources.archive_writer import copy_files


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_due_row_count_pushes_down_cutoffs_and_prunes_payload_columns(
    spark, tables_folder, plan_of
):
    billing = BillingDataset(spark, tables_folder)
    plan = plan_of(
        aggregate_due_rows(billing.due_rows, billing.work).drop("fingerprint")
    )
    assert all(
        f"LessThan({column}," in plan
        for column in ("started_at", "valid_until", "logged_at")
    )
    assert not re.search(r"ReadSchema: .*(note|destination|message):", plan)


def checking(billing):
    return check_entries(billing.catalog.hint("merge"), billing.store, EXPORTED_KINDS)


def copying(billing):
    entries_df = billing.catalog.selectExpr(
        "file_name", "file_name AS target_path"
    ).hint("merge")
    return copy_files(billing.store.named_by(entries_df), billing.empty_root().folder)


@pytest.mark.parametrize("work", [checking, copying])
def test_archive_bytes_are_not_shuffled_or_broadcast(
    spark, tables_folder, plan_of, work
):
    plan = plan_of(work(BillingDataset(spark, tables_folder)))
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    file_data_column = re.search(r"Scan parquet \nOutput .*(file_data#\d+)", plan)[1]
    assert "Broadcast" not in plan and any(
        "packed_at" in columns for columns in exchange_inputs
    )
    assert not any(file_data_column in columns for columns in exchange_inputs)


def test_calendar_lookup_runs_after_row_count_aggregation(
    spark, tables_folder, plan_of
):
    plan = plan_of(all_queries()["next_slot_backlog"](spark, tables_folder))
    assert plan.index("partial_count") < plan.index("sequence(")


def test_broadcast_if_small_respects_row_limit(spark, plan_of):
    left_df = spark.range(10**9)
    right_df = spark.range(10**8)
    assert "Broadcast" in plan_of(
        left_df.join(joins.broadcast_if_small(right_df, joins.BROADCAST_ROWS), "id")
    )
    assert "Broadcast" not in plan_of(
        left_df.join(joins.broadcast_if_small(right_df), "id")
    )


def test_rejects_oversized_settings_table(spark):
    with pytest.raises(ValueError, match="at most"):
        joins.collect_settings(spark.range(joins.MAX_SETTINGS_ROWS + 1))
