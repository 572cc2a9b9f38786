"""Tests for withholding the current month's calls to simulate their arrival during a run."""

from coldshelf.queries.archiving import _extract_recent_calls
from coldshelf.queries.billing import CALLS, BillingDataset
from tests.comparing import assert_same_rows, rows_of
from tests.odd_billing import EdgeCaseBillingData


def test_only_recent_calls_are_compared_with_withheld_calls(
    spark, tmp_path, monkeypatch
):
    billing = BillingDataset(spark, EdgeCaseBillingData(1).write(tmp_path))
    source_df = billing.table(CALLS.name)
    calls_table = billing.database_copy([CALLS]).tables[CALLS]
    compared_row_counts = []
    original_except_all = type(source_df).exceptAll

    def except_all_spy(df, other_df):
        compared_row_counts.append(df.count())
        return original_except_all(df, other_df)

    monkeypatch.setattr(type(source_df), "exceptAll", except_all_spy)
    withheld_df = _extract_recent_calls(billing, calls_table, billing.work)
    assert (
        0
        < sum(compared_row_counts)
        <= source_df.filter("loaded_at >= '2024-08-01'").count()
        < source_df.count()
    )
    assert_same_rows(
        rows_of(calls_table.read().unionByName(withheld_df)), rows_of(source_df)
    )
