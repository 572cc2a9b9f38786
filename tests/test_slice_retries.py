"""Tests that slice writes are idempotent under task retries, using synthetic sales data."""

from tests.shop import make_sale
from tests.test_slice_writer import write


def test_retried_write_overwrites_part_files(spark, tmp_path):
    sales = [make_sale(sale_id, sale_id % 3 + 1) for sale_id in range(9)]
    initial_files = write(spark, tmp_path / "out", sales)
    assert (
        len(initial_files) == 3
        and write(spark, tmp_path / "out", sales) == initial_files
    )
