"""Tests for a SQLite schema sharded across multiple files. The sales data is synthetic."""

import zlib

import pyarrow as pa

from coldshelf.database import statements
from tests.comparing import rows_of
from tests.test_database import COLUMNS


def test_rows_from_different_tables_are_not_grouped_into_one_item():
    batch = pa.record_batch(
        {"tblname": list("aaaabb"), "texts": [None, None, ["1"], ["2"], ["3"], None]}
    )
    items = [
        (item["tblname"], item["texts"] and item["texts"].to_pylist())
        for item in statements.items_of(batch)
    ]
    assert items == [
        ("a", None),
        ("a", None),
        ("a", [["1"], ["2"]]),
        ("b", [["3"]]),
        ("b", None),
    ]
