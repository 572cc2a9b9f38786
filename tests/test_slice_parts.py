"""Tests for splitting large slices into multiple part files, using synthetic sales data."""

import gzip

from tests.shop import HEADER, make_sale
from tests.test_slice_writer import write


def test_large_slice_is_split_into_bounded_parts_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("coldshelf.sources.archive_writer.MAX_PART_ROWS", 6_000)
    parts = [
        gzip.decompress(data).decode()
        for data in write(spark, tmp_path / "out", [make_sale(1, 1)] * 25_000).values()
    ]
    assert all(part.startswith(HEADER) for part in parts)
    assert [part.count("\n") - 1 for part in parts] == [12_000, 12_000, 1_000]
