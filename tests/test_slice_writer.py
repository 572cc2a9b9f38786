"""Tests for the slice writer's output files, using synthetic sales data."""

import gzip

from coldshelf.operators.slices import to_sliced_rows
from coldshelf.schemas import SLICE
from coldshelf.sources.archive_writer import WriteWorkload, write_slices
from coldshelf.sources.folders import Folder
from tests.shop import HEADER, SALES, create_df, make_sale

FOLDER = "archive_month=202401/archive_slice="


def write(spark, path, sales):
    """Write the sales as slices and return the bytes of every file under ``path``, keyed by relative path."""
    sales_df = to_sliced_rows(create_df(spark, SALES.schema, sales).coalesce(1), SALES)
    slices_df = sales_df.groupBy(*SLICE).count().withColumnRenamed("count", "due_rows")
    write_slices(
        slices_df,
        WriteWorkload.of(sales_df, slices_df),
        SALES,
        Folder.at(spark, str(path)),
    )
    return {
        str(file.relative_to(path)): file.read_bytes()
        for file in sorted(path.rglob("*"))
        if file.is_file()
    }


def test_each_small_slice_is_written_directly_as_one_file_without_commit_step(
    spark, tmp_path
):
    csv_field_by_note = {
        None: "NULL",
        "NULL": '"NULL"',
        "": "",
        ' a;"b"\n': '" a;""b""\n"',
    }
    files = write(
        spark,
        tmp_path / "out",
        [make_sale(day, day, note) for day, note in enumerate(csv_field_by_note, 1)],
    )
    assert all(name.startswith(FOLDER) and name.endswith(".csv.gz") for name in files)
    expected_records = (
        f"{day};2024-01-0{day} 12:00:00.00025+00;NULL;{field}\n"
        for day, field in enumerate(csv_field_by_note.values(), 1)
    )
    assert [gzip.decompress(data).decode() for data in files.values()] == [
        HEADER + record for record in expected_records
    ]
