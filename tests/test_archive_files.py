import gzip
import random
from datetime import date, datetime

import pytest

from coldshelf.jobs.append import read_table
from coldshelf.jobs.convert import import_dated_tree
from coldshelf.operators.slices import to_sliced_rows
from coldshelf.queries.billing import RATES
from coldshelf.schemas import FILES
from coldshelf.sources.archive_reader import check_files, read_rows
from coldshelf.sources.dated_layout import filter_dated_files, list_tree, write_tree
from coldshelf.sources.file_tasks import BLOCK_BYTES
from coldshelf.sources.folders import Folder
from coldshelf.sources.store import ArchiveFileStore
from tests.comparing import assert_same_rows, rows_of
from tests.shop import HEADER, SALES, create_df, packed, make_sale

EDGE_CASE_STRINGS = [
    None,
    "",
    "NULL",
    '"NULL"',
    "\\NULL",
    " NULL",
    "  padded ",
    "a;b",
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "\r",
]
EDGE_CASE_STRINGS += [
    "tail\\",
    "#comment",
    "﻿mark",
    "nul\0;byte",
    "é",
    "é",
    "🔔",
    "007",
    "long " * 40_000,
]


def make_store(spark, files):
    return ArchiveFileStore(
        create_df(
            spark, FILES, [packed(path, content) for path, content in files.items()]
        )
    )


def test_files_are_read_by_column_name(spark):
    text = 'note;circuit;sold_at;"sale_id"\n"NULL";c1;2024-01-01 05:30:00.25+05:30;1\nNULL;;2023-12-31 19:00:00-05;2'
    df = read_rows(make_store(spark, {"old": text}), SALES, [])
    expected = [
        (1, datetime(2024, 1, 1, 0, 0, 0, 250000), None, "NULL"),
        (2, datetime(2024, 1, 1), None, None),
    ]
    assert_same_rows(rows_of(df, "payload.*"), expected)


def test_check_files_reports_each_corruption_type(spark):
    # The corrupt files below are deliberately constructed for this test.
    valid_csv = HEADER + "1;NULL;NULL;x\n"
    valid_gzip = gzip.compress(valid_csv.encode())
    corrupt_contents = {
        "empty": [b"", ""],
        "cut_gzip": [valid_gzip[:-1], valid_gzip[:20]],
        "damaged_gzip": [
            valid_gzip[:-8] + bytes(8),
            b"plain text",
            valid_gzip + b"junk",
        ],
        "open_quote": [valid_csv + '2;NULL;NULL;"never closed\n'],
        "bad_quoting": [
            valid_csv + '2;NULL;a"b;"open\n',
            valid_csv + '2;NULL;NULL;"a"b\n',
        ],
        "unknown_header": ["a;b\n1;2\n", "SALE_ID\n", "\n"],
        "ragged_record": [valid_csv + "2;NULL\n", valid_csv + "2;NULL;NULL;x;y\n"],
        "bad_value": [
            *(
                f"{valid_csv}{sale_id};NULL;NULL;x\n"
                for sale_id in ("n/a", "", "1.5", "0x10", " 1", 2**63)
            ),
            valid_csv + "2;2024-01-01 00:00:00;NULL;x\n",
            valid_csv + "2;NULL;2023-02-30;x\n",
            valid_csv + "\n",
            gzip.compress(valid_csv.encode() + b"2;NULL;NULL;\xff\n"),
        ],
    }
    corrupt_files = {
        f"{problem}/{i}": content
        for problem, contents in corrupt_contents.items()
        for i, content in enumerate(contents)
    }
    valid_files = {
        "one": valid_csv,
        "header_only": HEADER,
        "two_members": valid_gzip + gzip.compress(b'2;NULL;NULL;"a\nb"\n'),
    }
    validation_df = check_files(
        make_store(spark, corrupt_files | valid_files), [SALES], ["file_path"]
    )
    expected = [(path, path.split("/")[0], None) for path in corrupt_files]
    expected += [("one", None, 1), ("header_only", None, 0), ("two_members", None, 2)]
    assert_same_rows(
        rows_of(validation_df, "file_path", "problem", "read_rows"), expected
    )


def test_decimal_in_scientific_notation_is_reported_as_bad_value(spark):
    validation_df = check_files(
        make_store(spark, {"f": "rate_id;price\n1;1e3\n"}), [RATES], ["file_path"]
    )
    assert rows_of(validation_df, "problem") == [("bad_value",)]


def test_reading_corrupt_file_raises_instead_of_returning_partial_data(spark):
    with pytest.raises(Exception, match="no longer readable: ragged_record"):
        read_rows(make_store(spark, {"f": HEADER + "1;NULL\n"}), SALES, []).collect()


def test_large_file_is_parsed_across_multiple_partitions(spark):
    rng = random.Random(1)
    notes = [
        rng.randbytes(60).hex() + rng.choice(['\n"\n', ";", "\0;", ""])
        for _ in range(50_000)
    ]
    text = "note;sale_id\n" + "".join(
        '"' + note.replace('"', '""') + f'";{sale_id}\n'
        for sale_id, note in enumerate(notes)
    )
    assert len(gzip.compress(text.encode())) > BLOCK_BYTES
    df = read_rows(make_store(spark, {"giant": text}), SALES, [])
    actual = rows_of(df, "payload.sale_id", "payload.note", "spark_partition_id()")
    assert_same_rows([row[:2] for row in actual], enumerate(notes))
    assert len({row[2] for row in actual}) > 2


def test_writes_lists_and_imports_dated_tree_on_disk(spark, tmp_path):
    sales = [
        make_sale(1, 1, "NULL"),
        make_sale(1, 1, "NULL"),
        make_sale(2, 2, "", "Kasse ö.1"),
    ]
    invalid_path_sales = [
        make_sale(3, None),
        make_sale(4, 1, table="a/b"),
        make_sale(5, 1, table=""),
        ("..", *make_sale(6, 1)[1:]),
    ]
    root = tmp_path / "tree"
    write_tree(
        to_sliced_rows(
            create_df(spark, SALES.schema, sales + invalid_path_sales), SALES
        ),
        SALES,
        str(root),
    )
    for path in (
        "shop/20240103/till.backup.gz",
        "shop/kept aside/till.backup.gz",
        "shop/20240101/copy/x.backup.gz",
    ):
        (root / path).parent.mkdir(exist_ok=True)
        (root / path).touch()

    store = list_tree(spark, str(root))
    listed_files = rows_of(
        filter_dated_files(store).files,
        "tblname",
        "day(content_date)",
        "size_bytes > 0",
    )
    assert_same_rows(
        listed_files, [("till", 1, True), ("Kasse ö.1", 2, True), ("till", 3, False)]
    )
    import_result = import_dated_tree(
        store, SALES, [], Folder.at(spark, str(tmp_path / "typed"))
    )
    assert_same_rows(rows_of(import_result.rows.drop("content_date")), sales)
    assert rows_of(import_result.quarantine) == [
        ("shop/20240103/till.backup.gz", "empty")
    ]
    with pytest.raises(FileExistsError):
        write_tree(
            to_sliced_rows(create_df(spark, SALES.schema, sales), SALES),
            SALES,
            str(root),
        )
