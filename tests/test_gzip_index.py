"""Tests for parallel reads of large gzip files in the dated layout, using synthetic and deliberately corrupted data."""

import gzip

import pytest

from coldshelf.jobs.convert import import_dated_tree
from coldshelf.operators.slices import to_sliced_rows
from coldshelf.schemas import FILES
from coldshelf.sources import file_tasks
from coldshelf.sources.archive_reader import ParsedFiles, check_files
from coldshelf.sources.dated_layout import list_tree, write_tree
from coldshelf.sources.folders import Folder
from coldshelf.sources.gzip_index import build_index_member, read_piece_boundaries
from coldshelf.sources.store import ArchiveFileStore
from tests.comparing import rows_of
from tests.shop import SALES, create_df, packed

ROWS = 80_000
PATH = "shop/20240101/till.backup.gz"


def get_chunk_boundaries(data):
    return read_piece_boundaries(lambda start, stop: data[start:stop], len(data))


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("tree")
    columns = (
        "id AS sale_id",
        "TIMESTAMP '2024-01-01' AS sold_at",
        "concat(sha2(string(id), 512), '\"\\n') AS note",
    )
    sales_df = (
        spark.range(ROWS)
        .selectExpr("'shop' AS schemaname", "'till' AS tblname", *columns)
        .to(SALES.schema)
    )
    return (
        write_tree(to_sliced_rows(sales_df, SALES), SALES, str(export_dir)),
        (export_dir / PATH).read_bytes(),
    )


def test_indexed_file_is_decompressed_in_parallel_without_shuffling_text(exported):
    store, data = exported
    [file] = store.files.collect()
    chunks = list(file_tasks.cut(store.folder, [file.asDict()]))
    assert file.size_bytes == len(data) and len(chunks) >= 3
    assert not any(row.get("text") or row["file_data"] for row in chunks)

    blocks_df = ParsedFiles.of(store, [SALES], ["file_path"], []).blocks.selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual = rows_of(
        blocks_df,
        "count(DISTINCT task) > 1",
        "count(problem)",
        "sum(records)",
        "sum(text_bytes)",
    )
    assert actual == [(True, 0, ROWS, len(gzip.decompress(data)))]


def test_corrupt_gzip_member_quarantines_whole_file(spark, exported, tmp_path):
    data = exported[1]
    corrupted = bytearray(data)
    corrupted[get_chunk_boundaries(data)[2] - 6] ^= 1
    (day_dir := tmp_path / "tree/shop/20240101").mkdir(parents=True)
    for name, content in {
        "sound": data,
        "damaged": corrupted,
        "cut": data[: len(data) // 2],
    }.items():
        (day_dir / f"{name}.backup.gz").write_bytes(content)
    imported = import_dated_tree(
        list_tree(spark, str(tmp_path / "tree")),
        SALES,
        [],
        Folder(str(tmp_path / "typed")),
    )
    totals = rows_of(
        imported.rows, "collect_set(tblname)", "count(*)", "count(DISTINCT sale_id)"
    )
    assert totals == [(("sound",), ROWS, ROWS)]
    assert sorted(rows_of(imported.quarantine, "problem")) == [
        ("cut_gzip",),
        ("damaged_gzip",),
    ]


def test_indexed_file_is_readable_when_packed_or_bundled(spark, exported, tmp_path):
    data = exported[1]
    (tmp_path / "bundle").write_bytes(b"before" + data + b"after")
    bundled_files = [
        {"file_path": path, "file_offset": 6, "size_bytes": len(data)}
        for path in ("bundle", "gone")
    ]
    store = ArchiveFileStore(
        create_df(spark, FILES, [packed("packed", data), *bundled_files]),
        Folder(str(tmp_path)),
    )
    actual = rows_of(
        check_files(store, [SALES], ["file_path"]), "file_path", "read_rows", "problem"
    )
    assert sorted(actual) == [
        ("bundle", ROWS, None),
        ("gone", None, "missing"),
        ("packed", ROWS, None),
    ]


def test_index_size_is_bounded_and_corrupt_index_is_ignored():
    padding = bytes(100_000)
    index = build_index_member(range(10, 100_000), spacing=2)
    assert (
        gzip.decompress(index) == b""
        and 4000 < len(get_chunk_boundaries(padding + index)) <= 8001
    )
    assert (
        get_chunk_boundaries(padding + index[:99] + b"\xff" + index[100:])
        == get_chunk_boundaries(gzip.compress(padding))
        == []
    )
    assert (
        build_index_member([10, 11], spacing=2) == b""
        and get_chunk_boundaries(b"") == []
    )
