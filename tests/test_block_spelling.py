"""Tests for record format validation in large blocks. All sales records, valid or malformed, are synthetic."""

import pyarrow.compute as pc
import pytest

from coldshelf.sources.archive_reader import build_task_layouts
from coldshelf.sources.file_tasks import BlockParser, UnreadableTextError
from tests.shop import HEADER, SALES

VALID_RECORD = '1;2024-01-01 12:00:00.25+05:30;2024-01-02;"a;""b""\nü"\n'


def get_validation_error(records):
    try:
        BlockParser(build_task_layouts([SALES], [])[0]).parse(
            (HEADER + records).encode()
        )
    except UnreadableTextError as error:
        return str(error)
    return None


@pytest.mark.parametrize(
    ("last", "problem"),
    [
        ("2;NULL;NULL;no line end", None),
        ('"2";NULL;"2024-01-02";\r\n', None),
        ("2;NULL;NULL;a\0b\n", None),
        ("0x10;NULL;NULL;\n", "bad_value"),
        ("2;2024-01-01T12:00:00+00;NULL;\n", "bad_value"),
        ('2;NULL;NULL;"a"b\n', "bad_quoting"),
        ('2;NULL;NULL;a"b"\n', "bad_quoting"),
        ("2;NULL;NULL\n", "ragged_record"),
    ],
)
def test_arrow_large_block_validation_matches_python_small_block_validation(
    monkeypatch, last, problem
):
    original_match = pc.match_substring_regex
    match_results = []

    def match_spy(texts, pattern):
        matched = original_match(texts, pattern)
        match_results.extend(matched.to_pylist())
        return matched

    monkeypatch.setattr(pc, "match_substring_regex", match_spy)
    assert [
        get_validation_error(VALID_RECORD * n_records + last)
        for n_records in (1, 2_000)
    ] == [problem, problem]
    assert match_results == [problem is None]
