from datetime import date

import pytest

from coldshelf.functions.dates import cutoff_date
from coldshelf.functions.digests import fingerprint, row_digest
from coldshelf.functions.names import NameFormat, parse_dated_path
from coldshelf.functions.sql_text import bind_cutoff, first_by_priority, literal
from coldshelf.schemas import RowKind
from tests.comparing import rows_of
from tests.shop import create_df


@pytest.mark.parametrize(
    ("today", "amount", "unit", "expected"),
    [
        (date(2024, 8, 31), 6, "MONTH", date(2024, 2, 29)),
        (date(2024, 2, 29), 1, "YEAR", date(2023, 2, 28)),
        (date(2024, 2, 1), 17, "DAY", date(2024, 1, 15)),
        (date(2024, 1, 31), -1, "MONTH", date(2024, 2, 29)),
        (date(2024, 1, 1), 5000, "YEAR", date.min),
        (date(2024, 1, 1), None, "DAY", None),
        (date(2024, 1, 1), 1, "month", None),
    ],
)
def test_cutoff_date(today, amount, unit, expected):
    assert cutoff_date(today, amount, unit) == expected


@pytest.mark.parametrize(
    "text", [None, "", "MMDD", "Mon YY", "YYYYMMD", "yyyy", "YYYYé", "YYYYYYYY"]
)
def test_invalid_name_format_parses_to_none(text):
    assert NameFormat.parse(text) is None


def test_bind_cutoff_ignores_literals_casts_longer_names_and_comments():
    sql = "a < :cutoff AND b <> ':cutoff' AND c::cutoff AND :cutoff_2 -- :cutoff"
    assert (
        bind_cutoff(sql, "X")
        == "(a < X AND b <> ':cutoff' AND c::cutoff AND :cutoff_2 -- :cutoff\n)"
    )


def test_sql_literal_round_trips_special_characters(spark):
    texts = (
        "it's",
        "back\\slash\\",
        r"\d{8}A\%",
        "${spark.master}",
        "line\nbreak",
        "空",
    )
    assert rows_of(spark.sql(f"SELECT {', '.join(map(literal, texts))}")) == [texts]


def test_parse_dated_path_accepts_only_well_formed_paths(spark):
    invalid_paths = [
        "s/20230229/t.backup.gz",
        "s/00000101/t.backup.gz",
        "s/202301/t.backup.gz",
        "s/20230101/.backup.gz",
    ]
    invalid_paths += ["/20230101/t.backup.gz", "s/20230101/x/t.backup.gz"]
    invalid_paths += ["s/20230101/t.backup.GZ", "s/20230101/t.backup.gz\n"]
    paths_df = create_df(
        spark,
        "path string",
        [(path,) for path in ["a b/20240229/T.1\n.backup.gz", *invalid_paths]],
    )
    slices_df = paths_df.selectExpr(*parse_dated_path("path")).filter(
        "content_date IS NOT NULL"
    )
    assert rows_of(slices_df) == [("a b", "T.1\n", date(2024, 2, 29))]


def test_row_digest_distinguishes_null_positions(spark):
    string_pairs = [("x", None), (None, "x"), ("", "x"), ("x", "")]
    arrays = [None, [], [None], ["a", None], [None, "a"]]
    df = create_df(
        spark,
        "a string, b string, c array<string>",
        [(*pair, items) for pair in string_pairs for items in arrays],
    )
    digest = row_digest("p", RowKind("rows", "a", "", df.schema))
    assert len(set(rows_of(df.selectExpr("struct(*) AS p"), digest))) == len(
        string_pairs
    ) * len(arrays)


def test_fingerprint_sums_digests_without_overflow(spark):
    digests = [2**63 - 1, 2**63 - 1, 2**63 - 5, -(2**63), -1, 12345]
    df = create_df(spark, "d bigint", [(digest,) for digest in digests])
    assert rows_of(df, fingerprint("d"), fingerprint("d", times="3")) == [
        (sum(digests), 3 * sum(digests))
    ]


def test_first_by_priority_returns_null_for_all_null_group(spark):
    df = create_df(spark, "g int, v string", [(1, "a"), (1, "b"), (1, None), (2, None)])
    actual_df = spark.sql(
        f"SELECT g, {first_by_priority('v', ['b', 'a'])} FROM {{rows}} GROUP BY g",
        rows=df,
    )
    assert sorted(rows_of(actual_df)) == [(1, "b"), (2, None)]
