from datetime import date, datetime

from coldshelf.operators.aging import filter_aged_rows, apply_policies, due_slices
from coldshelf.operators.catalog import (
    get_expired_entries,
    list_entries,
    select_entries_to_restore,
    with_catalog_entry,
)
from coldshelf.operators.policies import Policies, Policy
from coldshelf.operators.selection import (
    match_tables_by_pattern,
    select_tables_by_name_date,
    select_tables_by_query,
    work_list,
)
from coldshelf.schemas import CATALOG
from tests.comparing import assert_same_rows, rows_of
from tests.shop import (
    NOW,
    SALES,
    create_df,
    january,
    listing,
    record_policy,
    make_sale,
    make_table_policy,
)

TODAY = NOW.date()


def test_filter_aged_rows_returns_rows_strictly_before_cutoff(spark):
    timestamps = [
        datetime(2024, 1, 14, 23, 59, 59, 999999),
        datetime(2024, 1, 15),
        None,
    ]
    df = create_df(spark, "t timestamp", [(ts,) for ts in timestamps])
    assert rows_of(filter_aged_rows(df, "t", 17, "DAY", TODAY)) == [(timestamps[0],)]


def test_patterns_are_unanchored_and_invalid_regex_matches_nothing(spark):
    patterns = ["ill", "(", "(?i)^TILL$"]
    policies = Policies(
        spark,
        [
            record_policy(n, tblname_pattern=pattern)
            for n, pattern in enumerate(patterns)
        ],
    )
    matches_df = match_tables_by_pattern(
        listing(spark, "till", "till", "TILL", "other"), policies
    )
    assert_same_rows(
        rows_of(matches_df, "data_id", "tblname"),
        [(0, "till"), (2, "till"), (2, "TILL")],
    )


def test_monthly_tables_use_month_aligned_cutoff(spark):
    name_options = {
        "tblname_pattern": "^Log",
        "tblname_date_fmt_sbstr": r"_\D*(\d+)",
        "tblname_date_fmt_todate": "YYYYMM",
    }
    policies = Policies(
        spark,
        [
            make_table_policy(
                arch_data_after=2, arch_interval_name="YEAR", **name_options
            )
        ],
    )
    tables_df = listing(
        spark, "Log_X202201", "Log_202202", "Log_202113", "Log_2021011", "Log"
    )
    selected_df = select_tables_by_name_date(tables_df, policies, date(2024, 2, 20))
    assert rows_of(selected_df, "tblname", "tbl_date", "ref_date") == [
        ("Log_X202201", date(2022, 1, 1), date(2022, 2, 1))
    ]


def test_failing_query_does_not_block_other_policies(spark):
    queries = [
        "SELECT name AS tblname FROM bills WHERE day < :cutoff AND name RLIKE '^.{1,4}$';",
        "SELECT name AS tblname FROM nowhere",
        "SELECT name FROM bills",
        "DROP TABLE bills",
        "SELECT name AS tblname FROM bills WHERE CAST(name AS int) > 0",
    ]
    policies = Policies(
        spark,
        [make_table_policy(n, condition_fmt=query) for n, query in enumerate(queries)],
    )
    rows = [
        ("a", january(1)),
        ("a", january(2)),
        ("b", january(20)),
        ("gone", january(1)),
        (None, january(1)),
    ]
    source_tables = {
        "bills": create_df(spark, "name string, day date", rows).repartition(2)
    }
    selected_df = select_tables_by_query(
        listing(spark, "a", "A", "b"), policies, TODAY, source_tables
    )
    assert rows_of(selected_df) == [(0, "shop", "a", january(15))]


def test_lowest_policy_id_takes_precedence_even_in_filtered_work_list(spark):
    catch_all_policy = record_policy(5, tblname_pattern=".")
    no_match_policy = record_policy(1, entity="view")
    policies = Policies(
        spark, [catch_all_policy, make_table_policy(3), no_match_policy]
    )
    tables_df = listing(spark, "till", "day20240101", "day20240131")
    expected = [("till", 5, [5]), ("day20240131", 5, [5]), ("day20240101", 3, [3, 5])]
    for filters, expected_rows in [
        ({}, expected),
        ({"policy_ids": [5]}, expected[:2]),
        ({"entity": "table"}, expected[2:]),
    ]:
        work_df = work_list(tables_df, policies, TODAY, **filters)
        assert_same_rows(
            rows_of(work_df, "tblname", "data_id", "selected_by"), expected_rows
        )


def test_failing_condition_does_not_block_other_tables(spark):
    conditions = {
        "a": "note <> 'keep'",
        "b": "nowhere > 1",
        "c": "sale_id / 0 > 1",
        "d": "int(note) = 7",
    }
    policies = [
        record_policy(n, tblname_pattern=t, condition_fmt=c)
        for n, (t, c) in enumerate(conditions.items())
    ]
    policies = Policies(
        spark, [*policies, record_policy(9, tblname_pattern="e", date_clmn="note")]
    )
    sales = [make_sale(1, 1, note, "a") for note in ("go", "go", "keep", None)]
    sales += [
        make_sale(2, 1, "7", table) for table in ("b", "c", "d", "d2", "d3", "e")
    ] + [make_sale(3, 1, "seven", "d2")]
    hot_tables = {SALES: create_df(spark, SALES.schema, sales).repartition(2)}
    work_df = work_list(listing(spark, *{row[1] for row in sales}), policies, TODAY)
    due_df = due_slices(apply_policies(hot_tables, policies, TODAY), work_df)
    assert_same_rows(
        rows_of(due_df, "tblname", "due_rows"), [("a", 2), ("d", 1), ("d3", 1)]
    )


def test_empty_policy_list_selects_nothing(spark):
    no_policies = Policies(spark, [])
    hot_tables = {SALES: create_df(spark, SALES.schema, [make_sale(1, 1)])}
    assert due_slices(
        apply_policies(hot_tables, no_policies, TODAY),
        work_list(listing(spark, "till"), no_policies, TODAY),
    ).isEmpty()


def entries(spark, *overrides):
    defaults = {"schemaname": "shop", "tblname": "till", "data_id": 1}
    rows = [
        {"id": n, "content_date": january(n), **defaults, **override}
        for n, override in enumerate(overrides, 1)
    ]
    return create_df(spark, CATALOG, rows)


def test_restore_hold_includes_last_day(spark):
    policies = Policies(
        spark, [record_policy(1, keep_restore_days=7), record_policy(2)]
    )
    restored = {"restored_at": datetime(2024, 1, 25, 23, 59)}
    catalog_df = entries(
        spark, restored, {**restored, "data_id": 2}, {**restored, "data_id": 9}, {}
    )
    due_df = catalog_df.selectExpr(
        "schemaname", "tblname", "content_date", "1L AS data_id"
    )
    assert rows_of(
        with_catalog_entry(due_df, catalog_df, policies, date(2024, 2, 1)).filter(
            "held"
        ),
        "entry.id",
    ) == [(1,)]
    assert (
        with_catalog_entry(due_df, catalog_df, policies, date(2024, 2, 2))
        .filter("held")
        .isEmpty()
    )


def test_archive_expires_immediately_after_retention_period(spark):
    retention_days = {1: 31, 2: 0, 3: 2**31 - 1}
    policies = Policies(
        spark,
        [record_policy(n, keep_arch_days=days) for n, days in retention_days.items()],
    )
    catalog_df = entries(
        spark, *({"data_id": n, "content_date": january(1)} for n in (1, 2, 3, 9))
    )
    assert get_expired_entries(catalog_df, policies, NOW).isEmpty()
    assert rows_of(
        get_expired_entries(catalog_df, policies, NOW.replace(microsecond=1)),
        "id",
        "expires_at",
    ) == [(1, NOW)]


def test_catalog_entries_can_be_filtered_by_policy(spark):
    policies = Policies(spark, [record_policy(1), Policy(2, "yard", ".")])
    catalog_df = entries(
        spark,
        {},
        {"data_id": 9},
        {"data_id": 2, "schemaname": "yard"},
        {"deleted_at": NOW},
    )
    assert rows_of(
        select_entries_to_restore(catalog_df, policies, january(31), policy_id=1), "id"
    ) == [(1,)]
    assert sorted(rows_of(list_entries(catalog_df, policies, 1), "id")) == [
        (1,),
        (2,),
        (4,),
    ]
    assert list_entries(catalog_df, policies).count() == 4
