import random
from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from coldshelf.operators.policies import Policies
from coldshelf.operators.selection import work_list
from coldshelf.plans.backlog import plan_backlog_runs
from coldshelf.reports.capacity import SizeModel, forecast_volume
from coldshelf.reports.storage import verify_archive_sample
from coldshelf.schemas import CATALOG, FILES
from coldshelf.sources.folders import Folder
from coldshelf.sources.store import ArchiveFileStore
from tests.comparing import rows_of
from tests.shop import (
    SALES,
    create_df,
    january,
    listing,
    record_policy,
    make_sale,
    make_table_policy,
)

SIZES_SCHEMA = "schemaname string, content_rows bigint, size_bytes bigint"


def test_backlog_runs_fill_in_order_and_oversized_slice_gets_own_run(spark):
    sizes_by_policy = {1: [50, 4, 6, 1, 30, 5, 4], 2: [1], 3: [1, 9] * 4 + [1, 49]}
    rows = [
        ("s", "t", january(day), policy_id, size)
        for policy_id, sizes in sizes_by_policy.items()
        for day, size in enumerate(sizes, 1)
    ]
    due_df = create_df(
        spark,
        "schemaname string, tblname string, content_date date, data_id bigint, due_rows bigint",
        rows,
    )
    plan = sorted(
        rows_of(
            plan_backlog_runs(due_df, shares=10),
            "data_id",
            "content_date",
            "run_no",
            "run_rows",
        )
    )
    assert [row[2:] for row in plan[:8]] == [
        (1, 50),
        (2, 10),
        (2, 10),
        (3, 1),
        (4, 30),
        (5, 9),
        (5, 9),
        (1, 1),
    ]
    assert [row[2:] for row in plan[8:]] == list(enumerate(sizes_by_policy[3], 1))


def test_verification_sample_depends_on_seed_not_row_order(spark):
    entries = [
        {"id": n, "data_id": int(n >= 2000), "file_name": f"f{n}", "content_rows": 1}
        for n in range(2021)
    ]

    def sample_entry_ids(rows, seed):
        sample_df = verify_archive_sample(
            create_df(spark, CATALOG, rows),
            ArchiveFileStore(create_df(spark, FILES, [])),
            [SALES],
            20,
            seed,
        )
        return sorted(entry_id for (entry_id,) in rows_of(sample_df, "id"))

    sampled_ids = sample_entry_ids(entries, 1)
    assert (
        sampled_ids
        == sample_entry_ids(entries[::-1], 1)
        != sample_entry_ids(entries, 2)
    )
    bucket_counts = Counter(entry_id // 1000 for entry_id in sampled_ids)
    assert (
        bucket_counts[0] + bucket_counts[1] == 100
        and 30 < bucket_counts[0] < 70
        and bucket_counts[2] == 2
    )


def test_size_model_ignores_outliers_and_can_be_saved_and_loaded(spark, tmp_path):
    rng = random.Random(1)
    bytes_per_row = {"wide": 40, "narrow": 15}
    row_counts = [int(rng.lognormvariate(2, 1.5)) for _ in range(300)]
    training_rows = [
        (schema, count, 120 + row_bytes * count)
        for schema, row_bytes in bytes_per_row.items()
        for count in row_counts
    ]
    folder = Folder.at(spark, str(tmp_path))
    SizeModel.fit(
        create_df(
            spark,
            SIZES_SCHEMA,
            [*training_rows, ("wide", 3, 90_000), ("narrow", 500, 20)],
        )
    ).save(folder)
    holdout_rows = [
        (schema, count, 120 + row_bytes * count)
        for schema, row_bytes in bytes_per_row.items()
        for count in (0, 11, 10**6)
    ]
    predictions_df = SizeModel.load(spark, folder).predict(
        create_df(spark, SIZES_SCHEMA, [*holdout_rows, ("unseen", 10, None)])
    )
    for _, _, size, estimate in rows_of(predictions_df):
        assert (
            estimate == pytest.approx(size, rel=0.02)
            if size
            else 270 <= estimate <= 520
        )


def test_size_model_without_training_data_predicts_null(spark):
    predictions_df = SizeModel.fit(create_df(spark, SIZES_SCHEMA, [])).predict(
        create_df(spark, SIZES_SCHEMA, [("s", 1, 1)])
    )
    assert rows_of(predictions_df, "predicted_bytes") == [(None,)]


def test_forecast_matches_holdout_year(spark):
    rng = random.Random(1)
    start_date = date(2023, 1, 1)
    today = date(2024, 1, 20)
    daily_counts = {
        start_date + timedelta(n): round((40 + n / 10) * rng.uniform(0.8, 1.2))
        for n in range(800)
    }
    cutoff = today - timedelta(60)
    hot_row_dates = [
        day
        for day, count in daily_counts.items()
        if cutoff <= day < today
        for _ in range(count)
    ]
    hot_sales = [
        ("shop", "till", 0, datetime(day.year, day.month, day.day))
        for day in hot_row_dates
    ]
    entry_defaults = {"data_id": 1, "purged_at": datetime(2024, 1, 1)}
    purged_dates = [day for day in daily_counts if day < cutoff]
    catalog = [
        {
            **entry_defaults,
            "content_date": day,
            "content_rows": daily_counts[day],
            "file_name": str(day),
        }
        for day in purged_dates
    ]
    files = [
        {"file_path": entry["file_name"], "size_bytes": 30 * entry["content_rows"]}
        for entry in catalog
    ]
    policies = Policies(spark, [record_policy(arch_data_after=60, keep_arch_days=300)])
    forecast_df = forecast_volume(
        policies,
        partial(work_list, listing(spark, "till"), policies),
        {SALES: create_df(spark, SALES.schema, hot_sales)},
        create_df(spark, CATALOG, catalog),
        ArchiveFileStore(create_df(spark, FILES, files)),
        today,
    )
    monthly_forecasts = rows_of(
        forecast_df, "forecast_date", "hot_rows", "archived_rows", "archived_bytes"
    )
    assert len(monthly_forecasts) == 12
    for day, hot_rows, archived_rows, archived_bytes in monthly_forecasts:
        assert hot_rows == pytest.approx(
            sum(n for d, n in daily_counts.items() if 0 < (day - d).days <= 60),
            rel=0.05,
        )
        assert archived_rows == pytest.approx(
            sum(n for d, n in daily_counts.items() if 60 < (day - d).days <= 300),
            rel=0.05,
        )
        assert archived_bytes == 30 * archived_rows


def test_forecast_attributes_rows_to_highest_priority_policy(spark):
    query_policy = make_table_policy(
        1, tblname_pattern="^till", condition_fmt="SELECT 'named' AS tblname"
    )
    missing_column_policy = record_policy(
        3, tblname_pattern="^odd", date_clmn="no_such_column"
    )
    policies = Policies(
        spark,
        [
            query_policy,
            record_policy(2, condition_fmt="note IS NULL"),
            missing_column_policy,
        ],
    )
    sales = [
        make_sale(1, 1, table="named"),
        make_sale(2, 1),
        make_sale(3, 1),
        make_sale(4, 1, "disputed"),
        make_sale(5, 1, table="odd"),
    ]
    get_work_list = partial(work_list, listing(spark, "till", "named", "odd"), policies)
    hot_tables = {SALES: create_df(spark, SALES.schema, sales)}
    store = ArchiveFileStore(create_df(spark, FILES, []))
    forecast_df = forecast_volume(
        policies,
        get_work_list,
        hot_tables,
        create_df(spark, CATALOG, []),
        store,
        january(20),
        months=1,
    )
    assert sorted(rows_of(forecast_df, "data_id", "hot_rows", "archived_rows")) == [
        (1, 0, 1),
        (2, 1, 2),
        (3, 1, 0),
    ]
