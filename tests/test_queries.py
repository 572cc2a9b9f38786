"""Validate each built-in billing query against SQL, a brute-force implementation or its error bound."""

import math
import statistics as stats
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from coldshelf.queries import all_queries
from coldshelf.queries.sql import list_sql_queries, get_query_sql
from tests.brute_force.expected import EXPECTED_RESULTS
from tests.brute_force.world import ReferenceModel
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.odd_billing import EdgeCaseBillingData

QUERIES = all_queries()
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__)
    .with_name("result_columns.txt")
    .read_text()
    .splitlines()[1:]
)


def run(name, spark, folder):
    """Run a query, assert that it has the expected column names and types, and return the result."""
    result_df = QUERIES[name](spark, folder)
    assert (
        ", ".join(f"{column} {data_type}" for column, data_type in result_df.dtypes)
        == EXPECTED_COLUMNS[name]
    )
    return result_df


@pytest.fixture(scope="module")
def folders(request, tables_folder, tmp_path_factory):
    edge_case_folder = EdgeCaseBillingData(request.config.getoption("--seed")).write(
        tmp_path_factory.mktemp("odd")
    )
    return {"given": tables_folder, "odd": edge_case_folder}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield DataFrame futures for the selected tests. Queries run concurrently, as a small job leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (c["name"], c["tables"]): pool.submit(
            run, c["name"], spark, folders[c["tables"]]
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "odd"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql(results, folders, name, tables):
    assert_matches_sql(
        results[name, tables].result(), get_query_sql(name), folders[tables]
    )


@pytest.mark.parametrize("tables", ["given", "odd"])
@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_brute_force(results, folders, name, tables):
    assert_same_rows(
        rows_of(results[name, tables].result()), EXPECTED_RESULTS[name](folders[tables])
    )


def test_hot_file_clustering_preserves_rows_and_limits_rewrites_to_two_files_per_day(
    spark, tables_folder
):
    calls = ReferenceModel(tables_folder, ["call_records"], empty_archive=True).hot
    actual = rows_of(run("hot_file_clustering", spark, tables_folder))
    assert {row[:2]: row[2] for row in actual} == Counter(
        call.slice[::2] for call in calls if call.slice[2]
    )
    assert (
        max(row[4] for row in actual)
        <= 2 * (len(calls) // 50 + 1)
        < max(row[3] for row in actual)
    )


def assert_quantiles(actual, groups, quantiles, relative_error):
    assert actual.keys() == groups.keys()
    for key, (count, max_value, *estimates) in actual.items():
        values = sorted(groups[key])
        assert (count, max_value) == (len(values), values[-1])
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert any(
                abs(rank - quantile * count) <= relative_error * count + 1
                for rank in ranks
            )
