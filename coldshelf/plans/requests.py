"""Match operators' restore requests to catalog entries and estimate how much data each would restore.

A request covers all dates up to a given date, for one policy or for all. Entries are therefore aggregated to one row
per policy and date before joining with the requests, which keeps the join size independent of the catalog size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from coldshelf.functions.sql_text import named
from coldshelf.operators.catalog import SHOULD_BE_HOT, select_entries_to_restore
from coldshelf.operators.policies import Policies
from coldshelf.operators.selection import normalize_listing
from coldshelf.operators.slices import with_totals
from coldshelf.plans.restore import LOADED
from coldshelf.schemas import TABLE
from coldshelf.sources.store import ArchiveFileStore

ALL_POLICIES = 0

_SCOPES = f"explode(array_distinct(array(data_id, {ALL_POLICIES}))) AS scope"
_REQUEST_SORT_KEY = "struct(requested_at AS as_of, request_id)"


def _join_requests(scoped_dates: DataFrame, requests: DataFrame) -> DataFrame:
    scoped_requests = requests.selectExpr(
        "*", f"coalesce(type_archive, {ALL_POLICIES}) AS scope"
    )
    return scoped_dates.join(scoped_requests, "scope").filter(
        "content_date <= restore_to_this_date"
    )


def get_requested_entries(
    requests: DataFrame, catalog: DataFrame, policies: Policies
) -> DataFrame:
    """Return the requested entries, each with its earliest matching request's ``request_id`` and time (``as_of``)."""
    entries = select_entries_to_restore(catalog, policies)
    policy_dates = entries.select("data_id", "content_date").distinct()
    earliest_requests = (
        _join_requests(policy_dates.selectExpr("*", _SCOPES), requests)
        .groupBy(*policy_dates.columns)
        .agg(*named(first=f"min({_REQUEST_SORT_KEY})"))
    )
    return entries.join(
        earliest_requests.selectExpr(*policy_dates.columns, "first.*"),
        policy_dates.columns,
    )


def apply_request_order(plan: DataFrame, requests: DataFrame) -> DataFrame:
    """Adjust a multi-request restore plan to match the result of processing the requests sequentially.

    Records cannot be restored into a table that only a later request re-creates. They are reassigned to the first
    request that covers them at or after that point, or get the outcome ``no_table`` if there is none.
    """
    sort_key = "struct(as_of, request_id)"
    recreated_tables = plan.filter(
        f"{LOADED} AND blsingle_tbl_arch AND NOT listed"
    ).groupBy(*TABLE)
    blocked_entries = (
        plan.filter("NOT listed AND NOT blsingle_tbl_arch AND outcome <> 'already_hot'")
        .join(recreated_tables.agg(*named(creation=f"min({sort_key})")), TABLE)
        .filter(f"{sort_key} < creation")
        .selectExpr("id", "content_date", "creation", _SCOPES)
    )
    deferred = _join_requests(blocked_entries, requests).groupBy("id")
    deferred = deferred.agg(
        *named(
            heir=f"min(IF({_REQUEST_SORT_KEY} >= creation, {_REQUEST_SORT_KEY}, NULL))"
        )
    )
    column_updates = {
        name: expr(f"nvl(heir.{name}, {name})") for name in ("as_of", "request_id")
    }
    column_updates["outcome"] = expr("IF(unclaimed, 'no_table', outcome)")
    joined = plan.join(
        deferred.selectExpr("*", "heir IS NULL AS unclaimed"), "id", "left"
    )
    return joined.withColumns(column_updates).select(*plan.columns)


def estimate_request_sizes(
    requests: DataFrame,
    catalog: DataFrame,
    store: ArchiveFileStore,
    listing: DataFrame,
    policies: Policies,
) -> DataFrame:
    """Estimate each request's slices, rows, bytes, missing files and new tables independently. No files are read."""
    entries = select_entries_to_restore(catalog, policies).filter(
        f"NOT {SHOULD_BE_HOT}"
    )
    daily_volumes = (
        entries.join(store.sizes(), "file_name", "left")
        .groupBy("data_id", "content_date")
        .agg(
            *named(
                slices="count(*)",
                content_rows="sum(content_rows)",
                file_size="sum(size_bytes)",
                missing_files="count_if(size_bytes IS NULL)",
            )
        )
        .selectExpr("*", _SCOPES)
    )
    # Count a dropped table from its earliest content date, and only once even if several policies archived it.
    new_tables = (
        entries.filter("blsingle_tbl_arch")
        .selectExpr(*TABLE, "content_date", _SCOPES)
        .groupBy(*TABLE, "scope")
        .agg(F.min("content_date").alias("content_date"))
        .join(normalize_listing(listing), TABLE, "left_anti")
        .groupBy("scope", "content_date")
        .agg(*named(tables_to_create="count(*)"))
    )
    measures = [
        "slices",
        "content_rows",
        "file_size",
        "missing_files",
        "tables_to_create",
    ]
    totals = (
        _join_requests(
            daily_volumes.unionByName(new_tables, allowMissingColumns=True), requests
        )
        .groupBy("request_id")
        .agg(*named(**{measure: f"sum({measure})" for measure in measures}))
    )
    return with_totals(requests.select("request_id"), totals, ["request_id"])
