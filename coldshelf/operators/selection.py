"""Build the work list from the policies and the table listing, assigning one policy per table."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from coldshelf.functions.sql_text import (
    bind_cutoff,
    case_when,
    identifier,
    literal,
    named,
    is_in,
)
from coldshelf.joins import union_all
from coldshelf.operators.policies import (
    Policies,
    Policy,
    runs_without_sql_error,
    explode_by_policy,
    try_policy_sql,
)
from coldshelf.schemas import TABLE
from coldshelf.sources.scratch import stage

log = logging.getLogger(__name__)


def normalize_listing(listing: DataFrame) -> DataFrame:
    """Project the listing to the standard table key columns. The result may contain duplicates."""
    return listing.selectExpr("schemaname", "tablename AS tblname")


def _date_by_policy_expr(date_exprs: Mapping[Policy, str]) -> str:
    return case_when(
        "data_id",
        {policy.id: expr for policy, expr in date_exprs.items()},
        "CAST(NULL AS date)",
    )


def _cutoff_expr(policies: Policies, today: date) -> str:
    return _date_by_policy_expr(
        {policy: literal(policy.cutoff(today)) for policy in policies}
    )


def match_tables_by_pattern(listing: DataFrame, policies: Policies) -> DataFrame:
    """Return each table once per policy whose schema and name pattern it matches."""
    return explode_by_policy(
        normalize_listing(listing),
        {policy: policies.matches(policy) for policy in policies},
    ).distinct()


def _filter_aged_by_name(
    listing: DataFrame, policies: Policies, today: date
) -> DataFrame:
    predicates, table_dates, cutoffs = {}, {}, {}
    for policy in policies:
        name_format = (
            policies.name_format(policy)
            if policy.selects_by_name and policy.has_age
            else None
        )
        if name_format is None:
            continue
        date_regex = policy.tblname_date_fmt_sbstr
        group_index = min(policies.group_count(date_regex), 1)
        predicates[policy] = policies.matches(policy)
        table_dates[policy] = name_format.read(
            f"regexp_extract(tblname, {literal(date_regex)}, {group_index})"
        )
        cutoffs[policy] = literal(
            policy.cutoff(today if name_format.has_day else today.replace(day=1))
        )
    dated_tables = explode_by_policy(normalize_listing(listing), predicates).selectExpr(
        "data_id",
        *TABLE,
        f"{_date_by_policy_expr(table_dates)} AS tbl_date",
        f"{_date_by_policy_expr(cutoffs)} AS ref_date",
    )
    return dated_tables.filter("tbl_date < ref_date")


def select_tables_by_name_date(
    listing: DataFrame, policies: Policies, today: date
) -> DataFrame:
    """Select matching tables whose ``tbl_date``, parsed from the name, is strictly before the policy's ``ref_date``.

    For names without a day, age is measured from the first of the current month, so only whole months are selected.
    """
    return _filter_aged_by_name(listing, policies, today).distinct()


def _build_policy_subquery(
    policy: Policy, policies: Policies, today: date, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Wrap the policy's SQL in a subquery so that it cannot run DDL or DML statements."""
    query = bind_cutoff(policy.condition_fmt, literal(policy.cutoff(today)))
    statement = f"""SELECT {policy.id}L AS data_id, {literal(policy.schemaname)} AS schemaname,
        CAST(tblname AS string) AS tblname FROM {query}"""
    if not tables:
        return policies.spark.sql(statement)
    ctes = ", ".join(
        f"{identifier(name)} AS (SELECT * FROM {{table_{n}}})"
        for n, name in enumerate(tables)
    )
    table_bindings = {f"table_{n}": df for n, df in enumerate(tables.values())}
    return policies.spark.sql(
        f"WITH {ctes} " + statement.replace("{", "{{").replace("}", "}}"),
        **table_bindings,
    )


def _filter_by_policy_query(
    listing: DataFrame,
    policies: Policies,
    today: date,
    business_tables: Mapping[str, DataFrame],
) -> DataFrame:
    tables = normalize_listing(listing)
    queries = {}
    for policy in policies:
        if policy.selects_by_query and policy.has_age:
            try:
                queries[policy.id] = _build_policy_subquery(
                    policy, policies, today, business_tables
                )
            except AnalysisException as error:
                log.warning(
                    "skipping the query of policy %s: %s",
                    policy.id,
                    error.getCondition(),
                )

    def run_queries(policy_ids: list[int]) -> DataFrame:
        if not policy_ids:
            return tables.selectExpr("CAST(NULL AS bigint) AS data_id", *TABLE).filter(
                "false"
            )
        return stage(union_all(map(queries.get, policy_ids)), "queried-names")

    table_names = try_policy_sql(lambda: run_queries(list(queries)))
    if table_names is None:
        valid_ids = [
            policy_id
            for policy_id, query in queries.items()
            if runs_without_sql_error(query)
        ]
        log.warning(
            "skipping the queries of policies %s, which fail on the data",
            sorted(queries.keys() - valid_ids),
        )
        table_names = run_queries(valid_ids)
    return table_names.join(tables, TABLE, "left_semi")


def select_tables_by_query(
    listing: DataFrame,
    policies: Policies,
    today: date,
    business_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Select the listed tables returned by each policy's query. A query that fails selects nothing.

    Query results are materialized once, so all downstream steps see the same tables.
    """
    selected = _filter_by_policy_query(
        listing, policies, today, business_tables
    ).distinct()
    return selected.selectExpr(
        "data_id", *TABLE, f"{_cutoff_expr(policies, today)} AS cutoff"
    )


def work_list(
    listing: DataFrame,
    policies: Policies,
    today: date,
    business_tables: Mapping[str, DataFrame] | None = None,
    policy_ids: Collection[int] | None = None,
    entity: str | None = None,
) -> DataFrame:
    """Return one row per selected table, with the settings of the lowest-id policy that selects it.

    ``selected_by`` lists all matching policy ids to expose overlaps. The ``policy_ids`` and ``entity`` filters
    apply after precedence is resolved, so a partial run never reassigns a table to another policy.
    """
    record_predicates = {
        p: policies.matches(p) for p in policies if p.selects_records and p.has_age
    }
    selections = [
        explode_by_policy(normalize_listing(listing), record_predicates),
        _filter_aged_by_name(listing, policies, today),
        _filter_by_policy_query(listing, policies, today, business_tables or {}),
    ]
    assignments = (
        union_all(selection.selectExpr(*TABLE, "data_id") for selection in selections)
        .groupBy(*TABLE)
        .agg(
            *named(
                data_id="min(data_id)", selected_by="sort_array(collect_set(data_id))"
            )
        )
    )
    settings = [
        "entity",
        "date_clmn",
        "keep_arch_days",
        "restore_template",
        "keep_restore_days",
    ]
    work_items = policies.attach(assignments, *settings).selectExpr(
        *TABLE,
        "data_id",
        *settings,
        f"{_cutoff_expr(policies, today)} AS cutoff",
        "keep_arch_days >= 0 AS do_backup",
        "selected_by",
    )
    return work_items.filter(
        is_in("data_id", (policy.id for policy in policies.among(policy_ids, entity)))
    )


def find_overlapping_selections(work_items: DataFrame, policies: Policies) -> DataFrame:
    """Return each work list table once per lower-precedence policy that also selects it.

    ``winner_keeps_less`` is true where the applied policy has a shorter retention period than the overruled one.
    """

    def retention_days_expr(id_column: str) -> str:
        days = policies.setting("keep_arch_days", id_column)
        return f"IF({days} = 0, double('infinity'), greatest({days}, 0))"

    return (
        work_items.selectExpr(
            *TABLE, "data_id AS winner_id", "explode(selected_by) AS overruled_id"
        )
        .filter("overruled_id <> winner_id")
        .selectExpr(
            "*",
            f"{retention_days_expr('winner_id')} < {retention_days_expr('overruled_id')} AS winner_keeps_less",
        )
    )


def with_disposition(work_items: DataFrame) -> DataFrame:
    """Add the ``disposition`` of each table's aged rows, and ``keep_days`` for archives that expire."""
    return work_items.selectExpr(
        "*",
        """CASE WHEN keep_arch_days < 0 THEN 'purge_only' WHEN keep_arch_days = 0 THEN 'archive_forever'
            ELSE 'archive_with_expiry' END AS disposition""",
        "IF(keep_arch_days > 0, keep_arch_days, NULL) AS keep_days",
    )
