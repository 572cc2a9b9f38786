"""Select rows that have aged out. Counting, export and purge share one rule per policy."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from coldshelf.functions.dates import cutoff_date
from coldshelf.functions.digests import fingerprint, row_digest
from coldshelf.functions.sql_text import (
    any_of,
    bind_cutoff,
    case_when,
    identifier,
    literal,
    named,
    is_in,
    struct_of,
    in_date_range,
)
from coldshelf.joins import broadcast_if_small, union_all
from coldshelf.operators.policies import (
    Policies,
    Policy,
    runs_without_sql_error,
    try_policy_sql,
)
from coldshelf.operators.selection import normalize_listing
from coldshelf.schemas import SLICE, TABLE, RowKind
from coldshelf.session import configure_session, run_concurrently
from coldshelf.sources.hot import HotRows
from coldshelf.sources.scratch import stage

log = logging.getLogger(__name__)


def filter_aged_rows(
    df: DataFrame, date_column: str, amount: int, unit: str, today: date
) -> DataFrame:
    """Return the rows dated strictly before ``today`` minus the given age. Rows with a null date never age out."""
    configure_session(df.sparkSession)
    cutoff = cutoff_date(today, amount, unit)
    if cutoff is None:
        raise ValueError(f"{amount} {unit} is no age in DAY, MONTH or YEAR")
    return df.filter(f"{identifier(date_column)} < {literal(cutoff)}")


@dataclass(frozen=True)
class DueRule:
    """The predicates that select a policy's due rows. ``aged`` can be pushed down; ``condition`` is the residual.

    Tables in ``spared`` are excluded: their rows are never due, and the condition is not evaluated on them.
    """

    policy: Policy
    aged: str
    condition: str
    spared: Sequence[str] = ()

    @property
    def test(self) -> str:
        return f"{self.aged} AND IF({is_in('tblname', self.spared)}, false, {self.condition})"

    @property
    def day(self) -> str:
        return f"CAST({identifier(self.policy.date_clmn)} AS date)"


@dataclass(frozen=True)
class DueRows:
    """A hot table and the rules of the policies that apply to it."""

    kind: RowKind
    rows: DataFrame
    rules: Sequence[DueRule]

    def limited_to(self, policy_ids: Collection[int]) -> DueRows:
        return replace(
            self, rules=[rule for rule in self.rules if rule.policy.id in policy_ids]
        )

    def between(self, date_ranges: Mapping[int, tuple[date, date]]) -> DueRows:
        """Restrict to the given policies, each with an inclusive date range that prunes the scan."""
        rules = [
            replace(
                rule,
                aged=f"{rule.aged} AND {in_date_range(rule.policy.date_clmn, *date_ranges[rule.policy.id])}",
            )
            for rule in self.limited_to(date_ranges).rules
        ]
        return replace(self, rules=rules)

    def _aged(self) -> DataFrame:
        return self.rows.filter(any_of(rule.aged for rule in self.rules))

    def candidates(self, **values: str) -> DataFrame:
        """Return each row's slice key and ``data_id``, once for every policy under which it would be due.

        ``values`` are expressions over the row or its ``_payload``. Table ownership is resolved by a
        later join, which can then run on aggregated counts instead of rows.
        """
        exprs_by_schema: dict[str, list[str]] = {}
        for rule in self.rules:
            match_expr = f"IF({rule.test}, struct({rule.day} AS content_date, {rule.policy.id}L AS data_id), NULL)"
            exprs_by_schema.setdefault(rule.policy.schemaname, []).append(match_expr)
        array_exprs = {
            schema: f"array({', '.join(exprs)})"
            for schema, exprs in exprs_by_schema.items()
        }
        case_expr = case_when(
            "schemaname",
            array_exprs,
            "CAST(NULL AS array<struct<content_date:date,data_id:bigint>>)",
        )
        return (
            self._aged()
            .selectExpr("*", f"{struct_of(self.kind.payload.names)} AS _payload")
            .selectExpr(
                *TABLE,
                *(f"{value} AS {name}" for name, value in values.items()),
                f"{case_expr} AS _dues",
            )
            .selectExpr(*TABLE, "inline_outer(_dues)", *values)
            .filter("data_id IS NOT NULL")
        )

    def tally(self, *extra_columns: str) -> DataFrame:
        """Aggregate ``due_rows`` and their ``fingerprint`` by slice, policy and ``extra_columns``.

        If no policy keeps an archive, there is nothing to verify, so the payload is not read.
        """
        keeps_archive = any(rule.policy.keeps_archive for rule in self.rules)
        digest = row_digest("_payload", self.kind) if keeps_archive else "0L"
        return (
            self.candidates(digest=digest, **{name: name for name in extra_columns})
            .groupBy(*SLICE, "data_id", *extra_columns)
            .agg(*named(due_rows="count(*)", fingerprint=fingerprint("digest")))
            .selectExpr("*", f"{literal(self.kind.name)} AS kind")
        )

    def _memberships(self) -> Iterator[Column]:
        """Yield one join condition per date column in use, matching due rows to their ``_slice``."""
        for day_expr in sorted({rule.day for rule in self.rules}):
            predicates = {
                rule.policy.id: rule.test for rule in self.rules if rule.day == day_expr
            }
            yield expr(
                f"""schemaname = _slice.schemaname AND tblname = _slice.tblname
                AND {day_expr} = _slice.content_date AND {case_when("_slice.data_id", predicates)}"""
            )

    def within(self, slices: DataFrame) -> DataFrame:
        """Return the columns of ``slices`` with each due row's ``payload``. ``data_id`` gives each slice's policy."""
        keys = slices.selectExpr("struct(*) AS _slice")
        matched = union_all(
            self._aged().join(keys, join_condition)
            for join_condition in self._memberships()
        )
        return matched.selectExpr(
            "_slice.*", f"{struct_of(self.kind.payload.names)} AS payload"
        )

    def without(self, slices: DataFrame) -> DataFrame:
        """Return the hot table without the due rows of ``slices``. Other rows are kept, even from the same day."""
        keys = slices.selectExpr(f"{struct_of([*SLICE, 'data_id'])} AS _slice")
        remaining = self.rows
        for join_condition in self._memberships():
            remaining = remaining.join(keys, join_condition, "left_anti")
        return remaining


def _build_due_rule(
    policy: Policy, policies: Policies, df: DataFrame, today: date
) -> DueRule | None:
    cutoff = literal(policy.cutoff(today))
    in_schema = f"schemaname = {literal(policy.schemaname)}"
    age_predicate = f"{in_schema} AND {identifier(policy.date_clmn)} < {cutoff}"
    if policy.whole_table:
        return DueRule(policy, age_predicate, "true")
    if not policy.selects_records:
        return None
    # The CASE prevents evaluating the condition on other policies' tables, whose values could make it fail.
    condition = bind_cutoff(policy.condition_fmt, cutoff)
    rule = DueRule(
        policy,
        age_predicate,
        f"CASE WHEN {in_schema} AND {policies.matches(policy)} THEN {condition} END",
    )
    try:
        df.filter(rule.test)
    except AnalysisException as error:
        log.warning(
            "skipping the condition of policy %s: %s", policy.id, error.getCondition()
        )
        return None
    return rule


def apply_policies(
    hot_tables: HotRows, policies: Policies, today: date
) -> list[DueRows]:
    """Pair each hot table with the policies that have a cutoff and reference only columns it contains."""
    tables = []
    for kind, df in hot_tables.items():
        applicable = [
            policy
            for policy in policies
            if policy.has_age and policy.date_clmn in kind.date_columns
        ]
        rules = [_build_due_rule(policy, policies, df, today) for policy in applicable]
        tables.append(DueRows(kind, df, [rule for rule in rules if rule]))
    return tables


class _TableRange(NamedTuple):
    """The rows and table count of a contiguous range of source table names. The range filter is pushed down."""

    rows: DataFrame
    tables: int


def _check_or_bisect(rule: DueRule, suspects: _TableRange) -> list[_TableRange | str]:
    """Return ``[]`` if the condition runs without error, else the range's two halves or its only table's name."""
    if runs_without_sql_error(suspects.rows.selectExpr(rule.test)):
        return []
    df = suspects.rows
    lower_count = suspects.tables // 2
    (pivot,) = (
        df.select("tblname").distinct().orderBy("tblname").offset(lower_count).first()
    )
    below_pivot = f"tblname < {literal(pivot)}"
    halves = [
        _TableRange(df.filter(below_pivot), lower_count),
        _TableRange(df.filter(f"NOT {below_pivot}"), suspects.tables - lower_count),
    ]
    return halves if lower_count else [pivot]


def _exclude_failing_tables(rule: DueRule, df: DataFrame) -> DueRule:
    """Bisect to find the source tables on which the rule's condition raises an error, and exclude only those."""
    aged_df = df.filter(rule.aged)
    pending, failed_tables = [
        _TableRange(aged_df, aged_df.select("tblname").distinct().count())
    ], []
    while pending:
        results = run_concurrently(
            df.sparkSession,
            [partial(_check_or_bisect, rule, table_range) for table_range in pending],
        )
        pending = [
            item
            for result in results
            for item in result
            if isinstance(item, _TableRange)
        ]
        failed_tables += [
            item for result in results for item in result if isinstance(item, str)
        ]
    for name in failed_tables:
        log.warning(
            "skipping table %s, on which the condition of policy %s fails",
            name,
            rule.policy.id,
        )
    return replace(rule, spared=sorted(failed_tables))


def run_skipping_failed_conditions(
    tables: Sequence[DueRows], compute: Callable[[Sequence[DueRows]], DataFrame]
) -> DataFrame:
    """Run ``compute(tables)``, skipping source tables on which a condition raises. ``compute`` must execute its plan.

    All tables are tried together first, so a successful run has no overhead.
    """
    result = try_policy_sql(lambda: compute(tables))
    if result is not None:
        return result
    return compute(
        [
            replace(
                t, rules=[_exclude_failing_tables(rule, t.rows) for rule in t.rules]
            )
            for t in tables
        ]
    )


def find_rows_matching_conditions(
    tables: Sequence[DueRows], listing: DataFrame, policies: Policies
) -> DataFrame:
    """Return the ``row_id`` and slice key of each aged row in a listed table, once per matching record policy."""
    record_policy_schemas = {
        policy.id: policy.schemaname for policy in policies if policy.selects_records
    }
    listed_tables = broadcast_if_small(
        normalize_listing(listing).filter(
            is_in("schemaname", record_policy_schemas.values())
        )
    )

    def stage_matches(valid_tables: Sequence[DueRows]) -> DataFrame:
        df = union_all(
            table.candidates(row_id=identifier(table.kind.id_column))
            for table in valid_tables
        )
        return stage(
            df.join(listed_tables, TABLE, "left_semi").select(
                "data_id", *TABLE, "row_id", "content_date"
            ),
            "rows",
        )

    return run_skipping_failed_conditions(
        [table.limited_to(record_policy_schemas) for table in tables], stage_matches
    )


def aggregate_due_rows(
    tables: Sequence[DueRows], assignments: DataFrame, *extra_columns: str
) -> DataFrame:
    """Aggregate the due rows of all hot tables, keeping only the policy that owns each source table."""
    owners = assignments.select(*TABLE, "data_id")
    return union_all(table.tally(*extra_columns) for table in tables).join(
        owners, owners.columns, "left_semi"
    )


def due_slices(tables: Sequence[DueRows], assignments: DataFrame) -> DataFrame:
    """Return each slice that has due rows, with its policy, its hot table's ``kind`` and the ``due_rows`` count."""
    return run_skipping_failed_conditions(
        tables,
        lambda valid_tables: stage(
            aggregate_due_rows(valid_tables, assignments).drop("fingerprint"),
            "due-slices",
        ),
    )
