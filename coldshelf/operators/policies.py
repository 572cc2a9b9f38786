"""Retention policies: which tables age out, when, and how their data is archived or purged."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import cached_property
from typing import TypeVar

from pyspark.errors import IllegalArgumentException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from coldshelf.functions.dates import cutoff_date
from coldshelf.functions.names import NameFormat
from coldshelf.functions.sql_text import (
    array_literal,
    bind_cutoff,
    case_when,
    literal,
    is_in,
    type_name,
)
from coldshelf.joins import collect_settings
from coldshelf.schemas import POLICIES
from coldshelf.session import configure_session

Result = TypeVar("Result")

# SQLSTATE classes: unsupported feature, cardinality violation, data exception, syntax or name error, raised error.
_POLICY_ERROR_SQL_STATES = {"0A", "21", "22", "42", "P0"}


@dataclass(frozen=True)
class Policy:
    """One row of the policy table.

    ``entity`` is ``record`` (remove aged rows that match ``condition_fmt``) or ``table`` (also drop the
    table, which is selected by the query in ``condition_fmt`` if set, otherwise by the date in its name).
    ``keep_arch_days`` is negative to purge without archiving, 0 to retain archives indefinitely, and
    otherwise the retention period in days, counted from the archive's content date.
    """

    id: int
    schemaname: str
    tblname_pattern: str
    arch_data_after: int | None = None
    arch_interval_name: str = "DAY"
    keep_arch_days: int = 0
    entity: str = "table"
    condition_fmt: str | None = None
    date_clmn: str | None = None
    tblname_date_fmt_sbstr: str | None = None
    tblname_date_fmt_todate: str | None = None
    restore_template: str | None = None
    keep_restore_days: int | None = None

    def cutoff(self, today: date) -> date | None:
        """Return the cutoff date. Data dated strictly before it has aged out."""
        return cutoff_date(today, self.arch_data_after, self.arch_interval_name)

    @property
    def has_age(self) -> bool:
        return self.cutoff(date.max) is not None

    @property
    def whole_table(self) -> bool:
        return self.entity == "table"

    @property
    def keeps_archive(self) -> bool:
        return self.keep_arch_days >= 0

    @property
    def selects_records(self) -> bool:
        return self.entity == "record" and self.condition_fmt is not None

    @property
    def selects_by_name(self) -> bool:
        return self.whole_table and self.condition_fmt is None

    @property
    def selects_by_query(self) -> bool:
        return self.whole_table and self.condition_fmt is not None

    def ignoring_case(self) -> Policy:
        """Return a case-insensitive copy of the policy, for catalogs that lowercase all names."""
        date_regex = self.tblname_date_fmt_sbstr
        template = self.restore_template
        condition = self.condition_fmt
        if self.selects_by_query:
            condition = f"SELECT lower(CAST(tblname AS string)) AS tblname FROM {bind_cutoff(condition, ':cutoff')}"
        return replace(
            self,
            schemaname=self.schemaname.lower(),
            tblname_pattern=f"(?iu){self.tblname_pattern}",
            condition_fmt=condition,
            tblname_date_fmt_sbstr=date_regex and f"(?iu){date_regex}",
            restore_template=template and template.lower(),
        )


class Policies:
    """A snapshot of all policies, loaded once so that they stay consistent throughout a run.

    Their settings, patterns and conditions are inlined in the query plan as constants, which Spark compiles once.
    """

    def __init__(self, spark: SparkSession, policies: Iterable[Policy]):
        self.spark = configure_session(spark)
        self._policies = sorted(policies, key=lambda policy: policy.id)
        self._group_counts: dict[str | None, int | None] = {None: None}

    @classmethod
    def from_table(cls, table: DataFrame) -> Policies:
        return cls(
            table.sparkSession,
            (
                Policy(*row)
                for row in collect_settings(table.selectExpr(*POLICIES.names))
            ),
        )

    @classmethod
    def from_json(cls, spark: SparkSession, policy_dicts: Iterable[dict]) -> Policies:
        return cls(spark, (Policy(**policy) for policy in policy_dicts))

    def to_json(self) -> list[dict]:
        return [asdict(policy) for policy in self]

    def __iter__(self) -> Iterator[Policy]:
        return iter(self._policies)

    def __len__(self) -> int:
        return len(self._policies)

    def ignoring_case(self) -> Policies:
        """Return a copy with case-insensitive patterns and lowercased schema, template and queried table names."""
        return Policies(self.spark, map(Policy.ignoring_case, self))

    @property
    def schemas(self) -> set[str]:
        """The schemas that contain the policies' tables and templates."""
        templates = (
            policy.restore_template for policy in self if policy.restore_template
        )
        return {policy.schemaname for policy in self} | {
            template.partition(".")[0] for template in templates
        }

    def among(
        self, policy_ids: Collection[int] | None = None, entity: str | None = None
    ) -> list[Policy]:
        """Return the policies that match the optional id and entity filters."""
        return [
            p
            for p in self
            if (policy_ids is None or p.id in policy_ids) and entity in (None, p.entity)
        ]

    def ids(self) -> DataFrame:
        """Return one row per policy, with its id as ``data_id``, the column name used by all other tables."""
        return self.spark.sql(
            f"SELECT explode({array_literal([policy.id for policy in self], 'bigint')}) AS data_id"
        )

    @property
    def known(self) -> str:
        """SQL predicate that checks whether a row's ``data_id`` is a known policy id."""
        return is_in("data_id", (policy.id for policy in self))

    def setting(self, name: str, id_column: str = "data_id") -> str:
        """Build a SQL expression that looks up a policy attribute by id, yielding null for an unknown id."""
        map_entries = ", ".join(
            f"{policy.id}, {literal(getattr(policy, name))}" for policy in self
        )
        data_type = (
            type_name(POLICIES[name].dataType) if name in POLICIES.names else "boolean"
        )
        return f"CAST(map({map_entries}) AS map<bigint,{data_type}>)[{id_column}]"

    def attach(self, df: DataFrame, *names: str, **aliases: str) -> DataFrame:
        """Add the given policy attributes as columns, looked up by ``data_id`` without a join."""
        columns = {**{name: name for name in names}, **aliases}
        return df.selectExpr(
            "*",
            *(f"{self.setting(name)} AS {column}" for column, name in columns.items()),
        )

    @cached_property
    def _compile_pattern(self) -> Callable:
        return self.spark._jvm.java.util.regex.Pattern.compile

    def group_count(self, pattern: str | None) -> int | None:
        """Return the number of capture groups in a regex, or None if Spark would reject it."""
        if pattern not in self._group_counts:
            try:
                self._group_counts[pattern] = (
                    self._compile_pattern(pattern).matcher("").groupCount()
                )
            except IllegalArgumentException:
                self._group_counts[pattern] = None
        return self._group_counts[pattern]

    def matches(self, policy: Policy) -> str:
        """Build a SQL predicate that searches ``tblname`` for the policy's pattern. Invalid patterns never match."""
        if self.group_count(policy.tblname_pattern) is None:
            return "false"
        return f"tblname RLIKE {literal(policy.tblname_pattern)}"

    def name_format(self, policy: Policy) -> NameFormat | None:
        """Return the date format of the policy's table names, or None if the regex or format is missing or invalid."""
        if self.group_count(policy.tblname_date_fmt_sbstr) is None:
            return None
        return NameFormat.parse(policy.tblname_date_fmt_todate)


def explode_by_policy(
    df: DataFrame, predicates: Mapping[Policy, str], id_column: str = "data_id"
) -> DataFrame:
    """Emit each row once per policy whose schema and predicate it matches, adding the policy id. Does not shuffle."""
    id_exprs_by_schema: dict[str, list[str]] = {}
    for policy, predicate in predicates.items():
        id_exprs_by_schema.setdefault(policy.schemaname, []).append(
            f"IF({predicate}, {policy.id}L, NULL)"
        )
    id_arrays = {
        schema: f"array({', '.join(id_exprs)})"
        for schema, id_exprs in id_exprs_by_schema.items()
    }
    matched_ids_expr = case_when("schemaname", id_arrays, "CAST(NULL AS array<bigint>)")
    return (
        df.selectExpr("*", f"{matched_ids_expr} AS _passed")
        .selectExpr("* EXCEPT (_passed)", f"explode_outer(_passed) AS {id_column}")
        .filter(f"{id_column} IS NOT NULL")
    )


def try_policy_sql(compute: Callable[[], Result]) -> Result | None:
    """Return ``compute()``, or None if its SQLSTATE indicates a policy SQL error. Cluster failures propagate."""
    try:
        return compute()
    except PySparkException as error:
        if (error.getSqlState() or "")[:2] not in _POLICY_ERROR_SQL_STATES:
            raise
        return None


def runs_without_sql_error(df: DataFrame) -> bool:
    """Fully evaluate a DataFrame and return whether all rows were processed without a SQL error."""

    def evaluate() -> bool:
        df.write.format("noop").mode("append").save()
        return True

    return bool(try_policy_sql(evaluate))
