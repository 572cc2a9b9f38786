"""Capacity planning: estimate archive size per slice and forecast data volume per policy."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from coldshelf.functions.dates import cutoff_date, truncate_to_month
from coldshelf.functions.sql_text import case_when, literal, named
from coldshelf.joins import union_all
from coldshelf.operators.aging import DueRows, apply_policies, due_slices
from coldshelf.operators.catalog import SHOULD_BE_HOT
from coldshelf.operators.policies import Policies, Policy
from coldshelf.operators.slices import to_sliced_rows
from coldshelf.schemas import SLICE, TABLE
from coldshelf.sources.folders import Folder
from coldshelf.sources.hot import HotRows
from coldshelf.sources.scratch import stage, store_at
from coldshelf.sources.store import ArchiveFileStore

_FIT_ITERATIONS = 3


def _approx_median_expr(value: str, frequency: str) -> str:
    """Build a SQL expression for the approximate median of ``value``, weighted by ``frequency``.

    Values are rounded to three significant digits to keep the aggregation state small regardless of input size.
    """
    return f"percentile(double(format_string('%.2e', {value})), 0.5, {frequency})"


def get_entries_with_size(catalog: DataFrame, store: ArchiveFileStore) -> DataFrame:
    """Return the catalog entries, live or not, that have a non-empty file, with its ``size_bytes``."""
    return catalog.join(store.sizes().filter("size_bytes > 0"), "file_name")


@dataclass(frozen=True)
class SizeModel:
    """Linear model of archive size: a fixed ``overhead`` plus a bytes-per-row rate for each schema.

    The two are fitted alternately using medians, so the fit is deterministic and robust to outliers such as
    truncated files and oversized notes. ``usual_rate`` is the fallback for schemas with no training data.
    """

    overhead: float | None
    usual_rate: float
    rates: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> SizeModel:
        """Fit the model on the ``schemaname``, ``content_rows`` and ``size_bytes`` columns."""
        counts = stage(
            training_df.groupBy("schemaname", "content_rows", "size_bytes").count(),
            "sizes",
        )
        non_empty = counts.filter("content_rows > 0")

        def build_rate_expr(overhead: float) -> str:
            return _approx_median_expr(
                f"(size_bytes - {overhead}D) / content_rows", "count * content_rows"
            )

        overhead = 0.0
        for _ in range(_FIT_ITERATIONS):
            rates = non_empty.groupBy("schemaname").agg(
                *named(rate=build_rate_expr(overhead or 0.0))
            )
            median_residual_expr = _approx_median_expr(
                "size_bytes - coalesce(rate, 0) * content_rows", "count"
            )
            overhead = (
                counts.join(rates, "schemaname", "left")
                .selectExpr(median_residual_expr)
                .first()[0]
            )
        default_rate = non_empty.selectExpr(build_rate_expr(overhead or 0.0)).first()[0]
        return cls(
            overhead,
            default_rate or 0.0,
            non_empty.groupBy("schemaname").agg(
                *named(rate=build_rate_expr(overhead or 0.0))
            ),
        )

    def save(self, folder: Folder) -> None:
        store_at(self.rates, folder / "rates")
        folder.create_json(
            "model.json", {"overhead": self.overhead, "usual_rate": self.usual_rate}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: Folder) -> SizeModel:
        rates = spark.read.schema("schemaname string, rate double").parquet(
            (folder / "rates").location
        )
        return cls(**folder.read_json("model.json"), rates=rates)

    def predict(self, slices: DataFrame) -> DataFrame:
        """Add ``predicted_bytes`` to slices with ``content_rows``. It is null only if the training data was empty."""
        size_expr = f"greatest({self.overhead}D + coalesce(rate, {self.usual_rate}D) * content_rows, 1D)"
        prediction_expr = "CAST(NULL AS double)" if self.overhead is None else size_expr
        slices_with_rates = slices.join(self.rates, "schemaname", "left")
        return slices_with_rates.selectExpr(
            *slices.columns, f"{prediction_expr} AS predicted_bytes"
        )


def _resolve_table_owners(
    get_work_list: Callable[[date], DataFrame], today: date, horizon: date
) -> DataFrame:
    """Map each table to the policy that owns it today, falling back to its owner at the forecast horizon."""
    candidates = union_all(
        get_work_list(day).selectExpr(*TABLE, "data_id", f"{literal(day)} AS day")
        for day in (today, horizon)
    )
    return stage(
        candidates.groupBy(*TABLE).agg(*named(data_id="min_by(data_id, day)")), "owners"
    )


def _count_rows_per_day(
    tables: Sequence[DueRows], owners: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count all-time ``rows`` per policy and content date, and those due or already archived (``leaving``)."""
    slice_keys = union_all(
        to_sliced_rows(table.rows, table.kind).drop("payload") for table in tables
    )
    count_dfs = [
        slice_keys.groupBy(*SLICE)
        .count()
        .join(owners, TABLE)
        .selectExpr("*", "count AS rows", "0 AS leaving"),
        due_slices(tables, owners).selectExpr("*", "0 AS rows", "due_rows AS leaving"),
        catalog.filter(f"NOT {SHOULD_BE_HOT}").selectExpr(
            "*", "content_rows AS rows", "content_rows AS leaving"
        ),
    ]
    counts = union_all(
        df.select("data_id", "content_date", "rows", "leaving") for df in count_dfs
    )
    return counts.groupBy("data_id", "content_date").agg(
        *named(rows="double(sum(rows))", leaving="double(sum(leaving))")
    )


def _forecast_daily_rows(
    daily_counts: DataFrame, today: date, horizon: date
) -> DataFrame:
    """Forecast daily row counts per policy from today to the horizon, using the trend of its complete months.

    The trend is a least-squares fit to each month's daily mean, treating empty months as zero. Existing
    future-dated rows, such as prices with an end date, count towards their month's forecast.
    """
    current_month = literal(today.replace(day=1))
    metrics = named(
        rows="sum(rows)", ahead=f"sum(IF(content_date >= {literal(today)}, rows, 0))"
    )
    monthly_counts = daily_counts.groupBy(
        "data_id", *named(month=truncate_to_month("content_date"))
    ).agg(*metrics)
    first_months = (
        monthly_counts.filter(f"month < {current_month}")
        .groupBy("data_id")
        .agg(*named(first="min(month)"))
    )
    midpoint = "unix_date(month) + (day(last_day(month)) - 1) / 2"
    daily_mean = "coalesce(rows, 0) / day(last_day(month))"
    trends = (
        first_months.selectExpr(
            "data_id",
            f"explode(sequence(first, {current_month} - 1, INTERVAL 1 MONTH)) AS month",
        )
        .join(monthly_counts, ["data_id", "month"], "left")
        .groupBy("data_id")
        .agg(
            *named(
                level=f"avg({daily_mean})",
                centre=f"avg({midpoint})",
                slope=f"coalesce(regr_slope({daily_mean}, {midpoint}), 0)",
            )
        )
    )
    existing_rows_per_day = f"coalesce(ahead, 0) / (datediff(last_day(month), greatest(month, {literal(today)})) + 1)"
    forecast_expr = f"greatest(level + slope * (unix_date(content_date) - centre) - {existing_rows_per_day}, 0) AS rows"
    return (
        trends.selectExpr(
            "*",
            f"explode(sequence({literal(today)}, {literal(horizon)})) AS content_date",
        )
        .selectExpr("*", f"{truncate_to_month('content_date')} AS month")
        .join(monthly_counts, ["data_id", "month"], "left")
        .selectExpr("data_id", "content_date", forecast_expr)
    )


def forecast_volume(
    policies: Policies,
    get_work_list: Callable[[date], DataFrame],
    hot: HotRows,
    catalog: DataFrame,
    store: ArchiveFileStore,
    today: date,
    months: int = 12,
) -> DataFrame:
    """Forecast hot rows, archived rows and archived bytes at each upcoming month start, per policy with data.

    ``get_work_list`` returns the work list for a date, which assigns tables to policies. Rows due by the last
    month leave the hot tables at the cutoff and expire from the archive after the retention period; all others
    stay hot. New rows follow the policy's trend and become due in the same proportion as its rows older than
    the cutoff. Holds are not modelled. Bytes are estimated from the policy's existing archives, or from all
    archives if it has none.
    """
    month_starts = [
        cutoff_date(today.replace(day=1), -offset, "MONTH")
        for offset in range(1, months + 1)
    ]

    def build_forecast_dates_expr(policy: Policy) -> str:
        cutoffs = [
            policy.cutoff(month_start) or date.min for month_start in month_starts
        ]
        pairs = (
            f"struct({literal(start)} AS forecast_date, {literal(cutoff)} AS cutoff)"
            for start, cutoff in zip(month_starts, cutoffs)
        )
        return f"array({', '.join(pairs)})"

    horizon = month_starts[-1]
    tables = apply_policies(hot, policies, horizon)
    daily_counts = stage(
        _count_rows_per_day(
            tables, _resolve_table_owners(get_work_list, today, horizon), catalog
        ),
        "daily-rows",
    )
    cutoff_expr = case_when(
        "data_id", {policy.id: literal(policy.cutoff(horizon)) for policy in policies}
    )
    due_ratio_expr = f"coalesce(try_divide(sum(leaving), sum(IF(content_date < {cutoff_expr}, rows, 0))), 0)"
    daily_forecast = _forecast_daily_rows(
        daily_counts, today, horizon - timedelta(days=1)
    ).join(
        daily_counts.groupBy("data_id").agg(
            *named(share=f"least({due_ratio_expr}, 1)")
        ),
        "data_id",
    )
    forecast_counts = daily_forecast.selectExpr(
        "data_id", "content_date", "rows", "rows * share", "true"
    )
    all_counts = daily_counts.selectExpr("*", "false AS is_new").union(forecast_counts)
    null_dates_expr = "CAST(NULL AS array<struct<forecast_date:date,cutoff:date>>)"
    dates_expr = case_when(
        "data_id",
        {policy.id: build_forecast_dates_expr(policy) for policy in policies},
        null_dates_expr,
    )
    within_retention = "keep_arch_days = 0 OR keep_arch_days > 0 AND datediff(forecast_date, content_date) <= keep_arch_days"
    volumes = (
        policies.attach(all_counts, "keep_arch_days")
        .selectExpr("*", f"inline({dates_expr})")
        .filter("NOT is_new OR content_date < forecast_date")
        .groupBy("data_id", "forecast_date")
        .agg(
            *named(
                new_rows="bigint(round(sum(IF(is_new, rows, 0))))",
                hot_rows="bigint(round(sum(rows - IF(content_date < cutoff, leaving, 0))))",
                archived_rows=f"bigint(round(sum(IF(content_date < cutoff AND ({within_retention}), leaving, 0))))",
            )
        )
    )
    entries_with_size = get_entries_with_size(catalog, store)
    rate_expr = "try_divide(sum(size_bytes), sum(content_rows))"
    default_rate = entries_with_size.selectExpr(rate_expr).first()[0]
    return volumes.join(
        entries_with_size.groupBy("data_id").agg(*named(rate=rate_expr)),
        "data_id",
        "left",
    ).selectExpr(
        *volumes.columns,
        f"bigint(round(archived_rows * coalesce(rate, {default_rate or 'NULL'}))) AS archived_bytes",
    )
