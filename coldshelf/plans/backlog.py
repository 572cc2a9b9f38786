"""Split a backlog of due slices into runs of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coldshelf.functions.sql_text import any_of, array_literal, case_when
from coldshelf.operators.ordering import with_running_total
from coldshelf.schemas import TABLE
from coldshelf.sources.scratch import stage


def _compute_run_boundaries(
    slice_offsets: DataFrame, shares: int
) -> dict[int, list[int]]:
    """Return, per policy, the starting row offset of each run followed by the total row count.

    Each boundary is derived from the slice in which the previous run's row budget ends. Two consecutive runs always
    exceed one budget, so this takes at most ``2 * shares`` lookups, each collecting one row per policy.
    """
    totals = dict(
        slice_offsets.filter("before = 0").select("data_id", "total").collect()
    )
    budgets = {
        policy_id: (total + shares - 1) // shares for policy_id, total in totals.items()
    }
    boundaries = {policy_id: [0] for policy_id in totals}
    pending_ids = list(totals)
    while pending_ids:
        ends = {
            policy_id: boundaries[policy_id][-1] + budgets[policy_id]
            for policy_id in pending_ids
        }
        exceeds_budget = any_of(
            f"data_id = {policy_id} AND before <= {end} AND after > {end}"
            for policy_id, end in ends.items()
        )
        boundary_slices = (
            slice_offsets.filter(exceeds_budget)
            .selectExpr("data_id", "before", "after")
            .collect()
        )
        for policy_id, start_offset, end_offset in boundary_slices:
            is_oversized = start_offset == boundaries[policy_id][-1]
            boundaries[policy_id].append(end_offset if is_oversized else start_offset)
        pending_ids = [row.data_id for row in boundary_slices]
    return {
        policy_id: sorted({*boundaries[policy_id], total})
        for policy_id, total in totals.items()
    }


def plan_backlog_runs(due_slices: DataFrame, shares: int = 10) -> DataFrame:
    """Assign each due slice a ``run_no``, oldest first, and add that run's row count as ``run_rows``.

    A policy's row budget per run is its due row count divided by ``shares``, rounded up. Slices are never
    split, so a slice that exceeds the budget gets its own run.
    """
    running_totals = with_running_total(
        due_slices, "data_id", ["content_date", *TABLE], "due_rows"
    )
    slice_offsets = stage(
        running_totals.selectExpr("*", "before + due_rows AS after"), "backlog"
    )
    boundary_arrays = {
        policy_id: array_literal(boundaries, "bigint")
        for policy_id, boundaries in _compute_run_boundaries(
            slice_offsets, shares
        ).items()
    }
    return (
        slice_offsets.selectExpr(
            "*", f"{case_when('data_id', boundary_arrays, 'array(0L)')} AS borders"
        )
        .selectExpr("*", "size(filter(borders, border -> border <= before)) AS run_no")
        .selectExpr(
            *due_slices.columns,
            "run_no",
            "borders[run_no] - borders[run_no - 1] AS run_rows",
        )
    )
