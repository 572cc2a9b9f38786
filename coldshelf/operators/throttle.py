"""Throttle events per key: emit an event only after a cooldown period since the last emitted one.

Whether an event is emitted depends on every earlier decision for its key, which would normally require one
task per key. However, the only state a time range needs is the last emitted timestamp, which can suppress
only the first ``period`` seconds of that range. Events are therefore partitioned into time blocks:

1. Aggregate events to one row per key and second, which bounds block size regardless of event volume.
2. For each block, map every possible first emitted timestamp to the resulting last emitted timestamp.
3. Fold over these small transition tables per key to find the last timestamp emitted before each block.
4. Replay each block's timestamps from that carried-over state.

The result is identical to a sequential scan, and a heavily skewed key is still distributed across as many
tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coldshelf.functions.sql_text import identifier, named, struct_of
from coldshelf.session import configure_session

NEVER = -(2**62)
"""Sentinel for the last emitted timestamp when no event has been emitted yet."""

BLOCK_SECONDS = 3600


def prepare_events(events: DataFrame, key: str, time: str) -> DataFrame:
    """Drop events with a null key or time, and add the time in whole epoch seconds as ``_second``."""
    configure_session(events.sparkSession)
    valid_events = events.filter(
        f"{identifier(key)} IS NOT NULL AND {identifier(time)} IS NOT NULL"
    )
    return valid_events.selectExpr(
        "*", f"unix_seconds(CAST({identifier(time)} AS timestamp)) AS _second"
    )


def group_into_time_blocks(
    events: DataFrame, key: str, time: str, tiebreak: str, block_size: int
) -> DataFrame:
    """Collect sorted ``seconds`` per ``key`` and time ``block``, each with its ``first`` event and ``events`` count."""
    return (
        prepare_events(events, key, time)
        .groupBy(*named(key=identifier(key), second="_second"))
        .agg(*named(first=f"min({struct_of([time, tiebreak])})", events="count(*)"))
        .groupBy("key", *named(block=f"second - pmod(second, {block_size})"))
        .agg(*named(seconds="sort_array(collect_list(struct(second, first, events)))"))
    )


def _compute_block_carryover(
    blocks: DataFrame, period: int, block_size: int
) -> DataFrame:
    """Compute the last timestamp emitted before each block. Skips blocks with no events near either boundary."""
    boundary_blocks = blocks.selectExpr(
        "key", "block", "seconds.second AS times"
    ).filter(
        f"array_min(times) < block + {period} OR array_max(times) >= block + {block_size - period}"
    )
    start_candidates = (
        f"slice(times, 1, size(filter(times, t -> t < block + {period})) + 1)"
    )
    last_emitted = (
        f"aggregate(times, opener, (last, t) -> IF(t > last + {period}, t, last))"
    )
    transitions = boundary_blocks.selectExpr(
        "key",
        "block",
        f"transform({start_candidates}, opener -> struct(opener, {last_emitted} AS closer)) AS outcomes",
    )
    prev_state = "element_at(carried, -1)"
    next_state = f"coalesce(get(filter(b.outcomes, o -> o.opener > {prev_state} + {period}), 0).closer, {prev_state})"
    fold_expr = f"aggregate(chain, array({NEVER}L), (carried, b) -> array_append(carried, {next_state}))"
    return (
        transitions.groupBy("key")
        .agg(*named(chain="sort_array(collect_list(struct(block, outcomes)))"))
        .selectExpr(
            "key",
            f"inline(zip_with(chain.block, {fold_expr}, (block, carried) -> struct(block, carried)))",
        )
    )


def throttle(
    events: DataFrame,
    key: str,
    time: str,
    tiebreak: str,
    period: int,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Emit the events that occur more than ``period`` whole seconds after the last emitted event for their key.

    Returns the key, time and tiebreak columns, and the number of events ``suppressed`` before the next emitted one.
    """
    if period < 0:
        raise ValueError("the period cannot be negative")
    block_size = max(block_seconds, period + 1)
    blocks = group_into_time_blocks(events, key, time, tiebreak, block_size)
    emitted_expr = f"""aggregate(seconds.second, array(coalesce(carried, {NEVER}L)),
        (passed, t) -> IF(t > element_at(passed, -1) + {period}, array_append(passed, t), passed))"""
    attribution_expr = "transform(seconds, s -> struct(array_max(filter(passed, p -> p <= s.second)) AS owner, s.first, s.events))"
    return (
        blocks.join(
            _compute_block_carryover(blocks, period, block_size),
            ["key", "block"],
            "left",
        )
        .selectExpr("key", "seconds", f"{emitted_expr} AS passed")
        .selectExpr("key", f"inline({attribution_expr})")
        .groupBy("key", "owner")
        .agg(*named(first="min(first)", suppressed="sum(events) - 1"))
        .selectExpr(f"key AS {identifier(key)}", "first.*", "suppressed")
    )
