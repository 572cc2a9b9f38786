import random
from datetime import date, datetime, timedelta

import pytest

from coldshelf.operators.calendars import (
    Schedule,
    count_backlog_per_slot,
    match_schedule_windows,
    get_scheduled_policy_ids,
)
from coldshelf.operators.policies import Policies
from coldshelf.operators.throttle import throttle
from coldshelf.sources.versioned import VersionedTable
from coldshelf.streaming.batches import replay
from coldshelf.streaming.throttle import throttle_stream
from tests.brute_force import expected
from tests.comparing import assert_same_rows, rows_of
from tests.shop import create_df, record_policy

MICROSECONDS_PER_HOUR = 3_600_000_000
EVENTS_SCHEMA = "k string, t timestamp, n bigint"


def generate_bursty_events(seed):
    """Generate events around the Unix epoch with skewed keys, timestamp ties, duplicates and nulls."""
    rng = random.Random(seed)
    start = datetime(1969, 12, 31, 23, 50)
    counts = {"flood": 3000, "": 150, "rare": 12, None: 3}
    events = [
        (key, start + timedelta(seconds=rng.randrange(6000) / 4), rng.randrange(50))
        for key, count in counts.items()
        for _ in range(count)
    ]
    return [*events, *events[::7], ("rare", None, 1)]


def test_suppressed_events_do_not_extend_throttle_period(spark):
    events = [
        ("k", datetime(2024, 1, 1) + timedelta(seconds=s), s)
        for s in (0, 30, 60, 61, 100, 121, 122)
    ]
    throttled_df = throttle(create_df(spark, EVENTS_SCHEMA, events), "k", "t", "n", 60)
    assert sorted(rows_of(throttled_df, "n", "suppressed")) == [
        (0, 2),
        (61, 2),
        (122, 0),
    ]


@pytest.mark.parametrize(
    ("period", "block_seconds"),
    [(0, 1), (7, 1), (7, 20), (60, 100), (60, 3600), (5000, 60)],
)
def test_throttle_is_independent_of_block_boundaries(spark, period, block_seconds):
    events = generate_bursty_events(period)
    throttled_df = throttle(
        create_df(spark, EVENTS_SCHEMA, events), "k", "t", "n", period, block_seconds
    )
    assert_same_rows(rows_of(throttled_df), expected.throttle(events, period))


def test_throttle_stream_keeps_state_across_restarts_and_suppresses_late_events(
    spark, tmp_path
):
    events = generate_bursty_events(1)
    late_event = ("flood", datetime(1960, 1, 1), -1)
    events_df = create_df(spark, EVENTS_SCHEMA, [*events, late_event])
    output_table = VersionedTable(spark, str(tmp_path / "passed"), events_df.schema)

    def start_query(stream, checkpoint):
        return throttle_stream(stream, checkpoint, output_table, "k", "t", "n", 7)

    replay(
        events_df, "IF(n < 0, 1e15BD::bigint, unix_micros(t))", start_query, redeliver=1
    )
    assert_same_rows(
        rows_of(output_table.read()),
        [event[:3] for event in expected.throttle(events, 7)],
    )


def test_window_spanning_midnight_is_assigned_to_start_date(spark):
    inside = [
        datetime(2024, 2, 29, 22),
        datetime(2024, 3, 1, 1),
        datetime(2024, 3, 1, 2),
    ]
    outside = [
        datetime(2024, 3, 1, 2, 0, 0, 1),
        datetime(2024, 2, 29, 1),
        datetime(2024, 2, 28, 23),
        None,
    ]
    df = create_df(spark, "t timestamp", [(time,) for time in inside + outside])
    schedules = [
        Schedule(
            1,
            True,
            "MONTH",
            [-1, 29, None],
            22 * MICROSECONDS_PER_HOUR,
            2 * MICROSECONDS_PER_HOUR,
        ),
        Schedule(2, True, "WEEK", [4], 0),
    ]
    assert_same_rows(
        rows_of(match_schedule_windows(df, "t", schedules)),
        [(time, 1, date(2024, 2, 29)) for time in inside],
    )
    assert match_schedule_windows(df, "t", []).isEmpty()


def test_row_is_assigned_to_first_slot_strictly_after_its_timestamp(spark):
    cases = {
        1: ("MONTH", [1, 15], date(2024, 2, 1)),
        2: ("MONTH", [31], date(2024, 3, 31)),
        3: ("MONTH", [-1], date(2024, 2, 29)),
        4: ("WEEK", [0], date(2024, 2, 4)),
        5: ("WEEK", [7, 9], date(2024, 2, 4)),
        6: ("WEEK", [9] * 7, date(2024, 2, 1)),
        7: ("MONTH", [32], None),
        8: ("YEAR", [], None),
    }
    schedules = [
        Schedule(policy_id, True, interval, days, 3 * MICROSECONDS_PER_HOUR)
        for policy_id, (interval, days, _) in cases.items()
    ]
    df = create_df(
        spark,
        "schemaname string, t timestamp",
        [("shop", datetime(2024, 1, 31, 3)), ("shop", None)],
    )
    backlog_df = count_backlog_per_slot(
        df, "t", schedules, Policies(spark, map(record_policy, cases))
    )
    actual = rows_of(backlog_df, "data_id", "date(slot)", "hour(slot)", "backlog_rows")
    assert_same_rows(
        actual,
        [(policy_id, day, 3, 1) for policy_id, (_, _, day) in cases.items() if day],
    )
    assert get_scheduled_policy_ids(spark, schedules, date(2024, 3, 31)) == {
        2,
        3,
        4,
        5,
        6,
    }
    assert get_scheduled_policy_ids(spark, [], date(2024, 3, 31)) == set()
