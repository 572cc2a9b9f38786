"""Tests for streaming throttle state, using synthetic log lines."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from coldshelf.jobs.drills import InjectedFailure
from coldshelf.operators.throttle import throttle
from coldshelf.sources.folders import Folder
from coldshelf.sources.versioned import VersionedTable
from coldshelf.streaming.batches import Checkpoint
from coldshelf.streaming.throttle import throttle_stream
from tests.comparing import assert_same_rows, rows_of
from tests.shop import create_df

COLUMNS = "kind string, at timestamp, n long"
SETTINGS = ("kind", "at", "n", 60)


def lines(kind, *seconds):
    return [
        (kind, datetime(2024, 1, 1) + timedelta(seconds=second), n)
        for n, second in enumerate(seconds)
    ]


def test_batch_updates_only_its_own_state_keys_and_bursts_are_pre_aggregated(
    spark, tmp_path, monkeypatch
):
    first_batch = [line for i in range(50) for line in lines(f"kind {i}", 0, 30)]
    second_batch = (
        lines("kind 0", *(31 + step / 100 for step in range(20_000)))
        + lines("kind 1", 60)
        + lines("new", 40)
    )
    input_path = str(tmp_path / "inbox")
    checkpoint = Checkpoint(Folder(str(tmp_path / "checkpoint")))
    output_table = VersionedTable(
        spark, str(tmp_path / "passed"), create_df(spark, COLUMNS, []).schema
    )
    original_for_each_batch = Checkpoint.for_each_batch
    original_append = output_table.append
    started_queries = []

    def spy_for_each_batch(*args):
        started_queries.append(query := original_for_each_batch(*args))
        return query

    def append_then_fail(df, tag):
        original_append(df, tag)
        raise InjectedFailure

    def run_stream(*new_rows):
        if new_rows:
            create_df(spark, COLUMNS, new_rows).write.mode("append").parquet(input_path)
        stream_df = spark.readStream.schema(COLUMNS).parquet(input_path)
        throttle_stream(
            stream_df, checkpoint, output_table, *SETTINGS
        ).awaitTermination()

    run_stream(*first_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(output_table, "append", append_then_fail)
        run_stream(*second_batch)
    monkeypatch.setattr(Checkpoint, "for_each_batch", spy_for_each_batch)
    run_stream()

    progress = [
        batch
        for query in started_queries
        for batch in query.recentProgress
        if batch.stateOperators
    ]
    state_metrics = [batch.stateOperators[0] for batch in progress]
    assert [
        (metrics.numRowsUpdated, metrics.numRowsTotal) for metrics in state_metrics
    ] == [(2, 51), (0, 51)]
    assert all(batch.numInputRows <= 3 for batch in progress)
    assert_same_rows(
        rows_of(output_table.read()),
        rows_of(throttle(spark.read.parquet(input_path), *SETTINGS).drop("suppressed")),
    )
    assert len(list((tmp_path / "checkpoint/relay").iterdir())) == 1
