"""Streaming event throttle. Spark's state store holds one value per key: the second of the last accepted event.

Spark does not allow an aggregation before a stateful function in the same query, and without one, all events for a hot
key would go to a single Python worker. Two queries are therefore chained. The first pre-aggregates each batch in the
JVM to one event per key and second. The second passes only those timestamps to the per-key stateful function.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from coldshelf.functions.sql_text import identifier
from coldshelf.operators.throttle import BLOCK_SECONDS, NEVER, group_into_time_blocks
from coldshelf.schemas import BIGINT, struct
from coldshelf.sources.scratch import held, store_at
from coldshelf.sources.versioned import VersionedTable
from coldshelf.streaming.batches import Checkpoint


def _select_unthrottled_seconds(blocks: DataFrame, period: int) -> DataFrame:
    """Return each accepted event's ``key`` and ``second``. A key uses eight bytes per distinct second in the batch."""

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seconds = np.sort(
            np.concatenate([times for chunk in chunks for times in chunk["times"]])
        )
        last_accepted = state.get[0] if state.exists else NEVER
        accepted = []
        while (
            next_index := seconds.searchsorted(last_accepted + period, "right")
        ) < len(seconds):
            accepted.append(last_accepted := int(seconds[next_index]))
        if accepted:
            state.update((last_accepted,))
            yield pd.DataFrame({"key": [key[0]] * len(accepted), "second": accepted})

    output_schema = StructType([blocks.schema["key"], *struct(second=BIGINT)])
    by_key = blocks.selectExpr("key", "seconds.second AS times").groupBy("key")
    return by_key.applyInPandasWithState(
        update_state,
        output_schema,
        struct(last=BIGINT),
        "append",
        GroupStateTimeout.NoTimeout,
    )


def throttle_stream(
    events: DataFrame,
    checkpoint: Checkpoint,
    passed: VersionedTable,
    key: str,
    time: str,
    tiebreak: str,
    period: int,
) -> StreamingQuery:
    """Append to ``passed`` each event that is more than ``period`` whole seconds after its key's last accepted event.

    A batch reads and writes state only for its own keys. If batches arrive in time order, the result matches
    ``operators.throttle``. Events older than their key's last accepted event are suppressed, so state never expires
    and a redelivered batch emits nothing.
    """
    if period < 0:
        raise ValueError("the period cannot be negative")
    staging_folder = checkpoint.folder / "relay"
    state_checkpoint = Checkpoint(checkpoint.folder / "keys")

    def process_batch(batch_df: DataFrame, _tag: str) -> None:
        def emit(seconds: DataFrame, tag: str) -> None:
            # Materializing the seconds updates the state store, so it must run even if the events are already written.
            with held(seconds):
                accepted = blocks.selectExpr("key", "inline(seconds)").join(
                    seconds, ["key", "second"], "left_semi"
                )
                passed.append(
                    accepted.selectExpr(f"key AS {identifier(key)}", "first.*"), tag
                )

        with staging_folder.temporary("batch") as folder:
            blocks = store_at(
                group_into_time_blocks(batch_df, key, time, tiebreak, BLOCK_SECONDS),
                folder,
            )
            block_stream = passed.spark.readStream.schema(blocks.schema).parquet(
                f"{staging_folder.location}/*"
            )
            state_checkpoint.for_each_batch(
                _select_unthrottled_seconds(block_stream, period), emit
            ).awaitTermination()

    return checkpoint.for_each_batch(events, process_batch)
