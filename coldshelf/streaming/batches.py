"""Helpers for processing a stream in micro-batches and replaying a table as a stream."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coldshelf.jobs.drills import FailureInjector
from coldshelf.jobs.journal import Listener
from coldshelf.session import PLAIN_TIMESTAMPS, configured
from coldshelf.sources.folders import NO_CHECKSUM_FILES, Folder
from coldshelf.sources.scratch import create_scratch_folder

BATCH_APPLIED = "batch_applied"

_BATCH_COLUMN = "_replay_batch"

# Keep row groups small: they cannot be split across tasks, and most of a batch comes from a few source files.
_ROW_GROUP_BYTES = 8 << 20


@dataclass(frozen=True)
class Checkpoint:
    """The checkpoint location and trigger of a streaming query.

    By default the query processes all available data and stops. ``listener`` is notified after each batch's
    output is written and before Spark commits the batch.
    """

    folder: Folder
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    listener: Listener | None = None

    def writer(self, stream: DataFrame, mode: str = "append") -> DataStreamWriter:
        location = (self.folder / "progress").location
        return (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", location)
            .trigger(**self.trigger)
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. ``process_batch`` receives each batch and a tag that is stable across redeliveries."""
        stream_id = self.folder.remember("stream", lambda: uuid.uuid4().hex[:12])

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, f"{stream_id}-{batch_id}")
            if self.listener:
                self.listener(BATCH_APPLIED)

        return self.writer(stream, mode).foreachBatch(handle_batch).start()


def _write_batches(
    rows: DataFrame, batch_expr: str, num_batches: int, target: Folder
) -> list[Folder]:
    """Write each batch to its own folder in a single scan. Tasks keep one file open per batch to avoid a sort."""
    # Spark falls back to sorting as soon as this limit is reached.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)}
    with configured(rows.sparkSession, PLAIN_TIMESTAMPS | writer_conf):
        writer = rows.selectExpr("*", f"{batch_expr} AS {_BATCH_COLUMN}").write.options(
            **NO_CHECKSUM_FILES
        )
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            target.location, partitionBy=_BATCH_COLUMN
        )
    return [target / f"{_BATCH_COLUMN}={index}" for index in range(num_batches)]


def replay(
    rows: DataFrame,
    arrival: str,
    start: Callable[[DataFrame, Checkpoint], StreamingQuery],
    num_batches: int = 3,
    redeliver: int | None = None,
) -> None:
    """Replay a table through a streaming job in roughly equal batches, in ascending ``arrival`` order.

    This backfills a new streaming job from historical data and tests its recovery: the job stops after each batch
    and restarts from its checkpoint. The batch at index ``redeliver`` fails after it is applied but before Spark
    commits it, so it is delivered twice. ``arrival`` is an integer expression; nulls come first.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "replay")
    input_folder = folder / "inbox"
    checkpoint_folder = folder / "checkpoint"
    quantiles = ", ".join(f"{index / num_batches}D" for index in range(1, num_batches))
    bounds = (
        quantiles
        and rows.selectExpr(
            f"percentile_approx({arrival}, array({quantiles}), 100)"
        ).first()[0]
    ) or []
    batch_expr = " + ".join(
        ["0", *(f"IF({arrival} > {bound}, 1, 0)" for bound in bounds)]
    )

    def run_query(listener: Listener | None = None) -> None:
        stream = spark.readStream.schema(rows.schema).parquet(
            input_folder.location, recursiveFileLookup=True
        )
        start(
            stream, Checkpoint(checkpoint_folder, listener=listener)
        ).awaitTermination()

    for index, staging_folder in enumerate(
        _write_batches(rows, batch_expr, len(bounds) + 1, folder / "batches")
    ):
        if not staging_folder.data_files():
            rows.limit(0).write.parquet(staging_folder.location)
        batch_folder = input_folder / str(index)
        batch_folder.make()
        for file in staging_folder.data_files():
            staging_folder.deliver(batch_folder, file.base_name)
        if index == redeliver:
            injector = FailureInjector(BATCH_APPLIED)
            try:
                run_query(injector)
            except StreamingQueryException:
                if not injector.stopped:
                    raise
        run_query()
