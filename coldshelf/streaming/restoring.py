"""Streaming job that serves restore requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coldshelf.jobs.journal import Run, open_run
from coldshelf.jobs.restore import ParquetRestorer
from coldshelf.operators.policies import Policies
from coldshelf.plans.requests import apply_request_order, get_requested_entries
from coldshelf.schemas import BIGINT, DATE, STRING, TIMESTAMP, struct
from coldshelf.sources.archive_reader import ParsedFiles
from coldshelf.sources.hot import HotDatabase
from coldshelf.sources.store import ArchiveRoot
from coldshelf.sources.versioned import VersionedTable
from coldshelf.streaming.batches import Checkpoint

_SERVED_REQUESTS_SCHEMA = struct(
    schemaname=STRING,
    tblname=STRING,
    content_date=DATE,
    request_id=BIGINT,
    as_of=TIMESTAMP,
    outcome=STRING,
    loaded_rows=BIGINT,
)


class _RequestRestorer(ParquetRestorer):
    """Handles all ``requests`` in a batch with a single restore run."""

    def __init__(
        self, database: HotDatabase, run: Run, policies: Policies, requests: DataFrame
    ):
        super().__init__(database, run, policies)
        self.requests = requests

    def plan(self, checked_entries: DataFrame, archives: ParsedFiles) -> DataFrame:
        build_base_plan = partial(super().plan, checked_entries, archives)
        if checked_entries.filter(
            "NOT listed AND NOT blsingle_tbl_arch AND refusal IS NULL"
        ).isEmpty():
            return build_base_plan()
        return apply_request_order(
            self.run.step("plan-at-once", build_base_plan), self.requests
        )


def get_served_requests_table(root: ArchiveRoot) -> VersionedTable:
    """Return the table that records, per batch, each requested slice's ``outcome`` and first eligible request."""
    return VersionedTable(root.spark, root.folder / "_served", _SERVED_REQUESTS_SCHEMA)


def serve_requests(
    requests: DataFrame,
    checkpoint: Checkpoint,
    database: HotDatabase,
    root: ArchiveRoot,
    policies: Policies,
) -> StreamingQuery:
    """Restore the requested slices as requests arrive.

    Each batch uses a single restore run, so overlapping requests share scans. The result matches sequential processing
    regardless of batch boundaries: a slice's hold starts at the first request that can restore it.
    """
    served_table = get_served_requests_table(root)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if served_table.has(tag) and Run.latest(root).finished:
            return
        with open_run(root, "restore-batch", {"batch": tag}) as run:
            entries = get_requested_entries(batch_df, root.catalog.read(), policies)
            served_table.append(
                _RequestRestorer(database, run, policies, batch_df)
                .carry_out(entries)
                .slices,
                tag,
            )

    return checkpoint.for_each_batch(requests, process_batch)
