"""Run journal that tracks the jobs on an archive root and their progress.

A job checkpoints the result of each step in its run folder and tags each table change with the run's name.
When restarted with the same arguments, it resumes from those checkpoints and tags. Run folders are retained
as an audit trail of each run's inputs and actions.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, suppress
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coldshelf.sources.folders import NO_CHECKSUM_FILES, Folder
from coldshelf.sources.store import ArchiveRoot

log = logging.getLogger(__name__)

Listener = Callable[[str], None]
"""Callback invoked with the name of each milestone a job reaches. If it raises, the job stops at that milestone."""


class RootBusyError(RuntimeError):
    """A conflicting job is running on the archive root, or was interrupted and has not been resumed."""


class Run:
    """A single run of a job, which may span multiple attempts."""

    def __init__(self, root: ArchiveRoot, name: str, listener: Listener | None = None):
        self.root = root
        self.name = name
        self.folder = root.folder / "_runs" / name
        self._listener = listener

    @classmethod
    def latest(cls, root: ArchiveRoot) -> Run | None:
        runs = (
            cls(root, child.base_name)
            for child in reversed(root.folder.children("_runs"))
        )
        return next((run for run in runs if run.request), None)

    @classmethod
    def unfinished(cls, root: ArchiveRoot) -> list[Run]:
        latest = cls.latest(root)
        return latest.still_open() if latest else []

    @property
    def request(self) -> dict | None:
        """The ``job``, its ``arguments``, its locked ``policy_ids``, and the runs open when it started (``beside``)."""
        return self.folder.read_json("request.json")

    def still_open(self) -> list[Run]:
        """Return the unfinished runs up to and including this one."""
        runs = (Run(self.root, name) for name in [*self.request["beside"], self.name])
        return [run for run in runs if not run.finished]

    def refusal(self) -> RootBusyError:
        """Build the error explaining why this unfinished run blocks another from starting."""
        if self.open_attempts():
            return RootBusyError(
                f"run {self.name} is in progress; unlock it if its process is gone"
            )
        return RootBusyError(
            f"{self.request['job']} run {self.name} was stopped; resume or abandon it first"
        )

    @property
    def finished(self) -> bool:
        return self.folder.info("finished.json").is_file

    @property
    def state(self) -> str:
        if self.finished:
            return self.folder.read_json("finished.json")["how"]
        return "in progress" if self.open_attempts() else "stopped"

    def finish(self, status: str) -> None:
        self.folder.create_json("finished.json", {"how": status})

    def open_attempts(self) -> list[Folder]:
        """Return the attempts that are still running or whose process was killed."""
        attempts = [
            self.folder / "attempts" / child.base_name
            for child in self.folder.children("attempts")
        ]
        return [
            attempt for attempt in attempts if not attempt.info("ended.json").is_file
        ]

    @property
    def resumed(self) -> bool:
        return len(self.folder.children("attempts")) > 1

    def tag(self, operation: str) -> str:
        return f"{self.name}-{operation}"

    def remember(self, name: str, compute: Callable[[], Any]) -> Any:
        """Compute and checkpoint a small JSON value. Later attempts reuse the stored value."""
        return self.folder.remember(name, compute)

    def step(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and checkpoint a DataFrame for reuse by later attempts. Partially written output is never used."""

        def write_checkpoint() -> dict:
            df, target = compute(), self.folder.fresh(name)
            df.write.options(**NO_CHECKSUM_FILES).parquet(target.location)
            return {
                "folder": self.folder.relative(target),
                "schema": df.schema.jsonValue(),
            }

        self.remember(name, write_checkpoint)
        return self.result_of(name)

    def result_of(self, step: str) -> DataFrame:
        schema = StructType.fromJson(
            self.folder.read_json(f"{step}.json")["value"]["schema"]
        )
        return self.root.spark.read.schema(schema).parquet(
            self.location_of(step).location
        )

    def location_of(self, step: str) -> Folder:
        return self.folder / self.folder.read_json(f"{step}.json")["value"]["folder"]

    def reached(self, milestone: str) -> None:
        log.info("run %s: %s", self.name, milestone)
        if self._listener:
            self._listener(milestone)


def _get_or_create_run_name(root: ArchiveRoot, request: dict) -> str:
    """Return the name of the unfinished run matching ``request``, or create a run if no unfinished run conflicts.

    Only one request can claim the next run number, so every new run has been checked against all earlier ones.
    """
    while True:
        latest = Run.latest(root)
        open_runs = latest.still_open() if latest else []
        for other in open_runs:
            if request.items() <= other.request.items():
                return other.name
            locked_ids = other.request["policy_ids"]
            requested_ids = request["policy_ids"]
            if (
                locked_ids is None
                or requested_ids is None
                or set(locked_ids) & set(requested_ids)
            ):
                raise other.refusal()
        run = Run(root, f"{int(latest.name) + 1 if latest else 1:09d}")
        with suppress(FileExistsError):
            run.folder.create_json(
                "request.json",
                {**request, "beside": [other.name for other in open_runs]},
            )
            return run.name


@contextmanager
def open_run(
    root: ArchiveRoot,
    job: str,
    arguments: dict,
    listener: Listener | None = None,
    policy_ids: Collection[int] | None = None,
) -> Iterator[Run]:
    """Start a run, or resume a stopped run with the same job and arguments.

    Runs that lock disjoint ``policy_ids`` can share a root. Any other run needs exclusive access, so archiving never
    overlaps with a restore or an expiry.
    """
    request = {
        "job": job,
        "arguments": arguments,
        "policy_ids": None if policy_ids is None else sorted(policy_ids),
    }
    run = Run(
        root,
        _get_or_create_run_name(root, json.loads(json.dumps(request, default=str))),
        listener,
    )
    attempt = (
        run.folder / "attempts" / f"{len(run.folder.children('attempts')) + 1:03d}"
    )
    try:
        if run.open_attempts() or run.finished:
            raise FileExistsError
        attempt.create_json(
            "began.json", {"application": root.spark.sparkContext.applicationId}
        )
    except FileExistsError:
        raise run.refusal() from None
    try:
        yield run
        run.finish("completed")
    finally:
        attempt.create_json("ended.json", {})


def _find_unfinished_run(root: ArchiveRoot, name: str | None) -> Run | None:
    runs = [
        run
        for run in Run.unfinished(root)
        if name is None or int(name) == int(run.name)
    ]
    if len(runs) > 1:
        raise RootBusyError(
            f"name one of the unfinished runs: {', '.join(run.name for run in runs)}"
        )
    return runs[0] if runs else None


def unlock_run(root: ArchiveRoot, name: str | None = None) -> None:
    """Unlock a run whose process has died so that it can be resumed. Defaults to the only unfinished run."""
    if run := _find_unfinished_run(root, name):
        for attempt in run.open_attempts():
            attempt.create_json("ended.json", {"unlocked": True})


def abandon_run(root: ArchiveRoot, name: str | None = None) -> None:
    """Abandon the named (or only) stopped run. No rows are lost, but later runs may report its slices as conflicts."""
    if run := _find_unfinished_run(root, name):
        if run.open_attempts():
            raise run.refusal()
        run.finish("abandoned")
