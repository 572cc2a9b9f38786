"""Resume interrupted runs using the job names and arguments recorded in their journals."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from coldshelf.database.jobs import archive_database, restore_database
from coldshelf.jobs.archive import run_archive
from coldshelf.jobs.by_database import Database
from coldshelf.jobs.expire import mark_expired, run_expiry
from coldshelf.jobs.jdbc_archive import archive_jdbc_database
from coldshelf.jobs.jdbc_restore import restore_jdbc_database
from coldshelf.jobs.journal import RootBusyError, Run
from coldshelf.jobs.purge import purge_verified, repair_double_restores
from coldshelf.jobs.restore import run_restore
from coldshelf.operators.policies import Policies
from coldshelf.sources.store import ArchiveRoot

_JOBS = {
    "archive": run_archive,
    "archive-database": archive_database,
    "archive-jdbc-database": archive_jdbc_database,
    "restore": run_restore,
    "restore-database": restore_database,
    "restore-jdbc-database": restore_jdbc_database,
    "expire": run_expiry,
    "mark-expired": mark_expired,
    "purge": purge_verified,
    "repair": repair_double_restores,
}


def resume(root: ArchiveRoot, database: Database | None = None) -> list[Run]:
    """Resume the root's interrupted runs with their original policies and arguments, and return those runs.

    ``database`` is required for runs that were started with one. Jobs that take DataFrames must be resumed by
    calling them again.
    """
    interrupted_runs = [run for run in Run.unfinished(root) if not run.open_attempts()]
    for run in interrupted_runs:
        _resume_run(run, database)
    return interrupted_runs


def _resume_run(run: Run, database: Database | None) -> None:
    root = run.root
    job = run.request["job"]
    arguments = run.request["arguments"]
    if job not in _JOBS or ("database" in arguments and database is None):
        raise RootBusyError(
            f"{job} run {run.name} was stopped; start it again as before, or abandon it"
        )
    parsers = {
        "database": lambda _: database,
        "policies": partial(Policies.from_json, root.spark),
        "as_of": datetime.fromisoformat,
        "through": date.fromisoformat,
    }
    parsed = {
        name: parsers[name](value)
        for name, value in arguments.items()
        if name in parsers and value is not None
    }
    _JOBS[job](root=root, **arguments | parsed)
