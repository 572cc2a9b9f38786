"""Select the archive and restore jobs for each type of hot database. All take the same arguments."""

from __future__ import annotations

from collections.abc import Callable

from coldshelf.database.jobs import archive_database, restore_database
from coldshelf.database.source import SqlDatabase
from coldshelf.jobs.archive import ArchiveReport, run_archive
from coldshelf.jobs.jdbc_archive import archive_jdbc_database
from coldshelf.jobs.jdbc_restore import restore_jdbc_database
from coldshelf.jobs.restore import RestoreReport, run_restore
from coldshelf.sources.hot import HotDatabase
from coldshelf.sources.jdbc_database import JdbcDatabase

Database = HotDatabase | JdbcDatabase | SqlDatabase


def get_archive_job(database: Database) -> Callable[..., ArchiveReport]:
    if isinstance(database, HotDatabase):
        return run_archive
    return (
        archive_jdbc_database
        if isinstance(database, JdbcDatabase)
        else archive_database
    )


def get_restore_job(database: Database) -> Callable[..., RestoreReport]:
    if isinstance(database, HotDatabase):
        return run_restore
    return (
        restore_jdbc_database
        if isinstance(database, JdbcDatabase)
        else restore_database
    )
