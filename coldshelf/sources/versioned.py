"""Parquet tables with atomic commits.

Spark cannot overwrite a Parquet table while reading from it, and partial writes must not be visible to readers.
Data files are therefore immutable: a write adds new files, then claims the next version number with a commit log
entry listing the added and removed files. Only one writer can claim a version; the others retry with the next one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from coldshelf.functions.sql_text import identifier
from coldshelf.joins import union_all
from coldshelf.session import PLAIN_TIMESTAMPS, configured
from coldshelf.sources.claims import claimed
from coldshelf.sources.clustering import Clustering
from coldshelf.sources.folders import NO_CHECKSUM_FILES, Folder, path_of

DATA_FILE_COLUMN = "_data_file"
"""The column added by ``read_with_files`` that holds the URI of each row's Parquet file."""

_MONTH_COLUMN = "_month"
_MONTH_FOLDER_PATTERN = re.compile(f"/{_MONTH_COLUMN}=([^/]+)/[^/]+$")
_PARTITION_FOLDERS_PATTERN = re.compile("(?:/[^/=]+=[^/]*)+/[^/]+$")


class Version(NamedTuple):
    number: int
    files: list[str]


class Commit(NamedTuple):
    """A commit log entry. ``thinned`` marks a delete: the added files contain only rows from the removed files."""

    tag: str
    added: Sequence[str] = ()
    removed: Sequence[str] = ()
    thinned: bool = False


class RowCountMismatchError(RuntimeError):
    """The number of rows to add or remove differs from the verified count. Nothing was committed."""


class ConcurrentModificationError(RuntimeError):
    """The rows to delete may have changed since they were verified. Nothing was committed."""


def list_parquet_files(source: Folder) -> list[str]:
    """Return the location of a single Parquet file, or of every file in a Parquet folder and its partitions."""
    if source.info().is_file:
        return [source.location]
    if not source.children():
        raise FileNotFoundError(f"no Parquet data at {source.location}")
    return [f"{source.location}/{name}" for name in source.partitioned_files()]


def _get_base_path(file: str) -> str | None:
    """Return the ``basePath`` needed to discover a linked file's partition columns, if it has any."""
    partition_match = not _MONTH_FOLDER_PATTERN.search(
        file
    ) and _PARTITION_FOLDERS_PATTERN.search(file)
    return file[: partition_match.start()] if partition_match else None


class VersionedTable:
    """A table that supports concurrent readers and writers.

    Writes are idempotent: each takes a ``tag`` and is a no-op if that tag is already committed, so a failed step is
    safe to retry. With ``by_month_of``, written files are partitioned by month and sorted by that column, so updating
    some months does not rewrite the others. ``clustering`` splits the partitions further.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Folder,
        schema: StructType,
        by_month_of: str | None = None,
        clustering: Clustering | None = None,
    ):
        self.clustering = clustering
        self.spark = spark
        self.folder = Folder.at(spark, location)
        self.schema = schema
        self._time = by_month_of and identifier(by_month_of)
        self._commits: list[Commit] = []

    def _history(self) -> list[Commit]:
        commits = list(self._commits)
        while log_entry := self.folder.read_json(
            f"versions/{len(commits) + 1:09d}.json"
        ):
            commits.append(Commit(**log_entry))
        self._commits = commits
        return commits

    def current(self) -> Version:
        history, files = self._history(), {}
        for commit in history:
            files |= dict.fromkeys(commit.removed, False) | dict.fromkeys(
                commit.added, True
            )
        return Version(
            len(history), [file for file, is_active in files.items() if is_active]
        )

    def retired_files(self) -> list[str]:
        """Return the files written by this table that are no longer part of it."""
        removed = {file for commit in self._history() for file in commit.removed}
        return sorted(filter(self._owns, removed))

    def has(self, tag: str) -> bool:
        return any(commit.tag == tag for commit in self._history())

    def scan(self, files: Sequence[str] | None, *extra_exprs: str) -> DataFrame:
        """Read the table's columns plus ``extra_exprs``, which may reference ``_metadata``."""
        files_by_base_path = defaultdict(list)
        for file in self.current().files if files is None else files:
            files_by_base_path[_get_base_path(file)].append(file)
        scans = (
            self.spark.read.schema(self.schema)
            .options(**{"basePath": base_path} if base_path else {})
            .parquet(*group)
            for base_path, group in (files_by_base_path or {None: []}).items()
        )
        return union_all(
            scan.selectExpr(*map(identifier, self.schema.names), *extra_exprs)
            for scan in scans
        )

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or the given files. Later commits do not affect the result."""
        return self.scan(files)

    def read_with_files(self, files: Sequence[str] | None = None) -> DataFrame:
        return self.scan(files, f"_metadata.file_path AS {DATA_FILE_COLUMN}")

    def read_added(self, since: Version) -> DataFrame:
        """Read the current files that were added after version ``since``."""
        previous_files = set(since.files)
        return self.read(
            [file for file in self.current().files if file not in previous_files]
        )

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows written by the commit with the given tag."""
        return self.read(
            [
                file
                for commit in self._history()
                if commit.tag == tag
                for file in commit.added
            ]
        )

    def link(self, source: str | Folder, tag: str) -> None:
        """Register existing Parquet data, partitioned or not, without copying it. The source is never modified."""
        if not self.has(tag):
            self._commit(Commit(tag, list_parquet_files(Folder.at(self.spark, source))))

    def append(
        self,
        df: DataFrame,
        tag: str,
        expect_rows: int | None = None,
        gathered: bool = False,
    ) -> None:
        if not self.has(tag):
            new_files = self._write(df, gathered, expect_rows)
            if (
                expect_rows is not None
                and (count := self.read(new_files).count()) != expect_rows
            ):
                raise RowCountMismatchError(
                    f"{self.folder.location}: {count} rows were added instead of {expect_rows}"
                )
            self._commit(Commit(tag, new_files))

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        tag: str,
        months_of: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``transform(df)``, or at least the months present in ``months_of``."""
        if self.has(tag):
            return
        by_month = self._time and months_of is not None
        months = (
            {month for (month,) in months_of.select(self._month).distinct().collect()}
            if by_month
            else None
        )

        def get_affected_files(files: list[str]) -> list[str]:
            matches = ((file, _MONTH_FOLDER_PATTERN.search(file)) for file in files)
            return [
                file
                for file, match in matches
                if months is None or not match or match[1] in months
            ]

        while months != set() and not self.has(tag):
            with claimed(self.folder.location, lambda: ["all files"]):
                files = get_affected_files(self.current().files)
                new_files = self._write(transform(self.read(files)), gathered=True)
                self._commit(
                    Commit(tag, new_files, files),
                    lambda current: get_affected_files(current) == files,
                )

    def rewrite(
        self,
        removals: Mapping[str, int | None],
        transform: Callable[[DataFrame], DataFrame],
        tag: str,
        expect_removed: int,
    ) -> None:
        """Delete rows by rewriting only the affected files, so cost scales with the delete rather than the table.

        ``removals`` maps each ``DATA_FILE_COLUMN`` value to the number of rows to delete, if known. Fully deleted files
        are dropped from the table without a rewrite. Concurrent appends and deletes are preserved.
        """
        deletes = {
            path_of(unquote(uri)): row_count for uri, row_count in removals.items()
        }
        target_files = {
            file
            for commit in self._history()
            for file in commit.added
            if path_of(file) in deletes
        }
        while removals and not self.has(tag):
            with claimed(
                self.folder.location, lambda: self._successors(target_files)
            ) as files:
                row_counts = self._row_counts(files)
                to_rewrite = [
                    f
                    for f in sorted(files)
                    if row_counts.get(path_of(f), 0) != deletes.get(path_of(f))
                ]
                n_kept = sum(row_counts.values()) - expect_removed
                groups = (
                    self._thinning_groups(to_rewrite, row_counts, n_kept)
                    if expect_removed
                    else [(to_rewrite, n_kept)]
                )
                writes = (
                    self._write(transform(self.read(group)), count=count)
                    for group, count in groups
                    if group
                )
                new_files = list(chain.from_iterable(writes))
                removed = sum(row_counts.values()) - sum(
                    self._row_counts(new_files).values()
                )
                if removed != expect_removed:
                    error = (
                        RowCountMismatchError
                        if files == target_files
                        else ConcurrentModificationError
                    )
                    raise error(
                        f"{self.folder.location}: {removed} rows would be removed instead of {expect_removed}"
                    )
                self._commit(
                    Commit(tag, new_files, sorted(files), thinned=True), files.issubset
                )

    def clear(self, tag: str) -> None:
        if files := self.current().files:
            self._commit(Commit(tag, removed=files))

    @property
    def _month(self) -> Column:
        return expr(
            f"coalesce(string(year({self._time}) * 100 + month({self._time})), 'none')"
        )

    def _owns(self, file: str) -> bool:
        return file.startswith(f"{self.folder.location}/")

    def _thinning_groups(
        self, files: list[str], counts: Mapping[str, int], n_kept: int
    ) -> list[tuple[list[str], int]]:
        """Group files for rewriting, each group with an upper bound on the rows that need range partitioning.

        Files written by this table are already clustered and remain so after a delete, so their rows are not shuffled.
        """
        if not (self.clustering and self.clustering.needs_ranges(n_kept)):
            return [(files, n_kept)]
        linked_files = [file for file in files if not self._owns(file)]
        linked_row_count = sum(counts.get(path_of(file), 0) for file in linked_files)
        return [
            (list(filter(self._owns, files)), 0),
            (linked_files, min(linked_row_count, n_kept)),
        ]

    def _successors(self, files: set[str]) -> set[str]:
        """Return the current files that hold the remaining rows of ``files`` after any later deletes."""
        for commit in [] if files.issubset(self.current().files) else self._history():
            if not files.isdisjoint(commit.removed):
                if not commit.thinned:
                    raise ConcurrentModificationError(
                        f"{self.folder.location} was edited by {commit.tag}"
                    )
                files = files.difference(commit.removed).union(commit.added)
        return files

    def _row_counts(self, files: Collection[str]) -> dict[str, int]:
        """Return the row count per file path. Only the Parquet footers are read."""
        counts = (
            self.read_with_files(sorted(files))
            .groupBy(DATA_FILE_COLUMN)
            .count()
            .collect()
            if files
            else []
        )
        return {path_of(unquote(uri)): row_count for uri, row_count in counts}

    def _write(
        self, df: DataFrame, gathered: bool = False, count: int | None = None
    ) -> list[str]:
        """Write new data files and return their locations.

        ``gathered`` adds a shuffle to produce fewer files per month. ``count`` is the number of rows that need range
        partitioning and defaults to all of them.
        """
        target = self.folder.fresh("data")
        df = df.to(self.schema)
        clustering = self.clustering
        if self._time:
            df = df.withColumn(_MONTH_COLUMN, self._month)
            if clustering and clustering.needs_ranges(
                count := df.count() if count is None else count
            ):
                df = clustering.in_ranges(df, count)
            elif gathered:
                df = df.hint("rebalance", _MONTH_COLUMN)
            # Precompute the sort keys as columns, or Spark would re-evaluate their expressions for every comparison.
            sort_keys = {
                f"_key_{n}": key
                for n, key in enumerate(clustering.order if clustering else [])
            }
            df = (
                df.withColumns(sort_keys)
                .sortWithinPartitions(_MONTH_COLUMN, *sort_keys, self._time)
                .drop(*sort_keys)
            )
        writer = df.write.options(
            **NO_CHECKSUM_FILES,
            maxRecordsPerFile=clustering.file_rows if clustering else 0,
        )
        with configured(df.sparkSession, PLAIN_TIMESTAMPS):
            writer.parquet(target.location, partitionBy=self._time and _MONTH_COLUMN)
        return list_parquet_files(target)

    def _commit(
        self,
        commit: Commit,
        can_commit: Callable[[list[str]], bool] = lambda files: True,
    ) -> None:
        """Commit as the next version, unless the tag is already used or the current files conflict with the commit."""
        while can_commit((base := self.current()).files) and not self.has(commit.tag):
            with suppress(FileExistsError):
                return self.folder.create_json(
                    f"versions/{base.number + 1:09d}.json", commit._asdict()
                )
