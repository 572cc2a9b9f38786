"""Read and update any number of catalog tables with the same layout in a single scan and a single write.

Each update stages its files and persists its plan before altering the tables, so an interrupted update can be completed
by retrying it. Appends only add files. A file whose rows are all deleted is not read, and a fully deleted partition is
just dropped from its table. Existing data files are never modified or deleted, so a partially deleted partition moves
to a new folder, along with copies of its unaffected files. The old files become ``reclaimable``.
"""

from __future__ import annotations

import posixpath
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from coldshelf.functions.sql_text import identifier, literal
from coldshelf.joins import broadcast_if_small, create_local_df
from coldshelf.schemas import INT, STRING, TABLE, RowKind, struct
from coldshelf.session import run_concurrently, get_task_count
from coldshelf.sources.folders import NO_CHECKSUM_FILES, Folder, path_of
from coldshelf.sources.metastore import Metastore, Partition, TableLayout, Table
from coldshelf.sources.tasks import map_rows
from coldshelf.sources.versioned import (
    DATA_FILE_COLUMN,
    ConcurrentModificationError,
    RowCountMismatchError,
)

# Up to this many folders, listing on the driver is faster than launching a Spark job.
_PARALLEL_LISTING_THRESHOLD = 128

_STRING_ARRAY = ArrayType(STRING)


class PartitionReplacedError(RuntimeError):
    """A concurrent writer overwrote, moved or dropped a partition during its rewrite. The run should be abandoned."""


class _PartitionUpdate(NamedTuple):
    """A planned update: the partition as it was read (``old``), its new ``location`` and the row count there (``rows``).

    If ``added`` lists the staged files, they are appended to the partition and its location does not change.
    """

    old: Partition
    location: str
    rows: int
    added: Sequence[str] = ()


def _list_folders(rows: Iterable[dict]) -> Iterator[dict]:
    for row in rows:
        yield row | {
            "files": [
                child.base_name
                for child in Folder(row["location"]).data_files()
                if child.is_file
            ]
        }


def _list_files_by_location(
    spark: SparkSession, locations: Collection[str]
) -> dict[str, list[str]]:
    """Return the names of the data files in each folder."""
    folders = [{"location": location} for location in locations]
    if len(folders) > _PARALLEL_LISTING_THRESHOLD:
        folders_df = create_local_df(
            spark, map(dict.values, folders), struct(location=STRING)
        ).repartition(get_task_count(spark))
        listings = map_rows(
            folders_df, _list_folders, struct(location=STRING, files=_STRING_ARRAY)
        ).collect()
    else:
        listings = _list_folders(folders)
    return {row["location"]: row["files"] for row in listings}


def attach_file_listings(
    spark: SparkSession, partitions: Sequence[Partition]
) -> list[Partition]:
    """Return the partitions with ``files`` set to the current listing of their folders."""
    files_by_location = _list_files_by_location(
        spark, {partition.location for partition in partitions} - {None}
    )
    return [
        partition._replace(files=files_by_location.get(partition.location, []))
        for partition in partitions
    ]


def _transfer_files(
    spark: SparkSession,
    transfer_func: Callable[[Folder, Folder, str], None],
    files: Sequence[tuple[str, str, str]],
) -> None:
    """Run ``transfer_func`` on the executors for each ``(source folder, target folder, file name)`` tuple."""

    def transfer_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            transfer_func(Folder(row["source"]), Folder(row["target"]), row["name"])
            yield row

    if files:
        files_df = create_local_df(
            spark, files, struct(source=STRING, target=STRING, name=STRING)
        )
        repartitioned_df = files_df.repartition(min(len(files), get_task_count(spark)))
        map_rows(
            repartitioned_df, transfer_partition, struct(name=STRING)
        ).write.format("noop").mode("append").save()


def _filter_partition_files(partition: Partition, paths: Collection[str]) -> Partition:
    """Return the partition with its files restricted to those in ``paths``."""
    folder = path_of(partition.location)
    return partition._replace(
        files=[name for name in partition.files if f"{folder}/{name}" in paths]
    )


class TableGroup:
    """Presents its ``members`` as a single hot table that accepts the same writes as a ``VersionedTable``.

    Each member is a source table of the same name. The exception is a container table (``holder``), which stores
    multiple source tables using its own ``schemaname`` and ``tblname`` columns and is always the only member. New
    partitions and update plans are written to ``folder``. ``partition_days`` defines derived date columns, computed
    once per partition from its values and never stored in a table.
    """

    def __init__(
        self,
        metastore: Metastore,
        kind: RowKind,
        layout: TableLayout,
        list_members: Callable[[], list[Table]],
        folder: Folder,
        holder: Sequence[str] | None = None,
        partition_days: Mapping[str, str] | None = None,
    ):
        self.spark = metastore.spark
        self.kind = kind
        self.shape = layout
        self.folder = folder
        self.holder = holder
        self.members = list_members
        self._metastore = metastore
        self._partition_days = partition_days or {}
        self._stored = StructType(
            [
                column
                for column in layout.schema
                if column.name not in layout.partitioning
            ]
        )

    def partitions(
        self, table_keys: Collection[tuple[str, str]] | None = None
    ) -> list[Partition]:
        """Return the catalog partitions of all members, or only of ``table_keys``, without listing files."""
        members = (
            table
            for table in self.members()
            if table_keys is None or table.key in table_keys
        )
        return [
            partition
            for table in members
            for partition in self._metastore.partitions(table)
        ]

    def labels(self, partitions: Sequence[Partition]) -> list[dict[str, str | None]]:
        """Return each partition's values and derived dates as strings keyed by column, without reading files."""
        partition_values = [
            dict(zip(self.shape.partitioning, partition.values))
            for partition in partitions
        ]
        if self._partition_days:
            cast_exprs = (
                f"string({identifier(name)})" for name in self._partition_days
            )
            for index, *days in (
                self._directory(partitions)
                .selectExpr("_partition", *cast_exprs)
                .collect()
            ):
                partition_values[index].update(zip(self._partition_days, days))
        return partition_values

    def read_with_files(
        self, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read all current rows, or those in the given partitions' files. Later writes do not affect the result."""
        partitions = (
            attach_file_listings(self.spark, self.partitions())
            if partitions is None
            else partitions
        )
        return self._scan(partitions).select(
            *map(identifier, self.kind.schema.names), DATA_FILE_COLUMN
        )

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        return self.read_with_files(partitions).drop(DATA_FILE_COLUMN)

    def row_counts(self, partitions: Sequence[Partition]) -> list[int]:
        """Return the row count of each partition, reading only file footers."""
        has_files = any(partition.files for partition in partitions)
        counts = (
            dict(self._scan(partitions).groupBy("_partition").count().collect())
            if has_files
            else {}
        )
        return [counts.get(index, 0) for index in range(len(partitions))]

    def retired_files(self) -> list[str]:
        """Return the replaced files, excluding those in folders that have been re-registered as partitions."""
        completed_tags = (
            marker.base_name.removesuffix(".json")
            for marker in self.folder.data_files("done")
        )
        active_uris = {partition.uri for partition in self.partitions()}
        replaced = (
            update.old for tag in completed_tags for update in self._planned(tag, list)
        )
        return sorted(
            {
                file
                for old in replaced
                if old.uri not in active_uris
                for file in old.file_locations
            }
        )

    def append(
        self, rows: DataFrame, tag: str, expected_count: int, gathered: bool = False
    ) -> None:
        """Append rows to member tables. Existing partitions get new files, and their current files are not read."""

        def plan_append() -> list[_PartitionUpdate]:
            partition_keys = [
                tuple(key)
                for (key,) in rows.selectExpr(self._address).distinct().collect()
            ]
            existing = self.partitions({key[:2] for key in partition_keys})
            existing = dict(zip(self._addresses(existing), existing))
            affected = [
                existing.get(key, Partition(*key[:2], key[2:]))
                for key in partition_keys
            ]
            updates = self._write(affected, rows, expected_count, (), gathered)
            staged_files = _list_files_by_location(
                self.spark, {update.location for update in updates if update.old.uri}
            )
            return [
                update._replace(added=staged_files.get(update.location, ()))
                for update in updates
            ]

        self._change(tag, plan_append)

    def rewrite(
        self,
        removals: Mapping[str, int | None],
        transform: Callable[[DataFrame], DataFrame],
        tag: str,
        expect_removed: int,
    ) -> None:
        """Apply ``transform`` to the files in ``removals``, a map of file URI to deleted row count (None if unknown)."""
        delete_counts = {
            path_of(unquote(uri)): count or 0 for uri, count in removals.items()
        }

        def plan_rewrite() -> list[_PartitionUpdate]:
            folders = set(map(posixpath.dirname, delete_counts))
            affected = attach_file_listings(
                self.spark,
                [p for p in self.partitions() if path_of(p.location) in folders],
            )
            if not delete_counts.keys() <= {
                path_of(file)
                for partition in affected
                for file in partition.file_locations
            }:
                raise ConcurrentModificationError(
                    f"a table of {self.kind.name} was rewritten by another writer"
                )
            row_counts = self._file_rows(affected)
            emptied = []
            to_rewrite = []
            retained_paths = {
                path
                for path, count in row_counts.items()
                if count != delete_counts.get(path, 0)
            }
            for partition in affected:
                (
                    to_rewrite
                    if _filter_partition_files(partition, retained_paths).files
                    else emptied
                ).append(partition)
            modified_paths = retained_paths.intersection(delete_counts)
            rewritten_df = transform(
                self.read(
                    [
                        _filter_partition_files(partition, modified_paths)
                        for partition in to_rewrite
                    ]
                )
            )
            updates = self._write(
                to_rewrite,
                rewritten_df,
                row_counts.total() - expect_removed,
                retained_paths - modified_paths,
            )
            return updates + [
                _PartitionUpdate(partition, self.folder.fresh("empty").location, 0)
                for partition in emptied
            ]

        if removals:
            self._change(tag, plan_rewrite)

    def _file_rows(self, partitions: Sequence[Partition]) -> Counter[str]:
        """Return each file's row count from its footer. Rows are counted once per partition that contains the file."""
        counts = self._scan(partitions).groupBy(DATA_FILE_COLUMN).count().collect()
        return Counter({path_of(unquote(uri)): count for uri, count in counts})

    @property
    def _address(self) -> str:
        """SQL expression for a row's partition key: a string array of its schema, table and partition values."""
        table_exprs = map(literal, self.holder) if self.holder else TABLE
        value_exprs = (
            f"nullif(string({identifier(name)}), '')"
            for name in self.shape.partitioning
        )
        return f"array({', '.join([*table_exprs, *value_exprs])})"

    def _directory(self, partitions: Sequence[Partition]) -> DataFrame:
        """Build a lookup table of each partition's index, folder and the column values not stored in its files."""
        rows = (
            (index, p.uri, [*p.table, *p.values]) for index, p in enumerate(partitions)
        )
        raw_df = create_local_df(
            self.spark, rows, struct(_partition=INT, uri=STRING, texts=_STRING_ARRAY)
        )
        column_types = dict.fromkeys(TABLE, "string") | dict(self.shape.columns)
        cast_exprs = [
            f"CAST(texts[{position}] AS {column_types[name]}) AS {identifier(name)}"
            for position, name in enumerate([*TABLE, *self.shape.partitioning])
        ]
        typed_df = raw_df.selectExpr(
            "_partition",
            "binary(uri) AS _folder",
            *cast_exprs[len(self.holder or ()) :],
        )
        return typed_df.selectExpr(
            "*",
            *(
                f"{expr} AS {identifier(name)}"
                for name, expr in self._partition_days.items()
            ),
        )

    def _addresses(self, partitions: Sequence[Partition]) -> list[tuple]:
        return [
            tuple(key)
            for (key,) in self._directory(partitions)
            .selectExpr(self._address)
            .collect()
        ]

    def _scan(self, partitions: Sequence[Partition]) -> DataFrame:
        files = sorted(
            {file for partition in partitions for file in partition.file_locations}
        )
        raw_df = self.spark.read.options(**self.shape.options).load(
            files, self.shape.format, self._stored
        )
        folder_expr = f"substr(binary({DATA_FILE_COLUMN}), 1, octet_length({DATA_FILE_COLUMN}) - octet_length(_metadata.file_name) - 1)"
        with_paths_df = raw_df.selectExpr(
            "*",
            f"_metadata.file_path AS {DATA_FILE_COLUMN}",
            f"{folder_expr} AS _folder",
        )
        return with_paths_df.join(
            broadcast_if_small(self._directory(partitions), len(partitions)), "_folder"
        )

    def _write(
        self,
        partitions: Sequence[Partition],
        rows: DataFrame,
        expected_count: int,
        paths_to_copy: Collection[str],
        gathered: bool = False,
    ) -> list[_PartitionUpdate]:
        """Stage ``rows`` and ``paths_to_copy`` in a new folder per partition, then validate the total row count.

        ``gathered`` reduces the number of output files at the cost of a shuffle.
        """
        target, written_counts = self.folder.fresh("data"), {}
        locations = [
            f"{target.location}/_partition={index}" for index in range(len(partitions))
        ]
        if partitions:
            index_lookup = {
                key: index for index, key in enumerate(self._addresses(partitions))
            }
            index_lookup = create_local_df(
                self.spark,
                index_lookup.items(),
                struct(_address=_STRING_ARRAY, _partition=INT),
            )
            rows = rows.selectExpr("*", f"{self._address} AS _address")
            rows = rows.join(
                broadcast_if_small(index_lookup, len(partitions)), "_address"
            )
            rows = rows.select(*map(identifier, self._stored.names), "_partition")
            self._save(
                self._gathered(rows) if gathered else rows,
                partitions[0].schemaname,
                target,
            )
            copies = (
                (_filter_partition_files(partition, paths_to_copy), dest)
                for partition, dest in zip(partitions, locations)
                if partition.files
            )
            _transfer_files(
                self.spark,
                Folder.copy_to,
                [(p.location, dest, name) for p, dest in copies for name in p.files],
            )
            staged_df = self.spark.read.load(
                target.location, self.shape.format, rows.schema
            )
            written_counts = dict(staged_df.groupBy("_partition").count().collect())
        if (actual_count := sum(written_counts.values())) != expected_count:
            raise RowCountMismatchError(
                f"{self.kind.name}: the partitions would have {actual_count} rows, not {expected_count}"
            )
        return [
            _PartitionUpdate(partition, locations[index], written_counts.get(index, 0))
            for index, partition in enumerate(partitions)
        ]

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition and bucket. Groups too large for one task are split."""
        if not (bucket_spec := self.shape.buckets):
            return rows.hint("rebalance", "_partition")
        bucket_expr = f"pmod(hash({', '.join(map(identifier, bucket_spec['by']))}), {bucket_spec['count']}) AS _bucket"
        return (
            rows.selectExpr("*", bucket_expr)
            .hint("rebalance", "_partition", "_bucket")
            .drop("_bucket")
        )

    def _save(self, rows: DataFrame, schemaname: str, target: Folder) -> None:
        if not self.shape.buckets:
            writer = rows.write.options(**NO_CHECKSUM_FILES | self.shape.options)
            writer.partitionBy("_partition").save(target.location, self.shape.format)
            return
        # Spark names and sorts files by bucket only when it writes to a table.
        columns = [
            column for column in self.shape.columns if column[0] in self._stored.names
        ]
        staging_layout = self.shape._replace(
            columns=[*columns, ["_partition", "int"]], partitioning=["_partition"]
        )
        with self._metastore.working_table(
            schemaname, staging_layout, target
        ) as staging_table:
            rows.write.insertInto(staging_table)

    def _planned(
        self, tag: str, build_plan: Callable[[], list[_PartitionUpdate]]
    ) -> list[_PartitionUpdate]:
        return [
            _PartitionUpdate(Partition(*old), *rest)
            for old, *rest in self.folder.remember(f"planned/{tag}", build_plan)
        ]

    def _change(
        self, tag: str, build_plan: Callable[[], list[_PartitionUpdate]]
    ) -> None:
        if self.folder.info(f"done/{tag}.json").is_file:
            return
        updates = self._planned(tag, build_plan)
        tables = {table.key: table for table in self.members()}
        pending = list(self._still_to_do(updates, tables))
        targets = defaultdict(list)
        added_files = [
            (update.location, update.old.location, name)
            for update in pending
            for name in update.added
        ]
        _transfer_files(self.spark, Folder.deliver, added_files)
        for update in pending:
            should_drop = (
                not update.rows
                and update.old.values
                and tables[update.old.table].external
            )
            targets[update.old.table].append(
                (update.old, None if should_drop else self._made(update))
            )
        run_concurrently(
            self.spark,
            [
                partial(self._metastore.point, tables[key], targets[key])
                for key in targets
            ],
        )
        relocations = [update for update in updates if not update.added]
        for update, refreshed in zip(
            relocations,
            attach_file_listings(self.spark, [update.old for update in relocations]),
        ):
            if late_files := set(refreshed.files).difference(update.old.files):
                self._carry_over(tables[update.old.table], update, late_files)
        self.folder.create_json(f"done/{tag}.json", {})

    @staticmethod
    def _made(update: _PartitionUpdate) -> Folder:
        """Return the partition's target folder. Setting even an unchanged location clears stale catalog size stats."""
        folder = Folder(update.old.location if update.added else update.location)
        if not update.rows:
            folder.make()
        return folder

    def _still_to_do(
        self,
        updates: Sequence[_PartitionUpdate],
        table_keys: Collection[tuple[str, str]],
    ) -> Iterator[_PartitionUpdate]:
        """Yield updates not applied by an earlier attempt. Their partitions must still have every file that was read."""
        current_locations = {
            (*p.table, *p.values): p.location
            for p in self.partitions({update.old.table for update in updates})
        }
        for update, refreshed in zip(
            updates,
            attach_file_listings(self.spark, [update.old for update in updates]),
        ):
            old = update.old
            location = current_locations.get((*update.old.table, *update.old.values))
            if (
                location == old.location
                and old.table in table_keys
                and set(refreshed.files).issuperset(old.files)
            ):
                yield update
            elif location == old.location or (
                update.rows and path_of(location or "") != path_of(update.location)
            ):
                raise PartitionReplacedError(
                    f"partition {old.values} of {'.'.join(old.table)} was replaced meanwhile"
                )

    def _carry_over(
        self, table: Table, update: _PartitionUpdate, file_names: Collection[str]
    ) -> None:
        """Copy files that arrived in a partition's old folder during the update to its current location."""
        current_locations = [
            p.location
            for p in self._metastore.partitions(table)
            if p.values == update.old.values
        ]
        target = Folder(current_locations[0] if current_locations else update.location)
        _transfer_files(
            self.spark,
            Folder.copy_to,
            [(update.old.location, target.location, name) for name in file_names],
        )
        self._metastore.point(
            table,
            [] if current_locations else [(update.old._replace(uri=None), target)],
        )
