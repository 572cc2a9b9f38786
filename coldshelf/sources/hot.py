"""Hot storage tier: source tables stored as Parquet, with their table listing and column metadata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldshelf.schemas import COLUMNS, LISTING, RowKind
from coldshelf.session import configure_session, run_concurrently
from coldshelf.sources.clustering import FILE_ROWS, Clustering
from coldshelf.sources.folders import Folder
from coldshelf.sources.versioned import VersionedTable

HotRows = Mapping[RowKind, DataFrame]
"""The rows of all source tables, as one DataFrame per row kind."""

Snapshot = Mapping[str, list]
"""The data files of each hot table at a point in time. The files are immutable, so reads are repeatable."""

_LISTING_NAME_EXPRS = ["schemaname", "tblname AS tablename"]
_METADATA_NAME_EXPRS = ["schemaname AS table_schema", "tblname AS table_name"]


class HotDatabase:
    """A collection of source tables, stored as one hot table per row kind.

    ``schemaname`` and ``tblname`` identify each row's source table, so a single scan can cover
    thousands of source tables. ``business_tables`` are the tables that policy queries may reference in addition to
    those in the session catalog.
    """

    takes_parallel_runs = True

    def __init__(
        self,
        spark: SparkSession,
        location: str | Folder,
        business_tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = configure_session(spark)
        self.folder = Folder.at(spark, location)
        self.business_tables = dict(business_tables or {})
        self.tables = self._open_tables()
        self.kinds = list(self.tables)
        self.listing = VersionedTable(spark, self.folder / "listing", LISTING)
        self.columns = VersionedTable(spark, self.folder / "columns", COLUMNS)

    def _open_tables(self) -> dict[RowKind, VersionedTable]:
        metadata = self.folder.read_json("kinds.json")
        if metadata is None:
            raise FileNotFoundError(f"no hot database at {self.folder.location}")
        kinds = [
            RowKind(**{**kind, "payload": StructType.fromJson(kind["payload"])})
            for kind in metadata["kinds"]
        ]

        def open_table(kind: RowKind) -> VersionedTable:
            layout = kind.date_column, Clustering(
                kind.date_column, metadata.get("file_rows", FILE_ROWS)
            )
            return VersionedTable(
                self.spark, self.folder / "rows" / kind.name, kind.schema, *layout
            )

        return {kind: open_table(kind) for kind in kinds}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str | Folder,
        kinds: Sequence[RowKind],
        business_tables: Mapping[str, DataFrame] | None = None,
        file_rows: int = FILE_ROWS,
    ) -> HotDatabase:
        """Create an empty database for the given row kinds, with at most ``file_rows`` rows per data file."""
        folder = Folder.at(spark, location)
        serialized_kinds = [
            {**vars(kind), "payload": kind.payload.jsonValue()} for kind in kinds
        ]
        folder.create_json(
            "kinds.json", {"kinds": serialized_kinds, "file_rows": file_rows}
        )
        return cls(spark, folder, business_tables)

    def listed(self) -> DataFrame:
        """Return the listing of existing source tables."""
        return self.listing.read()

    def declared(self) -> DataFrame:
        """Return the column metadata of the source tables."""
        return self.columns.read()

    def unreadable(self) -> DataFrame:
        """Return the listed tables whose rows no job can read. These must not be treated as empty."""
        return self.spark.sql("SELECT '' AS schemaname, '' AS tblname WHERE false")

    def rows(self, scope_df: DataFrame | None = None) -> HotRows:
        """Return all rows, or at least those covered by ``scope_df``.

        ``scope_df`` lists source tables, each with a ``date_column`` and a ``first_day`` to ``last_day`` range. A null
        date column selects the whole table.
        """
        return {kind: table.read() for kind, table in self.tables.items()}

    def snapshot(self, scope_df: DataFrame | None = None) -> Snapshot:
        return {kind.name: table.current().files for kind, table in self.tables.items()}

    def rows_at(self, snapshot: Snapshot) -> HotRows:
        """Read the rows of a snapshot, with each row's data file in ``DATA_FILE_COLUMN``."""
        return {
            kind: table.read_with_files(snapshot[kind.name])
            for kind, table in self.tables.items()
        }

    def with_targets(self, entries_df: DataFrame, by_template: bool) -> DataFrame:
        """Return the restore entries, with ``READ_AS`` set where the table, not the header, determines the row kind."""
        return entries_df

    def drop_tables(self, tables_df: DataFrame, tag: str) -> DataFrame:
        """Remove empty source tables from the listing and column metadata, and return the dropped tables."""
        listing_df = tables_df.selectExpr(*_LISTING_NAME_EXPRS)
        metadata_df = tables_df.selectExpr(*_METADATA_NAME_EXPRS)
        actions = [
            lambda: self.listing.update(
                lambda df: df.join(listing_df, listing_df.columns, "left_anti"), tag
            )
        ]
        if self.columns.current().files:
            actions.append(
                lambda: self.columns.update(
                    lambda df: df.join(metadata_df, metadata_df.columns, "left_anti"),
                    tag,
                )
            )
        run_concurrently(self.spark, actions)
        return tables_df

    def create_tables(self, columns_df: DataFrame, tag: str) -> None:
        """Register source tables from one row per table and column, with the column's position and data type."""
        metadata_df = columns_df.selectExpr(
            *_METADATA_NAME_EXPRS, "column_name", "ordinal_position", "data_type"
        )
        listing_df = columns_df.selectExpr(*_LISTING_NAME_EXPRS).distinct()
        run_concurrently(
            self.spark,
            [
                lambda: self.columns.append(metadata_df, tag),
                lambda: self.listing.append(listing_df, tag),
            ],
        )
