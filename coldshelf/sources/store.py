"""Cold storage: archive files and the catalog that describes their contents."""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coldshelf.schemas import CATALOG, FILES, STRING, struct
from coldshelf.session import configure_session
from coldshelf.sources.folders import Folder
from coldshelf.sources.versioned import VersionedTable

PACKED_AT = """nvl2(file_data,
    (_metadata.file_path AS holder, _metadata.file_block_start AS split, _metadata.row_index AS row), NULL
) AS packed_at"""
"""SQL expression for a pointer to a file stored inline. Only valid for rows read directly from Parquet.

Readers join and shuffle the pointer instead of the file contents, then fetch the bytes in the task that parses them.
"""


class ArchiveFileStore:
    """A fixed set of archive files, described by rows of ``schemas.FILES``.

    ``files`` also has a ``file_name`` column, the join key that catalog entries use to reference each file. ``folder``
    is only required for files whose contents are not stored inline in the table.
    """

    def __init__(self, files: DataFrame, folder: Folder | None = None):
        self.files = files.withColumn("file_name", expr("coalesce(part_of, file_path)"))
        self.folder = folder
        self._whole = files

    def narrowed(self, files: DataFrame) -> ArchiveFileStore:
        """Return a copy of the store restricted to ``files``, which may have extra columns."""
        filtered_store = copy.copy(self)
        filtered_store.files = files
        return filtered_store

    def may_have(self, condition: str) -> bool:
        """Return whether any file in the unfiltered store matches ``condition``. Parquet statistics make this cheap."""
        return not self._whole.filter(condition).isEmpty()

    def holders(self) -> int:
        """Return the number of Parquet files backing the store."""
        return len(self._whole.inputFiles())

    def sizes(self) -> DataFrame:
        """Return the total ``size_bytes`` per ``file_name`` without reading file contents."""
        return self.files.groupBy("file_name").agg(
            expr("sum(size_bytes) AS size_bytes")
        )

    def named_by(self, entries_df: DataFrame) -> ArchiveFileStore:
        """Join the store's files to ``entries_df`` on ``file_name``, repeating each file once per matching entry."""
        return self.narrowed(self.files.join(entries_df, "file_name"))


class ArchiveRoot:
    """The root folder of an archive, containing its catalog, files and run journal.

    The location's URI scheme determines the storage backend.
    """

    def __init__(self, spark: SparkSession, location: str | Folder):
        self.spark = configure_session(spark)
        self.folder = Folder.at(spark, location)
        self.catalog = VersionedTable(
            spark, self.folder / "_catalog", CATALOG, by_month_of="content_date"
        )
        self.files = VersionedTable(
            spark, self.folder / "_files", FILES, by_month_of="modified_at"
        )
        self.superseded = VersionedTable(
            spark, self.folder / "_superseded", struct(superseded_name=STRING)
        )
        self.unlisted = VersionedTable(
            spark, self.folder / "_unlisted", struct(file_path=STRING)
        )

    def store(self) -> ArchiveFileStore:
        return ArchiveFileStore(self.files.scan(None, PACKED_AT), self.folder)
