"""Cluster hot rows so that the cost of a purge is proportional to the data it deletes.

A policy applies to one schema and purges its oldest days. If each file holds one range of schema, day and table, files
entirely within a purged day need only a metadata delete, and only the two boundary files are rewritten.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from coldshelf.functions.sql_text import identifier

FILE_ROWS = 1_000_000


@dataclass(frozen=True)
class Clustering:
    """Range partitioning by schema, day and table, with at most ``file_rows`` rows per file."""

    date_column: str
    file_rows: int = FILE_ROWS

    @property
    def order(self) -> list[Column]:
        return [
            col("schemaname"),
            col(identifier(self.date_column)).cast("date"),
            col("tblname"),
        ]

    def needs_ranges(self, row_count: int) -> bool:
        """Return whether the rows exceed one file. Otherwise, a purge rewrites at most one file's worth in any layout."""
        return row_count > self.file_rows

    def in_ranges(self, df: DataFrame, row_count: int) -> DataFrame:
        """Create one range partition per file. Large slices are split by input partition ID, which is stable across retries."""
        with_partition_id_df = df.withColumn("_origin", spark_partition_id())
        return with_partition_id_df.repartitionByRange(
            math.ceil(row_count / self.file_rows), *self.order, "_origin"
        ).drop("_origin")
