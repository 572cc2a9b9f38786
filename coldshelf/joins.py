"""Size guards for broadcasting DataFrames and collecting them to the driver."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS = 500_000
"""Maximum number of rows to broadcast. Assumes per-slice or per-table metadata of a few hundred bytes per row."""

MAX_SETTINGS_ROWS = 10_000
"""Maximum number of policies or schedules. These are maintained by hand and do not grow with the data."""


def is_broadcastable(rows: int) -> bool:
    """Return whether the row count is within the broadcast threshold."""
    return rows <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Runs a count unless ``rows`` provides an upper bound.

    Above the threshold the join shuffles, and adaptive query execution splits skewed partitions.
    """
    rows = df.count() if rows is None else rows
    return broadcast(df) if is_broadcastable(rows) else df


def collect_settings(settings: DataFrame) -> list[Row]:
    """Collect a settings table to the driver. Raises ``ValueError`` if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = settings.coalesce(1).take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"a settings table may have at most {MAX_SETTINGS_ROWS} rows")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Iterable], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side metadata, using Arrow so that no Python worker is needed."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
