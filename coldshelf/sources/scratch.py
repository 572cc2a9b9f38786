"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coldshelf.sources.folders import Folder, resolve_hadoop_path

_APPLICATION_FOLDERS: dict[tuple[str, str], Folder] = {}


def _get_shared_location(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return warehouse_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir``, or in the session's warehouse if that is not set.

    All of them lie in one folder that this application makes for itself and removes when it ends.
    """
    shared_location = _get_shared_location(spark)
    key = (spark.sparkContext.applicationId, shared_location)
    if key not in _APPLICATION_FOLDERS:
        app_folder = Folder.at(spark, shared_location).fresh("coldshelf")
        fs, path = resolve_hadoop_path(spark, app_folder.location)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _APPLICATION_FOLDERS[key] = app_folder
    return _APPLICATION_FOLDERS[key].fresh(prefix)


def store_at(frame: DataFrame, folder: Folder) -> DataFrame:
    """Write a DataFrame to ``folder`` as a new Parquet dataset and read it back."""
    frame.write.parquet(folder.location)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.location)


def stage(frame: DataFrame, prefix: str = "stage") -> DataFrame:
    """Materialize a DataFrame in scratch storage to truncate its lineage."""
    return store_at(frame, create_scratch_folder(frame.sparkSession, prefix))


@contextmanager
def held(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit. Unlike ``stage``, it leaves no files, so it suits streaming."""
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()
