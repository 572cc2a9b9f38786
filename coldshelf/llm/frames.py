"""DataFrame and Arrow batch utilities shared by the corpus operators."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import count
from typing import Generic, TypeVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coldshelf.functions.sql_text import identifier
from coldshelf.llm.words import find_run_starts
from coldshelf.sources.scratch import stage

Value = TypeVar("Value")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of previous config values, shared across threads. The last thread to exit restores the original.
_SAVED_SETTINGS: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_SETTING_LOCK = threading.Lock()

PIECE_BYTES = 2 << 20
"""Bytes of text that a task processes at a time. Its working arrays use roughly 20 times as much memory."""

ROW_BYTES = 1024
"""Assumed per-row overhead on top of the text, so that a byte limit also limits the number of short rows."""

ROW_KEY = ("doc_id", "xxhash64(text) AS text_key")
"""Composite key that distinguishes documents even when ids are null or duplicated."""


class PortableBroadcast(Generic[Value]):
    """A broadcast of a package object, serialized like task code so that executors don't need the package installed."""

    def __init__(self, spark: SparkSession, value: Value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Value:
        return cloudpickle.loads(self._pickled.value)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files eagerly, without waiting for GC, for DataFrames created and executed in this context."""
    with _SETTING_LOCK:
        saved_values = _SAVED_SETTINGS.setdefault(spark, [])
        saved_values.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _SETTING_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, saved_values.pop())


def checkpoint_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage, which survives executor loss, and free its shuffle files."""
    with shuffles_freed(df.sparkSession):
        return stage(df, label)


def annotate(
    docs: DataFrame,
    facts: DataFrame,
    on: str | None = None,
    text_key: str = "xxhash64(text)",
    **columns: str | Column,
) -> DataFrame:
    """Left-join ``facts`` to ``docs`` and add or replace ``columns``, which can use the aliases ``doc`` and ``fact``.

    Unless ``on`` is given, the join keys are ``doc_id`` and ``text_key``, as in ``ROW_KEY``. Text is hashed before the
    join, so it is shuffled only if the result needs it. The ``fact`` columns are null for unmatched documents.
    """
    doc_cols = {name.lower(): col(f"doc.{identifier(name)}") for name in docs.columns}
    new_cols = {
        name: (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in columns.items()
    }
    if on is None:
        key = next(
            name for suffix in count() if (name := f"text_key_{suffix}") not in doc_cols
        )
        docs, on = (
            docs.withColumn(key, F.expr(text_key)),
            f"doc.doc_id <=> fact.doc_id AND doc.{key} = fact.text_key",
        )
    return (
        docs.alias("doc")
        .join(facts.alias("fact"), F.expr(on), "left")
        .select(*(doc_cols | new_cols).values())
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with roughly ``target_bytes`` in the ``text`` column."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        slice_starts = find_run_starts(np.cumsum(row_sizes) // target_bytes).tolist()
        for start, stop in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive ``offsets`` into one binary value, so Spark transfers it as a single row."""
    values = np.ascontiguousarray(values)
    bounds = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(values)]
    )


def unpack_column(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column produced by ``packed`` into a single concatenated array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
