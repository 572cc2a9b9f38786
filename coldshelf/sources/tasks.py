"""Running input and output code in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from operator import methodcaller

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 10_000


def _estimate_size(value: object) -> int:
    if isinstance(value, pa.Table):
        return value.get_total_buffer_size()
    return len(value) if isinstance(value, (str, bytes)) else 0


def _to_arrow_array(values: list, data_type: pa.DataType) -> pa.Array:
    """Values as an Arrow column. An Arrow table stands for a list of structs, and is not taken apart."""
    tables = [value for value in values if isinstance(value, pa.Table)]
    if not tables:
        return pa.array(values, data_type)
    columns = [column.combine_chunks() for column in pa.concat_tables(tables).columns]
    offsets = list(
        accumulate((0 if value is None else len(value) for value in values), initial=0)
    )
    structs = pa.StructArray.from_arrays(columns, fields=data_type.value_type)
    return pa.ListArray.from_arrays(offsets, structs, data_type)


def map_rows(
    frame: DataFrame,
    work: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
    unpack: Callable[[pa.RecordBatch], Iterable[dict]] = methodcaller("to_pylist"),
) -> DataFrame:
    """Run ``work`` over each partition of a frame whose rows stand for files, or for work in a database.

    Rows go in, by ``unpack``, and out as dicts; keys outside ``schema`` are dropped and missing ones are null.
    Output batches are bounded in bytes, so a task's memory does not depend on the size of its files.
    """
    fields = to_arrow_schema(schema)
    names = schema.names

    def batch_of(rows: list[list]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                _to_arrow_array(values, field.type)
                for values, field in zip(zip(*rows), fields)
            ],
            fields,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for row in work(row for batch in batches for row in unpack(batch)):
            pending.append([row.get(name) for name in names])
            size += sum(map(_estimate_size, pending[-1]))
            if size >= _BATCH_BYTES or len(pending) >= _BATCH_ROWS:
                yield batch_of(pending)
                pending, size = [], 0
        if pending:
            yield batch_of(pending)

    return frame.mapInArrow(run, schema)
