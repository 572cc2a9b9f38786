"""The statements that tasks send to the database. Each function works off the items of one schema.

An item stands for a table, a slice or a chunk of rows. Counts and checksums are left to the database.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from datetime import timedelta
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter, methodcaller
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc

from coldshelf.database.dialects import LEDGER_TABLE, Dialect, quoted

SHARD_COLUMN = "_shard"

_FETCH_SIZE = 10_000

PartitionHandler = Callable[[Dialect, Any, Iterator[dict]], Iterator[dict]]


class TransactionMismatchError(Exception):
    """A transaction did not do what was planned, and is rolled back."""


def per_schema(
    dialect: Dialect, work: PartitionHandler, items: Iterator[dict]
) -> Iterator[dict]:
    """Run ``work`` with one connection for each run of items with the same ``schemaname`` and ``SHARD``."""
    for place, group in groupby(
        items, lambda item: (item["schemaname"], item.get(SHARD_COLUMN) or 0)
    ):
        with closing(dialect.connect_shard(*place)) as connection:
            yield from work(dialect, connection, group)


def items_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """A batch's rows as items, except that a run of rows that differ only in their ``texts`` is one item with all."""
    if "texts" not in batch.schema.names:
        yield from batch.to_pylist()
        return
    texts = batch["texts"]
    facts = batch.drop_columns("texts")
    keys = [
        texts.is_valid(),
        *(column for column in facts.columns if not pa.types.is_nested(column.type)),
    ]
    borders = {
        end for key in keys for end in pc.run_end_encode(key).run_ends.to_pylist()
    }
    borders = sorted({0, *borders, *pc.indices_nonzero(texts.is_null()).to_pylist()})
    for item, (start, end) in zip(
        facts.take(pa.array(borders[:-1], pa.int64())).to_pylist(), pairwise(borders)
    ):
        yield item | {"texts": texts[start:end] if texts[start].is_valid else None}


def _fetch_chunks(cursor: Any) -> Iterator[list[tuple]]:
    while rows := cursor.fetchmany(_FETCH_SIZE):
        yield rows


def _qualified_table_name(dialect: Dialect, item: dict) -> str:
    return dialect.table(item["schemaname"], item["tblname"])


def _try_transaction(connection: Any, change: Callable[[Any], None]) -> str | None:
    """Make a change in a transaction of its own. Returns why it was rolled back, or None."""
    try:
        with closing(connection.cursor()) as cursor:
            change(cursor)
        connection.commit()
    except (TransactionMismatchError, connection.Error) as error:
        connection.rollback()
        return f"{type(error).__name__}: {error}"
    return None


def _claim_ledger_key(dialect: Dialect, cursor: Any, item: dict) -> bool:
    """Note the item's ``ledger_key`` within the open transaction, unless an earlier one committed it."""
    ledger = dialect.table(item["schemaname"], LEDGER_TABLE)
    cursor.execute(
        f"INSERT INTO {ledger} VALUES ({dialect.placeholder}) ON CONFLICT DO NOTHING",
        [item["ledger_key"]],
    )
    return cursor.rowcount == 1


def open_ledgers(
    dialect: Dialect, connection: Any, schemas: Iterator[dict]
) -> Iterator[dict]:
    for item in schemas:
        create = f"CREATE TABLE IF NOT EXISTS {dialect.table(item['schemaname'], LEDGER_TABLE)} (change text PRIMARY KEY)"
        yield {
            **item,
            "problem": _try_transaction(connection, methodcaller("execute", create)),
        }


def list_columns(
    dialect: Dialect, connection: Any, schemas: Iterator[dict]
) -> Iterator[dict]:
    names = (
        "table_schema",
        "table_name",
        "column_name",
        "ordinal_position",
        "data_type",
    )
    for item in schemas:
        cursor = connection.cursor()
        dialect.list_columns(cursor, item["schemaname"])
        rows = (
            row
            for chunk in _fetch_chunks(cursor)
            for row in chunk
            if row[0] != LEDGER_TABLE
        )
        yield from (dict(zip(names, (item["schemaname"], *row))) for row in rows)


def count_days(
    dialect: Dialect, connection: Any, tables: Iterator[dict]
) -> Iterator[dict]:
    """Each table's rows per ``day`` of its ``date_column`` before ``cutoff``, or why it cannot be read."""
    for item in tables:
        column, days = quoted(item["date_column"]), []
        query = f"""SELECT {dialect.day_of(column)}, count(*) FROM {_qualified_table_name(dialect, item)}
            WHERE {column} < {dialect.date_constant(item["cutoff"])} GROUP BY 1"""
        problem = _try_transaction(connection, partial(_fetch_all_into, query, days))
        yield from (
            [{**item, "problem": problem}]
            if problem
            else ({**item, "day": d, "rows": n} for d, n in days)
        )


def _fetch_all_into(query: str, into: list, cursor: Any) -> None:
    cursor.execute(query)
    into.extend(cursor.fetchall())


def read_ranges(
    dialect: Dialect, connection: Any, ranges: Iterator[dict]
) -> Iterator[dict]:
    """One ``share`` of the rows from ``start`` up to ``end``, or why they cannot be read.

    Each ``chunk`` is an Arrow table of ``texts`` in the order of ``select_list``, with the checksum as the last.
    """
    for item in ranges:
        column = quoted(item["date_column"])
        checksum = dialect.checksum(item["select_list"])
        share = (
            f" AND {checksum} % {item['shares']} = {item['share']}"
            if item["shares"] > 1
            else ""
        )
        try:
            with closing(dialect.streaming_cursor(connection)) as cursor:
                cursor.execute(
                    f"""SELECT {item["select_list"]}, CAST({checksum} AS text) FROM {_qualified_table_name(dialect, item)}
                    WHERE {column} >= '{item["start"]}' AND {column} < '{item["end"]}'{share}"""
                )
                for chunk in _fetch_chunks(cursor):
                    yield {
                        **item,
                        "chunk": pa.table(
                            {"texts": pa.array(chunk, pa.list_(pa.string()))}
                        ),
                    }
        except connection.Error as error:
            yield {**item, "problem": f"{type(error).__name__}: {error}"}
        connection.rollback()


def _delete(dialect: Dialect, item: dict, cursor: Any) -> None:
    if not _claim_ledger_key(dialect, cursor, item):
        return
    column = quoted(item["date_column"])
    day = item["content_date"]
    due = f"{column} >= '{day}' AND {column} < '{day + timedelta(days=1)}' AND {item['condition']}"
    deleted, checksum = dialect.delete(
        cursor,
        f"{_qualified_table_name(dialect, item)} WHERE {due}",
        item["select_list"],
    )
    if (deleted, checksum) != (item["due_rows"], item["checksum"]):
        raise TransactionMismatchError(
            f"the {deleted} rows to delete are not the {item['due_rows']} rows saved"
        )


def delete_slices(
    dialect: Dialect, connection: Any, slices: Iterator[dict]
) -> Iterator[dict]:
    """Delete each slice's due rows, and roll back unless they have the saved count and checksum."""
    for item in slices:
        yield {
            **item,
            "problem": _try_transaction(connection, partial(_delete, dialect, item)),
        }


def _drop_if_empty(dialect: Dialect, item: dict, cursor: Any) -> None:
    if not _claim_ledger_key(dialect, cursor, item):
        return
    dialect.lock(cursor, _qualified_table_name(dialect, item))
    cursor.execute(f"SELECT 1 FROM {_qualified_table_name(dialect, item)} LIMIT 1")
    if cursor.fetchall():
        raise TransactionMismatchError("rows remain")
    cursor.execute(f"DROP TABLE {_qualified_table_name(dialect, item)}")


def drop_empty_tables(
    dialect: Dialect, connection: Any, tables: Iterator[dict]
) -> Iterator[dict]:
    for item in tables:
        yield {
            **item,
            "problem": _try_transaction(
                connection, partial(_drop_if_empty, dialect, item)
            ),
        }


def _insert_rows(
    dialect: Dialect, item: dict, chunks: Iterator[dict], cursor: Any
) -> None:
    if not _claim_ledger_key(dialect, cursor, item):
        return
    if item.get("unchecked"):
        raise TransactionMismatchError(
            f"the rows that are there could not be read: {item['unchecked']}"
        )
    table = _qualified_table_name(dialect, item)
    if item.get("template"):
        dialect.clone(
            cursor,
            table,
            item["template"],
            [(c["column_name"], c["data_type"]) for c in item["columns"]],
        )
    cursor.execute(f"SELECT * FROM {table} LIMIT 0")
    present = {column[0] for column in cursor.description}
    kept = [name for name in item["names"] if name in present]
    inserted = 0
    for chunk in chunks:
        columns = {
            name: pc.list_element(chunk["texts"], n)
            for n, name in enumerate(item["names"])
        }
        if any(
            values.null_count < len(values)
            for name, values in columns.items()
            if name not in present
        ):
            raise TransactionMismatchError(
                "the table lacks a column that the archive has values for"
            )
        rows = list(
            zip(*(columns[name].to_numpy(zero_copy_only=False) for name in kept))
        )
        dialect.insert(cursor, f"{table} ({', '.join(map(quoted, kept))})", rows)
        inserted += cursor.rowcount
    if inserted != item["content_rows"]:
        raise TransactionMismatchError(
            f"{inserted} rows were loaded instead of {item['content_rows']}"
        )


def load_slices(
    dialect: Dialect, connection: Any, rows: Iterator[dict]
) -> Iterator[dict]:
    """Insert each slice in one transaction, which also clones its table if it names a ``template``.

    A slice comes as an item that describes it, followed by chunks of ``texts``.
    """
    for _, group in groupby(rows, itemgetter("tblname", "content_date")):
        item = next(group)
        yield {
            **item,
            "problem": _try_transaction(
                connection, partial(_insert_rows, dialect, item, group)
            ),
        }
