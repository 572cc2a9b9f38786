import sqlite3
from unittest.mock import MagicMock

import pyarrow as pa
import pytest

from coldshelf.database import statements
from coldshelf.database.dialects import Postgres
from coldshelf.jobs.archive import CATALOGUED
from tests.comparing import rows_of
from tests.shop import january

COLUMNS = "sale_id bigint, sold_at text, paid_on text, note text"


def row(sale_id, day, note=None, hour=12):
    return sale_id, day and f"2024-01-{day:02} {hour:02}:00:00+00", None, note


def capture_postgres_statements(operation, *items, totals=None):
    """Run ``operation`` on a mock connection; return each statement's first two words, plus commits and rollbacks."""
    connection = MagicMock(Error=OSError)
    connection.cursor.return_value = MagicMock(
        rowcount=1, description=[("n",)], **{"fetchone.return_value": totals}
    )
    connection.attach_mock(connection.cursor.return_value, "statements")
    base_item = {
        "schemaname": "shop",
        "tblname": "till",
        "content_date": january(1),
        "ledger_key": "k",
    }
    list(
        statements.per_schema(
            Postgres(lambda: connection),
            operation,
            (base_item | item for item in items),
        )
    )
    calls = [(name.rpartition(".")[2], args) for name, args, _ in connection.mock_calls]
    assert "statement_timeout = 300000" in str(calls)
    sql_calls = [
        (name, args)
        for name, args in calls
        if name in ("execute", "copy", "commit", "rollback")
    ]
    return [
        " ".join(args[0].split()[:2]) if args else name for name, args in sql_calls[2:]
    ]


@pytest.mark.parametrize("totals, ending", [((2, 9), "commit"), ((2, 8), "rollback")])
def test_postgres_delete_commits_only_when_checksum_matches(totals, ending):
    item = {
        "date_column": "d",
        "select_list": "n",
        "condition": "true",
        "due_rows": 2,
        "checksum": 9,
    }
    assert capture_postgres_statements(
        statements.delete_slices, item, totals=totals
    ) == ["INSERT INTO", "WITH deleted", ending]


def test_postgres_creates_and_loads_table_in_one_transaction():
    item = {"template": "shop._sales", "columns": [], "names": ["n"], "content_rows": 1}
    executed = capture_postgres_statements(
        statements.load_slices, item, {"texts": pa.array([["7"]])}
    )
    assert executed[2:] == ["CREATE TABLE", "SELECT *", 'COPY "shop"."till"', "commit"]
