"""Reference DuckDB SQL defining the expected results of some queries over the same tables.

Run it with the session time zone set to UTC.
"""

from importlib import resources


def get_query_sql(query_name: str) -> str:
    """Return the reference SQL for the named query."""
    return (
        resources.files(__name__)
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )
