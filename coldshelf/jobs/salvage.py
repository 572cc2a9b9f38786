"""The salvage job: recover valid records from corrupt archives that a restore rejects entirely."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coldshelf.joins import union_all
from coldshelf.operators.catalog import IS_LIVE
from coldshelf.operators.verification import check_entries
from coldshelf.schemas import BINARY, SLICE, RowKind, struct
from coldshelf.session import run_concurrently
from coldshelf.sources import damaged_files
from coldshelf.sources.archive_reader import (
    ParsedFiles,
    repartition_files,
    build_task_layouts,
)
from coldshelf.sources.folders import Folder
from coldshelf.sources.scratch import stage, store_at
from coldshelf.sources.store import ArchiveFileStore
from coldshelf.sources.tasks import map_rows

_ENTRY_KEY = ["id", *SLICE]


class SalvageResult(NamedTuple):
    """The output tables of a salvage run. Every row includes the ``id`` and slice of its catalog entry.

    ``damaged`` lists the unreadable entries with ``problem`` and ``gzip_ok``. ``rows`` holds the recovered payloads by
    row kind. ``quarantine`` holds the ``text`` and ``reason`` of each invalid record or incomplete trailing fragment.
    """

    damaged: DataFrame
    rows: dict[RowKind, DataFrame]
    quarantine: DataFrame


def salvage_archives(
    catalog: DataFrame,
    store: ArchiveFileStore,
    kinds: Sequence[RowKind],
    target: Folder,
) -> SalvageResult:
    """Verify all live archives and write the recoverable records of unreadable ones to ``target``.

    A record is recovered if it parses on its own against the file's header, including valid records that follow an
    invalid one. The catalog and archive files are not modified: loading the recovered rows is a manual decision.
    """
    unreadable = check_entries(catalog.filter(IS_LIVE), store, kinds).filter(
        "status = 'unreadable'"
    )
    gzip_ok = (
        "size_bytes > 0 AND problem NOT IN ('cut_gzip', 'damaged_gzip') AS gzip_ok"
    )
    columns = *_ENTRY_KEY, "file_name", "content_rows", "problem", gzip_ok
    damaged = store_at(
        unreadable.join(store.sizes(), "file_name").selectExpr(*columns),
        target / "damaged",
    )

    layouts, parsed_fields = build_task_layouts(kinds, kinds)
    files = repartition_files(
        store.named_by(damaged.select("file_name", *_ENTRY_KEY)), _ENTRY_KEY
    )
    output_schema = StructType(
        [*files.select(*_ENTRY_KEY).schema, *parsed_fields, *struct(text=BINARY)]
    )
    blocks = stage(
        map_rows(
            files, partial(damaged_files.salvage, store.folder, layouts), output_schema
        ),
        "salvaged",
    )
    records = {
        kind: ParsedFiles(blocks, kinds, _ENTRY_KEY).conversions(kind) for kind in kinds
    }

    rejected_dfs = [
        blocks.filter("problem IS NOT NULL").selectExpr(
            *_ENTRY_KEY, "problem AS reason", "text"
        )
    ]
    bad_value_columns = (
        *_ENTRY_KEY,
        "'bad_value' AS reason",
        "binary(to_json(record)) AS text",
    )
    rejected_dfs += [
        df.filter("misfit").selectExpr(*bad_value_columns) for df in records.values()
    ]
    output_columns = *_ENTRY_KEY, "payload"
    tables = {
        f"rows/{kind.name}": df.filter("NOT misfit").select(*output_columns)
        for kind, df in records.items()
    }
    tables["quarantine"] = union_all(rejected_dfs)
    writes = [partial(store_at, table, target / name) for name, table in tables.items()]
    *recovered_dfs, quarantine = run_concurrently(catalog.sparkSession, writes)
    return SalvageResult(damaged, dict(zip(kinds, recovered_dfs)), quarantine)
