"""Erase all rows that match given values, such as a subscriber number, from both hot tables and live archives."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from coldshelf.functions.archive_text import SEPARATOR, to_field
from coldshelf.functions.digests import fingerprint
from coldshelf.functions.sql_text import identifier, literal, named
from coldshelf.jobs.export import register_parts
from coldshelf.jobs.journal import Listener, Run, open_run
from coldshelf.joins import broadcast_if_small
from coldshelf.operators.catalog import IS_LIVE
from coldshelf.operators.verification import IS_VALID, STATUS, check_entries
from coldshelf.schemas import READ_AS, SLICE, STRING, TABLE, RowKind, struct
from coldshelf.sources import file_tasks
from coldshelf.sources.archive_reader import ParsedFiles, build_verdict_aggregates
from coldshelf.sources.archive_writer import bundle_files
from coldshelf.sources.hot import HotDatabase
from coldshelf.sources.scratch import stage
from coldshelf.sources.store import ArchiveRoot, ArchiveFileStore
from coldshelf.sources.versioned import DATA_FILE_COLUMN

HOT_ERASED = "hot_erased"
ARCHIVES_REWRITTEN = "archives_rewritten"
ENTRIES_UPDATED = "entries_updated"


@dataclass(frozen=True)
class ErasureReport:
    """The result of an erasure, including the files that the storage owner still has to clean up.

    ``hot`` has the ``removed_rows`` of each affected source table. ``entries`` has each searched entry as it was before
    the erasure, with its ``matches``, and the ``problem`` if its rewrite failed verification and was not committed.
    ``residue`` lists every ``file_path`` that may still contain matching rows, with the ``reason``.
    """

    hot: DataFrame
    entries: DataFrame
    residue: DataFrame


class _Eraser:
    def __init__(
        self,
        database: HotDatabase,
        run: Run,
        kind: RowKind,
        columns: Sequence[str],
        values: DataFrame,
    ):
        self.database = database
        self.run = run
        self.root = run.root
        self.kind = kind
        self.columns = columns
        self.values = values

    def marked(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add a ``_matched`` flag to each row. The values are distinct, so the joins cannot duplicate rows."""
        flagged = df.withColumn("_matched", lit(False))
        for column in self.columns:
            joined = flagged.join(
                self.values, expr(f"{prefix}{identifier(column)} = _value"), "left"
            )
            flagged = joined.withColumn(
                "_matched", expr("_matched OR _value IS NOT NULL")
            ).drop("_value")
        return flagged

    def erase_hot(self) -> DataFrame:
        table = self.database.tables[self.kind]

        def count_matches() -> DataFrame:
            return (
                self.marked(table.read_with_files())
                .filter("_matched")
                .groupBy(*TABLE, DATA_FILE_COLUMN)
                .count()
            )

        match_counts = self.run.step("hot-matches", count_matches)
        matches_by_file = dict(
            match_counts.groupBy(DATA_FILE_COLUMN).sum("count").collect()
        )
        table.rewrite(
            matches_by_file,
            self._unmatched,
            self.run.tag("erased"),
            sum(matches_by_file.values()),
        )
        return match_counts

    def _unmatched(self, df: DataFrame, prefix: str = "") -> DataFrame:
        return self.marked(df, prefix).filter("NOT _matched").drop("_matched")

    def search_archives(self) -> DataFrame:
        """Scan each live archive once for its ``status``, its ``matches`` and the fingerprint of its unmatched rows."""
        kinds = list(dict.fromkeys([self.kind, *self.database.kinds]))
        live = self.root.catalog.read().filter(IS_LIVE)
        entries = live.selectExpr(
            "id",
            *SLICE,
            "file_name",
            "content_rows",
            f"{literal(self.kind.name)} AS {READ_AS}",
        )
        files = self.root.store().named_by(entries.select("id", "file_name", READ_AS))
        records = self.marked(
            ParsedFiles.of(files, kinds, ["id"], [self.kind]).records(True, "row_0"),
            "row_0.",
        )
        match_aggs = {
            "matches": "count_if(_matched)",
            "kept_fingerprint": fingerprint("digest", "int(NOT _matched)"),
        }
        scan_results = records.groupBy("id").agg(
            *named(**build_verdict_aggregates(kinds), **match_aggs)
        )
        return entries.join(scan_results, "id", "left").selectExpr("*", STATUS)

    def rewrite_archives(self, entries: DataFrame) -> DataFrame:
        """Rewrite the entries' files without matching rows. Records are copied as text to preserve unknown columns."""
        root = self.root
        text_column = file_tasks.RECORD_TEXT
        output_folder = root.folder.relative(
            (root.folder / "slices").fresh(self.run.name)
        )
        name_mapping = entries.selectExpr(
            "file_name", f"concat({literal(output_folder)}, '/', id) AS heir"
        )
        store = root.store().named_by(name_mapping)
        path_expr = "concat(heir, '/part-', md5(concat_ws('@', file_path, file_offset)), '.gz') AS target_path"
        schema = StructType(
            [
                *(self.kind.payload[name] for name in self.columns),
                *struct(**{text_column: STRING}),
            ]
        )
        kind = replace(self.kind, payload=schema)
        file_columns = ["target_path", "heir", "appended"]
        parsed = ParsedFiles.of(
            store.narrowed(store.files.selectExpr("*", path_expr)),
            [kind],
            file_columns,
            [kind],
        ).stored()

        files = (
            parsed.blocks.filter("header IS NOT NULL")
            .select(*file_columns, "header")
            .distinct()
        )
        header_expr = f"array_join(transform(header, name -> {to_field('name')}), '{SEPARATOR}') || '\\n' AS line"
        retained_rows = self._unmatched(parsed.conversions(kind), "payload.")

        def compress(df: DataFrame, line_expr: str, position: int) -> DataFrame:
            lines = df.selectExpr("target_path", line_expr).sortWithinPartitions(
                "target_path"
            )
            compressed = lines.mapInArrow(
                file_tasks.deflate, "target_path string, file_data binary"
            )
            return compressed.withColumn("place", lit(position))

        chunks = (
            compress(files, header_expr, 0)
            .union(compress(retained_rows, f"payload.{text_column} AS line", 1))
            .join(files, "target_path")
        )
        null_columns = (
            f"NULL AS {name}"
            for name in file_tasks.BYTE_SOURCE_COLUMNS
            if name != "file_data"
        )
        written = bundle_files(
            chunks.selectExpr("*", "heir AS part_of", *null_columns),
            None,
            root.folder,
            ["place"],
        )
        file_aggs = named(size_bytes="sum(size_bytes)", modified_at="max(modified_at)")
        return (
            written.groupBy("file_path", "part_of", "appended")
            .agg(*file_aggs)
            .to(root.files.schema)
        )

    def verify(self, entries: DataFrame, parts: DataFrame) -> DataFrame:
        new_names = parts.selectExpr(
            "bigint(substring_index(part_of, '/', -1)) AS id", "part_of AS file_name"
        ).distinct()
        expected = (
            "file_name AS old_file_name",
            "content_rows - matches AS content_rows",
            "kept_fingerprint",
        )
        new_entries = entries.selectExpr("id", "content_date", READ_AS, *expected).join(
            new_names, "id", "left"
        )
        problem_expr = f"CASE WHEN NOT {IS_VALID} THEN status WHEN fingerprint <> kept_fingerprint THEN 'values_differ' END"
        return (
            check_entries(
                new_entries,
                ArchiveFileStore(parts, self.root.folder),
                [self.kind],
                fingerprints=True,
            )
            .selectExpr(*new_entries.columns, f"{problem_expr} AS problem")
            .selectExpr(
                "*", "IF(problem IS NULL, old_file_name, file_name) AS superseded_name"
            )
        )

    def update_entries(self, verified: DataFrame) -> None:
        updates = verified.selectExpr("id", "struct(file_name, content_rows) AS new")
        new_values = {
            name: coalesce(f"new.{name}", name)
            for name in ("file_name", "content_rows")
        }
        register_parts(self.run)
        self.root.catalog.update(
            lambda catalog: catalog.join(updates, "id", "left").withColumns(new_values),
            self.run.tag("erased"),
            verified,
        )

    def residue(
        self,
        hot_matches: DataFrame,
        scan_results: DataFrame,
        verification_results: DataFrame,
    ) -> DataFrame:
        reasons = scan_results.filter(f"NOT {IS_VALID}").selectExpr(
            "file_name", "'unsound' AS reason"
        )
        reasons = reasons.union(
            verification_results.selectExpr(
                "old_file_name", "nvl2(problem, 'not_rewritten', 'replaced')"
            )
        )
        live = (
            self.root.catalog.read()
            .filter(IS_LIVE)
            .selectExpr("file_name", "true AS live")
            .distinct()
        )
        files = (
            self.root.store()
            .files.join(reasons, "file_name", "left")
            .join(live, "file_name", "left")
        )
        archives = files.selectExpr(
            "file_path", "nvl(reason, nvl2(live, NULL, 'no_live_entry')) AS reason"
        )
        return (
            archives.dropna()
            .union(hot_matches.selectExpr(DATA_FILE_COLUMN, "'replaced_hot_file'"))
            .distinct()
        )


def erase_values(
    database: HotDatabase,
    root: ArchiveRoot,
    kind: RowKind,
    columns: Sequence[str],
    values: DataFrame,
    *,
    listener: Listener | None = None,
) -> ErasureReport:
    """Remove the rows of one kind in which any of ``columns`` equals a value in the first column of ``values``.

    Nulls never match, and there is no limit on the number of values. All hot rows and all valid live archives are
    searched, regardless of policy or hold. Only files with a match are rewritten. An entry's file name and row count
    are updated once the new file is verified; its timestamps are preserved, and it stays live even if it is now empty.
    An archive that cannot be read or rewritten does not block the others. If interrupted, call it again with the
    same values.

    Erased rows are no longer visible to any job, but they remain in storage until the ``residue`` files are deleted.
    """
    values = (
        values.selectExpr(f"{identifier(values.columns[0])} AS _value")
        .dropna()
        .distinct()
    )
    value_count, checksum = values.selectExpr(
        "count(*)", fingerprint("xxhash64(_value)")
    ).first()
    columns = list(dict.fromkeys(columns))
    arguments = {
        "database": database.folder.location,
        "kind": kind.name,
        "columns": columns,
        "values": checksum,
    }
    with open_run(root, "erase", arguments, listener) as run:
        # The values are personal data, so stage them in scratch space rather than in the journal, which is retained.
        eraser = _Eraser(
            database,
            run,
            kind,
            columns,
            broadcast_if_small(stage(values, "values"), value_count),
        )
        hot_matches = eraser.erase_hot()
        run.reached(HOT_ERASED)

        scan_results = run.step("searched", eraser.search_archives)
        valid_entries = scan_results.filter(
            f"{IS_VALID} AND kind = {literal(kind.name)}"
        )
        matching_entries = valid_entries.filter("matches > 0")
        parts = run.step("parts", partial(eraser.rewrite_archives, matching_entries))
        run.reached(ARCHIVES_REWRITTEN)
        verification_results = run.step(
            "receipts", partial(eraser.verify, matching_entries, parts)
        )
        eraser.update_entries(verification_results.filter("problem IS NULL"))
        run.reached(ENTRIES_UPDATED)

        entries = valid_entries.select("id", *SLICE, "content_rows", "matches")
        return ErasureReport(
            hot_matches.groupBy(*TABLE).agg(*named(removed_rows="sum(count)")),
            entries.join(verification_results.select("id", "problem"), "id", "left"),
            run.step(
                "residue",
                partial(
                    eraser.residue, hot_matches, scan_results, verification_results
                ),
            ),
        )
