"""Command-line interface: ``python -m coldshelf COMMAND``. Run it from cron or a workflow scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldshelf import schemas
from coldshelf.database.dialects import dialect_from_url
from coldshelf.database.discovery import discover_kinds
from coldshelf.database.source import SqlDatabase, tables_from_columns
from coldshelf.jobs import journal
from coldshelf.jobs.by_database import Database, get_archive_job, get_restore_job
from coldshelf.jobs.catalog import register_export_tree, rebuild_catalog
from coldshelf.jobs.clustering import compute_purge_costs, recluster
from coldshelf.jobs.erasure import erase_values
from coldshelf.jobs.expire import run_expiry
from coldshelf.jobs.recovery import resume
from coldshelf.jobs.salvage import salvage_archives
from coldshelf.jobs.scheduled import run_scheduled
from coldshelf.jobs.storage import compact_archives, move_archives, split_archives
from coldshelf.joins import create_local_df, union_all
from coldshelf.operators.calendars import collect_enabled_schedules
from coldshelf.operators.catalog import IS_LIVE, list_entries
from coldshelf.operators.policies import Policies
from coldshelf.operators.verification import check_entries
from coldshelf.plans.restore import Structure
from coldshelf.queries import all_queries
from coldshelf.queries.billing import BillingDataset
from coldshelf.reports.policies import policy_problems
from coldshelf.reports.storage import audit_storage, reclaimable
from coldshelf.session import build_session
from coldshelf.sources.folders import Folder
from coldshelf.sources.hot import HotDatabase
from coldshelf.sources.jdbc_database import (
    JdbcDatabase,
    TableKinds,
    build_column_metadata,
    distinct_row_kinds,
)
from coldshelf.sources.named_tables import CatalogDatabase
from coldshelf.sources.scratch import stage
from coldshelf.sources.store import ArchiveRoot

_OPTIONS = {
    "database": {
        "required": True,
        "help": "hot folder, catalog:FOLDER, jdbc:..., postgresql://... or sqlite:FOLDER",
    },
    "root": {"required": True, "help": "folder of the archive"},
    "to": {"required": True, "help": "the new folder to write to"},
    "tables": {"required": True, "help": "folder of the billing tables"},
    "policies": {
        "required": True,
        "help": "policy table, as Parquet or as a .json list",
    },
    "ignore-case": {
        "action": "store_true",
        "help": "let the policies find names that are kept in lower case",
    },
    "partition-day": {
        "action": "append",
        "default": [],
        "metavar": "NAME=SQL",
        "help": "a date from partition values",
    },
    "schedules": {
        "required": True,
        "help": "schedule table, as Parquet or as a .json list",
    },
    "as-of": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the run's instant; UTC unless it has a zone",
    },
    "through": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the last day to restore",
    },
    "catalog": {
        "help": "the catalog that was kept for the tree, as Parquet; without it, one is rebuilt"
    },
    "run": {"help": "the number of the run, if several are unfinished"},
    "policy-id": {"type": int, "help": "only this policy"},
    "entity": {"choices": ["record", "table"], "help": "only policies of this kind"},
    "structure": {
        "type": Structure,
        "choices": list(Structure),
        "default": Structure.TEMPLATE,
    },
    "purge": {
        "action": "store_true",
        "help": "delete archived rows; without it the run only copies",
    },
    "business-table": {
        "action": "append",
        "default": [],
        "metavar": "NAME=PARQUET",
        "help": "for policy queries",
    },
    "values": {
        "required": True,
        "help": "Parquet table with the values to erase in its first column",
    },
    "column": {
        "required": True,
        "action": "append",
        "help": "a column to search; can be given more than once",
    },
    "name": {
        "required": True,
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_DEPENDENT_OPTIONS = {"policies": "ignore-case", "database": "partition-day"}


def _command(*options: str):
    def decorator(method):
        method.options = (*options, *filter(None, map(_DEPENDENT_OPTIONS.get, options)))
        return method

    return decorator


class Commands:
    """CLI subcommands, one per public method. A returned DataFrame is printed or written to ``--output``."""

    def __init__(self, spark: SparkSession, given: argparse.Namespace):
        self.spark = spark
        self.given = given

    def _settings(self, path: str, schema: StructType) -> DataFrame:
        if path.endswith(".json"):
            return self.spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
        return self.spark.read.parquet(path).to(schema)

    @cached_property
    def _policies(self) -> Policies:
        policies = Policies.from_table(
            self._settings(self.given.policies, schemas.POLICIES)
        )
        return policies.ignoring_case() if self.given.ignore_case else policies

    def _business_tables(self) -> dict[str, DataFrame]:
        pairs = (
            pair.split("=", 1) for pair in getattr(self.given, "business_table", [])
        )
        return {name: self.spark.read.parquet(path) for name, path in pairs}

    @cached_property
    def _database(self) -> Database:
        if self.given.database.startswith("jdbc:"):
            return JdbcDatabase(
                self.spark, self.given.database, business_tables=self._business_tables()
            )
        if (
            folder := self.given.database.removeprefix("catalog:")
        ) != self.given.database:
            day_exprs = dict(pair.split("=", 1) for pair in self.given.partition_day)
            return CatalogDatabase(
                self.spark,
                folder,
                self._policies.schemas,
                self._business_tables(),
                day_exprs,
            )
        dialect = dialect_from_url(self.given.database)
        if dialect is None:
            return HotDatabase(self.spark, self.given.database, self._business_tables())
        kinds = discover_kinds(SqlDatabase(self.spark, dialect, []), self._policies)
        if not kinds:
            raise SystemExit(
                "coldshelf: no table of the database has a policy's name pattern and date column"
            )
        return SqlDatabase(self.spark, dialect, kinds, self._business_tables())

    @property
    def _is_live(self) -> bool:
        return not isinstance(self._database, HotDatabase)

    @cached_property
    def _jdbc_tables(self) -> TableKinds | None:
        if isinstance(self._database, JdbcDatabase):
            return self._database.kinds_of(
                self._database.tables(self._policies.schemas)
            )
        return None

    @property
    def _kinds(self) -> Sequence[schemas.RowKind]:
        return (
            self._database.kinds
            if self._jdbc_tables is None
            else distinct_row_kinds(self._jdbc_tables)
        )

    def _columns(self) -> DataFrame:
        if self._jdbc_tables is not None:
            return build_column_metadata(self.spark, self._jdbc_tables)
        if self._is_live:
            return stage(
                self._database.columns(policy.schemaname for policy in self._policies),
                "columns",
            )
        return self._database.declared()

    @cached_property
    def _root(self) -> ArchiveRoot:
        return ArchiveRoot(self.spark, self.given.root)

    @_command("tables", "database", "root")
    def init(self) -> None:
        """Initialize a hot database and an archive from the billing tables without copying the data."""
        billing = BillingDataset(self.spark, self.given.tables)
        billing.database_copy(location=self.given.database)
        billing.root_copy(self.given.root)

    @_command("database", "root", "policies", "catalog")
    def adopt(self) -> DataFrame | None:
        """Register the existing dated export tree in the archive root."""
        if self.given.catalog:
            return register_export_tree(
                self._root, self.spark.read.parquet(self.given.catalog)
            )
        register_export_tree(self._root)
        return rebuild_catalog(self._root, self._kinds, self._policies, self._columns())

    @_command("database", "policies")
    def validate(self) -> DataFrame:
        """Report problems that would cause a policy to fail or have no effect."""
        columns_df = self._columns()
        if self._jdbc_tables is not None:
            tables_df = create_local_df(self.spark, self._jdbc_tables, schemas.LISTING)
        else:
            tables_df = (
                tables_from_columns(columns_df)
                if self._is_live
                else self._database.listed()
            )
        return policy_problems(self._policies, tables_df, columns_df)

    @_command(
        "database",
        "root",
        "policies",
        "as-of",
        "purge",
        "policy-id",
        "entity",
        "business-table",
    )
    def archive(self) -> DataFrame:
        """Export, verify and catalog the data due for archiving, and optionally purge it."""
        args = self.given
        filters = {
            "policy_ids": None if args.policy_id is None else [args.policy_id],
            "entity": args.entity,
        }
        job = get_archive_job(self._database)
        return job(
            self._database,
            self._root,
            self._policies,
            args.as_of,
            purge=args.purge,
            **filters,
        ).slices

    @_command(
        "database",
        "root",
        "policies",
        "through",
        "as-of",
        "policy-id",
        "entity",
        "structure",
    )
    def restore(self) -> DataFrame:
        """Restore archived daily slices to their source tables."""
        args = self.given
        options = {
            "policy_id": args.policy_id,
            "entity": args.entity,
            "structure": args.structure,
        }
        job = get_restore_job(self._database)
        report = job(
            self._database,
            self._root,
            self._policies,
            args.through,
            args.as_of,
            **options,
        )
        return report.slices.select(*schemas.SLICE, "outcome", "loaded_rows", "problem")

    @_command("root", "policies", "as-of")
    def expire(self) -> DataFrame:
        """Remove archives past their retention period from the store."""
        return run_expiry(self._root, self._policies, self.given.as_of).unlisted

    @_command(
        "database", "root", "policies", "schedules", "as-of", "purge", "business-table"
    )
    def daily(self) -> DataFrame:
        """Run the archive policies scheduled for the day, then expire old archives."""
        schedules = collect_enabled_schedules(
            self._settings(self.given.schedules, schemas.SCHEDULES)
        )
        run_date = self.given.as_of.date()
        return run_scheduled(
            self._database,
            self._root,
            self._policies,
            schedules,
            run_date,
            purge=self.given.purge,
        )

    @_command("root", "policies", "policy-id")
    def entries(self) -> DataFrame:
        """List catalog entries, optionally filtered to one policy's schema."""
        return list_entries(
            self._root.catalog.read(), self._policies, self.given.policy_id
        ).drop("column_types")

    @_command("database", "root", "policies")
    def verify(self) -> DataFrame:
        """Read all live archives and list those that cannot be restored."""
        checked_df = check_entries(
            self._root.catalog.read().filter(IS_LIVE), self._root.store(), self._kinds
        )
        return checked_df.filter("status <> 'ok'").select(
            *schemas.SLICE, "status", "problem"
        )

    @_command("database", "root", "policies", "to")
    def salvage(self) -> DataFrame:
        """Recover valid records from unreadable archives into a folder and list what was quarantined."""
        root = self._root
        target = Folder.at(self.spark, self.given.to)
        return salvage_archives(
            root.catalog.read(), root.store(), self._kinds, target
        ).quarantine

    @_command("root", "policies")
    def audit(self) -> DataFrame:
        """Reconcile the catalog with the store and list mismatched paths."""
        return audit_storage(
            self._root.catalog.read(), self._root.store(), self._policies
        )

    @_command("database", "root", "policies")
    def reclaimable(self) -> DataFrame:
        """List the files that are no longer needed and can be deleted."""
        return reclaimable(self._root, None if self._is_live else self._database)

    @_command("database", "root", "policies")
    def compact(self) -> DataFrame:
        """Compact daily archives by table and month."""
        return compact_archives(self._root, self._kinds).select(
            *schemas.SLICE, "file_name"
        )

    @_command("database", "root", "policies")
    def split(self) -> DataFrame:
        """Split large, externally produced gzip files into parts that can be read in parallel."""
        return split_archives(self._root, self._kinds).select(
            *schemas.SLICE, "file_name"
        )

    @_command("database", "root", "policies", "values", "column")
    def erase(self) -> DataFrame:
        """Delete rows with the given values from hot tables and archives, and list files with possible residual data."""
        columns = self.given.column
        values_df = self.spark.read.parquet(self.given.values)
        search_cols = {
            kind: [name for name in columns if name in kind.payload.names]
            for kind in self._kinds
        }
        if self._is_live or set(columns).difference(*search_cols.values()):
            raise SystemExit(
                "coldshelf: erasing needs hot or catalog tables that have the columns"
            )
        unfinished_kinds = [
            run.request["arguments"].get("kind")
            for run in journal.Run.unfinished(self._root)
        ]
        kinds = sorted(
            filter(search_cols.get, search_cols),
            key=lambda kind: kind.name not in unfinished_kinds,
        )
        reports = [
            erase_values(self._database, self._root, kind, search_cols[kind], values_df)
            for kind in kinds
        ]
        return union_all(report.residue for report in reports).distinct()

    @_command("database", "policies")
    def cluster(self) -> DataFrame:
        """Recluster hot files that would make purges expensive, and report the resulting purge cost per day."""
        if self._is_live:
            raise SystemExit("coldshelf: a live database lays out its own files")
        recluster(self._database)
        return compute_purge_costs(self._database)

    @_command("root", "to")
    def move(self) -> DataFrame:
        """Copy the live archives to another root."""
        return move_archives(self._root, ArchiveRoot(self.spark, self.given.to)).select(
            "file_name", "copied"
        )

    @_command("name", "tables")
    def query(self) -> DataFrame:
        """Run a predefined query on the billing tables. Jobs run against a temporary copy."""
        return all_queries()[self.given.name](self.spark, self.given.tables)

    @_command("root")
    def status(self) -> None:
        """Show the status of unfinished runs, or of the latest run if all have finished."""
        runs = journal.Run.unfinished(self._root) or filter(
            None, [journal.Run.latest(self._root)]
        )
        print(
            "\n".join(
                f"{run.request['job']} run {run.name}: {run.state}" for run in runs
            )
            or "no run yet"
        )

    @_command("database", "root", "policies", "business-table")
    def resume(self) -> None:
        """Resume interrupted runs."""
        resume(self._root, self._database)

    @_command("root", "run")
    def unlock(self) -> None:
        """Unlock an in-progress run whose process has died."""
        journal.unlock_run(self._root, self.given.run)

    @_command("root", "run")
    def abandon(self) -> None:
        """Abandon an interrupted run."""
        journal.abandon_run(self._root, self.given.run)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coldshelf", description="Archive, restore and expire dated tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            subparser = subparsers.add_parser(
                name, help=method.__doc__, description=method.__doc__
            )
            subparser.set_defaults(method=method)
            subparser.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            for option in method.options:
                subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coldshelf").setLevel(logging.INFO)
    try:
        result_df = args.method(Commands(build_session(), args))
    except (journal.RootBusyError, FileExistsError, FileNotFoundError) as exc:
        raise SystemExit(f"coldshelf: {exc}") from exc
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(50, truncate=False)
