"""In-memory reference model of all tables, with the archive, restore and expiry jobs in plain Python."""

import calendar
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.files import read_archive
from tests.comparing import plain

DATE_COLUMNS = {
    "call_records": "started_at",
    "rate_records": "valid_until",
    "log_records": "logged_at",
}


def midnight(day):
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def day_of(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).date()
    return value if isinstance(value, date) else None


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def compute_cutoff_date(policy, today):
    if policy.arch_data_after is None or policy.arch_interval_name not in (
        "DAY",
        "MONTH",
        "YEAR",
    ):
        return None
    if policy.arch_interval_name == "DAY":
        return today - timedelta(policy.arch_data_after)
    month_start = today.replace(day=1)
    for _ in range(
        policy.arch_data_after * (12 if policy.arch_interval_name == "YEAR" else 1)
    ):
        month_start = (month_start - timedelta(1)).replace(day=1)
    return month_start.replace(
        day=min(today.day, calendar.monthrange(month_start.year, month_start.month)[1])
    )


def is_valid_regex(pattern):
    try:
        return pattern is not None and bool(re.compile(pattern))
    except re.error:
        return False


def search(pattern, text):
    return re.search(pattern, text, re.ASCII) if is_valid_regex(pattern) else None


def is_valid_date_format(fmt):
    return (
        fmt is not None
        and "YYYY" in fmt
        and not any(c.isalpha() for c in re.sub("YYYY|MM|DD", "", fmt))
    )


def parse_date_from_name(policy, table_name):
    name_match = search(policy.tblname_date_fmt_sbstr, table_name)
    if not name_match or not is_valid_date_format(policy.tblname_date_fmt_todate):
        return None
    pattern = re.escape(policy.tblname_date_fmt_todate)
    for field in ("YYYY", "MM", "DD"):
        pattern = pattern.replace(field, f"(?P<{field.lower()}>[0-9]{{{len(field)}}})")
    date_match = re.fullmatch(
        pattern, name_match[1 if name_match.re.groups else 0] or ""
    )
    try:
        return date_match and date(
            *(
                int(date_match.groupdict().get(field, 1))
                for field in ("yyyy", "mm", "dd")
            )
        )
    except ValueError:
        return None


class HotRow:
    def __init__(self, kind, schemaname, tblname, **payload):
        self.kind = kind
        self.table = (schemaname, tblname)
        self.payload = payload
        self.slice = (*self.table, day_of(payload[DATE_COLUMNS[kind]]))
        self.values = plain(payload)
        self.amount = payload.get("charge") or payload.get("price") or 0
        self.record = (self.values[0], *self.table, *self.values[1:])


def to_multiset(rows):
    return Counter(row.values for row in rows)


class ReferenceModel:
    def __init__(self, folder, kinds=tuple(DATE_COLUMNS), empty_archive=False):
        self.folder = folder
        self.policies = {
            policy.id: policy
            for policy in sorted(self.load("retention_policies"), key=lambda p: p.id)
        }
        self.listing = {
            (table.schemaname, table.tablename) for table in self.load("table_listing")
        }
        sorted_columns = sorted(
            self.load("table_columns"),
            key=lambda c: (c.ordinal_position, c.column_name),
        )
        self.columns = dict(
            group_by(sorted_columns, lambda c: (c.table_schema, c.table_name))
        )
        self.templates = {
            ".".join(table): [c.column_name for c in columns]
            for table, columns in self.columns.items()
        }
        self.hot = [
            HotRow(kind, **vars(row)) for kind in kinds for row in self.load(kind)
        ]
        self.files = (
            {}
            if empty_archive
            else {file.file_path: file for file in self.load("archive_files")}
        )
        self.catalog = {}
        for entry in [] if empty_archive else self.load("archive_catalog"):
            self.catalog[entry.schemaname, entry.tblname, entry.content_date] = entry
        self.written = {}

    def arrow(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def load(self, name):
        return [SimpleNamespace(**row) for row in self.arrow(name).to_pylist()]

    def live(self):
        return {
            key: entry
            for key, entry in self.catalog.items()
            if entry.deleted_at is None
        }

    def by_slice(self):
        return group_by(self.hot, lambda row: row.slice)

    def by_table(self):
        return group_by(self.hot, lambda row: row.table)

    def matches(self, policy):
        return [
            t
            for t in self.listing
            if t[0] == policy.schemaname and search(policy.tblname_pattern, t[1])
        ]

    def name_dated(self, policy, today):
        if (
            policy.entity != "table"
            or policy.condition_fmt is not None
            or not compute_cutoff_date(policy, today)
        ):
            return {}
        cutoff = compute_cutoff_date(
            policy,
            (
                today
                if "DD" in (policy.tblname_date_fmt_todate or "")
                else today.replace(day=1)
            ),
        )
        dates = {
            table: parse_date_from_name(policy, table[1])
            for table in self.matches(policy)
        }
        return {
            table: (day, cutoff) for table, day in dates.items() if day and day < cutoff
        }

    def query_selected(self, policy, today):
        if (
            policy.entity != "table"
            or policy.condition_fmt is None
            or not compute_cutoff_date(policy, today)
        ):
            return set()
        connection = duckdb.connect().register(
            "carrier_invoices", self.arrow("carrier_invoices")
        )
        query = policy.condition_fmt.replace(
            ":cutoff", f"DATE '{compute_cutoff_date(policy, today)}'"
        )
        try:
            table_names = connection.sql(query).select("tblname").fetchall()
        except duckdb.Error:
            return set()
        return {(policy.schemaname, name) for (name,) in table_names} & self.listing

    def record_selected(self, policy, today):
        applies = (
            policy.entity == "record"
            and policy.condition_fmt is not None
            and compute_cutoff_date(policy, today)
        )
        return self.matches(policy) if applies else []

    def selected(self, policy, today):
        selectors = self.record_selected, self.name_dated, self.query_selected
        return {table for selector in selectors for table in selector(policy, today)}

    def work(self, today):
        return {
            table: policy
            for policy in reversed(self.policies.values())
            for table in self.selected(policy, today)
        }

    def due_under(self, policy, tables, today):
        """Return (row, date) pairs for the rows in ``tables`` that are due, using the policy's date column."""
        cutoff = compute_cutoff_date(policy, today)
        dated_rows = [
            (row, day_of(row.payload.get(policy.date_clmn)))
            for row in self.hot
            if row.table in tables
        ]
        aged_rows = [(row, day) for row, day in dated_rows if day and day < cutoff]
        if policy.entity == "table":
            return aged_rows
        due_rows = []
        for kind, pairs in group_by(aged_rows, lambda pair: pair[0].kind).items():
            schema = self.arrow(kind).schema.append(pa.field("n", pa.int64()))
            arrow_table = pa.Table.from_pylist(
                [{**row.payload, "n": n} for n, (row, _) in enumerate(pairs)], schema
            )
            connection = (
                duckdb.connect()
                .execute("SET TimeZone = 'UTC'")
                .register("aged", arrow_table)
            )
            condition = policy.condition_fmt.replace(":cutoff", f"DATE '{cutoff}'")
            try:
                due_rows += [
                    pairs[n]
                    for (n,) in connection.sql(
                        f"SELECT n FROM aged WHERE {condition}"
                    ).fetchall()
                ]
            except duckdb.Error:
                continue
        return due_rows

    def due(self, today):
        """Map the key of each due slice to its policy and due rows."""
        work_list, slices = self.work(today), {}
        for policy in self.policies.values():
            for row, day in self.due_under(
                policy, {t for t, p in work_list.items() if p is policy}, today
            ):
                slices.setdefault((*row.table, day), (policy, []))[1].append(row)
        return slices

    def held_through(self, entry):
        days = getattr(self.policies.get(entry.data_id), "keep_restore_days", None)
        return (
            None
            if days is None or entry.restored_at is None
            else entry.restored_at.date() + timedelta(days)
        )

    def is_held(self, key, policy, today):
        hold_end = key in self.catalog and self.held_through(self.catalog[key])
        return bool(policy.keep_arch_days >= 0 and hold_end and hold_end >= today)

    def check(self, key):
        """Validate a slice's archive file against its catalog entry and return the status and rows."""
        entry = self.catalog[key]
        if entry.file_name in self.written:
            return "ok", self.written[entry.file_name]
        if entry.file_name not in self.files:
            return "missing", None
        archive = read_archive(self.files[entry.file_name].file_data)
        if archive is None:
            return "unreadable", None
        rows = [HotRow(archive.kind, *key[:2], **row) for row in archive.rows]
        return "ok" if len(rows) == entry.content_rows else "count_mismatch", rows

    def sound(self):
        """Return (key, entry, rows) for each live catalog entry that passes validation."""
        checked = ((key, entry, *self.check(key)) for key, entry in self.live().items())
        return [
            (key, entry, rows) for key, entry, status, rows in checked if status == "ok"
        ]

    def action(self, key, policy, rows, today):
        entry = self.catalog.get(key)
        if policy.keep_arch_days < 0:
            return "purge"
        if self.is_held(key, policy, today):
            return "held"
        if entry is None or entry.deleted_at:
            return "new"
        if entry.restored_at:
            return "replace"
        status, archived_rows = self.check(key)
        if status != "ok":
            return "conflict"
        if not to_multiset(archived_rows) - to_multiset(rows):
            return "replace"
        return "merge" if entry.purged_at else "conflict"

    def archive(self, today, purge=True, runs=lambda policy: True):
        """Run the archive job and return the result for each due slice, along with the dropped tables."""
        work_list = {
            table: policy for table, policy in self.work(today).items() if runs(policy)
        }
        results, purged_ids = {}, set()
        for key, (policy, rows) in self.due(today).items():
            if not runs(policy):
                continue
            action = self.action(key, policy, rows, today)
            result = results[key] = SimpleNamespace(
                policy=policy, action=action, due=rows, saved=[], purged=0
            )
            if action in ("new", "replace") or action == "merge" and purge:
                result.saved = rows + (self.check(key)[1] if action == "merge" else [])
                self.written[today, key] = result.saved
                new_entry = SimpleNamespace(
                    data_id=policy.id, blsingle_tbl_arch=policy.entity == "table"
                )
                vars(self.catalog.setdefault(key, new_entry)).update(
                    file_name=(today, key),
                    content_rows=len(result.saved),
                    archived_at=midnight(today),
                    restored_at=None,
                    deleted_at=None,
                    purged_at=midnight(today) if purge else None,
                    restore_template=policy.restore_template or None,
                )
            if purge and action not in ("held", "conflict"):
                result.purged = len(rows)
                purged_ids.update(map(id, rows))
        self.hot = [row for row in self.hot if id(row) not in purged_ids]
        dropped = {
            t for t, policy in work_list.items() if purge and policy.entity == "table"
        } - set(self.by_table())
        self.listing -= dropped
        return results, dropped

    def outcome(self, key, hot_rows):
        entry = self.catalog[key]
        template = entry.restore_template
        if entry.restored_at or not entry.purged_at:
            return "already_hot", []
        if entry.blsingle_tbl_arch:
            if (
                template != self.policies[entry.data_id].restore_template
                or template not in self.templates
            ):
                return "no_template", []
        elif key[:2] not in self.listing:
            return "no_table", []
        status, rows = self.check(key)
        if status != "ok":
            return status, []
        if not to_multiset(rows) - to_multiset(hot_rows):
            return "present", []
        return (
            ("conflict", [])
            if to_multiset(rows) & to_multiset(hot_rows)
            else ("restored", rows)
        )

    def restore(self, predicate, as_of):
        """Restore the catalog entries matching ``predicate`` and return each slice's outcome and loaded rows."""
        hot_by_slice = self.by_slice()
        keys = [
            key
            for key, entry in self.live().items()
            if entry.data_id in self.policies and predicate(key, entry)
        ]
        results = {}
        for key in sorted(
            keys, key=lambda key: not self.catalog[key].blsingle_tbl_arch
        ):
            outcome, rows = results[key] = self.outcome(key, hot_by_slice[key])
            self.hot += rows
            if outcome == "restored":
                self.listing.add(key[:2])
            if outcome in ("restored", "present"):
                self.catalog[key].restored_at = as_of
        return results

    def expired(self, today):
        retention = {
            key: getattr(self.policies.get(e.data_id), "keep_arch_days", 0)
            for key, e in self.live().items()
        }
        return [
            self.catalog[key]
            for key, days in retention.items()
            if days > 0 and key[2] + timedelta(days) < today
        ]

    def expire(self, today):
        expired = self.expired(today)
        for entry in expired:
            entry.deleted_at = midnight(today)
        return expired
