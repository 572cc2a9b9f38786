"""Expected results for queries that cannot be expressed in SQL, registered by query name."""

import gzip
import re
from collections import Counter
from datetime import date, timedelta
from types import SimpleNamespace

from tests.brute_force.files import read_archive, salvage_archive
from tests.brute_force.world import (
    HotRow,
    ReferenceModel,
    to_multiset,
    compute_cutoff_date,
    group_by,
    is_valid_date_format,
    is_valid_regex,
    midnight,
    search,
)

TODAY = date(2024, 8, 31)
NOW = midnight(TODAY)
CALLS = ["call_records"]
CALLS_AND_RATES = ["call_records", "rate_records"]

EXPECTED_RESULTS = {}


def register_expected(**options):
    def register(func):
        EXPECTED_RESULTS[func.__name__] = lambda folder: list(
            func(ReferenceModel(folder, **options))
        )
        return func

    return register


def total(rows):
    return sum(row.amount for row in rows)


def get_dated_files(world):
    """Yield the slice key, file and parsed archive for each file with a date-partitioned path."""
    for path, file in world.files.items():
        if match := search(r"\A([^/]+)/(\d{8})/([^/]+)\.backup\.gz\Z", path):
            try:
                day = date.fromisoformat(match[2])
            except ValueError:
                continue
            yield (match[1], match[3], day), file, read_archive(file.file_data)


@register_expected(kinds=[])
def name_dated_tables(world):
    for policy in world.policies.values():
        yield from (
            (policy.id, *table, *dates)
            for table, dates in world.name_dated(policy, TODAY).items()
        )


@register_expected(kinds=[])
def query_selected_tables(world):
    for policy in world.policies.values():
        yield from (
            (policy.id, *table, compute_cutoff_date(policy, TODAY))
            for table in world.query_selected(policy, TODAY)
        )


@register_expected(kinds=[])
def archive_work_list(world):
    for table, p in world.work(TODAY).items():
        keep_archive = p.keep_arch_days >= 0
        yield *table, p.id, p.entity, p.date_clmn, compute_cutoff_date(
            p, TODAY
        ), keep_archive, p.restore_template, p.keep_restore_days


@register_expected(kinds=[])
def overruled_policies(world):
    def retention_days(policy):
        return max(policy.keep_arch_days or float("inf"), 0)

    work_list = world.work(TODAY)
    for policy in world.policies.values():
        for table in world.selected(policy, TODAY):
            if work_list[table] is not policy:
                yield *table, work_list[table].id, policy.id, retention_days(
                    work_list[table]
                ) < retention_days(policy)


@register_expected()
def retention_disposition(world):
    hot_by_table = world.by_table()
    for table, policy in world.work(TODAY).items():
        days = policy.keep_arch_days
        disposition = (
            "purge_only"
            if days < 0
            else "archive_with_expiry" if days else "archive_forever"
        )
        yield *table, policy.id, days >= 0, disposition, (
            days if days > 0 else None
        ), len(hot_by_table[table])


@register_expected()
def conditional_aged_rows(world):
    for policy in world.policies.values():
        for row, day in world.due_under(
            policy, set(world.record_selected(policy, TODAY)), TODAY
        ):
            yield policy.id, *row.table, row.values[0], day


@register_expected()
def aged_days(world):
    return [
        (*key, policy.id, len(rows)) for key, (policy, rows) in world.due(TODAY).items()
    ]


@register_expected()
def restore_hold_filter(world):
    return [
        row
        for row in aged_days(world)
        if not world.is_held(row[:3], world.policies[row[3]], TODAY)
    ]


@register_expected()
def archive_plan(world):
    live_entries = world.live()
    for key, (policy, rows) in world.due(TODAY).items():
        declared_count = live_entries[key].content_rows if key in live_entries else None
        yield *key, policy.id, world.action(key, policy, rows, TODAY), len(
            rows
        ), declared_count


@register_expected()
def backlog_drain_plan(world):
    for slices in group_by(aged_days(world), lambda row: row[3]).values():
        row_budget, runs = -(-sum(row[4] for row in slices) // 10), []
        for row in sorted(slices, key=lambda row: (row[2], row[0], row[1])):
            if not runs or sum(other[4] for other in runs[-1]) + row[4] > row_budget:
                runs.append([])
            runs[-1].append(row)
        yield from (
            (*row, n, sum(other[4] for other in run))
            for n, run in enumerate(runs, 1)
            for row in run
        )


@register_expected()
def archive_job(world):
    results, _ = world.archive(TODAY)
    return [
        (*key, r.policy.id, r.action, len(r.due), len(r.saved), r.purged)
        for key, r in results.items()
    ]


@register_expected()
def archive_job_restart(world):
    world.archive(TODAY)
    hot = world.by_slice()
    for key, e in world.catalog.items():
        yield *key, e.data_id, e.content_rows, e.archived_at, e.restored_at, e.deleted_at, e.purged_at, len(
            hot[key]
        )


@register_expected()
def archive_copy_only_job(world):
    results, _ = world.archive(TODAY, purge=False)
    hot_by_slice = world.by_slice()
    return [
        (*key, len(r.due), len(r.due), NOW, False, len(hot_by_slice[key]))
        for key, r in results.items()
        if r.saved
    ]


@register_expected(kinds=["rate_records"])
def archive_records_job(world):
    world.archive(TODAY, runs=lambda policy: policy.entity == "record")
    return [row.record for row in world.hot]


def _table_results(world, policy_filter):
    work_list = {
        table: policy
        for table, policy in world.work(TODAY).items()
        if policy_filter(policy)
    }
    results, dropped = world.archive(TODAY, runs=policy_filter)
    hot_by_table = world.by_table()
    slices_by_table = group_by(results, lambda key: key[:2])
    for table, policy in work_list.items():
        yield table, policy, [results[key] for key in slices_by_table[table]], len(
            hot_by_table[table]
        ), table in dropped


@register_expected()
def retire_tables(world):
    for table, policy, results, remaining, dropped in _table_results(
        world, lambda policy: policy.entity == "table"
    ):
        archived_count = sum(r.purged for r in results if r.action != "purge")
        yield *table, policy.id, archived_count, sum(
            r.purged for r in results
        ), remaining, dropped


@register_expected()
def purge_only_job(world):
    for table, policy, results, remaining, dropped in _table_results(
        world, lambda policy: policy.keep_arch_days < 0
    ):
        yield *table, policy.id, policy.entity, len(results), sum(
            r.purged for r in results
        ), remaining, dropped


@register_expected(kinds=CALLS)
def late_row_merge(world):
    return [
        row.record
        for r in world.archive(TODAY)[0].values()
        if r.action == "merge"
        for row in r.saved
    ]


@register_expected(kinds=CALLS, empty_archive=True)
def archive_restore_round_trip(world):
    archived = {
        id(row)
        for policy, rows in world.due(TODAY).values()
        if policy.keep_arch_days >= 0
        for row in rows
    }
    return [(*row.record, id(row) in archived) for row in world.hot]


@register_expected()
def scheduled_run_job(world):
    def is_scheduled_today(schedule):  # TODAY is a Saturday and the last day of August.
        days = schedule.check_interval_days
        rules = {
            "WEEK": len(days) in (0, 7) or 6 in days,
            "MONTH": not days or 31 in days or -1 in days,
        }
        return schedule.enabled and rules.get(schedule.check_interval)

    scheduled = {
        s.data_id for s in world.load("run_schedules") if is_scheduled_today(s)
    }
    results = group_by(
        world.archive(TODAY, runs=lambda p: p.id in scheduled)[0].values(),
        lambda r: r.policy.id,
    )
    expired = Counter(entry.data_id for entry in world.expire(TODAY))
    for pid in world.policies:
        yield pid, pid in scheduled, sum(bool(r.saved) for r in results[pid]), sum(
            r.purged for r in results[pid]
        ), expired[pid]


@register_expected(empty_archive=True)
def successive_archive_runs(world):
    for day in (date(2024, 6, 30), date(2024, 7, 31), TODAY):
        results, dropped = world.archive(day)
        counts = (
            sum(bool(r.saved) for r in results.values()),
            sum(r.purged for r in results.values()),
            len(dropped),
        )
        yield day, *counts, len(world.expire(day)), len(world.hot), sum(
            e.content_rows for e in world.live().values()
        )


def _restore_through_september(world):
    return world.restore(lambda key, _: key[2] <= date(2023, 9, 30), NOW)


@register_expected(kinds=CALLS_AND_RATES)
def restore_job(world):
    results = _restore_through_september(world)
    hot_by_slice = world.by_slice()
    for key, (outcome, rows) in results.items():
        yield *key, outcome, len(rows), len(hot_by_slice[key]), world.catalog[
            key
        ].restored_at


@register_expected(kinds=CALLS_AND_RATES)
def restore_job_restart(world):
    _restore_through_september(world)
    for key, rows in world.by_slice().items():
        if key[2]:
            yield *key, len(rows), total(rows), getattr(
                world.catalog.get(key), "restored_at", None
            )


@register_expected(kinds=CALLS_AND_RATES)
def restore_append(world):
    before = world.by_table()
    results = world.restore(
        lambda key, entry: key[2] <= TODAY and not entry.blsingle_tbl_arch, NOW
    )
    after = world.by_table()
    for table, keys in group_by(results, lambda key: key[:2]).items():
        loaded_count = sum(results[key][0] == "restored" for key in keys)
        yield *table, loaded_count, len(keys) - loaded_count, len(before[table]), len(
            after[table]
        ), total(after[table])


@register_expected(kinds=CALLS_AND_RATES)
def restore_from_template(world):
    existing_tables = set(world.listing)
    results = world.restore(
        lambda key, entry: key[2] <= TODAY and entry.blsingle_tbl_arch, NOW
    )
    for table, keys in group_by(results, lambda key: key[:2]).items():
        loaded_keys = [key for key in keys if results[key][0] == "restored"]
        rejected = sum(results[key][0] == "no_template" for key in keys)
        created = bool(loaded_keys) and table not in existing_tables
        columns = (
            ",".join(world.templates[world.catalog[min(loaded_keys)].restore_template])
            if created
            else None
        )
        row_count = sum(len(results[key][1]) for key in loaded_keys)
        yield *table, created, columns, len(loaded_keys), rejected, len(keys) - len(
            loaded_keys
        ) - rejected, row_count


@register_expected(kinds=CALLS)
def disputed_invoice_restore(world):
    disputed = [
        invoice
        for invoice in world.load("carrier_invoices")
        if invoice.invoice_state == "disputed"
    ]
    invoice_by_table = {
        (
            f"bill_{i.direction}",
            f"{i.direction}_{i.carrier_id}_{i.invoice_id}_{suffix}",
        ): i.invoice_id
        for i in disputed
        if i.carrier_id is not None
        for suffix in ("calls", "redo")
    }
    results = world.restore(lambda key, _: key[:2] in invoice_by_table, NOW)
    hot_by_invoice = group_by(world.hot, lambda row: invoice_by_table.get(row.table))
    for invoice in disputed:
        outcomes = [
            outcome
            for key, (outcome, _) in results.items()
            if invoice_by_table[key[:2]] == invoice.invoice_id
        ]
        failed_count = sum(
            outcome not in ("restored", "present", "already_hot")
            for outcome in outcomes
        )
        rows = hot_by_invoice[invoice.invoice_id]
        yield invoice.invoice_id, invoice.amount, outcomes.count(
            "restored"
        ), failed_count, len(rows), total(rows)


@register_expected(kinds=CALLS_AND_RATES)
def restore_request_stream(world):
    for request in sorted(
        world.load("restore_requests"), key=lambda r: (r.requested_at, r.request_id)
    ):

        def matches_request(
            key,
            entry,
            end_date=request.restore_to_this_date,
            policy_id=request.type_archive,
        ):
            return (
                end_date is not None
                and key[2] <= end_date
                and policy_id in (None, 0, entry.data_id)
            )

        for key, (outcome, rows) in world.restore(
            matches_request, request.requested_at
        ).items():
            if outcome == "restored":
                yield *key, request.request_id, request.requested_at, len(rows)


@register_expected(kinds=[])
def restore_reconciliation(world):
    for key, entry in world.live().items():
        status, rows = world.check(key)
        yield entry.id, *key, entry.content_rows, (
            None if rows is None else len(rows)
        ), status


@register_expected(kinds=CALLS_AND_RATES)
def purge_reconciliation(world):
    hot_by_slice = world.by_slice()
    for key, entry in world.live().items():
        if entry.restored_at or not entry.purged_at:
            (status, rows), hot_rows = world.check(key), hot_by_slice[key]
            rows_match = status == "ok" and to_multiset(rows) == to_multiset(hot_rows)
            yield *key, entry.content_rows, len(hot_rows), entry.content_rows == len(
                hot_rows
            ), rows_match


@register_expected(kinds=CALLS)
def purge_slices(world):
    verified = {
        row[:3]
        for row in purge_reconciliation(world)
        if row[-1] and not world.catalog[row[:3]].restored_at
    }
    for table, rows in world.by_table().items():
        remaining = [row for row in rows if row.slice not in verified]
        yield *table, len({row.slice for row in rows} & verified), len(rows) - len(
            remaining
        ), len(remaining), total(remaining)


@register_expected(kinds=CALLS_AND_RATES)
def restored_slice_diff(world):
    hot_by_slice = world.by_slice()
    for key, entry, rows in world.sound():
        if entry.restored_at:
            archived = to_multiset(rows)
            hot = to_multiset(hot_by_slice[key])
            hold_end = world.held_through(entry)
            counts = (
                (archived & hot).total(),
                (hot - archived).total(),
                (archived - hot).total(),
            )
            yield *key, *counts, hold_end, bool(hold_end and hold_end >= TODAY)


@register_expected(kinds=CALLS_AND_RATES)
def double_restore_repair(world):
    hot_by_slice = world.by_slice()
    for key, entry, rows in world.sound():
        hot_counts = to_multiset(hot_by_slice[key])
        copies = min(
            (hot_counts[row] // count for row, count in to_multiset(rows).items()),
            default=0,
        )
        if entry.restored_at and copies > 1:
            duplicate_count = len(rows) * (copies - 1)
            yield *key, copies, hot_counts.total(), duplicate_count, hot_counts.total() - duplicate_count


@register_expected(kinds=CALLS)
def hot_and_archived_traffic(world):
    hot, calls = world.by_slice(), [(row, True) for row in world.hot]
    for key, entry, rows in world.sound():
        if entry.purged_at and not entry.restored_at:
            by_values = {row.values: row for row in rows if row.kind == "call_records"}
            calls += [
                (by_values[v], False)
                for v in (to_multiset(rows) - to_multiset(hot[key])).elements()
                if v in by_values
            ]
    dated_calls = [call for call in calls if call[0].slice[2]]
    for key, group in group_by(
        dated_calls,
        lambda c: (c[0].payload["carrier_id"], c[0].slice[2].replace(day=1)),
    ).items():
        rows, hot_count = [row for row, _ in group], sum(is_hot for _, is_hot in group)
        yield *key, hot_count, len(rows) - hot_count, sum(
            row.payload["duration_s"] or 0 for row in rows
        ), total(rows)


@register_expected(kinds=[])
def archive_read(world):
    return [
        (*row.record, key[2])
        for key, _, rows in world.sound()
        for row in rows
        if row.kind == "rate_records"
    ]


@register_expected(kinds=[])
def archive_compaction(world):
    for bundle_key, members in group_by(
        world.sound(), lambda m: (*m[0][:2], m[0][2].replace(day=1))
    ).items():
        days, rows = [key[2] for key, _, _ in members], [
            row for _, _, rows in members for row in rows
        ]
        yield *bundle_key, len(days), min(days), max(days), len(rows), total(rows)


@register_expected(kinds=[])
def oversized_archive_split(world):
    size_limit = 2 * (
        sum(file.size_bytes for file in world.files.values()) // len(world.files)
    )
    for key, entry, rows in world.sound():
        if (file := world.files[entry.file_name]).size_bytes > size_limit:
            parts, size = 1, 0
            for record in re.findall(
                rb'(?:[^"\n]|"[^"]*")+\n?', gzip.decompress(file.file_data)
            )[1:]:
                parts, size = (
                    (parts + 1, len(record))
                    if size > size_limit
                    else (parts, size + len(record))
                )
            yield *key, parts, len(rows), total(rows)


@register_expected(kinds=[])
def common_column_projection(world):
    for key, entry, rows in world.sound():
        old = entry.restore_template
        new = getattr(world.policies.get(entry.data_id), "restore_template", None)
        if (
            entry.blsingle_tbl_arch
            and old != new
            and old in world.templates
            and new in world.templates
        ):
            common_columns = set(world.templates[old]) & set(world.templates[new])
            for row in rows:
                if row.kind == "call_records":
                    call_id, *rest = (
                        value if name in common_columns else None
                        for name, value in row.payload.items()
                    )
                    yield call_id, *key[:2], *rest


@register_expected(kinds=[])
def dated_archive_import(world):
    for key, _, archive in get_dated_files(world):
        if archive and archive.kind == "call_records":
            yield from (
                (*HotRow(archive.kind, *key[:2], **row).record, key[2])
                for row in archive.rows
            )


@register_expected(kinds=[])
def catalog_rebuild(world):
    for key, file, archive in get_dated_files(world):
        if archive:
            policies = (
                p
                for p in world.policies.values()
                if p.schemaname == key[0] and p.keep_arch_days >= 0
            )
            owner = next(
                (
                    (p.id, p.entity == "table")
                    for p in policies
                    if search(p.tblname_pattern, key[1])
                ),
                [None] * 2,
            )
            names = (
                ".".join(table)
                for table in world.columns
                if table[0] == key[0] and table[1].startswith("_")
            )
            template = min(
                (name for name in names if world.templates[name] == archive.header),
                default=None,
            )
            yield *key, *owner, file.file_path, len(
                archive.rows
            ), file.modified_at, template


@register_expected(kinds=[])
def archive_verify_stream(world):
    archives = {file.file_path: archive for _, file, archive in get_dated_files(world)}
    entries_by_path = group_by(world.live().values(), lambda entry: entry.file_name)
    for path in world.files:
        if archive := archives.get(path):
            declared = {entry.content_rows for entry in entries_by_path[path]}
            status = (
                "uncatalogued"
                if not declared
                else "ok" if declared == {len(archive.rows)} else "count_mismatch"
            )
            yield path, status, len(archive.rows), archive.text_bytes
        else:
            yield path, "unreadable" if path in archives else "not_archive", None, None


@register_expected(kinds=[])
def catalog_change_stream(world):
    for change in sorted(
        world.load("catalog_changes"), key=lambda c: (c.changed_at, c.change_id)
    ):
        key = change.schemaname, change.tblname.replace('"', ""), change.content_date
        required_fields = (
            change.data_id,
            change.blsingle_tbl_arch,
            change.file_name,
            change.content_rows,
        )
        if change.change_kind == "archived" and None not in required_fields:
            new_entry = SimpleNamespace(
                data_id=change.data_id, blsingle_tbl_arch=change.blsingle_tbl_arch
            )
            vars(world.catalog.setdefault(key, new_entry)).update(
                file_name=change.file_name,
                content_rows=change.content_rows,
                restore_template=change.restore_template or None,
                archived_at=change.changed_at,
                **dict.fromkeys(["restored_at", "deleted_at", "purged_at"]),
            )
        elif change.change_kind in ("restored", "deleted") and key in world.catalog:
            setattr(world.catalog[key], f"{change.change_kind}_at", change.changed_at)
    for key, e in world.catalog.items():
        metadata = (
            e.archived_at,
            e.restored_at,
            e.deleted_at,
            e.restore_template,
            e.purged_at,
        )
        yield *key, e.data_id, e.blsingle_tbl_arch, e.file_name, e.content_rows, *metadata


def throttle(events, period):
    """Throttle (key, time, id) events per key and return each emitted event with the count suppressed after it."""
    emitted = []
    for key, event_time, event_id in sorted(
        event for event in events if None not in event
    ):
        last = emitted[-1] if emitted and emitted[-1][0] == key else None
        if last and event_time.replace(microsecond=0) - last[1].replace(
            microsecond=0
        ) <= timedelta(seconds=period):
            last[3] += 1
        else:
            emitted.append([key, event_time, event_id, 0])
    return emitted


@register_expected(kinds=[])
def event_throttle(world):
    return throttle(
        [
            (record.log_key, record.logged_at, record.log_id)
            for record in world.load("log_records")
        ],
        60,
    )


@register_expected(kinds=[])
def event_throttle_stream(world):
    return [event[:3] for event in event_throttle(world)]


@register_expected(kinds=[])
def policy_validation(world):
    def has_date_column(table, name):
        return any(
            c.column_name == name and c.data_type in ("date", "timestamp")
            for c in world.columns.get(table, [])
        )

    for p in world.policies.values():
        tables = world.matches(p)
        valid_name_format = is_valid_regex(
            p.tblname_date_fmt_sbstr
        ) and is_valid_date_format(p.tblname_date_fmt_todate)
        violations = {
            "bad_entity": p.entity not in ("record", "table"),
            "no_cutoff": not compute_cutoff_date(p, TODAY),
            "bad_pattern": not is_valid_regex(p.tblname_pattern),
            "no_condition": p.entity == "record" and p.condition_fmt is None,
            "bad_name_format": p.entity == "table"
            and p.condition_fmt is None
            and not valid_name_format,
            "no_template": p.entity == "table"
            and p.keep_arch_days >= 0
            and p.restore_template not in world.templates,
            "no_date_column": p.date_clmn is None
            or not all(has_date_column(table, p.date_clmn) for table in tables),
        }
        yield from (
            (p.id, violation, len(tables))
            for violation, applies in violations.items()
            if applies
        )


@register_expected()
def policy_coverage_report(world):
    tables_by_policy = {
        p.id: {*world.matches(p), *world.query_selected(p, TODAY)}
        for p in world.policies.values()
    }
    work_list = world.work(TODAY)
    hot = world.by_table()
    for table in world.listing:
        ids = [
            str(policy_id)
            for policy_id, tables in tables_by_policy.items()
            if table in tables
        ]
        coverage = ["uncovered", "covered", "overlap"][min(len(ids), 2)]
        yield *table, len(ids), ",".join(ids) or None, coverage, getattr(
            work_list.get(table), "id", None
        ), len(hot[table])


@register_expected()
def retention_compliance_report(world):
    table_counts = Counter(policy.id for policy in world.work(TODAY).values())
    due = group_by(aged_days(world), lambda row: row[3])
    expired = group_by(world.expired(TODAY), lambda e: e.data_id)
    for pid, policy in world.policies.items():
        overdue = [row for row in due[pid] if not world.is_held(row[:3], policy, TODAY)]
        overdue_rows = sum(row[4] for row in overdue)
        oldest = min((row[2] for row in overdue), default=None)
        held = sum(row[4] for row in due[pid]) - overdue_rows
        stale = sum(entry.content_rows for entry in expired[pid])
        yield pid, table_counts[pid], len(overdue), overdue_rows, oldest, held, len(
            expired[pid]
        ), stale, not overdue and not expired[pid]


@register_expected(kinds=[])
def archive_salvage_job(world):
    for key, entry in world.live().items():
        if world.check(key)[0] == "unreadable":
            gzip_ok, rows = salvage_archive(world.files[entry.file_name].file_data)
            amount = sum(row.get("charge") or row.get("price") or 0 for row in rows)
            yield entry.id, *key, gzip_ok, len(rows), max(
                entry.content_rows - len(rows), 0
            ), amount


@register_expected()
def reclaimable_files(world):
    def get_referenced_paths():
        return {entry.file_name for entry in world.live().values()}

    entries_by_path = group_by(world.catalog.values(), lambda entry: entry.file_name)
    referenced_by_stage = {"earlier": get_referenced_paths()}
    world.archive(TODAY)
    referenced_by_stage["archive"] = get_referenced_paths()
    for _, entry, _ in world.sound():
        entry.file_name = None
    referenced_by_stage["compaction"] = get_referenced_paths()
    world.expire(TODAY)
    referenced_by_stage["expiry"] = get_referenced_paths()
    for path in (
        entries_by_path.keys() & world.files.keys() - referenced_by_stage["expiry"]
    ):
        freed_by = next(
            stage for stage, paths in referenced_by_stage.items() if path not in paths
        )
        yield path, world.files[path].size_bytes, freed_by, min(
            entry.id for entry in entries_by_path[path]
        )


@register_expected()
def concurrent_policy_runs(world):
    work_list = world.work(TODAY)
    results, dropped = world.archive(TODAY)
    for policy_id, tables in group_by(
        work_list, lambda table: work_list[table].id
    ).items():
        counts = [
            len(result.saved)
            for result in results.values()
            if result.policy.id == policy_id and result.saved
        ]
        hot = world.by_table()
        yield policy_id, len(counts), sum(counts), sum(
            len(hot[table]) for table in tables
        ), len(dropped & set(tables))


@register_expected(empty_archive=True)
def archive_in_place_job(world):
    def count_by_month(rows):
        return Counter(
            (row.kind, row.slice[2] and row.slice[2].replace(day=1)) for row in rows
        )

    before = count_by_month(world.hot)
    results, _ = world.archive(TODAY)
    after = count_by_month(world.hot)
    restored = count_by_month(
        row
        for key, r in results.items()
        if key[2] <= date(2024, 1, 15)
        for row in r.saved
    )
    return [
        (*key, count, after[key], after[key] + restored[key], count == after[key])
        for key, count in before.items()
    ]


@register_expected(kinds=CALLS)
def number_erasure_job(world):
    phone_numbers = {
        row.payload["caller"] for row in world.hot if (row.payload["charge"] or 0) < 0
    } - {None}

    def count_matches(rows):
        return sum(
            row.payload["caller"] in phone_numbers
            or row.payload["callee"] in phone_numbers
            for row in rows
        )

    def is_call_file(entry):
        return (
            read_archive(world.files[entry.file_name].file_data).kind == "call_records"
        )

    hot_by_table = world.by_table()
    archives = group_by(
        [item for item in world.sound() if is_call_file(item[1])],
        lambda item: item[0][:2],
    )
    for table in hot_by_table.keys() | archives.keys():
        erased = [count_matches(rows) for *_, rows in archives[table]]
        archived = [len(rows) for *_, rows in archives[table]]
        hot_counts = count_matches(hot_by_table[table]), len(
            hot_by_table[table]
        ) - count_matches(hot_by_table[table])
        yield *table, *hot_counts, sum(map(bool, erased)), sum(erased), sum(
            archived
        ) - sum(erased)
