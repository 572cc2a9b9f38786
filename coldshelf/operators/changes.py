"""Apply workers' change events to the catalog, tolerating duplicate and out-of-order delivery.

The result of replaying a slice's events in time order depends on only four of them: its first and
last archive events and its last restore and delete events. These are min/max aggregates, so they are
order-independent, idempotent, and can be computed on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coldshelf.functions.sql_text import named
from coldshelf.operators.catalog import upsert
from coldshelf.schemas import SLICE

_REJECTION_REASON = """CASE WHEN change_kind NOT IN ('archived', 'restored', 'deleted') THEN 'unknown_kind'
    WHEN change_kind <> 'archived' THEN NULL
    WHEN data_id IS NULL THEN 'no_policy' WHEN blsingle_tbl_arch IS NULL THEN 'no_table_flag'
    WHEN file_name IS NULL THEN 'no_file_name' WHEN content_rows IS NULL THEN 'no_row_count' END"""


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the change events that cannot be applied, with the reason in ``rejection``."""
    return changes.selectExpr("*", f"{_REJECTION_REASON} AS rejection").filter(
        "rejection IS NOT NULL"
    )


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Reduce each slice to the four events that determine its state. Table names are unquoted to match the catalog."""
    valid_changes = changes.filter(f"{_REJECTION_REASON} IS NULL").withColumns(
        {
            "tblname": expr("""replace(tblname, '"', '')"""),
            "turn": expr("struct(changed_at, change_id)"),
        }
    )

    def when_kind(kind: str, value: str) -> str:
        return f"IF(change_kind = '{kind}', {value}, NULL)"

    return valid_changes.groupBy(*SLICE).agg(
        *named(
            first_archived=f"min({when_kind('archived', 'struct(turn, data_id, blsingle_tbl_arch)')})",
            last_archived=f"max({when_kind('archived', 'struct(turn, file_name, content_rows, restore_template)')})",
            last_restored=f"max({when_kind('restored', 'turn')})",
            last_deleted=f"max({when_kind('deleted', 'turn')})",
        )
    )


def merge_summaries(summaries: DataFrame, **extra_aggs: str) -> DataFrame:
    """Merge each slice's summaries into one, as if all their events were summarized together, adding ``extra_aggs``."""
    latest_aggs = {
        name: f"max({name})"
        for name in ("last_archived", "last_restored", "last_deleted")
    }
    return summaries.groupBy(*SLICE).agg(
        *named(first_archived="min(first_archived)", **latest_aggs, **extra_aggs)
    )


def apply_changes(catalog: DataFrame, summary: DataFrame) -> DataFrame:
    """Apply summarized events to the catalog. A restore or delete is ignored if a later archive event supersedes it."""
    manifest = summary.filter("last_archived IS NOT NULL").selectExpr(
        *SLICE,
        "first_archived.data_id",
        "first_archived.blsingle_tbl_arch",
        "last_archived.file_name",
        "last_archived.content_rows",
        "last_archived.turn.changed_at AS archived_at",
        "nullif(last_archived.restore_template, '') AS restore_template",
    )
    kinds = ["restored", "deleted"]
    timestamps = summary.selectExpr(
        *SLICE,
        *(
            f"IF(last_{kind} < last_archived.turn, NULL, last_{kind}.changed_at) AS {kind}"
            for kind in kinds
        ),
    )
    return (
        upsert(catalog, manifest)
        .join(timestamps, SLICE, "left")
        .withColumns(
            {f"{kind}_at": expr(f"coalesce({kind}, {kind}_at)") for kind in kinds}
        )
        .drop(*kinds)
    )
