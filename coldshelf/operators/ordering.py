"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coldshelf.functions.sql_text import named
from coldshelf.session import get_task_count
from coldshelf.sources.scratch import stage


def with_running_total(
    df: DataFrame, group_key: str, order_by: Sequence[str], amount: str
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the preceding rows in the group, and the group's ``total``.

    A window over the whole group would run in a single task. Instead, rows are evenly range-partitioned and
    summed within each partition, and only the subtotals are combined. ``order_by`` must leave no ties.
    """
    partitioned = df.repartitionByRange(
        get_task_count(df.sparkSession), group_key, *order_by
    )
    # Range boundaries are sampled, so materialize the partition ids before using them twice.
    staged = stage(
        partitioned.selectExpr("*", "spark_partition_id() AS _range"), "ranges"
    )
    offsets = (
        staged.groupBy(group_key, "_range")
        .agg(*named(_sum=f"sum({amount})"))
        .selectExpr(
            group_key,
            "_range",
            f"sum(_sum) OVER (PARTITION BY {group_key} ORDER BY _range) - _sum AS _offset",
            f"sum(_sum) OVER (PARTITION BY {group_key}) AS total",
        )
    )
    local_sum = f"sum({amount}) OVER (PARTITION BY {group_key}, _range ORDER BY {', '.join(order_by)}) - {amount}"
    return staged.join(offsets, [group_key, "_range"]).selectExpr(
        *df.columns, f"_offset + {local_sum} AS before", "total"
    )
