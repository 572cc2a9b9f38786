"""Row digests for comparing slices without shuffling their payloads."""

from __future__ import annotations

from pyspark.sql.types import AtomicType

from coldshelf.functions.archive_text import to_text
from coldshelf.functions.sql_text import identifier, literal
from coldshelf.schemas import RowKind


def row_digest(payload: str, kind: RowKind, seed: int = 0) -> str:
    """Build a 64-bit hash expression for a payload struct. Different seeds give independent hashes.

    ``xxhash64`` skips nulls, so each column also contributes a null flag, and nested values are hashed in
    serialized form to preserve null positions.
    """
    inputs = [str(seed), literal(kind.name)]
    for column in kind.payload:
        value = f"{payload}.{identifier(column.name)}"
        is_atomic = isinstance(column.dataType, AtomicType)
        inputs += [
            f"isnull({value})",
            value if is_atomic else to_text(value, column.dataType),
        ]
    return f"xxhash64({', '.join(inputs)})"


def fingerprint(digest: str, times: str = "1") -> str:
    """Build an order-independent aggregate: the exact sum of row digests, each weighted by ``times``.

    The fingerprint of two combined sets of rows is the sum of their fingerprints. Digests are split into three
    bit fields and summed as longs, which is much faster than summing decimals and fits 2^41 rows without overflow.
    """
    bit_fields = {
        0: f"{digest} & 2097151",
        21: f"shiftright({digest}, 21) & 2097151",
        42: f"shiftright({digest}, 42)",
    }
    sums = (
        f"CAST(sum(({bits}) * {times}) AS decimal(19,0)) * {1 << shift}"
        for shift, bits in bit_fields.items()
    )
    return f"CAST(coalesce({' + '.join(sums)}, 0) AS decimal(38,0))"
