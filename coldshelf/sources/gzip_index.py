"""An index of a gzip file's members that lets multiple tasks decompress the file in parallel.

The index is an empty final member that stores the offsets in the extra field of its header
(RFC 1952), so any gzip reader skips it, and it is preserved when the file is copied, packed or bundled.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Sequence

# A member header with the FEXTRA flag set, the index's subfield ID, and the body and trailer of an empty member.
_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
_SUBFIELD = b"MO"
_EMPTY_MEMBER_BODY = b"\x03\x00" + bytes(8)

# The extra field is limited to 64 KiB.
_MAX_OFFSETS = 8000


def _encode_member(offsets: Sequence[int]) -> bytes:
    payload = struct.pack(f"<{len(offsets)}Q", *offsets)
    payload += struct.pack("<IH", zlib.crc32(payload), len(offsets))
    return (
        _HEADER
        + struct.pack("<H2sH", len(payload) + 4, _SUBFIELD, len(payload))
        + payload
        + _EMPTY_MEMBER_BODY
    )


def build_index_member(member_offsets: Sequence[int], spacing: int) -> bytes:
    """Build an index of members at least ``spacing`` bytes apart, or return empty bytes if that leaves only one piece.

    ``member_offsets`` lists the start of every member after the CSV header member. Each must be on a record boundary.
    """
    offsets = list(member_offsets[:1])
    for start in member_offsets:
        if start - offsets[-1] >= spacing:
            offsets.append(start)
    return (
        _encode_member(offsets[:: math.ceil(len(offsets) / _MAX_OFFSETS)])
        if len(offsets) > 1
        else b""
    )


def read_piece_boundaries(
    read_range: Callable[[int, int], bytes], size: int
) -> list[int]:
    """Return the indexed offsets followed by the file size, or an empty list if the index is missing or corrupt.

    ``read_range`` takes start and stop byte offsets.
    """
    overhead = len(_encode_member([]))
    if size < overhead:
        return []
    count = int.from_bytes(
        read_range(size - len(_EMPTY_MEMBER_BODY) - 2, size - len(_EMPTY_MEMBER_BODY)),
        "little",
    )
    member = read_range(max(size - overhead - 8 * count, 0), size)
    if count > _MAX_OFFSETS or len(member) != overhead + 8 * count:
        return []
    offsets = [*struct.unpack_from(f"<{count}Q", member, len(_HEADER) + 6), size]
    return (
        offsets
        if count
        and member == _encode_member(offsets[:-1])
        and offsets == sorted(set(offsets))
        else []
    )
