"""Reference archive reader that parses files character by character."""

import gzip
import io
import zlib
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

PAYLOADS = {
    "call_records": {
        "call_id": int,
        "started_at": datetime.fromisoformat,
        "carrier_id": int,
        "caller": str,
        "callee": str,
        "duration_s": int,
        "charge": Decimal,
        "answered": {"t": True, "f": False}.__getitem__,
        "note": str,
        "loaded_at": datetime.fromisoformat,
    },
    "rate_records": {
        "rate_id": int,
        "carrier_id": int,
        "dial_prefix": str,
        "destination": str,
        "price": Decimal,
        "rate_state": str,
        "valid_from": date.fromisoformat,
        "valid_until": date.fromisoformat,
    },
}


def parse_archive_text(text):
    """Parse semicolon-delimited text into one list of fields per record, mapping unquoted NULL to None."""
    records = []
    fields = []
    field = []
    in_quotes = False
    for char in text:
        if char == '"':
            in_quotes = not in_quotes
        if in_quotes or char not in ";\n":
            field.append(char)
            continue
        raw, field = "".join(field), []
        fields.append(
            None
            if raw == "NULL"
            else raw[1:-1].replace('""', '"') if raw.startswith('"') else raw
        )
        if char == "\n":
            records.append(fields)
            fields = []
    if in_quotes:
        raise ValueError("open quote")
    return records


def read_archive(data):
    """Return an archive's ``kind``, ``header``, typed ``rows`` and ``text_bytes``, or None if it is unreadable."""
    try:
        text = gzip.decompress(data)
        header, *records = parse_archive_text(text.decode())
        kind = next(
            kind for kind, columns in PAYLOADS.items() if next(iter(columns)) in header
        )
        raw_rows = [dict(zip(header, record, strict=True)) for record in records]
        rows = [
            {
                name: None if record.get(name) is None else parse(record[name])
                for name, parse in PAYLOADS[kind].items()
            }
            for record in raw_rows
        ]
    except (
        OSError,
        EOFError,
        zlib.error,
        ValueError,
        KeyError,
        ArithmeticError,
        StopIteration,
    ):
        return None
    return SimpleNamespace(kind=kind, header=header, rows=rows, text_bytes=len(text))


def salvage_archive(data):
    """Return whether the gzip stream is intact, and the rows that parse individually against the header."""
    decompressor = zlib.decompressobj(wbits=31)
    text = b""
    with suppress(zlib.error):
        for byte in data:
            text += decompressor.decompress(bytes([byte]))
    records = [b""]
    for line in io.BytesIO(text):
        records[-1] += line
        if line.endswith(b"\n") and records[-1].count(b'"') % 2 == 0:
            records.append(b"")
    single_row_archives = (
        read_archive(gzip.compress(records[0] + record)) for record in records[1:-1]
    )
    return decompressor.eof, [
        row for archive in single_row_archives if archive for row in archive.rows
    ]
