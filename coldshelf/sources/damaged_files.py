"""Recover readable records from corrupt archives on executors. No data is inferred or repaired."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial
from typing import BinaryIO

import numpy as np

from coldshelf.sources.file_tasks import (
    BlockParser,
    RecordLayout,
    UnreadableTextError,
    fetch_packed,
    open_bytes,
)
from coldshelf.sources.folders import Folder

_CHUNK_BYTES = 1 << 15

# Maps zlib's checksum and length error messages to the number of gzip trailer bytes still unread at that point.
_REMAINING_TRAILER_BYTES = {"incorrect data check": 4, "incorrect length check": 0}

_new_decompressor = partial(zlib.decompressobj, wbits=16 + zlib.MAX_WBITS)


def _decompress_until_error(decompressor, data: bytes) -> tuple[bytes, int | None]:
    """Return the text decompressed before an error, and the next gzip member's offset if only a trailer check failed."""
    text = bytearray()
    for offset in range(len(data)):
        try:
            chunk = decompressor.decompress(data[offset : offset + 1], 1)
            while chunk:
                text += chunk
                chunk = decompressor.decompress(decompressor.unconsumed_tail, 1)
        except zlib.error as error:
            remaining_bytes = _REMAINING_TRAILER_BYTES.get(
                str(error).rpartition(": ")[2]
            )
            return bytes(text), (
                None if remaining_bytes is None else offset + 1 + remaining_bytes
            )
    return bytes(text), None


def _recover_gzip_text(stream: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks until EOF or an unrecoverable error, ignoring checksum mismatches."""
    decompressor, data = _new_decompressor(), b""
    while data := data or stream.read(_CHUNK_BYTES):
        snapshot = decompressor.copy()
        try:
            text, data = decompressor.decompress(data), decompressor.unused_data
            decompressor = _new_decompressor() if decompressor.eof else decompressor
        except zlib.error:
            text, resume_offset = _decompress_until_error(snapshot, data)
            if resume_offset is None:
                yield text
                return
            decompressor, data = (
                _new_decompressor(),
                (data + stream.read(4))[resume_offset:],
            )
        yield text


def _iter_record_batches(chunks: Iterator[bytes]) -> Iterator[list[bytes] | bytes]:
    """Yield batches of records split on unquoted line feeds, followed by the unterminated remainder as bytes."""
    pending_chunks, quote_count = [], 0
    for chunk in chunks:
        byte_values = np.frombuffer(chunk, np.uint8)
        outside_quotes = (quote_count + np.cumsum(byte_values == ord('"'))) % 2 == 0
        record_ends = (
            np.flatnonzero((byte_values == ord("\n")) & outside_quotes) + 1
        ).tolist()
        *records, remainder = (
            chunk[start:end]
            for start, end in zip([0, *record_ends], [*record_ends, None])
        )
        if records:
            yield [b"".join([*pending_chunks, records[0]]), *records[1:]]
            pending_chunks = []
        pending_chunks.append(remainder)
        quote_count += chunk.count(b'"')
    yield b"".join(pending_chunks)


def _isolate_bad_records(
    parser: BlockParser, header: bytes, records: list[bytes]
) -> Iterator[dict]:
    """Parse a batch of records, recursively bisecting it on failure to isolate the malformed ones."""
    try:
        _, layout, table = parser.parse(b"".join([header, *records]))
        yield {layout.rows_column: table}
    except UnreadableTextError as error:
        if len(records) == 1 or str(error) == "unknown_header":
            yield {"problem": str(error), "text": b"".join(records)}
        else:
            yield from _isolate_bad_records(
                parser, header, records[: len(records) // 2]
            )
            yield from _isolate_bad_records(
                parser, header, records[len(records) // 2 :]
            )


def salvage(
    folder: Folder | None, layouts: Sequence[RecordLayout], files: Iterator[dict]
) -> Iterator[dict]:
    """Yield rows with each file's valid records, and rows with rejected ``text`` and its error code in ``problem``."""
    parser = BlockParser(layouts)
    for file in fetch_packed(files):
        with suppress(FileNotFoundError), open_bytes(folder, file) as stream:
            header = None
            for batch in filter(None, _iter_record_batches(_recover_gzip_text(stream))):
                if isinstance(batch, bytes):
                    yield file | {"problem": "unfinished", "text": batch}
                elif (header := header or batch.pop(0)) and batch:
                    yield from (
                        file | result
                        for result in _isolate_bad_records(parser, header, batch)
                    )
