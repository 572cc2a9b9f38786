"""Byte-level file operations that Spark SQL has no functions for, run in tasks over Arrow batches.

These helpers list, copy, compress, decompress and decode files.
None of them iterates over the individual records of a valid file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, suppress
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, parquet
from pyspark import TaskContext

from coldshelf.functions.archive_text import NULL_MARKER, SEPARATOR
from coldshelf.schemas import READ_AS
from coldshelf.sources.folders import Folder
from coldshelf.sources.gzip_index import build_index_member, read_piece_boundaries

BLOCK_BYTES = 1 << 20

# Compared with the usual level 6, this is a third faster and produces files that are one percent larger.
_GZIP_LEVEL = 5

# Arrow cannot parse a block much longer than this.
_MAX_RECORD_BYTES = 1 << 30

# Arrow's regex engine is several times faster than Python's but recompiles on every call. It pays off from this size.
_ARROW_MATCH_BYTES = 24 << 10

BYTE_SOURCE_COLUMNS = ["file_path", "file_offset", "size_bytes", "file_data"]
"""Columns required by ``open_bytes``."""

RECORD_TEXT = "_record"
"""Optional layout column that is populated with each record's raw text, including its line terminator."""

READ_ERROR_CODES = (
    "missing",
    "empty",
    "cut_gzip",
    "damaged_gzip",
    "record_too_long",
    "open_quote",
    "bad_quoting",
    "unknown_header",
    "ragged_record",
    "bad_value",
)
"""Error codes for unreadable files, with root causes ordered before their symptoms."""


class RecordLayout(NamedTuple):
    """Parsing settings for files whose header contains ``id_column``, with an optional output column for the records."""

    kind: str
    id_column: str
    schema: pa.Schema
    spellings: dict[str, str | None]
    rows_column: str | None


class UnreadableTextError(ValueError):
    """Raised when text cannot be parsed. The message is one of ``READ_ERROR_CODES``."""


def _iter_packed_batches(
    parquet_uri: str, first_row: int
) -> Iterator[tuple[range, pa.Array]]:
    """Yield row index ranges with their ``file_data``, starting at the Parquet row group containing ``first_row``."""
    with Folder(unquote(parquet_uri)).open("") as source:
        parquet_file, start = parquet.ParquetFile(source, buffer_size=BLOCK_BYTES), 0
        for row_group in range(parquet_file.num_row_groups):
            if (
                start
                + (num_rows := parquet_file.metadata.row_group(row_group).num_rows)
                <= first_row
            ):
                start += num_rows
                continue
            for batch in parquet_file.iter_batches(
                16, [row_group], ["file_data"], use_threads=False
            ):
                yield range(start, start := start + len(batch)), batch[0]


def fetch_packed(files: Iterator[dict]) -> Iterator[dict]:
    """Load ``file_data`` for files with a ``packed_at`` address. The input must be sorted by that address."""
    split_key = itemgetter("holder", "split")
    for split, group in groupby(
        files, lambda file: file.get("packed_at") and split_key(file["packed_at"])
    ):
        batches, row_range = None, range(0)
        for file in group:
            if split:
                batches = batches or _iter_packed_batches(
                    split[0], file["packed_at"]["row"]
                )
                while (row_index := file["packed_at"]["row"]) not in row_range:
                    row_range, data = next(batches)
                file["file_data"] = data[row_index - row_range.start].as_py()
            yield file


@contextmanager
def open_bytes(folder: Folder | None, file: dict) -> Iterator[BinaryIO]:
    """Open a stored file as a byte stream, whether it is packed, standalone or part of a bundle."""
    if file["file_data"] is not None:
        yield io.BytesIO(file["file_data"])
        return
    with folder.open(file["file_path"]) as handle:
        yield (
            handle
            if file["file_offset"] is None
            else handle.get_stream(file["file_offset"], file["size_bytes"])
        )


def _read_complete_records(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes, then continue to the next record boundary."""
    text = bytearray(stream.read(size) + stream.readline())
    quote_count = text.count(b'"')
    while quote_count % 2:
        line = stream.readline()
        if not line or len(text) > _MAX_RECORD_BYTES:
            raise UnreadableTextError("record_too_long" if line else "open_quote")
        text += line
        quote_count += line.count(b'"')
    return bytes(text)


def _iter_blocks(stream: gzip.GzipFile, block_bytes: int) -> Iterator[dict]:
    if not stream.peek(1):
        yield {"problem": "empty"}
        return
    header = _read_complete_records(stream, 0).removesuffix(b"\n") + b"\n"
    text = header + _read_complete_records(stream, block_bytes)
    while stream.peek(1):
        yield {"text": text, "block": stream.tell()}
        text = header + _read_complete_records(stream, block_bytes)
    yield {"text": text, "text_bytes": stream.tell()}


def _decompress_blocks(
    file: dict, source: AbstractContextManager[BinaryIO], block_bytes: int | None = None
) -> Iterator[dict]:
    try:
        with source as raw, gzip.GzipFile(fileobj=raw, mode="rb") as stream:
            yield from (
                file | block
                for block in _iter_blocks(stream, block_bytes or BLOCK_BYTES)
            )
    except FileNotFoundError:
        yield file | {"problem": "missing"}
    except EOFError:
        yield file | {"problem": "cut_gzip"}
    except (gzip.BadGzipFile, zlib.error):
        yield file | {"problem": "damaged_gzip"}
    except UnreadableTextError as error:
        yield file | {"problem": str(error)}


def inflate(
    folder: Folder | None, files: Iterator[dict], block_bytes: int | None = None
) -> Iterator[dict]:
    """Decompress files into blocks whose ``text`` holds the header followed by complete records.

    A file's last block has its uncompressed size in ``text_bytes``. For a corrupt file, the last row has an error code
    in ``problem`` instead.
    """
    for file in fetch_packed(files):
        yield from _decompress_blocks(file, open_bytes(folder, file), block_bytes)


def _read_range(folder: Folder | None, file: dict, start: int, stop: int) -> bytes:
    if file["file_data"] is not None:
        return file["file_data"][start:stop]
    with folder.open(file["file_path"]) as handle:
        return handle.read_at(stop - start, (file["file_offset"] or 0) + start)


def _read_indexed_boundaries(folder: Folder | None, file: dict) -> list[int]:
    if file["file_data"] is not None:
        size = len(file["file_data"])
    elif not (file_info := folder.info(file["file_path"])).is_file:
        return []
    else:
        size = file_info.size if file["file_offset"] is None else file["size_bytes"]
    return read_piece_boundaries(partial(_read_range, folder, file), size)


def cut(folder: Folder | None, files: Iterator[dict]) -> Iterator[dict]:
    """Split large files into rows for downstream tasks, each with a distinct ``block`` number.

    A file with a gzip member index yields only the ``piece`` to read: the header end, start and stop offsets. If it is
    packed, the row also carries those bytes, still compressed. Files without an index must be decompressed here.
    """
    for file in fetch_packed(files):
        boundaries = _read_indexed_boundaries(folder, file)
        data = file["file_data"]
        for start, stop in pairwise(boundaries):
            piece_data = data and data[: boundaries[0]] + data[start:stop]
            yield file | {
                "block": start,
                "piece": [boundaries[0], start, stop],
                "file_data": piece_data,
            }
        if not boundaries:
            yield from _decompress_blocks(
                file | {"file_data": None}, open_bytes(folder, file)
            )


@contextmanager
def _open_piece(folder: Folder | None, row: dict) -> Iterator[BinaryIO]:
    header_end, start, stop = row["piece"]
    read_range = partial(_read_range, folder, row)
    yield io.BytesIO(
        row["file_data"] or read_range(0, header_end) + read_range(start, stop)
    )


def inflate_pieces(folder: Folder | None, rows: Iterator[dict]) -> Iterator[dict]:
    """Decompress the output of ``cut`` into blocks. A file's ``text_bytes`` values sum to its uncompressed size."""
    for row in rows:
        if row["piece"] is None:
            yield row
            continue
        header_end, start, _ = row["piece"]
        for block in _decompress_blocks(row, _open_piece(folder, row)):
            if block["text_bytes"] and start > header_end:
                block["text_bytes"] -= len(extract_header(block["text"]))
            yield block


def extract_header(text: bytes) -> bytes:
    return _read_complete_records(io.BytesIO(text), 0)


class _CsvReader:
    """Reads the columns of a schema from archive text, or all columns if the schema is empty."""

    def __init__(self, schema: pa.Schema):
        self._syntax = csv.ParseOptions(
            delimiter=SEPARATOR, newlines_in_values=True, ignore_empty_lines=False
        )
        self._values = csv.ConvertOptions(
            column_types=schema,
            include_columns=schema.names,
            include_missing_columns=True,
            null_values=[NULL_MARKER],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
            true_values=["t"],
            false_values=["f"],
        )

    def read(self, text: bytes) -> pa.Table:
        if b"\0" in text:
            # Arrow's vectorized scan can miss a delimiter that follows a NUL character.
            sentinel = f"<{uuid.uuid4().hex}>"
            table = self.read(text.replace(b"\0", sentinel.encode()))
            columns = [
                pc.replace_substring(c, sentinel, "\0") if c.type == pa.string() else c
                for c in table.columns
            ]
            return pa.table(columns, table.schema)
        single_block_options = csv.ReadOptions(
            use_threads=False, block_size=len(text) + 1
        )
        table = csv.read_csv(
            pa.BufferReader(text), single_block_options, self._syntax, self._values
        )
        # Conversion alone does not reject an integer that exceeds the precision of its decimal type.
        table.validate(full=True)
        return table


_ANY_FIELD = r'(?:"[^"]*+")++|[^;"\r\n]*+'
_WELL_QUOTED = re.compile(rf"(?:(?:{_ANY_FIELD})(?:;|\r?\n|\Z))*+".encode())
_RECORD = re.compile(rb'(?:[^"\n]++|"[^"]*+")*+\n')


class _RecordsPattern:
    """Validates field formats by regex. Arrow's CSV reader would accept ``"a"b`` as text and ``0x10`` as 16."""

    def __init__(self, field_patterns: Sequence[str | None]):
        fields = (
            f'(?>{regex}|"{regex}"|{NULL_MARKER})' if regex else f"(?>{_ANY_FIELD})"
            for regex in field_patterns
        )
        record_pattern = SEPARATOR.join(fields)
        self._for_python = re.compile(rf"(?:{record_pattern}(?:\r?\n|\Z))*+".encode())
        # Arrow's regex engine never backtracks, so it has no atomic groups or possessive quantifiers.
        arrow_pattern = (
            record_pattern.replace("(?>", "(?:").replace("*+", "*").replace("++", "+")
        )
        self._for_arrow = rf"\A(?:{arrow_pattern}(?:\r?\n|\z))*\z"

    def matches(self, text: bytes, start: int) -> bool:
        """Return whether the text from offset ``start`` consists entirely of matching records."""
        if len(text) >= _ARROW_MATCH_BYTES:
            # Arrow rejects the pattern for a table with many thousands of columns.
            with suppress(pa.ArrowInvalid):
                return pc.match_substring_regex(
                    pa.array([text[start:]], pa.binary()), self._for_arrow
                )[0].as_py()
        return self._for_python.fullmatch(text, start) is not None


class BlockParser:
    """Strict parser that converts a CSV block (a header and records) into an Arrow table."""

    def __init__(self, layouts: Sequence[RecordLayout]):
        self._layouts = layouts
        self._readers = {layout.kind: _CsvReader(layout.schema) for layout in layouts}
        self._recognized = lru_cache(maxsize=256)(self._recognize)

    def _recognize(
        self, header: bytes, preferred_kind: str | None
    ) -> tuple[list[str], RecordLayout, _RecordsPattern]:
        """Return the column names, layout and record pattern for a header.

        Among layouts whose ID column is in the header, pick the preferred kind, falling back to the closest match.
        """
        names = _CsvReader(pa.schema([])).read(header).column_names
        candidates = [layout for layout in self._layouts if layout.id_column in names]
        if not candidates or not _WELL_QUOTED.fullmatch(header):
            raise UnreadableTextError("unknown_header")
        layout = min(
            candidates,
            key=lambda c: (
                c.kind != preferred_kind,
                len(set(names) ^ set(c.schema.names)),
            ),
        )
        return (
            names,
            layout,
            _RecordsPattern([layout.spellings.get(name) for name in names]),
        )

    def parse(
        self, text: bytes, preferred_kind: str | None = None
    ) -> tuple[list[str], RecordLayout, pa.Table]:
        header = extract_header(text)
        try:
            names, layout, pattern = self._recognized(header, preferred_kind)
            is_well_formed = pattern.matches(text, len(header))
            if not is_well_formed and not _WELL_QUOTED.fullmatch(text):
                raise UnreadableTextError("bad_quoting")
            records = self._readers[layout.kind].read(text)
        except (pa.ArrowInvalid, UnicodeDecodeError) as error:
            raise UnreadableTextError(
                "ragged_record" if "CSV parse error" in str(error) else "bad_value"
            ) from error
        if not is_well_formed:
            raise UnreadableTextError("bad_value")
        if RECORD_TEXT in records.column_names:
            lines = pa.array(
                _RECORD.findall(text.removesuffix(b"\n") + b"\n", len(header)),
                pa.binary(),
            )
            records = records.set_column(
                records.column_names.index(RECORD_TEXT),
                RECORD_TEXT,
                lines.view(pa.string()),
            )
        return names, layout, records


def parse(layouts: Sequence[RecordLayout], blocks: Iterator[dict]) -> Iterator[dict]:
    """Yield each block with its ``kind``, ``header`` and ``records`` count, or with an error code in ``problem``.

    If the layout has a ``rows_column``, the parsed records follow in an additional row.
    """
    parser = BlockParser(layouts)

    def parse_block(block: dict) -> list[dict]:
        names, layout, records = parser.parse(block["text"], block.get(READ_AS))
        results = [{"kind": layout.kind, "header": names, "records": len(records)}]
        if layout.rows_column and len(records):
            results.append(
                {"kind": layout.kind, "text_bytes": None, layout.rows_column: records}
            )
        return results

    for block in blocks:
        try:
            rows = [{}] if block.get("problem") else parse_block(block)
        except UnreadableTextError as error:
            rows = [{"problem": str(error)}]
        yield from (block | row for row in rows)


def _stream_with_checksum(
    folder: Folder | None, file: dict, sink: BinaryIO | None = None
) -> dict:
    """Return a file's size and SHA-256 (both null if it is missing), streaming its bytes to ``sink`` if given."""
    digest, size = hashlib.sha256(), 0
    try:
        with open_bytes(folder, file) as source:
            while chunk := source.read(BLOCK_BYTES):
                digest.update(chunk)
                size += len(chunk)
                if sink is not None:
                    sink.write(chunk)
    except FileNotFoundError:
        return {"size_bytes": None, "sha256": None}
    return {"size_bytes": size, "sha256": digest.hexdigest()}


def checksum(folder: Folder | None, files: Iterator[dict]) -> Iterator[dict]:
    """Yield each file with the ``size_bytes`` and ``sha256`` of its readable content."""
    for file in files:
        yield {**file, **_stream_with_checksum(folder, file)}


def deflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress consecutive ``line`` values with the same ``target_path`` into one gzip member in ``file_data``."""
    for batch in batches:
        runs = pc.run_end_encode(batch["target_path"])
        lines = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["line"].cast(pa.binary())
        )
        members = [
            gzip.compress(text, _GZIP_LEVEL, mtime=0)
            for text in pc.binary_join(lines, b"").to_pylist()
        ]
        yield pa.record_batch(
            {"target_path": runs.values, "file_data": pa.array(members, pa.binary())}
        )


def _iter_part_texts(
    batches: Iterator[pa.RecordBatch], part_rows: int
) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Yield the ``folder``, part number within that folder and concatenated text for each run of ``line`` values."""
    row_counts = Counter()
    for batch in batches:
        runs = pc.run_end_encode(batch["folder"])
        start = 0
        lines = batch["line"].cast(pa.binary())
        for folder, run_end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            while start < run_end:
                part_number, rows_in_part = divmod(row_counts[folder], part_rows)
                stop = min(run_end, start + part_rows - rows_in_part)
                run = pa.ListArray.from_arrays([0, stop - start], lines[start:stop])
                yield folder, part_number, pc.binary_join(run, b"")[0].as_buffer()
                row_counts[folder] += stop - start
                start = stop


def write_parts(
    target: Folder, header: bytes, part_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive ``line`` values to their ``folder`` as gzip part files of at most ``part_rows`` rows.

    A file becomes visible only once complete. Its name includes the partition ID, so a task retry overwrites it.
    """
    partition_id = TaskContext.get().partitionId()
    paths = []
    for (folder, part_number), chunks in groupby(
        _iter_part_texts(batches, part_rows), itemgetter(0, 1)
    ):
        paths.append(f"{folder}/part-{partition_id:05d}-{part_number:03d}.csv.gz")
        compressor = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
        with target.publish(paths[-1]) as sink:
            sink.write(compressor.compress(header))
            for *_, text in chunks:
                sink.write(compressor.compress(text))
            sink.write(compressor.flush())
    yield pa.record_batch({"file_path": pa.array(paths, pa.string())})


def concatenate(
    source: Folder | None, target: Folder, preamble: bytes, pieces: Iterator[dict]
) -> Iterator[dict]:
    """Concatenate consecutive pieces with the same ``target_path`` into one file and yield each piece's location.

    An existing file was published by an earlier attempt, so it is complete and is not overwritten. Given a ``preamble``
    with the header line, the pieces are gzip members of complete records, and a member index is appended to large files.
    """

    def append_piece(piece: dict, sink: pa.NativeFile) -> dict:
        location = {
            "file_path": piece["target_path"],
            "file_offset": sink.tell(),
            "file_data": None,
        }
        return {**piece, **_stream_with_checksum(source, piece, sink), **location}

    for path, group in groupby(fetch_packed(pieces), itemgetter("target_path")):
        with (
            pa.MockOutputStream() if target.info(path).is_file else target.publish(path)
        ) as sink:
            sink.write(preamble)
            written = [append_piece(piece, sink) for piece in group]
            if index := preamble and build_index_member(
                [piece["file_offset"] for piece in written], BLOCK_BYTES
            ):
                written.append(append_piece(written[-1] | {"file_data": index}, sink))
        modified_at = target.info(path).mtime
        for piece in written:
            offset = piece["file_offset"] if preamble or len(written) > 1 else None
            yield {**piece, "file_offset": offset, "modified_at": modified_at}


def measure(folder: Folder, files: Iterator[dict]) -> Iterator[dict]:
    """Yield each file with its ``size_bytes``, skipping missing files."""
    for file in files:
        if (file_info := folder.info(file["file_path"])).is_file:
            yield {**file, "size_bytes": file_info.size}


def list_children(folder: Folder, parents: Iterator[dict]) -> Iterator[dict]:
    """Expand each ``is_folder`` row into one row per direct child. File rows pass through unchanged."""
    for parent in parents:
        if not parent["is_folder"]:
            yield parent
            continue
        for child in folder.children(parent["file_path"]):
            path = f"{parent['file_path']}/{child.base_name}".removeprefix("/")
            metadata = {
                "is_folder": not child.is_file,
                "size_bytes": child.size,
                "modified_at": child.mtime,
            }
            yield {**parent, **metadata, "file_path": path}
