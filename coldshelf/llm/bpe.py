"""Byte-level BPE as a tree reduction over a monoid: encode each half independently, then join them at the boundary.

The join relies on one invariant: a token sequence is the encoding of its bytes if and only if every adjacent pair of
tokens is the encoding of that pair's bytes. (Otherwise, some merge would be the first to cross a boundary between two
tokens. Up to that point their bytes merged in the same order as they do in isolation, so the merge would cross the
boundary in isolation too.) Two encodings are therefore joined by re-encoding a window around their boundary and
doubling it until the pairs spanning both edges re-encode to themselves. Every adjacent pair is then valid, so no token
outside the window can change.

The lower levels of the tree run within a task and are cached, since words often share substrings. Long texts are split
into leaves that are encoded by separate tasks and then joined with one shuffle per level.
"""

from __future__ import annotations

import base64
import gc
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, sha2

from coldshelf.joins import union_all
from coldshelf.llm.frames import (
    PortableBroadcast,
    annotate,
    packed,
    checkpoint_to_scratch,
)
from coldshelf.llm.words import ranges
from coldshelf.session import configure_session, get_task_count

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
"""The standard pre-tokenization pattern for byte-level BPE. Each match is a *piece*, and tokens never span pieces."""

_FAN_IN = 16
_CACHE_MAX_ENTRIES = 170_000
_CACHE_MAX_KEY_LENGTH = 64
_DECODE_BATCH_SIZE = 1 << 12

_NODE_SCHEMA = (
    "digest string, place long, n_places long, ids array<int>, head int, tail int"
)
_NODE_ARROW_SCHEMA = pa.schema(
    {
        "digest": pa.string(),
        "place": pa.int64(),
        "n_places": pa.int64(),
        "ids": pa.list_(pa.int32()),
        "head": pa.int32(),
        "tail": pa.int32(),
    }
)

TokenIds = str
"""A token sequence stored as one code point per id. Strings are compact and fast to slice, concatenate and look up."""


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as ids, and a pre-tokenization pattern that must not have capturing groups."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        if max(self.ranks.values()) > sys.maxunicode:
            raise ValueError(f"ranks may be at most {sys.maxunicode}")

    @cached_property
    def tokens(self) -> list[bytes]:
        """The tokens indexed by rank, with empty bytes for unused ranks and for a trailing sentinel entry."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return [by_rank.get(rank, b"") for rank in range(max(by_rank) + 2)]

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local file with a base64 token and its rank on each line. Executors do not need the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def _numbers(ids: TokenIds) -> np.ndarray:
    return np.frombuffer(ids.encode("utf-32-le", "surrogatepass"), "<i4")


class _BoundedCache(dict):
    """Caches a function's results for short keys. When full, evicts the newest half, whose keys tend to be rarer."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= _CACHE_MAX_ENTRIES:
            for _ in range(_CACHE_MAX_ENTRIES // 2):
                self.popitem()
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            self[key] = value
        return value


class EncodedSegment(NamedTuple):
    """The encoding of a text segment, which may start or end in the middle of a piece.

    ``head`` is the number of tokens before the first piece boundary, and ``tail`` the number after the last. Both are
    None if the segment contains no piece boundary.
    """

    ids: TokenIds
    head: int | None
    tail: int | None

    @classmethod
    def from_row(cls, row: dict) -> EncodedSegment:
        return cls("".join(map(chr, row["ids"])), row["head"], row["tail"])

    def as_row(self) -> dict:
        return {"ids": _numbers(self.ids), "head": self.head, "tail": self.tail}


class Encoder:
    """A per-task BPE encoder. Equivalent to merging the lowest-ranked pair first, taking the leftmost on ties."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._tokens = vocabulary.tokens
        self._split = regex.compile(vocabulary.pattern).findall
        self._halves, self._windows = _BoundedCache(self._by_halves), _BoundedCache(
            self._re_encoded
        )
        self._pieces = _BoundedCache(self._whole_piece)

    def _re_encoded(self, window: TokenIds) -> TokenIds:
        """Re-encode a window of tokens from its raw bytes."""
        data = b"".join([self._tokens[ord(token)] for token in window])
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [get_rank(data[i : i + 2], math.inf) for i in range(len(data) - 1)]
        while pair_ranks and (min_rank := min(pair_ranks)) != math.inf:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        merged = "".join(map(chr, map(get_rank, parts)))
        # Most windows are unchanged, so return the input to let the cache key and value share one object.
        return window if merged == window else merged

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Encode the concatenated bytes of two encodings. Associative, with the empty encoding as the identity."""
        if not left or not right:
            return left + right
        cache, n_left, n_right = self._windows, 1, 1
        while True:
            window = cache[left[-n_left:] + right[:n_right]]
            left_stable = (
                n_left >= len(left)
                or cache[pair := left[-n_left - 1] + window[0]] == pair
            )
            right_stable = (
                n_right >= len(right)
                or cache[pair := window[-1] + right[n_right]] == pair
            )
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def _by_halves(self, data: bytes) -> TokenIds:
        if len(data) < 2:
            return chr(self._ranks[data]) if data else ""
        return self.join(
            self._halves[data[: len(data) // 2]], self._halves[data[len(data) // 2 :]]
        )

    def _whole_piece(self, piece: str) -> TokenIds:
        """Encode a complete piece. An exact vocabulary match is used even if no sequence of merges produces it."""
        data = piece.encode()
        return chr(self._ranks[data]) if data in self._ranks else self._by_halves(data)

    def forget(self) -> None:
        """Free the memory held by the caches and by earlier encoders, since the worker is reused for other tasks."""
        for cache in self._halves, self._windows, self._pieces:
            cache.clear()
        gc.collect()
        for pool in pa.default_memory_pool(), pa.system_memory_pool():
            pool.release_unused()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode complete texts. Tokens never span pieces, so the encoded pieces are simply concatenated."""
        encoded = [
            "".join(map(self._pieces.__getitem__, self._split(text.as_py())))
            for text in texts
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, encoded)]), _numbers("".join(encoded))
        )

    def leaf(self, parts: Sequence[bytes]) -> EncodedSegment:
        """Encode a leaf segment that has been split into ``parts`` at its piece boundaries."""
        head = self._by_halves(parts[0])
        if len(parts) == 1:
            return EncodedSegment(head, None, None)
        middle = "".join([self._pieces[part.decode()] for part in parts[1:-1]])
        tail = self._by_halves(parts[-1])
        return EncodedSegment(head + middle + tail, len(head), len(tail))

    def reduce(self, segments: Sequence[EncodedSegment]) -> EncodedSegment:
        """Join adjacent segments pairwise. Only a piece that spans a segment boundary is re-encoded."""
        if len(segments) == 1:
            return segments[0]
        left = self.reduce(segments[: len(segments) // 2])
        right = self.reduce(segments[len(segments) // 2 :])
        start = 0 if left.tail is None else len(left.ids) - left.tail
        stop = len(right.ids) if right.head is None else right.head
        joined = self.join(left.ids[start:], right.ids[:stop])
        partial_len = None if left.head is None and right.head is None else len(joined)
        head = partial_len if left.head is None else left.head
        tail = partial_len if right.tail is None else right.tail
        return EncodedSegment(left.ids[:start] + joined + right.ids[stop:], head, tail)


class Decoder:
    """Decodes token ids to bytes by recursively halving the input and running a vectorized lookup on each batch."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.tokens
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.array(list(map(len, tokens)))
        self._starts = np.cumsum(self._lengths) - self._lengths

    def _concatenated(self, ids: np.ndarray) -> bytes:
        if len(ids) > _DECODE_BATCH_SIZE:
            return self._concatenated(ids[: len(ids) // 2]) + self._concatenated(
                ids[len(ids) // 2 :]
            )
        return self._bytes[ranges(self._starts[ids], self._lengths[ids])].tobytes()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        values = id_lists.values.fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_pylist()
        decoded = []
        for is_valid, start, stop in zip(
            id_lists.is_valid().to_pylist(), offsets, offsets[1:]
        ):
            ids = values[start:stop].astype(np.intp).clip(-1, len(self._lengths) - 1)
            decoded.append(
                self._concatenated(ids)
                if is_valid and self._lengths[ids].all()
                else None
            )
        return pa.array(decoded, pa.binary())


def _split_into_leaves(
    text: str, pattern: str, leaf_bytes: int
) -> Iterator[list[bytes]]:
    """Split a text into lists of parts for ``Encoder.leaf``. A piece is split only if it exceeds ``leaf_bytes``."""
    parts, size = [b""], 0
    for match in regex.finditer(pattern, text):
        piece = match[0].encode()
        *full_chunks, last_chunk = (
            piece[i : i + leaf_bytes] for i in range(0, len(piece), leaf_bytes)
        )
        for chunk in full_chunks:
            yield [*parts, chunk]
            parts, size = [], 0
        parts.append(last_chunk)
        if (size := size + len(last_chunk)) >= leaf_bytes:
            yield [*parts, b""]
            parts, size = [b""], 0
    yield [*parts, b""]


class Tokenizer:
    """Encodes and decodes columns with one vocabulary, which is broadcast once.

    Texts larger than ``leaf_bytes`` are distributed across tasks, which does not affect the resulting ids.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, leaf_bytes: int = 1 << 16
    ):
        self._spark = configure_session(spark)
        self._shared = PortableBroadcast(spark, vocabulary)
        self._leaf_bytes = max(leaf_bytes, *map(len, vocabulary.ranks))

    def _encoded_leaves(self, texts: DataFrame) -> DataFrame:
        vocab_bc = self._shared
        leaf_bytes = self._leaf_bytes

        def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for digest, text in (
                row for batch in batches for row in zip(batch["digest"], batch["text"])
            ):
                leaves = [
                    pa.array([parts])
                    for parts in _split_into_leaves(
                        text.as_py(), vocab_bc.value.pattern, leaf_bytes
                    )
                ]
                for index, parts in enumerate(leaves):
                    yield pa.record_batch(
                        [[digest], [index], [len(leaves)], parts],
                        [*_NODE_ARROW_SCHEMA.names[:3], "parts"],
                    )

        def encode_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(vocab_bc.value)
            for [row] in (
                batch.slice(i, 1).to_pylist()
                for batch in batches
                for i in range(len(batch))
            ):
                yield pa.RecordBatch.from_pylist(
                    [row | encoder.leaf(row["parts"]).as_row()], _NODE_ARROW_SCHEMA
                )
            encoder.forget()

        leaves = texts.mapInArrow(
            split_texts, "digest string, place long, n_places long, parts array<binary>"
        )
        return leaves.repartition(
            get_task_count(self._spark), "digest", "place"
        ).mapInArrow(encode_leaves, _NODE_SCHEMA)

    def _parents(self, nodes: DataFrame) -> DataFrame:
        vocab_bc, encoders = self._shared, []

        def merge_children(children: pa.Table) -> pa.Table:
            if not encoders:
                encoders.append(Encoder(vocab_bc.value))
            rows = children.sort_by("place").to_pylist()
            merged = encoders[0].reduce(list(map(EncodedSegment.from_row, rows)))
            parent_fields = {
                "place": rows[0]["parent"],
                "n_places": math.ceil(rows[0]["n_places"] / _FAN_IN),
            }
            return pa.Table.from_pylist(
                [rows[0] | parent_fields | merged.as_row()], _NODE_ARROW_SCHEMA
            )

        siblings = nodes.selectExpr("*", f"place DIV {_FAN_IN} AS parent").groupBy(
            "digest", "parent"
        )
        return siblings.applyInArrow(merge_children, _NODE_SCHEMA)

    def _reduced(self, texts: DataFrame) -> DataFrame:
        """Encode long texts by tree reduction and return the root node of each."""
        nodes = checkpoint_to_scratch(self._encoded_leaves(texts), "leaves")
        roots = []
        while True:
            roots.append(nodes.filter("n_places = 1"))
            if (nodes := nodes.filter("n_places > 1")).isEmpty():
                return union_all(roots)
            nodes = checkpoint_to_scratch(self._parents(nodes), "nodes")

    def _encoded(
        self, docs: DataFrame, build_columns: Callable[[Column], dict[str, Column]]
    ) -> DataFrame:
        """Encode each text and add the columns that ``build_columns`` derives from its token ids."""
        vocab_bc = self._shared

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(vocab_bc.value)
            yield from map(encoder.encode, batches)
            encoder.forget()

        text = expr("make_valid_utf8(coalesce(text, ''))")
        is_long = f"octet_length(text) > {self._leaf_bytes}"
        short_docs = docs.filter(f"({is_long}) IS NOT TRUE")
        long_docs = docs.filter(is_long)
        roots = self._reduced(
            long_docs.select(
                sha2("text", 256).alias("digest"), text.alias("text")
            ).distinct()
        )
        long_docs = annotate(
            long_docs,
            roots,
            on="sha2(doc.text, 256) = fact.digest",
            **build_columns(col("fact.ids")),
        )
        return short_docs.withColumns(
            build_columns(arrow_udf(encode, "array<int>")(text))
        ).union(long_docs)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of the full ``text``. Special tokens are treated as plain text.

        Returns one row per input row and uses no other column. Null and empty texts produce no tokens. Invalid UTF-8
        bytes are treated as U+FFFD.
        """
        return self._encoded(docs, lambda ids: {"ids": ids})

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like ``encode``, but also add the bytes ``decoded`` from the ids, and ``packed_ids`` for training loaders.

        ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers. Both columns are empty for null and
        empty texts. This uses one Python worker per task, whereas ``encode`` followed by ``decode`` starts a second.
        """
        vocab_bc = self._shared
        field_names = ("ids", "packed_ids", "decoded")

        def pack_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(vocab_bc.value)
            for id_lists in batches:
                packed_ids = packed(
                    np.asarray(id_lists.values, "<i4"), id_lists.offsets
                )
                yield pa.StructArray.from_arrays(
                    [id_lists, packed_ids, decoder.decode(id_lists)], field_names
                )

        def build_columns(ids: Column) -> dict[str, Column]:
            result = arrow_udf(
                pack_and_decode, "ids array<int>, packed_ids binary, decoded binary"
            )(ids)
            return {name: result[name] for name in field_names}

        return self._encoded(docs, build_columns)

    def decode(self, ids: str | Column) -> Column:
        """Decode a column of token id arrays to bytes.

        The result is null if the array is null or contains a null or unknown id.
        """
        vocab_bc = self._shared

        def decode(id_lists: pa.Array) -> pa.Array:
            return Decoder(vocab_bc.value).decode(id_lists)

        return arrow_udf(decode, "binary")(ids)
