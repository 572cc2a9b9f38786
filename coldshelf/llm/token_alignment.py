"""Align the tokens of two tokenizers, A and B, by byte range using pandas as-of joins.

Within a batch, an as-of join keyed by document matches each token's start offset to the other side's last token that
starts at or before it, i.e. the token containing that offset. Two tokens overlap if and only if one contains the
other's start, so the union of both join directions gives all overlapping pairs, or *links*. A link whose tokens end at
the same byte ends a *group*: a minimal span of text that falls on token boundaries on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, try_validate_utf8

from coldshelf.functions.sql_text import named, struct_of
from coldshelf.joins import BROADCAST_ROWS
from coldshelf.llm.frames import (
    PortableBroadcast,
    packed,
    checkpoint_to_scratch,
    split_text_batches,
)
from coldshelf.llm.tokenizer_files import Encoder, TokenizerFile
from coldshelf.llm.words import ranges, find_run_starts

_ALIGNMENT_COLUMNS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a:int,b:int,a_id:int,b_id:int>>",
    "n_groups": "long",
    "groups": "string",
}
_LINK_METRICS = ("n_links", "n_best", "count_sum")

_ENCODE_BATCH_BYTES = 1 << 23
_ALIGN_BATCH_BYTES = 1 << 18
_WORDS_PER_CALL = 64
_LINKS_PER_ROW = 256


class _TokenBatch(NamedTuple):
    """One tokenizer's output for a batch. Text ``t`` starts at token ``first[t]``; byte offsets are batch-relative."""

    ids: np.ndarray
    first: np.ndarray
    ends: np.ndarray

    def starts(self, side: str) -> pd.DataFrame:
        doc_idx = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        columns = {
            "doc": doc_idx,
            "start": np.append(0, self.ends)[:-1],
            side: np.arange(len(self.ids)),
        }
        return pd.DataFrame(columns, copy=False)


def _is_visible_ascii(codes: np.ndarray) -> np.ndarray:
    return (codes > 0x20) & (codes < 0x7F)


class _SpacePrefixedTexts:
    """Space-prefixed texts, split into ``words`` before each interior space that follows a visible ASCII character."""

    def __init__(self, texts: pa.Array):
        prefixed = [
            b" " + text if text else b"" for text in texts.cast(pa.binary()).to_pylist()
        ]
        codes = np.frombuffer(b"".join(prefixed), np.uint8)
        text_offsets = np.cumsum([0, *map(len, prefixed)])
        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[1:-1] = (codes[1:] == 0x20) & _is_visible_ascii(codes[:-1])
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        self.whole = packed(codes, text_offsets)
        self.first_word = np.searchsorted(word_offsets, text_offsets)
        self.words = packed(codes, word_offsets).dictionary_encode()

    def distinct_words(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words packed into short chunks that preserve word boundaries, and their byte offsets."""
        offsets = np.append(0, np.cumsum(pc.binary_length(self.words.dictionary)))
        codes = np.frombuffer(self.words.dictionary.buffers()[2], np.uint8)
        is_chunk_end = ~_is_visible_ascii(codes[offsets[1:] - 1])
        is_chunk_end[::-_WORDS_PER_CALL] = True
        return packed(codes, np.append(0, offsets[1:][is_chunk_end])), offsets


class _AlignmentSide:
    def __init__(self, encoder: Encoder):
        self._encode = encoder.encode
        self._wordwise = encoder.wordwise
        self._bytes = pa.array(encoder.token_bytes, pa.binary())
        self._lengths = pc.binary_length(self._bytes).to_numpy()
        self._decimals = pa.array(map(str, range(len(self._bytes))), pa.string())

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids = [self._encode(text.decode()) for text in texts.to_pylist()]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, ids)]), np.concatenate(ids)
        )

    def encode(self, texts: _SpacePrefixedTexts) -> pa.ListArray:
        """Tokenize the texts. Most words repeat, so each is encoded only once when that cannot change the ids."""
        if not self._wordwise or not len(texts.words):
            return self._encode_each(texts.whole)
        chunks, word_offsets = texts.distinct_words()
        encoded = self._encode_each(chunks)
        if not self.decode(encoded).equals(chunks):
            return self._encode_each(texts.whole)
        ids = encoded.values.to_numpy()
        word_idx = texts.words.indices.to_numpy()
        first_token = np.searchsorted(
            np.append(0, np.cumsum(self._lengths[ids])), word_offsets
        )
        counts = np.diff(first_token)[word_idx]
        text_offsets = np.append(0, np.cumsum(counts))[texts.first_word]
        return pa.ListArray.from_arrays(
            text_offsets, ids[ranges(first_token[word_idx], counts)]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = ids.offsets.to_numpy()
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets - offsets[0], self._bytes.take(ids.flatten())
            ),
            b"",
        )

    def tokens(self, ids: pa.ListArray, mask: np.ndarray) -> _TokenBatch:
        counts = np.diff(ids.offsets)
        selected_ids = ids.flatten().to_numpy()[np.repeat(mask, counts)]
        return _TokenBatch(
            selected_ids,
            np.append(0, np.cumsum(counts * mask)),
            np.cumsum(self._lengths[selected_ids]),
        )

    def spell(self, tokens: _TokenBatch, ends: np.ndarray) -> pa.Array:
        """Format each group as comma-separated token ids. ``ends`` holds the index of each group's last token."""
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.append(0, ends + 1), self._decimals.take(tokens.ids)
            ),
            ",",
        )


def _links(a: _TokenBatch, b: _TokenBatch) -> list[np.ndarray]:
    """Return the document, A token and B token indices of each overlapping pair, in text order."""
    a_starts, b_starts = a.starts("a"), b.starts("b")
    joins = [
        pd.merge_asof(*pair, on="start", by="doc")
        for pair in ((a_starts, b_starts), (b_starts, a_starts))
    ]
    matches = {
        name: np.concatenate([pdf[name].to_numpy(np.int64) for pdf in joins])
        for name in joins[0]
    }
    # Deduplicate by start offset: it is unique per overlap, and both joins match when both tokens start there.
    order = np.argsort(matches["start"], kind="stable")
    distinct_idx = order[find_run_starts(matches["start"][order])]
    return [matches[name][distinct_idx] for name in ("doc", "a", "b")]


def _align(
    encoded: pa.RecordBatch, side_a: _AlignmentSide, side_b: _AlignmentSide
) -> pa.StructArray:
    texts, a_ids, b_ids = encoded.columns
    is_lossless = np.asarray(
        pc.and_(
            pc.equal(side_a.decode(a_ids), texts), pc.equal(side_b.decode(b_ids), texts)
        )
    )
    a = side_a.tokens(a_ids, is_lossless)
    b = side_b.tokens(b_ids, is_lossless)

    doc_idx, a_idx, b_idx = _links(a, b)
    same_end = a.ends[a_idx] == b.ends[b_idx]
    groups = pc.binary_join_element_wise(
        side_a.spell(a, a_idx[same_end]), side_b.spell(b, b_idx[same_end]), "|"
    )
    first_link, first_group = (
        np.searchsorted(idx, np.arange(len(texts) + 1))
        for idx in (doc_idx, doc_idx[same_end])
    )
    positions = (a_idx - a.first[doc_idx]).astype(np.int32), (
        b_idx - b.first[doc_idx]
    ).astype(np.int32)
    links = pa.StructArray.from_arrays(
        [*positions, a.ids[a_idx], b.ids[b_idx]], ["a", "b", "a_id", "b_id"]
    )
    columns = [
        pa.ListArray.from_arrays(a.first, a.ids),
        pa.ListArray.from_arrays(b.first, b.ids),
        pa.ListArray.from_arrays(first_link, links),
        np.diff(first_group),
        pc.binary_join(pa.ListArray.from_arrays(first_group, groups), ";"),
    ]
    return pa.StructArray.from_arrays(columns, list(_ALIGNMENT_COLUMNS))


def _align_batches(
    batches: Iterator[pa.Array], a: _AlignmentSide, b: _AlignmentSide
) -> Iterator[pa.StructArray]:
    for batch in split_text_batches(
        (pa.record_batch({"text": texts}) for texts in batches), _ENCODE_BATCH_BYTES
    ):
        texts = _SpacePrefixedTexts(batch["text"])
        encoded = pa.record_batch(
            {"text": texts.whole, "a": a.encode(texts), "b": b.encode(texts)}
        )
        yield from (
            _align(chunk, a, b)
            for chunk in split_text_batches([encoded], _ALIGN_BATCH_BYTES)
        )


def align_tokens(docs: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """Encode each full ``text``, prefixed with a space, with both tokenizers and add the token alignment.

    Adds ``a_ids`` and ``b_ids``; ``links`` in text order, each with the zero-based positions ``a`` and ``b`` and their
    token ids; ``n_groups``; and ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``. Requires no shuffle.

    Returns one row per input row. A text has no tokens if it is null or empty, or if either tokenizer fails to
    round-trip its bytes. A task needs on the order of a hundred bytes of memory per byte of its longest text.
    """
    files = PortableBroadcast(docs.sparkSession, (a, b))

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _align_batches(
            batches, *(_AlignmentSide(file.load()) for file in files.value)
        )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ALIGNMENT_COLUMNS.items()
    )
    alignment = arrow_udf(align, schema)(try_validate_utf8("text"))
    return docs.withColumns({name: alignment[name] for name in _ALIGNMENT_COLUMNS})


def _count_token_pairs(links: DataFrame) -> DataFrame:
    """Count each ``pair`` (B id in the upper 32 bits) and flag the most frequent pairs per B id as ``best``."""
    counts = (
        links.groupBy("pair").count().selectExpr("*", "shiftright(pair, 32) AS b_id")
    )
    b_stats = counts.groupBy("b_id").agg(
        *named(highest="max(count)", total="sum(count)")
    )
    return counts.join(b_stats, "b_id").selectExpr(
        "pair", "count", "int(count = highest) AS best", "total"
    )


def build_vocabulary_map(aligned: DataFrame) -> DataFrame:
    """Map B's vocabulary to A's, with one row per ``b_id`` and ``a_id`` linked in the corpus.

    ``count`` is the number of links for the pair, and ``share`` is its fraction of all links for the B id. Use the
    shares as weights to transfer embeddings or probabilities. ``best`` flags the highest count per B id, including
    ties. Duplicate rows are counted each time, and rows without links are ignored. Only partial aggregates are
    shuffled.
    """
    links = aligned.selectExpr("inline(links)").selectExpr(
        "shiftleft(bigint(b_id), 32) + a_id AS pair"
    )
    id_exprs = "int(shiftright(pair, 32)) AS b_id", f"int(pair % {1 << 32}) AS a_id"
    return _count_token_pairs(links).selectExpr(
        *id_exprs, "count", "count / total AS share", "best = 1 AS best"
    )


def score_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_ROWS) -> DataFrame:
    """Replace each row's ``links`` with metrics of their corpus-wide frequency.

    The *count* of an id pair is the number of links with that pair. ``count_sum`` sums these counts over a row's
    ``n_links`` links, and ``n_best`` is how many have the highest count for their B id, including ties. Each input row,
    duplicate or not, yields one output row and contributes to the counts. Rows without links get zeros.

    The input is computed once and checkpointed, so select only the columns you need. At most ``broadcast_pairs`` of the
    most frequent pairs are broadcast. Only links for the remaining pairs are shuffled, and none of those is a hot key.
    """
    other_cols = [
        name
        for name in aligned.columns
        if name.lower() not in ("links", *_LINK_METRICS)
    ]
    chunk_starts = (
        f"explode(sequence(1, greatest(size(links), 1), {_LINKS_PER_ROW})) AS at"
    )
    nested = aligned.selectExpr(
        f"{struct_of(other_cols) if other_cols else '0'} AS others", "links"
    )
    chunks = checkpoint_to_scratch(
        nested.selectExpr("*", "monotonically_increasing_id() AS row")
        .selectExpr("*", chunk_starts)
        .selectExpr(
            "row",
            "IF(at = 1, others, NULL) AS others",
            f"slice(links, at, {_LINKS_PER_ROW}) AS part",
        )
        .selectExpr("row", "others", "part.a_id AS a_ids", "part.b_id AS b_ids"),
        "links",
    )
    links = chunks.selectExpr("row", "b_ids", "posexplode(a_ids)")
    links = links.selectExpr("row", "shiftleft(bigint(b_ids[pos]), 32) + col AS pair")

    pairs = checkpoint_to_scratch(_count_token_pairs(links).drop("total"), "pairs")
    n_pairs, n_links = pairs.selectExpr("count(*)", "sum(count)").first()
    is_frequent = (
        f"count > {0 if n_pairs <= broadcast_pairs else n_links // broadcast_pairs}"
    )

    # Links matched by the broadcast join are aggregated under a negative per-row key, which cannot match any pair.
    metrics = (
        links.join(broadcast(pairs.where(is_frequent)), "pair", "left")
        .groupBy("row", *named(pair="nvl2(count, -1 - row, pair)"))
        .agg(*named(n="count(*)", n_best="sum(best)", count_sum="sum(count)"))
        .join(pairs.where(f"NOT {is_frequent}"), "pair", "left")
        .groupBy("row")
        .agg(
            *named(
                n_links="sum(n)",
                n_best="sum(nvl(n_best, n * best))",
                count_sum="sum(nvl(count_sum, n * count))",
            )
        )
    )
    scored = (
        chunks.where("others IS NOT NULL")
        .select("row", "others")
        .join(metrics, "row", "left")
    )
    return scored.selectExpr(
        *["others.*"][: len(other_cols)],
        *(f"nvl({name}, 0) AS {name}" for name in _LINK_METRICS),
    )
