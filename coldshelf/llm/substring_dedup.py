"""Exact substring deduplication using a compacted De Bruijn graph of the corpus.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and each document is a
walk through the graph. A *visit* is one occurrence of an edge. Only edges with multiple visits matter:

1. Shuffle the hashed windows to find the repeated edges, their *source* (the position of the first visit) and their
   *colour* (a fingerprint of all visits, relative to the source).
2. Self-join the edges to find branching nodes, and compact the paths between them into *unitigs*. A node is
   non-branching if all walks that enter it by one edge leave it by one edge, i.e. both edges have the same colour.
3. Join the unitigs to the visits to locate them in the documents. Joining on the first edge is enough, since any walk
   that visits it traverses the whole unitig. Merge adjacent unitigs into spans if they are also adjacent in the source.
4. Verify each span against the words at its source position. On a hash collision, fall back to grouping the span's
   windows by their words.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from coldshelf.functions.sql_text import named
from coldshelf.joins import broadcast_if_small, union_all
from coldshelf.llm.frames import (
    ROW_KEY,
    annotate,
    packed,
    checkpoint_to_scratch,
    split_text_batches,
    unpack_column,
)
from coldshelf.llm.words import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    ranges,
    find_run_starts,
    window_hashes,
)

BUCKET_TEXT_BYTES = 6 << 20
"""Target bytes of text per edge bucket, which gives a task about a million windows to sort at once."""

_SPANS_PER_ROW = 20_000

_BLOCK_SCHEMA = "bucket long, echoes boolean, edges binary, doc_ids binary, starts binary, echo_marks binary"
_VISIT_SCHEMA = "edge long, doc_id long, start int, colour long"
_DIGEST_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "start": pa.int32(),
        "n_words": pa.int32(),
        "digest": pa.binary(),
    }
)
_DEDUPED_TEXT_TYPE = pa.struct(
    {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
)

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def _powers(base: np.uint64, exponents: np.ndarray) -> np.ndarray:
    factors = np.full(exponents.max(initial=0) + 1, base)
    factors[0] = 1
    return np.cumprod(factors)[exponents]


def _fingerprint_visits(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return additive visit fingerprints. Advancing all visits by one word multiplies their sum by ``GOLDEN_GAMMA``."""
    return (mix64(doc_ids.view(np.uint64) + GOLDEN_GAMMA) | 1) * _powers(
        GOLDEN_GAMMA, starts
    )


def _pack_visits(
    buckets: np.ndarray, is_repeat: bool, *columns: np.ndarray
) -> pa.RecordBatch:
    """Pack visits into one row per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = find_run_starts(buckets[order])
    offsets = np.append(bucket_starts, len(order))
    arrays = [
        buckets[order[bucket_starts]].astype(np.int64),
        np.full(len(bucket_starts), is_repeat),
    ]
    arrays += [packed(column[order], offsets) for column in columns]
    return pa.record_batch(
        arrays, ["bucket", "echoes", "edges", "doc_ids", "starts", "echo_marks"]
    )


def _partition_edges(
    batches: Iterator[pa.RecordBatch], k: int, buckets: int, share: int, passes: int
) -> Iterator[pa.RecordBatch]:
    """Partition into buckets the windows whose hashes fall in the range selected by ``share``.

    Only an edge's first visit in each batch goes to that edge's bucket. Later visits (flagged ``echoes``) are already
    known to be repeats, so their fingerprints are pre-aggregated here and they are spread over arbitrary buckets. This
    prevents skew from very frequent passages.
    """
    for batch in split_text_batches(batches):
        words = Words.verbatim(batch["text"])
        counts = np.maximum(words.counts - (k - 1), 0)
        positions = ranges(words.first[:-1], counts)
        rows = np.repeat(np.arange(len(batch)), counts)
        edges = window_hashes(words.hashes(), k)[positions]
        selected = np.flatnonzero((edges >> 48) * passes >> 16 == share)
        edges, rows = edges[selected], rows[selected]
        doc_ids = batch["doc_id"].to_numpy()[rows]
        starts = (positions[selected] - words.first[rows]).astype(np.int32)

        order = np.argsort(edges)
        run_starts = find_run_starts(edges[order])
        first_visit = np.empty_like(order)
        first_visit[order] = np.repeat(
            np.minimum.reduceat(order, run_starts),
            np.diff(run_starts, append=len(order)),
        )
        is_repeat = first_visit != np.arange(len(order))
        fingerprints = _fingerprint_visits(doc_ids[is_repeat], starts[is_repeat])
        repeat_sums = np.zeros_like(edges)
        np.add.at(repeat_sums, first_visit[is_repeat], fingerprints)

        columns = edges, doc_ids, starts, repeat_sums
        yield _pack_visits(
            edges[~is_repeat] % buckets,
            False,
            *(column[~is_repeat] for column in columns),
        )
        yield _pack_visits(
            mix64(fingerprints) % buckets,
            True,
            *(column[is_repeat] for column in columns),
        )


def _unpack_visits(blocks: pa.Table) -> list[np.ndarray]:
    dtypes = {
        "edges": np.int64,
        "doc_ids": np.int64,
        "starts": np.int32,
        "echo_marks": np.uint64,
    }
    return [unpack_column(blocks[name], dtype) for name, dtype in dtypes.items()]


def _find_repeated_visits(bucket: pa.Table) -> pa.Table:
    """Return the visits to repeated edges in a bucket. ``colour`` is null except on each edge's source visit."""
    is_repeat = bucket["echoes"].to_numpy()
    edges, doc_ids, starts, repeat_sums = _unpack_visits(bucket.filter(~is_repeat))
    order = np.argsort(edges)
    run_lengths = np.diff(find_run_starts(edges[order]), append=len(order))
    order = order[np.repeat(run_lengths > 1, run_lengths) | (repeat_sums[order] != 0)]
    order = order[np.lexsort((doc_ids[order], edges[order]))]
    edges = edges[order]
    doc_ids = doc_ids[order]
    starts = starts[order]

    sources = find_run_starts(edges)
    colours = np.zeros(len(order), np.uint64)
    null_mask = np.ones(len(order), bool)
    totals = np.add.reduceat(
        _fingerprint_visits(doc_ids, starts) + repeat_sums[order], sources
    )
    colours[sources], null_mask[sources] = (
        totals * _powers(_GOLDEN_INVERSE, starts[sources]),
        False,
    )

    repeats = _unpack_visits(bucket.filter(is_repeat))[:3]
    parts = (
        [edges, doc_ids, starts, pa.array(colours.view(np.int64), mask=null_mask)],
        [*repeats, pa.nulls(len(repeats[0]), pa.int64())],
    )
    return pa.concat_tables(
        pa.table(part, ["edge", "doc_id", "start", "colour"]) for part in parts
    )


def _compute_visits(texts: DataFrame, k: int, passes: int) -> DataFrame:
    text_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    buckets = max(math.ceil(text_bytes / BUCKET_TEXT_BYTES / passes), parallelism)
    # Sort so that an edge's first visit in a batch is its earliest, and task retries produce the same batches.
    ordered = texts.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    visits_by_pass = (
        ordered.mapInArrow(
            partial(_partition_edges, k=k, buckets=buckets, share=i, passes=passes),
            _BLOCK_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_find_repeated_visits, _VISIT_SCHEMA)
        for i in range(passes)
    )
    return union_all(
        checkpoint_to_scratch(visits, "visits") for visits in visits_by_pass
    )


def _build_unitigs(visits: DataFrame) -> DataFrame:
    """Return the first ``edge``, source position and edge count of each maximal non-branching path."""
    edges = visits.filter("colour IS NOT NULL")
    outgoing = edges.selectExpr("doc_id", "start AS node", "colour", "edge")
    incoming = edges.selectExpr(
        "doc_id", "start + 1 AS node", "colour", "true AS entered"
    )
    ends = outgoing.join(incoming, ["doc_id", "node", "colour"], "full").filter(
        "edge IS NULL OR entered IS NULL"
    )
    last_node = "min(IF(entered, node, NULL)) OVER (PARTITION BY doc_id, colour ORDER BY node DESC)"
    paths = ends.selectExpr(
        "edge",
        "doc_id AS source_id",
        "node AS source_start",
        f"{last_node} - node AS n_edges",
    )
    return paths.filter("edge IS NOT NULL")


def _chain_unitigs(visits: DataFrame, unitigs: DataFrame, k: int) -> DataFrame:
    """Merge unitigs into spans where they are consecutive both in a document and in the same source."""
    window = "OVER (PARTITION BY doc_id ORDER BY source_id, shift, start)"
    start_key = "(source_id, shift, start)"
    end_key = "(source_id, shift, start + n_edges AS start)"
    return (
        visits.filter("colour IS NULL")
        .join(broadcast_if_small(unitigs), "edge")
        .selectExpr(
            "doc_id", "start", "n_edges", "source_id", "source_start - start AS shift"
        )
        .withColumn("opens", expr(f"IF(lag({end_key}) {window} <=> {start_key}, 0, 1)"))
        .withColumn("chain", expr(f"sum(opens) {window}"))
        .groupBy("doc_id", "source_id", "shift", "chain")
        .agg(
            *named(
                start="min(start)",
                n_words=f"max(start + n_edges) - min(start) + {k - 1}",
            )
        )
        .selectExpr(
            "doc_id", "start", "n_words", "source_id", "start + shift AS source_start"
        )
    )


def _digest_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words, records = Words.verbatim(batch["text"]), []
        for row, offset, word_count in zip(
            batch.drop_columns("text").to_pylist(), words.first, words.counts
        ):
            for start, n_words in map(dict.values, row["passages"]):
                if start + n_words <= word_count:
                    digest = hashlib.sha256(
                        words.passage(offset + start, offset + start + n_words)
                    ).digest()[:20]
                    records.append(
                        (row["doc_id"], row["text_key"], start, n_words, digest)
                    )
        if records:
            yield pa.record_batch(list(zip(*records)), _DIGEST_ARROW_SCHEMA)


def _compute_passage_digests(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Hash the words at each ``(doc_id, start, n_words)``, chunking heavily copied sources to bound row size."""
    chunk_id = expr(
        f"row_number() OVER (PARTITION BY doc_id ORDER BY start, n_words) DIV {_SPANS_PER_ROW}"
    )
    chunks = (
        passages.distinct()
        .withColumn("part", chunk_id)
        .groupBy("doc_id", "part")
        .agg(*named(passages="collect_list((start, n_words))"))
    )
    schema = "doc_id long, text_key long, start int, n_words int, digest binary"
    return checkpoint_to_scratch(
        texts.join(chunks, "doc_id").mapInArrow(_digest_passages, schema), "digests"
    )


def _stack_spans_with_sources(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(
        "stack(2, doc_id, start, source_id, source_start) AS (doc_id, start)", "n_words"
    )


def _resolve_hash_collisions(
    texts: DataFrame, mismatched: DataFrame, k: int
) -> DataFrame:
    """Find the true duplicate windows within spans that do not match their source."""
    starts = f"explode(sequence(start, start + n_words - {k})) AS start"
    windows = _compute_passage_digests(
        texts,
        _stack_spans_with_sources(mismatched).selectExpr(
            "doc_id", starts, f"{k} AS n_words"
        ),
    )
    sources = windows.groupBy("digest").agg(
        *named(source="min((doc_id AS source_id, start AS source_start))")
    )
    repeats = windows.join(sources, "digest").filter(
        "source != (doc_id AS source_id, start AS source_start)"
    )
    return repeats.select("doc_id", "text_key", "start", "n_words", "source.*")


def find_repeated_spans(docs: DataFrame, k: int = 13, passes: int = 2) -> DataFrame:
    """Return verified spans that together cover every repeated ``k``-word window, except its first occurrence.

    A span covers ``n_words`` words of ``doc_id`` from the zero-based word offset ``start``. The same words appear at
    ``source_start`` in ``source_id``, the smallest id that contains them. ``text_key`` is the ``xxhash64`` of the text.
    Windows are shuffled in ``passes`` passes. More passes use less scratch disk but scan the corpus more often.
    """
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").selectExpr(
        *ROW_KEY, "text"
    )
    texts = texts.withColumn("doc_id", col("doc_id").cast("long"))
    visits = _compute_visits(texts, k, passes)
    spans = checkpoint_to_scratch(
        _chain_unitigs(
            visits, checkpoint_to_scratch(_build_unitigs(visits), "unitigs"), k
        ),
        "spans",
    )

    digests = _compute_passage_digests(texts, _stack_spans_with_sources(spans))
    source_digests = digests.selectExpr(
        "doc_id AS source_id", "start AS source_start", "n_words", "digest AS expected"
    )
    joined = spans.join(source_digests, ["source_id", "source_start", "n_words"]).join(
        digests, ["doc_id", "start", "n_words"]
    )
    columns = "doc_id", "text_key", "start", "n_words", "source_id", "source_start"
    comparisons = checkpoint_to_scratch(
        joined.selectExpr(*columns, "digest = expected AS equal"), "verdicts"
    )
    verified = comparisons.filter("equal").select(*columns)
    mismatched = comparisons.filter("NOT equal")
    return (
        verified
        if mismatched.isEmpty()
        else verified.unionByName(_resolve_hash_collisions(texts, mismatched, k))
    )


def _remove_word_spans(
    text: bytes | None, starts: np.ndarray, ends: np.ndarray, cuts: list[dict]
) -> tuple[bytes | None, int, int]:
    """Remove the word ranges in ``cuts`` and their trailing whitespace. Ranges must be sorted and may overlap."""
    segments, pos, prev_stop, removed = [], 0, 0, 0
    for start, stop in map(dict.values, cuts):
        if stop > prev_stop:
            start = max(start, prev_stop)
            segments.append(text[pos : starts[start]])
            pos = starts[stop] if stop < len(starts) else ends[-1]
            prev_stop = stop
            removed = removed + stop - start
    return b"".join([*segments, text[pos:]]) if cuts else text, len(starts), removed


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    results = []
    for batch in split_text_batches(
        [pa.record_batch([texts.cast(pa.large_binary()), cuts], ["text", "cuts"])]
    ):
        words = Words.verbatim(batch["text"])
        offset = 1
        rows = []
        for row, first, last in zip(batch.to_pylist(), words.first, words.first[1:]):
            starts = words.starts[first:last] - offset
            ends = words.ends[first:last] - offset
            rows.append(
                _remove_word_spans(row["text"], starts, ends, row["cuts"] or [])
            )
            offset += len(row["text"] or b"") + 1
        results.append(pa.array(rows, _DEDUPED_TEXT_TYPE))
    return pa.concat_arrays(results)


def remove_duplicate_substrings(
    docs: DataFrame, k: int = 13, passes: int = 2
) -> DataFrame:
    """Remove from ``text`` every word in a ``k``-word window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and the
    remaining text keeps its formatting. Adds ``n_words`` (the count before removal) and ``n_removed``.

    Returns one row per input row. A null text stays null and has zero words. Texts shorter than ``k`` words, repeats
    within the same id, and rows with a null id (which cannot be ordered) are left unchanged. Long texts are never
    truncated.
    """
    cuts = (
        find_repeated_spans(docs, k, passes)
        .filter("source_id < doc_id")
        .groupBy("doc_id", "text_key")
        .agg(*named(cuts="array_sort(collect_set((start, start + n_words AS stop)))"))
    )
    result = arrow_udf(_remove_spans, "text binary, n_words long, n_removed long")(
        "doc.text", "fact.cuts"
    )
    columns = {
        "text": result["text"].cast("string"),
        "n_words": result["n_words"],
        "n_removed": result["n_removed"],
    }
    return annotate(docs, cuts, **columns)
