"""Quality filtering by line frequency: remove per-host boilerplate and reject documents with too little content left.

The first scan hashes each document's normalized lines and counts the distinct documents per host and hash. The second
scan removes lines above the thresholds and computes text metrics. The most frequent boilerplate lines are broadcast,
and the rest are joined back to their documents, so the join has no hot keys. Only hashes are counted, and counts are
partially aggregated before the shuffle, so hosts and lines can be arbitrarily large.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8

from coldshelf.functions.sql_text import identifier, named
from coldshelf.joins import broadcast_if_small
from coldshelf.llm.frames import annotate, checkpoint_to_scratch, split_text_batches
from coldshelf.llm.words import GOLDEN_GAMMA, Words, mix64, window_hashes

MAX_BROADCAST_LINES = 2_000_000
"""Maximum number of boilerplate lines to broadcast, at 16 bytes each."""

_WHITE_SPACE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
_NUMBER = re.compile(rb"[0-9]+")
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() or byte == 0x0A else 0x20
    for byte in range(256)
)

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_removed_lines",
    "n_kept_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document quality checks.

    A line is boilerplate if it appears in more than ``max_documents`` documents of a host. To cover small hosts, it is
    also boilerplate if it appears in at least ``min_documents`` and in more than ``max_host_share`` of the host's
    documents.

    A document fails the base checks if its original text has fewer than ``min_words`` words, or if more than
    ``max_repeat_share`` of them are in repeated n-grams of length ``repeat_words``. It is also rejected if fewer than
    ``min_words`` words, or less than ``min_kept_share`` of its words, remain after boilerplate removal.
    """

    max_documents: int = 10
    min_documents: int = 3
    max_host_share: float = 0.5
    min_words: int = 20
    repeat_words: int = 8
    max_repeat_share: float = 0.3
    min_kept_share: float = 0.3


def line_hashes(text: str) -> list[int | None]:
    """Hash each line, ignoring case, Unicode normalization form, ASCII punctuation, spacing and numeric values.

    Lines that are empty after normalization map to ``None`` and are never treated as boilerplate.
    """
    normalized = _NUMBER.sub(
        b"0",
        unicodedata.normalize("NFKC", text)
        .casefold()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE),
    )
    lines = (b" ".join(line.split()) for line in normalized.split(b"\n"))
    return [xxhash.xxh3_64_intdigest(line) - 2**63 if line else None for line in lines]


def _distinct_line_hashes(texts: pa.Array) -> pa.Array:
    return pa.array(
        [sorted({*line_hashes(text or "")} - {None}) for text in texts.to_pylist()],
        pa.list_(pa.int64()),
    )


def _count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count, for each text, the words covered by n-grams that occur more than once in that text."""
    text_ids = np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts)
    ngram_hashes = window_hashes(words.hashes(), ngram_size)
    starts = np.flatnonzero(text_ids[: len(ngram_hashes)] == text_ids[ngram_size - 1 :])
    _, inverse, counts = np.unique(
        mix64(ngram_hashes[starts]) + text_ids[starts] * GOLDEN_GAMMA,
        return_inverse=True,
        return_counts=True,
    )
    repeat_starts = starts[counts[inverse] > 1]
    coverage_deltas = np.zeros(len(text_ids) + 1, np.int64)
    coverage_deltas[repeat_starts] += 1
    coverage_deltas[repeat_starts + ngram_size] -= 1
    return np.diff(np.append(0, np.cumsum(np.cumsum(coverage_deltas) > 0))[words.first])


def _clean_text(text: str | None, *boilerplate: np.ndarray | None) -> dict:
    """Remove lines whose hash is in any sorted ``boilerplate`` array, and return the text and non-n-gram metrics."""
    raw = (text or "").encode()
    lines = kept_lines = raw.split(b"\n")
    nonblank_lines = [line for line in lines if line.strip()]
    if text and (
        hash_arrays := [
            hashes for hashes in boilerplate if hashes is not None and len(hashes)
        ]
    ):
        keys = np.array([key or 0 for key in line_hashes(text)], np.int64)
        keep_masks = [
            hashes.take(hashes.searchsorted(keys), mode="clip") != keys
            for hashes in hash_arrays
        ]
        kept_lines = list(compress(lines, np.logical_and.reduce(keep_masks).tolist()))
    cleaned = b"\n".join(kept_lines)
    return {
        "word_chars": len(text or "")
        - len(raw)
        + len(raw.translate(None, _WHITE_SPACE)),
        "n_symbols": len(raw) - len(raw.translate(None, _SYMBOLS)),
        "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
        "n_removed_lines": len(lines) - len(kept_lines),
        "n_kept_words": len(cleaned.split()),
        "text": None if text is None else cleaned.decode(),
    }


def _clean_and_measure_batch(
    batch: pa.RecordBatch, host_keys: np.ndarray, line_keys: np.ndarray, ngram_size: int
) -> Iterator[pa.Array]:
    """Strip each ``text`` of its host's broadcast boilerplate and its own ``rare`` lines, and compute its metrics."""
    result_type = pa.struct(
        {**dict.fromkeys(_METRIC_COLUMNS, pa.int64()), "text": pa.string()}
    )
    for chunk in split_text_batches([batch]):
        words = Words.verbatim(chunk["text"])
        host_bounds = (
            host_keys.searchsorted(chunk["host"].to_numpy(), side).tolist()
            for side in ("left", "right")
        )
        common_hashes = (line_keys[start:stop] for start, stop in zip(*host_bounds))
        rows = map(
            _clean_text,
            chunk["text"].to_pylist(),
            common_hashes,
            chunk["rare"].to_numpy(zero_copy_only=False),
        )
        rows_with_counts = zip(
            rows,
            words.counts.tolist(),
            _count_repeated_words(words, ngram_size).tolist(),
        )
        yield pa.array(
            [
                row | {"n_words": total, "n_repeat_words": repeated}
                for row, total, repeated in rows_with_counts
            ],
            result_type,
        )


def _host_key(host: str, qualifier: str = "") -> str:
    column = qualifier + identifier(host)
    return f"xxhash64(isnull({column}), {column})"


def _document_key(host: str) -> str:
    return f"xxhash64({_host_key(host)}, text)"


def _build_document_profiles(docs: DataFrame, host: str) -> DataFrame:
    """Return one row per distinct document, with the hashes of its ``host`` and its distinct ``lines``."""
    hashes = arrow_udf(_distinct_line_hashes, "array<long>")(
        make_valid_utf8("text")
    ).alias("lines")
    profiles = docs.select(
        "doc_id", *named(text_key=_document_key(host), host=_host_key(host)), hashes
    )
    return checkpoint_to_scratch(profiles.distinct(), "lines")


def _find_boilerplate(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each (``host``, ``line``) pair above the thresholds, with its document frequency as ``documents``."""
    lines = profiles.selectExpr("host", "explode(lines) AS line")
    host_counts = profiles.groupBy("host").agg(*named(host_documents="count(*)"))
    line_counts = lines.groupBy("host", "line").agg(*named(documents="count(*)"))
    candidates = line_counts.filter(
        f"documents >= {min(rules.min_documents, rules.max_documents + 1)}"
    ).join(host_counts, "host")
    exceeds_threshold = f"documents > {rules.max_documents} OR documents > {rules.max_host_share}BD * host_documents"
    return checkpoint_to_scratch(
        candidates.filter(exceeds_threshold).select("host", "line", "documents"),
        "boilerplate",
    )


def _group_boilerplate_by_document(
    profiles: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    """Return the documents that contain any of the given boilerplate, with the sorted matching hashes as ``lines``."""
    n_lines, n_occurrences = boilerplate.selectExpr(
        "count(*)", "sum(documents)"
    ).first()
    matches = (
        profiles.selectExpr("doc_id", "text_key", "host", "explode(lines) AS line")
        .join(broadcast_if_small(boilerplate, n_lines), ["host", "line"])
        .groupBy("doc_id", "text_key")
        .agg(*named(lines="sort_array(collect_list(line))"))
    )
    return (
        broadcast_if_small(checkpoint_to_scratch(matches, "rare-lines"), n_occurrences)
        if n_lines
        else matches.limit(0)
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    rules: QualityRules = QualityRules(),
    broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove per-host boilerplate from ``text`` and add quality metrics and pass/fail flags.

    Words are split on ASCII whitespace and lines on line feeds. ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` and ``base_failed`` describe
    the original text. ``n_removed_lines`` and ``n_kept_words`` describe the result of cleaning. ``kept`` is true if the
    document passes the base checks and retains enough words.

    Returns one row per input row, evaluated on its full text. A null text stays null and has zero words. Rows with the
    same ID (including null), host and text count as one document, and rows with a null host are grouped as one host.
    Counts exactly at a threshold pass. Boilerplate is removed from every document that contains it, so a large group of
    duplicates on one host is rejected entirely. Deduplicate first to retain one copy.

    ``broadcast_lines`` affects only the query plan. Up to that many distinct boilerplate lines, the texts need no join.
    """
    profiles = _build_document_profiles(docs, host)
    boilerplate = _find_boilerplate(profiles, rules)
    n_lines, n_occurrences = boilerplate.selectExpr(
        "count(*)", "sum(documents)"
    ).first()
    is_common = (
        "true"
        if n_lines <= broadcast_lines
        else f"documents > {n_occurrences // broadcast_lines}"
    )
    common_lines = boilerplate.filter(is_common).select("host", "line").toArrow()
    common_lines = common_lines.sort_by(
        [(name, "ascending") for name in common_lines.column_names]
    )
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in common_lines.columns]
    )
    rare_lines = _group_boilerplate_by_document(
        profiles, boilerplate.filter(f"NOT {is_common}")
    )

    def clean_and_measure(
        texts: pa.Array, host_keys: pa.Array, rare_hashes: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch({"text": texts, "host": host_keys, "rare": rare_hashes})
        return pa.concat_arrays(
            list(
                _clean_and_measure_batch(
                    batch, *common_broadcast.value, rules.repeat_words
                )
            )
        )

    schema = ", ".join([*(f"{name} long" for name in _METRIC_COLUMNS), "text string"])
    result = arrow_udf(clean_and_measure, schema)(
        make_valid_utf8("doc.text"), expr(_host_key(host, "doc.")), "fact.lines"
    )
    n_words = result["n_words"]
    n_kept_words = result["n_kept_words"]
    base_failed = (n_words < rules.min_words) | (
        result["n_repeat_words"] > expr(f"{rules.max_repeat_share}BD") * n_words
    )
    too_few_kept_words = (n_kept_words < rules.min_words) | (
        n_kept_words < expr(f"{rules.min_kept_share}BD") * n_words
    )
    columns = {name: result[name] for name in ("text", *_METRIC_COLUMNS)}
    columns |= {"base_failed": base_failed, "kept": ~base_failed & ~too_few_kept_words}
    return annotate(docs, rare_lines, text_key=_document_key(host), **columns)


def _find_example_lines(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """Return, for each text, one original line for each of its hashes in ``wanted``."""
    lookups = (
        dict(zip(line_hashes(text), text.split("\n"))) for text in texts.to_pylist()
    )
    examples = [
        [line_by_hash[key] for key in keys]
        for line_by_hash, keys in zip(lookups, wanted.to_pylist())
    ]
    return pa.array(examples, pa.list_(pa.string()))


def list_boilerplate(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """List the lines that ``apply_quality_rules`` would remove, to evaluate thresholds before applying them.

    Returns one row per ``host`` and boilerplate line, with its document frequency as ``documents`` and its original
    text from one example document as ``line``. Documents are counted as in ``apply_quality_rules``, so null texts,
    duplicate rows and empty tables contribute nothing. Only the example documents are split into lines a second time.
    """
    profiles = _build_document_profiles(docs, host)
    lines = profiles.selectExpr("host", "explode(lines) AS line", "text_key")
    example_keys = lines.groupBy("host", "line").agg(*named(text_key="min(text_key)"))
    lines_by_doc = (
        _find_boilerplate(profiles, rules)
        .join(example_keys, ["host", "line"])
        .groupBy("text_key")
    )
    lines_by_doc = checkpoint_to_scratch(
        lines_by_doc.agg(*named(lines="collect_list(struct(line, documents))")),
        "witnesses",
    )
    texts = docs.select(
        *named(
            text_key=_document_key(host),
            host=identifier(host),
            text="make_valid_utf8(text)",
        )
    )
    texts = texts.join(
        broadcast_if_small(lines_by_doc.select("text_key")), "text_key", "left_semi"
    ).distinct()
    example_lines = arrow_udf(_find_example_lines, "array<string>")(
        "text", "lines.line"
    ).alias("line")
    examples = texts.join(lines_by_doc, "text_key").select(
        "host", example_lines, "lines.documents"
    )
    return examples.selectExpr("host", "inline(arrays_zip(line, documents))")
