"""Detect benchmark contamination with a prefix-filtered set similarity join, using only built-in Spark functions.

Each benchmark item is split into fixed-length sliding windows of words. A window is a set of (shingle, offset) tokens.
Its *containment* in a document span of the same length is the fraction of tokens that the two share. A containment of 1
means the same words in the same order.

If ``needed`` of a window's ``n`` tokens must match, any subset of ``n - needed + 1`` tokens includes a match. Only that
many tokens, the rarest in the corpus, are therefore joined to the document shingles. Each match determines a candidate
start position. Candidates are pruned by length and position filters, and the rest are verified word by word.

The first corpus scan computes shingle frequencies and needs only their hashes. Most windows are pruned here because they
require a shingle that is absent from the corpus. A second scan probes for the remaining windows. If there are too many
to broadcast, it shuffles hashes and offsets instead, and a third scan joins the document words to just the candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from coldshelf.functions.sql_text import array_literal, named
from coldshelf.joins import BROADCAST_ROWS, broadcast_if_small
from coldshelf.llm.frames import ROW_KEY, annotate, checkpoint_to_scratch

SHINGLE_WORDS = 3

# Number of hashes that take as much space as one broadcast word, including its share of the window's other columns.
_HASHES_PER_WORD = 4

# A word is a sequence of digits, ASCII letters and non-ASCII characters. Only A-Z are lowercased.
_WORDS_EXPR = (
    f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),"
    r" r'[a-z0-9\x{80}-\x{10FFFF}]+', 0)"
)


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into hashed shingles of ``width`` words with offset ``at``. Shorter arrays yield one row."""
    word_exprs = ", ".join(
        f"IF(width > {offset}, get(words, at + {offset}), NULL)"
        for offset in range(SHINGLE_WORDS)
    )
    offsets_expr = "explode(sequence(0, greatest(size(words) - width, 0))) AS at"
    return (
        df.selectExpr("*", offsets_expr)
        .selectExpr("*", f"xxhash64(width, {word_exprs}) AS shingle")
        .drop("width")
    )


def _corpus_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Shingle the documents at each width. Widths below ``SHINGLE_WORDS`` are only needed for items that short."""
    doc_words = docs.selectExpr(*ROW_KEY, f"{_WORDS_EXPR} AS words")
    return _explode_shingles(
        doc_words.selectExpr(
            "*", f"explode({array_literal(sorted(widths), 'int')}) AS width"
        )
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct sliding windows as ``item_id``, ``words`` and ``window_id`` (a hash of the words)."""
    starts_expr = (
        f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1))) AS start"
    )
    return (
        benchmark.selectExpr("item_id", f"{_WORDS_EXPR} AS words")
        .filter("size(words) > 0")
        .selectExpr("*", starts_expr)
        .selectExpr("item_id", f"slice(words, start, {window_words}) AS words")
        .distinct()
        .selectExpr("*", "unhex(md5(array_join(words, ' '))) AS window_id")
    )


def _prefix_tokens(
    windows: DataFrame, corpus: DataFrame, containment: float, broadcast_words: int
) -> DataFrame:
    """Return each window's prefix: enough of its rarest tokens that every match includes at least one."""
    tokens = _explode_shingles(
        windows.selectExpr("*", "size(words) - width + 1 AS n_tokens").selectExpr(
            "*", f"CAST(ceil({containment}BD * n_tokens) AS int) AS needed"
        )
    )
    shingle_hashes = checkpoint_to_scratch(
        tokens.select("shingle").distinct(), "shingles"
    )
    if shingle_hashes.count() <= _HASHES_PER_WORD * broadcast_words:
        shingle_counts = (
            corpus.join(broadcast(shingle_hashes), "shingle").groupBy("shingle").count()
        )
    else:
        shingle_counts = corpus.groupBy("shingle").count()
    rarity_expr = "row_number() OVER (PARTITION BY window_id ORDER BY count NULLS FIRST, shingle, at) AS rarity"
    return (
        tokens.join(shingle_counts, "shingle", "left")
        .selectExpr("*", rarity_expr)
        .filter("rarity <= n_tokens - needed + 1 AND count > 0")
        .selectExpr(
            "shingle",
            "window_id",
            "words AS wanted",
            "at AS offset",
            "n_tokens",
            "needed",
        )
    )


def _hit_expr(containment: float) -> str:
    """Build SQL that verifies a candidate: ``hit`` is its span if in bounds and meeting ``containment``, else null."""
    start = "at - offset"
    length = "size(wanted)"
    width = "size(wanted) - n_tokens + 1"
    in_bounds = (
        f"size(words) >= {length} AND {start} BETWEEN 0 AND size(words) - {length}"
    )
    if containment == 1:
        is_match = f"slice(words, {start} + 1, {length}) = wanted"
    else:
        overlap = f"filter(sequence(1, n_tokens), i -> slice(words, {start} + i, {width}) = slice(wanted, i, {width}))"
        is_match = f"size({overlap}) >= needed"
    return f"IF(IF({in_bounds}, {is_match}, false), ({start} AS start, {start} + {length} AS stop, window_id), NULL) AS hit"


def _find_occurrences_broadcast(
    corpus: DataFrame, prefixes: DataFrame, containment: float
) -> DataFrame:
    """Find hits with a broadcast join. Every document also keeps a row, so its words are counted in the same scan."""
    return (
        corpus.join(broadcast(prefixes), "shingle", "left")
        .filter("at = 0 OR window_id IS NOT NULL")
        .selectExpr(
            "doc_id", "text_key", "size(words) AS n_words", "at", _hit_expr(containment)
        )
        .filter("at = 0 OR hit IS NOT NULL")
        .select("doc_id", "text_key", "n_words", "hit.*")
    )


def _find_occurrences_shuffled(
    docs: DataFrame, corpus: DataFrame, prefixes: DataFrame, containment: float
) -> DataFrame:
    """Shuffle-join variant of ``_find_occurrences_broadcast`` for any number of prefixes. AQE handles shingle skew."""
    positions = corpus.selectExpr(
        "doc_id AS id", "text_key AS key", "size(words) AS length", "at", "shingle"
    )
    candidates = positions.join(prefixes, "shingle").filter(
        "at - offset BETWEEN 0 AND length - size(wanted)"
    )
    return (
        docs.selectExpr(*ROW_KEY, f"{_WORDS_EXPR} AS words")
        .join(candidates, expr("doc_id <=> id AND text_key = key"), "left")
        .selectExpr(
            "doc_id", "text_key", "size(words) AS n_words", _hit_expr(containment)
        )
        .select("doc_id", "text_key", "n_words", "hit.*")
    )


def _compute_contamination_stats(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    containment: float,
    min_share: float,
    broadcast_words: int,
) -> DataFrame:
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    item_windows = checkpoint_to_scratch(
        _item_windows(benchmark, window_words), "windows"
    )
    windows = (
        item_windows.drop("item_id")
        .distinct()
        .selectExpr("*", f"least(size(words), {SHINGLE_WORDS}) AS width")
    )
    corpus = _corpus_shingles(
        docs, windows.selectExpr("collect_set(width)").first()[0] or [SHINGLE_WORDS]
    )
    prefixes = checkpoint_to_scratch(
        _prefix_tokens(windows, corpus, containment, broadcast_words), "prefixes"
    )
    if prefixes.count() * window_words <= broadcast_words:
        hits = _find_occurrences_broadcast(corpus, prefixes, containment)
    else:
        hits = _find_occurrences_shuffled(docs, corpus, prefixes, containment)

    preceding_rows = "PARTITION BY doc_id, text_key ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        hits.join(broadcast_if_small(item_windows.drop("words")), "window_id", "left")
        .selectExpr(
            "*",
            f"greatest(stop - greatest(start, max(stop) OVER ({preceding_rows})), 0) AS newly_hit",
        )
        .groupBy("doc_id", "text_key")
        .agg(
            *named(
                n_words="bigint(max(n_words))",
                n_hit="sum(newly_hit)",
                items="sort_array(collect_set(item_id))",
            )
        )
        .selectExpr(
            "*", f"n_hit > 0 AND n_hit >= {min_share}BD * n_words AS contaminated"
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    min_share: float = 0.05,
    broadcast_words: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by a matching window), ``items`` and ``contaminated`` columns.

    ``benchmark`` must have ``item_id`` and ``text``; an item shorter than ``window_words`` forms a single window.
    ``items`` lists the items with a matching window. A document is contaminated if matches cover at least ``min_share``
    of its words. ``broadcast_words`` limits the number of window words broadcast and does not affect the result.

    Each input row yields one output row, evaluated on its own full text even if its id is null or duplicated. Null and
    empty texts have no words in either input. Items with a null id count towards ``n_hit`` but are not listed.
    Duplicate items count once, and an empty benchmark flags no documents.
    """
    stats = _compute_contamination_stats(
        docs, benchmark, window_words, containment, min_share, broadcast_words
    )
    columns = {
        name: f"fact.{name}" for name in ("n_words", "n_hit", "items", "contaminated")
    }
    return annotate(docs, stats, **columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    min_share: float = 0.05,
    broadcast_words: int = BROADCAST_ROWS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag as contaminated and return the rest unchanged."""
    stats = _compute_contamination_stats(
        docs, benchmark, window_words, containment, min_share, broadcast_words
    )
    contaminated_keys = checkpoint_to_scratch(
        stats.filter("contaminated").select("doc_id", "text_key"), "contaminated"
    )
    join_condition = expr(
        "doc.doc_id <=> fact.doc_id AND xxhash64(doc.text) = fact.text_key"
    )
    return docs.alias("doc").join(
        broadcast_if_small(contaminated_keys).alias("fact"), join_condition, "left_anti"
    )
