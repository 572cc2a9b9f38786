"""PII detection and masking using weak supervision. The corpus is processed with built-in Spark functions only.

1. Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on each candidate.
2. Spark counts each vote combination across the corpus. Expectation-maximisation on this small aggregate estimates
   each labeler's reliability per PII kind, and from that the probability that each candidate is PII.
3. A logistic span classifier is trained on those soft labels. Its features include the votes, the span's shape and the
   words in and around it, so it learns cues that no labeler covers. Its weights are a literal in the query plan.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from coldshelf.functions.sql_text import literal, named
from coldshelf.llm.frames import ROW_KEY, annotate, checkpoint_to_scratch
from coldshelf.llm.label_model import LabelModel, fit_logistic
from coldshelf.llm.pii_labelers import PII_KINDS, LABELERS, PiiKind, case_by_kind

_CONTEXT_CHARS = 48
_CHUNK_CHARS = 1024

# Each (kind, labeler, vote) combination has a dedicated feature slot. The remaining features share the hashed slots.
_VOTE_SLOTS = len(PII_KINDS) * len(LABELERS) * 3
_HASHED_SLOTS = 1 << 13
_HASHED_FEATURES = (
    r"regexp_replace(regexp_replace(value, r'\p{L}+', 'a'), r'[0-9]+', '0')",
    r"regexp_extract(lower(value), r'\p{L}+', 0)",
    r"regexp_extract(reverse(lower(before)), r'\p{L}+', 0)",
    r"regexp_extract(lower(after), r'\p{L}+', 0)",
)


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler ``reliabilities`` for each observed PII kind, and the span classifier's ``weights``."""

    reliabilities: dict[str, LabelModel]
    weights: np.ndarray


def _json_literal(value: object, data_type: str) -> str:
    return f"from_json({literal(json.dumps(value))}, '{data_type}')"


def _matches_expr(kind: PiiKind) -> str:
    """Build SQL for a kind's leftmost non-overlapping matches and adjacent gaps. The last entry has a null match."""
    pattern = literal(kind.pattern)
    gaps = f"split(text, {pattern})"
    zipped = f"arrays_zip(regexp_extract_all(text, {pattern}, 0), {gaps}, slice({gaps}, 2, octet_length(text)))"
    return f"IF(text RLIKE {pattern}, CAST({zipped} AS array<struct<value string, gap string, next string>>), NULL)"


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Extract each candidate's offsets, votes and feature slots. ``start`` sums all earlier gap and match lengths."""
    vote_slots = (
        f"(kind * {len(LABELERS)} + {i}) * 3 + 1 + votes[{i}]"
        for i in range(len(LABELERS))
    )
    hashed_slots = (
        f"{_VOTE_SLOTS} + pmod(hash(kind, {i}, {feature}), {_HASHED_SLOTS})"
        for i, feature in enumerate(_HASHED_FEATURES)
    )
    matches = (
        docs.selectExpr(
            *ROW_KEY,
            f"posexplode(array({', '.join(map(_matches_expr, PII_KINDS))})) AS (kind, matches)",
        )
        .selectExpr(
            "doc_id", "text_key", "kind", "posexplode(matches) AS (ordinal, found)"
        )
        .filter("found.value IS NOT NULL")
        .selectExpr(
            "* EXCEPT (found)",
            "found.value",
            "length(found.gap) AS skipped",
            f"right(found.gap, {_CONTEXT_CHARS}) AS before",
            f"left(found.next, {_CONTEXT_CHARS}) AS after",
        )
        .repartition("doc_id", "text_key")
        .distinct()
    )
    stop_expr = "sum(skipped + length(value)) OVER (PARTITION BY doc_id, text_key, kind ORDER BY ordinal)"
    labeled = matches.selectExpr(
        "*",
        f"int({stop_expr}) AS stop",
        f"array({', '.join(LABELERS.values())}) AS votes",
    )
    slots_expr = f"array({', '.join((*vote_slots, *hashed_slots))}) AS slots"
    columns = (
        "doc_id",
        "text_key",
        "kind",
        "stop - length(value) AS start",
        "stop",
        "votes",
        slots_expr,
    )
    return checkpoint_to_scratch(labeled.selectExpr(*columns), "candidates")


def _fit_model(candidates: DataFrame, max_examples: int) -> PiiModel:
    # Safe to collect: there is at most one row per kind and vote combination, regardless of corpus size.
    vote_counts = sorted(candidates.groupBy("kind", "votes").count().collect())
    reliabilities, soft_labels, sample_rates = {}, {}, {}
    for kind_index, kind in enumerate(PII_KINDS):
        if rows := [row for row in vote_counts if row.kind == kind_index]:
            votes = np.array([row.votes for row in rows])
            counts = np.array([row["count"] for row in rows])
            reliabilities[kind.name] = LabelModel.fit(votes, counts)
            vote_keys = [",".join(map(str, [kind_index, *row.votes])) for row in rows]
            soft_labels |= zip(vote_keys, reliabilities[kind.name].posterior(votes))
            sample_rates |= zip(vote_keys, max_examples / len(vote_counts) / counts)

    # Stratify the sample equally across combinations so that the classifier also learns rare kinds and votes.
    uniform_expr = "pmod(xxhash64(doc_id, text_key, kind, start), 1L << 53) / double(1L << 53) AS draw"
    keyed = candidates.selectExpr(
        "concat_ws(',', kind, array_join(votes, ',')) AS ballot", "slots", uniform_expr
    )
    sample = (
        keyed.filter(
            f"draw < {_json_literal(sample_rates, 'map<string, double>')}[ballot]"
        )
        .orderBy("draw")
        .take(max_examples)
    )
    slots = np.array([row.slots for row in sample], np.int64).reshape(
        -1, len(LABELERS) + len(_HASHED_FEATURES)
    )
    penalties = np.repeat([0.01, 2.0], [_VOTE_SLOTS, _HASHED_SLOTS])
    targets = np.array([soft_labels[row.ballot] for row in sample])
    return PiiModel(reliabilities, fit_logistic(slots, targets, penalties))


def train_pii_model(docs: DataFrame, max_examples: int = 50_000) -> PiiModel:
    """Estimate reliabilities from all candidates in ``docs``, and train the classifier on at most ``max_examples``."""
    return _fit_model(_extract_candidates(docs), max_examples)


def _spans(docs: DataFrame, model: PiiModel | None, max_examples: int) -> DataFrame:
    """Return accepted ``spans`` for each document that has any. ``covered`` is the max end offset of earlier spans."""
    candidates = _extract_candidates(docs)
    weights = _json_literal(
        (model or _fit_model(candidates, max_examples)).weights.round(3).tolist(),
        "array<double>",
    )
    is_certain = f"{case_by_kind(lambda kind: literal(kind.certain))} AND votes[{list(LABELERS).index('form')}] = 1"
    name_expr = case_by_kind(
        lambda kind: f"IF(certain, '{kind.name}', '{kind.name}{'_like' * kind.certain}')"
    )
    window_spec = "PARTITION BY doc_id, text_key ORDER BY start, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        candidates.selectExpr("*", f"{is_certain} AS certain")
        .filter(
            f"certain OR aggregate(slots, 0D, (margin, slot) -> margin + {weights}[slot]) > 0"
        )
        .selectExpr("*", f"coalesce(max(stop) OVER ({window_spec}), 0) AS covered")
        .filter("certain OR stop > covered")
        .groupBy("doc_id", "text_key")
        .agg(
            *named(
                spans=f"sort_array(collect_list((start, kind, stop, covered, certain, {name_expr} AS name)))"
            )
        )
    )


def find_pii(
    docs: DataFrame, model: PiiModel | None = None, max_examples: int = 50_000
) -> DataFrame:
    """Add a ``spans`` array of detected PII, with fields ``kind``, ``start``, ``stop`` and ``certain``.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then in ``PII_KINDS`` order.
    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are marked ``certain``
    and always reported. The classifier adds other spans unless earlier ones cover them; malformed values that it
    accepts get a suffix, as in ``card_like``. If ``model`` is omitted, one is trained on ``docs`` as in
    ``train_pii_model``.

    Returns one row per input row, based on that row's full text, even if its id is null or duplicated. Null and empty
    texts have no spans.
    """
    to_struct = "span -> (span.name AS kind, span.start AS start, span.stop AS stop, span.certain AS certain)"
    spans_expr = f"transform(coalesce(fact.spans, array()), {to_struct})"
    return annotate(docs, _spans(docs, model, max_examples), spans=spans_expr)


def mask_pii(
    docs: DataFrame, model: PiiModel | None = None, max_examples: int = 50_000
) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with its kind, e.g. ``[EMAIL]``. Overlapping spans share one mask.

    Everything else is unchanged, and null texts stay null.
    """
    # Indexing by code point scans from the start of the string, so slice the gaps from short chunks.
    chunks = f"regexp_extract_all(doc.text, '(?s).{{1,{_CHUNK_CHARS}}}+', 0)"

    def substring_expr(start: str, stop: str) -> str:
        chunk_slice = f"slice(chunks, int({start} DIV {_CHUNK_CHARS}) + 1, int(({stop} - {start}) DIV {_CHUNK_CHARS}) + 2)"
        return f"substring(array_join({chunk_slice}, ''), {start} % {_CHUNK_CHARS} + 1, {stop} - {start})"

    gap = substring_expr("span.covered", "span.start")
    suffix = substring_expr("array_max(fact.spans.stop)", "length(doc.text)")
    mask_span = f"span -> IF(span.start < span.covered, '', {gap} || '[' || upper(span.name) || ']')"
    masked_text = f"transform(array({chunks}), chunks -> array_join(transform(fact.spans, {mask_span}), '') || {suffix})[0]"
    return annotate(
        docs,
        _spans(docs, model, max_examples),
        text=f"IF(fact.spans IS NULL, doc.text, {masked_text})",
    )
