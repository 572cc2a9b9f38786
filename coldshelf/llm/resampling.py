"""Importance resampling towards a target distribution, with hashed n-gram features (Xie et al., 2023).

The corpus and the target each define a smoothed distribution over feature buckets. A bucket's *gain* is its
target-to-corpus log probability ratio, and a document's *weight* is the sum of its features' gains. Adding Gumbel noise
and taking the top scores samples without replacement in proportion to importance. Log values are stored as integer
thousandths and the noise is derived from a hash of the id, so the sample is deterministic across clusters and retries.

Texts are scanned but never shuffled. Each task emits one histogram, and ranking is range-partitioned by score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coldshelf.joins import broadcast_if_small
from coldshelf.llm.frames import (
    ROW_KEY,
    annotate,
    checkpoint_to_scratch,
    split_text_batches,
)
from coldshelf.llm.ngram_table import NgramTable
from coldshelf.llm.words import Words
from coldshelf.operators.ordering import with_running_total

MAX_BUCKETS = 1 << 22
"""Limits each histogram, and the gains broadcast to executors, to 32 MiB."""

_PIECE_BYTES = 1 << 19


@dataclass(frozen=True)
class NgramFeatures:
    """Hashed features for all n-grams of 1 to ``longest`` words, bucketed by the CRC-32 of their bytes.

    Words are runs of digits, ASCII letters and any non-ASCII characters. Only A to Z are lowercased.
    """

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need at least one word and from 1 to {MAX_BUCKETS} buckets"
            )

    def interned(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Words, NgramTable]]:
        for batch in split_text_batches(batches, _PIECE_BYTES // self.longest):
            ngrams = Words.ascii_folded(batch["text"]).ngrams(self.longest)
            yield batch, ngrams, NgramTable(ngrams, self.buckets)

    def histogram(self, docs: DataFrame) -> np.ndarray:
        """Count the features in each bucket across all documents."""

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = sum(
                (table.histogram() for *_, table in self.interned(batches)),
                np.zeros(self.buckets, np.int64),
            )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        totals = (
            docs.select("text")
            .mapInArrow(count_features, "bucket long, n long")
            .groupBy("bucket")
            .sum("n")
            .toArrow()
        )
        histogram = np.zeros(self.buckets, np.int64)
        histogram[totals[0].to_numpy()] = totals[1].to_numpy()
        return histogram

    def gains(self, corpus: DataFrame, target: DataFrame) -> np.ndarray:
        """Compute each bucket's target-to-corpus log probability ratio in thousandths, rounded down."""
        corpus_counts, target_counts = (
            self.histogram(df) + 1.0 for df in (corpus, target)
        )
        return np.floor(
            1000
            * np.log(
                target_counts
                * corpus_counts.sum()
                / (corpus_counts * target_counts.sum())
            )
        ).astype(np.int64)


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words.

    The sample size is rounded down. A different ``seed`` selects a different sample.
    """

    percent: float = 10
    min_words: int = 20
    seed: int = 2024

    @property
    def noise(self) -> str:
        hash_prefix = f"left(sha2(concat('{self.seed:d}:', coalesce(string(doc_id), '')), 256), 8)"
        return f"floor(-1000D * ln(-ln((double(conv({hash_prefix}, 16, 10)) + 0.5D) / {2**32}D)))"


def _scores(
    docs: DataFrame, target: DataFrame, features: NgramFeatures, draw: SamplingConfig
) -> DataFrame:
    gains = docs.sparkSession.sparkContext.broadcast(features.gains(docs, target))
    metric_cols = ["n_words", "n_features", "weight"]

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ngrams, table in features.interned(batches):
            # N-grams starting at the same word share a byte offset, so the number of distinct offsets is the word count.
            n_words = np.diff(
                np.append(0, np.cumsum(np.diff(ngrams.starts, prepend=-1) > 0))[
                    ngrams.first
                ]
            )
            columns = [
                batch["doc_id"],
                batch["text_key"],
                n_words,
                ngrams.counts,
                table.sums(gains.value),
            ]
            yield pa.record_batch(columns, ["doc_id", "text_key", *metric_cols])

    keyed = docs.selectExpr(*ROW_KEY, "text").selectExpr(
        "bigint(doc_id) AS doc_id", "text_key", "text"
    )
    weighted = keyed.mapInArrow(
        compute_weights,
        ", ".join(f"{name} long" for name in ["doc_id", "text_key", *metric_cols]),
    )
    return checkpoint_to_scratch(
        weighted.distinct().selectExpr("*", f"weight + {draw.noise} AS score"), "scores"
    )


def _rank_sampled_docs(scores: DataFrame, draw: SamplingConfig) -> DataFrame:
    """Return the ``rank`` of each sampled document."""
    eligible = scores.filter(f"n_words >= {draw.min_words}")
    sort_keys = eligible.selectExpr("doc_id", "text_key", "-score AS lot", "0 AS urn")
    running_counts = with_running_total(
        sort_keys, "urn", ["lot", "doc_id", "text_key"], "1"
    )
    ranked = running_counts.selectExpr(
        "doc_id", "text_key", "before + 1 AS rank", "total"
    )
    return ranked.filter(f"100 * rank <= {draw.percent}BD * total").drop("total")


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Add ``n_features``, ``weight``, ``score`` and a 1-based ``rank`` that is null for unsampled rows.

    ``target`` only needs a ``text`` column; an empty target has a uniform distribution. Returns one row per input row,
    weighted by its full text. Null and empty texts have no features, have weight 0 and are too short to be sampled.
    Ties are broken by ascending id, nulls first. Every row contributes to the distributions, but rows with the same id
    and text are deduplicated for sampling and share a rank.
    """
    scores = _scores(docs, target, features, draw).alias("scored")
    sampled = _rank_sampled_docs(scores, draw).toDF("drawn_id", "drawn_key", "rank")
    ranked = scores.join(
        sampled,
        scores.doc_id.eqNullSafe(sampled.drawn_id)
        & (scores.text_key == sampled.drawn_key),
        "left",
    )
    return annotate(
        docs,
        ranked,
        **{name: f"fact.{name}" for name in ("n_features", "weight", "score", "rank")},
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows sampled by ``importance_ranks``, with their ``rank``."""
    sampled = checkpoint_to_scratch(
        _rank_sampled_docs(_scores(docs, target, features, draw), draw), "drawn"
    )
    return annotate(docs, broadcast_if_small(sampled), rank="fact.rank").filter(
        "rank IS NOT NULL"
    )
