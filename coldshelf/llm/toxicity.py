"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

The optimiser follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Per-feature learning
rates let rare words converge quickly, and L1 regularisation keeps a weight at exactly zero until enough documents
support it. The resulting sparse model is broadcast to every task, so scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from coldshelf.functions.sql_text import named
from coldshelf.llm.frames import (
    PortableBroadcast,
    checkpoint_to_scratch,
    shuffles_freed,
    split_text_batches,
)
from coldshelf.llm.label_model import logistic
from coldshelf.llm.words import GOLDEN_GAMMA, Words, mix64, find_run_starts

_FtrlState = tuple[np.ndarray, np.ndarray]
"""Sparse optimiser state: slot indices (possibly all of them) and the ``z`` and ``n`` accumulators for each."""


@dataclass(frozen=True)
class FeatureHasher:
    """Extracts hashed features from text: words, word pairs at the given ``distances``, and a bias term.

    Distance 1 gives bigrams and larger distances give skip-grams. Words hash into one half of the ``2 ** bits`` slots
    and the far more numerous pairs into the other, so pairs never collide with an informative word. Word prefixes of
    ``stem_bytes`` bytes are features too, so learned weights generalise to other inflections.
    """

    bits: int = 22
    distances: tuple[int, ...] = (1, 2, 3)
    stem_bytes: tuple[int, ...] = (5, 7)
    pair_value: float = 0.25

    @property
    def slots(self) -> int:
        return 1 << self.bits

    def values(self, slots: np.ndarray) -> np.ndarray:
        """Return the feature value for each slot. Values reflect presence, not term frequency."""
        return np.where(slots < self.slots // 2, 1.0, self.pair_value)

    def of(
        self, texts: pa.Array, slot_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, slot) pairs as two arrays, filtered by ``slot_mask`` if given."""
        words = Words.folded(texts)
        hashes = mix64(words.hashes())
        rows = np.repeat(np.arange(len(texts)), words.counts)
        shift = 65 - self.bits
        pair_offset = self.slots // 2
        key_chunks = []

        def add_features(
            rows: np.ndarray, slots: np.ndarray, valid: np.ndarray
        ) -> None:
            selected = valid if slot_mask is None else valid & slot_mask[slots]
            key_chunks.append(rows[selected] << self.bits | slots[selected])

        add_features(
            np.arange(len(texts)),
            np.zeros(len(texts), np.int64),
            np.ones(len(texts), bool),
        )
        add_features(rows, (hashes >> shift).view(np.int64), np.ones(len(rows), bool))
        for length, stems in zip(self.stem_bytes, words.stems(self.stem_bytes)):
            add_features(
                rows,
                (stems >> shift).view(np.int64),
                words.ends - words.starts >= length,
            )
        for distance in self.distances:
            pairs = (
                hashes[:-distance] * np.uint64(2 * distance + 1) + hashes[distance:]
            ) * GOLDEN_GAMMA
            add_features(
                rows[distance:],
                (pairs >> shift).view(np.int64) + pair_offset,
                rows[:-distance] == rows[distance:],
            )
        keys = np.sort(np.concatenate(key_chunks))
        keys = keys[find_run_starts(keys)]
        return keys >> self.bits, keys & (self.slots - 1)


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser with a per-slot learning rate of ``alpha / (beta + sqrt(n))``.

    The state holds two accumulators per slot: ``z``, the sum of gradients minus the proximal term, and ``n``, the sum
    of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    step_rows: int = 16

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state.T
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def promising(self, state: np.ndarray) -> np.ndarray:
        """Return the slots to retain for the next epoch. The rest are far below the L1 threshold."""
        z, n = state.T
        return np.flatnonzero(np.maximum(np.abs(z), np.sqrt(n)) > self.l1 / 10)

    def learn(
        self,
        state: np.ndarray,
        features: FeatureHasher,
        examples: Iterable[pa.RecordBatch],
        last: bool,
    ) -> None:
        """Update ``state`` in place with one epoch over batches of ``text`` and ``label``.

        Weights of frequent words oscillate between steps, so the ``last`` epoch averages ``z`` over its steps.
        """
        steps = 0
        weighted_deltas = np.zeros(len(state), np.float32)
        for batch in split_text_batches(examples):
            rows, slots = features.of(batch["text"])
            labels = batch["label"].to_numpy()
            split_points = np.searchsorted(
                rows, np.arange(self.step_rows, len(batch), self.step_rows)
            )
            for step_rows, step_slots in zip(
                np.split(rows, split_points), np.split(slots, split_points)
            ):
                sorted_keys = np.sort(step_slots << 32 | step_rows)
                slot_starts = find_run_starts(sorted_keys >> 32)
                row_idx = sorted_keys & 0xFFFFFFFF
                active_slots = sorted_keys[slot_starts] >> 32
                accumulators = state.take(active_slots, axis=0)
                values = features.values(active_slots)
                weights = self.weights(accumulators)
                terms = np.repeat(
                    weights * values, np.diff(slot_starts, append=len(row_idx))
                )
                errors = logistic(np.bincount(row_idx, terms, len(labels))) - labels
                gradients = np.add.reduceat(errors[row_idx], slot_starts) * values
                z, n = accumulators.T
                z_delta = (
                    gradients
                    - weights * (np.sqrt(n + gradients**2) - np.sqrt(n)) / self.alpha
                )
                z += z_delta
                n += gradients**2
                state[active_slots] = accumulators
                if last:
                    weighted_deltas[active_slots] += steps * z_delta
                    steps += 1
        state[:, 0] -= weighted_deltas / max(steps, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the non-zero weights and their slots, with at most ``features.slots`` entries."""

    features: FeatureHasher
    slots: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        slot_mask = np.zeros(self.features.slots, bool)
        slot_mask[self.slots] = True
        terms = np.zeros(self.features.slots, np.float32)
        terms[self.slots] = self.weights * self.features.values(self.slots)
        margins = [np.empty(0)]
        for batch in split_text_batches([pa.record_batch([texts], ["text"])]):
            rows, slots = self.features.of(batch["text"], slot_mask)
            margins.append(np.bincount(rows, terms[slots], len(batch)))
        return logistic(np.concatenate(margins))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_column).isNotNull())
        .groupBy("doc_id")
        .agg(avg((col(label_column).cast("double") > 0).cast("double")).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.selectExpr("doc_id", "make_valid_utf8(text) AS text")
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return checkpoint_to_scratch(examples, "examples")


def _train_epoch(
    examples: DataFrame,
    initial_state: _FtrlState,
    features: FeatureHasher,
    optimiser: FtrlOptimiser,
    num_shards: int,
    seed: int,
    last: bool,
) -> _FtrlState:
    """Run one epoch and return the new state. Shards train in parallel, then a shuffle averages their states."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(initial_state)

    def train_shard(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, (slots, accumulators) = (
            np.zeros((features.slots, 2), np.float32),
            broadcast_state.value,
        )
        state[slots] = accumulators
        optimiser.learn(state, features, shard, last)
        slots = optimiser.promising(state)
        yield pa.record_batch(
            {"slot": slots, "z": state[slots, 0], "n": state[slots, 1]}
        )

    shuffle_key = xxhash64("doc_id", lit(seed))
    sharded = examples.repartitionById(
        num_shards, pmod(shuffle_key, lit(num_shards)).cast("int")
    ).sortWithinPartitions(shuffle_key)
    means = named(z=f"float(sum(z) / {num_shards})", n=f"float(sum(n) / {num_shards})")
    with shuffles_freed(examples.sparkSession):
        averaged = (
            sharded.mapInArrow(train_shard, "slot long, z float, n float")
            .groupBy("slot")
            .agg(*means)
            .toArrow()
        )
    return averaged["slot"].to_numpy(), np.column_stack([averaged["z"], averaged["n"]])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = 30_000,
    shard_rows: int = 5_000,
    epochs: int = 4,
    features: FeatureHasher = FeatureHasher(),
    optimiser: FtrlOptimiser = FtrlOptimiser(),
) -> ToxicityModel:
    """Train a model on the full text of at most ``max_rows`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and the binary ``label_column``. Rows with a null in either are ignored. Duplicate ids
    use the mean label and the lexicographically greatest text. With no training examples, every score is 0.5.
    """
    examples = _sample_training_examples(docs, labels, label_column, max_rows)
    num_shards = math.ceil(examples.count() / shard_rows)
    state = np.zeros(0, np.int64), np.zeros((0, 2), np.float32)
    for epoch in range(epochs if num_shards else 0):
        state = _train_epoch(
            examples,
            state,
            features,
            optimiser,
            num_shards,
            seed=epoch,
            last=epoch == epochs - 1,
        )
    slots = state[0]
    weights = optimiser.weights(state[1])
    return ToxicityModel(features, slots[weights != 0], weights[weights != 0])


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return arrow_udf(score_batch, "double")(make_valid_utf8("text"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic. No other column affects the score.

    The row count is preserved. Null and empty texts are scored on the bias term alone.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. A model with no weights keeps every row."""
    return docs.filter(_score(docs, model) < threshold) if len(model.slots) else docs
