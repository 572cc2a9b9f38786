import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from coldshelf.llm.toxicity import (
    FeatureHasher,
    FtrlOptimiser,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import assert_extra_columns_preserved, documents, generate_words

SMALL_FEATURES = FeatureHasher(bits=18)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_learns_unigram_and_skip_gram_features_across_shards(spark):
    # The insults are synthetic test data. The second differs from a non-toxic phrase only in word order.
    rng = random.Random(14)
    phrases = [
        ("Blockhead!", 1),
        ("you {} donkey", 1),
        ("donkey {} you", 0),
        ("", 0),
        ("", 0),
    ]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *generate_words(rng, 9),
                    phrase.format(*generate_words(rng, 1)),
                    *generate_words(rng, rng.randrange(30)),
                ]
            ),
            toxic,
        )
        for doc_id, (phrase, toxic) in enumerate(rng.choices(phrases, k=3600))
    ]
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, "blockhead"),
        (-3, "calm " * 300_000 + "BLOCKHEAD"),
        rows[0][:2],
    ]
    docs_df = documents(spark, [row[:2] for row in rows] + edge_cases)
    train_labels = [(doc_id, toxic) for doc_id, _, toxic in rows[:3000]] + [
        (0, rows[0][2]),
        (-1, 0),
        (-2, None),
        (None, 1),
        (10**6, 1),
    ]
    model = train_toxicity(
        docs_df, labels(spark, train_labels), shard_rows=1100, features=SMALL_FEATURES
    )
    assert 0 < len(model.slots) < 300

    actual = score_toxicity(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(rows) + len(edge_cases)
    assert (
        sum((scores[doc_id] >= 0.5) == toxic for doc_id, _, toxic in rows[3000:])
        >= 0.98 * 600
    )
    assert scores[-1] == scores[-2] < 0.5 < min(scores[None], scores[-3])
    assert_extra_columns_preserved(actual, "score")
    assert drop_toxic(docs_df, model).count() == sum(row.score < 0.5 for row in actual)


def test_model_trained_without_labels_drops_no_documents(spark):
    docs_df = documents(spark, [(1, "anything")])
    model = train_toxicity(docs_df, labels(spark, []), features=SMALL_FEATURES)
    assert score_toxicity(docs_df, model).first().score == 0.5
    assert drop_toxic(docs_df, model).count() == 1
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_weights_match_reference_ftrl_proximal(spark):
    rng, (alpha, beta, l1, l2) = random.Random(14), (0.5, 1.0, 0.6, 0.1)
    labels_by_id = {doc_id: int(doc_id % 3 == 0) for doc_id in range(40)}
    texts = {
        doc_id: " ".join(generate_words(rng, 8, 30) + ["grr"] * label)
        for doc_id, label in labels_by_id.items()
    }
    docs_df = documents(spark, texts.items())
    z = Counter()
    n = Counter()

    def compute_weight(slot, z):
        return -math.copysign(max(abs(z[slot]) - l1, 0), z[slot]) / (
            (beta + math.sqrt(n[slot])) / alpha + l2
        )

    z_sum = Counter()
    for row in docs_df.orderBy(xxhash64("doc_id", lit(0))).collect():
        slots = SMALL_FEATURES.of(pa.array([row.text]))[1]
        active_features = {
            slot: (x, compute_weight(slot, z))
            for slot, x in zip(slots.tolist(), SMALL_FEATURES.values(slots))
        }
        error = (
            1 / (1 + math.exp(-sum(x * w for x, w in active_features.values())))
            - labels_by_id[row.doc_id]
        )
        for slot, (x, w) in active_features.items():
            z[slot] += (
                error * x
                - w
                * (math.sqrt(n[slot] + (error * x) ** 2) - math.sqrt(n[slot]))
                / alpha
            )
            n[slot] += (error * x) ** 2
        z_sum.update(z)
    z_mean = {slot: total / len(texts) for slot, total in z_sum.items()}

    labels_df = spark.createDataFrame(
        list(labels_by_id.items()), "doc_id long, toxic int"
    )
    model = train_toxicity(
        docs_df,
        labels_df,
        epochs=1,
        features=SMALL_FEATURES,
        optimiser=FtrlOptimiser(alpha, beta, l1, l2, step_rows=1),
    )
    expected = {
        slot: compute_weight(slot, z_mean)
        for slot in z_mean
        if compute_weight(slot, z_mean)
    }
    assert expected and dict(
        zip(model.slots.tolist(), model.weights.tolist())
    ) == pytest.approx(expected, abs=1e-4)
