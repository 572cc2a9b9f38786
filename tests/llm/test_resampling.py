import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from coldshelf.llm.ngram_table import NgramTable
from coldshelf.llm.resampling import (
    SamplingConfig,
    NgramFeatures,
    importance_ranks,
    resample,
)
from coldshelf.llm.words import Words
from tests.llm.corpus import assert_extra_columns_preserved, documents, generate_words


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def extract_ngrams(text, max_n):
    words = split_words(text)
    return [
        b" ".join(words[i : i + n])
        for n in range(1, max_n + 1)
        for i in range(len(words) - n + 1)
    ]


def ranked(rows, target_texts, features=NgramFeatures(), draw=SamplingConfig()):
    """Return the expected (doc_id, n_features, weight, score, rank) for each (doc_id, text) row."""

    def hash_ngrams(text):
        return [
            zlib.crc32(ngram) % features.buckets
            for ngram in extract_ngrams(text, features.longest)
        ]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    n_raw = raw_counts.total() + features.buckets
    n_target = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            )
        )
        for b in raw_counts
    }
    scored = {}
    for doc_id, text in rows:
        id_hash = int(
            hashlib.sha256(
                f"{draw.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(map(log_ratios.get, hash_ngrams(text)))
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored[doc_id, text] = len(hash_ngrams(text)), weight, weight + gumbel_noise
    eligible = [row for row in scored if len(split_words(row[1])) >= draw.min_words]
    eligible.sort(key=lambda row: (-scored[row][2], row[0]))
    ranks = {
        row: rank
        for rank, row in enumerate(
            eligible[: int(draw.percent * len(eligible) // 100)], 1
        )
    }
    return [(row[0], *scored[row], ranks.get(row)) for row in rows]


def create_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)


def to_result_multiset(rows):
    return Counter(
        (row.doc_id, row.n_features, row.weight, row.score, row["rank"]) for row in rows
    )


def test_keys_match_xxhash64_for_all_word_lengths():
    rng = random.Random(3)
    texts = [
        " ".join("".join(rng.choices("az09é", k=length)) for length in range(1, 70))
        for _ in range(20)
    ]
    words = Words.ascii_folded(pa.array([*texts, None, "abcdefgh"]))
    table = NgramTable(words, 7)
    assert table.keys[table.slots].tolist() == list(
        map(xxhash.xxh64_intdigest, words.spelled(slice(None)))
    )
    assert len(Words.ascii_folded(pa.array([""])).xxhash64()) == 0


@pytest.mark.parametrize(
    "key_of", [xxhash.xxh64_intdigest, len, lambda ngram: 2**64 - 1]
)
def test_ngram_table_resolves_hash_collisions(key_of):
    texts = [
        "a b A b abcdefgh1 abcdefgh2 abcdefgh",
        None,
        "",
        f"{'x' * 40}y {'x' * 40}z é É b",
        "solo",
    ]
    ngrams = Words.ascii_folded(pa.array(texts)).ngrams(3)
    ngram_bytes = list(ngrams.spelled(slice(None)))
    table = NgramTable(ngrams, 7, np.fromiter(map(key_of, ngram_bytes), np.uint64))
    counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, 3))
    assert Counter(ngram_bytes) == counts and len(set(table.slots)) == len(counts)
    assert table.counts[table.slots].tolist() == [
        counts[ngram] for ngram in ngram_bytes
    ]
    assert table.buckets[table.slots].tolist() == [
        zlib.crc32(ngram) % 7 for ngram in ngram_bytes
    ]


@pytest.mark.parametrize(
    "features, draw",
    [
        (NgramFeatures(), SamplingConfig()),
        (NgramFeatures(3, 97), SamplingConfig(37.5, 5, 7)),
    ],
)
def test_importance_ranks_match_reference_implementation(spark, features, draw):
    rng = random.Random(2)
    rows = [
        (
            n,
            ", ".join(generate_words(rng, rng.randint(1, 50), 300)).replace(
                "w1", "W1É_"
            ),
        )
        for n in range(200)
    ]
    rows += [
        (300, None),
        (301, ""),
        (None, "w2 " * 30),
        (302, "w3 w4. " * 200_000),
        rows[5],
        (6, "w2 w3 " * 20),
    ]
    target_texts = [" ".join(generate_words(rng, 3000, 20)), None, ""]
    actual = importance_ranks(
        documents(spark, rows), create_text_df(spark, target_texts), features, draw
    ).collect()
    assert to_result_multiset(actual) == Counter(
        ranked(rows, target_texts, features, draw)
    )
    assert_extra_columns_preserved(actual, "score")


def test_resample_breaks_ties_by_lowest_id_and_preserves_columns(spark):
    rows = [(n, "same words") for n in range(600)]
    config = SamplingConfig(percent=50, min_words=1)
    expected = [row for row in ranked(rows, [], draw=config) if row[4]]
    assert len({row[3] for row in expected}) < len(expected) == 300
    actual = resample(
        documents(spark, rows), create_text_df(spark, []), draw=config
    ).collect()
    assert sorted((row.doc_id, row["rank"]) for row in actual) == [
        (row[0], row[4]) for row in expected
    ]
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        importance_ranks(documents(spark, []), create_text_df(spark, ["a"])).collect()
        == []
    )
