import random
import re
from collections import Counter

import pytest

from coldshelf import joins
from coldshelf.llm import substring_dedup
from coldshelf.llm.substring_dedup import (
    remove_duplicate_substrings,
    find_repeated_spans,
)
from coldshelf.llm.words import mix64, window_hashes
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    generate_words,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_dedup(rows, k):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_words(text)
        for i in range(len(words) - k + 1):
            first_doc_ids.setdefault(tuple(words[i : i + k]), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = range(len(words) - k + 1) if doc_id is not None else ()
        removed = {
            i + offset
            for i in starts
            if first_doc_ids[tuple(words[i : i + k])] < doc_id
            for offset in range(k)
        }
        yield doc_id, len(words), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, rows, k, passes=1):
    actual = remove_duplicate_substrings(documents(spark, rows), k, passes).collect()
    actual_counts = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in actual
    )
    assert actual_counts == Counter(brute_force_dedup(rows, k))
    return actual


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    base_words = generate_words(rng, 200)
    long_doc_words = generate_words(rng, 150_000, 10**6)
    texts = [
        " ".join(replace_random_words(rng, base_words, n % 6) + generate_words(rng, n))
        for n in range(60)
    ]
    texts += [
        " ".join(long_doc_words),
        "\t\n".join(long_doc_words[70_000:140_000]),
        "la " * 500,
        "la " * 13,
        "la " * 12,
    ]
    texts += [
        None,
        "",
        " \r\n",
        "é\0\u00a0ß " * 20,
        "é\0\u00a0ß " * 20,
        f"{'x' * 99}a " * 14,
        f"{'x' * 99}b " * 14,
    ]
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    rows += [rows[0], (rows[1][0], texts[7]), (None, texts[0]), (2**62, texts[3])]
    actual = assert_matches_brute_force(spark, rows, k=13, passes=2)
    assert_extra_columns_preserved(actual, "n_words")
    assert [row.n_words for row in actual if row.text is None] == [0]


@pytest.mark.parametrize("hash_bits", [64, 11])
def test_overlapping_duplicates_match_brute_force_despite_hash_collisions(
    spark, monkeypatch, hash_bits
):
    rng = random.Random(2)
    monkeypatch.setattr(
        substring_dedup,
        "window_hashes",
        lambda *args: mix64(window_hashes(*args) >> (64 - hash_bits)),
    )
    assert_matches_brute_force(
        spark,
        [(n, " ".join(generate_words(rng, rng.randrange(40), 5))) for n in range(40)],
        k=4,
    )


def test_merges_repeated_windows_into_one_span_and_preserves_remaining_whitespace(
    spark,
):
    docs_df = documents(
        spark,
        [
            (1, "z a b c d e f"),
            (2, "c d e"),
            (3, " one\n\ntwo  a b\nc d e f\tthree \n"),
        ],
    )
    spans = find_repeated_spans(docs_df, k=3, passes=1).drop("text_key").collect()
    assert sorted(map(tuple, spans)) == [(2, 0, 3, 1, 3), (3, 2, 6, 1, 1)]
    texts = dict(
        remove_duplicate_substrings(docs_df, k=3, passes=1)
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {1: "z a b c d e f", 2: "", 3: " one\n\ntwo  three \n"}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, []), passes=1).collect() == []


def test_skewed_passage_matches_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    session = spark.newSession()
    rng = random.Random(15)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    passage = generate_words(rng, 60)
    texts = (
        generate_words(rng, 5) + passage * (doc_id % 3 == 0) + generate_words(rng, 15)
        for doc_id in range(900)
    )
    assert_matches_brute_force(session, list(enumerate(map(" ".join, texts))), k=13)
