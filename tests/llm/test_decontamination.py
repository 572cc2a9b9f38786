import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, udf

from coldshelf.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_words,
    uses_python_udf,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(doc_id, text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = split_words(item)
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_words", [10**6, 0])
def test_hits_match_brute_force(spark, broadcast_words):
    rng = random.Random(3)
    a = generate_words(rng, 40)
    b = generate_words(rng, 13)
    items = [
        (1, " ".join(a)),
        (1, " ".join(a)),
        (10, " ".join(a[5:25])),
        (9, "-".join(b).upper()),
        (2, "Éa ÉB"),
    ]
    items += [
        (3, "solo"),
        (4, "ha " * 20),
        (5, None),
        (6, "?!"),
        (None, "no id here"),
        (7, "p q r s 😀"),
    ]
    texts = [
        " ".join(generate_words(rng, n * 9) + a[n : 2 * n] + generate_words(rng, n))
        for n in range(10, 22)
    ]
    texts += [" ".join(b + generate_words(rng, n)) for n in (247, 248, 30_000)] + [
        " ".join(reversed(b))
    ]
    texts += [
        "ÉA, Éb",
        "éa éb",
        "SOLO",
        "ha " * 12,
        "ha " * 300,
        "No id here.",
        "p q r s 😀",
        "q r s",
        None,
        "",
        "...",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (4, texts[5]), (None, texts[6])]

    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), broadcast_words=broadcast_words
    )
    actual = result_df.collect()
    actual_counts = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in actual
    )
    assert actual_counts == Counter(
        brute_force_contamination(*row, items) for row in rows
    )
    assert_extra_columns_preserved(actual, "n_words")
    assert not uses_python_udf(result_df)


def test_scan_count_is_independent_of_benchmark_size(spark):
    rng = random.Random(8)
    items = [(item_id, " ".join(generate_words(rng, 20))) for item_id in range(20_000)]
    text = f"{items[7][1]} and {items[7000][1]}"
    scan_counter = spark.sparkContext.accumulator(0)

    @udf("string", useArrow=False)
    def read_text_and_count_scan(_):
        scan_counter.add(1)
        return text

    docs = spark.range(0, 1, 1, 1).select(
        col("id").alias("doc_id"), read_text_and_count_scan("id").alias("text")
    )
    scan_counts = []
    for benchmark_items in (items[:20], items):
        scan_counter.value = 0
        [row] = (
            find_contamination(docs, benchmark(spark, benchmark_items))
            .drop("text")
            .collect()
        )
        assert (*row[:3], tuple(row[3]), row[4]) == brute_force_contamination(
            0, text, benchmark_items
        )
        scan_counts.append(scan_counter.value)
    # Finding the hits takes two scans; joining them back to the documents may take a third.
    assert scan_counts in ([2, 2], [3, 3])


def test_lower_containment_tolerates_one_changed_word(spark):
    item = "a b c d e f g h i j k l m"
    docs = documents(
        spark,
        [
            (1, item),
            (2, item.replace("g", "x")),
            (3, item.replace("d", "x").replace("j", "y")),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, item)]), containment=0.7)
    assert clean_df.columns == docs.columns
    assert [row.doc_id for row in clean_df.collect()] == [3]


def test_handles_empty_benchmark_or_corpus(spark):
    [row] = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
