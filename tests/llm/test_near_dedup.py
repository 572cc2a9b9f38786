import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from coldshelf.llm import near_dedup
from coldshelf.llm.components import connected_components
from coldshelf.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from coldshelf.llm.probminhash import ShingleBags, SimilarityScorer
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    generate_words,
)


def shingles(words, width=5):
    return Counter(zip(*(words[n:] for n in range(width))))


def probability_jaccard(x, y):
    a, b = np.array([(x[key], y[key]) for key in x | y], float).T
    return sum(1 / np.maximum(a / x[key], b / y[key]).sum() for key in x & y)


def components(nodes, edges):
    root_by_node = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(root_by_node[node] for node in edge)
        root_by_node = {
            node: min_root if root == max_root else root
            for node, root in root_by_node.items()
        }
    return root_by_node


def test_signatures_estimate_exact_weighted_similarity():
    rng = random.Random(4)
    texts = [generate_words(rng, length, 12) for length in (1, 3, 10, 40, 40, 3000)] + [
        ["w1"] * 90 + ["w2"] * 10
    ]
    bags = ShingleBags.of(pa.array(map(" ".join, texts)), width=1)
    signatures = bags.signatures(4096)
    scorer = SimilarityScorer(bags)
    for a, b in combinations(range(len(texts)), 2):
        exact_similarity = probability_jaccard(
            shingles(texts[a], 1), shingles(texts[b], 1)
        )
        assert scorer.similarity(a, b) == pytest.approx(exact_similarity)
        assert scorer.upper_bounds(a, np.array([b]))[0] >= exact_similarity - 1e-12
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            exact_similarity, abs=0.03
        )
    assert (
        ShingleBags.of(pa.array([" ".join(texts[3])]), 1).signatures(4096)
        == signatures[3]
    ).all()


@pytest.mark.parametrize("block_bytes", [2 << 20, 9000])
def test_duplicate_classes_match_brute_force_regardless_of_block_size(
    spark, block_bytes
):
    rng = random.Random(5)
    base = generate_words(rng, 150)
    chain = [generate_words(rng, 100)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = (
        [replace_random_words(rng, base, 1 + n % 4) for n in range(50)]
        + chain
        + [generate_words(rng, 60) for _ in range(10)]
        + chain[:3]
    )
    texts = dict(zip(rng.sample(range(-50, 500), len(texts)), texts))
    bags = {doc_id: shingles(words) for doc_id, words in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(bags, 2)
        if probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9
    ]

    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    actual = (
        near_duplicate_classes(docs, NearDedupConfig(block_bytes=block_bytes))
        .select("doc_id", "class_id")
        .collect()
    )
    assert dict(actual) == components(texts, edges)


def test_limits_cross_block_replication_of_templated_pages(spark, monkeypatch):
    rng = random.Random(9)
    original_links = near_dedup._links
    replica_counts = []
    template = generate_words(rng, 300)
    pages = [template + generate_words(rng, 60) for _ in range(600)]
    pages.append(replace_random_words(rng, pages[0], 1))

    def spy_on_links(replicas_df, *args):
        replica_counts.append(replicas_df.distinct().count())
        return original_links(replicas_df, *args)

    monkeypatch.setattr(near_dedup, "_links", spy_on_links)
    docs = documents(spark, enumerate(map(" ".join, pages)))
    duplicates_df = near_duplicate_classes(
        docs, NearDedupConfig(block_bytes=60_000)
    ).filter("doc_id <> class_id")
    assert duplicates_df.select("doc_id", "class_id").collect() == [(600, 0)]
    # The pages span about 30 blocks, so without the filter each page would be replicated about 30 times.
    assert sum(replica_counts) <= 4 * len(pages)


def test_handles_edge_case_rows(spark):
    long_doc = generate_words(random.Random(6), 400_000, 10**6)
    rows = [
        (1, None),
        (2, ""),
        (3, "***"),
        (4, "###"),
        (5, "Très bien"),
        (6, "TRÈS,  bien!"),
        (6, "TRÈS,  bien!"),
    ]
    rows += [
        (7, "très"),
        (None, "très"),
        (8, " ".join(long_doc)),
        (9, " ".join(long_doc[1000:])),
        (10, " ".join(long_doc[:9000])),
    ]
    actual = near_duplicate_classes(documents(spark, rows)).collect()
    expected = {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
        7: 7,
        None: None,
        8: 8,
        9: 8,
        10: 10,
    }
    assert Counter((row.doc_id, row.class_id) for row in actual) == Counter(
        (doc_id, expected[doc_id]) for doc_id, _ in rows
    )
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_match_reference_on_random_graph(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    actual = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        item for item in components(range(150), edges).items() if item[0] != item[1]
    ]
