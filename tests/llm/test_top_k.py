import numpy as np
import pytest
from pyspark.errors import PySparkException

from coldshelf.llm.top_k import (
    PivotIndex,
    _TopKCandidates,
    _iter_annuli_best_first,
    quantize,
)
from tests.llm.corpus import with_conflicting_columns


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        neg_scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        )


@pytest.mark.parametrize("scale", [1, 3_000_001])
def test_clusters_duplicates_and_varying_norms_match_brute_force(spark, scale):
    rng = np.random.default_rng(10)
    points = rng.integers(-300, 300, (12, 4))[
        rng.integers(12, size=900)
    ] + rng.integers(-9, 9, (900, 4))
    points[::3] = points[0]
    vectors = dict(enumerate((points * scale).tolist())) | {
        -7: [0, 0, 0, 0],
        -14: [5],
        -21: [],
        7001: [2**32],
    }
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, [1, 2]),
        (7000, None),
        (7007, [1, None]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )
    actual_df = PivotIndex.build(df, shard_values=400).search(
        df.filter("vec_id % 7 = 0"), k=5, block_rows=50
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        brute_force_top_k(vectors, [n for n in vectors if n % 7 == 0], 5)
    )


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, [float("nan"), 0.0]),
        (3, [float("inf"), 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>").withColumn(
        "vector", quantize("e", 256)
    )
    actual = PivotIndex.build(df).search(df, k=5).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 1, 127 * 256), (1, 1, 0, 127 * 256)]
    assert PivotIndex.build(df.limit(0)).search(df, k=5).collect() == []


def test_ranks_vectors_of_any_magnitude_and_raises_only_if_returned_score_overflows(
    spark,
):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2e7, 0.0]),
        (2, [0.5, 0.0]),
        (3, [0.75, 3e38]),
        (4, [-3e38, 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>").withColumn(
        "vector", quantize("e", 256)
    )
    actual_df = PivotIndex.build(df).search(df.filter("vec_id = 0"), k=4)
    assert actual_df.filter("rank < 4").collect() == [
        (0, 1, 1, 2 * 10**7 * 2**16),
        (0, 2, 3, 3 * 2**14),
        (0, 3, 2, 2**15),
    ]
    with pytest.raises(PySparkException, match="vectors 0 and 4 does not fit"):
        actual_df.collect()


def test_shard_replication_is_bounded_by_its_probe_count(spark, monkeypatch):
    rng = np.random.default_rng(11)
    points = 10_000 * np.eye(6, dtype=int)[np.arange(3000) % 6] + rng.integers(
        -9, 9, (3000, 6)
    )
    df = spark.createDataFrame(
        enumerate(points.tolist()), "vec_id long, vector array<long>"
    ).coalesce(2)
    index = PivotIndex.build(df)
    original_copies = PivotIndex._copies
    replication_dfs = []
    monkeypatch.setattr(
        PivotIndex,
        "_copies",
        lambda *args: replication_dfs.append(original_copies(*args))
        or replication_dfs[-1],
    )
    actual = index.search(df.filter("vec_id % 5 = 0"), k=3, block_rows=60).collect()
    assert sorted(actual) == list(
        brute_force_top_k(dict(enumerate(points.tolist())), range(0, 3000, 5), 3)
    )
    assert (
        sum(row.blocks for row in replication_dfs[0].collect())
        <= 600 // 60 + index.shards.count()
    )


def test_expansion_stops_at_first_annulus_below_score_threshold():
    candidates = _TopKCandidates(np.array([1]), floors=np.array([50]), k=1)
    assert [
        annulus
        for annulus, _ in _iter_annuli_best_first(
            np.array([[10.0, 90.0, 50.0, 49.0]]), candidates
        )
    ] == [1, 2]
