"""Exact top-k inner product search over a pivot-distance index, based on iDistance (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Sorted by key, vectors form *annuli* around
the pivots, and consecutive annuli are stored together in a *shard* of bounded size. By the triangle inequality, a query
at distance d from the pivot is at least ``gap = max(near - d, d - far, 0)`` from every vector in an annulus, so

    query . vector  <=  (|query|^2 + max |vector|^2 - gap^2) / 2.

Each query first probes its nearest (*home*) shard. The k-th best score there is a lower bound (``floor``), and shards
whose upper bound is below it are pruned. The few shards with the highest upper bounds are probed next to tighten the
lower bound, followed by any that remain. Within a shard, annuli are scanned in descending order of upper bound,
stopping at the first that falls below the query's lower bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, floor, transform, when, xxhash64
from pyspark.sql.types import IntegralType

from coldshelf.functions.sql_text import named
from coldshelf.joins import broadcast_if_small
from coldshelf.llm.frames import packed, checkpoint_to_scratch, unpack_column
from coldshelf.llm.words import ranges, find_run_starts
from coldshelf.operators.ordering import with_running_total

MAX_PIVOTS = 1024

_ANNULI_PER_SHARD = 16
_KMEANS_ITERATIONS = 5
_INITIAL_PROBE_SHARDS = 3
_NO_SCORE = np.iinfo(np.int64).min

# Scores that overflow a long are clamped to +/- this value, and raise an error if they end up in the result.
_OVERFLOW = np.iinfo(np.int64).max

# Upper bounds are padded by this fraction of the squared norms to allow for floating-point error.
_TOLERANCE = 1e-6

_SHARD_SCHEMA = "pivot int, shard long, near double, far double, max_square double, ids binary, vectors binary, radii binary"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, as a double to avoid overflow. Non-finite values become null."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double")).when(
            F.abs(x) < math.inf, scaled
        )

    return transform(embedding, quantize_component)


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    """Drop rows with a null id, vector or component, and add the squared norm as ``square``."""
    sq_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    checked = f"IF({sq_norm} < 1E300, {sq_norm}, raise_error(concat('the norm of vector ', vec_id, ' exceeds 1e150')))"
    valid = vectors.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    typed = valid.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(vector AS array<{element_type}>) AS vector"
    )
    return typed.selectExpr("*", f"{checked} AS square")


def _to_matrix(lists: pa.ListArray, dim: int) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to ``dim`` columns."""
    lengths = np.minimum(np.diff(lists.offsets), dim)
    values = lists.values.to_numpy()
    matrix = np.zeros((len(lists), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values[
        ranges(lists.offsets.to_numpy()[:-1], lengths)
    ]
    return matrix


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=np.float64).sum(axis=1)


def _pairwise_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(matrix)[:, None]
            + _squared_norms(pivots)
            - 2 * (matrix @ pivots.T),
            0,
        )
    )


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations on a shuffled sample. Pivot quality affects speed, not accuracy."""
    pivots = np.unique(sample[:n_pivots], axis=0).astype(np.float64)
    for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
        nearest = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots if len(sample) else np.zeros((1, sample.shape[1]))


def _assign_pivots(vectors: DataFrame, pivots: Broadcast) -> DataFrame:
    """Add the distances to all pivots (``radii``), the nearest ``pivot``, and the distance to it (``radius``)."""

    def compute_radii(lists: pa.Array) -> pa.Array:
        distances = _pairwise_distances(
            _to_matrix(lists, pivots.value.shape[1]), pivots.value
        )
        return pa.ListArray.from_arrays(
            np.arange(len(distances) + 1) * distances.shape[1], distances.ravel()
        )

    with_radii = vectors.withColumn(
        "radii", arrow_udf(compute_radii, "array<double>")("vector")
    )
    return with_radii.selectExpr(
        "*",
        "array_min(radii) AS radius",
        "int(array_position(radii, radius)) - 1 AS pivot",
    )


def _pack_shard(rows: pa.Table, dim: int) -> pa.Table:
    rows = rows.sort_by("radius")
    radii = rows["radius"].to_numpy()
    vectors = _to_matrix(rows["vector"].combine_chunks(), dim).ravel()
    stats = {
        "near": radii[:1],
        "far": radii[-1:],
        "max_square": [rows["square"].to_numpy().max()],
    }
    arrays = {"ids": rows["vec_id"].to_numpy(), "vectors": vectors, "radii": radii}
    payload = {
        name: packed(values, [0, len(values)]) for name, values in arrays.items()
    }
    return pa.table(
        {"pivot": rows["pivot"][:1], "shard": rows["shard"][:1], **stats, **payload}
    )


class _TopKCandidates:
    """The running top-k candidates for each query in a block, sorted by descending score."""

    def __init__(self, query_ids: np.ndarray, floors: np.ndarray, k: int):
        self._query_ids = query_ids
        self.floors = floors.copy()
        self._scores = np.full((len(floors), k), _NO_SCORE)
        self._ids = np.zeros((len(floors), k), np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate ``ids`` and their ``scores`` into the top k for the query indices in ``queries``."""
        k = self._ids.shape[1]
        scores[self._query_ids[queries, None] == ids] = _NO_SCORE
        floors = self.floors[queries]
        if len(ids) > k and (floors == _NO_SCORE).any():
            floors = np.maximum(floors, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(scores >= floors[:, None])
        all_scores = np.append(self._scores[queries], scores[rows, columns])
        all_ids = np.append(self._ids[queries], ids[columns])
        query_idx = np.append(np.repeat(np.arange(len(queries)), k), rows)
        order = np.lexsort((all_ids, ~all_scores, query_idx))
        top_idx = order[find_run_starts(query_idx[order])[:, None] + np.arange(k)]
        self._scores[queries], self._ids[queries] = (
            all_scores[top_idx],
            all_ids[top_idx],
        )
        self.floors[queries] = np.maximum(floors, self._scores[queries, -1])

    def table(self) -> pa.Table:
        rows, columns = np.nonzero(self._scores != _NO_SCORE)
        return pa.table(
            [
                self._query_ids[rows],
                self._ids[rows, columns],
                self._scores[rows, columns],
            ],
            _RESULT_SCHEMA,
        )


def _iter_annuli_best_first(
    upper_bounds: np.ndarray, top_k: _TopKCandidates
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (annulus, query indices) by descending upper bound per query, pruning annuli below its lower bound."""
    for annuli in np.argsort(-upper_bounds, axis=1).T:
        is_active = (
            np.maximum(upper_bounds[np.arange(len(annuli)), annuli], -_OVERFLOW)
            >= top_k.floors
        )
        for annulus in np.unique(annuli[is_active]):
            yield annulus, np.flatnonzero(is_active & (annuli == annulus))


def _scores(queries: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """Compute inner products using the fastest numeric type that is exact for partial sums below ``bound``."""
    if bound < 2**62:
        dtype = np.float64 if bound < 2**53 else np.int64
        return (
            queries.astype(dtype, copy=False) @ vectors.astype(dtype, copy=False).T
        ).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(queries) @ to_python_int(vectors).T, -_OVERFLOW, _OVERFLOW
    ).astype(np.int64)


def _search_shard(probes: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    ids = unpack_column(shard["ids"], np.int64)
    radii = unpack_column(shard["radii"], np.float64)
    vectors = unpack_column(
        shard["vectors"], probes["vector"].type.value_type.to_pandas_dtype()
    ).reshape(len(ids), -1)
    queries = _to_matrix(probes["vector"].combine_chunks(), vectors.shape[1])
    annulus_size = math.ceil(len(ids) / _ANNULI_PER_SHARD)
    starts = np.arange(0, len(ids), annulus_size)
    radius = probes["radius"].to_numpy()[:, None]
    near = radii[starts] * (1 - _TOLERANCE)
    far = np.maximum.reduceat(radii, starts) * (1 + _TOLERANCE)
    gaps = np.maximum(np.maximum(near - radius, radius - far), 0)
    sq_norm_sums = _squared_norms(queries)[:, None] + np.maximum.reduceat(
        _squared_norms(vectors), starts
    )

    top_k = _TopKCandidates(
        probes["query_id"].to_numpy(),
        probes["floor"].fill_null(_NO_SCORE).to_numpy(),
        k,
    )
    for annulus, query_idx in _iter_annuli_best_first(
        (sq_norm_sums * (1 + _TOLERANCE) - gaps**2) / 2, top_k
    ):
        members = slice(starts[annulus], starts[annulus] + annulus_size)
        scores = _scores(
            queries[query_idx], vectors[members], sq_norm_sums[query_idx, annulus].max()
        )
        top_k.offer(query_idx, ids[members], scores)
    return top_k.table()


@dataclass(frozen=True)
class PivotIndex:
    """An index over rows with a ``vec_id`` and an integer-valued ``vector``. Use ``quantize`` for float embeddings.

    Rows with a null id, vector or component are excluded, both as candidates and as queries. All other rows are
    included regardless of magnitude, but a norm above 1e150 raises an error. Shorter vectors are zero-padded. Other
    columns are ignored.
    """

    pivots: Broadcast
    shards: DataFrame
    component: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_values: int = 1 << 22,
        sample_values: int = 1 << 20,
    ) -> PivotIndex:
        """Index every row. Only pivot fitting uses a sample, of at most ``sample_values`` components."""
        element_type = (
            "long"
            if isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
            else "double"
        )
        vectors = _filter_valid_vectors(vectors, element_type)
        n_rows, dim = vectors.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        sample = vectors.orderBy(xxhash64("vec_id")).limit(
            math.ceil(sample_values / max(dim, 64))
        )
        sample = _to_matrix(
            sample.select("vector").toArrow()["vector"].combine_chunks(), dim
        )
        pivots = _fit_pivots(sample, min(math.ceil(math.sqrt(n_rows) / 8), MAX_PIVOTS))
        pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

        assigned = _assign_pivots(vectors.distinct(), pivots).drop("radii")
        numbered = with_running_total(assigned, "pivot", ["radius", "vec_id"], "1")
        shard_expr = f"before DIV {math.ceil(shard_values / dim)} AS shard"
        shards = numbered.selectExpr("*", shard_expr).groupBy("pivot", "shard")
        shards = shards.applyInArrow(lambda rows: _pack_shard(rows, dim), _SHARD_SCHEMA)
        return cls(pivots, checkpoint_to_scratch(shards, "shards"), element_type)

    def _copies(self, probes: DataFrame, block_rows: int) -> DataFrame:
        """Return each shard's replication factor: the number of query ``blocks`` that probe it."""
        return probes.groupBy("pivot", "shard").agg(
            *named(blocks=f"ceil(count(*) / {block_rows})")
        )

    def _probe(
        self, probes: DataFrame, queries: DataFrame, k: int, block_rows: int
    ) -> DataFrame:
        """Cogroup each shard with each block of its probes and search it. Unprobed shards are not shuffled."""
        shard_key = ["pivot", "shard"]
        probes = checkpoint_to_scratch(
            probes.select("query_id", *shard_key, "radius", "floor"), "probes"
        )
        block_counts = self._copies(probes, block_rows)
        probes = probes.join(queries.select("query_id", "vector"), "query_id").join(
            block_counts, shard_key
        )
        probes = probes.selectExpr("*", "pmod(xxhash64(query_id), blocks) AS block")
        replica_key = (
            "pivot AS own_pivot",
            "shard AS own_shard",
            "explode(sequence(0L, blocks - 1)) AS own_block",
        )
        shards = self.shards.join(block_counts, shard_key).selectExpr(
            *replica_key, "ids", "vectors", "radii"
        )
        cogrouped = probes.groupBy(*shard_key, "block").cogroup(
            shards.groupBy("own_pivot", "own_shard", "own_block")
        )
        return cogrouped.applyInArrow(
            lambda a, b: _search_shard(a, b, k),
            "query_id long, vec_id long, score long",
        )

    def search(self, queries: DataFrame, k: int, block_rows: int = 2048) -> DataFrame:
        """Return up to ``k`` matches with the highest inner product per query, as (query_id, rank, vec_id, score).

        Ties are broken by the smaller id, and rows with the query's own id are excluded. Duplicate rows count once; if
        several queries share an id, the lexicographically smallest vector is used. A task holds about ``block_rows``
        queries at a time. Raises an error if a score in the result overflows a long.
        """
        queries = (
            _filter_valid_vectors(queries, self.component)
            .groupBy("vec_id")
            .agg(*named(least="min((vector, square))"))
        )
        queries = checkpoint_to_scratch(
            _assign_pivots(
                queries.selectExpr("vec_id AS query_id", "least.*"), self.pivots
            ),
            "queries",
        )
        shard_stats = broadcast_if_small(
            self.shards.select("pivot", "shard", "near", "far", "max_square")
        )
        gap = f"greatest(near * {1 - _TOLERANCE}D - radius, radius - far * {1 + _TOLERANCE}D, 0)"
        upper_bound = f"greatest(((square + max_square) * {1 + _TOLERANCE}D - pow({gap}, 2)) / 2, -{_OVERFLOW}D)"

        # Break ties by hash to spread queries across equally near shards, e.g. when there are many duplicate vectors.
        home_aggs = named(
            home_pivot="min(pivot)",
            home=f"min_by(shard, ({gap}, xxhash64(query_id, shard)))",
        )
        routed = queries.join(
            queries.join(shard_stats, "pivot").groupBy("query_id").agg(*home_aggs),
            "query_id",
        )

        def select_probes(results: DataFrame, rank_filter: str) -> DataFrame:
            """Select each query's unpruned, non-home shards whose rank by upper bound satisfies ``rank_filter``.

            Raising the lower bound prunes only the lowest-ranked shards, so the other ranks are stable across rounds.
            """
            floors = (
                _rank_results(results)
                .where(f"rank = {k}")
                .selectExpr("query_id", "score AS floor")
            )
            shard_rank = f"row_number() OVER (PARTITION BY query_id ORDER BY {upper_bound} DESC, pivot, shard) AS turn"
            return (
                routed.join(floors, "query_id", "left")
                .selectExpr(
                    "query_id",
                    "square",
                    "home_pivot",
                    "home",
                    "floor",
                    "posexplode(radii) AS (pivot, radius)",
                )
                .join(shard_stats, "pivot")
                .where(
                    f"(pivot != home_pivot OR shard != home) AND (floor IS NULL OR {upper_bound} >= floor)"
                )
                .selectExpr("*", shard_rank)
                .where(f"turn {rank_filter}")
            )

        probe = partial(self._probe, queries=queries, k=k, block_rows=block_rows)
        results = checkpoint_to_scratch(
            probe(routed.selectExpr("*", "home AS shard", "bigint(NULL) AS floor")),
            "home",
        )
        results = results.union(
            checkpoint_to_scratch(
                probe(select_probes(results, f"<= {_INITIAL_PROBE_SHARDS}")),
                "promising",
            )
        )
        results = results.union(
            probe(select_probes(results, f"> {_INITIAL_PROBE_SHARDS}"))
        )
        overflow = "raise_error(concat('the score of vectors ', query_id, ' and ', vec_id, ' does not fit a long'))"
        score_expr = f"IF(abs(score) < {_OVERFLOW}, score, {overflow}) AS score"
        return (
            _rank_results(results)
            .where(f"rank <= {k}")
            .selectExpr("query_id", "rank", "vec_id", score_expr)
        )


def _rank_results(results: DataFrame) -> DataFrame:
    return results.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank",
    )
