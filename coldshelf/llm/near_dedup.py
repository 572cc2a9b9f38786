"""Near-duplicate clustering using ProbMinHash signatures, LSH banding and exact verification.

Two texts share an *edge* if their signatures match in at least one band and their exact probability Jaccard similarity
meets the threshold. A cluster (``class_id``) is a connected component of this graph. Exact duplicates are collapsed
first.

Candidate pairs are never materialized as rows. Texts that share an LSH bucket are partitioned into blocks of bounded
size. Each task compares the texts in a block, skips pairs that are already connected, and returns a spanning forest.
This resolves near-duplicate groups of any size in linear work. Only buckets that still span multiple clusters and
multiple blocks need a second pass. To avoid missing edges, each of their texts is replicated to every block that holds
a text from the same bucket but a different cluster.

Pages generated from one template share buckets without being near duplicates, which would cause all-pairs comparisons.
Lossless pruning avoids this. A text's ``oddness`` is the weight of the shingles unique to its cluster divided by the
weight of its other shingles. The similarity of two texts is at most 1 / (1 + oddness_a + oddness_b), so only texts that
can still meet the threshold under this bound are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coldshelf.functions.sql_text import named
from coldshelf.joins import broadcast_if_small, union_all
from coldshelf.llm.components import connected_components
from coldshelf.llm.frames import (
    ROW_BYTES,
    annotate,
    checkpoint_to_scratch,
    split_text_batches,
)
from coldshelf.llm.probminhash import ShingleBags, SimilarityScorer
from coldshelf.operators.ordering import with_running_total
from coldshelf.session import get_task_count

_ROUNDING_TOLERANCE = 1e-9

# Fraction of each block that is replicated to the previous block, to connect clusters that span multiple blocks.
_OVERLAP = 1 / 16


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares a band with probability ``1 - (1 - s ** band_rows) ** bands``. With the defaults,
    this is 0.9998 at the threshold and above 0.999999 for s >= 0.85. ``block_bytes`` (at most 4 MiB) bounds per-task
    memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_rows: int = 7
    block_bytes: int = 2 << 20

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's cost in bytes, its LSH buckets, and a digest for exact deduplication."""
        for chunk in split_text_batches(batches):
            bags, texts = (
                ShingleBags.of(chunk["text"], self.shingle_words),
                chunk["text"].cast(pa.large_binary()).to_pylist(),
            )
            weighted_bags = np.split(
                np.stack([bags.shingles, bags.weights.view(np.uint64)], axis=1),
                bags.first[1:-1],
            )
            digests = [
                xxhash.xxh3_128_digest(bag.tobytes() or text)
                for bag, text in zip(weighted_bags, texts)
            ]
            band_keys = bags.band_keys(self.bands, self.band_rows)[bags.sizes > 0]
            buckets = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(bags.sizes > 0)) * self.bands, band_keys.ravel()
            )
            columns = (
                chunk["doc_id"],
                digests,
                [len(text) + ROW_BYTES for text in texts],
                buckets,
            )
            yield pa.record_batch(
                list(columns), ["doc_id", "digest", "cost", "buckets"]
            )

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode each text into one row per shingle, with the shingle's ``share`` of the text's total weight."""
        for chunk in split_text_batches(batches):
            bags = ShingleBags.of(chunk["text"], self.shingle_words)
            doc_rows = chunk.drop_columns("text").take(bags.owners)
            shingles = pa.array(bags.shingles.view(np.int64))
            shares = pa.array(bags.shares())
            yield doc_rows.append_column("shingle", shingles).append_column(
                "share", shares
            )

    def may_link(self, oddness: str) -> str:
        """Return a SQL predicate for whether a text could be a near duplicate of one with the given ``oddness``."""
        return f"(1 + oddness + {oddness}) * {self.threshold - 1000 * _ROUNDING_TOLERANCE}D <= 1"

    def connect(self, group: pa.Table) -> pa.Table:
        """Return edges that merge the group's clusters into the same components as all verified pairs would."""
        bags = ShingleBags.of(group["text"].combine_chunks(), self.shingle_words)
        band_keys = bags.band_keys(self.bands, self.band_rows)
        scorer = SimilarityScorer(bags)
        initial_labels = group["class_id"].to_numpy()
        labels = initial_labels.copy()
        min_similarity = self.threshold - _ROUNDING_TOLERANCE
        for i in range(1, len(labels)):
            candidates = np.flatnonzero(
                (band_keys[:i] == band_keys[i]).any(axis=1) & (labels[:i] != labels[i])
            )
            for j in (
                candidates[scorer.upper_bounds(i, candidates) >= min_similarity]
                if len(candidates)
                else ()
            ):
                low, high = sorted((labels[i], labels[j]))
                if low != high and scorer.similarity(i, j) >= min_similarity:
                    labels[labels == high] = low
        return pa.table(
            {
                "node": initial_labels[initial_labels != labels],
                "root": labels[initial_labels != labels],
            }
        )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one member, with each bucket's minimum ID as ``leader``."""
    members = sketches.filter("doc_id = original").selectExpr(
        "doc_id", "cost", "explode(buckets) AS bucket"
    )
    leaders = (
        members.groupBy("bucket")
        .agg(*named(leader="min(doc_id)", n="count(*)"))
        .filter("n > 1")
        .drop("n")
    )
    return members.join(leaders, "bucket")


def _assign_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each text a ``block``, ordering by ``leader`` and then cluster to keep related texts adjacent."""
    with_offsets = with_running_total(
        texts.selectExpr("*", "0 AS shelf"),
        "shelf",
        ["leader", "class_id", "doc_id"],
        "cost",
    )
    in_overlap = f"before >= {block_bytes} AND before % {block_bytes} < greatest({block_bytes * _OVERLAP}, cost)"
    columns = f"before DIV {block_bytes} AS block", f"{in_overlap} AS at_border"
    return checkpoint_to_scratch(
        with_offsets.selectExpr("doc_id", "class_id", "leader", *columns), "blocks"
    )


def _links(guests: DataFrame, texts: DataFrame, nearness: NearDedupConfig) -> DataFrame:
    """Group texts by the block pairs assigned in ``guests`` and return the edges found within each group."""
    group_keys = "block", "other_block"
    partitioned = (
        guests.distinct()
        .join(texts, "doc_id")
        .repartition(get_task_count(texts.sparkSession), *group_keys)
    )
    return partitioned.groupBy(*group_keys).applyInArrow(
        lambda group: nearness.connect(group), "node long, root long"
    )


def _pair_with_local_blocks(blocks: DataFrame) -> DataFrame:
    """Pair each text with its own block, and also with the previous block if it falls in the overlap."""
    assignments = blocks.selectExpr(
        "doc_id",
        "class_id",
        "explode(sequence(block - int(at_border), block)) AS block",
    )
    return assignments.selectExpr("*", "block AS other_block")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    is_unresolved = named(
        is_open="min(class_id) < max(class_id) AND min(block) < max(block)"
    )
    return members.join(
        members.groupBy("bucket").agg(*is_unresolved).filter("is_open"), "bucket"
    ).drop("is_open")


def _find_unresolved_members(
    members: DataFrame, blocks: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the members of buckets where texts from different clusters may not have been compared yet."""
    assignments = blocks.join(clusters, expr("doc_id = node"), "left")
    assignments = assignments.selectExpr(
        "doc_id", "block", "coalesce(root, doc_id) AS class_id"
    )
    return _filter_unresolved_buckets(members.join(assignments, "doc_id"))


def _prune_members(
    members: DataFrame, texts: DataFrame, nearness: NearDedupConfig
) -> DataFrame:
    """Add ``oddness`` and keep unresolved members that could meet the threshold given their bucket's lowest value."""
    member_texts = texts.join(members.select("doc_id", "class_id").distinct(), "doc_id")
    member_texts = member_texts.selectExpr(
        "doc_id", "class_id", "xxhash64(text) AS text_key", "text"
    )
    shingles = member_texts.mapInArrow(
        nearness.weigh,
        "doc_id long, class_id long, text_key long, shingle long, share double",
    )
    exclusive_shingles = (
        shingles.groupBy("shingle")
        .agg(*named(is_private="min(class_id) = max(class_id)"))
        .filter("is_private")
    )
    oddness_by_doc = (
        shingles.join(exclusive_shingles, "shingle", "left")
        .groupBy("doc_id", "text_key")
        .agg(
            *named(
                shared=f"greatest(sum(IF(is_private, 0, share)), {_ROUNDING_TOLERANCE}D)"
            )
        )
        .groupBy("doc_id")
        .agg(*named(oddness="1 / max(shared) - 1"))
    )
    members = members.join(checkpoint_to_scratch(oddness_by_doc, "oddness"), "doc_id")
    bucket_minimums = members.groupBy("bucket").agg(*named(least="min(oddness)"))
    return _filter_unresolved_buckets(
        members.join(bucket_minimums, "bucket").filter(nearness.may_link("least"))
    ).drop("block", "least")


def _pair_with_candidate_blocks(
    members: DataFrame, nearness: NearDedupConfig
) -> DataFrame:
    """Pair each text with every block that holds a possible match from the same bucket but a different cluster."""
    leaders = members.groupBy("class_id").agg(*named(leader="min(leader)"))
    texts = (
        members.groupBy("doc_id", "class_id")
        .agg(*named(cost="max(cost)"))
        .join(leaders, "class_id")
    )
    members = members.join(
        _assign_blocks(texts, nearness.block_bytes).select("doc_id", "block"), "doc_id"
    )
    bucket_blocks = (
        members.groupBy("bucket", "block")
        .agg(
            *named(
                only_class="IF(min(class_id) = max(class_id), min(class_id), NULL)",
                least="min(oddness)",
            )
        )
        .withColumnRenamed("block", "site")
    )
    candidates = members.join(bucket_blocks, "bucket").filter(
        "only_class IS DISTINCT FROM class_id"
    )
    pair_exprs = "least(block, site) AS block", "greatest(block, site) AS other_block"
    return candidates.filter(nearness.may_link("least")).selectExpr(
        "doc_id", "class_id", *pair_exprs
    )


def _find_duplicates(docs: DataFrame, nearness: NearDedupConfig) -> DataFrame:
    """Map each duplicate ``node`` to its ``root``, the minimum ID in its cluster. Roots themselves are omitted."""
    corpus = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    sketches = corpus.mapInArrow(
        nearness.sketch, "doc_id long, digest binary, cost long, buckets array<long>"
    )
    sketches = checkpoint_to_scratch(sketches, "sketches")
    sketches = sketches.join(
        sketches.groupBy("digest").agg(*named(original="min(doc_id)")), "digest"
    )
    members = checkpoint_to_scratch(_find_candidate_buckets(sketches), "members")

    candidates = members.groupBy("doc_id").agg(
        *named(class_id="doc_id", leader="min(leader)", cost="max(cost)")
    )
    blocks = _assign_blocks(candidates, nearness.block_bytes)
    texts = checkpoint_to_scratch(
        corpus.join(
            broadcast_if_small(blocks.select("doc_id")), "doc_id", "left_semi"
        ).distinct(),
        "texts",
    )
    clusters = connected_components(
        _links(_pair_with_local_blocks(blocks), texts, nearness)
    )

    edges = [clusters, sketches.selectExpr("doc_id AS node", "original AS root")]
    members = checkpoint_to_scratch(
        _find_unresolved_members(members, blocks, clusters), "open"
    )
    if not members.isEmpty():
        members = checkpoint_to_scratch(
            _prune_members(members, texts, nearness), "hopeful"
        )
    if not members.isEmpty():
        edges.append(
            _links(_pair_with_candidate_blocks(members, nearness), texts, nearness)
        )
    return broadcast_if_small(connected_components(union_all(edges)))


def near_duplicate_classes(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in each document's near-duplicate cluster.

    Case, ASCII punctuation and whitespace are ignored, and shingles are weighted by their frequency in the full text.
    Texts with no words are duplicates only if they are identical, with null treated as empty.

    Returns one row per input row. Rows with the same ID share a cluster, and a null ID gets a null ``class_id``.
    """
    duplicates = _find_duplicates(docs, nearness)
    return annotate(
        docs,
        duplicates,
        on="doc.doc_id = fact.node",
        class_id="coalesce(fact.root, doc.doc_id)",
    )


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep only rows whose ID is null or the minimum in its cluster. Retained rows are unchanged."""
    duplicates = _find_duplicates(docs, nearness).alias("fact")
    return docs.alias("doc").join(
        duplicates, expr("doc.doc_id = fact.node"), "left_anti"
    )
