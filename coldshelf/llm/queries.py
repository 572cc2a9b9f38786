"""Queries that run the corpus operators on a directory of Parquet tables. Each takes a session and that directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role,
text). Large results are reported as SHA-256 digests so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coldshelf.llm.bpe import Tokenizer, Vocabulary
from coldshelf.llm.chat import format_chats, link_replies
from coldshelf.llm.decontamination import find_contamination
from coldshelf.llm.html_text import extract_main_text
from coldshelf.llm.licenses import scan_licenses
from coldshelf.llm.line_quality import apply_quality_rules
from coldshelf.llm.near_dedup import near_duplicate_classes
from coldshelf.llm.pii import find_pii
from coldshelf.llm.resampling import importance_ranks
from coldshelf.llm.substring_dedup import remove_duplicate_substrings
from coldshelf.llm.token_alignment import align_tokens, score_links
from coldshelf.llm.tokenizer_files import TokenizerFile
from coldshelf.llm.top_k import PivotIndex, quantize
from coldshelf.llm.toxicity import score_toxicity, train_toxicity
from coldshelf.session import configure_session

HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 5 = 0"
"""Selects the 20% of documents whose labels are held out from training."""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def load_default_tokenizer(
    spark: SparkSession, directory: str | None = None
) -> Tokenizer:
    """Load the 50k byte-level tokenizer from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(
        directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
    )
    return Tokenizer(spark, Vocabulary.read(path))


def load_default_tokenizer_pair(directory: str | None = None) -> list[TokenizerFile]:
    """Load the 50k byte-level and 32k SentencePiece tokenizers from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return [
        TokenizerFile.read(os.path.join(directory, name))
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document, and hash the remaining text."""
    normalized_text = (
        r"trim(regexp_replace(coalesce(text, ''), r'[\x09-\x0D]\s*+| \s++', ' '))"
    )
    deduplicated = remove_duplicate_substrings(read_table(spark, sf_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and which items it matches."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    items_csv = "array_join(sort_array(CAST(items AS array<string>)), ',')"
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        f"sha2({items_csv}, 256) AS items_sha256",
        "contaminated",
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its smallest document id."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "class_id"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoded = load_default_tokenizer(spark).round_trip(
        read_table(spark, sf_dir, "documents")
    )
    digests = (
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encoded.selectExpr("doc_id", "bigint(size(ids)) AS n_tokens", *digests)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th embedding, find the top 5 other vectors by inner product, after quantizing to steps of 1/256."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return PivotIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.stop)), ',')"

    kinds = "email", "ip", "card", "phone"
    return find_pii(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('filter(spans, span -> span.certain)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences declared in each document and classify how restrictive they are."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "licenses", "category", "scope"
    )


def reply_ordered_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation for training, in reply order and with quoted text removed."""
    return format_chats(link_replies(read_table(spark, sf_dir, "conversations")))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, sf_dir))
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result, and text digest after per-source boilerplate removal."""
    evaluated = apply_quality_rules(
        read_table(spark, sf_dir, "documents"), host="source"
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    cleaned_cols = (
        "n_removed_lines",
        "n_kept_words",
        "sha2(coalesce(text, ''), 256) AS text_sha256",
    )
    return evaluated.selectExpr(
        "doc_id", *metric_cols, "base_failed", "kept", *cleaned_cols
    )


def importance_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark and its rank in a 10% weighted sample."""
    ranked = importance_ranks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by frequency."""
    aligned = align_tokens(
        read_table(spark, sf_dir, "documents"), *load_default_tokenizer_pair()
    )
    count_cols = "bigint(size(a_ids)) AS n_a", "bigint(size(b_ids)) AS n_b", "n_groups"
    digest = "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    scored = score_links(aligned.selectExpr("doc_id", *count_cols, digest, "links"))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
