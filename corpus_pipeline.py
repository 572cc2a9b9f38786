"""Corpus preprocessing pipeline: drop toxic, duplicate and contaminated documents, mask PII, and tokenize.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All but the last
return the columns of ``documents`` and pass through any extra columns.

Texts are evaluated without truncation. Null text is treated as empty, so a single empty document is kept and gets
no tokens. Deduplication keeps or drops rows with the same id together and never treats a null id as a duplicate.
Nulls in other columns have no effect. Without labels nothing is classified as toxic; empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from coldshelf.llm.decontamination import drop_contaminated
from coldshelf.llm.frames import checkpoint_to_scratch
from coldshelf.llm.near_dedup import drop_near_duplicates
from coldshelf.llm.pii import mask_pii
from coldshelf.llm.queries import (
    load_default_tokenizer,
    read_table,
    read_training_labels,
)
from coldshelf.llm.toxicity import drop_toxic, train_toxicity
from coldshelf.session import configure_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled subset of ``docs`` and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``."""
    configure_session(spark)
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``. ``lossless`` indicates whether they decode to the original text.

    The column names ``packed_ids`` and ``decoded`` are reserved by the encoder and are dropped along with ``text``.
    """
    encoded = load_default_tokenizer(spark).round_trip(docs)
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    columns = {"n_tokens": size("ids").cast("long"), "lossless": is_lossless}
    return encoded.withColumns(columns).drop("text", "packed_ids", "decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("pii", with_personal_data_masked),
    ("bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir), name)
    return docs
