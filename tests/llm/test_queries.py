"""Test the predefined corpus queries against the provided input tables."""

import hashlib
import html
import re
import struct
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from coldshelf.llm import queries, sql
from coldshelf.llm.html_text import main_text
from tests.llm.test_bpe import build_tiktoken_encoding, read_vocabulary
from tests.llm.test_licenses import scanned
from tests.llm.test_line_quality import compute_expected_quality
from tests.llm.test_near_dedup import components, probability_jaccard, shingles
from tests.llm.test_pii import find_high_confidence_spans
from tests.llm.test_resampling import ranked
from tests.llm.test_token_alignment import (
    compute_reference_alignment,
    compute_link_stats,
)


def column(folder, table, key_column, value_column):
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(
        zip(arrow_table[key_column].to_pylist(), arrow_table[value_column].to_pylist())
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(tables_folder):
    return {
        doc_id: text or ""
        for doc_id, text in column(tables_folder, "documents", "doc_id", "text").items()
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.substring_dedup, sql.SUBSTRING_DEDUP_SQL),
        (queries.decontamination, sql.DECONTAMINATION_SQL),
        (queries.nearest_vectors, sql.TOP_INNER_PRODUCTS_SQL),
        (queries.quality_rules, sql.BOILERPLATE_REMOVAL_SQL),
        (queries.importance_resampling, sql.IMPORTANCE_RANKS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, tables_folder, query, statement):
    conn = duckdb.connect()
    for table in "documents", "benchmark", "embeddings":
        conn.read_parquet(f"{tables_folder}/{table}.parquet").create_view(table)
    expected = conn.sql(statement)
    result_df = query(spark, tables_folder)
    spark_types = {
        "BIGINT": "bigint",
        "INTEGER": "int",
        "VARCHAR": "string",
        "BOOLEAN": "boolean",
    }
    assert result_df.dtypes == [
        (name, spark_types[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_bpe_round_trip(spark, tables_folder, texts):
    encoding = build_tiktoken_encoding(read_vocabulary())
    token_ids_by_doc = {
        doc_id: encoding.encode_ordinary(text) for doc_id, text in texts.items()
    }
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, tables_folder).collect())
    ) == [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(texts[doc_id].encode()),
        )
        for doc_id, ids in sorted(token_ids_by_doc.items())
    ]


def test_near_dedup_matches_all_pairs_comparison(spark, tables_folder, texts):
    words_by_doc = {
        doc_id: re.findall("[a-z0-9\x80-\U0010ffff]+", text.lower())
        for doc_id, text in texts.items()
    }
    bags = {
        doc_id: shingles(words) or Counter([tuple(words) or texts[doc_id]])
        for doc_id, words in words_by_doc.items()
    }
    inverted_index = defaultdict(list)
    overlap_by_pair = Counter()
    for doc_id, bag in bags.items():
        total_weight = bag.total()
        for shingle, weight in bag.items():
            overlap_by_pair.update(
                {
                    (other_id, doc_id): weight / total_weight
                    for other_id in inverted_index[shingle]
                }
            )
            inverted_index[shingle].append(doc_id)
    # The fraction of either document's weight on shared shingles is an upper bound on the pair's similarity.
    candidate_pairs = (
        pair for pair, overlap in overlap_by_pair.items() if overlap > 0.79
    )
    edges = [
        pair
        for pair in candidate_pairs
        if probability_jaccard(*map(bags.get, pair)) >= 0.8 - 1e-9
    ]
    assert dict(queries.near_dedup(spark, tables_folder).collect()) == components(
        texts, edges
    )


def test_page_texts_match_article_content(spark, tables_folder):
    def extract_article_text(page):
        inner_html = (
            re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
        )
        return " ".join(html.unescape(re.sub("<[^>]+>", " ", inner_html)).split())

    pages = column(tables_folder, "pages", "page_id", "html")
    expected = {page_id: extract_article_text(page) for page_id, page in pages.items()}
    assert {
        page_id: main_text(page and page.replace("article>", "div>"))
        for page_id, page in pages.items()
    } == expected
    assert (
        dict(
            queries.page_texts(spark, tables_folder).select("page_id", "text").collect()
        )
        == expected
    )


def test_personal_data(spark, tables_folder, texts):
    actual = queries.personal_data(spark, tables_folder).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        spans = find_high_confidence_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row.base_sha256 == sha256(",".join(span_strings).encode())
        assert set(span_strings) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])


def test_license_scan_finds_every_notice(spark, tables_folder, texts):
    notice_pattern = re.compile(
        "(?m)^(This work is licensed under|Licensed under|Released under|All rights reserved)"
    )
    actual = {
        row.doc_id: (tuple(row[1]), *row[2:])
        for row in queries.license_scan(spark, tables_folder).collect()
    }
    assert actual == {doc_id: scanned(text) for doc_id, text in texts.items()}
    assert all(
        bool(actual[doc_id][0]) == bool(notice_pattern.search(text))
        for doc_id, text in texts.items()
    )


def test_toxicity_ranks_held_out_documents(spark, tables_folder, texts):
    labels = column(tables_folder, "labels", "doc_id", "toxic")
    actual = queries.toxicity_scores(spark, tables_folder).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    clean_scores, toxic_scores = (
        [
            row.score
            for row in actual
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert sum(
        clean < toxic for clean in clean_scores for toxic in toxic_scores
    ) >= 0.9 * len(clean_scores) * len(toxic_scores)
    assert sum(score >= 0.5 for score in clean_scores) <= 0.02 * len(clean_scores)


def test_chats_without_quotes_preserve_turn_order(spark, tables_folder):
    rows = {
        tuple(row.values())
        for row in pq.read_table(f"{tables_folder}/conversations.parquet").to_pylist()
    }
    chats = queries.reply_ordered_chats(spark, tables_folder).collect()
    actual = {
        (chat.conv_id, message.turn, message.role, message.text)
        for chat in chats
        for message in chat.messages
    }
    assert actual == {(*row[:3], (row[3] or "").strip("\n")) for row in rows}
    for chat in chats:
        turns = [message.turn for message in chat.messages if message.turn is not None]
        assert turns == sorted(turns)


def test_quality_rules(spark, tables_folder, texts):
    sources = column(tables_folder, "documents", "doc_id", "source")
    rows = [(doc_id, sources[doc_id], text) for doc_id, text in sorted(texts.items())]
    expected = [
        (row[0], *metrics, sha256(cleaned_text.encode()))
        for row, (*metrics, cleaned_text) in zip(rows, compute_expected_quality(rows))
    ]
    assert sorted(queries.quality_rules(spark, tables_folder).collect()) == expected


def test_importance_resampling(spark, tables_folder, texts):
    target_texts = pq.read_table(f"{tables_folder}/benchmark.parquet")[
        "text"
    ].to_pylist()
    result_df = queries.importance_resampling(spark, tables_folder)
    assert {data_type for _, data_type in result_df.dtypes} == {"bigint"}
    assert sorted(result_df.collect()) == ranked(sorted(texts.items()), target_texts)


def test_tokenizer_alignment(spark, tables_folder, texts):
    alignments = {
        doc_id: compute_reference_alignment(text)
        for doc_id, text in sorted(texts.items())
    }
    link_stats = compute_link_stats([links for _, _, links, _ in alignments.values()])
    assert sorted(queries.tokenizer_alignment(spark, tables_folder).collect()) == [
        (
            doc_id,
            len(a),
            len(b),
            groups.count("|"),
            *counts,
            groups and sha256(groups.encode()),
        )
        for (doc_id, (a, b, _, groups)), counts in zip(alignments.items(), link_stats)
    ]
