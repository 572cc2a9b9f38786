import base64
import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from coldshelf.llm.queries import load_default_tokenizer_pair
from coldshelf.llm.token_alignment import (
    align_tokens,
    score_links,
    build_vocabulary_map,
)
from tests.llm.corpus import assert_extra_columns_preserved, documents


@cache
def libraries():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    a_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    b_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    a_tokenizer.encode_special_tokens = True
    ranks = map(
        bytes.split, (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    return (
        a_tokenizer,
        b_tokenizer,
        {int(rank): base64.b64decode(token) for token, rank in ranks},
    )


def compute_reference_alignment(text):
    """Encode the full text with both reference tokenizers and return their token IDs, links and groups."""
    a_tokenizer, b_tokenizer, a_bytes = libraries()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text or "")
    pieces = zip(b_ids, b_tokenizer.id_to_piece(b_ids))
    b_tokens = [
        (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in pieces
    ]
    a_tokens = [a_bytes[a_id] for a_id in a_ids]
    if not text or not b"".join(a_tokens) == b"".join(b_tokens) == f" {text}".encode():
        return [], [], [], ""
    a_ends = list(accumulate(map(len, a_tokens)))
    b_ends = list(accumulate(map(len, b_tokens)))
    links = [
        (i, j, a_ids[i], b_ids[j])
        for i, (start, end) in enumerate(pairwise([0, *a_ends]))
        for j in range(bisect_right(b_ends, start), bisect_left(b_ends, end) + 1)
    ]

    def format_span_ids(ids, ends, start, end):
        return ",".join(
            map(str, ids[bisect_right(ends, start) : bisect_right(ends, end)])
        )

    spans = pairwise([0, *sorted(set(a_ends) & set(b_ends))])
    return (
        a_ids,
        b_ids,
        links,
        ";".join(
            f"{format_span_ids(a_ids, a_ends, *span)}|{format_span_ids(b_ids, b_ends, *span)}"
            for span in spans
        ),
    )


def compute_link_stats(links_per_doc):
    """Yield the expected ``n_links``, ``n_best`` and ``count_sum`` for each document's links."""
    counts = Counter(link[2:] for links in links_per_doc for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for links in links_per_doc:
        link_counts = [(counts[link[2:]], max_counts[link[3]]) for link in links]
        yield len(link_counts), sum(
            count == max_count for count, max_count in link_counts
        ), sum(count for count, _ in link_counts)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        " ",
        "\x1c",
        "\x85",
        "\0",
        "'s",
        "'",
        "the",
        "unbelievably",
        "12345",
    ]
    fragments += [
        "é",
        "é",
        "漢字",
        "🦀",
        "<s>",
        "</s>",
        "<unk>",
        "<|endoftext|>",
        "<0x41>",
        "...",
        "Ω",
        "﻿",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [
        None,
        "",
        " ",
        "a ",
        "a  ",
        "has the mark ▁ itself",
        "x" * 20_000,
        "so long a text, " * 30_000,
    ]
    return [*enumerate(texts), (None, "no id"), (0, texts[0])]


def test_alignment_matches_reference_tokenizers_on_full_texts(spark, rows):
    # A batch containing a text that does not round-trip is encoded per text; other batches encode their distinct words.
    actual = align_tokens(
        documents(spark, rows).selectExpr("*", "1 AS Links"),
        *load_default_tokenizer_pair(),
    ).collect()
    assert [row[:2] for row in actual] == rows
    for row in actual:
        assert (
            row.a_ids,
            row.b_ids,
            row.links,
            row.groups,
        ) == compute_reference_alignment(row.text)
        assert row.n_groups == row.groups.count("|")
    assert [row.text for row in actual if not row.links] == [
        None,
        "",
        "has the mark ▁ itself",
    ]
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize("broadcast_pairs", [10**6, 50, 1])
def test_link_counts_cover_full_corpus_regardless_of_broadcast_limit(
    spark, rows, broadcast_pairs
):
    links_df = align_tokens(
        documents(spark, rows), *load_default_tokenizer_pair()
    ).drop("text", "a_ids", "b_ids", "groups")
    actual = score_links(
        links_df.selectExpr("*", "1 AS N_BEST", "2 AS row", "3 AS others"),
        broadcast_pairs,
    ).collect()
    expected = zip(
        rows,
        compute_link_stats([compute_reference_alignment(text)[2] for _, text in rows]),
    )
    assert Counter((row.doc_id, *row[-3:]) for row in actual) == Counter(
        (row[0], *stats) for row, stats in expected
    )
    assert_extra_columns_preserved(actual)


def test_vocabulary_map_contains_all_linked_pairs_with_relative_frequencies(
    spark, rows
):
    counts = Counter(
        link[2:] for _, text in rows for link in compute_reference_alignment(text)[2]
    )
    counts_by_b_id = defaultdict(list)
    for (_, b_id), count in counts.items():
        counts_by_b_id[b_id].append(count)
    expected = [
        (b_id, a_id, n, n / sum(counts_by_b_id[b_id]), n == max(counts_by_b_id[b_id]))
        for (a_id, b_id), n in counts.items()
    ]
    actual_df = build_vocabulary_map(
        align_tokens(documents(spark, rows), *load_default_tokenizer_pair())
    )
    assert sorted(actual_df.collect()) == sorted(expected)


def test_tied_pairs_all_count_as_best(spark):
    links = [([(1, 9), (2, 9), (3, 9)],), ([(1, 9), (2, 9)],), (None,)]
    actual = score_links(
        spark.createDataFrame(links, "links array<struct<a_id:int,b_id:int>>")
    ).collect()
    assert sorted(actual) == [(0, 0, 0), (2, 2, 4), (3, 2, 5)]


def test_empty_input_returns_no_rows(spark):
    empty_df = align_tokens(documents(spark, []), *load_default_tokenizer_pair())
    assert (
        score_links(empty_df).collect()
        == build_vocabulary_map(empty_df).collect()
        == []
    )
