import os
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from coldshelf.llm.bpe import Encoder, Tokenizer, Vocabulary
from tests.llm.corpus import assert_extra_columns_preserved, documents


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def read_vocabulary(name="byte_bpe_50k"):
    return Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_encode_matches_tiktoken_for_arbitrary_text(name):
    vocabulary = read_vocabulary(name)
    encoder = Encoder(vocabulary)
    reference = build_tiktoken_encoding(vocabulary)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text("aeinrst '\n\x1c\x85=01", max_size=200)
    )
    def assert_matches_reference(text):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference.encode_ordinary(text)
        ]

    assert_matches_reference()


def test_merges_match_tiktoken_for_arbitrary_ranks():
    rng = random.Random(8)
    for _ in range(40):
        merged_tokens = dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)
        )
        tokens = [*(bytes([n]) for n in range(256)), *merged_tokens]
        vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
        texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(50)]
        expected = list(map(build_tiktoken_encoding(vocabulary).encode_ordinary, texts))
        assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == expected


def test_encodes_and_decodes_long_texts_split_across_tasks(spark):
    rng = random.Random(9)
    vocabulary = read_vocabulary()
    texts = [
        None,
        "",
        "<|endoftext|> it's  fine\r\n",
        "a" * 40_001,
        "語" * 700 + " x " + " " * 900 + "7" * 400,
    ]
    texts += [
        "".join(rng.choices("etaoinshr", k=3000)),
        "".join(rng.choices("etaoin é😀.\n", k=9000)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    tokenizer = Tokenizer(spark, vocabulary, leaf_bytes=150)
    reference = build_tiktoken_encoding(vocabulary)
    actual = (
        tokenizer.encode(documents(spark, rows))
        .withColumn("decoded", tokenizer.decode("ids"))
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert_extra_columns_preserved(actual, "ids")


def test_round_trip_uses_one_python_eval_each_for_short_and_long_texts(spark):
    vocabulary = read_vocabulary()
    tokenizer = Tokenizer(spark, vocabulary, leaf_bytes=150)
    reference = build_tiktoken_encoding(vocabulary)
    rows = [
        (1, None),
        (2, ""),
        (None, "it's  fine 😀"),
        (4, "a long one, " * 90),
        (5, "twice"),
        (5, "twice"),
    ]
    round_trip_df = tokenizer.round_trip(
        documents(spark, rows).selectExpr("*", "7 AS Decoded")
    )
    assert (
        round_trip_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 2
    )
    actual = round_trip_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert row.packed_ids == struct.pack(f"<{len(row.ids)}I", *row.ids)
        assert row.decoded == (row.text or "").encode()
    assert_extra_columns_preserved(actual, "ids")
    assert tokenizer.round_trip(documents(spark, [])).collect() == []


def test_handles_empty_input_and_invalid_token_ids(spark):
    tokenizer = Tokenizer(spark, read_vocabulary())
    assert tokenizer.encode(documents(spark, [])).collect() == []
    df = spark.createDataFrame(
        [(None,), ([],), ([64, None],), ([-5],), ([10**6],), ([64, 65],)],
        "ids array<int>",
    )
    assert [row[0] for row in df.select(tokenizer.decode("ids")).collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]
