import random

import corpus_pipeline
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.test_bpe import build_tiktoken_encoding, read_vocabulary

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, texts, labels, items):
    docs = spark.createDataFrame(
        [(doc_id, text, None, None, None) for doc_id, text in texts], DOCUMENTS_SCHEMA
    )
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_applies_all_stages_and_retains_clean_documents(spark, tmp_path):
    # The insult and the email address are synthetic test data.
    rng = random.Random(15)
    benchmark_text = " ".join(generate_words(rng, 20))
    clean_docs = [(n, " ".join(generate_words(rng, 100))) for n in range(200)]
    clean_docs += [
        (200, None),
        (None, "no id"),
        (201, " ".join(generate_words(rng, 30_000))),
        clean_docs[5],
    ]
    toxic_docs = [
        (n, " ".join([*generate_words(rng, 50), "blockhead"])) for n in range(300, 380)
    ]
    dropped_docs = [
        (400, clean_docs[0][1]),
        (401, " ".join(replace_random_words(rng, clean_docs[1][1].split(), 1))),
        (402, f"Q: {benchmark_text}"),
        (403, ""),
    ]
    labels = [(n, 0) for n in range(200)] + [(n, 1) for n in range(300, 370)]
    write_tables(
        spark,
        tmp_path,
        [*clean_docs, *toxic_docs, *dropped_docs, (500, "Ask kim@example.org.")],
        labels,
        [(1, benchmark_text)],
    )

    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encoding = build_tiktoken_encoding(read_vocabulary())
    expected = [(doc_id, text or "") for doc_id, text in clean_docs] + [
        (500, "Ask [EMAIL].")
    ]
    assert sorted(
        ((row.doc_id, encoding.decode(row.ids)) for row in actual), key=str
    ) == sorted(expected, key=str)
    assert all(
        row.lossless and (row.n_chars or 0) == len(encoding.decode(row.ids))
        for row in actual
    )
    assert_extra_columns_preserved(actual, "ids")


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
