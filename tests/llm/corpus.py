"""Helpers for building small synthetic test corpora."""

import random

# Extra columns whose names collide with the operators' intermediate columns, aliases and output columns.
CONFLICTING_COLUMNS = "doc fact text_key text_key_0 start words kind node root digest key a.b N_WORDS Score spans ids".split()


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows, with every conflicting column set to 7."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        num_partitions
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"7 AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(rows, *replaced_columns):
    for row in rows:
        assert len({name.lower() for name in row.asDict()}) == len(row)
        assert all(
            row[name] == 7
            for name in CONFLICTING_COLUMNS
            if name.lower() not in replaced_columns
        )


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def replace_random_words(
    rng: random.Random, words: list[str], num_replacements: int
) -> list[str]:
    indices = set(rng.sample(range(len(words)), num_replacements))
    return [
        f"x{rng.randrange(10**9)}" if i in indices else word
        for i, word in enumerate(words)
    ]


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
