import random
import re
import unicodedata
from collections import Counter
from fractions import Fraction

import pytest

from coldshelf import joins
from coldshelf.llm.line_quality import (
    MAX_BROADCAST_LINES,
    QualityRules,
    apply_quality_rules,
    list_boilerplate,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_words,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT_COLUMNS = [
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "n_removed_lines",
    "n_kept_words",
]


def normalised(line):
    casefolded = re.sub("[0-9]+", "0", unicodedata.normalize("NFKC", line).casefold())
    return " ".join(re.findall("[a-z0-9\x80-\U0010ffff]+", casefolded))


def compute_expected_quality(rows, rules=QualityRules()):
    """Yield the expected ``RESULT_COLUMNS`` values and cleaned text for each (doc_id, host, text) row."""
    docs_per_host = Counter(host for _, host, _ in set(rows))
    doc_freqs = Counter(
        (host, line)
        for _, host, text in set(rows)
        for line in {*map(normalised, (text or "").split("\n"))}
    )

    def is_boilerplate(host, line):
        n = doc_freqs[host, line]
        return line and (
            n > rules.max_documents
            or n >= rules.min_documents
            and n > rules.max_host_share * docs_per_host[host]
        )

    for _, host, text in rows:
        words, lines = WORD_PATTERN.findall(text or ""), (text or "").split("\n")
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        n_repeat_words = len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        )
        nonblank_lines = [line for line in lines if WORD_PATTERN.search(line)]
        content_lines = [
            line for line in lines if not is_boilerplate(host, normalised(line))
        ]
        n_kept_words = len(WORD_PATTERN.findall("\n".join(content_lines)))
        base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
        is_kept = not base_failed and n_kept_words >= max(
            20, Fraction(3, 10) * len(words)
        )
        basic_counts = (
            len(words),
            len("".join(words)),
            len(re.findall("[#*$%&|<>]", text or "")),
        )
        metrics = (
            *basic_counts,
            len(nonblank_lines) - len(set(nonblank_lines)),
            n_repeat_words,
            base_failed,
            is_kept,
            len(lines) - len(content_lines),
            n_kept_words,
        )
        yield *metrics, None if text is None else "\n".join(content_lines)


def run(spark, rows, **options):
    docs = with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id long, `site.name` string, text string"
        ).coalesce(3)
    )
    result_rows = apply_quality_rules(
        docs.selectExpr("*", "1 AS lines", "2 AS host"), "site.name", **options
    ).collect()
    assert_extra_columns_preserved(result_rows, "n_words")
    return result_rows


@pytest.mark.parametrize(
    "broadcast_lines, broadcast_rows",
    [(MAX_BROADCAST_LINES, 0), (10, joins.BROADCAST_ROWS), (1, 0)],
)
def test_quality_rules_match_reference_implementation(
    spark, monkeypatch, broadcast_lines, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    shared_lines = [
        " ".join(generate_words(rng, rng.randint(1, 30))).replace(
            "w", rng.choice("abcdefg")
        )
        for _ in range(12)
    ]

    def generate_line():
        random_line = " ".join(
            "".join(rng.choices("abcdeé#|", k=4)) for _ in range(rng.randint(0, 15))
        )
        return rng.choice(
            [
                random_line,
                random_line,
                "",
                " \t",
                "---",
                rng.choice(shared_lines),
                f" {rng.choice(shared_lines).upper()}!\r",
            ]
        )

    hosts = ["big"] * 20 + ["small", "", None]
    rows = [
        (
            n,
            rng.choice(hosts),
            "\n".join(generate_line() for _ in range(rng.randint(1, 12))),
        )
        for n in range(150)
    ]
    rows += [
        (200, "big", None),
        (201, None, ""),
        (None, "big", "a b\x1c \x00"),
        (202, "big", "ab cd\n" * 300_000),
    ]
    rows += [rows[0]] * 12 + [(1, "big", "the same id again")]
    actual = run(spark, rows, broadcast_lines=broadcast_lines)
    expected = [
        (*row[:2], *values) for row, values in zip(rows, compute_expected_quality(rows))
    ]
    assert Counter(
        (*row[:2], *map(row.__getitem__, RESULT_COLUMNS), row.text) for row in actual
    ) == Counter(expected)
    assert {
        row.kept for row in actual if row.n_removed_lines and not row.base_failed
    } == {True, False}


def test_counts_lines_per_host_and_keeps_lines_at_threshold(spark):
    def make_page(doc_id, footer):
        return (
            " ".join(
                "abcdefghijklmnopqrstuvwxyz"[doc_id] * length for length in range(1, 21)
            )
            + f"\n{footer}"
        )

    rows = [(n, "a", make_page(n, f"© {2000 + n} ACME, Inc.")) for n in range(4)] + [
        (4, "a", "© 1 acme inc")
    ]
    rows += [(n, "b", make_page(n, "© 1999 ACME, Inc.")) for n in range(5, 9)]
    actual = run(spark, rows, rules=QualityRules(max_documents=4, max_host_share=1))
    assert sorted(row.doc_id for row in actual if "©" not in row.text) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert [row.doc_id for row in actual if not row.kept] == [4]


def test_removes_frequent_line_without_joining_or_shuffling_documents(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    unique_line_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    docs = spark.range(500).selectExpr(
        "id AS doc_id",
        "'site' AS source",
        f"{unique_line_expr} || '\\nHome | Contact' AS text",
    )
    cleaned_df = apply_quality_rules(docs)
    assert cleaned_df.selectExpr(
        "min(n_removed_lines)", "max(n_kept_words)"
    ).first() == (1, 1)
    cleaned_df.explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_list_boilerplate_returns_each_removed_line_once_per_host(spark):
    rows = [
        (n, "a", f"{'x' * (n + 1)}\nHome | Contact\n\n© {2000 + n} ACME\nHOME contact")
        for n in range(12)
    ]
    rows += [(n, None, f"© {n} Acme") for n in range(3)] + [
        (20, "b", "Home | Contact"),
        (21, "a", None),
        *rows[:5],
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, line string, text string").coalesce(2)
    )
    actual = [
        (host, normalised(line), n_docs)
        for host, line, n_docs in list_boilerplate(docs, "line").collect()
    ]
    assert Counter(actual) == Counter(
        [("a", "home contact", 12), ("a", "© 0 acme", 12), (None, "© 0 acme", 3)]
    )
    assert list_boilerplate(docs.limit(0), "line").collect() == []


def test_empty_input_returns_no_rows(spark):
    assert run(spark, []) == []
