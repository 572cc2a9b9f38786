import random
import re
from collections import Counter

import numpy as np
import pytest

from coldshelf.llm.label_model import LabelModel
from coldshelf.llm.pii import find_pii, mask_pii, train_pii_model
from tests.llm.corpus import assert_extra_columns_preserved, documents, uses_python_udf

# All names, addresses, numbers and keys below are synthetic test data.
PII_CASES = {
    "local_phone": ("Please call {} after six.", "(212) 555-0142"),
    "spelled_email": ("Write to {} for a copy.", "kim [at] example [dot] org"),
    "ssn": ("The SSN: {} was on file.", "219-09-9999"),
    "iban": ("Pay into account {} today.", "GB82 WEST 1234 5698 7654 32"),
    "secret": ('export token = "{}" here', "0a1b2c3d" * 5),
    "birth_date": ("They were born on {} at home.", "1984-02-29"),
    "address": ("Our friend lives at {} now.", "12 Willow Lane"),
    "name": ("Dear {}, thank you.", "Susan Okafor"),
}
NON_PII_TEXTS = [
    f"Fixed in commit {'0a1b2c3d' * 5} today.",
    "The Apache License covers it, says the National Bank.",
    "It rained on 2021-03-04 in Lower Saxony.",
    "Your order 1234567812345678 has shipped, as has version 1.2.3.400.",
]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn_check(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(11)
    fragments = [
        "4111 1111 1111 1111",
        "a@b.c",
        "1.2.3.4",
        "+1 (212) 555-0142",
        "000000",
        "0255",
        "256",
    ]
    fragments += "..--  @+_x9é😀\n"
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)
    ] + [None, ""]
    rows = [*enumerate(texts), (0, texts[0]), (1, texts[2]), (None, "a@b.c")]
    result_df = find_pii(documents(spark, rows))
    actual = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert [
            tuple(span)[:3] for span in row.spans if span.certain
        ] == find_high_confidence_spans(row.text)
    assert_extra_columns_preserved(actual, "spans")
    assert not uses_python_udf(result_df)


def test_classifier_detects_pii_from_context_without_false_positives(spark):
    texts = [
        template.format(value) for template, value in PII_CASES.values()
    ] + NON_PII_TEXTS
    model = train_pii_model(documents(spark, enumerate(texts * 20)))
    actual = sorted(find_pii(documents(spark, enumerate(texts)), model).collect())
    spans = [
        [(span.kind, row.text[span.start : span.stop]) for span in row.spans]
        for row in actual
    ]
    assert spans == [[(kind, value)] for kind, (_, value) in PII_CASES.items()] + [
        []
    ] * len(NON_PII_TEXTS)


def test_masking_handles_overlapping_spans_and_long_texts(spark):
    long_filler = "1 " * 50_000 + "x" * 100_000 + " " + "7" * 100_000
    expected_by_text = {
        "é😀 kim@example.org, 10.0.0.1@example.org\n+1 212 555 0142": "é😀 [EMAIL], [EMAIL]\n[PHONE]",
        "é a@b.co " * 5000
        + long_filler
        + " k@"
        + "a." * 30_000
        + "z!": "é [EMAIL] " * 5000
        + long_filler
        + " [EMAIL]!",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    actual = sorted(mask_pii(documents(spark, enumerate(expected_by_text))).collect())
    assert [row.text for row in actual] == list(expected_by_text.values())


def test_empty_input_returns_no_rows(spark):
    assert mask_pii(documents(spark, [])).collect() == []


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(12)
    true_labels = np.where(rng.random(20_000) < 0.3, 1, -1)
    accuracies = np.array([0.97, 0.9, 0.65, 0.6, 0.55])
    accuracy_draws, coverage_draws = rng.random((2, len(true_labels), 5))
    votes = (
        np.where(accuracy_draws < accuracies, 1, -1)
        * true_labels[:, None]
        * (coverage_draws < 0.8)
    )
    model = LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), prior_share=0.001
    )
    assert model.confusion[:, 1, 2] / 0.8 == pytest.approx(accuracies, abs=0.04)
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == (true_labels > 0))
    assert (
        np.mean((model.posterior(votes) > 0.5) == (true_labels > 0))
        > majority_vote_accuracy + 0.03
    )
