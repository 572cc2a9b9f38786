import hashlib
import textwrap
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pytest
import regex

from coldshelf.llm import license_texts, licenses
from coldshelf.llm.license_texts import MIT
from coldshelf.llm.licenses import read_licenses, scan_licenses
from tests.llm.corpus import assert_extra_columns_preserved, documents

NO_LICENSE = (), None, None
BSD = license_texts._BSD.format(third_clause="")
REWRAPPED_MIT = textwrap.fill(
    MIT.upper().replace("SUBLICENSE", "SUB-LICENCE").replace('"', "“"), 50
)

# The copyright holders in these test cases are fictional.
CASES = {
    f"The MIT Licence\r\n\r\nCopyright (c) 2031 Example Ltd\r\n\r\n{MIT}": (
        ("MIT",),
        "permissive",
        "text",
    ),
    textwrap.indent(f"© Kim\nAll rights reserved.\n{REWRAPPED_MIT}", " * "): (
        ("MIT",),
        "permissive",
        "text",
    ),
    f"Some notes.\n\n{MIT}\n\nMore notes.": (("MIT",), "permissive", "paragraph"),
    MIT.replace("free of charge", "for a fee"): NO_LICENSE,
    "Licensed under CC BY-NC 4.0.\nreleased under the MIT licence": (
        ("CC-BY-NC-4.0", "MIT"),
        "restricted",
        "line",
    ),
    "// SPDX-License-Identifier: Apache-2.0\ncode": (
        ("Apache-2.0",),
        "permissive",
        "line",
    ),
    "word " * 200_000
    + "\nThis work is licensed under the GNU General Public License, version 3.": (
        ("GPL-3.0",),
        "copyleft",
        "line",
    ),
    f"Copyright 2031 Kim\n\nAll rights reserved.\n\n{MIT}": (
        ("MIT",),
        "permissive",
        "paragraph",
    ),
    MIT.split("\n\n")[0] + "\n\nIt may not be used commercially.": NO_LICENSE,
    f"{BSD}int main;": (("BSD-2-Clause",), "permissive", "paragraph"),
    BSD.replace("1. ", "- ").replace("2. ", "- "): (
        ("BSD-2-Clause",),
        "permissive",
        "text",
    ),
    "All rights reserved.": (("all-rights-reserved",), "proprietary", "text"),
    "This is not released under the MIT License.": NO_LICENSE,
    "Copyright 2031 Example Ltd": NO_LICENSE,
    "": NO_LICENSE,
    None: NO_LICENSE,
}


def canonical_forms(text):
    """Yield the text's canonicalised lines, first without and then with its copyright lines."""
    for form in (
        regex.sub(f"\n{licenses._COPYRIGHT_LINE}", "\n", f"\n{text}".lower()),
        text.lower(),
    ):
        lines = (
            regex.findall(r"[\p{Alphabetic}0-9]+", line)
            for line in form.replace("&", " and ").split("\n")
        )
        yield [
            "".join(licenses._SPELLING_VARIANTS.get(word, word) for word in line)
            for line in lines
        ]


def digest(lines):
    return hashlib.sha256("".join(lines).encode()).hexdigest()


@cache
def known_digests():
    licenses_by_digest = defaultdict(set)
    lengths = set()
    for key, forms in license_texts.LONG_LICENSES.items():
        for _, length, text_digest in forms:
            licenses_by_digest[text_digest].add(key)
            lengths.add(length)
    for entry in license_texts.built_in_licenses():
        notices = [
            prefix + name
            for prefix in license_texts.get_notice_prefixes()
            for name in entry["names"]
        ]
        for text in entry["texts"] + notices:
            for lines in canonical_forms(text):
                licenses_by_digest[digest(lines)].add(
                    (entry["license"], entry["category"])
                )
                lengths.add(len("".join(lines)))
    return dict(licenses_by_digest), {
        length for length in lengths if length >= licenses.MIN_RUN_CHARS
    }


def scanned(text):
    """Return the text's licences, category and scope using a brute-force search over consecutive lines."""
    (licenses_by_digest, lengths), (lines, lines_with_copyright) = (
        known_digests(),
        canonical_forms(text or ""),
    )
    suffixes = ["".join(lines[start:]) for start in range(len(lines))]
    runs = [
        suffix[:length]
        for suffix in suffixes
        for length in lengths
        if length <= len(suffix)
    ]
    candidates_by_scope = [
        [lines, lines_with_copyright],
        [part.split() for part in "\n".join(lines).split("\n\n")] + list(zip(runs)),
        zip(lines),
    ]
    hits = [
        (level, *key)
        for level, parts in enumerate(candidates_by_scope)
        for part in parts
        for key in licenses_by_digest.get(digest(part), ())
    ]
    licensed_hits = [hit for hit in hits if hit[1] != license_texts.NO_LICENSE]
    if not (
        hits := [hit for hit in licensed_hits if hit[0] == 0] or licensed_hits or hits
    ):
        return NO_LICENSE
    levels, names, categories = zip(*hits)
    return (
        tuple(sorted({*names})),
        max(categories, key=license_texts.CATEGORIES.index),
        licenses.SCOPES[min(levels)],
    )


def test_reference_scanner_matches_expected_results():
    assert {text: scanned(text) for text in CASES} == CASES


def test_full_license_texts_match_regardless_of_line_wrapping(spark):
    license_dir = Path("/usr/share/common-licenses")
    names = [name for name, _ in license_texts.LONG_LICENSES]
    files = [
        license_dir / (name.removesuffix(".0") if "GPL" in name else name)
        for name in names
    ]
    if not all(file.is_file() for file in files):
        pytest.skip("this system has no copies of the standard licences")
    texts = [file.read_text() for file in files]
    rewrapped = [
        textwrap.fill(" ".join(text.split()), 53, break_long_words=False)
        for text in texts
    ]
    actual = scan_licenses(
        documents(spark, enumerate([*texts, *rewrapped, f"Notes.\n{texts[0]}\nMore."]))
    ).collect()
    expected = [([name], "text") for name in names * 2] + [([names[0]], "paragraph")]
    assert [(row.licenses, row.scope) for row in sorted(actual)] == expected


def test_matches_canonical_forms_and_rejects_modified_wording(spark):
    rows = [
        *enumerate(CASES),
        (0, "All rights reserved."),
        *[(None, "All rights reserved.")] * 2,
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert [(tuple(row.licenses), row.category, row.scope) for row in actual] == [
        CASES[row.text] for row in actual
    ]
    assert_extra_columns_preserved(actual)


def test_handles_custom_licenses_and_empty_input(spark, tmp_path):
    (tmp_path / "Tea-1.0.txt").write_text(
        "Do as you please, and make the copyright holder some tea."
    )
    (tmp_path / "Blank.txt").write_text("...")
    licenses_df = read_licenses(spark, str(tmp_path))
    docs = documents(
        spark, [(1, "do as you please\n& make the copyright owner some tea"), (2, "")]
    )
    assert [
        row.licenses for row in sorted(scan_licenses(docs, licenses_df).collect())
    ] == [["Tea-1.0"], []]
    assert scan_licenses(docs.limit(0), licenses_df.limit(0)).collect() == []
