"""License detection by hashing canonicalized text, based on the SPDX matching guidelines.

Canonicalization lowercases the text, strips punctuation, whitespace and copyright lines, and normalizes spelling
variants. Documents and known licenses are canonicalized by the same expression and hash-joined on their SHA-256 digest.
The full text is looked up both with and without copyright lines, because rewrapping makes their end ambiguous. If the
full text does not match, detection falls back to paragraphs, lines, and multi-line spans with the same prefix and
length as a long license. Matching is exact: a changed word, a partial license or a mid-line mention does not match.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coldshelf.functions.sql_text import (
    array_literal,
    case_when,
    first_by_priority,
    literal,
    named,
)
from coldshelf.joins import broadcast_if_small, create_local_df
from coldshelf.llm.frames import ROW_KEY, annotate, checkpoint_to_scratch
from coldshelf.llm.license_texts import (
    CATEGORIES,
    LONG_LICENSES,
    NO_LICENSE,
    built_in_licenses,
    get_notice_prefixes,
)
from coldshelf.schemas import INT, STRING, struct

SCOPES = ("text", "paragraph", "line")
"""Match scopes, widest first. A span of several paragraphs or lines has paragraph scope."""

KNOWN_LICENSE_SCHEMA = struct(
    license=STRING,
    category=STRING,
    text=STRING,
    opening=STRING,
    length=INT,
    digest=STRING,
)
"""A license is defined either by its ``text`` or by the prefix, length and digest of its canonical form."""

PREFIX_CHARS = 16
MIN_RUN_CHARS = 120

# Maps spelling variants that are equivalent in license text to their canonical spelling.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Require a copyright symbol, year or placeholder, so wrapped lines that merely start with "copyright" do not match.
_COMMENT_PREFIX = r"[ \t#*/;%!<>-]*+"
_COPYRIGHT_LINE = (
    rf"{_COMMENT_PREFIX}(?:copyright[ :]*+(?:©|\(c\)|[0-9]{{4}}|[\[<{{])|©|\(c\) *+[0-9]{{4}})[^\n]*+"
    rf"(?:\n{_COMMENT_PREFIX}all rights reserved)?"
)


def _canonicalize_text(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its ``canonical`` form, preserving line breaks.

    A text with copyright lines produces a second row that retains them, flagged as ``verbatim``.
    """
    stripped_expr = rf"regexp_replace(text, {literal(f'\n{_COPYRIGHT_LINE}')}, '\n')"
    df = df.selectExpr("* EXCEPT (text)", r"'\n' || lower(text) AS text").selectExpr(
        "* EXCEPT (text)",
        f"posexplode(array_distinct(array({stripped_expr}, text))) AS (verbatim, text)",
    )
    words_expr = r"replace(regexp_replace(replace(text, '&', ' and '), r'[^ \n\p{IsAlphabetic}0-9]+', ' '), '\n', ' \n ')"
    spelling_expr = case_when(
        "word",
        {
            variant: literal(preferred)
            for variant, preferred in _SPELLING_VARIANTS.items()
        },
        "word",
    )
    has_variant = f"words RLIKE ' (?:{'|'.join(_SPELLING_VARIANTS)})'"
    normalized_expr = (
        f"array_join(transform(split(words, ' '), word -> {spelling_expr}), '')"
    )
    canonical_expr = f"IF({has_variant}, {normalized_expr}, replace(words, ' '))"
    return df.selectExpr("* EXCEPT (text)", f"{words_expr} AS words").selectExpr(
        "* EXCEPT (words)", f"{canonical_expr} AS canonical"
    )


def _digest_expr(canonical_expr: str) -> str:
    return rf"sha2(nullif(replace({canonical_expr}, '\n'), ''), 256) AS digest"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licenses as ``KNOWN_LICENSE_SCHEMA`` rows. Append rows to detect additional licenses."""
    licenses = spark.createDataFrame(pa.Table.from_pylist(list(built_in_licenses())))
    notices_expr = f"flatten(transform(names, name -> transform({array_literal(get_notice_prefixes())}, opening -> opening || name)))"
    license_texts = licenses.selectExpr(
        "license", "category", f"explode(concat(texts, {notices_expr})) AS text"
    )
    digest_rows = (
        (name, category, None, *entry)
        for (name, category), entries in LONG_LICENSES.items()
        for entry in entries
    )
    return license_texts.to(KNOWN_LICENSE_SCHEMA).union(
        create_local_df(spark, digest_rows, KNOWN_LICENSE_SCHEMA)
    )


def _compute_license_digests(licenses: DataFrame) -> DataFrame:
    single_line_expr = r"replace(canonical, '\n')"
    text_digests = _canonicalize_text(
        licenses.select("license", "category", "text")
    ).selectExpr(
        "license",
        "category",
        f"left({single_line_expr}, {PREFIX_CHARS})",
        f"length({single_line_expr})",
        _digest_expr("canonical"),
    )
    return checkpoint_to_scratch(
        licenses.drop("text")
        .union(text_digests)
        .dropna(subset=["license", "digest"])
        .distinct(),
        "licenses",
    )


def _compute_candidate_digests(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Return the ``digest`` and scope ``level`` of every document segment that could be a license."""
    lengths_by_prefix = (
        digests.filter(f"length >= {MIN_RUN_CHARS}")
        .groupBy("opening")
        .agg(*named(lengths="collect_set(length)"))
    )
    levels_expr = r"slice(array(array(canonical), split(canonical, '\n\n+'), lines), 1, IF(verbatim = 1, 1, 3))"

    def span_expr(length: int | str) -> str:
        """Build SQL for ``length`` characters starting at the current line, padded so that short spans cannot match."""
        return f"rpad(array_join(slice(lines, place + 1, {length}), ''), {length}, '?')"

    prefix_expr = f"IF(length(left(unit, {PREFIX_CHARS})) < {PREFIX_CHARS}, {span_expr(PREFIX_CHARS)}, unit)"
    return (
        _canonicalize_text(docs.selectExpr(*ROW_KEY, "text"))
        .selectExpr("*", r"array_remove(split(canonical, '\n'), '') AS lines")
        .selectExpr(
            "doc_id",
            "text_key",
            "lines",
            f"posexplode({levels_expr}) AS (level, units)",
        )
        .selectExpr("* EXCEPT (units)", "posexplode(units) AS (place, unit)")
        .selectExpr(
            "*", f"IF(level = 2, left({prefix_expr}, {PREFIX_CHARS}), NULL) AS opening"
        )
        .join(broadcast_if_small(lengths_by_prefix), "opening", "left")
        .selectExpr(
            "*", "explode(concat(array(0), coalesce(lengths, array()))) AS length"
        )
        .selectExpr(
            "doc_id",
            "text_key",
            "IF(length > 0, 1, level) AS level",
            _digest_expr(f"IF(length > 0, {span_expr('length')}, unit)"),
        )
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read known licenses from files named ``<license>.txt``, as in the SPDX list. Their category is null."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    name_expr = r"regexp_replace(_metadata.file_name, r'\.txt$', '') AS license"
    return files.selectExpr(name_expr, "string(NULL) AS category", "value AS text")


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Add the sorted list of detected ``licenses``, their strictest ``category``, and the widest matching ``scope``.

    Returns one row per input row, evaluated on its own full text even if its ID is null or duplicated. If nothing
    matches, as with null or empty text, the list is empty and the other two columns are null. Known licenses with no
    name or no canonical text are ignored, and licenses that share a text are all reported. A full-text match suppresses
    any notices inside it, and "All rights reserved" is reported only if no license is found.
    """
    digests = _compute_license_digests(
        (known_licenses(docs.sparkSession) if licenses is None else licenses).to(
            KNOWN_LICENSE_SCHEMA
        )
    )
    matches = _compute_candidate_digests(docs, digests).join(
        broadcast_if_small(digests.drop("opening", "length")), "digest"
    )
    aggregations = named(
        licenses="sort_array(collect_set(license))",
        category=first_by_priority("category", CATEGORIES[::-1]),
        scope=f"{array_literal(SCOPES)}[min(level)]",
    )
    best_matches = (
        matches.groupBy(
            "doc_id",
            "text_key",
            *named(rank=f"IF(license = '{NO_LICENSE}', 2, least(level, 1))"),
        )
        .agg(*aggregations)
        .groupBy("doc_id", "text_key")
        .agg(
            *named(
                **{
                    name: f"min_by({name}, rank)"
                    for name in ("licenses", "category", "scope")
                }
            )
        )
    )
    columns = {
        "licenses": "coalesce(fact.licenses, array())",
        "category": "fact.category",
        "scope": "fact.scope",
    }
    return annotate(docs, best_matches, **columns)
