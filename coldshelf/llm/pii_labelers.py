"""PII kinds and the noisy labeling functions that vote on their candidates, all expressed in Spark SQL.

A labeler reads a candidate's ``kind``, its ``value``, and the text ``before`` and ``after`` it. It votes 1 or -1, or
abstains with 0. The patterns never backtrack over more than one candidate, so long texts are matched in linear time
without growing the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from coldshelf.functions.sql_text import case_when, literal

# Gazetteers: common given names, organisation and place terms, street types, and top-level domains.
_GIVEN_NAMES = (
    "Ahmed Alexander Alice Amanda Andrew Anthony Antonio Barbara Brian Camille Carlos Carmen Charles Christopher Claire"
    " Daniel David Elizabeth Emily Emma Fatima Francisco François George Hannah Hans Isabel Jacques James Jane Javier"
    " Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Kevin Klaus Laura Linda Lisa Lucía Luis Manuel Margaret"
    " Maria María Marie Mary Matthew Michael Miguel Mohammed Monika Nancy Nathalie Nicolas Olivia Patricia Paul Peter"
    " Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Steven Susan Thomas Ursula William Wolfgang"
)
_NON_PERSON_WORDS = (
    "Bank City College Company Corporation County Foundation General Inc Institute License Ltd National New Public"
    " River Road School Software States Street The United University Version"
)
_STREET_TYPES = "Ave Avenue Blvd Boulevard Court Dr Drive Lane Ln Place Rd Road Square St Street Terrace Way"
_TOP_LEVEL_DOMAINS = "at au be ca ch co com de edu es eu fr gov in info io it jp me mx net nl org ru uk us"

# Context words indicating that the following number or code is not PII.
_NEGATIVE_CUES = "build checksum commit digest doi hash invoice isbn md5 order release revision serial sha sku version"

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = (
    f"aggregate(transform(split(reverse({_DIGITS}), ''), (digit, i) -> int(digit) * (1 + i % 2)), 0,"
    " (total, term) -> total + IF(term > 9, term - 9, term))"
)
_IBAN_REMAINDER = (
    "aggregate(split(replace(substring(value, 5) || left(value, 4), ' ', ''), ''), 0,"
    " (rest, sign) -> (rest * IF(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97)"
)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _rlike_expr(expr: str, pattern: str | None) -> str:
    return f"{expr} RLIKE {literal(pattern)}" if pattern else "false"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` extracts candidates. ``valid`` is a SQL predicate that strictly validates the value's format, or is null
    if inconclusive. ``known`` and ``impersonal`` are positive and negative gazetteer patterns for the value, and
    ``cues`` are context words that typically precede it. Valid candidates of a ``certain`` kind are always reported.
    """

    name: str
    pattern: str
    cues: str
    valid: str = "NULL"
    known: str | None = None
    impersonal: str | None = None
    certain: bool = False


_MAIL_CUES = "contact correo courriel email mail mailto reach write"
_PHONE_CUES = (
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_KEY_PREFIXES = "(?:AKIA|gh[opsu]_|[ps]k[-_]|xox[abp]-)"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        valid="true",
        known=rf"(?i)\.{_regex_alternation(_TOP_LEVEL_DOMAINS)}$",
        impersonal="(?i)^(?:admin|info|no-?reply|postmaster|support|webmaster)@",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "address client from host ip server",
        valid=_rlike_expr("value", rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"),
        impersonal=r"^(?:0|10|127|255|192\.168)\.",
        certain=True,
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9]){11,}+",
        "amex card carte credit karte kreditkarte mastercard tarjeta visa",
        valid=f"IF(length({_DIGITS}) <= 19, {_LUHN_SUM} % 10 = 0, false)",
        known="^(?:4[0-9]|5[1-5]|6[05])[0-9]{2}(?:[ -][0-9]{4}){3}$",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        valid=f"length({_DIGITS}) BETWEEN 9 AND 15",
        known=r"^\+(?:1|7|3[0-49]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-5])[ (.-]",
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![0-9A-Za-z].)(?:(?<=\()[0-9]{2,5}\) ?|(?<!\()[0-9]{2,4}[ ./-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        _PHONE_CUES,
        valid=f"""nullif({_rlike_expr("value", r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-]")}, false)""",
        impersonal=r"^\(?8(?:00|88|77)\b",
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++(?: ?[\[(](?i:at)[\])] ?| (?i:at) (?=[\w-]++ (?i:dot) ))[\w-]++"
        r"(?:(?:\.| (?i:dot) | ?[\[(](?i:dot)[\])] ?)[\w-]++)++",
        _MAIL_CUES,
        valid="true",
        known=rf"(?i)\b{_regex_alternation(_TOP_LEVEL_DOMAINS)}$",
    ),
    PiiKind(
        "ssn",
        "[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "security social ssn",
        valid=_rlike_expr("value", "^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        "account bank compte cuenta iban konto",
        valid=f"{_IBAN_REMAINDER} = 1",
        known="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    ),
    PiiKind(
        "secret",
        rf"(?<![\w-])(?:{_KEY_PREFIXES}[\w-]{{16,}}+|[0-9A-Fa-f]{{32,}}+)",
        "apikey auth bearer key passwd password secret token",
        known=f"^{_KEY_PREFIXES}",
    ),
    PiiKind(
        "birth_date",
        "[0-9](?<![0-9].)(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-3]?[0-9][./][12][0-9]{3})(?![0-9])",
        "birth birthday born dob geboren nacimiento naissance",
    ),
    PiiKind(
        "address",
        f"[0-9](?<![0-9A-Za-z.].)[0-9]{{0,4}}(?: {_CAPITALISED}){{2,4}}",
        "address adresse dirección lives living resides",
        known=f" {_regex_alternation(_STREET_TYPES)}$",
    ),
    PiiKind(
        "name",
        rf"(?=[A-ZÀ-Þ])(?!(?:Call|Contact|Dear|Frau|Herr|Madame|Monsieur|Mrs?|Ms) ){_CAPITALISED} {_CAPITALISED}",
        "dear dr frau herr madame monsieur mr mrs ms name named patient prof señor señora signed sincerely",
        known=f"^{_regex_alternation(_GIVEN_NAMES)} ",
        impersonal=rf"\b{_regex_alternation(_NON_PERSON_WORDS)}\b",
    ),
)


def case_by_kind(build_expr: Callable[[PiiKind], str]) -> str:
    """Build a SQL CASE expression with one branch per kind. The ``kind`` column is an index into ``PII_KINDS``."""
    return case_when(
        "kind",
        {kind_index: build_expr(kind) for kind_index, kind in enumerate(PII_KINDS)},
    )


def _vote_expr(yes: str, no: str) -> str:
    return f"CASE WHEN {no} THEN -1 WHEN {yes} THEN 1 ELSE 0 END"


def _preceded_by(words: str) -> str:
    """Build a SQL predicate that checks whether one of ``words`` precedes the value, with at most two words between."""
    gap_pattern = r"(?:[^\p{L}\n]++\p{L}++){0,2}[^\p{L}\p{N}]*+"
    return _rlike_expr(
        "lower(before)", rf"(?<!\p{{L}}){_regex_alternation(words)}{gap_pattern}\z"
    )


LABELERS = {
    "form": case_by_kind(
        lambda kind: f"coalesce(2 * int(boolean({kind.valid})) - 1, 0)"
    ),
    "gazetteer": case_by_kind(
        lambda kind: _vote_expr(
            _rlike_expr("value", kind.known), _rlike_expr("value", kind.impersonal)
        )
    ),
    "context": case_by_kind(
        lambda kind: _vote_expr(_preceded_by(kind.cues), _preceded_by(_NEGATIVE_CUES))
    ),
    "fragment": _vote_expr(
        yes="false",
        no=_rlike_expr("right(before, 1) || left(after, 1)", r"[\p{L}\p{N}]"),
    ),
    "repetition": _vote_expr(
        yes="false", no=_rlike_expr("value", r"^(\S++) \1$|^(\w)(?:\2|\W)*+$")
    ),
}
"""SQL vote expressions, keyed by labeler name."""
