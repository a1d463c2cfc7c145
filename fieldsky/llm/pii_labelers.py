"""Regexes for candidate PII spans, and labeling functions that vote +1 (PII), -1 (not PII) or 0 (abstain).

The patterns use possessive quantifiers and are anchored at the start of a character run. They match the same spans
as their backtracking equivalents, but in linear time and without recursion, even on long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsky.llm.expressions import array_sum

# Gazetteers, written as regex alternations.
_MAIL_PROVIDERS = "gmail|googlemail|outlook|hotmail|live|yahoo|icloud|aol|gmx|proton|protonmail|yandex|orange|uol"
_ROLE_MAILBOXES = "no-?reply|postmaster|webmaster|abuse|info|support|sales"
_CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[04-9]|6011|62|65"
_NON_ROUTABLE_NETWORKS = r"0|10|127|169\.254|192\.168|172\.(?:1[6-9]|2[0-9]|3[01])|255"
_TOLL_FREE_CODES = "800|833|844|855|866|877|888"
_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|io|uk|de|fr|es|br"
_STREET_TYPES = "Street|Avenue|Road|Boulevard|Lane|Drive|Court|Place|Way"
_STREET_TYPE_ABBREVIATIONS = "St|Ave|Rd|Blvd|Ln"
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andrea|Andrew|Anna|Anne|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|"
    "Elizabeth|Emily|Emma|Fatima|Francisco|Hans|Helen|Isabel|Ivan|James|Jane|Javier|Jean|Jennifer|Jessica|João|"
    "John|Jorge|José|Joseph|Juan|Julia|Karen|Klaus|Laura|Linda|Lisa|Lucas|Luis|Manuel|Maria|María|Marie|Mary|"
    "Matthew|Michael|Miguel|Mohammed|Nicolas|Olivia|Patricia|Paul|Pedro|Peter|Pierre|Priya|Richard|Robert|Sabine|"
    "Sarah|Sofia|Sophie|Stefan|Susan|Thomas|Ursula|Wei|William"
)
_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
_NAME_LEADING_WORDS = "Dear|Hello|Hi|Contact|Call|Ask|From|To|By|The|Patient|Customer"

# Keywords that suggest the following number or name is not PII.
_NON_PII_NUMBER_KEYWORDS = "version|release|build|order|invoice|isbn|serial|part|ticket|section|chapter|sku|ref|tracking"
_EMAIL_KEYWORDS = "e-?mail|mail|mailto|contact|write|reach|courriel|correo"
_PHONE_KEYWORDS = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_OBFUSCATED_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| AT )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot | DOT |\.)"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _is_card_number(span: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    checksum = array_sum(
        F.transform(F.split(F.reverse(_extract_digits(span)), ""), luhn_term)
    )
    return F.when(
        F.length(_extract_digits(span)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the matches of ``pattern``. Every candidate contains the substring ``sign``, and also a digit if
    the kind is ``numeric``. A candidate that passes ``check`` is a base span and is reported regardless of the votes.
    The remaining fields are labeler regexes: ``usual`` matches the standard format, ``personal`` and ``impersonal``
    are the positive and negative gazetteers, and ``cues`` matches context keywords that precede the span.
    """

    name: str
    pattern: str
    usual: str | None
    personal: str | None
    impersonal: str | None
    cues: str
    check: Callable[[Column], Column] | None = None
    numeric: bool = True
    sign: str = ""


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        usual=r"\.[A-Za-z]{2,}$",
        personal=rf"(?i)@(?:{_MAIL_PROVIDERS})\.",
        impersonal=f"(?i)^(?:{_ROLE_MAILBOXES})@",
        cues=_EMAIL_KEYWORDS,
        check=lambda _: F.lit(True),
        numeric=False,
        sign="@",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        usual=r"^[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
        personal=None,
        impersonal=rf"^(?:{_NON_ROUTABLE_NETWORKS})\.|[3-9][0-9][0-9]",
        cues="ip|ipv4|address|host|client|login|from",
        check=lambda span: span.rlike(
            rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
        ),
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        usual="^(?:[0-9]{4}([ -]?)[0-9]{4}\\1[0-9]{4}\\1[0-9]{4}|3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5})$",
        personal=f"^(?=.{{13,23}}$)(?:{_CARD_ISSUERS})",
        impersonal=".",
        cues="card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
        check=_is_card_number,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        usual=r"^\+[1-9](?:[ .()-]{0,2}[0-9]){6,14}$",
        personal=None,
        impersonal=rf"^\+(?:0|1[ (.-]*(?:{_TOLL_FREE_CODES}))",
        cues=_PHONE_KEYWORDS,
        check=lambda span: F.length(_extract_digits(span)).between(8, 15),
        sign="+",
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}(?![ .-]?[0-9])",
        usual=r"^(?:\(|0|[0-9]{3}([.-])[0-9]{3}\1)",
        personal=None,
        impersonal=rf"^\(?(?:{_TOLL_FREE_CODES})",
        cues=_PHONE_KEYWORDS,
    ),
    PiiKind(
        "national_id",
        r"(?<![0-9][.-]?)(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![.-]?[0-9])",
        usual="^(?!.*-00-|.*-0000)",
        personal=None,
        impersonal="^(?:000|666|9[0-9][0-9])-",
        cues="ssn|social|security|cpf|taxpayer|id",
    ),
    PiiKind(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}} (?:{_STREET_TYPES}|{_STREET_TYPE_ABBREVIATIONS})\b",
        usual="^[1-9]",
        personal=f" (?:{_STREET_TYPES})$",
        impersonal=None,
        cues="address|lives|live|resides|home|ship|at",
    ),
    PiiKind(
        "spelled_email",
        rf"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++{_OBFUSCATED_AT_PATTERN}[A-Za-z0-9-]++(?:{_OBFUSCATED_DOT_PATTERN}[A-Za-z0-9-]++)++",
        usual="[A-Za-z]{2}$",
        personal=rf"\b(?:{_TOP_LEVEL_DOMAINS})$",
        impersonal=None,
        cues=_EMAIL_KEYWORDS,
        numeric=False,
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!\b(?:{_TITLES}|{_NAME_LEADING_WORDS}))(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}",
        usual=None,
        personal=f"^(?:{_GIVEN_NAMES}) ",
        impersonal=".",
        cues=f"{_TITLES}|dear|name|named|signed|patient|customer",
        numeric=False,
    ),
)
LABELERS = ("check", "regex", "gazetteer", "context")


def _vote(
    text: Column, positive_pattern: str | None, negative_pattern: str | None
) -> Column:
    def matches(pattern: str | None) -> Column:
        return text.rlike(pattern) if pattern else F.lit(False)

    return (
        F.when(matches(positive_pattern), 1)
        .when(matches(negative_pattern), -1)
        .otherwise(0)
    )


def votes(kind: PiiKind, span: Column, left_context: Column) -> Column:
    """Return the votes on a candidate span in ``LABELERS`` order, given the text that precedes it."""

    def build_context_pattern(keywords: str) -> str:
        return rf"(?iU)\b(?:{keywords})(?:\W+\w+){{0,2}}\W+$"

    return F.array(
        F.when(kind.check(span), 1).otherwise(-1) if kind.check else F.lit(0),
        _vote(span, kind.usual, "." if kind.usual else None),
        _vote(span, kind.personal, kind.impersonal),
        _vote(
            left_context,
            build_context_pattern(kind.cues),
            build_context_pattern(_NON_PII_NUMBER_KEYWORDS),
        ),
    )
