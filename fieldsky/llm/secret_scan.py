"""Credential detection using fixed regex rules and formats inferred from labelled credentials."""

import math
import random
import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsky.llm.automata import Automaton, infer_automaton
from fieldsky.llm.batches import add_derived_columns
from fieldsky.llm.sampling import MAX_LABELS, sample_per_label
from fieldsky.llm.words import as_list
from fieldsky.session import cached

INFERRED_KIND = "inferred"

# Maps each base kind to its regex and the minimum length of the credential (the "value" capture group).
_BASE_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
BASE_KINDS = tuple(_BASE_RULES)

_TOKEN_PATTERN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
_MIXED_CHARS_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]")

# Background model: non-secret tokens (identifiers, paths, numbers) consist of runs of one character class. These are
# the transition probabilities between lowercase, uppercase, digit and punctuation, from a run's first and later chars.
_FIRST_CHAR_TRANSITIONS = (
    (0.93, 0.03, 0.02, 0.02),
    (0.78, 0.16, 0.03, 0.03),
    (0.10, 0.10, 0.65, 0.15),
    (0.50, 0.25, 0.20, 0.05),
)
_LATER_CHAR_TRANSITIONS = (
    (0.80, 0.12, 0.02, 0.06),
    (0.08, 0.78, 0.03, 0.11),
    (0.05, 0.03, 0.80, 0.12),
    (0.40, 0.20, 0.10, 0.30),
)
# Non-secret tokens favour common letters: each letter is assumed to be 12.5% less frequent than the previous one.
_LETTER_WEIGHTS = {
    letter: 0.875**rank for rank, letter in enumerate("etaoinsrlhdcumpfgbywvkxjqz")
}
# They also tend to be pronounceable, so the probability of a vowel differs after a vowel, consonant or non-letter.
_VOWELS = "aeiou"
_NEXT_VOWEL_PROBABILITY = {
    **dict.fromkeys(_LETTER_WEIGHTS, 0.54),
    **dict.fromkeys(_VOWELS, 0.14),
}
_INITIAL_VOWEL_PROBABILITY = 0.25
_LETTER_PROBABILITIES = {
    letter: weight
    / sum(
        other_weight
        for other, other_weight in _LETTER_WEIGHTS.items()
        if (other in _VOWELS) == (letter in _VOWELS)
    )
    for letter, weight in _LETTER_WEIGHTS.items()
}
_DIGIT_SHARE, _MARK_SHARE = 0.1, 0.25

_ALPHANUMERIC = string.ascii_letters + string.digits
# Publicly documented token formats as (prefixes, body alphabet, min body length, max body length).
_PUBLIC_FORMATS = {
    "code_hosting_token": (("ghp_", "gho_", "ghs_", "npm_"), _ALPHANUMERIC, 36, 36),
    "payment_key": (("sk_live_", "sk_test_", "rk_live_"), _ALPHANUMERIC, 24, 34),
    "chat_bot_token": (
        ("xoxb-", "xoxp-"),
        _ALPHANUMERIC + string.digits * 4 + "----",
        32,
        52,
    ),
    "cloud_api_key": (("AIza",), _ALPHANUMERIC + "_-", 35, 35),
    "temporary_access_key": (("ASIA",), string.ascii_uppercase + string.digits, 16, 16),
    "random_key": (("",), _ALPHANUMERIC + "+/_-", 32, 64),
}


@dataclass(frozen=True)
class CredentialFormat:
    """The automaton inferred for one label, and the length range of its examples."""

    automaton: Automaton
    lengths: range


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    format: str | None
    score: float | None


def generate_synthetic_credentials(count: int = 300) -> dict[str, list[str]]:
    """Generate random training examples in well-known token formats, to cover those not labelled in the corpus."""
    rng = random.Random(0)
    return {
        label: [
            rng.choice(prefixes)
            + "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
            for _ in range(count)
        ]
        for label, (
            prefixes,
            alphabet,
            min_length,
            max_length,
        ) in _PUBLIC_FORMATS.items()
    }


def _find_base_matches(texts: pa.Array) -> list[list[tuple[str, re.Match]]]:
    """Return the base rule matches for each text, prefiltering the texts with Arrow's linear-time regex engine."""
    matches_by_row: list[list[tuple[str, re.Match]]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in _BASE_RULES.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            matches_by_row[row] += [
                (kind, match) for match in matches if len(match["value"]) >= min_length
            ]
    return matches_by_row


def _extract_credentials(texts: pa.Array) -> list:
    return [
        [
            [(kind, match["value"]) for kind, match in matches]
            for matches in _find_base_matches(texts)
        ]
    ]


def extract_labelled_credentials(docs: DataFrame) -> DataFrame:
    """Extract the credentials matched by the base rules as ``(label, value)`` rows, labelled by rule kind."""
    matches_df = add_derived_columns(
        docs.select("text"),
        _extract_credentials,
        "found array<struct<label: string, value: string>>",
    )
    return matches_df.select(F.inline("found"))


def fit_formats(
    credentials: DataFrame,
    extra_examples: Mapping[str, Sequence[str]] | None = None,
    max_examples: int = 500,
    max_example_chars: int = 256,
    max_labels: int = MAX_LABELS,
) -> dict[str, CredentialFormat]:
    """Infer one format per label from ``(label, value)`` rows and any ``extra_examples``.

    At most ``max_examples`` distinct values of up to ``max_example_chars`` characters are sampled from the rows for
    each label. Null and empty values are ignored.
    """
    with cached(
        credentials.filter(F.length("value").between(1, max_example_chars))
    ) as valid_df:
        examples = sample_per_label(valid_df, max_examples, max_labels)
    for label, values in (extra_examples or {}).items():
        examples.setdefault(label, []).extend(values)
    return {
        label: CredentialFormat(
            infer_automaton(values),
            range(min(map(len, values)), max(map(len, values)) + 1),
        )
        for label, values in examples.items()
        if values
    }


def _in_class_probability(prev_char: str, char: str) -> float:
    if char not in _LETTER_PROBABILITIES:
        return _DIGIT_SHARE if char.isdigit() else _MARK_SHARE
    vowel_probability = _NEXT_VOWEL_PROBABILITY.get(
        prev_char, _INITIAL_VOWEL_PROBABILITY
    )
    return _LETTER_PROBABILITIES[char] * (
        vowel_probability if char in _VOWELS else 1 - vowel_probability
    )


def _background_log_likelihood(token: str) -> float:
    prev_class = 3
    transitions = _FIRST_CHAR_TRANSITIONS
    log_likelihood = 0.0
    for prev_char, char in pairwise(f"_{token}"):
        char_class = (
            0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3
        )
        log_likelihood += math.log(
            transitions[prev_class][char_class]
            * _in_class_probability(prev_char.lower(), char.lower())
        )
        prev_class, transitions = char_class, (
            _LATER_CHAR_TRANSITIONS
            if char_class == prev_class
            else _FIRST_CHAR_TRANSITIONS
        )
    return log_likelihood


@dataclass(frozen=True)
class _SecretScanner:
    formats: Mapping[str, CredentialFormat]
    min_score: float

    def _best_format(self, token: str) -> tuple[str | None, float | None]:
        log_likelihoods = [
            (credential_format.automaton.log_likelihood(token), label)
            for label, credential_format in self.formats.items()
            if len(token) in credential_format.lengths
        ]
        log_likelihood, label = max(log_likelihoods, default=(-math.inf, None))
        return (
            (None, None)
            if log_likelihood == -math.inf
            else (label, log_likelihood - _background_log_likelihood(token))
        )

    def _spans(
        self, text: str, base_matches: list[tuple[str, re.Match]]
    ) -> Iterator[_Span]:
        covered = bytearray(len(text))
        for kind, match in base_matches:
            covered[match.start() : match.end()] = b"\1" * len(match[0])
            yield _Span(kind, *match.span(), *self._best_format(match["value"]))
        for token in _TOKEN_PATTERN.finditer(text):
            if (
                _MIXED_CHARS_PATTERN.search(token[0])
                and 0 in covered[token.start() : token.end()]
            ):
                label, score = self._best_format(token[0])
                if label is not None and score >= self.min_score:
                    yield _Span(INFERRED_KIND, *token.span(), label, score)

    def __call__(self, texts: pa.Array) -> list:
        spans_by_row = map(self._spans, as_list(texts), _find_base_matches(texts))
        return [[sorted(spans, key=lambda span: span.start) for spans in spans_by_row]]


def scan_secrets(
    docs: DataFrame, formats: Mapping[str, CredentialFormat], min_score: float = 8.0
) -> DataFrame:
    """Add ``secrets``: spans ``(kind, start, end, format, score)`` sorted by start, then by kind in the order below.

    - ``assign``, ``access`` and ``hex`` are full matches of the base rules and are always reported.
    - ``inferred`` spans are other tokens of 16 or more characters, excluding plain words, that reach ``min_score``.

    The score is the log-likelihood ratio between the best-matching format and the background model of non-secret
    tokens. ``format`` and ``score`` are null if no format accepts the credential. A null or empty text has no spans.
    Duplicate rows, extra columns and empty tables follow the package conventions.
    """
    output_schema = "secrets array<struct<kind: string, start: int, end: int, format: string, score: double>>"
    return add_derived_columns(docs, _SecretScanner(formats, min_score), output_schema)
