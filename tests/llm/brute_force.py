"""Brute-force, single-machine reference implementations of the corpus operators."""

import base64
import hashlib
import re
import string
from collections import Counter
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import tiktoken

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Span = tuple[str, int, int]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def listed(spans: Sequence[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _spans(text: str | None, rules: Sequence[tuple]) -> list[Span]:
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]


def secret_spans(text: str | None) -> list[Span]:
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, lambda match: len(match[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
    ]
    return sorted(_spans(text, rules), key=lambda span: span[1])


def find_pii_spans(text: str | None) -> list[Span]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(char) for char in match[0] if char.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return _spans(text, rules)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of length ``size``. A shorter, non-empty sequence yields a single shingle."""
    return [
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
        if words
    ]


def compute_jaccard_components(
    rows: Sequence[tuple[int, str | None]], shingle_size: int, min_percent: int
) -> list[tuple[int, int, int, int]]:
    """Compare all pairs and return each row's ID, shingle count, component ID (minimum reachable ID) and degree."""
    shingle_sets = [
        set(
            make_shingles(
                words_of((text or "").translate(_ASCII_LOWERCASE_MAP)), shingle_size
            )
        )
        for _, text in rows
    ]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= min_percent * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    labels = [doc_id for doc_id, _ in rows]
    while (
        next_labels := [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ) != labels:
        labels = next_labels
    return [
        (row[0], len(shingles), label, len(neighbors))
        for row, shingles, label, neighbors in zip(
            rows, shingle_sets, labels, adjacency
        )
    ]


def compute_contamination(
    texts: Sequence[str | None], items: Sequence[tuple[int, str | None]]
) -> list[tuple]:
    """Return each text's word count, matched word count, matched item count, item ID digest and contamination flag."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_MAP),
        )

    inverted_index: dict[tuple, set[str]] = {}
    for item_id, text in items:
        for ngram in make_shingles(tokenize(text), 13):
            inverted_index.setdefault(ngram, set()).add(str(item_id))
    results = []
    ngram_sizes = set(map(len, inverted_index))
    for words in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := inverted_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        is_contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= len(
            words
        )
        results.append(
            (
                len(words),
                len(hit_positions),
                len(matched_ids),
                sha256(",".join(sorted(matched_ids))),
                is_contaminated,
            )
        )
    return results


def base_quality(text: str | None) -> tuple:
    """Return counts of words, word characters, symbols, duplicate lines and repeated words, plus the failure flag."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = make_shingles(words, 5)
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_bpe_from(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
