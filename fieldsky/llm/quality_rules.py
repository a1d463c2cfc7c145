"""Quality rules based on repetition counts and the distance between a text's histograms and language profiles."""

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsky.llm.batches import add_derived_columns, map_batches, iter_slices
from fieldsky.llm.expressions import whole_text
from fieldsky.llm.sampling import MAX_LABELS
from fieldsky.llm.words import TokenizedTexts, as_bytes, normalise_words, split_words
from fieldsky.operators.relational import top_n_per_key

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = b".,;:!?\"'()-"
# Characters are classified by the first byte of their UTF-8 encoding.
_CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r\x0b\x0c",
    "newline": b"\n",
    "sentence mark": _PUNCTUATION,
    "symbol": _SYMBOLS,
    "other mark": string.punctuation.encode().translate(None, _PUNCTUATION + _SYMBOLS),
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "wide mark": b"\xc2\xe2\xef",
    "accented Latin": bytes(range(0xC3, 0xCE)),
    "other alphabet": bytes(range(0xCE, 0xE2)),
    "East Asian": bytes(range(0xE3, 0xEF)),
    "supplementary": bytes(range(0xF0, 0xF5)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in class_bytes for class_bytes in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    np.int64,
)
_TOTAL_WORDS_KEY = "all words"
_REPEAT_NGRAM_SIZE = 5
_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reference_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageProfile:
    """Character class and common word distributions of a language. The last word bin covers all other words."""

    class_shares: np.ndarray
    common_words: tuple[str, ...]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text.

    The base rules are ``min_words`` and ``max_repeat_percent``. The distances are computed only for texts that reach
    ``min_chars_compared`` and ``min_words_compared`` respectively. Short texts are still subject to sampling noise,
    so the squared distance thresholds are raised by ``noise_allowance`` times the expected divergence of a random
    sample with the same word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_chars_compared: int = 80
    min_words_compared: int = 30
    max_char_distance: float = 0.2
    max_word_distance: float = 0.33
    noise_allowance: float = 1.5


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: np.ndarray
) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of counts and a reference distribution."""
    observed_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mixture = (observed_probs + reference_probs) / 2

    def kl_divergence(probs: np.ndarray) -> np.ndarray:
        return (
            probs
            * np.log2(
                np.divide(probs, mixture, out=np.ones_like(mixture), where=probs > 0)
            )
        ).sum(axis=1)

    return np.sqrt(
        np.clip(
            (kl_divergence(observed_probs) + kl_divergence(reference_probs)) / 2, 0, 1
        )
    )


def _count_char_classes(texts: list[bytes]) -> np.ndarray:
    return (
        np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in texts
            ]
        )
        @ _BYTE_CLASS_MATRIX
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield character class and word counts per language, pre-aggregated over each slice of texts."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_slices(texts):
                words = split_words(texts[row_slice])
                totals = [
                    *_count_char_classes(as_bytes(texts[row_slice])).sum(axis=0),
                    len(words.codes),
                ]
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for is_word, features, counts in (
                    (False, [*_CHARACTER_CLASSES, _TOTAL_WORDS_KEY], totals),
                    (True, normalise_words(words.vocabulary), word_counts),
                ):
                    yield [
                        pa.repeat(language, len(counts)),
                        pa.repeat(is_word, len(counts)),
                        features,
                        counts,
                    ]


def fit_language_profiles(
    docs: DataFrame,
    common_words: int = 40,
    min_words: int = 500,
    max_languages: int = MAX_LABELS,
) -> dict[str, LanguageProfile]:
    """Fit a profile for each ``lang`` value that has at least ``min_words`` words across all its documents.

    Rows with a null language are ignored. Frequency ties among the common words are broken lexicographically.
    """
    labelled_df = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), whole_text().alias("text")
    )
    counts_df = (
        map_batches(
            labelled_df,
            _count_features,
            "lang string, is_word boolean, feature string, n long",
        )
        .where(F.col("feature") != "")
        .groupBy("lang", "is_word", "feature")
        .agg(F.sum("n").alias("n"))
    )
    top_n = max(common_words, len(_CHARACTER_CLASSES) + 1)
    top_features_df = top_n_per_key(
        counts_df, ["lang", "is_word"], [F.desc("n"), "feature"], top_n
    )
    totals_by_lang = defaultdict(dict)
    words_by_lang = defaultdict(dict)
    for language, is_word, feature, count, rank in sorted(
        top_features_df.limit(2 * top_n * max_languages + 1).collect()
    ):
        if not is_word or rank <= common_words:
            (words_by_lang if is_word else totals_by_lang)[language][feature] = count
    if len(totals_by_lang.keys() | words_by_lang.keys()) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")

    def build_profile(totals: dict[str, int], words: dict[str, int]) -> LanguageProfile:
        class_counts = np.array([totals[name] for name in _CHARACTER_CLASSES])
        word_counts = np.array(
            [*words.values(), totals[_TOTAL_WORDS_KEY] - sum(words.values())]
        )
        return LanguageProfile(
            class_counts / class_counts.sum(),
            tuple(words),
            word_counts / word_counts.sum(),
        )

    return {
        language: build_profile(totals, words_by_lang[language])
        for language, totals in totals_by_lang.items()
        if totals[_TOTAL_WORDS_KEY] >= max(1, min_words)
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


@dataclass(frozen=True)
class _QualityRuleEvaluator:
    references: Mapping[str, LanguageProfile]
    limits: QualityThresholds

    @cached_property
    def _common_words(self) -> pa.Array:
        return pa.array(
            sorted(
                {
                    word
                    for profile in self.references.values()
                    for word in profile.common_words
                }
            ),
            pa.string(),
        )

    def _word_histograms(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """For each profile, yield per-text counts of its common words, with a last bin for all other words."""
        word_indices = (
            pc.index_in(normalise_words(words.vocabulary), self._common_words)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        text_indices = words.owners[word_indices >= 0]
        word_indices = word_indices[word_indices >= 0]
        for profile in self.references.values():
            n_bins = len(profile.word_shares)
            bins = pc.index_in(
                self._common_words, pa.array(profile.common_words, pa.string())
            ).fill_null(n_bins - 1)
            flat_indices = text_indices * n_bins + bins.to_numpy()[word_indices]
            counts = np.bincount(
                flat_indices, minlength=len(words.counts) * n_bins
            ).reshape(-1, n_bins)
            counts[:, -1] = words.counts - counts[:, :-1].sum(axis=1)
            yield counts

    def _nearest_reference(
        self, class_counts: np.ndarray, words: TokenizedTexts
    ) -> tuple[np.ndarray, list]:
        """Return whether each text diverges from every profile, and the language and distances of the nearest one."""
        if not self.references:
            return np.zeros(len(class_counts), bool), [[None] * len(class_counts)] * 3
        thresholds = self.limits
        rows = np.arange(len(class_counts))

        def compute_distances(
            counts: np.ndarray, probs: np.ndarray, min_count: int, max_distance: float
        ) -> list[np.ndarray]:
            """Return each text's distance (NaN if it is too short) and its ratio to the noise-adjusted threshold."""
            distances = np.where(
                counts.sum(axis=1) >= max(1, min_count),
                jensen_shannon_distance(counts, probs),
                np.nan,
            )
            sampling_noise = (np.count_nonzero(probs) - 1) / (
                8 * math.log(2) * np.maximum(words.counts, 1)
            )
            return [
                distances,
                np.nan_to_num(
                    distances
                    / np.sqrt(
                        max_distance**2 + thresholds.noise_allowance * sampling_noise
                    )
                ),
            ]

        char_distance, char_ratio, word_distance, word_ratio = np.stack(
            [
                compute_distances(
                    class_counts,
                    profile.class_shares,
                    thresholds.min_chars_compared,
                    thresholds.max_char_distance,
                )
                + compute_distances(
                    histogram,
                    profile.word_shares,
                    thresholds.min_words_compared,
                    thresholds.max_word_distance,
                )
                for profile, histogram in zip(
                    self.references.values(), self._word_histograms(words)
                )
            ],
            axis=1,
        )
        max_ratio = np.maximum(char_ratio, word_ratio)
        nearest = max_ratio.argmin(axis=0)
        distances = [
            distance[nearest, rows] for distance in (char_distance, word_distance)
        ]
        languages = pa.array(
            np.array(list(self.references), object)[nearest],
            mask=np.isnan(distances).all(axis=0),
        )
        return max_ratio[nearest, rows] > 1, [
            languages,
            *(pa.array(distance, from_pandas=True) for distance in distances),
        ]

    def __call__(self, texts: pa.Array) -> list:
        words = split_words(texts)
        encoded = as_bytes(texts)
        class_counts = _count_char_classes(encoded)
        counts_by_class = dict(zip(_CHARACTER_CLASSES, class_counts.T))
        word_chars = (
            class_counts.sum(axis=1)
            - counts_by_class["space"]
            - counts_by_class["newline"]
        )
        n_repeat_words = np.bincount(
            words.owners[words.repeated(_REPEAT_NGRAM_SIZE)], minlength=len(texts)
        )
        failed = words.counts < self.limits.min_words
        failed |= 100 * n_repeat_words > self.limits.max_repeat_percent * words.counts
        diverges, reference_columns = self._nearest_reference(class_counts, words)
        base_columns = [
            words.counts,
            word_chars,
            counts_by_class["symbol"],
            list(map(_count_duplicate_lines, encoded)),
            n_repeat_words,
            failed,
        ]
        return [*base_columns, ~failed & ~diverges, *reference_columns]


def apply_quality_rules(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the base rule counts, the distances to the nearest language profile, and the ``kept`` flag.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points and ``n_symbols`` the characters
    ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in 5-grams that occur more than once. ``base_failed`` flags texts that are too short or too repetitive.
    Any other text is kept if both its histograms are close enough to those of some profile, so a wrong or missing
    language label does not affect the result. ``reference_lang`` is the nearest language, with ties broken by name.

    ``char_distance`` and ``word_distance`` are null, and cannot reject a text, if it is too short to compare or
    there are no profiles. A null or empty text has no words and is rejected. Duplicate rows, extra columns and empty
    tables follow the package conventions.
    """
    return add_derived_columns(
        docs, _QualityRuleEvaluator(profiles, thresholds), _OUTPUT_SCHEMA
    )
