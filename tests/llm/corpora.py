"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"

_LANGUAGE_VOCABULARIES = {
    "xa": ("the of and to in is".split(), "th er an on ing st ble tion ou wh".split()),
    "xb": (
        "der und die mit für ein".split(),
        "sch ung keit ü ä ch ge ver tz pf".split(),
    ),
    "xc": ("и в не на что он".split(), "ов ст ни ра ко ли ен пр то ска".split()),
}
LANGUAGES = tuple(_LANGUAGE_VOCABULARIES)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "same row twice",
    "same row twice",
    "İstanbul ΟΔΟΣ é ǅ 😀😀 漢字 no break\x1cfile\x00nul\x85next",
    "it's  <|endoftext|> we'll\n\n\n 1,234.5 ?. a.b, Z!  ",
    "a" * 30_000,
    "7 " * 10_000,
)


def generate_text(seed: int, n_words: int = 120, language: str = "xa") -> str:
    """Generate seeded random text from a synthetic language's stop words and syllables."""
    rng, (stop_words, syllables) = random.Random(seed), _LANGUAGE_VOCABULARIES[language]

    def generate_word() -> str:
        stem = (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        return stem + rng.choices(["", ",", "."], [16, 1, 2])[0]

    return " ".join(generate_word() for _ in range(n_words))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    records = (
        dict(zip(("doc_id", "text", "lang"), row), n_chars=len(row[1] or ""))
        for row in rows
    )
    return table(spark, DOCUMENTS_SCHEMA, records).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns with the given names to test name collisions, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys((*column_names, "odd.name"), F.lit("clash")))
