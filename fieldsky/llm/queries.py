"""Predefined ``query(spark, folder)`` jobs. Each runs one operator over a corpus and returns one row per document.

Large results, such as token ids, are reported as digests so that two runs can be compared cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsky.llm import bpe, jaccard, pii, secret_scan
from fieldsky.llm.decontamination import find_contamination
from fieldsky.llm.expressions import format_spans
from fieldsky.llm.language import fit_dictionaries, identify_language
from fieldsky.llm.licenses import scan_licenses
from fieldsky.llm.quality_model import fit_quality_model, grade_quality
from fieldsky.llm.quality_rules import apply_quality_rules, fit_language_profiles
from fieldsky.llm.sources import BYTE_BPE_RANKS, WORD_BPE, Corpus, get_tokenizer_path
from fieldsky.llm.token_store import write_token_store
from fieldsky.session import new_scratch_path

JUNK, TOXIC, GOOD = range(3)


def _is_held_out() -> Column:
    """Return a predicate for the third of the ids held out from training. It is null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _held_out_flag() -> Column:
    return F.coalesce(_is_held_out(), F.lit(False)).alias("held_out")


def _span_summary_columns(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return columns for the base span count per kind, the base span digest, and all spans formatted as text."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [*map(count_spans, kinds), digest, format_spans(spans).alias("spans")]


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Detect credentials in each document using the base rules and formats inferred from their matches."""
    docs = Corpus(spark, folder).documents()
    formats = secret_scan.fit_formats(
        secret_scan.extract_labelled_credentials(docs),
        secret_scan.generate_synthetic_credentials(),
    )
    base_spans = F.filter(
        "secrets", lambda span: span.kind != secret_scan.INFERRED_KIND
    )
    summary_columns = _span_summary_columns(
        F.col("secrets"), base_spans, secret_scan.BASE_KINDS
    )
    return secret_scan.scan_secrets(docs, formats).select("doc_id", *summary_columns)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language using dictionaries fitted without the ``held_out`` documents."""
    docs = Corpus(spark, folder).documents()
    return identify_language(
        docs, fit_dictionaries(docs.filter(~_is_held_out()))
    ).select(
        "doc_id",
        _held_out_flag(),
        "lang_pred",
        F.col("margin").alias("score"),
        "rejected",
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade on the ordinal scale junk, toxic, good, and whether it is likely good."""
    corpus = Corpus(spark, folder)
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = (
        F.when(quality == 0, JUNK)
        .when(toxic == 1, TOXIC)
        .when((quality == 1) & (toxic == 0), GOOD)
    )
    model = fit_quality_model(
        corpus.documents(),
        corpus.labels().filter(~_is_held_out()).withColumn("grade", grade),
    )
    return grade_quality(corpus.documents(), model, min_grade=GOOD).select(
        "doc_id", _held_out_flag(), "expected_grade", "tail_probability", "kept"
    )


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store the corpus as token ids, and read back each document's start offset, length and checksum."""
    docs = Corpus(spark, folder).documents()
    path = new_scratch_path(spark, "tokens")
    stored_df = write_token_store(
        docs, path, get_tokenizer_path(WORD_BPE), end_id=1
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 85% Jaccard similarity of 4-word shingles."""
    return jaccard.jaccard_join(
        Corpus(spark, folder).documents(), shingle_words=4, min_percent=85
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark: matched word count, matched items and spans."""
    corpus = Corpus(spark, folder)
    return find_contamination(corpus.documents(), corpus.benchmark()).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.array_join(
            F.transform("hits", lambda span: F.concat_ws(":", span.start, span.end)),
            ",",
        ).alias("spans"),
    )


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_rank_file(get_tokenizer_path(BYTE_BPE_RANKS))
    return bpe.round_trip(Corpus(spark, folder).documents(), vocabulary).select(
        *("doc_id", "n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition counts, distances to the nearest language profile, and ``kept`` flag."""
    docs = Corpus(spark, folder).documents()
    return apply_quality_rules(
        docs.select("doc_id", "text"), fit_language_profiles(docs)
    ).drop("text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document using the base rules and a classifier trained on labeling function votes."""
    docs = Corpus(spark, folder).documents()
    summary_columns = _span_summary_columns(
        F.col("pii"), F.filter("pii", lambda span: span.base), pii.BASE_KINDS
    )
    return pii.find_pii(docs, pii.fit_pii_model(docs)).select(
        "doc_id", *summary_columns
    )


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best-matching license and all licenses detected in it."""
    scanned_df = scan_licenses(Corpus(spark, folder).documents())
    return scanned_df.select(
        "doc_id",
        "license",
        "dice",
        F.array_join("licenses.license", ",").alias("licenses"),
    )
