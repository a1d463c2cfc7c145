"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage consumes the previous stage's output, and all but the last preserve the input schema. Every stage handles
null, empty and very long texts, duplicate rows, nulls in other columns and empty tables, as described in its
docstring. Input columns are never overwritten by an operator's output columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsky.llm import bpe
from fieldsky.llm.decontamination import find_contamination
from fieldsky.llm.expressions import redact_spans
from fieldsky.llm.jaccard import drop_near_duplicates
from fieldsky.llm.language import fit_dictionaries, identify_language
from fieldsky.llm.secret_scan import (
    fit_formats,
    extract_labelled_credentials,
    generate_synthetic_credentials,
    scan_secrets,
)
from fieldsky.llm.sources import BYTE_BPE_RANKS, Corpus, get_tokenizer_path
from fieldsky.session import new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _wrap_document(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a ``document`` struct, so operators cannot overwrite its columns."""
    return docs.select("text", F.struct("*").alias("document"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not clearly match a labelled language, including null texts and texts with no letters.

    Unlabelled documents can be kept. If no document is labelled, no language is known and the result is empty.
    """
    return (
        identify_language(_wrap_document(docs), fit_dictionaries(docs))
        .filter(~F.col("rejected"))
        .select("document.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Exact duplicate rows are deduplicated too. Null texts and texts with no words are not clustered and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark items. Null and empty texts are kept."""
    scanned_df = find_contamination(
        _wrap_document(docs), Corpus(spark, sf_dir).benchmark()
    )
    return scanned_df.filter(~F.col("contaminated")).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No rows are dropped; documents without credentials are unchanged."""
    scanned_df = scan_secrets(
        _wrap_document(docs),
        fit_formats(
            extract_labelled_credentials(docs), generate_synthetic_credentials()
        ),
    )
    redacted_df = scanned_df.withColumn(
        "text", redact_spans(F.make_valid_utf8("text"), F.col("secrets"))
    )
    redacted_document = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    document = F.when(F.size("secrets") > 0, redacted_document).otherwise(
        F.col("document")
    )
    return redacted_df.select(document.alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``n_tokens`` and packed ``token_ids``. A null text has no tokens."""
    vocabulary = bpe.Vocabulary.from_rank_file(get_tokenizer_path(BYTE_BPE_RANKS))
    return bpe.encode(docs, vocabulary).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids"
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in shared scratch storage."""
    docs = Corpus(spark, sf_dir).documents()
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
