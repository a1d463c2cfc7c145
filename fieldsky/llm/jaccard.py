"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Length filtering alone would still compare every pair of similarly sized documents. Four steps prune the
candidates without dropping any link:

1. Prefilter: a text with too many unique shingles cannot match another. This eliminates most of a corpus.
2. Deduplication: identical shingle sets collapse into one row with a copy count.
3. Prefix filter: with shingles ordered rarest first, linked sets share one in their prefixes. Such sets form a group.
4. Cliques: near-duplicates close to their cluster's centroid are guaranteed to link, so are not compared pairwise.

The candidate groups are then compared in tiles, using bitmap signatures and exact intersection.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.llm.cliques import find_cliques, with_clique
from fieldsky.llm.expressions import whole_text
from fieldsky.llm.shingles import with_shingles
from fieldsky.llm.tiles import compare_in_tiles
from fieldsky.operators.components import connected_components
from fieldsky.operators.relational import (
    join_lookup,
    join_salted,
    with_shuffle_hint,
    temp_column_name,
)
from fieldsky.session import written_out

# The prefilter samples this multiple of the fraction of shingles by which a text may differ from a match.
_PREFILTER_MARGIN = 1.5


def _row_key() -> Column:
    """Build a key that distinguishes rows by id and text, and sorts by id with nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _count_unique_shingles(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute ``n_private``, a lower bound on the number of shingles unique to each text and its exact duplicates."""
    sample_fraction = min(1.0, _PREFILTER_MARGIN * (101 - min_percent) / 100)
    return (
        with_shingles(texts, shingle_words, sample_fraction)
        .select("text_hash", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("text_hash").alias("text_hash"), F.max("text_hash").alias("last_hash")
        )
        .filter(F.col("text_hash") == F.col("last_hash"))
        .groupBy("text_hash")
        .agg(F.count("*").alias("n_private"))
    )


def _prefilter_rows(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Return each row's key, set size and fingerprint, plus its shingles if it could match a different text."""
    texts = docs.select(
        _row_key().alias("row_key"),
        F.xxhash64("text").alias("text_hash"),
        whole_text().alias("text"),
    )
    unique_counts = written_out(
        _count_unique_shingles(texts, shingle_words, min_percent)
    )
    max_overlap = F.col("n_shingles") - F.coalesce("n_private", F.lit(0))
    is_candidate = (max_overlap > 0) & (
        100 * max_overlap >= min_percent * F.col("n_shingles")
    )
    return with_shingles(
        join_lookup(texts, unique_counts, ["text_hash"]), shingle_words
    ).select(
        "row_key",
        "n_shingles",
        "fingerprint",
        F.when(is_candidate, F.col("shingles")).alias("shingles"),
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return one row, with a ``set_id``, for each distinct shingle set that has duplicates or may have links."""
    return (
        rows.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.count("*").alias("copies"),
            F.min("row_key").alias("first_row"),
            F.first("shingles", ignorenulls=True).alias("shingles"),
        )
        .filter((F.col("copies") > 1) | F.col("shingles").isNotNull())
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.select("set_id", "n_shingles", F.explode("shingles").alias("shingle"))


def _find_shared_shingles(sets: DataFrame) -> DataFrame:
    """Return the shingles found in multiple sets, with the set ``count`` and the smallest set id as ``group``."""
    frequencies = (
        _build_postings(sets)
        .groupBy("shingle")
        .agg(F.count("*").alias("count"), F.min("set_id").alias("group"))
    )
    return frequencies.filter(F.col("count") > 1)


def _assign_candidate_groups(
    sets: DataFrame, shared_shingles: DataFrame, is_frequent: Column, min_percent: int
) -> DataFrame:
    """Assign each set its sorted candidate ``groups``, such that any two linked sets have a group in common.

    The rarest shingle that two linked sets share precedes the rest of their overlap, so only the prefix, the shingles
    followed by enough others to reach the threshold, is used. Each shingle's group is the smallest id of a set that
    contains it, so near-duplicates fall into a few groups instead of one per shingle. ``holdings`` counts the set's
    frequent shingles by group.
    """
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("count"), F.desc("group")
    )
    n_frequent = (
        F.sum(F.when(is_frequent, F.col("run")))
        .over(Window.partitionBy("set_id", "group"))
        .cast("int")
    )
    in_prefix = 100 * F.col("from_here_on") >= min_percent * F.col("n_shingles")
    return (
        join_salted(
            _build_postings(sets),
            with_shuffle_hint(shared_shingles),
            ["shingle"],
            "inner",
            F.hash("set_id"),
            shared_shingles.drop("group"),
        )
        .groupBy("set_id", "n_shingles", "count", "group")
        .agg(F.count("*").alias("run"))
        .withColumn("from_here_on", F.sum("run").over(frequency_window))
        .withColumn("held", n_frequent)
        .groupBy("set_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_set(F.when(in_prefix, F.col("group")))).alias(
                "groups"
            ),
            F.collect_set(
                F.when(
                    F.col("held") > 0, F.struct("held", F.col("group").alias("cell"))
                )
            ).alias("holdings"),
        )
        .filter(F.size("groups") > 0)
    )


def _compute_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each fingerprint's per-row ``n_links`` and the ``first_row`` of its connected component."""
    components = connected_components(
        links.select(F.col("clique").alias("a"), F.col("root").alias("b"))
    )
    cliques = written_out(
        sets.groupBy("clique")
        .agg(
            F.count("*").alias("count"),
            F.sum("copies").alias("rows"),
            F.min("first_row").alias("first_row"),
        )
        .join(components.toDF("clique", "component"), "clique", "left")
        .withColumn("component", F.coalesce("component", "clique"))
    )
    representatives = cliques.groupBy("component").agg(
        F.min("first_row").alias("first_row")
    )
    clique_labels = join_lookup(
        cliques.select("clique", "component", "rows"), representatives, ["component"]
    )
    clique_sizes = cliques.select("clique", "count")
    return (
        join_salted(
            sets.drop("first_row"),
            with_shuffle_hint(clique_labels),
            ["clique"],
            "inner",
            F.hash("set_id"),
            clique_sizes,
        )
        .join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .select(
            "fingerprint",
            "first_row",
            (F.coalesce("n_links", F.lit(0)) + F.col("rows") - 1).alias("n_links"),
        )
    )


def _assign_rows_to_components(
    docs: DataFrame, shingle_words: int, min_percent: int, block_sets: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be above 0 and at most 100 percent"
        )
    rows = written_out(_prefilter_rows(docs, shingle_words, min_percent))
    sets = written_out(_deduplicate_sets(rows))
    shared_shingles = written_out(_find_shared_shingles(sets))
    is_frequent = F.col("count") > block_sets
    groups = written_out(
        _assign_candidate_groups(sets, shared_shingles, is_frequent, min_percent)
    )
    cells = (
        shared_shingles.filter(is_frequent)
        .groupBy(F.col("group").alias("cell"))
        .agg(F.count("*").alias("size"))
    )
    cliques = written_out(find_cliques(groups, cells, min_percent))
    links = written_out(
        compare_in_tiles(sets, with_clique(groups, cliques), min_percent, block_sets)
    )
    components = written_out(
        _compute_components(with_clique(sets.drop("shingles"), cliques), links)
    )
    return join_lookup(rows.drop("shingles"), components, ["fingerprint"]).select(
        *("row_key", "n_shingles"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first_row", "row_key").alias("first_row"),
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_sets: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    ``n_links`` counts a row's matches, and ``component_id`` is the smallest id in its connected component,
    including its own. Shingles are compared by 64-bit hashes; everything else is exact.

    A text that is null or has no words has no shingles and no links. Long texts are not truncated. Duplicate
    rows link to each other, but sharing an id does not create a link. A null id is the component id only if the
    component has no other. Extra columns are ignored, and empty input returns no rows.
    """
    return _assign_rows_to_components(
        docs, shingle_words, min_percent, block_sets
    ).select(
        "row_key.doc_id",
        "n_shingles",
        F.col("first_row.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_sets: int = 256,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, with all its columns.

    Exactly one row is kept even if ids tie or rows are duplicated. Texts that are null or have no words are all kept.
    """
    key_col = temp_column_name()
    keep_col = temp_column_name()
    duplicate_keys = written_out(
        _assign_rows_to_components(docs, shingle_words, min_percent, block_sets)
        .filter(F.col("n_links") > 0)
        .groupBy(
            F.col("row_key").alias(key_col),
            (F.col("row_key") == F.col("first_row")).alias(keep_col),
        )
        .count()
        .filter(~F.col(keep_col) | (F.col("count") > 1))
        .drop("count")
    )
    flagged = join_lookup(
        docs.withColumn(key_col, _row_key()), duplicate_keys, [key_col]
    )
    deduplicated = flagged.filter(F.col(keep_col).isNull())
    if not duplicate_keys.filter(F.col(keep_col)).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(F.col(keep_col)).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, keep_col)
