"""Find cliques of near-duplicates, whose links can be proved and counted without pairwise comparison.

If two sets contain ``a`` and ``b`` of a centroid's ``c`` shingles, they share at least ``a + b - c``. Testing that
bound against the similarity threshold splits into one condition per set, so all sets that satisfy it are linked.
This holds for any centroid. A good one, such as a cluster's majority shingles, only makes the clique larger.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.llm.expressions import array_sum
from fieldsky.operators.relational import join_lookup, with_shuffle_hint
from fieldsky.session import written_out


def _compute_centroids(cell_counts: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each cluster's cells with over 50% average coverage, and their total size as ``centre_size``."""
    totals = cell_counts.groupBy("clique", "cell").agg(
        F.sum("held").alias("held"), F.count("*").alias("holders")
    )
    # Every member has shingles in the cell that identifies its cluster, so the maximum is the cluster size.
    cluster_sizes = totals.groupBy("clique").agg(F.max("holders").alias("members"))
    return (
        totals.join(with_shuffle_hint(cells), "cell")
        .join(with_shuffle_hint(cluster_sizes), "clique")
        .filter(2 * F.col("held") > F.col("size") * F.col("members"))
        .select(
            "clique",
            "cell",
            F.sum("size").over(Window.partitionBy("clique")).alias("centre_size"),
        )
    )


def find_cliques(sets: DataFrame, cells: DataFrame, min_percent: int) -> DataFrame:
    """Return ``(set_id, clique)`` for the sets close to a centroid. Any two sets in the same clique are linked.

    ``cells`` has the ``size`` of each ``cell``, a disjoint group of frequent shingles with a non-negative id. ``sets``
    has ``set_id``, ``n_shingles`` and ``holdings``, the set's shingle count per cell as ``(held, cell)``. Sets whose
    highest count is in the same cell form a cluster with one centroid. Clique ids are negative.
    """
    cell_counts = sets.filter(
        100 * array_sum(F.col("holdings.held")).cast("long")
        >= min_percent * F.col("n_shingles")
    )
    cell_counts = cell_counts.select(
        "set_id",
        "n_shingles",
        (-1 - F.array_max("holdings").cell).alias("clique"),
        F.inline("holdings"),
    )
    min_overlap = 2 * F.col("held") - F.col("centre_size")
    return (
        join_lookup(
            cell_counts,
            written_out(_compute_centroids(cell_counts, cells)),
            ["clique", "cell"],
            "inner",
        )
        .groupBy("set_id", "n_shingles", "clique", "centre_size")
        .agg(F.sum("held").alias("held"))
        .filter(
            (100 + min_percent) * min_overlap >= 2 * min_percent * F.col("n_shingles")
        )
        .select("set_id", "clique")
    )


def with_clique(sets: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add each set's ``clique``. An unassigned set becomes a singleton clique identified by its ``set_id``."""
    return sets.join(with_shuffle_hint(cliques), "set_id", "left").withColumn(
        "clique", F.coalesce("clique", "set_id")
    )
