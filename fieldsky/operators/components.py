"""Connected components of a graph represented as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.session import written_out


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_edges_df = edges_df.filter(F.col("a") != F.col("b"))
    return non_loop_edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest seeded hash among itself and its neighbours."""

    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("order"),
            F.col(node_col).alias("node"),
        )

    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("ticket"),
    )
    return candidates_df.groupBy("node").agg(F.min("ticket")["node"].alias("component"))


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(leaders_df.toDF("a", "leader_a"), "a")
        .join(leaders_df.toDF("b", "leader_b"), "b")
        .select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the edges ``(a, b)``. A component's ID is one of its nodes.

    Nodes with only self-loops are omitted. Each iteration merges every node into a pseudo-randomly chosen
    neighbour, which shrinks the graph by a constant fraction regardless of topology (Bögeholz, Brand and
    Todor 2020), so even a long chain takes a logarithmic number of iterations over a shrinking edge set.
    """
    edges_df = written_out(_normalize_edges(edges_df))
    leader_dfs = []
    while not edges_df.isEmpty():
        leader_dfs.append(written_out(_choose_leaders(edges_df, seed=len(leader_dfs))))
        edges_df = written_out(
            _normalize_edges(_contract_edges(edges_df, leader_dfs[-1]))
        )

    labels_df = leader_dfs.pop() if leader_dfs else edges_df.toDF("node", "component")
    for leaders_df in reversed(leader_dfs):
        labels_df = leaders_df.join(
            labels_df.toDF("component", "merged_into"), "component", "left"
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return labels_df
