"""Exact Jaccard comparison within groups of shingle sets, partitioned by size band into bounded tiles."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.llm.batches import map_groups
from fieldsky.llm.words import counts_to_offsets
from fieldsky.operators.relational import join_salted, with_shuffle_hint
from fieldsky.session import written_out

_BLOCK_SHINGLES = 250_000
# Sentinel clique id for a block whose sets may belong to any clique. Cliques with multiple sets have negative ids.
_MIXED = 0


def compute_bitmap_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one XOR bitmap per set as a row of 64-bit words. Each shingle flips the bit indexed by its hash.

    Shared shingles cancel out, so the Hamming distance between two signatures is at most the size of the
    symmetric difference of their sets.
    """
    n_bits = max(64, 1 << int(sizes.mean()).bit_length())
    bit_indices = np.repeat(np.arange(len(sizes)) * n_bits, sizes) + (
        shingles & (n_bits - 1)
    )
    parity_bits = (
        np.bincount(bit_indices, minlength=len(sizes) * n_bits).astype(np.uint8) & 1
    )
    return np.packbits(parity_bits).view(np.uint64).reshape(len(sizes), -1)


def overlap_upper_bounds(
    signatures: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size of the probe set with each candidate set."""
    hamming_distances = np.bitwise_count(
        signatures[candidates] ^ signatures[probe]
    ).sum(axis=1, dtype=np.int64)
    return np.minimum(
        (sizes[probe] + sizes[candidates] - hamming_distances) // 2,
        np.minimum(sizes[probe], sizes[candidates]),
    )


def _intersection_sizes(
    probe_set: np.ndarray, candidate_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of the sorted ``probe_set`` with each candidate set."""
    candidate_shingles = np.concatenate(candidate_sets)
    is_shared = (
        probe_set.take(probe_set.searchsorted(candidate_shingles), mode="clip")
        == candidate_shingles
    )
    return np.add.reduceat(
        is_shared,
        counts_to_offsets([len(shingles) for shingles in candidate_sets])[:-1],
        dtype=np.int64,
    )


@dataclass(frozen=True)
class _TileComparer:
    min_percent: int

    def __call__(self, tile: pa.Table) -> list:
        set_ids, copies, sizes, in_high_block = (
            tile[name].to_numpy()
            for name in ("set_id", "copies", "n_shingles", "facing")
        )
        shingles = tile["shingles"].combine_chunks().flatten().to_numpy()
        sets = np.split(shingles, np.cumsum(sizes)[:-1])
        signatures = compute_bitmap_signatures(shingles, sizes)
        earlier_groups = [
            frozenset(groups) for groups in tile["earlier_groups"].to_pylist()
        ]
        cliques = tile["clique"].to_numpy()
        tile_key = tile["tile"][0].as_py()
        roots = cliques.copy()
        n_links = np.zeros(len(set_ids), np.int64)
        high_block_rows = np.flatnonzero(in_high_block)

        def filter_similar(
            probe: int, candidates: np.ndarray, overlaps: np.ndarray
        ) -> np.ndarray:
            return candidates[
                100 * overlaps
                >= self.min_percent * (sizes[probe] + sizes[candidates] - overlaps)
            ]

        for probe in np.flatnonzero(~in_high_block):
            candidates = (
                np.arange(probe + 1, len(set_ids))
                if tile_key["low"] == tile_key["high"]
                else high_block_rows
            )
            candidates = candidates[cliques[candidates] != cliques[probe]]
            prefiltered = filter_similar(
                probe,
                candidates,
                overlap_upper_bounds(signatures, sizes, probe, candidates),
            )
            # Deduplicate pairs: two sets that share several groups are compared only in the first one.
            to_verify = [
                row
                for row in prefiltered.tolist()
                if earlier_groups[probe].isdisjoint(earlier_groups[row])
            ]
            if to_verify and len(
                matches := filter_similar(
                    probe,
                    np.array(to_verify),
                    _intersection_sizes(sets[probe], [sets[row] for row in to_verify]),
                )
            ):
                n_links[matches] += copies[probe]
                n_links[probe] += copies[matches].sum()
                roots[np.isin(roots, roots[matches])] = roots[probe]
        return [values[n_links > 0] for values in (set_ids, cliques, roots, n_links)]


def _size_band(size: Column, min_percent: int) -> Column:
    """Return the log-scale size band of a set.

    Bands are slightly wider than the maximum size ratio of two similar sets, so matches are at most one band apart.
    """
    return F.floor(F.log(size) / math.log(101 / min_percent)).cast("int")


def _plan_group_blocks(members_df: DataFrame, block_sets: int) -> DataFrame:
    """Return the set ``count`` and ``shelves``, or ``(band, clique, blocks)`` buckets, of each group of 2+ sets.

    A clique that exceeds one block within a band gets a dedicated bucket. The band's other sets share a mixed one.
    """
    fill_ratio = F.greatest(
        F.col("count") / block_sets, F.col("load") / _BLOCK_SHINGLES
    )
    bucket = F.struct("band", "clique", F.ceil(fill_ratio).cast("int").alias("blocks"))
    return (
        members_df.groupBy(
            "group", "band", F.least("clique", F.lit(_MIXED)).alias("clique")
        )
        .agg(
            F.count("*").alias("count"),
            F.sum(F.least("n_shingles", F.lit(_BLOCK_SHINGLES))).alias("load"),
        )
        .groupBy(
            "group",
            "band",
            F.when(fill_ratio > 1, F.col("clique")).otherwise(_MIXED).alias("clique"),
        )
        .agg(F.sum("count").alias("count"), F.sum("load").alias("load"))
        .select("group", "count", bucket.alias("shelf"))
        .groupBy("group")
        .agg(F.sum("count").alias("count"), F.collect_list("shelf").alias("shelves"))
        .filter(F.col("count") > 1)
    )


def _assign_to_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate each member to every tile that pairs its block with a block in the same or an adjacent band.

    Pairs of blocks dedicated to the same clique are skipped.
    """

    def make_block_key(bucket: Column, block_index: Column) -> Column:
        return F.struct(
            bucket.band.alias("band"),
            bucket.clique.alias("clique"),
            block_index.alias("number"),
        )

    def list_block_keys(bucket: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), bucket.blocks - 1),
            lambda block_index: make_block_key(bucket, block_index),
        )

    def matches_member(bucket: Column) -> Column:
        return (bucket.band == F.col("band")) & (
            (bucket.clique == F.col("clique")) | (bucket.clique == _MIXED)
        )

    def needs_comparison(bucket: Column) -> Column:
        return (F.abs(bucket.band - member_bucket.band) <= 1) & (
            (bucket.clique != member_bucket.clique) | (bucket.clique == _MIXED)
        )

    member_bucket = F.col("home")
    partner_block = F.col("partner")
    member_block = make_block_key(
        member_bucket, F.pmod(F.hash("set_id"), member_bucket.blocks)
    )
    tile_key = F.struct(
        "group",
        F.least(member_block, partner_block).alias("low"),
        F.greatest(member_block, partner_block).alias("high"),
    )
    return (
        members_df.withColumn("home", F.array_min(F.filter("shelves", matches_member)))
        .withColumn(
            "partner",
            F.explode(
                F.flatten(
                    F.transform(F.filter("shelves", needs_comparison), list_block_keys)
                )
            ),
        )
        .select(
            tile_key.alias("tile"),
            (member_block > partner_block).alias("facing"),
            *("set_id", "clique", "copies", "n_shingles", "earlier_groups", "shingles"),
        )
    )


def compare_in_tiles(
    sets_df: DataFrame, groups_df: DataFrame, min_percent: int, block_sets: int
) -> DataFrame:
    """Find links between different cliques within each group, aggregated as ``(set_id, clique, root, n_links)``.

    ``sets_df`` has ``(set_id, copies, shingles)`` and ``groups_df`` has ``(set_id, clique, n_shingles, groups)``,
    with sorted arrays. Each group's size bands are split into blocks of about ``block_sets`` sets, and a tile is a
    pair of blocks, so task size stays bounded regardless of group size. A bitmap filter prunes candidate pairs
    before any arrays are intersected.

    Individual pairs are never emitted. For each linked set, a tile reports the total ``copies`` of its matches as
    ``n_links``, and the representative clique of its connected component within the tile as ``root``.
    """
    members_df = groups_df.select(
        "*", F.posexplode("groups").alias("place", "group")
    ).select(
        *("set_id", "clique", "n_shingles", "group"),
        F.slice("groups", 1, F.col("place")).alias("earlier_groups"),
        _size_band(F.col("n_shingles"), min_percent).alias("band"),
    )
    block_plan_df = written_out(_plan_group_blocks(members_df, block_sets))
    group_sizes_df = block_plan_df.select("group", "count")
    joined_df = join_salted(
        members_df,
        block_plan_df.drop("count"),
        ["group"],
        "inner",
        F.hash("set_id"),
        rows_per_key=group_sizes_df,
    )
    tiled_df = _assign_to_tiles(
        joined_df.join(
            with_shuffle_hint(sets_df.select("set_id", "copies", "shingles")), "set_id"
        )
    )
    return map_groups(
        tiled_df,
        ["tile"],
        _TileComparer(min_percent),
        "set_id long, clique long, root long, n_links long",
    )
