"""Blockwise scanning of inverted lists, without collecting a list or expanding it into pairs."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.llm.batches import positions_within_groups
from skysieve.llm.components import connected_components, with_component
from skysieve.llm.frames import saved, with_salted_aggregate
from skysieve.primitives.components import label_components

# A set's weight is its shingle count. This floor limits the sets per block as well as the shingles.
_MIN_WEIGHT = 512

# Number of inverted lists whose overlaps are summed in one matrix product.
_LISTS_PER_BATCH = 2048


def find_set_components(
    sets: DataFrame, postings: DataFrame, share: Fraction, block_sets: int
) -> DataFrame:
    """Return the connected components of similar sets that have a common key in ``postings``.

    ``share`` is the Jaccard threshold. Sets are grouped by ``home``, the lowest-rarity set in any
    of their lists, which puts near-duplicates together. Groups are split into blocks, and a task
    compares the sets of two blocks (a tile). First, each block of an oversized group is compared
    with the group's first block. That connects a large cluster of near-duplicates in linear time,
    and its members need not be compared again. Then all other blocks sharing a list are compared.
    """
    block_weight = block_sets * _MIN_WEIGHT
    members = _members(postings)
    oversized = saved(
        _split_by_weight(members, "home", block_weight).filter("parts > 1")
    )
    initial_components = members.select("set_id", "home").limit(0)
    if not oversized.isEmpty():
        initial_components = connected_components(
            _links(_assign_first_block_tiles(oversized), sets, share)
        )
        members = with_component(members, "set_id", initial_components)
        members = with_salted_aggregate(
            members, "component", "total", F.sum, "weight", "set_id"
        )
        large_component = F.struct(
            F.col("total").alias("weight"), F.col("component").alias("id")
        )
        large_component = F.when(
            F.col("total") > block_weight / 4, large_component
        ).alias("mass")
        members = saved(members.select("set_id", "home", "weight", large_component))
    edges = _links(
        _assign_cross_block_tiles(postings, members, block_weight), sets, share
    )
    return connected_components(edges.union(initial_components))


def find_similar_pairs(
    sets: DataFrame, postings: DataFrame, share: Fraction, block_sets: int
) -> DataFrame:
    """Return every similar pair of sets a < b, with the sizes of their intersection and union."""
    tiles = _assign_cross_block_tiles(
        postings, _members(postings), block_sets * _MIN_WEIGHT
    )
    return _links(tiles, sets, share, spanning=False).distinct()


def _members(postings: DataFrame) -> DataFrame:
    """Return each indexed set's ``home`` and ``weight``, with a null ``mass`` (large component)."""
    with_home = with_salted_aggregate(
        postings, "key", "home", F.min, F.struct("rarity", "set_id"), "set_id"
    )
    weight = F.greatest(F.max("size"), F.lit(_MIN_WEIGHT)).alias("weight")
    members = saved(
        with_home.groupBy("set_id").agg(F.min("home")["set_id"].alias("home"), weight)
    )
    return members.withColumn(
        "mass", F.lit(None).cast("struct<weight: long, id: long>")
    )


def _split_by_weight(
    members: DataFrame, group_col: str, block_weight: int
) -> DataFrame:
    """Hash-partition each group into ``parts`` blocks of at most about ``block_weight`` each."""
    totals = with_salted_aggregate(
        members, group_col, "total", F.sum, "weight", "set_id"
    )
    with_parts = totals.withColumn("parts", F.ceil(F.col("total") / block_weight))
    return with_parts.withColumn("part", F.pmod(F.hash("set_id"), "parts"))


def _assign_first_block_tiles(oversized: DataFrame) -> DataFrame:
    in_first_block = (F.col("part") == 0) | (F.col("set_id") == F.col("home"))
    parts = F.when(in_first_block, F.sequence(F.lit(1), F.col("parts") - 1)).otherwise(
        F.array("part")
    )
    assignments = oversized.select("set_id", "home", F.explode(parts).alias("part"))
    return assignments.select("set_id", F.struct("home", "part").alias("tile"))


def _assign_cross_block_tiles(
    postings: DataFrame, members: DataFrame, block_weight: int
) -> DataFrame:
    """Assign sets that share an inverted list and might match to the tile for their two blocks.

    Blocks of a list's largest component appear on only one side of the join, so they are never
    compared with each other.
    """
    # Set ids are non-negative, so the negative component keys never collide with home keys.
    groups = members.withColumn("family", F.coalesce(-1 - F.col("mass.id"), "home"))
    block = F.struct("family", "part").alias("block")
    blocks = _split_by_weight(groups, "family", block_weight).select(
        "set_id", "mass", block
    )
    entries = postings.join(blocks, "set_id").groupBy("key", "block", "mass")
    entries = entries.agg(
        F.collect_list("set_id").alias("sets"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    entries = saved(
        with_salted_aggregate(entries, "key", "greatest", F.max, "mass", "block")
    )
    entries = entries.withColumn("scans", F.expr("mass IS NULL OR mass != greatest"))
    join_condition = """a.key = b.key AND a.size <= b.reach AND b.size <= a.reach
        AND (a.mass IS NULL OR NOT a.mass <=> b.mass)
        AND (NOT b.scans OR a.block < b.block OR a.block = b.block AND size(a.sets) > 1)"""
    pairs = (
        entries.filter("scans")
        .alias("a")
        .join(entries.alias("b"), F.expr(join_condition))
    )
    return pairs.selectExpr(
        "struct(least(a.block, b.block), greatest(a.block, b.block)) AS tile",
        "explode(concat(a.sets, b.sets)) AS set_id",
    ).distinct()


def _links(
    tiles: DataFrame, sets: DataFrame, share: Fraction, spanning: bool = True
) -> DataFrame:
    """Compare each tile's sets exactly, and return the similar pairs or their spanning forest."""
    columns = ["a", "b"] if spanning else ["a", "b", "intersection", "union"]

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        ids = tile["set_id"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        intersection = _count_overlaps(shingles.flatten().to_numpy(), sizes)
        union = sizes[:, None] + sizes - intersection
        is_similar = intersection * share.denominator >= union * share.numerator
        a, b = np.nonzero(is_similar & (ids[:, None] < ids))
        if spanning:
            return pa.table(list(label_components(ids[a], ids[b])), columns)
        return pa.table([ids[a], ids[b], intersection[a, b], union[a, b]], columns)

    with_shingles = tiles.join(sets.select("set_id", "shingles"), "set_id")
    # Hash collisions are harmless: colliding tiles are compared as one, which finds the same pairs.
    by_tile = with_shingles.withColumn("tile", F.xxhash64("tile")).groupBy("tile")
    return by_tile.applyInArrow(
        compare_tile, ", ".join(f"{name} long" for name in columns)
    )


def _count_overlaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of sets by scanning a tile's inverted lists."""
    order = np.argsort(shingles, kind="stable")
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    shingles = shingles[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    lengths = np.diff(starts, append=len(shingles))
    shared_lists = np.flatnonzero(lengths > 1)
    # Lists with the same first set mostly hold the same sets, so sorting keeps the matrices small.
    shared_lists = shared_lists[np.argsort(set_indices[starts[shared_lists]])]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for batch_start in range(0, len(shared_lists), _LISTS_PER_BATCH):
        batch = shared_lists[batch_start : batch_start + _LISTS_PER_BATCH]
        entries = np.repeat(starts[batch], lengths[batch]) + positions_within_groups(
            lengths[batch]
        )
        batch_sets, row_indices = np.unique(set_indices[entries], return_inverse=True)
        incidence = np.zeros((len(batch_sets), len(batch)), np.float32)
        incidence[row_indices, np.repeat(np.arange(len(batch)), lengths[batch])] = 1
        overlaps[np.ix_(batch_sets, batch_sets)] += (incidence @ incidence.T).astype(
            np.int64
        )
    return overlaps
