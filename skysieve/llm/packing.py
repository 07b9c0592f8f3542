"""Hierarchical best-fit packing of pieces into sequences of a fixed capacity."""

from bisect import bisect_left, insort
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.llm.frames import saved


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    *,
    group_size: int = 50_000,
    fan_in: int = 16,
    min_fill_ratio: float = 0.99,
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned into groups of about ``group_size``, and each group is packed by
    best-fit decreasing. Bins that reach ``min_fill_ratio`` become sequences. The rest are the items
    of the next level, which has ``fan_in`` times fewer groups unless that would overfill them. Only
    ids and lengths pass through the levels; other columns, such as tokens, are joined back once.

    Every row is placed exactly once, including duplicates, and sequences have no gaps. A null
    length is treated as 0, and a piece over the capacity gets its own sequence. Sequence ids are
    arbitrary. Existing columns with the output names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    size = F.greatest(F.col("length").cast("long"), F.lit(0)).alias("size")
    item_id = F.monotonically_increasing_id().alias("item")
    indexed = saved(pieces.select(item_id, size, F.struct("*").alias("row")))

    items = indexed.select("item", "size")
    n_items = indexed.count()
    levels = []
    target_groups = max(1, ceil(n_items / group_size))
    while True:
        n_groups = max(target_groups, ceil(n_items / group_size))
        levels.append(saved(_pack_level(items, capacity, n_groups, len(levels))))
        is_underfull = (F.col("item") == F.col("bin")) & (
            F.col("fill") < min_fill_ratio * capacity
        )
        items = (
            levels[-1].filter(is_underfull).select("item", F.col("fill").alias("size"))
        )
        if target_groups == 1 or (n_items := items.count()) < 2:
            break
        target_groups = ceil(target_groups / fan_in)

    placements = reduce(_compose_placements, reversed(levels)).select(
        "item", "bin", "offset"
    )
    packed = indexed.join(placements, "item")
    return packed.select("row.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's n_tokens, concatenated ids and piece start offsets."""
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list("offset")).alias("boundaries"),
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item to the fullest bin it fits in, and return each item's bin and offset.

    A bin is identified by the index of its first item.
    """
    bins = np.zeros(len(sizes), np.int64)
    offsets = np.zeros(len(sizes), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    for item, size in enumerate(sizes):
        best_fit = bisect_left(free_spaces, size)
        if best_fit == len(free_spaces):
            bin_id, free_space = item, capacity
        else:
            free_space = free_spaces[best_fit]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[best_fit]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    return bins, offsets


def _pack_level(
    items: DataFrame, capacity: int, n_groups: int, level: int
) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        ids = group["item"].to_numpy()
        sizes = group["size"].to_numpy()
        bins, offsets = pack_best_fit(sizes.tolist(), capacity)
        fills = np.bincount(bins, sizes).astype(np.int64)
        return pa.table(
            {"item": ids, "bin": ids[bins], "offset": offsets, "fill": fills[bins]}
        )

    bucketed = items.withColumn(
        "group", F.pmod(F.xxhash64("item", F.lit(level)), F.lit(n_groups))
    )
    return bucketed.groupBy("group").applyInArrow(
        pack_group, "item long, bin long, offset long, fill long"
    )


def _compose_placements(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Remap the bins and offsets in ``lower`` using the placement of those bins in ``upper``."""
    bin_placements = upper.selectExpr(
        "item AS bin", "bin AS outer_bin", "offset AS outer_offset"
    )
    return lower.join(bin_placements, "bin", "left").select(
        "item",
        F.coalesce("outer_bin", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("outer_offset", F.lit(0))).alias("offset"),
    )
