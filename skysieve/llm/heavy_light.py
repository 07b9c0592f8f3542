"""Size-aware inverted lists for a Jaccard join: subsets for small sets, shingles for large ones.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", 2018. With
every set sorted by ascending shingle frequency, two similar sets have their first common shingle
within a short prefix, and their second within a prefix that is one shingle longer.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.llm.frames import saved


def build_inverted_lists(
    sets: DataFrame, threshold: Fraction, boundary: int | None = None
) -> DataFrame:
    """Index distinct sets (set_id, shingles) so that any two similar sets share a ``key``.

    A set smaller than ``boundary`` is light: it is indexed by the two-shingle subsets of its
    prefix, whose lists are short. A heavy set would have too many subsets, so it is indexed by
    each shingle of its prefix. A light set is also indexed that way if it could match a heavy one.

    Each entry has the set's ``size``, its ``rarity`` (mean inverse shingle frequency), and its
    ``reach``: the size of the largest set it can match if the key is their first overlap.
    """
    prefixes = saved(_build_prefixes(sets, threshold))
    if threshold <= Fraction(1, 2):
        # Distinct similar sets are only guaranteed two common shingles at thresholds above 0.5.
        boundary = 0
    elif boundary is None:
        boundary = choose_size_boundary(prefixes)

    entry_cols = ["set_id", "size", "rarity"]
    shingles = prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))
    remaining = F.col("n_shared") - F.col("place")
    heavy = shingles.select(
        F.col("shingle").alias("key"),
        *entry_cols,
        _max_partner_size(remaining, threshold),
    )
    heavy = heavy.filter(F.greatest("size", "reach") >= boundary)
    pairs = shingles.filter(F.col("size") < boundary)
    pairs = pairs.withColumn("earlier", F.explode(F.slice("prefix", 1, F.col("place"))))
    subset_key = F.xxhash64("earlier", "shingle").alias("key")
    light = pairs.select(
        subset_key, *entry_cols, _max_partner_size(remaining + 1, threshold)
    )
    return heavy.union(light).filter(F.col("reach") >= _min_overlap(threshold))


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the power of two below which subset keys are estimated to be cheaper than shingles.

    The cost of a set is its number of keys times the list length. That length is measured among
    sets of similar size, for the most frequent prefix shingle and for a subset containing it.
    """
    prefix_len = F.size("prefix").cast("long")
    last_shingle = F.element_at("prefix", -1)
    strategies = F.array(
        F.struct(F.lit(False), last_shingle, prefix_len),
        F.struct(
            F.lit(True),
            F.xxhash64(F.col("prefix")[0], last_shingle),
            prefix_len * (prefix_len - 1) / 2,
        ),
    )
    size_bucket = F.floor(F.log2("size")).alias("octave")
    keys = prefixes.select(
        size_bucket, F.inline(strategies).alias("light", "key", "keys")
    )
    list_costs = keys.groupBy("octave", "light", "key").agg(
        (F.sum("keys") * F.count("*")).alias("cost")
    )
    savings = list_costs.groupBy("octave").agg(F.expr("sum(if(light, -cost, cost))"))
    boundary, total_saving, best_saving = 0, 0.0, 0.0
    for exponent, bucket_saving in sorted(savings.collect()):
        total_saving += bucket_saving
        if total_saving >= best_saving:
            boundary = 2 ** (exponent + 1)
            best_saving = total_saving
    return boundary


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each set's prefix. Shingles unique to a set count toward its length but are omitted."""
    postings = sets.withColumn("size", F.size("shingles").cast("long"))
    postings = postings.select("set_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = saved(postings.groupBy("shingle").count().filter("count > 1"))
    by_set = postings.join(frequencies, "shingle").groupBy("set_id", "size")
    shared = by_set.agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
            "ordered"
        ),
        F.count("*").alias("n_shared"),
        (1 - F.sum(1 - 1 / F.col("count")) / F.col("size")).alias("rarity"),
    )
    slack = F.col("n_shared") - _min_overlap(threshold)
    prefix = F.slice("ordered", 1, (slack + 2).cast("int"))
    return shared.filter(slack >= 0).withColumn("prefix", prefix).drop("ordered")


def _min_overlap(threshold: Fraction) -> Column:
    return F.expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )


def _max_partner_size(overlap: Column, threshold: Fraction) -> Column:
    max_size_sum = F.floor(
        overlap * (threshold.numerator + threshold.denominator) / threshold.numerator
    )
    return (max_size_sum - F.col("size")).alias("reach")
