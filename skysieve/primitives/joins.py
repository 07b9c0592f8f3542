"""Joins for large fact tables with skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.primitives.blocks import time_block
from skysieve.primitives.running import with_running_aggregate
from skysieve.session import BROADCAST_ROWS, checkpoint, get_tuning_setting

NUM_SALT_BUCKETS = 64

# Number of most frequent join keys to salt. Any other key holds less than 0.1% of the rows.
HOT_KEYS = 1_000


def salt(spread: Column | str) -> Column:
    """Hash ``spread``, a column that varies within a key, into `NUM_SALT_BUCKETS` buckets."""
    return F.pmod(F.hash(spread), F.lit(NUM_SALT_BUCKETS))


class Lookup:
    """A narrow table with few rows per key, checkpointed and counted once for reuse in joins."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = checkpoint(rows)
        self.size = self.rows.count()


def join_lookup(
    facts: DataFrame,
    lookup: Lookup | DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: Column | str | None = "timestamp",
    where: Column | None = None,
) -> DataFrame:
    """Join facts to a lookup table, using a broadcast or salted join to avoid skew.

    A small lookup is broadcast, so the facts are not shuffled. Otherwise the most frequent keys
    are salted by ``spread``, and their lookup rows are replicated for each salt bucket; pass
    None if no key can be hot. ``how`` must be an inner or left join type, and ``where`` is an
    additional join condition.
    """
    lookup = lookup if isinstance(lookup, Lookup) else Lookup(lookup)
    lookup_df = lookup.rows
    if lookup.size <= get_tuning_setting(facts.sparkSession, BROADCAST_ROWS):
        lookup_df = F.broadcast(lookup_df)
    elif spread is not None:
        key_counts = (
            facts.groupBy(*keys).agg(F.count("*").alias("_hot")).orderBy(F.desc("_hot"))
        )
        hot_keys = F.broadcast(checkpoint(key_counts.limit(HOT_KEYS)))
        num_salts = F.when(F.isnull("_hot"), 1).otherwise(NUM_SALT_BUCKETS)
        fact_salt = salt(spread) % num_salts
        lookup_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        facts, lookup_df = (
            df.join(hot_keys, list(keys), "left").select(
                *df.columns, salt_expr.alias("_salt")
            )
            for df, salt_expr in ((facts, fact_salt), (lookup_df, lookup_salts))
        )
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = reduce(
        and_, (F.col(key) == F.col(alias) for key, alias in key_aliases.items())
    )
    condition = keys_match if where is None else keys_match & where
    joined = facts.join(lookup_df.withColumnsRenamed(key_aliases), condition, how)
    return joined.drop("_salt", *key_aliases.values())


def join_as_of(
    facts: DataFrame, changes: DataFrame, range_join_threshold: int = 24
) -> DataFrame:
    """Join each fact to its satellite's latest change at or before the fact's timestamp.

    Both sides need satellite_id and timestamp, which together must be unique in ``changes``.
    Facts before the first change get nulls. A range join is used if no satellite has more than
    ``range_join_threshold`` changes. Otherwise the two sides are unioned and the changes are
    forward-filled in time order.
    """
    changes = checkpoint(changes)
    if (
        changes.groupBy("satellite_id")
        .count()
        .filter(F.col("count") > range_join_threshold)
        .isEmpty()
    ):
        return _join_as_of_by_range(facts, changes)
    return _join_as_of_by_forward_fill(facts, changes)


def _join_as_of_by_range(facts: DataFrame, changes: DataFrame) -> DataFrame:
    valid_to = F.lead("timestamp").over(
        Window.partitionBy("satellite_id").orderBy("timestamp")
    )
    intervals = changes.withColumn("_until", valid_to).withColumnRenamed(
        "timestamp", "_since"
    )
    event_time = F.col("timestamp")
    is_effective = (event_time >= F.col("_since")) & (
        F.isnull("_until") | (event_time < F.col("_until"))
    )
    joined = join_lookup(facts, intervals, ["satellite_id"], "left", where=is_effective)
    return joined.drop("_since", "_until")


def _join_as_of_by_forward_fill(facts: DataFrame, changes: DataFrame) -> DataFrame:
    payload_cols = [
        name for name in changes.columns if name not in ("satellite_id", "timestamp")
    ]
    change_structs = changes.select(
        "satellite_id",
        "timestamp",
        F.struct("timestamp", *payload_cols).alias("change"),
    )
    timeline = facts.unionByName(change_structs, allowMissingColumns=True)
    filled = with_running_aggregate(
        timeline.withColumn("_is_fact", F.isnull("change")),
        F.max,
        ["change"],
        keys=["satellite_id"],
        order=["timestamp", "_is_fact"],
        bucket=time_block(facts),
    )
    effective_values = [
        F.col("change_so_far")[name].alias(name) for name in payload_cols
    ]
    return filled.filter("_is_fact").select(*facts.columns, *effective_values)
