"""Deterministic random sampling.

``rand(seed)`` depends on partitioning and row order, so it changes when a task is retried
after a shuffle. These expressions hash a seed, a salt and the row key instead.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def validate_probability(probability: float, name: str = "probability") -> None:
    """Raise ValueError if the probability is outside [0, 1]."""
    if not 0 <= probability <= 1:
        raise ValueError(f"{name} is {probability}, outside 0 to 1")


class RandomSampler:
    """Deterministic per-row sampler keyed by ``key``. Different salts give independent samples."""

    def __init__(self, seed: int, *key: Column | str) -> None:
        self._seed = F.lit(seed).cast("long")
        self._key = key

    def bits(self, salt: str) -> Column:
        """Return 64 random bits as a long."""
        return F.xxhash64(self._seed, F.lit(salt), *self._key)

    def unit(self, salt: str) -> Column:
        """Sample uniformly from [0, 1)."""
        return F.shiftrightunsigned(self.bits(salt), 11) * 2.0**-53

    def uniform(self, salt: str, low: float, high: float) -> Column:
        """Sample uniformly between ``low`` and ``high``."""
        return self.unit(salt) * (high - low) + low

    def normal(self, salt: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(F.log1p(-self.unit(f"{salt} radius")) * -2.0)
        angle = self.uniform(f"{salt} angle", 0.0, math.tau)
        return radius * F.cos(angle) * stddev + mean

    def chance(self, salt: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability."""
        validate_probability(probability)
        return self.unit(salt) < probability

    def choice(self, salt: str, weights: Mapping[str, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        sample = self.uniform(salt, 0.0, sum(weights.values()))
        cum_weights = accumulate(weights.values())
        return F.coalesce(
            *(
                F.when(sample <= bound, name)
                for name, bound in zip(weights, cum_weights)
            )
        )
