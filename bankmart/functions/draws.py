"""Deterministic pseudorandom column expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


@dataclass(frozen=True, eq=False)
class DeterministicRandom:
    """Per-row pseudorandom values, generated by hashing the seed, the row ID and a draw name.

    Unlike `rand()`, values do not depend on partitioning or row order, so they are stable across task retries.
    Draws with different names are independent.
    """

    row_id: Column
    seed: int

    def fraction(self, name: str) -> Column:
        """Return a uniformly distributed value in [0, 1)."""
        hash_value = F.xxhash64(
            F.lit(f"{self.seed}/{name}"), self.row_id.cast("bigint")
        )
        return F.shiftrightunsigned(hash_value, 64 - _FRACTION_BITS) / float(
            2**_FRACTION_BITS
        )

    def chance(self, name: str, probability: float) -> Column:
        return self.fraction(name) < probability

    def integer(self, name: str, low: int, high: Column | int) -> Column:
        """Return a uniformly distributed integer from `low` to `high`, inclusive."""
        return F.floor(self.fraction(name) * (high - low + 1)) + low
