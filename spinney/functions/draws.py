"""Hash-based random values keyed by row, deterministic for a given seed across retries and repartitioning."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sin, sqrt, xxhash64


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform sample from the open interval (0, 1), independent across seeds, salts and keys."""
    hash_value = xxhash64(lit(f"{seed}:{salt}"), *keys)
    return (shiftrightunsigned(hash_value, 12) + 0.5) / float(2**52)


def normal_pair(seed: int, salt: str, *keys: Column | str) -> tuple[Column, Column]:
    """Return two independent standard normal samples using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(seed, f"{salt} radius", *keys)))
    angle = math.tau * uniform(seed, f"{salt} angle", *keys)
    return radius * cos(angle), radius * sin(angle)
