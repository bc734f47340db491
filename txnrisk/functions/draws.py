"""Deterministic pseudo-random values derived by hashing a row's key with a seed.

A task retried after executor loss produces the same values, regardless of row order or partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

# Beyond this count the Poisson tail probability is smaller than the resolution of the uniform samples.
_LARGEST_DRAW = 18


def random_bits(num_bits: int, key: Column | str, *seeds: Column | int) -> Column:
    """Return a pseudo-random integer in [0, 2**num_bits - 1]."""
    return shiftrightunsigned(
        xxhash64(*(lit(seed).cast("bigint") for seed in seeds), key), 64 - num_bits
    )


def uniform(key: Column | str, *seeds: Column | int) -> Column:
    """Return a uniform sample from [0, 1)."""
    return random_bits(53, key, *seeds) / 2.0**53


def times_drawn(key: Column | str, *seeds: Column | int) -> Column:
    """Return how often a row occurs in a bootstrap sample. Sampling from Poisson(1) avoids needing the row count."""
    uniform_sample = uniform(key, *seeds)
    cdf = math.exp(-1)
    count_expr = when(uniform_sample < cdf, 0)
    for count in range(1, _LARGEST_DRAW):
        cdf += math.exp(-1) / math.factorial(count)
        count_expr = count_expr.when(uniform_sample < cdf, count)
    return count_expr.otherwise(_LARGEST_DRAW)
