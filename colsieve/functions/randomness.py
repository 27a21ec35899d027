"""Deterministic pseudorandom numbers derived from a seed and a row key.

Unlike `rand`, they are unaffected by partitioning, row order and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Generate 64 random bits per key. Each salt gives an independent stream for the same seed."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Generate a uniformly distributed value in [0, 1) per key."""
    return shiftrightunsigned(random_bits(seed, salt, *key_cols), 11) / float(2**53)
