"""Deterministic pseudorandom draws based on a hash of a row's values.

Unlike ``rand``, they are reproducible across partitionings and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(seed: int, *cols: Column | str) -> Column:
    """Draw from the uniform distribution on the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12) + 0.5) / float(
        2**52
    )


def exponential_draw(seed: int, *cols: Column | str) -> Column:
    """Draw from an exponential with mean 1. Divided by n, it is distributed like the minimum of n such draws."""
    return -F.log(uniform_draw(seed, *cols))
