"""Deterministic sampling based on a hash of the row key.

``DataFrame.sample`` and ``rand`` depend on partitioning. Hash-based draws are reproducible across
reruns, file layouts and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook.functions.numbers import ColumnOrName

DRAW_RANGE = 2**32

# The probability that a Poisson(1) count exceeds this is below the resolution of a 32-bit draw.
_MAX_POISSON_COUNT = 12


def hash_draw(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return the first 8 hex digits of the MD5 of ``seed|salt|key|...`` as an integer below 2**32.

    Using MD5 lets an auditor reproduce the draw in any database.
    """
    return F.conv(_md5_prefix(keys, seed, salt), 16, 10).cast("bigint")


def is_sampled(keys: Sequence[str], fraction: float, seed: int, salt: str) -> Column:
    """Check whether the draw is below ``fraction`` of its range; larger fractions only add keys."""
    threshold = math.floor(Fraction(str(fraction)) * DRAW_RANGE)
    # Fixed-width hex strings sort in numeric order, so no conversion is needed.
    return (
        _md5_prefix(keys, seed, salt) <= f"{threshold - 1:08x}"
        if threshold
        else F.lit(False)
    )


def uniform(*cols: ColumnOrName) -> Column:
    """Hash ``cols`` to a uniform double in [0, 1); cheaper than ``hash_draw``, but not portable."""
    return F.pmod(F.xxhash64(*cols), F.lit(DRAW_RANGE)) / DRAW_RANGE


def poisson_count(uniform_draw: Column) -> Column:
    """Convert a uniform double to a Poisson(1) count by inverse transform sampling."""
    indicators = []
    cdf = 0.0
    for count in range(_MAX_POISSON_COUNT):
        cdf += math.exp(-1) / math.factorial(count)
        indicators.append((uniform_draw >= cdf).cast("int"))
    return sum(indicators, F.lit(0))


def _md5_prefix(keys: Sequence[str], seed: int, salt: str) -> Column:
    hash_input = F.concat_ws(
        "|", F.lit(f"{seed}|{salt}"), *(F.col(key).cast("string") for key in keys)
    )
    return F.substring(F.md5(hash_input), 1, 8)
