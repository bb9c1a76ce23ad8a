"""Deterministic pseudo-random numbers derived from a seed and row keys.

Spark's ``sample`` and ``randomSplit`` draw per partition, so the same seed can
select different rows after a repartition.  Hashing the key instead makes the
draw a pure function of (seed, key): reproducible on any cluster layout, and a
plain filter that Catalyst can push and pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, *keys: str | Column) -> Column:
    """A double in [0, 1) that depends only on ``seed`` and ``keys``."""
    h = F.xxhash64(F.lit(seed).cast("long"), *keys)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)
