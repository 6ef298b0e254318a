"""Seeded, partitioning-independent hashes of ticket keys.

``h = md5(seed + ':' + key)`` as lower-case hex stands in for a random number
generator: it depends only on the key, so splits, folds and samples are the
same on any cluster, in any partitioning, and can be reproduced in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(col: str | Column, seed: int = DEFAULT_SEED) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(F.concat(F.lit(f"{seed}:"), c))


def hash_prefix_int(col: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """The first eight hex digits of the seeded hash as an integer in [0, 2^32)."""
    return F.conv(F.substring(seeded_hash(col, seed), 1, 8), 16, 10).cast("bigint")


def hash_fraction(col: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """The seeded hash mapped to [0, 1)."""
    return hash_prefix_int(col, seed).cast("double") / F.lit(4294967296.0)
