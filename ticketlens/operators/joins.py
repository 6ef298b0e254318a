"""Equi-joins on key columns that are safe for self-derived DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``right`` onto ``left`` on ``keys``; null keys match each other.

    The right side's key columns are renamed first, so the join is never
    ambiguous even when both sides derive from the same DataFrame.
    """
    keys = list(keys)
    if not keys:
        return left.withColumn("__k", F.lit(0)).join(right.withColumn("__k", F.lit(0)), "__k", how).drop("__k")
    renamed = right.select(*[F.col(c).alias(f"__rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"__rk_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__rk_{k}" for k in keys])
