"""Series keys: per-key work always runs partitioned by a key, even for one series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_KEY = "__series"


def with_series_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Grouped fits and windows need a key column; a single series gets a constant one."""
    keys = list(keys)
    if keys:
        return df, keys
    return df.withColumn(SERIES_KEY, F.lit(0)), [SERIES_KEY]


def drop_series_key(df: DataFrame) -> DataFrame:
    return df.drop(SERIES_KEY) if SERIES_KEY in df.columns else df


def key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
