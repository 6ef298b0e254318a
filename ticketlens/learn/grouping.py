"""Training tables for trees in which rows with equal features are counted, not repeated.

Trees only compare a number with a few thresholds, so its values are first
put into bins of about equal size, as many as the finest tree can tell apart.
Tickets described by a few categories and one number then share a bounded
number of feature vectors, however many tickets there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer, QuantileDiscretizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The largest number of bins in the search grids.
BINS = 128
#: Equal rows are kept as up to so many rows that share their number.  Drawing rows at random for each tree then still
#: draws parts of a large group, and any smallest leaf up to this size keeps its meaning.
COPIES = 8


def fit_bins(train: DataFrame, columns: Sequence[str]) -> tuple[Bucketizer, dict[str, str]]:
    """The stage that puts numbers into bins, and the name of the binned column for each of ``columns``."""
    binned = {c: f"{c}_bin" for c in columns}
    found = QuantileDiscretizer(numBuckets=BINS, inputCols=list(binned), outputCols=list(binned.values()), handleInvalid="keep").fit(train)
    return found, binned


def most_rows(rows: DataFrame, keys: Sequence[str]) -> int:
    """About how many rows ``grouped_rows`` has at most."""
    return rows.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0] * COPIES


def counted_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` and ``n``, the number of rows that have them."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def grouped_rows(rows: DataFrame, keys: Sequence[str], n: str | None = None) -> DataFrame:
    """``keys`` and ``rows``: up to ``COPIES`` rows for each distinct one, which say how many rows they stand for.

    Column ``n``, if named, says how many rows each given one stands for.
    """
    counts = rows.groupBy(*keys).agg((F.sum(n) if n else F.count(F.lit(1))).alias("__n"))
    copies = F.least("__n", F.lit(COPIES))
    return counts.select(*keys, (F.col("__n") / copies).alias("rows"), F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("__copy")).drop("__copy")
