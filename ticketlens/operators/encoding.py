"""Feature encodings fitted on training rows and applied to any rows.

Each fitted encoding is a small DataFrame (one row per feature level or per
feature), so it can be saved, inspected and joined back with a broadcast whose
size is bounded by the vocabulary, never by the ticket count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _long_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return (
        df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols])).alias("x"))
        .select("x.feature", "x.value")
        .filter(F.col("value").isNotNull())
    )


def fit_frequency_encoding(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, value, n_rows, share): a level's share of the feature's non-null train rows."""
    counts = _long_levels(train, cols).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = counts.groupBy("feature").agg(F.sum("n_rows").alias("__t"))
    return counts.join(F.broadcast(totals), "feature").select(
        "feature", "value", "n_rows", (F.col("n_rows") / F.col("__t")).alias("share")
    )


def apply_frequency_encoding(df: DataFrame, table: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Replace each category by its train share; null or unseen levels give 0."""
    out = df
    for c in cols:
        level = table.filter(F.col("feature") == c).select(F.col("value").alias(f"__v_{c}"), F.col("share").alias(f"__s_{c}"))
        out = out.join(F.broadcast(level), out[c].cast("string") == F.col(f"__v_{c}"), "left")
        out = out.withColumn(c + suffix, F.coalesce(F.col(f"__s_{c}"), F.lit(0.0))).drop(f"__v_{c}", f"__s_{c}")
    return out


def fit_one_hot_vocabulary(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per feature, sorted distinct non-null levels without the first (the reference level)."""
    levels = _long_levels(train, cols).distinct()
    # Ranking runs per feature over its distinct levels only.
    from pyspark.sql import Window

    w = Window.partitionBy("feature").orderBy("value")
    ranked = levels.withColumn("__i", F.row_number().over(w))
    return ranked.filter(F.col("__i") > 1).select(
        "feature", F.col("value").alias("level"), (F.col("__i") - 2).cast("int").alias("position")
    )


def fit_standardize(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, mean, std_pop, scale) over non-null train values; scale is 1 for a constant feature."""
    wide = train.agg(
        *[F.struct(F.lit(c).alias("feature"), F.avg(F.col(c).cast("double")).alias("mean"),
                   F.stddev_pop(F.col(c).cast("double")).alias("std_pop")).alias(c) for c in cols]
    )
    long = wide.select(F.explode(F.array(*cols)).alias("x")).select("x.*")
    scale = F.when((F.col("std_pop") == 0) | F.col("std_pop").isNull(), F.lit(1.0)).otherwise(F.col("std_pop"))
    return long.withColumn("scale", scale)


def class_weights(train: DataFrame, label: str, binary: bool) -> DataFrame:
    """Per class: rows, balanced weight n / (k n_c), and for binary labels the positive weight n_0 / n_1."""
    counts = train.filter(F.col(label).isNotNull()).groupBy(F.col(label).cast("int").alias("class_value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    totals = counts.agg(F.sum("n_rows").alias("n"), F.count(F.lit(1)).alias("k"),
                        F.sum(F.when(F.col("class_value") == 0, F.col("n_rows"))).alias("n0"),
                        F.sum(F.when(F.col("class_value") == 1, F.col("n_rows"))).alias("n1"))
    n, k = totals.select("n").scalar(), totals.select("k").scalar()
    n0, n1 = totals.select("n0").scalar(), totals.select("n1").scalar()
    positive = (
        F.when(F.col("class_value") == 0, F.lit(1.0)).when(F.col("class_value") == 1, F.try_divide(n0, n1).cast("double"))
        if binary
        else F.lit(None).cast("double")
    )
    return counts.select(
        "class_value",
        "n_rows",
        (n / (k * F.col("n_rows"))).cast("double").alias("balanced_weight"),
        positive.alias("positive_weight"),
    )
