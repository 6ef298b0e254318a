"""Train/test splits and cross-validation folds that do not depend on partitioning.

Randomness comes from a seeded hash of the ticket key, so every split is a
pure function of the data.  Exact ranks use the balanced global numbering of
``ranking`` instead of a window over a whole class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.hashing import DEFAULT_SEED, hash_prefix_int, seeded_hash
from ticketlens.operators.joins import join_keys
from ticketlens.operators.ranking import mark_first


def _hash_level(hashed: str) -> Column:
    """The first four hex digits: 65,536 levels of about equal size."""
    return F.coalesce(F.substring(hashed, 1, 4), F.lit(""))


def stratified_split(df: DataFrame, label: str, test_share: float = 0.2, id_col: str = "incident_id",
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Within each class of ``n_c`` rows ranked by seeded hash, the first ``ceil(test_share * n_c)`` are 'test'."""
    keyed = df.withColumn("__h", seeded_hash(id_col, seed))
    marked = mark_first(keyed, [label], _hash_level("__h"), [F.col("__h"), F.col(id_col)],
                        lambda n: F.ceil(n * F.lit(test_share)), "__test")
    return marked.withColumn("split", F.when(F.col("__test"), "test").otherwise("train")).drop("__h", "__test")


def stratified_folds(df: DataFrame, label: str, k: int = 3, id_col: str = "incident_id",
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Fold = rank within class (by seeded hash) modulo ``k``; fold sizes per class differ by at most one.

    Rows are ranked within their class and hash level; counts per level say how many rows come before.
    """
    keyed = df.withColumn("__h", seeded_hash(id_col, seed)).withColumn("__level", _hash_level("__h"))
    level = Window.partitionBy(label, "__level")
    ranked = keyed.withColumn("__rank", F.row_number().over(level.orderBy("__h", id_col)) - 1)
    counts = keyed.groupBy(label, "__level").agg(F.count(F.lit(1)).alias("__c"))
    earlier = Window.partitionBy(label).orderBy("__level").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "__level", F.coalesce(F.sum("__c").over(earlier), F.lit(0)).alias("__before"))
    placed = join_keys(ranked, offsets, [label, "__level"])
    return placed.withColumn("fold", ((F.col("__before") + F.col("__rank")) % k).cast("int")).drop(
        "__h", "__level", "__rank", "__before"
    )


def random_split(df: DataFrame, test_share: float = 0.2, id_col: str = "incident_id",
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """'test' when the hash prefix falls below ``test_share * 2^32``: no shuffle at all."""
    threshold = F.lit(test_share * 4294967296.0)
    return df.withColumn("split", F.when(hash_prefix_int(id_col, seed) < threshold, "test").otherwise("train"))


def chronological_split(df: DataFrame, ts_col: str = "open_time", id_col: str = "incident_id",
                        train_share: float = 0.8) -> DataFrame:
    """The first ``floor(train_share * n)`` rows by time (nulls last), then id, are 'train'."""
    ended = F.lit("9999-12-31").cast("timestamp")
    marked = mark_first(df, [], F.coalesce(F.date_trunc("hour", F.col(ts_col)), ended),
                        [F.col(ts_col).asc_nulls_last(), F.col(id_col).asc_nulls_last()],
                        lambda n: F.floor(n * F.lit(train_share)), "__train")
    return marked.withColumn("split", F.when(F.col("__train"), "train").otherwise("test")).drop("__train")
