"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` (the smallest id reached) for every id in ``links`` (columns ``a, b``).

    Every round takes the smallest label among the neighbours and then the
    label of that label, so long chains shorten quickly.  Labels are
    checkpointed each round; none of them passes through the driver.
    """
    checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")).checkpoint()
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, F.col("id") == F.col("a"), "left").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("c"))
        targets = nearer.select(F.col("id").alias("t"), F.col("c").alias("tc"))
        moved = nearer.join(targets, F.col("c") == F.col("t"), "left").select(
            "id", "old", F.least("c", "tc").alias("component")).checkpoint()
        labels = moved.select("id", "component")
        if moved.where("component != old").isEmpty():
            return labels
