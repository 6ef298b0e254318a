"""Leaderboards of models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.metrics import binary_metrics, macro_metrics

METRICS = ["accuracy", "precision", "recall", "f1"]


def leaderboard(scored: DataFrame, multiclass: bool, label: str = "label", rows: str | None = None) -> DataFrame:
    """One row per model: accuracy, precision, recall and F1 on train and on test.

    ``scored`` holds (model, split, label, prediction) rows; metrics are one
    grouped aggregation, pivoted to train_* / test_* columns.  Column ``rows``,
    if named, says how many rows each one stands for.
    """
    metric = macro_metrics if multiclass else binary_metrics
    per = metric(scored, ["model", "split"], label=label, rows=rows)
    aggs = []
    for split in ["train", "test"]:
        for m in METRICS:
            aggs.append(F.max(F.when(F.col("split") == split, F.col(m))).alias(f"{split}_{m}"))
    return per.groupBy("model").agg(*aggs)


def order_models(df: DataFrame, names: Sequence[str]) -> DataFrame:
    order = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    return df.orderBy(F.try_element_at(order, F.col("model")))
