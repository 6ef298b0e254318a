"""Naive forecasts: yesterday's volume (backtest) and the last observed volume (forecast)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.keys import drop_series_key, with_series_key
from ticketlens.operators.volume import date_split, join_keys


def naive_backtest(series: DataFrame, keys: Sequence[str] = (), ratio: float = 0.8) -> DataFrame:
    """Per key, each test day after the first is forecast by the previous test day's volume.

    Train days are not used, so the first test day is not scored.  Returns
    ``n_scored`` and ``mae`` (null when nothing is scored).
    """
    keys = list(keys)
    split = date_split(series, keys, ratio)
    test, k = with_series_key(split.filter(F.col("split") == "test"), keys)
    w = Window.partitionBy(*k).orderBy("date")
    scored = drop_series_key(test.withColumn("forecast", F.lag("incident_volume", 1).over(w)))
    ok = F.col("forecast").isNotNull()
    per_key = scored.groupBy(*keys).agg(
        F.count_if(ok).cast("long").alias("n_scored"),
        F.avg(F.when(ok, F.abs(F.col("incident_volume") - F.col("forecast")).cast("double"))).alias("mae"),
    )
    # Keys whose test part is empty still get a row.
    all_keys = series.select(*keys).distinct() if keys else series.sparkSession.range(1).select()
    if keys:
        out = join_keys(all_keys, per_key, keys, "left")
        return out.select(*keys, F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"), "mae")
    return per_key.select(F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"), "mae")


def future_calendar(series: DataFrame, keys: Sequence[str] = (), horizon: int = 180) -> DataFrame:
    """Per key: steps 1..horizon and the dates after the key's last observed day."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    keys = list(keys)
    last = series.groupBy(*keys).agg(F.max("date").alias("__last"))
    steps = last.select(*keys, "__last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*keys, F.col("step").cast("int").alias("step"), F.date_add("__last", F.col("step")).alias("date"))


def naive_forecast(series: DataFrame, keys: Sequence[str] = (), horizon: int = 180) -> DataFrame:
    """Per key, every future day is forecast as the volume of the last observed day."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    keys = list(keys)
    last = series.groupBy(*keys).agg(
        F.max("date").alias("__last"), F.max_by("incident_volume", "date").cast("double").alias("forecast")
    )
    steps = last.select(*keys, "__last", "forecast", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(
        *keys, F.col("step").cast("int").alias("step"), F.date_add("__last", F.col("step")).alias("date"), "forecast"
    )
