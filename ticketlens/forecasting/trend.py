"""Additive trend-seasonal model per series (after Taylor and Letham, 2018).

``y(t) = k + m t + sum_j d_j max(0, t - c_j) + weekly(t) + yearly(t)`` with a
piecewise-linear trend through 25 changepoints spread over the first 80% of
the fitted history, weekly Fourier terms of order 3 and yearly terms of order
10.  A ridge penalty on the changepoint and seasonal coefficients stands in
for the Bayesian priors.  The design rows are Spark expressions; each
series' small ridge system is solved in one ``applyInPandas`` group (a group
is one series of days).  A fitted model is a table of coefficient rows, so it
can be stored and evaluated on any dates by a join and a dot product.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.forecasting.common import drop_series_key, key_schema, with_series_key
from ticketlens.operators.volume import join_keys, split_cut

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
TREND_PENALTY = 10.0
SEASONAL_PENALTY = 0.01


def _fourier(days: Column, period: float, order: int) -> list[Column]:
    out = []
    for k in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * k / period) * days
        out += [F.sin(angle), F.cos(angle)]
    return out


def design(frame: DataFrame) -> DataFrame:
    """Add ``__x``, the design row of each (series, date), from the series' fit span.

    Needs ``first_date`` and ``span_days`` (the fitted history) on every row.
    """
    t = F.datediff("date", "first_date").cast("double") / F.col("span_days")
    hist = F.floor(F.lit(CHANGEPOINT_RANGE) * (F.col("span_days") + 1))
    knots = [F.round(F.lit(j / N_CHANGEPOINTS) * (hist - 1)) / F.col("span_days") for j in range(1, N_CHANGEPOINTS + 1)]
    days = F.unix_date("date").cast("double")
    feats = [F.lit(1.0), t] + [F.greatest(F.lit(0.0), t - c) for c in knots]
    # As in the original method, a seasonality is only fitted with at least two full cycles of history.
    weekly_on = (F.col("span_days") >= 14).cast("double")
    yearly_on = (F.col("span_days") >= 730).cast("double")
    feats += [f * weekly_on for f in _fourier(days, 7.0, WEEKLY_ORDER)]
    feats += [f * yearly_on for f in _fourier(days, 365.25, YEARLY_ORDER)]
    return frame.withColumn("__x", F.array(*[f.cast("double") for f in feats]))


def _penalties() -> np.ndarray:
    return np.array([0.0, 0.0] + [TREND_PENALTY] * N_CHANGEPOINTS
                    + [SEASONAL_PENALTY] * (2 * (WEEKLY_ORDER + YEARLY_ORDER)))


def _solve(keys: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.vstack(pdf["__x"].to_numpy())
        y = pdf["incident_volume"].to_numpy(dtype=float)
        scale = max(1.0, float(np.max(np.abs(y)))) if len(y) else 1.0
        lhs = x.T @ x + np.diag(_penalties()) * max(1, len(y)) / 100.0
        # lstsq also copes with very short series whose system is singular.
        coef = np.linalg.lstsq(lhs, x.T @ (y / scale), rcond=None)[0] * scale
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row.update({"first_date": [pdf["first_date"].iloc[0]], "span_days": [int(pdf["span_days"].iloc[0])],
                    "coef": [coef.tolist()], "n_fit": [len(y)]})
        return pd.DataFrame(row)

    return run


def _fit_span(series: DataFrame, keys: list[str], ratio: float | None) -> DataFrame:
    if ratio is None:
        spans = series.groupBy(*keys).agg(F.min("date").alias("first_date"), F.max("date").alias("fit_end"))
    else:
        spans = split_cut(series, keys, ratio).select(*keys, "first_date", F.col("cut_date").alias("fit_end"))
    return spans.withColumn("span_days", F.greatest(F.lit(1), F.datediff("fit_end", "first_date")))


def fit(series: DataFrame, keys: Sequence[str] = (), ratio: float | None = None) -> DataFrame:
    """Coefficient rows per series, fitted on all days (``ratio`` None) or the train part of a date split."""
    frame, k = with_series_key(series, keys)
    spans = _fit_span(frame, k, ratio)
    rows = join_keys(frame, spans, k).filter(F.col("date") <= F.col("fit_end"))
    rows = design(rows).select(*k, "date", "incident_volume", "first_date", "span_days", "__x")
    schema = f"{key_schema(frame, k)}, first_date date, span_days int, coef array<double>, n_fit int"
    return rows.groupBy(*k).applyInPandas(_solve(k), schema)


def predict(model: DataFrame, dates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Evaluate fitted models on (keys, date) rows: a join on the keys and a dot product in the JVM."""
    frame, k = with_series_key(dates, keys)
    joined = design(join_keys(frame, model, k))
    dot = F.aggregate(F.zip_with("coef", "__x", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    out = joined.withColumn("forecast", dot).drop("__x", "coef", "first_date", "span_days", "n_fit")
    return drop_series_key(out)


def trend_seasonal_backtest(series: DataFrame, keys: Sequence[str] = (), ratio: float = 0.8) -> DataFrame:
    """Per series: fit on train days only and score every test day by MAE."""
    keys = list(keys)
    model = fit(series, keys, ratio)
    cuts = split_cut(series, keys, ratio).select(*keys, "cut_date")
    test = join_keys(series, cuts, keys).filter(F.col("date") > F.col("cut_date")).drop("cut_date")
    scored = predict(model, test, keys)
    return scored.groupBy(*keys).agg(
        F.lit("trend_seasonal").alias("model"),
        F.count(F.lit(1)).cast("long").alias("n_scored"),
        F.avg(F.abs(F.col("incident_volume") - F.col("forecast"))).alias("mae"),
    )
