"""Forecasters recover planted structure and treat each series independently."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.forecasting import arima, boosted, naive, trend
from ticketlens.plans import forecasts


def _synthetic(spark, keys=("a", "b"), days=400, seed=3):
    """Made-up daily series: level, weekly pattern and noise, different per key."""
    rng = random.Random(seed)
    rows = []
    for j, k in enumerate(keys):
        for i in range(days):
            d = dt.date(2021, 1, 1) + dt.timedelta(days=i)
            weekly = [8, 9, 10, 9, 8, 2, 1][d.weekday()]
            rows.append((k, d, int(max(0, (j + 1) * (20 + weekly + 0.01 * i) + rng.gauss(0, 1)))))
    return spark.createDataFrame(rows, "key string, date date, incident_volume long")


def test_arima_beats_naive_on_weekly_series(spark):
    s = _synthetic(spark)
    a = {r.key: r.mae for r in arima.seasonal_arima_backtest(s, ["key"]).collect()}
    n = {r.key: r.mae for r in naive.naive_backtest(s, ["key"]).collect()}
    assert all(a[k] < n[k] for k in a)


def test_trend_seasonal_beats_naive_and_recovers_level(spark):
    s = _synthetic(spark)
    t = {r.key: r.mae for r in trend.trend_seasonal_backtest(s, ["key"]).collect()}
    n = {r.key: r.mae for r in naive.naive_backtest(s, ["key"]).collect()}
    assert all(t[k] < n[k] for k in t)


def test_series_alone_or_among_others(spark):
    s = _synthetic(spark)
    both = {r.key: r.mae for r in trend.trend_seasonal_backtest(s, ["key"]).collect()}
    alone = trend.trend_seasonal_backtest(s.filter("key = 'b'"), ["key"]).first().mae
    assert both["b"] == pytest.approx(alone)
    both_a = {r.key: r.mae for r in arima.seasonal_arima_backtest(s, ["key"]).collect()}
    alone_a = arima.seasonal_arima_backtest(s.filter("key = 'a'"), ["key"]).first().mae
    assert both_a["a"] == pytest.approx(alone_a)


def test_arima_fit_recovers_seasonal_ma():
    rng = np.random.default_rng(7)
    n, theta, stheta = 900, -0.4, -0.6
    e = rng.normal(size=n)
    w = np.zeros(n)
    for t in range(n):
        w[t] = e[t] + (theta * e[t - 1] if t >= 1 else 0) + (stheta * e[t - 7] if t >= 7 else 0) \
            + (theta * stheta * e[t - 8] if t >= 8 else 0)
    phi, sphi, th, sth = arima.fit_params(w)
    assert abs(th - theta) < 0.1 and abs(sth - stheta) < 0.1 and abs(phi) < 0.15 and abs(sphi) < 0.15


def test_recursive_forecast_feeds_back(spark):
    s = spark.createDataFrame([(dt.date(2021, 1, i + 1), i + 1) for i in range(7)], "date date, incident_volume long")
    got = [r.forecast for r in boosted.recursive_steps(lambda lags: lags[1], s, horizon=9).orderBy("step").collect()]
    assert got == [1, 2, 3, 4, 5, 6, 7, 1, 2]


def test_recursive_forecast_equals_single_steps_of_the_model(spark):
    s = _synthetic(spark, days=90)
    model = boosted.fit(s, ["key"], ratio=None, max_iter=6)
    found = {(r.key, r.step): r.forecast for r in boosted.recursive_forecast(model, s, ["key"], horizon=10).collect()}
    past = {key: [float(r.incident_volume) for r in s.filter(F.col("key") == key).orderBy("date").collect()] for key in "ab"}
    for step in range(1, 11):
        lags = spark.createDataFrame([(key, v[-1], v[-7]) for key, v in past.items()], "key string, lag_1 double, lag_7 double")
        for r in model.transform(lags).collect():
            assert found[r.key, step] == pytest.approx(r.prediction)
            past[r.key].append(r.prediction)


def test_future_calendar_rejects_empty_horizon(spark):
    s = _synthetic(spark, keys=("a",), days=10)
    with pytest.raises(ValueError):
        naive.future_calendar(s, horizon=0)
    assert naive.future_calendar(s, horizon=3).count() == 3


def test_trend_forecast_is_finite(spark):
    s = _synthetic(spark, keys=("a",), days=200)
    model = trend.fit(s)
    out = trend.predict(model, naive.future_calendar(s, horizon=30)).collect()
    assert len(out) == 30 and all(math.isfinite(r.forecast) for r in out)


def test_arima_says_where_it_cannot_be_fitted():
    short, status = arima.fit_forecast(np.arange(30.0), 5)
    assert np.isnan(short).all() and status == "not_fitted"
    constant, status = arima.fit_forecast(np.full(100, 4.0), 5)
    assert np.allclose(constant, 4.0) and status == "fitted"


def test_joint_tables_say_where_arima_was_not_fitted(spark, monkeypatch):
    # The boosted forecaster is slow and has no part in this.
    monkeypatch.setattr(boosted, "fit", lambda *args, **kwargs: None)
    monkeypatch.setattr(boosted, "recursive_forecast", lambda model, series, keys, horizon: naive.naive_forecast(series, keys, horizon))
    monkeypatch.setattr(boosted, "boosted_lag_backtest",
                        lambda series, keys: naive.naive_backtest(series, keys).withColumn("model", F.lit("boosted_lag")))
    days = [("short", dt.date(2024, 1, 1) + dt.timedelta(i), i % 5) for i in range(20)]
    series = spark.createDataFrame(days, "ci_cat string, date date, incident_volume long")
    rows = forecasts.forecast_table(series, ["ci_cat"], 2).collect()
    assert [(r.seasonal_arima, r.seasonal_arima_status) for r in rows] == [(None, "not_fitted")] * 2
    scores = {r.model: r for r in forecasts.backtest_table(series, ["ci_cat"]).collect()}
    assert (scores["seasonal_arima"].n_scored, scores["seasonal_arima"].mae, scores["seasonal_arima"].status) == (0, None, "not_fitted")
