"""Seasonal ARIMA (1,1,1)(1,1,1,7) per series, fitted by two regressions.

Following Hannan and Rissanen (1982): the doubly differenced series
``w_t = (1 - B)(1 - B^7) y_t`` is first fitted with a long autoregression to
estimate the innovations; then ``w_t`` is regressed on its lags 1 and 7 and
the estimated innovations at lags 1 and 7.  Those estimates start a
conditional-sum-of-squares fit of the multiplicative model (Nelder-Mead,
kept inside the stationary and invertible region).  Forecasts set future
innovations to zero and undo the differencing.  Series too short to fit have
null forecasts (status 'not_fitted').

Each series is one group of ``applyInPandas``: its rows are days, so a group
is bounded by the calendar, never by the number of tickets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.forecasting.common import drop_series_key, key_schema, with_series_key
from ticketlens.operators.volume import join_keys, split_cut

SEASON = 7
MIN_DAYS = 6 * SEASON


def _lagged(x: np.ndarray, lags: Sequence[int], start: int) -> np.ndarray:
    return np.column_stack([x[start - k: len(x) - k] for k in lags])


def _css_residuals(w: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Innovations of (1 - phi B)(1 - Phi B^7) w = (1 + theta B)(1 + Theta B^7) e, zero start."""
    phi, sphi, theta, stheta = params
    e = np.zeros_like(w)
    for t in range(len(w)):
        ar = w[t] - (phi * w[t - 1] if t >= 1 else 0.0) - (sphi * w[t - 7] if t >= 7 else 0.0) \
            + (phi * sphi * w[t - 8] if t >= 8 else 0.0)
        ma = (theta * e[t - 1] if t >= 1 else 0.0) + (stheta * e[t - 7] if t >= 7 else 0.0) \
            + (theta * stheta * e[t - 8] if t >= 8 else 0.0)
        e[t] = ar - ma
    return e


def _nelder_mead(f, x0: np.ndarray, step: float = 0.1, iters: int = 120) -> np.ndarray:
    """Minimise ``f`` from ``x0`` with the Nelder-Mead simplex (small, dependency-free)."""
    n = len(x0)
    pts = [x0] + [x0 + step * np.eye(n)[i] for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts, vals = [pts[i] for i in order], [vals[i] for i in order]
        centroid = np.mean(pts[:-1], axis=0)
        refl = centroid + (centroid - pts[-1])
        fr = f(refl)
        if fr < vals[0]:
            exp = centroid + 2.0 * (centroid - pts[-1])
            fe = f(exp)
            pts[-1], vals[-1] = (exp, fe) if fe < fr else (refl, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = refl, fr
        else:
            con = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(con)
            if fc < vals[-1]:
                pts[-1], vals[-1] = con, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    return pts[int(np.argmin(vals))]


def fit_params(w: np.ndarray) -> np.ndarray | None:
    """(phi, Phi, theta, Theta) of the differenced series.

    Hannan-Rissanen regressions give the start; a conditional-sum-of-squares
    fit of the multiplicative model refines it inside the invertible and
    stationary region.
    """
    p = min(4 * SEASON, len(w) // 3)
    if len(w) - p < 20:
        return None
    a_design = _lagged(w, range(1, p + 1), p)
    a_coef, *_ = np.linalg.lstsq(a_design, w[p:], rcond=None)
    e = np.zeros_like(w)
    e[p:] = w[p:] - a_design @ a_coef
    start = p + SEASON + 1
    if len(w) - start < 10:
        return None
    design = np.hstack([_lagged(w, (1, 7), start), _lagged(e, (1, 7), start)])
    coef, *_ = np.linalg.lstsq(design, w[start:], rcond=None)
    if not np.all(np.isfinite(coef)):
        return None
    x0 = np.clip(coef, -0.95, 0.95)

    def loss(x: np.ndarray) -> float:
        if np.any(np.abs(x) >= 0.995):
            return float("inf")
        r = _css_residuals(w, x)
        return float(np.mean(r[SEASON + 1:] ** 2))

    best = _nelder_mead(loss, x0)
    return best if np.isfinite(loss(best)) else None


def fit_forecast(y: np.ndarray, horizon: int) -> tuple[np.ndarray, str]:
    """Point forecasts for ``horizon`` days after ``y`` and a status."""
    y = np.asarray(y, dtype=float)
    missing = np.full(horizon, np.nan)
    if len(y) < MIN_DAYS:
        return missing, "not_fitted"
    w = y[SEASON + 1:] - y[SEASON:-1] - y[1:-SEASON] + y[:-SEASON - 1]
    params = fit_params(w)
    if params is None:
        return missing, "not_fitted"
    phi, sphi, theta, stheta = params
    e = _css_residuals(w, params)
    w_ext, e_ext, y_ext = list(w), list(e), list(y)
    for _ in range(horizon):
        n = len(w_ext)
        w_next = (phi * w_ext[n - 1] + sphi * w_ext[n - 7] - phi * sphi * w_ext[n - 8]
                  + theta * e_ext[n - 1] + stheta * e_ext[n - 7] + theta * stheta * e_ext[n - 8])
        w_ext.append(w_next)
        e_ext.append(0.0)
        m = len(y_ext)
        y_ext.append(w_next + y_ext[m - 1] + y_ext[m - SEASON] - y_ext[m - SEASON - 1])
    out = np.array(y_ext[len(y):], dtype=float)
    if not np.all(np.isfinite(out)):
        return missing, "not_fitted"
    return out, "fitted"


def _forecast_group(horizon_col: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        train = pdf[pdf["__fit"]]
        horizon = int(pdf[horizon_col].iloc[0])
        last = train["date"].max()
        fc, status = fit_forecast(train["incident_volume"].to_numpy(), horizon)
        keys = {c: pdf[c].iloc[0] for c in pdf.columns if c not in ("date", "incident_volume", "__fit", horizon_col)}
        dates = [last + pd.Timedelta(days=h + 1) for h in range(horizon)]
        return pd.DataFrame({**{k: [v] * horizon for k, v in keys.items()}, "step": np.arange(1, horizon + 1, dtype="int32"),
                             "date": dates, "forecast": fc, "status": [status] * horizon})

    return run


def _forecast(frame: DataFrame, keys: list[str]) -> DataFrame:
    schema = f"{key_schema(frame, keys)}, step int, date date, forecast double, status string"
    cols = [*keys, "date", "incident_volume", "__fit", "__horizon"]
    return frame.select(*cols).groupBy(*keys).applyInPandas(_forecast_group("__horizon"), schema)


def seasonal_arima_forecast(series: DataFrame, keys: Sequence[str] = (), horizon: int = 180) -> DataFrame:
    """Refit on each full series and forecast ``horizon`` days after its last day."""
    frame, k = with_series_key(series, keys)
    frame = frame.withColumns({"__fit": F.lit(True), "__horizon": F.lit(horizon)})
    return drop_series_key(_forecast(frame, k))


def seasonal_arima_predictions(series: DataFrame, keys: Sequence[str] = (), ratio: float = 0.8) -> DataFrame:
    """Fit on each series' train days and forecast all its test days (multi-step): (keys, date, forecast, status)."""
    frame, k = with_series_key(series, keys)
    cuts = split_cut(frame, k, ratio).select(*k, "cut_date", "last_date")
    frame = join_keys(frame, cuts, k).withColumns(
        {"__fit": F.col("date") <= F.col("cut_date"), "__horizon": F.datediff("last_date", "cut_date")}
    )
    frame = frame.filter(F.col("__horizon") > 0)
    return drop_series_key(_forecast(frame, k).drop("step"))


def seasonal_arima_backtest(series: DataFrame, keys: Sequence[str] = (), ratio: float = 0.8) -> DataFrame:
    """Per series: days scored, MAE of the multi-step test forecast, and fit status."""
    keys = list(keys)
    preds = seasonal_arima_predictions(series, keys, ratio)
    actual = series.select(*keys, "date", F.col("incident_volume").alias("__actual"))
    scored = join_keys(preds, actual, keys + ["date"])
    return scored.groupBy(*keys).agg(
        F.lit("seasonal_arima").alias("model"),
        F.count("forecast").cast("long").alias("n_scored"),
        F.avg(F.abs(F.col("__actual") - F.col("forecast"))).alias("mae"),
        F.first("status").alias("status"),
    )
