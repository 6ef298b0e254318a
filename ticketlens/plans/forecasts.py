"""Forecasting jobs over the daily volume series, for one series or one per asset category."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.forecasting import naive
from ticketlens.operators.joins import join_keys
from ticketlens.plans.workload import CATEGORY_DAILY_SERIES_SQL, DAILY_SERIES_SQL, category_daily_series, daily_series
from ticketlens.session import checkpoint_dir

HORIZON = 180


def naive_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE of forecasting each test day by the previous test day, on the daily series."""
    return naive.naive_backtest(daily_series(spark, tables_dir)).select(F.lit("naive").alias("model"), "n_scored", "mae")


def _naive_backtest_sql(series_sql: str, keys: str) -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    key_sel = f"{keys}, " if keys else ""
    join = f"USING ({keys})" if keys else "ON true"
    return f"""WITH s AS ({series_sql}), b AS (
  SELECT {key_sel}min(date) AS lo, max(date) AS hi FROM s {'GROUP BY ' + keys if keys else ''}
), t AS (
  SELECT s.* FROM s JOIN b {join.replace('USING (ci_cat)', 'ON s.ci_cat IS NOT DISTINCT FROM b.ci_cat')}
  WHERE s.date > b.lo + CAST(floor(0.8 * (b.hi - b.lo)) AS INTEGER)
), f AS (SELECT *, lag(incident_volume) OVER ({part} ORDER BY date) AS fc FROM t)"""


NAIVE_BACKTEST_SQL = _naive_backtest_sql(DAILY_SERIES_SQL, "") + """
SELECT 'naive' AS model, CAST(count(fc) AS BIGINT) AS n_scored, avg(abs(incident_volume - fc)) AS mae FROM f"""


def category_naive_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive one-day-back forecast error for every asset category's series at once."""
    return naive.naive_backtest(category_daily_series(spark, tables_dir), ["ci_cat"])


CATEGORY_NAIVE_BACKTEST_SQL = _naive_backtest_sql(CATEGORY_DAILY_SERIES_SQL, "ci_cat") + """
SELECT k.ci_cat, CAST(count(f.fc) AS BIGINT) AS n_scored, avg(abs(f.incident_volume - f.fc)) AS mae
FROM (SELECT DISTINCT ci_cat FROM s) k LEFT JOIN f ON f.ci_cat IS NOT DISTINCT FROM k.ci_cat GROUP BY k.ci_cat"""


def future_calendar(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """The dates of the forecast horizon after the last observed day."""
    return naive.future_calendar(daily_series(spark, tables_dir), horizon=horizon)


FUTURE_CALENDAR_SQL = f"""WITH s AS ({DAILY_SERIES_SQL})
SELECT CAST(i AS INTEGER) AS step, CAST((SELECT max(date) FROM s) + CAST(i AS INTEGER) AS DATE) AS date
FROM range(1, {HORIZON + 1}) t(i)"""


def naive_volume_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Each of the next days forecast as the last observed daily volume."""
    return naive.naive_forecast(daily_series(spark, tables_dir), horizon=horizon)


NAIVE_VOLUME_FORECAST_SQL = f"""WITH s AS ({DAILY_SERIES_SQL}), l AS (SELECT max(date) AS d FROM s)
SELECT CAST(i AS INTEGER) AS step, CAST(l.d + CAST(i AS INTEGER) AS DATE) AS date,
       CAST((SELECT incident_volume FROM s WHERE date = l.d) AS DOUBLE) AS forecast
FROM range(1, {HORIZON + 1}) t(i), l"""


def category_naive_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Naive forecast for every asset category's series at once."""
    return naive.naive_forecast(category_daily_series(spark, tables_dir), ["ci_cat"], horizon)


CATEGORY_NAIVE_FORECAST_SQL = f"""WITH s AS ({CATEGORY_DAILY_SERIES_SQL}),
l AS (SELECT ci_cat, max(date) AS d, arg_max(incident_volume, date) AS v FROM s GROUP BY ci_cat)
SELECT ci_cat, CAST(i AS INTEGER) AS step, CAST(d + CAST(i AS INTEGER) AS DATE) AS date, CAST(v AS DOUBLE) AS forecast
FROM l, range(1, {HORIZON + 1}) t(i)"""


# Model-based forecasters.  Backtests fit on the first 80% of each series' days and score the rest;
# forecasts refit on the whole series.


def _models():
    from ticketlens.forecasting import arima, boosted, trend

    return arima, boosted, trend


def seasonal_arima_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal ARIMA (1,1,1)(1,1,1,7) fitted on train days, multi-step forecast scored on test days."""
    arima, _, _ = _models()
    return arima.seasonal_arima_backtest(daily_series(spark, tables_dir))


def seasonal_arima_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Seasonal ARIMA refitted on the full daily series; forecast of the next days."""
    arima, _, _ = _models()
    return arima.seasonal_arima_forecast(daily_series(spark, tables_dir), horizon=horizon)


def trend_seasonal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend with weekly and yearly seasonality fitted on train days, scored on test days."""
    _, _, trend = _models()
    return trend.trend_seasonal_backtest(daily_series(spark, tables_dir))


def trend_seasonal_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """The trend-seasonal model fitted on the full series, evaluated on the history and the next days.

    ``segment`` is 'history' (with the actual volume) or 'future' (with the step number).
    """
    _, _, trend = _models()
    series = daily_series(spark, tables_dir)
    model = trend.fit(series)
    future = naive.future_calendar(series, horizon=horizon)
    dates = series.select("date", F.col("incident_volume"), F.lit(None).cast("int").alias("step"),
                          F.lit("history").alias("segment")).unionByName(
        future.select("date", F.lit(None).cast("long").alias("incident_volume"), "step", F.lit("future").alias("segment"))
    )
    return trend.predict(model, dates).select("segment", "step", "date", "incident_volume", "forecast")


def boosted_lag_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees on lags 1 and 7, trained on train days, scored one step ahead on test days."""
    _, boosted, _ = _models()
    return boosted.boosted_lag_backtest(daily_series(spark, tables_dir))


def recursive_lag_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Boosted-lag forecast of the next days, each prediction fed back as the next day's lag."""
    _, boosted, _ = _models()
    series = daily_series(spark, tables_dir)
    return boosted.recursive_forecast(boosted.fit(series, ratio=None), series, horizon=horizon)


def forecast_table(series: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """All four forecasters refitted on each full series, side by side (one column per model)."""
    arima, boosted, trend = _models()
    parts = {
        "naive": naive.naive_forecast(series, keys, horizon),
        "seasonal_arima": arima.seasonal_arima_forecast(series, keys, horizon),
        "trend_seasonal": trend.predict(trend.fit(series, keys), naive.future_calendar(series, keys, horizon), keys),
        "boosted_lag": boosted.recursive_forecast(boosted.fit(series, keys, ratio=None), series, keys, horizon),
    }
    long = None
    for name, df in parts.items():
        status = F.col("status") if "status" in df.columns else F.lit(None).cast("string")
        df = df.select(*keys, "step", "date", F.lit(name).alias("model"), F.col("forecast").cast("double"), status.alias("status"))
        long = df if long is None else long.unionByName(df)
    columns = [F.max(F.when(F.col("model") == name, F.col("forecast"))).alias(name) for name in parts]
    return long.groupBy(*keys, "step", "date").agg(*columns, F.max("status").alias("seasonal_arima_status"))


def volume_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Daily ticket volume for the next days from four forecasters side by side."""
    return forecast_table(daily_series(spark, tables_dir), [], horizon)


def category_volume_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Daily volume forecast for every asset category with all four forecasters side by side."""
    return forecast_table(category_daily_series(spark, tables_dir), ["ci_cat"], horizon)


def backtest_table(series: DataFrame, keys: list[str]) -> DataFrame:
    """MAE of every forecaster on the last 20% of days of each series, with the scoring protocol."""
    arima, boosted, trend = _models()
    rows = [
        (naive.naive_backtest(series, keys).withColumn("model", F.lit("naive")), "one step, previous test day"),
        (arima.seasonal_arima_backtest(series, keys), "multi-step from the train end"),
        (trend.trend_seasonal_backtest(series, keys), "multi-step from the train end"),
        (boosted.boosted_lag_backtest(series, keys), "one step, true lags"),
    ]
    out = None
    for df, protocol in rows:
        status = F.col("status") if "status" in df.columns else F.lit(None).cast("string")
        df = df.select(*keys, "model", "n_scored", "mae", F.lit(protocol).alias("protocol"), status.alias("status"))
        out = df if out is None else out.unionByName(df)
    if not keys:
        return out
    # Every series gets a row per model, with n_scored 0 where a model could not score any day.
    names = F.array(*[F.lit(n) for n in ("naive", "seasonal_arima", "trend_seasonal", "boosted_lag")])
    grid = series.select(*keys).distinct().select(*keys, F.explode(names).alias("model"))
    protocols = {"naive": rows[0][1], "seasonal_arima": rows[1][1], "trend_seasonal": rows[2][1], "boosted_lag": rows[3][1]}
    lookup = F.create_map(*[x for k, v in protocols.items() for x in (F.lit(k), F.lit(v))])
    full = join_keys(grid, out.drop("protocol"), keys + ["model"], "left")
    return full.select(*keys, "model", F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"), "mae",
                       F.try_element_at(lookup, F.col("model")).alias("protocol"), "status")


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasters of the daily series compared by MAE on the last 20% of days."""
    return backtest_table(daily_series(spark, tables_dir), [])


def category_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasters compared per asset category by MAE on the last 20% of each category's days.

    Shows which forecaster to trust for which category before planning staff per category.
    """
    return backtest_table(category_daily_series(spark, tables_dir), ["ci_cat"])


def best_forecasters(errors: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, model``: the forecaster with the lowest error of each series; naive where none has an error."""
    lowest = F.min(F.when(F.col("mae").isNotNull() & ~F.isnan("mae"), F.struct("mae", "model"))).alias("best")
    return errors.groupBy(*keys).agg(lowest).select(*keys, F.coalesce("best.model", F.lit("naive")).alias("model"))


def planned_volume(series: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """``keys, model, date, forecast`` of the next days, each series by its own best forecaster; the others are not run."""
    arima, boosted, trend = _models()
    best = best_forecasters(backtest_table(series, keys), keys).persist()
    run = {
        "naive": lambda own: naive.naive_forecast(own, keys, horizon),
        "seasonal_arima": lambda own: arima.seasonal_arima_forecast(own, keys, horizon),
        "trend_seasonal": lambda own: trend.predict(trend.fit(own, keys), naive.future_calendar(own, keys, horizon), keys),
        # One regressor learns from all series, whoever uses it.
        "boosted_lag": lambda own: boosted.recursive_forecast(boosted.fit(series, keys, ratio=None), own, keys, horizon),
    }
    parts = []
    for name in sorted(r.model for r in best.select("model").distinct().collect()):
        own = join_keys(series, best.where(F.col("model") == name).select(*keys), keys)
        parts.append(run[name](own).select(*keys, F.lit(name).alias("model"), "date", F.col("forecast").cast("double").alias("forecast")))
    return reduce(DataFrame.unionByName, parts)


def capacity_plan(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Expected tickets per month, quarter and year of every asset category, for planning staff.

    Periods hold forecast days only: ``n_days`` of them, without observed days.
    """
    checkpoint_dir(spark)
    series = category_daily_series(spark, tables_dir).checkpoint()
    if series.isEmpty():
        return spark.createDataFrame([], "grain string, ci_cat string, period_start date, n_days long, model string, forecast_volume double")
    days = planned_volume(series, ["ci_cat"], horizon)
    periods = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("date", g).alias("period_start")) for g in ("month", "quarter", "year")]))
    return days.select("ci_cat", "model", "forecast", periods.alias("p")).groupBy("p.grain", "ci_cat", "p.period_start", "model").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("forecast").alias("forecast_volume")).select(
        "grain", "ci_cat", "period_start", "n_days", "model", "forecast_volume")
